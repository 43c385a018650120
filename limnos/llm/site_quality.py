"""Document quality from a text classifier and from what is known of the site.

A classifier fitted on a bounded labelled sample gives each document the probability that it is
good.  These probabilities are summed up by host, and by path within the host.  Each host's share of
good documents is shrunk towards that of the whole corpus, and each path's towards its host's, the
more the fewer documents stand behind it; how strongly follows from how much hosts really differ
(empirical Bayes).  A document's score is its own evidence on top of what the site's other documents show.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.batches import map_batches
from limnos.llm.samples import sample_rows
from limnos.session import checkpoint_dir
from limnos.sources.tables import read_table

#: Labelled documents that the classifier is fitted on.
LABELLED_DOCUMENTS = 4000
LEAST_SCORE = 0.5

#: Characters counted for every character of a text.
CHARACTERS = [re.compile(p) for p in (r"[^\W\d_]", r"[A-Z]", r"\d", r"[#*$%&|<>]", r"[!?]", r"[.,;:]", r"\s")]


def text_features(text: str | None) -> np.ndarray:
    """Shares and averages over the whole text that tell prose from debris."""
    words = (text or "").split()
    chars = max(1, len(text or ""))
    shares = [len(p.findall(text or "")) / chars for p in CHARACTERS]
    return np.array([1.0, *(share**0.5 for share in shares), min(20, sum(map(len, words)) / max(1, len(words))) / 10,
                     len(set(words)) / max(1, len(words)), np.log1p(len(words)) / 10])


def fit_classifier(labelled: DataFrame, documents: int = LABELLED_DOCUMENTS) -> np.ndarray:
    """Weights of a logistic regression of ``quality`` (0 or 1) on ``text_features``.

    Fitted on a sample of ``documents`` rows that have a label and a text; without any, the
    weights are 0 and every document gets even odds.
    """
    rows = sample_rows(labelled.where("quality IS NOT NULL AND text IS NOT NULL"), documents)

    def features(batch: pa.RecordBatch) -> dict[str, object]:
        return {"x": pa.array([text_features(t).tolist() for t in batch.column("text").to_pylist()], pa.list_(pa.float64())),
                "y": batch.column("quality")}

    found = map_batches(rows.select("text", F.col("quality").cast("int")), features, "x array<double>, y int").toPandas()
    weights = np.zeros(len(text_features("")))
    if not len(found):
        return weights
    x, y = np.stack(found["x"]), found["y"].to_numpy()
    for _ in range(30):  # Newton's steps with a little ridge
        chance = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, x.T @ (y - chance) - 0.1 * weights)
    return weights


def classify(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``host``, ``path`` and ``p_text``, the classifier's probability for each whole text."""
    def score(batch: pa.RecordBatch) -> dict[str, object]:
        odds = np.array([text_features(t) @ weights for t in batch.column("text").to_pylist()], float)
        return {**{name: batch.column(name) for name in ("doc_id", "host", "path")},
                "p_text": 1 / (1 + np.exp(-np.clip(odds, -12, 12)))}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "host", "path", "text"), score,
                       "doc_id long, host string, path string, p_text double")


def _strength(groups: DataFrame, share: str, parent: Column) -> float:
    """Documents that a group's parent counts for, by the method of moments.

    Groups that differ no more than chance would have them get the largest strength.
    """
    center, variance, noise = groups.agg(
        F.sum(F.col("n") * parent) / F.sum("n"),
        F.sum(F.col("n") * F.pow(F.col(share) - parent, 2)) / F.sum("n"),
        F.count(F.lit(1)) / F.sum("n")).first()
    if center is None:
        return 1.0
    spread = center * (1 - center)
    between = max(variance - spread * noise, 1e-6)
    return float(min(1e4, max(1.0, spread / between - 1)))


def _shrunk(good: Column, n: Column, parent: Column, strength: Column | float) -> Column:
    """A group's share of good documents, where its parent's share counts for ``strength`` documents more."""
    return (F.greatest(good, F.lit(0.0)) + strength * parent) / (n + strength)


def site_sums(scored: DataFrame) -> DataFrame:
    """Documents and good ones of each ``host`` and ``path``, of the host, and what shrinks them.

    ``p_all`` is the whole's share of good documents; ``k_host`` and ``k_path`` tell for how many
    documents it, and the host's share, count.
    """
    paths = scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n_path"), F.sum("p_text").alias("good_path")).checkpoint()
    p_all = paths.agg(F.sum("good_path") / F.sum("n_path")).first()[0] or 0.5
    hosts = paths.groupBy(F.col("host").alias("_host")).agg(F.sum("n_path").alias("n_host"), F.sum("good_path").alias("good_host"))
    k_host = _strength(hosts.select(F.col("n_host").alias("n"), (F.col("good_host") / F.col("n_host")).alias("share")), "share", F.lit(p_all))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    p_host = _shrunk(F.col("good_host"), F.col("n_host"), F.lit(p_all), k_host)
    k_path = _strength(paths.select(F.col("n_path").alias("n"), (F.col("good_path") / F.col("n_path")).alias("share"),
                                    p_host.alias("p_host")), "share", F.col("p_host"))
    return paths.withColumns({"p_all": F.lit(p_all), "k_host": F.lit(k_host), "k_path": F.lit(k_path)})


def with_posteriors(sums: DataFrame, own: Column | None = None) -> DataFrame:
    """``sums`` with ``p_host`` and ``p_path``, the shrunk shares of good documents.

    With ``own``, each row is a document of that probability, which is left out of its site.
    """
    one, own = (0, F.lit(0.0)) if own is None else (1, own)
    p_host = _shrunk(F.col("good_host") - own, F.col("n_host") - one, F.col("p_all"), F.col("k_host"))
    return sums.withColumn("p_host", p_host).withColumn(
        "p_path", _shrunk(F.col("good_path") - own, F.col("n_path") - one, F.col("p_host"), F.col("k_path")))


def score_by_site(scored: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``scored`` (from ``classify``) with its site's shares, ``score`` and ``kept``.

    A site speaks for a document by its other documents only, so no text counts twice; one alone on
    its site gets the whole's share, and its score is ``p_text``.
    """
    sums = site_sums(scored).withColumnsRenamed({"host": "_host", "path": "_path"})
    joined = scored.join(sums, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")), "left")
    logit = lambda p: F.log(F.col(p) / (1 - F.col(p)))
    odds = logit("p_text") + logit("p_path") - logit("p_all")
    return with_posteriors(joined, F.col("p_text")).withColumn("score", 1 / (1 + F.exp(-odds))).select(
        "doc_id", "host", "path", "p_text", "p_host", "p_path", "score", (F.col("score") >= least_score).alias("kept"))


def score_documents(documents: DataFrame, labelled: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``doc_id``, its site, ``p_text``, ``p_host``, ``p_path``, ``score`` and ``kept`` for each document.

    ``documents`` has ``doc_id``, ``host``, ``path`` and ``text``; ``labelled`` has ``doc_id``, ``text``
    and ``quality``.  Null hosts and paths are sites like others; a null text is an empty one, and
    repeated rows are kept.
    """
    checkpoint_dir(documents.sparkSession)  # sets one where the session has none
    # written once, so that no text is read again for the sites
    return score_by_site(classify(documents, fit_classifier(labelled)).checkpoint(), least_score)


def with_sites(documents: DataFrame, pages: DataFrame) -> DataFrame:
    """``documents`` with ``host`` and first ``path`` part of the page that each was taken from.

    The last number in a page's path is the document's id; of several pages the smallest address
    counts.  Documents without a page have their ``source`` as host and no path.
    """
    path = F.parse_url("url", F.lit("PATH"))
    addresses = pages.where(F.col("url").isNotNull()).select(
        F.expr("try_cast(regexp_extract(parse_url(url, 'PATH'), '([0-9]+)[^0-9]*$', 1) AS bigint)").alias("doc_id"),
        F.struct(F.parse_url("url", F.lit("HOST")).alias("host"), F.regexp_extract(path, "^/([^/]*)/", 1).alias("path")).alias("site"))
    sites = addresses.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("site").alias("site"))
    return documents.join(sites, "doc_id", "left").select(
        "doc_id", F.coalesce("site.host", "source").alias("host"), F.col("site.path").alias("path"), "text")


def run_site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from its text and its site."""
    documents, pages, labels = (read_table(spark, tables_dir, name) for name in ("documents", "pages", "labels"))
    labelled = documents.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")
    return score_documents(with_sites(documents, pages), labelled)
