"""Secrets in whole texts: known forms, and strings that look random.

Known forms (assigned passwords and tokens, access keys, long hexadecimal strings) are found by
pattern.  Any other long string is scored by two character Markov models, one of random
strings and one of ordinary words and identifiers: the sum over its characters of the log-ratio
of their transition probabilities says which of the two it resembles.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.batches import map_batches, send_few_rows, small_batches
from limnos.llm.samples import sample_rows
from limnos.sources.tables import read_table

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED_CHARACTERS = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: Strings worth scoring: shorter ones say too little about their origin.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Labelled samples that the Markov models are trained on: random strings, and documents whose
#: words are ordinary ones.
RANDOM_STRINGS = 4000
ORDINARY_DOCUMENTS = 2000
#: Log-likelihood ratio above which a string is taken for random.
LEAST_RATIO = 15.0


def labelled_strings(documents: DataFrame, random_strings: int = RANDOM_STRINGS,
                     ordinary_documents: int = ORDINARY_DOCUMENTS) -> DataFrame:
    """``value`` and ``random``: strings to train on.

    Random ones are digests in base 64, which has all characters that keys are made of; ordinary
    ones are the words of a bounded sample of ``documents`` that hold no known form of secret.
    """
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    drawn = documents.sparkSession.range(random_strings).select(
        F.replace(F.base64(digest), F.lit("="), F.lit("")).alias("value"))
    words = sample_rows(documents.select("doc_id", "text"), ordinary_documents).select(
        F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{3,}"), F.lit(0))).alias("value"))
    ordinary = words.where(~F.col("value").rlike("AKIA[A-Z0-9]{14}|[0-9a-fA-F]{16}"))
    return drawn.withColumn("random", F.lit(True)).union(ordinary.withColumn("random", F.lit(False)))


def train_markov(samples: DataFrame) -> np.ndarray:
    """Log-ratio of the transition probabilities, random over ordinary, by two ASCII codes.

    ``samples`` has ``value`` and ``random``.  Transitions are counted in groups, of which there
    are as many as pairs of characters; without samples of a kind its transitions are even.
    """
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda at: F.substring("value", at, F.lit(2)))).alias("pair"))
    counts = np.ones((2, 128, 128))
    for row in pairs.groupBy("random", "pair").count().collect():
        if row["pair"].isascii():
            counts[int(row["random"]), ord(row["pair"][0]), ord(row["pair"][1])] += row["count"]
    chances = np.log(counts / counts.sum(axis=2, keepdims=True))
    return chances[1] - chances[0]


def secret_spans(text: str, ratios: np.ndarray) -> list[tuple[int, int, str]]:
    """Start, end (exclusive) and kind of each secret in ``text``, in order.

    Known forms may overlap each other; random strings overlap none of them.
    """
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text)
                  if len(m[2]) >= ASSIGNED_CHARACTERS]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), "hex") for m in HEXADECIMAL.finditer(text)]
    known, at, reach = sorted(found), 0, 0
    for m in CANDIDATE.finditer(text):
        # both are in order: of the known spans that begin before this one's end, the furthest end decides
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][1]), at + 1
        codes = np.frombuffer(m[0].encode(), np.uint8)
        if reach <= m.start() and ratios[codes[:-1], codes[1:]].sum() >= LEAST_RATIO:
            found.append((*m.span(), "random"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start and end in code points) of each row of ``documents``.

    Whole texts are searched.  Null and empty texts have no spans; repeated rows are kept, and
    columns other than ``doc_id`` and ``text`` are not read.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batch: pa.RecordBatch) -> dict[str, object]:
        spans = [[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(text or "", ratios)]
                 for text in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), find,
                       "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def redact_secrets(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``[removed]``; other columns stay."""
    def redact(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in small_batches(batches):
            at, texts = batch.schema.get_field_index("text"), []
            for text in batch.column("text").to_pylist():
                kept, end = [], 0
                for start, stop, _ in secret_spans(text or "", ratios):
                    if stop > end:
                        kept += [text[end:start], "[removed]"] if start >= end else []
                        end = stop
                texts.append(text if not kept else "".join(kept) + text[end:])
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    send_few_rows(documents.sparkSession)
    return documents.mapInArrow(redact, documents.schema)


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts and digests of the spans that ``find_secrets`` gives.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known forms, ``base_sha256`` is taken over
    those as ``kind:start:end`` joined by commas, and ``spans`` lists all of them so.
    """
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def run_secret_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with the models trained on a sample of the same table."""
    documents = read_table(spark, tables_dir, "documents")
    return secret_digests(find_secrets(documents, train_markov(labelled_strings(documents))))
