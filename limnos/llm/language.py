"""Language of whole texts, word by word.

A word that the training texts hold scores by its frequency in each language.  An unseen word
falls back to its character n-grams: at every position the longest known one counts, from
``LONGEST_GRAM`` characters down to one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.batches import map_batches, send_few_rows, small_batches
from limnos.llm.samples import sample_rows
from limnos.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
#: Labelled documents of each language that a model is trained on.
DOCUMENTS_PER_LANGUAGE = 1500
#: Rarer words and n-grams are left out of the model, which bounds its size.
LEAST_COUNT = 3
UNKNOWN = "und"
#: Scored parts of texts between white space that a task remembers; most of them repeat soon.
REMEMBERED_PARTS = 150_000
REMEMBERED_CHARACTERS = 4_000_000
PARTS_AT_ONCE = 10_000


class LanguageModel:
    """Per-language log frequencies of words and character n-grams.

    A row of scores has a number for each language and, last, how many words it stands for.
    """

    def __init__(self, languages: list[str], words: dict[str, list[int]], grams: dict[str, list[int]]):
        self.languages = languages
        self.words = self._rows(words, 1, 1)
        # n-grams overlap, so together they count as much as one of them for each LONGEST_GRAM
        self.grams = self._rows(grams, 1 / LONGEST_GRAM, 0)
        self.nothing = np.zeros(len(languages) + 1).tobytes()
        self.word = np.array([0.0] * len(languages) + [1]).tobytes()
        self.remembered: dict[str, bytes] = {}
        self.characters = 0

    @staticmethod
    def _rows(counts: dict[str, list[int]], weight: float, words: int) -> dict[str, bytes]:
        if not counts:
            return {}
        table = np.array([*counts.values()], float) + 0.1
        rows = np.insert(weight * np.log(table / table.sum(axis=0)), table.shape[1], words, axis=1)
        return {part: row.tobytes() for part, row in zip(counts, rows)}

    def word_rows(self, word: str) -> list[bytes]:
        """Rows whose sum is the score of ``word``: its own, or those of its n-grams."""
        if (known := self.words.get(word)) is not None:
            return [known]
        found, known, padded = [self.word], self.grams.get, f" {word} "
        for at in range(len(padded)):
            for end in range(min(at + LONGEST_GRAM, len(padded)), at, -1):
                if (row := known(padded[at:end])) is not None:
                    found.append(row)
                    break
        return found

    def _remember(self, parts: list[str]) -> None:
        """Score ``parts`` of lower-cased texts, which hold no white space."""
        rows, starts = [], []
        for part in parts:
            starts.append(len(rows))
            rows.append(self.nothing)
            for word in WORD.findall(part):
                if word.isalpha() or any(map(str.isalpha, word)):  # not only signs such as ² and ½
                    rows += self.word_rows(word)
        width = len(self.nothing)
        sums = np.add.reduceat(np.frombuffer(b"".join(rows)).reshape(len(rows), -1), starts).tobytes()
        for k, part in enumerate(parts):
            self.remembered[part] = sums[k * width : (k + 1) * width]
            self.characters += len(part)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and its probability for each text; ``und`` and 0 without letters."""
        # without the commonest marks most parts are single words, which repeat more often
        split = [text.lower().replace(",", " ").replace(".", " ").split() for text in texts]
        if len(self.remembered) > REMEMBERED_PARTS or self.characters > REMEMBERED_CHARACTERS:
            self.remembered, self.characters = {}, 0
        new = list(set(chain.from_iterable(split)).difference(self.remembered))
        for start in range(0, len(new), PARTS_AT_ONCE):
            self._remember(new[start : start + PARTS_AT_ONCE])
        return [self._best(b"".join(map(self.remembered.__getitem__, parts))) for parts in split]

    def _best(self, rows: bytes) -> tuple[str, float]:
        total = np.frombuffer(rows).reshape(-1, len(self.languages) + 1).sum(axis=0)
        if not total[-1] or not self.languages:
            return UNKNOWN, 0.0
        chances = np.exp(total[:-1] - total[:-1].max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def train_languages(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """A model from the ``text`` and ``lang`` of a bounded sample of ``labelled``.

    Rows without text or language are not used.
    """
    sample = sample_rows(labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()),
                         documents_per_language, "lang")
    # the same characters as in WORD
    words = (sample.select("lang", F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{Nl}\p{No}]+"), F.lit(0))).alias("part"))
        .groupBy("lang", "part").agg(F.count(F.lit(1)).alias("n")).cache())
    padded = F.concat(F.lit(" "), "part", F.lit(" "))
    grams = words.select("lang", "n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST_GRAM)), lambda size: F.filter(F.transform(
            F.sequence(F.lit(1), F.length(padded)), lambda at: F.substr(padded, at, size)),
            lambda gram: F.length(gram) == size)))).alias("part")).groupBy("lang", "part").agg(F.sum("n").alias("n"))
    languages = sorted(row["lang"] for row in words.select("lang").distinct().collect())

    def table(counts: DataFrame) -> dict[str, list[int]]:
        found: dict[str, list[int]] = {}
        for lang, part, n in counts.where(F.col("n") >= LEAST_COUNT).select("lang", "part", "n").toPandas().itertuples(index=False):
            found.setdefault(part, [0] * len(languages))[languages.index(lang)] = int(n)
        return found

    model = LanguageModel(languages, table(words), table(grams))
    words.unpersist()
    return model


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each row, from its whole ``text`` alone.

    ``lang_pred`` is ``und`` and the score 0 where a text is null or has no letters.  Repeated
    rows are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict[str, object]:
        found = shared.value.predict([text or "" for text in batch.column("text").to_pylist()])
        return {"doc_id": batch.column("doc_id"), "lang_pred": pa.array([x[0] for x in found], pa.string()),
                "score": pa.array([x[1] for x in found], pa.float64())}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), predict,
                       "doc_id long, lang_pred string, score double")


def keep_sure(documents: DataFrame, model: LanguageModel, least_score: float) -> DataFrame:
    """Rows of ``documents`` whose language is at least so sure; texts without letters go.

    Each row is judged by itself, so rows with null or repeated ids are kept or dropped like others.
    """
    send_few_rows(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = shared.value.predict([text or "" for text in batch.column("text").to_pylist()])
            yield batch.filter(pa.array([name != UNKNOWN and score >= least_score for name, score in found], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def is_held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: a fixed quarter of all ids, and null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(True))


def run_language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, trained on those that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = train_languages(documents.where(~is_held_out("doc_id")).select("doc_id", "text", "lang"))
    return predict_languages(documents, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
