"""Drawing documents that resemble a target collection, by importance weights.

Texts are described by counts of hashed words and word pairs.  How much likelier each bucket of
features is in the target than in the corpus is its gain; a document's weight is the mean gain of its
features.  Random noise that depends on nothing but the document (Gumbel) is added, and the highest
scores are drawn: a sample without replacement in proportion to the weights.

Corpora repeat many of their lines.  So texts are cut at newlines, the features of each distinct line
are counted once and multiplied by how often the line occurs, and word pairs across the end of a line
are counted apart.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.batches import map_batches, send_few_rows, small_batches
from limnos.operators.ranks import with_rank
from limnos.sources.tables import read_table

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Share of the other documents that is drawn, in percent.
DRAWN_PERCENT = 25
SEED = 7

#: Words are runs of ASCII letters and digits and of all other characters; newlines are kept to cut at.
_TO_WORDS = bytes(b if b >= 128 or b == 10 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of distinct words that a task remembers before it starts anew.
REMEMBERED_BYTES = 8 << 20
_LONG_WORD = 64


def _shift_tables() -> np.ndarray:
    """What a CRC-32 turns into when so many bytes follow, by its own four bytes."""
    tables = np.zeros((_LONG_WORD, 4, 256), np.uint32)
    for size in range(_LONG_WORD):
        zeros = bytes(size)
        still = zlib.crc32(zeros)
        for k in range(4):
            tables[size, k] = [zlib.crc32(zeros, value << 8 * k) ^ still for value in range(256)]
    return tables


class Features:
    """Buckets of the words and word pairs of lines; the checksum of each distinct word is taken once."""

    def __init__(self) -> None:
        self.shift = _shift_tables()
        self.words: dict[bytes, int] = {}
        self.held = 0

    def _checksums(self, words: list[bytes]) -> np.ndarray:
        """Checksum of each word, with its length (at most ``_LONG_WORD``) in the upper half."""
        if self.held > REMEMBERED_BYTES:
            self.words, self.held = {}, 0
        known = self.words
        for word in set(words).difference(known):
            known[word] = zlib.crc32(word) | min(len(word), _LONG_WORD) << 32
            self.held += len(word)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def of(self, lines: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of all words, the line of each, buckets of all pairs, and the line of each."""
        words = [word for line in lines for word in line]
        coded = self._checksums(words)
        own, sizes = (coded & 0xFFFFFFFF).astype(np.uint32), coded >> 32
        line = np.repeat(np.arange(len(lines)), [len(words) for words in lines])
        first = np.flatnonzero(line[1:] == line[:-1])
        # the checksum of "a b" follows from those of "a" and " " and "b"
        spaced = self._joined(own[first], np.full(len(first), 1), np.uint32(zlib.crc32(b" ")))
        pairs = self._joined(spaced, sizes[first + 1], own[first + 1])
        for k in np.flatnonzero(sizes[first + 1] >= _LONG_WORD).tolist():
            pairs[k] = zlib.crc32(words[first[k]] + b" " + words[first[k] + 1])
        return own % BUCKETS, line, pairs % BUCKETS, line[first]

    def _joined(self, left: np.ndarray, sizes: np.ndarray, right: np.ndarray) -> np.ndarray:
        tables, sizes = self.shift, np.minimum(sizes, _LONG_WORD - 1)
        moved = tables[sizes, 0, left & 255]
        for k in (1, 2, 3):
            moved ^= tables[sizes, k, left >> np.uint32(8 * k) & 255]
        return moved ^ right


def split_lines(text: str | None) -> list[bytes]:
    """Lines of ``text`` that hold a word: their words in lower case (A-Z), joined by one space."""
    plain = (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_WORDS)
    return [b" ".join(words) for line in plain.split(b"\n") if (words := line.split())]


def _across(lines: list[bytes]) -> list[list[bytes]]:
    """Last word of each line with the first word of the next."""
    return [[a[a.rfind(b" ") + 1 :], b.partition(b" ")[0]] for a, b in zip(lines, lines[1:])]


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each of ``BUCKETS``."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, across = Features(), np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            counts, pairs = Counter(), []
            for text in batch.column("text").to_pylist():
                lines = split_lines(text)
                counts.update(lines)
                pairs += _across(lines)
            across += np.bincount(features.of(pairs)[2], minlength=BUCKETS)
            yield _rows(line=[*counts], bucket=[None] * len(counts), n=[*counts.values()])
        held = np.flatnonzero(across)
        yield _rows(line=[None] * len(held), bucket=held, n=across[held])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = Features(), np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            known = batch.column("line").is_null().to_numpy(zero_copy_only=False)
            times = batch.column("n").to_numpy()
            np.add.at(total, batch.column("bucket").drop_null().to_numpy(), times[known])
            words, line, pairs, pair_line = features.of([x.split(b" ") for x in batch.column("line").drop_null().to_pylist()])
            own = times[~known]
            np.add.at(total, words, own[line])
            np.add.at(total, pairs, own[pair_line])
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    send_few_rows(texts.sparkSession)
    lines = texts.select("text").mapInArrow(cut, "line binary, bucket long, n long")
    distinct = lines.groupBy("line", "bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in distinct.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]  # as many rows as buckets, whatever the input
    return total


def _rows(line: list[bytes | None], bucket: object, n: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(line, pa.binary()), pa.array(bucket, pa.int64()), pa.array(n, pa.int64())],
                                      names=["line", "bucket", "n"])


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log-ratio of each bucket's share in the target and in the source, rounded down."""
    whole = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * whole[0] / ((s + 1) * whole[1])))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of each text's features, rounded down."""
    shared, features = documents.sparkSession.sparkContext.broadcast(gains), []

    def weigh(batch: pa.RecordBatch) -> dict[str, object]:
        if not features:
            features.append(Features())
        texts = [split_lines(text) for text in batch.column("text").to_pylist()]
        distinct = {line: k for k, line in enumerate({line for lines in texts for line in lines})}
        across = [pair for lines in texts for pair in _across(lines)]
        words, line, pairs, pair_line = features[0].of([x.split(b" ") for x in distinct])
        gain = np.zeros(len(distinct), np.int64)
        np.add.at(gain, line, shared.value[words])
        np.add.at(gain, pair_line, shared.value[pairs])
        n_words = np.bincount(line, minlength=len(distinct))
        ends = np.cumsum([0, *(max(0, len(lines) - 1) for lines in texts)])
        crossing = np.r_[0, np.cumsum(shared.value[features[0].of(across)[2]])]
        rows = []
        for k, lines in enumerate(texts):
            own = np.array([distinct[x] for x in lines], int)
            held = int(n_words[own].sum())
            total = int(gain[own].sum()) + int(crossing[ends[k + 1]] - crossing[ends[k]])
            count = max(0, 2 * held - 1)
            rows.append((held, count, total // count if count else 0))
        columns = [*zip(*rows)] or [(), (), ()]
        return {"doc_id": batch.column("doc_id"), **{name: pa.array(column, pa.int64()) for name, column in
                                                     zip(("n_words", "n_features", "weight"), columns)}}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), weigh,
                       "doc_id long, n_words long, n_features long, weight long")


def draw_documents(weighed: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
                   seed: int = SEED) -> DataFrame:
    """``weighed`` with ``score`` and ``rank``; rank is null for documents that are not drawn.

    Of the documents with at least ``least_words`` words the highest scores are drawn, so many
    ``percent`` of them, rounded down.  Equal scores go by ``doc_id``, null first.
    """
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
                     16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance))))
    ranked = with_rank(scored, "rank", F.col("n_words") < least_words, F.desc("score"), F.asc("doc_id"))
    drawn = ranked.where(F.col("n_words") >= least_words).count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resample(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``documents``.

    ``target`` has the ``text`` of the collection to resemble.  Null texts and texts without words have no
    features, weigh nothing and are never drawn; repeated rows count each, and other columns are not read.
    With an empty target the rarest features of the corpus weigh most.
    """
    gains = bucket_gains(feature_counts(documents), feature_counts(target))
    return draw_documents(weigh_documents(documents, gains))


def run_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
