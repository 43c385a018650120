"""Training documents that hold test items, also paraphrased or edited.

The seeds of a test item are its word triples: any three words in order within four, so that a word
changed, put in or taken out between them does no harm.  All documents are searched for them twice.
The first time only counts them, and the commonest seeds of each item are left out.  The second time,
places that hold enough of an item's rare seeds are aligned with it (Smith-Waterman over words), and
the share of the item that the alignment is worth is the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.batches import map_batches
from limnos.llm.shingles import WordHashes, sequence_hashes, split_words
from limnos.sources.tables import read_table

#: Where the second and third word of a seed stand after the first.
TRIPLES = ((1, 2), (1, 3), (2, 3))
#: Items with fewer words have pairs of neighbours as seeds, all of them, and one is enough.
LEAST_TRIPLE_WORDS = 10
#: One in so many seeds is left in every copy worth half of its item, unless the copy has a further
#: word put in after nearly each one.  Half as many may be left out, and as many must be found.
SEEDS_PER_LEFT = 8
#: Least share of an item's words that an alignment must be worth.
LEAST_SCORE = 0.5
#: Items that a task holds at once; more are handled in turns, each over all documents.
ITEMS_AT_ONCE = 20_000
#: Pairs of a place and an item that are held at once, unless a single document has more.
PAIRS_AT_ONCE = 2_000_000

#: Words of passages that are aligned at once.
WORDS_ALIGNED = 100_000

MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
NO_ITEM, NO_PASSAGE = np.uint64(0), np.uint64(1)


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of each row of words in ``items`` and ``passages``, and where in the passage it ends.

    Rows are filled up with ``NO_ITEM`` and ``NO_PASSAGE``, which match nothing.
    """
    steps = np.arange(passages.shape[1] + 1, dtype=np.float32) * np.float32(GAP)
    row, rows = np.zeros((len(passages), len(steps)), np.float32), np.arange(len(passages))
    best, end = np.zeros(len(passages), np.float32), np.zeros(len(passages), int)
    for word in items.T:
        fresh = np.maximum(row + np.float32(GAP), 0)
        fresh[:, 1:] = np.maximum(fresh[:, 1:], row[:, :-1] + np.where(passages == word[:, None], np.float32(MATCH), np.float32(MISMATCH)))
        # gaps along the passage: each place may continue from any before it
        row = np.maximum.accumulate(fresh - steps, axis=1) + steps
        at = row.argmax(1)
        better = row[rows, at] > best
        best, end = np.where(better, row[rows, at], best), np.where(better, at, end)
    return best, end


def triple_hashes(words: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each form of ``TRIPLES``, the hashes of all triples by first word, and the place of the last word.

    The hash tells the three words and their order, not how far apart they stand.
    """
    for second, third in TRIPLES:
        count = max(0, len(words) - third)
        three = np.stack([words[:count], words[second : second + count], words[third : third + count]], 1)
        yield sequence_hashes(three.reshape(-1), 3)[::3], third


class Seeds:
    """Items of a benchmark and their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        hashes = WordHashes()
        read = [(item, hashes.of(split_words(text))) for item, text in items]
        self.items = [(item, words) for item, words in read if len(words)]
        self.lengths = np.array([len(words) for _, words in self.items], int)
        grams = [np.unique(self._own(words)) for _, words in self.items]
        self.short = sorted({min(2, n) for n in self.lengths.tolist() if n < LEAST_TRIPLE_WORDS})
        owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        left = np.array([len(g) for g in grams], int) // SEEDS_PER_LEFT
        self.spare = np.where(self.lengths < LEAST_TRIPLE_WORDS, 0, left // 2)
        self.least = np.where(self.lengths < LEAST_TRIPLE_WORDS, 1, np.maximum(1, left - self.spare))
        self._index(np.concatenate([np.empty(0, np.uint64), *grams]), owners)

    @staticmethod
    def _own(words: np.ndarray) -> np.ndarray:
        if len(words) < LEAST_TRIPLE_WORDS:
            return sequence_hashes(words, min(2, len(words)))
        return np.concatenate([found for found, _ in triple_hashes(words)])

    def _index(self, grams: np.ndarray, owners: np.ndarray) -> None:
        order = np.argsort(grams, kind="stable")
        self.owners = owners[order].astype(np.int32)
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.near = np.zeros(1 << 24, bool)  # quickly tells most other n-grams apart
        self.near[self.grams & np.uint64(len(self.near) - 1)] = True

    def leave_out_common(self, found: np.ndarray) -> None:
        """Leave out the seeds of each item that documents hold most often; ``found`` counts each of ``grams``."""
        grams, found = np.repeat(self.grams, self.count), np.repeat(found, self.count)
        order = np.lexsort((-found, self.owners))
        owners = self.owners[order]
        place = np.arange(len(owners)) - np.searchsorted(owners, owners)
        rare = order[place >= self.spare[owners]]
        self._index(grams[rare], self.owners[rare])

    def found(self, words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the seeds in ``words`` and their places; ``texts`` tells which words share a text."""
        seeds, places = [np.empty(0, int)], [np.empty(0, int)]
        forms = [*triple_hashes(words), *((sequence_hashes(words, size), size - 1) for size in self.short)]
        for own, last in forms:
            at = np.flatnonzero(self.near[own & np.uint64(len(self.near) - 1)])
            at = at[texts[at] == texts[at + last]]
            if len(at):
                seed = np.minimum(np.searchsorted(self.grams, own[at]), len(self.grams) - 1)
                same = self.grams[seed] == own[at]
                seeds.append(seed[same])
                places.append(at[same])
        return np.concatenate(seeds), np.concatenate(places)

    def matches(self, words: np.ndarray, texts: np.ndarray, least_score: float) -> Iterator[tuple[int, int, float, int]]:
        """Text, item, score and end of the best alignment of each item that a text holds."""
        seeds, places = self.found(words, texts)
        order = np.argsort(places, kind="stable")
        seeds, places = seeds[order], places[order]
        pairs = np.cumsum(self.count[seeds])
        start = 0
        while start < len(seeds):
            before = pairs[start - 1] if start else 0
            stop = np.searchsorted(pairs, before + PAIRS_AT_ONCE, "right")
            if stop < len(seeds):  # whole texts only
                cut = np.searchsorted(texts[places], texts[places[stop]])
                stop = cut if cut > start else np.searchsorted(texts[places], texts[places[start]], "right")
            yield from self._matches(seeds[start:stop], places[start:stop], words, texts, least_score)
            start = stop

    def _matches(self, seeds: np.ndarray, places: np.ndarray, words: np.ndarray, texts: np.ndarray,
                 least_score: float) -> Iterator[tuple[int, int, float, int]]:
        counts = self.count[seeds]
        skipped = np.repeat(self.first[seeds] - np.cumsum(counts) + counts, counts)
        owners, places = self.owners[np.arange(counts.sum()) + skipped], np.repeat(places, counts)
        order = np.argsort(owners, kind="stable")  # places are in order already
        owners, places = owners[order], places[order]
        # a copy is at most twice as long as its item, and holds enough seeds from its first one on
        last = np.arange(len(owners)) + self.least[owners] - 1
        inside = np.minimum(last, len(owners) - 1)
        enough = ((last < len(owners)) & (owners[inside] == owners) & (texts[places[inside]] == texts[places])
                  & (places[inside] - places <= 2 * self.lengths[owners]))
        yield from self._aligned(owners[enough], places[enough], words, texts, least_score)

    def _aligned(self, owners: np.ndarray, places: np.ndarray, words: np.ndarray, texts: np.ndarray,
                 least_score: float) -> Iterator[tuple[int, int, float, int]]:
        """The same for copies of the items ``owners`` whose first seeds stand at ``places``, both in order."""
        width = 2 * self.lengths[owners]
        begin, text = places // width * width, texts[places]
        fresh = np.ones(len(owners), bool)  # copies that begin close together share an alignment
        fresh[1:] = (owners[1:] != owners[:-1]) | (begin[1:] != begin[:-1]) | (text[1:] != text[:-1])
        owners, begin, width, text = owners[fresh], begin[fresh], width[fresh], text[fresh]
        first = np.searchsorted(texts, text)
        start, stop = np.maximum(first, begin - width), np.minimum(np.searchsorted(texts, text, "right"), begin + 2 * width)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        order, done = np.argsort(-width, kind="stable"), 0
        while done < len(order):
            some = order[done : done + max(1, WORDS_ALIGNED // int(3 * width[order[done]]))]
            done += len(some)
            items = np.full((len(some), self.lengths[owners[some]].max()), NO_ITEM)
            for row, owner in zip(items, owners[some].tolist()):
                row[: self.lengths[owner]] = self.items[owner][1]
            at = start[some, None] + np.arange((stop - start)[some].max())
            scores, ends = align(items, np.where(at < stop[some, None], words[np.minimum(at, len(words) - 1)], NO_PASSAGE))
            scores = scores / self.lengths[owners[some]]
            ends += (start - first)[some]
            for k in np.flatnonzero(scores >= least_score).tolist():
                key = int(text[some[k]]), int(owners[some[k]])
                best[key] = max(best.get(key, (0.0, 0)), (float(scores[k]), int(ends[k])))
        for (row, owner), (score, end) in best.items():
            yield row, self.items[owner][0], score, end


def find_contamination(documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE,
                       items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``end_word`` of each test item in each document.

    The score is the worth of the best alignment by the item's length: 1 for an exact copy, less
    by 1.5 words for each word changed.  Whole documents are searched.  Items and documents without
    words match nothing; repeated rows give repeated matches, and other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    spark, parts = documents.sparkSession, []
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    turns = -(-items.count() // items_at_once)
    for turn in range(turns):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn) if turns > 1 else items
        seeds = Seeds([(row["item_id"], row["text"]) for row in own.collect()])
        seeds.leave_out_common(_counted(texts, spark.sparkContext.broadcast(seeds), len(seeds.grams)))
        parts.append(_aligned(texts, spark.sparkContext.broadcast(seeds), least_score))
    if not parts:
        return spark.createDataFrame([], "doc_id long, item_id long, score double, end_word long")
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def _words(batch: pa.RecordBatch, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts one after the other, and the row of each."""
    each = [hashes.of(split_words(text)) for text in batch.column("text").to_pylist()]
    return np.concatenate([np.empty(0, np.uint64), *each]), np.repeat(np.arange(len(each)), [len(words) for words in each])


def _counted(texts: DataFrame, shared: Broadcast[Seeds], size: int) -> np.ndarray:
    """How often all documents hold each seed."""
    hashes = WordHashes()

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        seeds, found = np.unique(shared.value.found(*_words(batch, hashes))[0], return_counts=True)
        return {"seed": pa.array(seeds, pa.int64()), "found": pa.array(found, pa.int64())}

    rows = map_batches(texts, count, "seed long, found long").groupBy("seed").agg(F.sum("found").alias("found")).toPandas()
    whole = np.zeros(size, np.int64)
    whole[rows["seed"].to_numpy(np.int64)] = rows["found"].to_numpy(np.int64)
    return whole


def _aligned(texts: DataFrame, shared: Broadcast[Seeds], least_score: float) -> DataFrame:
    hashes = WordHashes()

    def search(batch: pa.RecordBatch) -> dict[str, object]:
        ids = batch.column("doc_id").to_pylist()
        found = [(ids[text], *match) for text, *match in shared.value.matches(*_words(batch, hashes), least_score)]
        columns = [*zip(*found)] or [(), (), (), ()]
        types = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
        return {name: pa.array(column, kind) for name, column, kind in
                zip(("doc_id", "item_id", "score", "end_word"), columns, types)}

    return map_batches(texts, search, "doc_id long, item_id long, score double, end_word long")


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in every document."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
