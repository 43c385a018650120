"""Removal of passages that occur more than once in a corpus, to the byte.

Every string of ``LENGTH`` bytes is the beginning of a suffix, and a byte goes if it lies in the beginning of
two suffixes.  Sorting all suffixes would take several times the corpus in disk, so they are handled
in buckets, and most never enter one:

1. The smallest hash within each beginning is its anchor.  Equal beginnings have equal anchors at the
   same place, and neighbouring beginnings mostly share one, so a corpus has few of them.
2. Suffixes whose anchor occurs once are done.  The others are put into the bucket of their anchor,
   as the piece of text that they begin in.
3. Buckets are worked on one at a time, each in bounded memory.  A bucket of a very common anchor is
   divided; beginnings that its parts don't settle alone are then compared between the parts.

Equal texts are one text here until the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnos.llm.batches import map_batches, send_few_rows, small_batches
from limnos.session import checkpoint_dir
from limnos.sources.tables import read_table

#: Bytes of a repeated string.
LENGTH = 200
#: Bytes that an anchor's hash is taken over.
ANCHOR_BYTES = 64
#: Bytes of text hashed at once, few enough for a processor's cache; longer texts are cut into overlapping stretches.
STRETCH = 1 << 16
#: Pieces that one part of a bucket holds, and how many are compared at once where parts are smaller.
BUCKET_ROWS = 20_000
PIECES_AT_ONCE = 3000

_FACTOR = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 22) - 1)
_PART = 0x2545F4914F6CDD1D


def window_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place of ``text``, as far as it goes."""
    hashes, width, factor = (text + np.uint64(1)) * np.uint64(_FACTOR), 1, _FACTOR
    hashes ^= hashes >> np.uint64(32)
    while width < size:
        step = min(width, size - width)  # the last step overlaps
        factor = factor * _FACTOR % 2**64 | 1
        joined = hashes[: len(hashes) - step] * np.uint64(factor)
        joined += hashes[step:]
        joined ^= joined >> np.uint64(29)
        hashes, width = joined * np.uint64(0xBF58476D1CE4E5B9), width + step
    return hashes


class Anchors:
    """Anchors of all beginnings in a stretch of joined texts.

    ``first`` and ``last`` are the beginnings that an anchor stands for, ``place`` is its own place.
    """

    def __init__(self, text: np.ndarray, ends: np.ndarray):
        within = LENGTH - ANCHOR_BYTES + 1
        empty = np.empty(0, np.int64)
        self.key, self.place, self.first, self.last = np.empty(0, np.uint64), empty, empty, empty
        if len(text) < LENGTH:
            return
        hashes = window_hashes(text, ANCHOR_BYTES)
        # the place in the lower bits decides between equal hashes, and tells which was smallest
        least, width = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), 1
        while width < within:
            step = min(width, within - width)
            least, width = np.minimum(least[: len(least) - step], least[step:]), width + step
        whole = np.ones(len(least), bool)
        for end in ends[:-1].tolist():
            whole[max(0, end - LENGTH + 1) : end] = False  # these would reach into the next text
        begin = np.flatnonzero(whole)
        if not len(begin):
            return
        place = (least[begin] & _PLACE).astype(np.int64)
        new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        self.place, self.first, self.last = place[new], begin[new], begin[np.r_[new[1:], len(begin)] - 1]
        self.key = hashes[self.place]


def _stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts of bounded size: bytes, the number of each text, where it ends, and its offset in the whole."""
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for k, text in enumerate(texts):
        for start in range(0, max(1, len(text) - LENGTH + 1), STRETCH):
            part = text[start : start + STRETCH + LENGTH - 1]
            if held and size + len(part) > 2 * STRETCH:
                yield _joined(held)
                held, size = [], 0
            held.append((k, start, part))
            size += len(part)
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    numbers, offsets, parts = zip(*held)
    ends = np.cumsum([len(part) for part in parts])
    # offset of the text's first byte, seen from the start of the stretch
    return (np.frombuffer(b"".join(parts), np.uint8), np.array(numbers), ends,
            np.array(offsets) - np.r_[0, ends[:-1]])


def _anchor_rows(texts: DataFrame) -> DataFrame:
    """``key``, ``doc``, ``n_bytes`` and ``place`` of each anchor."""
    def find(batch: pa.RecordBatch) -> dict[str, object]:
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        for text, numbers, ends, offsets in _stretches(batch.column("bytes").to_pylist()):
            own = Anchors(text, ends)
            at = np.searchsorted(ends, own.place, "right")
            found.append((own.key, numbers[at], own.place + offsets[at]))
        key, number, place = (np.concatenate(x) for x in zip(*found))
        taken = lambda name: batch.column(name).take(pa.array(number))
        return {"key": pa.array(key.view(np.int64)), "doc": taken("doc"), "n_bytes": taken("n_bytes"), "place": pa.array(place)}

    return map_batches(texts, find, "key long, doc long, n_bytes long, place long")


def _pieces(texts: DataFrame) -> DataFrame:
    """The text around the anchors listed in ``anchors``: ``key``, ``part``, ``parts``, ``doc``, ``n_bytes``, ``start``, ``piece``."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            wanted = [{x["place"]: (x["part"], x["parts"]) for x in own} for own in batch.column("anchors").to_pylist()]
            docs, sizes = batch.column("doc").to_pylist(), batch.column("n_bytes").to_pylist()
            for text, numbers, ends, offsets in _stretches(batch.column("bytes").to_pylist()):
                own, rows, raw = Anchors(text, ends), [], text.tobytes()
                at = np.searchsorted(ends, own.place, "right")
                for key, place, first, last, k in zip(own.key.view(np.int64).tolist(), own.place.tolist(), own.first.tolist(),
                                                      own.last.tolist(), at.tolist()):
                    number, offset = int(numbers[k]), int(offsets[k])
                    if (part := wanted[number].get(place + offset)) is not None:
                        rows.append((key, *part, docs[number], sizes[number], first + offset, raw[first : last + LENGTH]))
                if rows:
                    *numbers_, piece = zip(*rows)
                    yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in numbers_), pa.array(piece, pa.binary())],
                                                     names=["key", "part", "parts", "doc", "n_bytes", "start", "piece"])

    return texts.mapInArrow(cut, "key long, part long, parts long, doc long, n_bytes long, start long, piece binary")


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Beginnings that occur twice in their part of a bucket, as runs; the others too where there are further parts.

    Rows come in order of ``key`` and ``part``.  A run has no ``gram``; other rows hold the hash of one beginning.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in small_batches(batches):
        held.append(batch)
        rows += batch.num_rows
        if rows < PIECES_AT_ONCE:
            continue
        whole = pa.Table.from_batches(held)
        key, part = whole.column("key").to_numpy(), whole.column("part").to_numpy()
        # the last part may go on in the next batch
        end = int(np.flatnonzero((key != key[-1]) | (part != part[-1]))[-1]) + 1 if (key[0], part[0]) != (key[-1], part[-1]) else 0
        if end:
            yield _settled(whole.slice(0, end))
        held, rows = whole.slice(end).to_batches(), whole.num_rows - end
    if held:
        yield _settled(pa.Table.from_batches(held))


def _settled(rows: pa.Table) -> pa.RecordBatch:
    pieces = rows.column("piece").to_pylist()
    begun = np.array([len(piece) - LENGTH + 1 for piece in pieces])
    text = np.frombuffer(b"".join(pieces), np.uint8)
    starts = np.r_[0, np.cumsum([len(piece) for piece in pieces])[:-1]]
    row = np.repeat(np.arange(len(pieces)), begun)
    place = np.arange(len(row)) - np.repeat(np.cumsum(begun) - begun, begun)
    grams = window_hashes(text, LENGTH)[starts[row] + place].view(np.int64)
    # equal beginnings in different parts of a bucket are kept apart here
    apart = grams + rows.column("part").to_numpy()[row] * _PART
    order = np.argsort(apart)
    same = np.r_[False, np.diff(apart[order]) == 0]
    twice = np.empty(len(row), bool)
    twice[order] = same | np.r_[same[1:], False]
    first = np.flatnonzero(twice & ~np.r_[False, twice[:-1] & (row[1:] == row[:-1])])
    last = np.flatnonzero(twice & ~np.r_[twice[1:] & (row[1:] == row[:-1]), False])
    # one row for each beginning of a divided bucket, so that its parts can be compared
    alone = np.sort(order[~same & (rows.column("parts").to_numpy()[row[order]] > 1)])
    at, until = np.r_[first, alone], np.r_[last, alone]
    own = lambda name: rows.column(name).to_numpy()[row[at]]
    return pa.RecordBatch.from_arrays(
        [pa.array(grams[at], mask=np.arange(len(at)) < len(first)), *map(pa.array, (
            own("key"), own("doc"), own("n_bytes"), own("start") + place[at], own("start") + place[until]))],
        names=["gram", "key", "doc", "n_bytes", "first", "last"])


def _without(batch: pa.RecordBatch) -> dict[str, object]:
    """Each text without what its runs of repeated beginnings cover."""
    found = []
    for text, copies, runs in zip(*(batch.column(name).to_pylist() for name in ("bytes", "copies", "runs"))):
        spans = [(0, len(text))] if copies > 1 and len(text) >= LENGTH else []
        for run in sorted((x["first"], x["last"]) for x in runs or [] if not spans or copies == 1):
            if spans and run[0] <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], run[1] + LENGTH)
            else:
                spans.append((run[0], run[1] + LENGTH))
        kept, end = hashlib.sha256(), 0
        for start, stop in spans:
            kept.update(text[end:start])
            end = stop
        kept.update(text[end:])
        found.append(([{"start": start, "end": stop} for start, stop in spans], kept.hexdigest()))
    spans, digests = zip(*found) if found else ((), ())
    return {"doc": batch.column("doc"), "n_bytes": batch.column("n_bytes"), "kept_sha256": pa.array(digests, pa.string()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}


def find_repeats(documents: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` and ``kept_sha256`` of each row of ``documents``.

    ``spans`` are the runs of bytes (``start``, and ``end`` after the last) that lie in a string of ``LENGTH``
    bytes which starts anywhere else too, in the same text or another; ``kept_sha256`` is taken over the other
    bytes.  Texts are read whole, as UTF-8.  Null texts are empty, and repeated rows are copies of each other.
    Other columns are not read.
    """
    checkpoint_dir(documents.sparkSession)
    send_few_rows(documents.sparkSession)
    name = ["doc", "n_bytes"]
    plain = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes")).select(
        "doc_id", F.xxhash64("bytes").alias("doc"), F.octet_length("bytes").cast("long").alias("n_bytes"), "bytes")
    # Distinct texts are shuffled once and read from there each time.  For that, all readers take all columns.
    texts = plain.groupBy(*name).agg(F.min("bytes").alias("bytes"), F.count(F.lit(1)).alias("copies"))

    anchors = _anchor_rows(texts)
    listed = (anchors.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")
              .withColumn("parts", F.ceil(F.col("n") / bucket_rows))
              .withColumn("part", F.pmod(F.xxhash64("doc", "place"), "parts"))
              .groupBy(*name).agg(F.collect_list(F.struct("place", "part", "parts")).alias("anchors")))
    pieces = _pieces(texts.join(listed, name).select(*texts.columns, "anchors"))
    settled = (pieces.repartition("key", "part").sortWithinPartitions("key", "part")
               .mapInArrow(_settle, "gram long, key long, doc long, n_bytes long, first long, last long"))
    # a beginning that its own part holds once can stand in another part of its bucket
    parts = Window.partitionBy("key", F.coalesce("gram", F.xxhash64("doc", "first")))
    runs = (settled.withColumn("n", F.count("gram").over(parts)).where("gram IS NULL OR n > 1")
            .groupBy(*name).agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    done = map_batches(texts.join(runs, name, "left").select(*texts.columns, "runs"), _without,
                       "doc long, n_bytes long, kept_sha256 string, spans array<struct<start:long,end:long>>")
    return plain.select("doc_id", *name).join(done, name).select("doc_id", "n_bytes", "spans", "kept_sha256")


def repeat_digests(found: DataFrame) -> DataFrame:
    """Number of removed bytes and of removed runs for each row that ``find_repeats`` gives."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def run_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without repeated passages."""
    return repeat_digests(find_repeats(read_table(spark, tables_dir, "documents")))
