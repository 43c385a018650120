"""The trie of all conversations: which of them begin with the same turns.

A node is a distinct sequence of first turns.  Most conversations soon go their own way, and from there on
every node has one member.  A count-min sketch of all prefixes finds these tails: its estimates are never
too low, so an estimate of one proves that a prefix is held by a single conversation.  Nodes of tails are
made on the spot.  Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from limnos.session import checkpoint_dir

#: Rows of the sketch; each has its own hash of a prefix.
SKETCH_ROWS = 2
#: Cells of a sketch row: four for each prefix, so many at most.  A full sketch proves fewer tails, and
#: more prefixes are shuffled; results stay the same.
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 25
#: Cells that one row of the merged sketch holds.
SLICE = 1 << 16

#: Two hashes name a prefix.
_KEY = ["depth", "a", "b"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth from 0: ``conv_id``, ``depth``, ``chars``, ``a``, ``b`` and ``n_turns``.

    ``a`` and ``b`` name the first ``depth`` turns; ``chars`` is the length of the last one's text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    plain = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = plain.withColumn("depth", F.row_number().over(order).cast("long"))
    each = lambda seed: F.xxhash64(F.lit(seed), "depth", "role", "text")
    hashed = placed.select("conv_id", "depth", F.length("text").cast("long").alias("chars"), each(1).alias("a"), each(2).alias("b"))
    path = Window.partitionBy("conv_id").orderBy("depth")
    roots = conversations.where("conv_id IS NOT NULL").select("conv_id").union(plain.select("conv_id")).distinct().select(
        "conv_id", *(F.lit(0).cast("long").alias(name) for name in ("depth", "chars", "a", "b")))
    return (roots.union(hashed)
            .withColumns({name: F.bit_xor(name).over(path) for name in ("a", "b")})
            .withColumn("n_turns", F.max("depth").over(Window.partitionBy("conv_id"))))


def _cells(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """The cell of each prefix in each row of the sketch."""
    return [(batch.column(name).to_numpy().view(np.uint64) % np.uint64(width)).astype(np.int64) for name in ("a", "b")]


def _sketch(prefixes: DataFrame, width: int) -> np.ndarray:
    """For each cell whether more than one prefix was counted there.

    Tasks count up to two; slices of their counts are added up by cell, so what is gathered has the
    size of the sketch, however many tasks there are.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SKETCH_ROWS, width), np.uint8)
        for batch in batches:
            for row, cells in zip(counts, _cells(batch, width)):
                held, times = np.unique(cells, return_counts=True)
                row[held] = np.minimum(2, row[held] + np.minimum(2, times))
        yield from _slices({k: part for k, part in enumerate(counts.reshape(-1, SLICE)) if part.any()})

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                own = np.frombuffer(part.as_py(), np.uint8)
                merged[k] = np.minimum(2, merged[k] + own) if k in merged else own
        yield from _slices({k: np.packbits(part > 1) for k, part in merged.items()})

    schema = "slice long, counts binary"
    shared = np.zeros((SKETCH_ROWS * width // SLICE, SLICE // 8), np.uint8)
    for row in prefixes.select("a", "b").mapInArrow(count, schema).repartition("slice").mapInArrow(merge, schema).toLocalIterator():
        shared[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return shared.reshape(SKETCH_ROWS, -1)


def _slices(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for k, part in parts.items():
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([part.tobytes()], pa.binary())], names=["slice", "counts"])


def mark_tails(prefixes: DataFrame, most_cells: int = MOST_CELLS) -> DataFrame:
    """``prefixes`` with ``alone``: whether a prefix, from 1 turn on, is proven to have one member.

    What follows a proven prefix has one member too.
    """
    width = LEAST_CELLS
    wanted = 4 * prefixes.count()
    while width < min(wanted, most_cells):
        width *= 2
    turns = prefixes.where("depth > 0")
    shared = prefixes.sparkSession.sparkContext.broadcast(_sketch(turns, width))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone = np.zeros(batch.num_rows, bool)
            for row, cells in zip(shared.value, _cells(batch, width)):
                alone |= (row[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1) == 0
            yield batch.append_column("alone", pa.array(alone & (batch.column("depth").to_numpy() > 0)))

    marked = prefixes.mapInArrow(mark, StructType([*prefixes.schema, StructField("alone", BooleanType())]))
    before = Window.partitionBy("conv_id").orderBy("depth")
    return marked.withColumn("alone", F.max("alone").over(before))


def _digest_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: SHA-256 of the sorted ids that end there, joined by commas.

    Ids stream through in order, so no task holds those of a node at once.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, made = None, None
        for batch in batches:
            done = []
            for *key, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if key != node:
                    if made:
                        done.append((*node, made.hexdigest()))
                    node, made = key, hashlib.sha256(str(conv_id).encode())
                else:
                    made.update(f",{conv_id}".encode())
            yield _digests(done)
        yield _digests([(*node, made.hexdigest())] if made else [])

    return (ends.select(*_KEY, "conv_id").repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string"))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = [*zip(*rows)] or [()] * 4
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                      names=[*_KEY, "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame, most_cells: int = MOST_CELLS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists every ``conv_id``, also of
    those without turns.  Turns go by ``turn``, null first, then by role and text.  A null role or text is an empty
    one, and rows without ``conv_id`` belong to no conversation.  Without conversations there are no rows.

    * ``conv_id``: the node's smallest member; ``depth``: its number of turns; ``parent_conv_id``: the smallest
      member of its parent (root: null)
    * ``n_convs``, ``n_children``, ``n_leaves``: members, children, and childless nodes in its subtree
    * ``saved_tokens``: over its subtree, characters of each node's last text times its further members
    * ``ends_sha256``: digest of the ids that end here, ascending, joined by commas
    """
    checkpoint_dir(turns.sparkSession)
    # read several times below; these rows hold no texts
    prefixes = conversation_prefixes(turns, conversations).checkpoint()
    marked = mark_tails(prefixes, most_cells).checkpoint()

    nodes = (marked.where("NOT alone").groupBy(*_KEY)
             .agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("first"), F.max("n_turns").alias("longest")))
    path, below = Window.partitionBy("conv_id").orderBy("depth"), Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    # each node is counted by its smallest member, for all nodes above it
    counted = F.col("conv_id") == F.col("first")
    shared = (marked.where("NOT alone").join(nodes, _KEY)
              .withColumns({"own": counted.cast("long"),
                            "leaf": (counted & (F.col("longest") == F.col("depth"))).cast("long"),
                            "saved": F.when(counted, (F.col("n_convs") - 1) * F.col("chars")).otherwise(F.lit(0))})
              .withColumns({"deepest": F.max("depth").over(Window.partitionBy("conv_id")),
                            "parent": F.lag("first").over(path), "child": F.lead("own").over(path),
                            "leaves": F.sum("leaf").over(below), "saved": F.sum("saved").over(below)}))
    tail = (F.col("deepest") < F.col("n_turns")).cast("long")
    grouped = shared.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.coalesce("child", tail)).alias("n_children"), F.sum(F.col("leaves") + tail).alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
    ends = _digest_ends(marked.where("NOT alone AND depth = n_turns"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = grouped.join(ends, _KEY, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

    # the first node of a tail hangs below a shared one, whose smallest member is known there
    hung = shared.where("depth = deepest AND depth < n_turns").select("conv_id", (F.col("depth") + 1).alias("depth"), "first")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    last = F.col("depth") == F.col("n_turns")
    tails = marked.where("alone").join(hung, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("first", "conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        F.when(last, none).otherwise(one).alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens"),
        F.sha2(F.when(last, F.col("conv_id").cast("string")).otherwise(F.lit("")), 256).alias("ends_sha256"))
    return whole.select(columns).union(tails.select(columns))
