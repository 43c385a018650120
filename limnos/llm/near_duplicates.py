"""Exact join of documents whose sets of word sequences are nearly equal.

The distance of two documents is the Jaccard distance of their shingle sets, which is a metric.
Most documents are as far apart as can be, so the space is first divided into regions that can hold
close documents at all:

1. Documents with one and the same set are a class; everything else works on classes.
2. The rarest shingles of a class are its anchors: so many that two classes within the radius
   share one.  Each anchor is the pivot of a region, and a class is replicated to all regions that
   its radius reaches.
3. Within a region classes are joined by the Ruzicka distance of small histograms of their sets.
   It is a metric too and never larger than the Jaccard distance, so no link is lost.
4. What hangs together so far is a region of close documents.  It is joined by the Jaccard distance
   itself, with documents as pivots and triangle-inequality windows between them (``metric_join``).
   Large regions are joined in parts that share some pivots.  Most close documents then hang together
   already; only those outside the largest group are compared with the other parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.batches import map_batches, send_few_rows, small_batches
from limnos.llm.components import connected_components
from limnos.llm.metric_join import link_within
from limnos.llm.shingles import WordHashes, sequence_hashes, split_words
from limnos.operators.joins import likely_matches
from limnos.session import checkpoint_dir
from limnos.sources.tables import read_table

SHINGLE_WORDS = 3
#: Least similarity of linked documents, in percent.
SIMILARITY = 90
#: Shingles are counted together by their first 16 bits: enough to tell the common ones.
COUNTED_BITS = 16
BINS = 128
FULL = 2**16 - 1
#: Documents of a region that are joined in one task, and their shingles; larger regions are divided.
REGION_ROWS = 2000
REGION_SHINGLES = 16_000_000
#: Bins that tell the long documents of a region apart before their whole sets are compared, and the bytes
#: of text from which on this is worth it.
FINE_BINS = 2048
FINE_BYTES = 4 << 20
#: Larger regions are divided without looking at fine histograms, which one task compares.
FINE_ROWS = 20_000
#: Documents of a divided region that all its parts have in common.
SHARED_PIVOTS = 32


def shingle_set(words: list[bytes], hashes: WordHashes, size: int) -> np.ndarray:
    """Distinct hashed runs of ``size`` words, sorted; all words as one run where there are fewer."""
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(sequence_hashes(hashes.of(words), size)) if len(words) >= size else np.array(
        [xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """Number of shingles in all ``texts`` by their first bits."""
    buckets = 1 << COUNTED_BITS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(buckets, np.int64)
        for batch in small_batches(batches):
            for text in batch.column("text").to_pylist():
                own = sequence_hashes(hashes.of(split_words(text)), size)
                counts += np.bincount((own >> np.uint64(64 - COUNTED_BITS)).astype(np.int64), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # as many as buckets, whatever the input
        total[row["bucket"]] = row["n"]
    return total


def _describe(texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Size, identity, anchors and histogram of each document's shingle set."""
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, size))
    hashes = WordHashes()

    def describe(batch: pa.RecordBatch) -> dict[str, object]:
        order, rows = counts.value, []
        for text in batch.column("text").to_pylist():
            own = shingle_set(split_words(text), hashes, size)
            n = len(own)
            # a linked set shares all but so many, hence one of the first that many and one more
            anchors = n - -(-similarity * n // 100) + 1 if n else 0
            # a set that can't lose or gain one shingle and stay linked has no other close to it
            if n * 100 < similarity * (n + 1):
                anchors = 0
            first = np.lexsort((own, order[(own >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)]))[:anchors]
            bins = np.minimum(np.bincount((own % np.uint64(BINS)).astype(np.int64), minlength=BINS), FULL)
            rows.append((n, xxhash.xxh3_128_digest(own.tobytes()), own[first].astype(np.int64), bins.astype(np.uint16).tobytes()))
        n, identity, anchors, bins = zip(*rows) if rows else ((), (), (), ())
        return {"doc_id": batch.column("doc_id"), "n_shingles": pa.array(n, pa.int64()),
                "identity": pa.array(identity, pa.binary()), "anchors": pa.array(anchors, pa.list_(pa.int64())),
                "bins": pa.array(bins, pa.binary())}

    return map_batches(texts, describe, "doc_id long, n_shingles long, identity binary, anchors array<long>, bins binary")


def _bin_distances(bins: np.ndarray, one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Ruzicka distances between rows of ``bins``; 0 where a bin is full and can't tell."""
    a, b = bins[one], bins[others]
    low, high = np.minimum(a, b).sum(-1, dtype=np.int64), np.maximum(a, b)
    return np.where(high.max(-1) == FULL, 0.0, 1 - low / np.maximum(1, high.sum(-1, dtype=np.int64)))


def _link_regions(regions: DataFrame, radius: float) -> DataFrame:
    """Pairs of classes that connect what is close by histogram in each region."""
    def links(anchor: np.ndarray, rep: np.ndarray, bins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        sizes = np.diff(np.r_[starts, len(anchor)])
        small = np.repeat(sizes <= 8, sizes)
        for step in range(1, 8):  # all pairs of small regions, side by side
            at = np.flatnonzero((anchor[step:] == anchor[:-step]) & small[step:]) if len(anchor) > step else []
            if len(at):
                at = at[_bin_distances(bins, at, at + step) <= radius + 1e-9]
                yield rep[at], rep[at + step]
        for start, size in zip(starts[sizes > 8].tolist(), sizes[sizes > 8].tolist()):
            own = bins[start : start + size]
            first = link_within(size, lambda one, others: _bin_distances(own, np.array([one]), others), radius)
            yield rep[start : start + size], rep[start : start + size][first]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _and_end(batches):
            if batch is not None:
                own = (batch.column("anchor").to_numpy(), batch.column("rep").to_numpy(),
                       np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint16).reshape(-1, BINS))
                held = own if held is None else tuple(map(np.concatenate, zip(held, own)))
            if held is None or not len(held[0]):
                continue
            # the last region may go on in the next batch
            end = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))
            pairs = [np.stack([a, b]) for a, b in links(*(x[:end] for x in held))] if end else []
            held = tuple(x[end:] for x in held)
            if pairs:
                a, b = np.unique(np.sort(np.concatenate(pairs, axis=1), axis=0), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return (regions.repartition("anchor").sortWithinPartitions("anchor", "rep")
            .mapInArrow(run, "a long, b long"))


def _and_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def _fine_bins(own: np.ndarray) -> np.ndarray:
    return np.minimum(np.bincount((own % np.uint64(FINE_BINS)).astype(np.int64), minlength=FINE_BINS), FULL).astype(np.uint16)


def _link_bins(bins: np.ndarray, sizes: np.ndarray, radius: float) -> np.ndarray:
    """For each set the first one that it hangs together with by fine histograms."""
    def distances(one: int, others: np.ndarray) -> np.ndarray:
        # sets of such different sizes are further apart than any window reaches
        away = 1 - np.minimum(sizes[one], sizes[others]) / np.maximum(sizes[one], sizes[others])
        alike = np.flatnonzero(away <= 2 * radius + 1e-6)
        away[alike] = _bin_distances(bins, np.array([one]), others[alike])
        return away

    return np.array(link_within(len(bins), distances, radius))


def _tell_apart(members: DataFrame, size: int, radius: float) -> DataFrame:
    """``members`` in the smaller regions that fine histograms leave; those without company are dropped."""
    hashes = WordHashes()

    def describe(batch: pa.RecordBatch) -> dict[str, object]:
        bins = [_fine_bins(shingle_set(split_words(text), hashes, size)).tobytes() for text in batch.column("text").to_pylist()]
        return {**{name: batch.column(name) for name in ("region", "rep", "n_shingles")}, "bins": pa.array(bins, pa.binary())}

    def split(region: pa.Table) -> pa.Table:
        bins = np.frombuffer(b"".join(region.column("bins").to_pylist()), np.uint16).reshape(-1, FINE_BINS)
        first = _link_bins(bins, region.column("n_shingles").to_numpy(), radius)
        company = np.bincount(first, minlength=len(first))[first] > 1
        rep = region.column("rep").to_numpy()
        return pa.table({"rep": rep[company], "region": rep[first][company], "n_shingles": region.column("n_shingles").to_numpy()[company]})

    described = map_batches(members, describe, "region long, rep long, n_shingles long, bins binary")
    return described.groupBy("region").applyInArrow(split, "rep long, region long, n_shingles long")


def _join_sets(close: DataFrame, size: int, radius: float) -> DataFrame:
    """``rep`` and ``component`` of documents, joined by Jaccard distance within each region, part and turn."""
    def join(region: pa.Table) -> pa.Table:
        order = np.argsort(region.column("rep").to_numpy())
        rep, texts, hashes = region.column("rep").to_numpy()[order], region.column("text"), WordHashes()
        own_set = lambda k: shingle_set(split_words(texts[int(order[k])].as_py()), hashes, size)
        every = np.arange(len(rep))
        first, groups = every.copy(), [every]
        if region.nbytes > FINE_BYTES:
            sizes, bins = zip(*((len(own), _fine_bins(own)) for own in map(own_set, every.tolist())))
            near = _link_bins(np.stack(bins), np.array(sizes), radius)
            order_near = np.argsort(near, kind="stable")
            groups = np.split(order_near, np.flatnonzero(np.diff(near[order_near])) + 1)
        for members in groups:  # only the sets of one group are held at a time
            first[members] = members[link_sets([own_set(k) for k in members.tolist()])]
        return pa.table({"rep": rep, "component": rep[first]})

    def link_sets(sets: list[np.ndarray]) -> list[int]:
        sizes = np.array([len(own) for own in sets])
        distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.r_[0, np.cumsum(sizes)]
        marked = np.zeros(len(distinct), bool)

        def distances(one: int, others: np.ndarray) -> np.ndarray:
            own = places[starts[one] : starts[one + 1]]
            marked[own] = True
            shared = np.array([np.count_nonzero(marked[places[starts[k] : starts[k + 1]]]) for k in others.tolist()])
            marked[own] = False
            return 1 - shared / (sizes[one] + sizes[others] - shared)

        return link_within(len(sets), distances, radius)

    return close.groupBy("region", "part", "turn").applyInArrow(join, "rep long, component long")


def _join_regions(texts: DataFrame, close: DataFrame, size: int, radius: float, region_rows: int,
                  fine_rows: int = FINE_ROWS) -> DataFrame:
    """``rep`` and ``component`` of the documents in ``close``, whatever the size of their regions."""
    def join(members: DataFrame) -> DataFrame:
        return _join_sets(members.distinct().join(texts, "rep"), size, radius)

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def loads() -> Column:
        """How many tasks it takes to hold these documents."""
        return F.ceil(F.greatest(F.count(F.lit(1)) / region_rows, F.sum("n_shingles") / REGION_SHINGLES))

    def too_large(frame: DataFrame) -> DataFrame:
        return frame.groupBy("region").agg(F.count(F.lit(1)).alias("n"), loads().alias("parts")).where("parts > 1").checkpoint()

    # long documents look alike in few bins, which makes regions of many that aren't close at all
    wide = too_large(close).where(F.col("n") <= fine_rows)
    if not wide.isEmpty():
        apart = _tell_apart(close.join(wide.select("region"), "region").join(texts, "rep"), size, radius)
        close = close.select("rep", "region", "n_shingles").join(wide, "region", "left_anti").unionByName(apart).checkpoint()
    sizes = too_large(close)
    none = F.lit(0).cast("long")
    small = join(close.join(sizes, "region", "left_anti").select("region", "rep", none.alias("part"), none.alias("turn")))
    if sizes.isEmpty():
        return small
    large = (close.join(sizes, "region")
             .withColumn("part", F.pmod(F.xxhash64("rep"), "parts")).checkpoint())
    pivots = large.where(F.pmod(F.xxhash64("rep", F.lit("pivot")), "n") < SHARED_PIVOTS)
    first = join(large.select("region", "rep", "part", none.alias("turn")).union(
        pivots.select("region", "rep", each("parts"), none))).checkpoint()
    edges = first.select(F.col("rep").alias("a"), F.col("component").alias("b"))
    grouped = large.join(connected_components(edges).withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    largest = (grouped.groupBy("region", "component").agg(F.count(F.lit(1)).alias("held"))
               .groupBy("region").agg(F.max_by("component", F.struct("held", "component")).alias("largest")))
    others = grouped.join(largest, "region").where("component <> largest").select(
        "region", "rep", "parts", "n_shingles").checkpoint()
    turns = others.groupBy("region").agg(loads().alias("turns"))
    # every other document meets every part once, as many at a time as a part has
    second = join(
        others.join(turns, "region").select("region", "rep", each("parts").alias("part"),
                                            F.pmod(F.xxhash64("rep", F.lit("turn")), "turns").alias("turn"))
        .union(large.join(turns, "region").select("region", "rep", "part", each("turns"))))
    united = connected_components(edges.union(second.select("rep", "component"))).withColumnRenamed("node", "rep")
    return small.union(large.select("rep").join(united, "rep", "left").select("rep", F.coalesce("component", "rep")))


def link_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         similarity: int = SIMILARITY, region_rows: int = REGION_ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``documents``.

    Words are lower-cased (A-Z) and stand between ASCII white space; a text with fewer words than
    ``shingle_words`` is one shingle.  Documents are linked where 100 times the common shingles are
    at least ``similarity`` times those of either, and ``component_id`` is the smallest ``doc_id``
    that links lead to.  Null and empty texts have no shingles and no links.  Repeated rows are kept
    and linked; other columns are not read.
    """
    checkpoint_dir(documents.sparkSession)  # sets one where the session has none
    send_few_rows(documents.sparkSession)
    radius = 1 - similarity / 100
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    described = _describe(texts, shingle_words, similarity).checkpoint()
    classes = (described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("identity").agg(
        F.min("doc_id").alias("rep")))
    anchored = (described.where(F.size("anchors") > 0)
                .join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("rep"), "anchors", "bins", "n_shingles"))
    anchors = anchored.select("rep", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    regions = anchors.join(shared, "anchor").join(anchored.select("rep", "bins"), "rep")
    close = connected_components(_link_regions(regions, radius)).select(
        F.col("node").alias("rep"), F.col("component").alias("region")).join(anchored.select("rep", "n_shingles"), "rep").checkpoint()
    reps = close.select(F.col("rep").alias("doc_id"))
    single = (likely_matches(texts, reps, ["doc_id"]).join(reps, "doc_id", "left_semi").dropDuplicates(["doc_id"])
              .select(F.col("doc_id").alias("rep"), "text"))
    linked = _join_regions(single, close, shingle_words, radius, region_rows)
    groups = classes.join(linked, "rep", "left").select("identity", F.coalesce("component", "rep").alias("component"))
    return described.join(groups, "identity", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal documents among all documents."""
    return link_near_duplicates(read_table(spark, tables_dir, "documents"))
