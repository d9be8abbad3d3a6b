"""Near-duplicate documents: banded MinHash candidates, tested in sequence, confirmed exactly.

Each distinct set of word shingles gets a signature whose bands name buckets,
as many as leave a pair just at the threshold without a common bucket with a
probability of at most ``MISS``.
Instead of all pairs, a bucket proposes each member with one leader, and later
every member of a bucket with its leader where their components still differ.
What then remains apart in a bucket is compared in blocks of bounded size that
report only links between components.

A proposed pair compares its signatures batch by batch and is given up as soon
as the posterior probability of reaching the threshold falls below ``MISS``.
Survivors are confirmed on their full shingle sets.

Defined results: a text without words has no shingles and is linked with
nothing; equal sets are one group whatever their number; repeated rows and
repeated ids each get a row; rows without an id take part, and a group with no
id at all has none; an empty table gives an empty result; further columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.arrays import mix, runs_of, slices, split_words
from rillflow.llm.components import components
from rillflow.llm.storage import stored

ROWS = 5
BATCH = 10
BLOCK = 256
MISS = 1e-7


def bands_for(threshold: float, miss: float = MISS) -> int:
    """The bands with which a pair just at ``threshold`` shares no bucket with a probability of at most ``miss``."""
    return ceil(log(miss) / log(1 - threshold ** ROWS)) if threshold < 1 else 1


def hash_functions(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of the hash functions of all bands."""
    seeds = mix(np.arange(1, 2 * bands * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
    return seeds[0] | np.uint32(1), seeds[1]


def signature(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The minimum of each hash function over a set of shingles."""
    factors, shifts = functions
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, (low[i:i + 1024, None] * factors + shifts).min(axis=0), out=least)
    return least


def _signatures(size: int, bands_each: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    functions = hash_functions(bands_each)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = split_words(rows.column("text"))
            counts, keys, signatures, bands = [], [], [], []
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                shingles = np.unique(runs_of(words.hashes[a:b], size))
                least = signature(shingles, functions)
                counts.append(len(shingles))
                keys.append(int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else None)
                signatures.append(least.tobytes())
                bands.append(runs_of_bands(least) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "set_key", "signature", "bands"])
    return run


def runs_of_bands(least: np.ndarray) -> np.ndarray:
    """One number per band that names the bucket."""
    total = np.arange(len(least) // ROWS, dtype=np.uint64)
    for column in least.astype(np.uint64).reshape(-1, ROWS).T:
        total = mix(total + column)
    return total.astype(np.int64)


def fewest_matches(threshold: float, miss: float = MISS) -> list[int]:
    """After each batch, the matches below which a pair is given up.

    With a flat prior, the similarity after ``m`` matches in ``n`` places
    reaches the threshold with the probability that ``n + 1`` draws of that
    chance give at most ``m`` hits.
    """
    bounds = []
    for n in range(BATCH, bands_for(threshold, miss) * ROWS + 1, BATCH):
        m, reach = 0, (1 - threshold) ** (n + 1)
        while reach < miss:
            m += 1
            reach += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        bounds.append(m)
    return bounds


def _compare_signatures(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    bounds, width = fewest_matches(threshold), bands_for(threshold) * ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, width) for c in ("left", "right"))
            alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for k, bound in enumerate(bounds):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
                alive, matches = alive[matches >= bound], matches[matches >= bound]
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return run


def _confirm(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shingles(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        return [np.unique(runs_of(words.hashes[a:b], size)) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "left"):
            linked = []
            for one, other in zip(shingles(rows.column("left")), shingles(rows.column("right"))):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def _join_components(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that join components within one block, found without writing out its pairs."""
    bounds, functions = fewest_matches(percent / 100), hash_functions(bands_for(percent / 100))

    def run(block: pa.Table) -> pa.Table:
        words = split_words(block.column("text").combine_chunks())
        sets = [np.unique(runs_of(words.hashes[a:b], size)) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
        signatures = np.array([signature(x, functions) for x in sets])
        sizes = np.array([len(x) for x in sets])
        part, root, keys = (block.column(c).to_numpy().copy() for c in ("part", "root", "set_key"))
        across = block.column("low")[0] != block.column("high")[0]
        linked = []
        for i in range(len(sets)):
            near = np.flatnonzero((root != root[i]) & (part != part[i] if across else np.arange(len(sets)) > i))
            matches = np.zeros(len(near), np.int64)
            for k, bound in enumerate(bounds):
                columns = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches + (signatures[near, columns] == signatures[i, columns]).sum(axis=1)
                near, matches = near[matches >= bound], matches[matches >= bound]
            if not len(near):
                continue
            every = np.concatenate([sets[j] for j in near.tolist()])
            at = np.minimum(np.searchsorted(sets[i], every), sizes[i] - 1)
            shared = np.add.reduceat((sets[i][at] == every).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            for j in near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)].tolist():
                if root[i] != root[j]:
                    linked.append((int(keys[i]), int(keys[j])))
                    root[root == root[j]] = root[i]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*linked) if linked else [[], []])], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_hash`` for every row.

    Documents are linked when ``100 * shared shingles >= percent * all
    shingles`` of both.  ``component_id`` is the smallest id reachable over
    links, and the document that carries it is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    rows = stored(texts.select("doc_id", "text_hash", "text").mapInArrow(
        _signatures(size, bands_for(percent / 100)), "doc_id long, text_hash long, n_shingles long, set_key long, signature binary, bands array<long>"), "signatures")
    sets = stored(rows.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("source"), F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"),
        F.first("bands").alias("bands")), "shingle-sets")
    members = sets.select("set_key", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    # A set with many bucket mates is close to the middle of its group, so most others link with it.
    mates = members.groupBy("set_key").agg(F.sum("n").alias("mates"))
    members = stored(members.select("bucket", "set_key").join(mates, "set_key"), "bucket-members")
    leaders = stored(members.groupBy("bucket").agg(F.max(F.struct("mates", "set_key")).alias("leader")), "leaders")

    def texts_of(keys: DataFrame) -> DataFrame:
        """``set_key, text``: one text for each wanted set."""
        source = keys.join(sets.select("set_key", "source.doc_id", "source.text_hash"), "set_key")
        found = texts.join(source, (texts.doc_id.eqNullSafe(source.doc_id)) & (texts.text_hash == source.text_hash))
        return found.select("set_key", "text")

    def confirmed(pairs: DataFrame) -> DataFrame:
        signatures = sets.select("set_key", "signature")
        close = stored(pairs.join(signatures.toDF("a", "left"), "a").join(signatures.toDF("b", "right"), "b")
                       .select("a", "b", "left", "right").mapInArrow(_compare_signatures(percent / 100), "a long, b long"), "candidates")
        found = texts_of(close.select(F.col("a").alias("set_key")).union(close.select("b")).distinct())
        return (close.join(found.toDF("a", "left"), "a").join(found.toDF("b", "right"), "b")
                .select("a", "b", "left", "right").mapInArrow(_confirm(size, percent), "a long, b long"))

    # The best leader of each set first; then every bucket's leader, where components still differ; then what is left between components.
    led = members.join(leaders, "bucket").select("bucket", "set_key", F.col("leader.mates").alias("mates"), F.col("leader.set_key").alias("leader"))
    first = led.groupBy("set_key").agg(F.max(F.struct("mates", "leader")).alias("best")).select(
        F.col("set_key").alias("a"), F.col("best.leader").alias("b")).where("a <> b")
    links = stored(confirmed(first), "confirmed")
    roots = components(links)

    def still_apart() -> DataFrame:
        placed = led.join(roots, led.set_key == roots.node, "left").select("bucket", "leader", "set_key", F.coalesce("root", "set_key").alias("root"))
        apart = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("bucket")
        return placed.join(apart, "bucket")

    placed = still_apart()
    heads = placed.where("set_key = leader").select("bucket", F.col("root").alias("head_root"))
    pairs = placed.join(heads, "bucket").where("root <> head_root").select(F.col("set_key").alias("a"), F.col("leader").alias("b")).distinct()
    links = stored(links.unionByName(confirmed(pairs)), "confirmed")
    roots = components(links)

    groups = stored(still_apart().select("leader", "set_key", "root").distinct(), "apart")
    parts = groups.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    dealt = groups.join(parts, "leader").withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int"))
    found = dealt.join(texts_of(groups.select("set_key").distinct()), "set_key").select(
        "leader", "set_key", "root", "part", "text", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = found.select("leader", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "set_key", "root", "text")
    last = blocks.groupBy("leader", "low", "high").applyInArrow(_join_components(size, percent), "a long, b long")
    links = stored(links.unionByName(last), "confirmed")
    roots = components(links)
    placed = stored(sets.join(roots, sets.set_key == roots.node, "left").select(
        "set_key", "first_id", F.coalesce("root", "set_key").alias("root")), "placed")
    heads = placed.groupBy("root").agg(F.min("first_id").alias("head"))
    found = rows.select("doc_id", "n_shingles", "text_hash", "set_key").join(placed.join(heads, "root").select("set_key", "head"), "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("head"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"), "text_hash")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stand for their groups, with all their columns.

    Of rows that repeat both id and text, one stays.
    """
    found = near_duplicates(docs, size, percent).where("kept").groupBy("doc_id", "text_hash").count()
    found = stored(found.toDF("kept_id", "kept_hash", "kept_rows"), "kept")
    same = docs["doc_id"].eqNullSafe(found["kept_id"]) & (F.xxhash64(docs["text"]) == found["kept_hash"])
    single = docs.join(found.where("kept_rows = 1"), same, "left_semi")
    repeated = docs.join(found.where("kept_rows > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all ``documents`` by three-word shingles at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=3, percent=85).drop("text_hash")
