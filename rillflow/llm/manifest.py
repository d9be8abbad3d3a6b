"""A Merkle manifest of a data set: one root digest, and a proof for every row.

Rows are leaves, ordered within their group; every two neighbours are hashed
into a parent until one node is left, and the nodes of the groups are hashed
into the root in the same way.

The trees are worked out by time-forward processing.  Nodes carry labels that
put every node after its children, so one sweep in label order finishes the
tree: each node sends its digest to its parent through a priority queue
ordered by label.  A second sweep in reversed order hands the way to the root
down from parents to children, which gives each leaf its proof.  Trees are cut
into blocks of ``2 ** LEVELS`` neighbouring nodes.  A block is swept in one task and
its queue holds a node per level; messages between blocks are rows that Spark
sorts by label and spills as needed.  Each round leaves one node per block, so
a thousand million rows take three rounds.

Defined results: null fields are written as ``-``; rows with equal order keys
are ordered by their digests; repeated rows are leaves of their own; an empty
table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.storage import stored

LEVELS = 12
Sweep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field's length in bytes and its text; ``-`` for null."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


# ------------------------------------------------------------ sweeps over one block

def sweep_up(digests: list[str], levels: int) -> list[list[str]]:
    """The digests of every level over a block of leaves, the block's own node last.

    The queue holds digests addressed to parents.  A node's label is the last
    leaf below it, then its level: all its children come before it, and nodes
    are finished as soon as their last leaf is read.
    """
    made: list[list[str]] = [digests, *([] for _ in range(levels))]
    last = len(digests) - 1
    queue: list[tuple[int, int, int, str]] = []

    def send(level: int, place: int, digest: str) -> None:
        above = level + 1
        if above <= levels:
            heapq.heappush(queue, (min(last, (((place >> 1) + 1) << above) - 1), above, place, digest))

    for leaf, digest in enumerate(digests):
        send(0, leaf, digest)
        while queue and queue[0][0] <= leaf:
            label, level, place, received = heapq.heappop(queue)
            if queue and queue[0][:2] == (label, level):
                received += heapq.heappop(queue)[3]
            made[level].append(sha256(received.encode()).hexdigest())
            send(level, place >> 1, made[level][-1])
    return made


def sweep_down(made: list[list[str]], above: list[str]) -> list[list[str]]:
    """The proof of each leaf: one step per level, then the steps ``above`` the block.

    A step is the sibling's digest after ``<`` if it stands to the left, after
    ``>`` if to the right, and empty for a node without a sibling.
    """
    suffixes = [above]
    for level in reversed(made[:-1]):
        handed = []
        for place in range(len(level)):
            sibling = place ^ 1
            step = "" if sibling >= len(level) else ("<" if sibling < place else ">") + level[sibling]
            handed.append([step, *suffixes[place >> 1]])
        suffixes = handed
    return suffixes


def _blocks(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by tree and place, regrouped to one batch for each block."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        names = np.stack([batch.column("tree").to_numpy(), batch.column("place").to_numpy() >> levels])
        cuts = [0, *(np.flatnonzero((np.diff(names) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            name = names[:, start].tolist()
            if held and name != last:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = name
    if held:
        yield pa.concat_batches(held)


def _swept(block: pa.RecordBatch, levels: int) -> list[list[str]]:
    """All levels over a block, up to its own node."""
    return sweep_up(block.column("digest").to_pylist(), min(levels, (block.column("nodes")[0].as_py() - 1).bit_length()))


def _up(levels: int) -> Sweep:
    """One node for each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, levels):
            tree, place, nodes = (block.column(c)[0].as_py() for c in ("tree", "place", "nodes"))
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (tree, place >> levels, -(-nodes >> levels), _swept(block, levels)[-1][0])],
                                             ["tree", "place", "nodes", "digest"])
    return run


def _down(levels: int) -> Sweep:
    """The same rows with their proofs; the first of a block brings the steps ``above`` it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, levels):
            proofs = sweep_down(_swept(block, levels), block.column("above")[0].as_py())
            rest = block.drop_columns(["above"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(proofs, pa.list_(pa.string()))], [*rest.schema.names, "proof"])
    return run


# ------------------------------------------------------------ whole trees

def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, counted from 0, and the tree's number of ``nodes``.

    Rows are sorted over all partitions; each partition counts its own, and
    the counts before it are added.  No tree has to fit in one task.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = stored(dealt.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes").withColumn("part", F.shiftright("at", 33))
    counts = numbered.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("nodes"))
    return numbered.join(firsts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _by_block(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.repartition("tree", F.shiftright("place", levels)).sortWithinPartitions("tree", "place")


def _rounds(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes on which each round of blocks starts; the last holds the top of every tree."""
    rounds, largest = [leaves], leaves.agg(F.max("nodes")).first()[0] or 0
    while len(rounds) == 1 or largest > 1:
        below = rounds[-1].select("tree", "place", "nodes", "digest")
        blocks = _by_block(below, levels).mapInArrow(_up(levels), "tree long, place long, nodes long, digest string")
        rounds.append(stored(blocks, "tree-nodes"))
        largest = -(-largest >> levels)
    return rounds


def _with_proofs(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The leaves of the first round with their ``proof``; ``above`` has the steps over each tree's top."""
    for k in range(len(rounds) - 2, -1, -1):
        held = rounds[k].join(above.withColumn("place", F.shiftleft("place", levels)), ["tree", "place"], "left")
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema if f.name != "above")
        above = _by_block(held, levels).mapInArrow(_down(levels), f"{kept}, proof array<string>")
        if k:
            above = stored(above.select("tree", "place", F.col("proof").alias("above")), "proof-ends")
    return above


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the steps of its proof lead to."""
    def up(below: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(F.startswith(step, F.lit("<")), F.concat(sibling, below)).otherwise(F.concat(below, sibling)), 256)
    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)


def manifest(docs: DataFrame, group: str = "lang", order: str = "doc_id", fields: list[str] = FIELDS,
             carried: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """``order, leaf, subroot, root, proof`` and the ``carried`` columns for every row.

    ``subroot`` is the top of the tree of the row's group.  Groups are ordered
    by their value, null first, and rows by ``order``, null first.  Blocks have
    ``levels`` levels.
    """
    extra = carried or {}
    leaves = stored(docs.select(F.col(order).alias("key"), F.col(group).alias("name"), leaf_digest(*(F.col(f) for f in fields)).alias("digest"),
                                *(c.alias(f"carried_{n}") for n, c in extra.items())), "leaves")
    groups = leaves.select(F.lit(0).cast("long").alias("tree"), "name").distinct()
    trees = stored(_placed(groups, [F.col("name").asc_nulls_first()]), "trees").select(F.col("name").alias("tree_name"), F.col("place").alias("tree"), F.col("nodes").alias("trees"))
    member = leaves.join(trees, F.col("name").eqNullSafe(F.col("tree_name"))).drop("name", "tree_name")
    rounds = _rounds(stored(_placed(member, [F.col("key").asc_nulls_first(), F.col("digest")]), "placed-leaves"), levels)
    tops = rounds[-1].join(trees, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("nodes"), "digest")
    upper = _rounds(tops, levels)
    root = upper[-1].first()
    none = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("above"))
    whole = stored(_with_proofs(upper, none, levels), "subroots")
    found = _with_proofs(rounds, whole.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("proof").alias("above")), levels)
    return found.join(whole.select(F.col("place").alias("tree"), F.col("digest").alias("subroot")), "tree").select(
        F.col("key").alias(order), F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).alias("root"), "proof",
        *(F.col(f"carried_{n}").alias(n) for n in extra))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents``, tried on rows that were tampered with.

    One row in seven, chosen by the checksum of its id, gets a wrong
    ``n_chars``; its leaf and proof then lead to another root.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    wrong = leaf_digest(*(F.col(f) + 1 if f == "n_chars" else F.col(f) for f in FIELDS))
    found = manifest(docs, carried={"wrong_leaf": F.when(tampered, wrong)})
    folded = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                          fold(F.coalesce("wrong_leaf", "leaf"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
