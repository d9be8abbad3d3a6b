"""Ranked search: the best documents for each query text, with one score per bag of words.

Documents are restricted to the words of the queries.  What is left of a
document is its bag: how often each word occurs, and a length class ``m``.
Documents with equal bags have equal scores for every query, so each distinct
bag is scored once and its score given to its documents in the order of their
ids.  Bags are grouped by hash and compared in full, and of each bag only as
many ids are kept as a query can return.

Queries go through in blocks of bounded size, whose words are the only data
sent to all tasks; every task keeps the best bags of each query it has seen.

Defined results: null text has no words; documents without words are not
counted; repeated rows are ranked each; rows without an id count for the
statistics and are not returned; repeated queries count once; queries without
a match give no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.arrays import ALPHANUMERIC, slices, split_words
from rillflow.llm.storage import stored

BEST = 10
BLOCK_BYTES = 8 << 20
SCORES_AT_ONCE = 1 << 20
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Queries(NamedTuple):
    """The words of a block of queries, and for each word the queries that hold it and how often."""

    terms: np.ndarray
    first: np.ndarray
    query: np.ndarray
    times: np.ndarray
    number: int


def query_words(texts: pa.Array) -> Queries:
    words = split_words(texts, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    terms, term = np.unique(words.hashes, return_inverse=True)
    pairs, times = np.unique(term * max(len(texts), 1) + owner, return_counts=True)
    term, query = np.divmod(pairs, max(len(texts), 1))
    return Queries(terms, np.searchsorted(term, np.arange(len(terms) + 1)), query, times, len(texts))


def _bags(terms: np.ndarray) -> Batches:
    """Number of words of each document, and its bag: pairs of term and frequency by rising term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = split_words(rows.column("text"), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
            held = np.flatnonzero(terms[at] == words.hashes) if len(terms) else np.zeros(0, np.int64)
            doc = np.searchsorted(words.first, held, "right") - 1
            pairs, times = np.unique(doc * max(len(terms), 1) + at[held], return_counts=True)
            doc, term = np.divmod(pairs, max(len(terms), 1))
            bags = np.stack([term, times], axis=1).astype(np.int32)
            offsets = 8 * np.searchsorted(doc, np.arange(rows.num_rows + 1))
            column = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(bags.tobytes())])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(words.first)), column], ["doc_id", "n", "bag"])
    return run


def _unpack(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and frequency of every entry of some bags."""
    entries = np.frombuffer(b"".join(bags.to_pylist()), np.int32).reshape(-1, 2).astype(np.int64)
    sizes = np.array([len(b) // 8 for b in bags.to_pylist()], np.int64)
    return np.repeat(np.arange(len(bags)), sizes), entries[:, 0], entries[:, 1]


def _document_counts(terms: int) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_unpack(batch.column("bag"))[1], minlength=terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "df"])
    return run


def _best_bags(queries: Queries, weights: np.ndarray, best: int) -> Batches:
    """The ``best`` bags of each query among those of a task, by score and then by smallest id."""
    at_once = max(1, SCORES_AT_ONCE // max(queries.number, 1))
    holders = np.diff(queries.first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Query, score, first id and all ids of the best bags so far.
        query, score, low = (np.zeros(0, np.int64) for _ in range(3))
        ids: np.ndarray = np.zeros(0, object)
        least = np.ones(queries.number, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                row, term, tf = _unpack(part.column("bag"))
                worth = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * part.column("m").to_numpy()[row]))
                # Every entry meets the queries that hold its term.
                many = holders[term]
                entry = np.repeat(np.arange(len(term)), many)
                place = np.arange(len(entry)) - np.repeat(np.cumsum(many) - many, many) + queries.first[term][entry]
                scores = np.zeros(queries.number * part.num_rows, np.int64)
                np.add.at(scores, queries.query[place] * part.num_rows + row[entry], worth[entry] * queries.times[place])
                scores = scores.reshape(queries.number, part.num_rows)
                q, bag = np.nonzero(scores >= least[:, None])
                lists = part.column("ids").to_pylist()
                firsts = np.array([x[0] for x in lists], np.int64)
                known = np.empty(len(lists), object)
                known[:] = lists
                query, score = np.concatenate((query, q)), np.concatenate((score, scores[q, bag]))
                low, ids = np.concatenate((low, firsts[bag])), np.concatenate((ids, known[bag]))
                order = np.lexsort((low, -score, query))
                rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                order, full = order[rank < best], order[rank == best - 1]
                least[query[full]] = score[full]
                query, score, low, ids = query[order], score[order], low[order], ids[order]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), pa.array(ids.tolist(), pa.list_(pa.int64()))], ["query", "score", "ids"])
    return run


def _search_block(texts: DataFrame, items: pa.Table, best: int) -> DataFrame:
    """``query, rank, doc_id, score`` for the queries of one block, numbered by row."""
    queries = query_words(items.column("text").combine_chunks())
    bags = stored(texts.mapInArrow(_bags(queries.terms), "doc_id long, n long, bag binary"), "bags")
    documents, words = bags.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(queries.terms), np.int64)
    found = bags.select("bag").mapInArrow(_document_counts(len(weights)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    for term, df in zip(found["term"].tolist(), found["df"].tolist()):
        weights[term] = floor(1000 * log((2 * documents + 2) / (2 * df + 1)))
    m = F.expr(f"25 + (75 * n * {documents}L) DIV {max(words or 0, 1)}L").alias("m")
    measured = bags.where("doc_id IS NOT NULL AND octet_length(bag) > 0").select("doc_id", "bag", m).withColumn("hash", F.xxhash64("bag", "m"))
    inside = Window.partitionBy("hash", "bag", "m").orderBy("doc_id")
    classes = measured.withColumn("place", F.row_number().over(inside)).where(F.col("place") <= best).groupBy("hash", "bag", "m").agg(
        F.sort_array(F.collect_list("doc_id")).alias("ids"))
    scored = classes.select("bag", "m", "ids").mapInArrow(_best_bags(queries, weights, best), "query long, score long, ids array<long>")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scored.select("query", "score", F.explode("ids").alias("doc_id")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for each row of ``queries``.

    Both tables have a ``text``; ``docs`` has a ``doc_id`` and ``queries`` an
    ``item_id``.  Scores weigh rare words higher and long documents lower.
    """
    items = queries.select("item_id", "text").where("text IS NOT NULL").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = []
    for part in range(parts := max(1, -(-total // BLOCK_BYTES))):
        block = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(parts)) == part).toArrow()
        names = docs.sparkSession.createDataFrame(pa.table({"query": np.arange(block.num_rows), "item_id": block.column("item_id")}))
        blocks.append(_search_block(texts, block, best).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, blocks)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best ``documents`` for each item of ``benchmark``."""
    return search(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
