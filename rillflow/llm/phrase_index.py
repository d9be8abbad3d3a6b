"""Benchmark decontamination through a positional inverted index.

A benchmark item is contaminated where ten neighbouring words of it, or all of
a shorter item, stand in a document.  For each such window the two terms
that are rarest in the corpus are looked up: their stored positions, shifted
by the term's place in the item, meet at one alignment of item and document
only if the window can be there.  What meets is confirmed word by word.

The benchmark goes through in blocks of bounded size; each block's terms and
windows are the only data sent to all tasks.

Defined results: null text has no words; documents without words are clean;
repeated rows are judged alike; repeated items count once; items without an
id still mark words; an empty benchmark leaves everything clean; further
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.arrays import ALPHANUMERIC, slices, split_words
from rillflow.llm.storage import stored

WINDOW = 10
RARE = 2
BLOCK_BYTES = 8 << 20

Items = list[np.ndarray]
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _blocks(benchmark: DataFrame) -> Iterator[pd.DataFrame]:
    """The benchmark in parts of about ``BLOCK_BYTES`` of text."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = -(-total // BLOCK_BYTES)
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(parts)) == part).toPandas()


def _count_terms(terms: np.ndarray) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)
        for rows in slices(batches):
            words = split_words(rows.column("text"), ALPHANUMERIC).hashes
            at = np.searchsorted(terms, words)
            at[terms[np.minimum(at, len(terms) - 1)] != words] = len(terms)
            total += np.bincount(at, minlength=len(total))
        found = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])
    return run


def _index(terms: np.ndarray) -> Batches:
    """One row per document: its number of words, and the positions of each indexed term."""
    entry = pa.list_(pa.struct([("term", pa.int64()), ("positions", pa.list_(pa.int32()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = split_words(rows.column("text"), ALPHANUMERIC)
            at = np.searchsorted(terms, words.hashes)
            hits = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == words.hashes)
            bounds = np.searchsorted(hits, words.first)
            postings = []
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own = at[hits[a:b]]
                order = np.argsort(own, kind="stable")
                names, starts = np.unique(own[order], return_index=True)
                places = np.split((hits[a:b] - words.first[i])[order], starts[1:])
                postings.append([{"term": t, "positions": p} for t, p in zip(names.tolist(), places)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"), pa.array(np.diff(words.first)), pa.array(postings, entry)],
                ["doc_id", "text_hash", "n_words", "postings"])
    return run


def _confirm(items: Items) -> Batches:
    """Words of a document that lie in a window of an item, given the alignments to try."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = split_words(rows.column("text"), ALPHANUMERIC)
            hit_words, hit_items = [], []
            for i, tries in enumerate(rows.column("tries").to_pylist()):
                own = words.hashes[words.first[i]:words.first[i + 1]]
                hit, found = np.zeros(len(own), bool), set()
                for x in tries:
                    item, shift = items[x["item"]], x["shift"]
                    low, high = max(0, -shift), min(len(item), len(own) - shift)
                    equal = np.concatenate(([0], np.cumsum(item[low:high] == own[low + shift:high + shift])))
                    size = min(WINDOW, len(item))
                    for start in np.flatnonzero(equal[size:] - equal[:-size] == size).tolist():
                        hit[low + shift + start:low + shift + start + size] = True
                        found.add(x["item"])
                hit_words.append(np.flatnonzero(hit))
                hit_items.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"), pa.array(hit_words, pa.list_(pa.int32())), pa.array(hit_items, pa.list_(pa.int32()))],
                ["doc_id", "text_hash", "words", "items"])
    return run


class PhraseIndex:
    """Postings of the terms that find the windows of one block of benchmark items."""

    def __init__(self, texts: DataFrame, items: pd.DataFrame) -> None:
        self.texts, self.spark = texts, texts.sparkSession
        words = split_words(pa.array(items["text"].tolist(), pa.string()), ALPHANUMERIC)
        self.ids = items["item_id"].tolist()
        self.items: Items = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        terms = np.unique(words.hashes)
        counts = np.zeros(len(terms), np.int64)
        if len(terms):
            found = texts.select("text").mapInArrow(_count_terms(terms), "term long, n long").groupBy("term").sum("n").toPandas()
            counts[found["term"]] = found["sum(n)"]
        rare = [self._rare_places(counts[np.searchsorted(terms, item)], item) for item in self.items]
        self.windows = pd.DataFrame({"item": range(len(rare)), "needs": rare})
        used = np.unique(np.concatenate([words.hashes[:0], *[item[sorted({p for w in r for p in w})] for item, r in zip(self.items, rare) if r]]))
        self.places = pd.DataFrame([(int(np.searchsorted(used, item[p])), i, p) for i, (item, r) in enumerate(zip(self.items, rare))
                                    for p in sorted({p for w in r for p in w})], columns=["term", "item", "place"])
        self.rows = stored(texts.select("doc_id", "text_hash", "text").mapInArrow(
            _index(used if len(used) else np.zeros(1, np.uint64)),
            "doc_id long, text_hash long, n_words long, postings array<struct<term: long, positions: array<int>>>"), "postings")

    @staticmethod
    def _rare_places(counts: np.ndarray, item: np.ndarray) -> list[list[int]]:
        """For each window, the places of its rarest terms; none where a term never occurs."""
        needs = []
        for start in range(max(1, len(item) - WINDOW + 1) if len(item) else 0):
            part = counts[start:start + WINDOW]
            if part.min() > 0:
                needs.append(sorted({start + int(p) for p in np.argsort(part, kind="stable")[:RARE]}))
        return needs

    def alignments(self) -> DataFrame:
        """``doc_id, text_hash, tries``: where all rare terms of some window meet."""
        places = F.broadcast(self.spark.createDataFrame(self.places, "term int, item int, place int"))
        needs = F.broadcast(self.spark.createDataFrame(self.windows, "item int, needs array<array<int>>"))
        postings = self.rows.select("doc_id", "text_hash", F.explode("postings").alias("p")).select("doc_id", "text_hash", "p.term", "p.positions")
        met = postings.join(places, "term").select("doc_id", "text_hash", "item", "place", F.explode("positions").alias("at")).groupBy(
            "doc_id", "text_hash", "item", (F.col("at") - F.col("place")).alias("shift")).agg(F.collect_set("place").alias("places"))
        whole = met.join(needs, "item").where(F.exists("needs", lambda w: F.size(F.array_except(w, F.col("places"))) == 0))
        return whole.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("item", "shift")).alias("tries"))

    def phrases(self) -> DataFrame:
        """``doc_id, text_hash, words, item_ids``: hit word positions and the items found."""
        tries = self.alignments().toDF("doc", "hash", "tries")
        texts = self.texts.join(tries, self.texts["doc_id"].eqNullSafe(tries["doc"]) & (self.texts["text_hash"] == tries["hash"]))
        found = texts.select("doc_id", "text_hash", "text", "tries").mapInArrow(
            _confirm(self.items), "doc_id long, text_hash long, words array<int>, items array<int>").where(F.size("words") > 0)
        names = F.broadcast(self.spark.createDataFrame(pd.DataFrame({"item": range(len(self.ids)), "item_id": self.ids}), "item int, item_id string"))
        named = found.select("doc_id", "text_hash", "words", F.explode("items").alias("item")).join(names, "item")
        return named.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_set("words"))).alias("words"),
                                                        F.collect_set("item_id").alias("item_ids"))

    def near(self, within: int) -> DataFrame:
        """``doc_id, item_id``: documents where the rare terms of a window stand within so many words, in any order."""
        wanted = pd.DataFrame([(i, w, int(self.places[(self.places["item"] == i) & (self.places["place"] == p)]["term"].iloc[0]), len({self.items[i][q] for q in places}))
                               for i, needs in enumerate(self.windows["needs"]) for w, places in enumerate(needs) for p in places],
                              columns=["item", "window", "term", "terms"]).drop_duplicates()
        terms = F.broadcast(self.spark.createDataFrame(wanted, "item int, window int, term int, terms int"))
        postings = self.rows.select("doc_id", F.explode("postings").alias("p")).select("doc_id", "p.term", "p.positions")
        met = postings.join(terms, "term").groupBy("doc_id", "item", "window", "terms").agg(F.collect_list("positions").alias("lists")).where("size(lists) >= terms")

        def close(lists: Column) -> Column:
            return F.exists(F.flatten(lists), lambda start: F.forall(lists, lambda one: F.exists(one, lambda p: p.between(start, start + within))))

        names = F.broadcast(self.spark.createDataFrame(pd.DataFrame({"item": range(len(self.ids)), "item_id": self.ids}), "item int, item_id string"))
        return met.where(close(F.col("lists"))).join(names, "item").select("doc_id", "item_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id, text_hash, n_words, n_hit, item_ids``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    indexes = [PhraseIndex(texts, items) for items in _blocks(benchmark)] or [PhraseIndex(texts, pd.DataFrame({"item_id": [], "text": []}))]
    found = reduce(DataFrame.unionByName, [x.phrases() for x in indexes]).groupBy("doc_id", "text_hash").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("words")))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids")).toDF("doc", "hash", "n_hit", "item_ids")
    rows = indexes[0].rows.select("doc_id", "text_hash", "n_words")
    return rows.join(found, rows["doc_id"].eqNullSafe(found["doc"]) & (rows["text_hash"] == found["hash"]), "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def keep_clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns."""
    hit = contamination(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct()
    hit = stored(hit, "contaminated")
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["hit_hash"]), "left_anti")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every row of ``documents`` with every row of ``benchmark``."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
