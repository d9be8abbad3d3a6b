"""Repeated byte strings of a corpus, found with a sparse suffix array.

A string of ``LENGTH`` bytes that occurs twice has the same anchor in both
places: the smallest hash of its ``GRAM``-byte pieces.  So the corpus's
suffixes are taken at anchors only, and those with a common first gram meet.
Equal surroundings are counted before anything is shipped.  Where surroundings
differ, the suffixes are sorted, neighbours give the common prefixes, and one
scan with a stack yields the tree of common-prefix intervals.  In each
interval, members whose left sides differ end a maximal repeat there: all its
occurrences reach as far left as their closest partner.

Anchors with very many different surroundings would fill one task; their
windows are hashed and counted one by one instead, with the same result.

Defined results: null text is empty; strings may overlap and may repeat in one
document; repeated rows are repeats of each other; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.arrays import anchors, running_hash, slices, span_hash, text_bytes
from rillflow.llm.storage import stored

LENGTH, GRAM = 200, 64
CROWD = 20_000


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor with hashes of its gram and of all windows around it.

    ``place`` packs where the windows begin, how many bytes later the last one
    begins, and how many bytes later the anchor lies.
    """
    for rows in slices(batches):
        data, bounds = text_bytes(rows.column("text"))
        if len(data) < LENGTH:
            continue
        sums = running_hash(data)
        grams = span_hash(sums, slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
        found = anchors(grams, bounds, GRAM, LENGTH)
        start = found.first - bounds[found.text]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc").take(pa.array(found.text)), pa.array(grams[found.place].view(np.int64)),
             pa.array(span_hash(sums, found.first, found.last + LENGTH).view(np.int64)),
             pa.array(start << 16 | (found.last - found.first) << 8 | (found.place - found.first))],
            ["doc", "gram", "around", "place"])


def _unpack(place: int) -> tuple[int, int, int]:
    """First window, last window, anchor."""
    start = place >> 16
    return start, start + (place >> 8 & 255), start + (place & 255)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes left and right of wanted anchors; for crowded ones, hashes of their windows."""
    names = ["gram", "doc", "anchor", "single", "left", "right", "window"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.int64()]
    for rows in slices(batches):
        made: list[tuple] = []
        for doc, text, wanted in zip(rows.column("doc").to_pylist(), rows.column("text").cast(pa.binary()).to_pylist(), rows.column("wanted").to_pylist()):
            for w in wanted:
                first, last, anchor = _unpack(w["place"])
                if w["crowded"]:
                    part = np.frombuffer(text, np.uint8)[first:last + LENGTH]
                    n = last - first + 1
                    windows = span_hash(running_hash(part), slice(0, n), slice(LENGTH, LENGTH + n)).view(np.int64)
                    made.extend((w["gram"], doc, first + i, w["single"], None, None, x) for i, x in enumerate(windows.tolist()))
                else:
                    made.append((w["gram"], doc, anchor, w["single"], text[first:anchor], text[anchor:last + LENGTH], None))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made) if made else [[]] * 7, kinds)], names)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")).bit_length() + 7) // 8


def common_prefix_intervals(lengths: list[int]) -> Iterator[tuple[int, int, int]]:
    """``depth, first, last`` of every interval of a sorted list whose members share more than their outside does.

    ``lengths[i]`` is what members ``i`` and ``i + 1`` have in common.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*lengths, -1]):
        first = i
        while stack and stack[-1][0] > depth:
            shared, first = stack.pop()
            yield shared, first, i
        if not stack or stack[-1][0] < depth:
            stack.append((depth, first))


def maximal_repeats(left: list[bytes], right: list[bytes], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """``member, bytes to the left, bytes to the right`` of all repeats of at least ``length`` around one anchor."""
    order = sorted(range(len(right)), key=right.__getitem__)
    back = [x[::-1] for x in left]
    found = []
    for depth, first, last in common_prefix_intervals([_common(right[a], right[b]) for a, b in zip(order, order[1:])]):
        members = sorted(order[first:last + 1], key=back.__getitem__)
        shared = [_common(back[a], back[b]) for a, b in zip(members, members[1:])]
        for member, reach in zip(members, map(max, [0, *shared], [*shared, 0])):
            if reach + depth >= length:
                found.append((member, reach, depth))
    return found


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of maximal repeats, from surroundings sorted by gram."""
    def spans(group: list[dict]) -> list[tuple[int, int, int]]:
        found = maximal_repeats([x["left"] for x in group], [x["right"] for x in group])
        return [(group[i]["doc"], group[i]["anchor"] - back, group[i]["anchor"] + on) for i, back, on in found if group[i]["single"]]

    group: list[dict] = []
    for batch in batches:
        made = []
        for row in batch.to_pylist():
            if group and group[0]["gram"] != row["gram"]:
                made += spans(group)
                group = []
            group.append(row)
        yield _span_batch(made)
    yield _span_batch(spans(group) if group else [])


def _span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*spans) if spans else [[]] * 3)], ["doc", "start", "end"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        sizes, removed, runs, kept = [], [], [], []
        for text, spans in zip(rows.column("text").cast(pa.binary()).to_pylist(), rows.column("spans").to_pylist()):
            text, parts, at, count = text or b"", [], 0, 0
            for s in sorted((s["start"], s["end"]) for s in spans or []):
                if s[0] > at or not count:
                    parts.append(text[at:s[0]])
                    count += 1
                at = max(at, s[1])
            parts.append(text[at:])
            left = b"".join(parts)
            sizes.append(len(text))
            removed.append(len(text) - len(left))
            runs.append(count)
            kept.append(left)
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                                          pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc, start, end``: stretches of text made of strings that occur elsewhere too.

    ``doc`` is the hash of a row's id and text.  Stretches may overlap.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "text")
    every = stored(texts.mapInArrow(_anchors, "doc long, gram long, around long, place long"), "anchors")
    again = every.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    every = stored(every.join(again, "gram"), "repeated-anchors")
    around = stored(every.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place")), "surroundings")
    whole = every.join(around.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "doc", F.shiftright("place", 16).alias("start"),
        (F.shiftright("place", 16) + F.shiftright("place", 8).bitwiseAND(F.lit(255)) + LENGTH).alias("end"))
    mixed = around.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = around.join(mixed, "gram").groupBy("doc").agg(F.collect_list(F.struct(
        "gram", "place", (F.col("n") == 1).alias("single"), (F.col("kinds") > CROWD).alias("crowded"))).alias("wanted"))
    known = texts.join(wanted, "doc").dropDuplicates(["doc"]).select("doc", "text", "wanted")
    met = stored(known.mapInArrow(
        _surroundings, "gram long, doc long, anchor long, single boolean, left binary, right binary, window long"), "sides")
    trees = met.where("window IS NULL").repartition("gram").sortWithinPartitions("gram").mapInArrow(_repeats, "doc long, start long, end long")
    windows = met.where("window IS NOT NULL")
    crowded = windows.join(windows.groupBy("window").count().where("count > 1").select("window"), "window").where("single").select(
        "doc", F.col("anchor").alias("start"), (F.col("anchor") + LENGTH).alias("end"))
    return whole.unionByName(trees).unionByName(crowded)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: the bytes left when all repeats are taken out."""
    spans = repeated_spans(docs).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    return texts.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with the size and hash of what is left."""
    made = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return made.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
