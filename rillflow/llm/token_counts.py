"""Token counts of texts without their token ids.

A byte-level vocabulary merges bytes inside a pre-token only, so the number of
tokens of a text is the sum over its pre-tokens.  Texts are cut where a
pre-token is sure to begin.  Each distinct piece of the corpus is encoded
once, and its count is joined to the frequencies of pieces per document.  The
counts of frequent pieces travel with the tasks: those that make up at least
one in ``CARRIED`` of all pieces, so there are never more than ``CARRIED`` of
them.  All other pieces are too rare to crowd one partition and are joined by
their text.

Defined results: null text counts as empty and has no tokens; strings of the
vocabulary's special tokens count as one token, as the library has it by
default; repeated rows are counted again; an empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.arrays import running_hash, slices, span_hash, text_bytes
from rillflow.llm.packing import default_tokenizer
from rillflow.llm.storage import stored

CARRIED = 1_000_000
_LETTER, _DIGIT, _MARK, _WHITE = 1, 2, 3, 4
# The kind of each byte; 0 where a byte alone does not tell.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = _MARK
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[[9, 10, 11, 12, 13, 32]] = _WHITE
# First bytes of characters that are not white space, in any script.
_SOLID = (_KIND > 0) & (_KIND < _WHITE)
_SOLID[0xC3:0xE1] = _SOLID[0xE4:0xF5] = True


def piece_starts(data: np.ndarray, bounds: np.ndarray, special: re.Pattern[bytes] | None = None) -> np.ndarray:
    """Where pieces begin in joined texts; every piece is made of whole pre-tokens.

    Pieces begin where letters, digits and marks change, except after an
    apostrophe, before white space, and before the last white space of a run,
    which belongs to the word after it if it is a blank.
    """
    n = len(data)
    kind = _KIND[data]
    # Two-byte letters of the Latin blocks; the signs for times and divided are none.
    lead = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC9))
    lead = lead[(data[lead] != 0xC3) | ((data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7))]
    kind[lead] = kind[lead + 1] = _LETTER
    white = kind == _WHITE
    known = (kind > 0) & ~white
    starts = np.zeros(n + 1, bool)
    starts[1:n] = known[:-1] & (kind[1:] > 0) & (kind[1:] != kind[:-1]) & (data[:-1] != 39)
    starts[1:n] |= known[:-1] & white[1:]
    same_text = np.ones(n, bool)
    same_text[bounds[1:-1][bounds[1:-1] < n]] = False
    last_white = np.flatnonzero(white[:-1] & _SOLID[data[1:]] & same_text[1:])
    starts[last_white] = True
    starts[last_white[data[last_white] != 32] + 1] = True
    for found in special.finditer(data.tobytes()) if special else ():
        first, end = found.span()
        if np.searchsorted(bounds, first, "right") == np.searchsorted(bounds, end - 1, "right"):
            starts[first + 1:end] = False
            if first and white[first - 1]:
                starts[first - 1] = False
            starts[first] = starts[end] = True
    starts[bounds] = True
    return np.flatnonzero(starts[:n])


def _special_strings(definition: str) -> re.Pattern[bytes] | None:
    from tokenizers import Tokenizer

    added = Tokenizer.from_str(definition).get_added_tokens_decoder().values()
    strings = sorted((token.content.encode() for token in added), key=len, reverse=True)
    return re.compile(b"|".join(map(re.escape, strings))) if strings else None


def _pieces(special: re.Pattern[bytes] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The distinct pieces of some texts with their frequencies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most=8 << 20):
            data, bounds = text_bytes(rows.column("text"))
            if not len(data):
                continue
            starts = piece_starts(data, bounds, special)
            ends = np.append(starts[1:], len(data))
            _, first, counts = np.unique(span_hash(running_hash(data), starts, ends), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([_cut_out(data, starts[first], ends[first]), pa.array(counts)], ["piece", "n"])
    return run


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans ``starts:ends`` as a column of byte strings."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])]).cast(pa.binary())


def _encode(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many tokens each piece has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for rows in batches:
            pieces = rows.column("piece").cast(pa.string()).to_pylist()
            counts = [len(tokenizer.encode(p, add_special_tokens=False)) for p in pieces]
            yield pa.RecordBatch.from_arrays([rows.column("piece"), rows.column("n"), pa.array(counts, pa.int64())], ["piece", "n", "tokens"])
    return run


def _frequencies(special: re.Pattern[bytes] | None, carried: np.ndarray,
                 tokens: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: the tokens of carried pieces, and the frequencies of all others."""
    entry = pa.struct([("piece", pa.binary()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for rows in slices(batches):
            data, bounds = text_bytes(rows.column("text"))
            starts = piece_starts(data, bounds, special) if len(data) else np.zeros(0, np.int64)
            ends = np.append(starts[1:], len(data))
            hashes = span_hash(running_hash(data), starts, ends[:len(starts)])
            at = np.minimum(np.searchsorted(carried, hashes), max(len(carried) - 1, 0))
            known = carried[at] == hashes if len(carried) else np.zeros(len(hashes), bool)
            text = np.searchsorted(bounds, starts, "right") - 1
            total = np.bincount(text[known], tokens[at[known]], rows.num_rows).astype(np.int64)
            rest = np.flatnonzero(~known)
            rest = rest[np.lexsort((hashes[rest], text[rest]))]
            new = np.ones(len(rest), bool)
            new[1:] = (np.diff(text[rest]) != 0) | (np.diff(hashes[rest]) != 0)
            first = np.flatnonzero(new)
            counts, one = np.diff(np.append(first, len(rest))), rest[first]
            entries = pa.StructArray.from_arrays([_cut_out(data, starts[one], ends[one]), pa.array(counts)], ["piece", "n"])
            offsets = np.searchsorted(text[one], np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(rows.num_rows)), rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(total),
                 pa.ListArray.from_arrays(pa.array(offsets), entries).cast(pa.list_(entry))],
                ["row", "doc_id", "n_bytes", "tokens", "rest"])
            row += rows.num_rows
    return run


def count_tokens(docs: DataFrame, tokenizer: str, carried: int = CARRIED) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row.

    ``tokenizer`` is the path of a byte-level vocabulary for the ``tokenizers``
    library.  ``carried`` bounds the pieces whose counts are sent to all tasks.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    special = _special_strings(definition)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    distinct = texts.select("text").mapInArrow(_pieces(special), "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    pieces = stored(distinct.mapInArrow(_encode(definition), "piece binary, n long, tokens long"), "pieces")
    total = pieces.agg(F.sum("n")).first()[0] or 0
    top = pieces.where(F.col("n") * carried >= total).select("piece", "tokens").toArrow().combine_chunks()
    data, bounds = text_bytes(top.column("piece").combine_chunks() if top.num_rows else pa.array([], pa.binary()))
    hashes = span_hash(running_hash(data), bounds[:-1], bounds[1:])
    order = np.argsort(hashes)
    known = _frequencies(special, hashes[order], top.column("tokens").to_numpy()[order])
    rows = stored(texts.mapInArrow(known, "row long, doc_id long, n_bytes long, tokens long, rest array<struct<piece: binary, n: long>>"), "piece-frequencies")
    looked_up = rows.select("row", F.explode("rest").alias("r")).select("row", "r.piece", "r.n").join(pieces.select("piece", "tokens"), "piece")
    rest = looked_up.groupBy("row").agg(F.sum(F.col("n") * F.col("tokens")).alias("more"))
    return rows.join(rest, "row", "left").select("doc_id", "n_bytes", (F.col("tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Count the tokens of every row of ``documents`` and mark those with more than ``limit``."""
    found = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer or default_tokenizer())
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
