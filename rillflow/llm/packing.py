"""Packing: documents concatenated as token ids and cut into fixed windows.

The first pass tokenizes each document once, stores its ids and notes how
many tokens stand before it in its partition.  The partition totals, one
number per partition, are summed up to global offsets.  The second pass cuts
each document at the window borders, so every window but the last is full
and no partition waits for another one.

Defined results: null text counts as empty and still gives the closing id;
repeated rows are packed again; an empty table gives no pieces; further
columns are ignored.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.storage import stored

END_ID = 0
# A byte-level vocabulary never joins a letter to white space or to a full stop
# after it, so a text may be cut there and encoded piece by piece.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PIECES = re.compile(f"[{_WHITE}]*(?:[{_LETTERS}]+(?=[.,;:!?{_WHITE}]|$)|[^{_WHITE}]+)|[{_WHITE}]+")
_WORD = re.compile(f" ?[{_LETTERS}]+")
_REMEMBERED = 500_000
_encoders: dict[str, "PieceEncoder"] = {}


class PieceEncoder(dict):
    """Encodes texts piece by piece and remembers recent pieces.

    Most new pieces are single words, which a byte-level vocabulary never
    splits before merging, so they go to its merge rules directly.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(0x250) if _WORD.fullmatch(chr(c)) or c == 32}

    def __missing__(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):
            ids = [token.id for token in self.merges.tokenize(piece.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = made = struct.pack(f"<{len(ids)}I", *ids)
        return made

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers, closed by ``END_ID``."""
        if len(self) > _REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, _PIECES.findall(text))) + struct.pack("<I", END_ID)


def _tokenize(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _encoders:
            _encoders[definition] = PieceEncoder(definition)
        encoder = _encoders[definition]
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [encoder.encode(t or "") for t in rows.column("text").to_pylist()]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                firsts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(firsts), pa.array(counts), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "before", "doc_tokens", "ids"])
        encoder.clear()  # workers live on after the task
    return run


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, counts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("first", "doc_tokens"))
            windows = (firsts + counts - 1) // length - firsts // length + 1
            row = np.repeat(np.arange(batch.num_rows), windows)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(firsts // length, windows)
            start = np.maximum(sequence * length, firsts[row])
            end = np.minimum((sequence + 1) * length, (firsts + counts)[row])
            ids = batch.column("ids")
            held = {}
            pieces = []
            for r, a, b in zip(row.tolist(), (start - firsts[row]).tolist(), (end - firsts[row]).tolist()):
                if r not in held:
                    held = {r: ids[r].as_py()}
                pieces.append(held[r][4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start - firsts[row]), pa.array(end - start), pa.array(counts[row]),
                 pa.array(sequence), pa.array(start - sequence * length), pa.array(pieces, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a byte-level vocabulary for the ``tokenizers``
    library.  A piece says where it starts in its document (``start``) and in
    its sequence (``offset``); ``ids`` holds unsigned 32-bit numbers, lowest
    byte first.  Sequences run across document and partition borders.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    tokens = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _tokenize(definition), "doc_id long, part int, before long, doc_tokens long, ids binary"), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).orderBy("part").toPandas()
    totals["base"] = totals["tokens"].cumsum() - totals["tokens"]
    bases = docs.sparkSession.createDataFrame(totals[["part", "base"]], "part int, base long")
    placed = tokens.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("before")).alias("first"), "doc_tokens", "ids")
    return placed.mapInArrow(_cut(length), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every row of ``documents``; each piece with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
