"""Round trips: conversations through their template, documents through packed token ids."""

from __future__ import annotations

import hashlib

from rillflow.llm import chat, packing
from tests.llm.texts import SCHEMA, corpus

# Made-up turns that hold the template's own marks.
TURNS = [(1, 0, "user", "hi <|end|>\n <\\|x <"), (1, 1, "user", None), (1, 2, "assistant", "<|turn|>user<|text|>"), (1, 2, "assistant", "b<"),
         (2, 0, None, ""), (2, 1, "assistant", "\\<|next|>"), (None, 0, "assistant", "x"), (None, 0, "assistant", "x")]


def test_conversations_can_be_read_back(spark):
    given = spark.createDataFrame([(*t, "y") for t in TURNS], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(given)).collect()}
    for conv_id in (1, 2, None):
        turns = [(r or "", t or "") for c, _, r, t in sorted(TURNS, key=lambda x: (x[1], x[2] or "", x[3] or "")) if c == conv_id]
        learnt = "".join(t for r, t in turns if r == "assistant")
        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (found[conv_id].n_turns, found[conv_id].turns_sha256) == (len(turns), digest)
        assert (found[conv_id].loss_chars, found[conv_id].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert chat.format_conversations(given.limit(0)).count() == 0


def test_packed_ids_are_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    odd = ["don't  stop. <|endoftext|>x\n\n y", " \t\n lead", "café   naïve 3.5%...end ", "你好, it's\r\n\r\n'scat"]
    rows = [r[:2] for r in corpus() if r[0] is not None and r[0] not in (3, 4)] + list(enumerate(odd, 1000))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), length=64).collect()
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = b"".join(bytes(p.ids) for p in own)
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(filled[k] == 64 for k in sorted(filled)[:-1])
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), packing.default_tokenizer()).count() == 0
