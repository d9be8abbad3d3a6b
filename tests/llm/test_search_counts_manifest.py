"""Ranked search, token counts and Merkle proofs against brute-force versions over odd rows."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from math import floor, log

import pytest

from rillflow.llm import manifest, ranked_search, token_counts
from rillflow.llm.packing import default_tokenizer
from tests.llm.texts import SCHEMA, corpus

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and the siblings of every leaf, level by level."""
    below, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i, members in enumerate(below):
            for leaf in members:
                proofs[leaf] += nodes[i ^ 1:(i ^ 1) + 1]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        below = [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_every_proof_leads_to_the_root(spark, levels):
    rows = [(i, f"s{i % 3}" if i % 5 else None, lang, i, "é" * i if i % 4 else None)
            for lang, n in ((None, 1), ("de", 2), ("en", 37), ("Zz", 9), ("", 1)) for i in range(n)] + [(None, None, "en", None, None)] * 2
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, digest string").repartition(4)
    found = manifest.manifest(docs, levels=levels)
    found = found.withColumn("folded", manifest.fold(found.leaf, found.proof)).withColumn("siblings", manifest.proof_digest(found.proof)).collect()
    trees, names = [], sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    for lang in names:
        leaves = [(r[0] is not None, r[0] or 0, digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in r))) for r in rows if r[2] == lang]
        leaves.sort()
        trees.append((leaves, *plain_tree([x[2] for x in leaves])))
    root, upper = plain_tree([t[1] for t in trees])
    expected = [(known and doc_id, leaf, top, root, digest(*proof, *above)) for (leaves, top, proofs), above in zip(trees, upper)
                for (known, doc_id, leaf), proof in zip(leaves, proofs)]
    assert Counter((r.doc_id is not None and r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in found) == Counter(expected)
    assert {r.folded for r in found} == {root}
    assert manifest.manifest(docs.limit(0), levels=levels).count() == 0


def test_a_changed_row_leads_elsewhere(spark):
    docs = spark.createDataFrame([(i, "s", "en", i if i else None, "t") for i in range(9)], "doc_id long, source string, lang string, n_chars long, text string")
    wrong = manifest.leaf_digest(*(docs[f] + 1 if f == "n_chars" else docs[f] for f in manifest.FIELDS))
    found = manifest.manifest(docs, carried={"wrong": wrong})
    found = found.withColumn("folded", manifest.fold(found.wrong, found.proof)).collect()
    assert {r.doc_id for r in found if r.folded == r.root} == {0}


def test_ranks_are_those_of_scoring_every_document(spark):
    rows = corpus() + [(100 + i, "Tarn velo, tarn! 7", "s", True, "x", "y") for i in range(15)] + [(100, "Tarn velo, tarn! 7", "s", True, "x", "y")]
    items = [(1, "tarn12 velo3 TARN12 moor7 absent"), (2, None), (3, "tarn velo"), (3, "tarn velo"), (None, "7"), (5, "..."), (6, "nowhere"),
             *((10 + i, r[1][:80]) for i, r in enumerate(rows[:8]))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    found = Counter((r.item_id, r["rank"], r.doc_id, r.score) for r in ranked_search.search(docs, queries).collect())

    def terms(text: str | None) -> list[str]:
        return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    bags = [(r[0], Counter(terms(r[1]))) for r in rows]
    n, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    expected: Counter = Counter()
    for item_id, text in set(items):
        scores = []
        for doc_id, bag in bags:
            m = 25 + 75 * bag.total() * n // length
            score = sum(floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        expected.update((item_id, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:10], 1))
    assert found == expected
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("carried", [0, 20, 1_000_000])
def test_token_counts_are_those_of_whole_texts(spark, carried):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    # Made-up texts around white space, apostrophes, scripts and the vocabulary's own special string.
    odd = ["don't  stop. <|endoftext|>x\n\n y", " \t\n lead", "a  <|endoftext|>", "<|endoftext|>  's <|endoftext|><|endoftext|>", "café   naïve 3.5%...end ",
           "你好, it's\r\n\r\n'scat", "×a÷b x×", " \nb 　 c", "привет мир, это  тест 'о'", "x \n\n\n y\t\tz \t", "\x1c a\x00b", "é's É'll 3's -'s", "z" * 3000]
    rows = [*corpus(), *((1000 + i, t, None, None, None, None) for i, t in enumerate(odd))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = Counter(map(tuple, token_counts.count_tokens(docs, default_tokenizer(), carried).collect()))
    assert found == Counter((r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False))) for r in rows)
    assert token_counts.count_tokens(docs.limit(0), default_tokenizer(), carried).count() == 0
