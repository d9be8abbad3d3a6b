"""The class model against plain Python: classes of every word, and scores worked out word by word."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from rillflow.llm import class_ngrams
from rillflow.llm.class_ngrams import CLASSES, DISCOUNT, TRANSITION_WEIGHT


def two_kinds_of_words(count: int) -> list[str]:
    """Made-up texts where words of kind a and b take turns; most words are rare."""
    rng = random.Random(8)
    return [" ".join(f"{'ab'[i % 2]}{int(rng.paretovariate(0.4)) % 900}" for i in range(60)) for _ in range(count)]


def names_of(texts: list[str | None]) -> dict[str | None, int]:
    """The hash of each word; None is the end of a text."""
    words = sorted({w for t in texts for w in (t or "").lower().split()})
    hashes = class_ngrams.tokens_of(pa.array(words)).words.view("int64").tolist()
    return dict(zip(words, hashes[::2])) | {None: 1}


@pytest.mark.parametrize("carried", [class_ngrams.CARRIED, 60])
def test_scores_equal_those_worked_out_word_by_word(spark, monkeypatch, carried):
    """Once with all words known to the tasks, once with most of them joined."""
    monkeypatch.setattr(class_ngrams, "CARRIED", carried)
    texts = [*two_kinds_of_words(50), "new1 new2 new3 a1", "", None, "a1", "b7 new1"]
    held = [i % 5 == 0 or i >= 50 for i in range(len(texts))]
    given = spark.createDataFrame(list(zip(range(len(texts)), held, texts)), "doc_id long, held_out boolean, text string")
    table = class_ngrams.learn_classes(given.where("NOT held_out"))
    rows = {r.word: r for r in table.collect()}
    hashes = names_of(texts)
    tokens = [[hashes[w] for w in [*(t or "").lower().split(), None]] for t in texts]
    assert {w: r.n for w, r in rows.items()} == Counter(w for t, h in zip(tokens, held) if not h for w in t)
    assert carried > 60 or 0 < sum(not r.carried for r in rows.values())

    steps, sizes, kinds = Counter(), Counter(), Counter(r["class"] for r in rows.values())
    for t, h in zip(tokens, held):
        if not h:
            of = [rows[w]["class"] for w in t]
            steps.update(zip([of[-1], *of], of))
            sizes.update(of)
    total, every = sum(sizes.values()), range(CLASSES)

    def step(a: int, b: int) -> float:
        return (steps[a, b] + TRANSITION_WEIGHT * (sizes[b] + 1) / (total + CLASSES)) / (sizes[a] + TRANSITION_WEIGHT)

    left = [DISCOUNT * kinds[c] / sizes[c] if sizes[c] else 1.0 for c in every]
    source = [(kinds[c] + 1 / CLASSES) / (len(rows) + 1) for c in every]

    def chance(a: int | None, word: int) -> float:
        starts = [(a, 1.0)] if a is not None else list(enumerate(source))
        if word in rows:
            c = rows[word]["class"]
            return sum(p * step(s, c) for s, p in starts) * (rows[word].n - DISCOUNT) / sizes[c]
        return sum(p * step(s, c) * left[c] for s, p in starts for c in every)

    found = {r.doc_id: r for r in class_ngrams.score_with(table, given).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(tokens):
        before, score = rows[1]["class"], 0.0
        for w in t:
            score += math.log10(chance(before, w))
            before = rows[w]["class"] if w in rows else None
        base = sum(math.log10(((rows[w].n if w in rows else 0) + 1) / (total + len(rows) + 1)) for w in t)
        assert found[i].score == pytest.approx(score, abs=1e-6)
        assert found[i].base_score == pytest.approx(base, abs=1e-6)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(w in rows for w in t), total)


def test_rare_words_get_classes_of_their_neighbours(spark, monkeypatch):
    """Words that tasks do not carry are still told apart by where they stand."""
    monkeypatch.setattr(class_ngrams, "CARRIED", 60)
    texts = two_kinds_of_words(400)
    table = class_ngrams.learn_classes(spark.createDataFrame([(t,) for t in texts], "text string"))
    rare = {r.word: r["class"] for r in table.where("NOT carried AND n >= 3").collect()}
    kinds: dict[int, Counter] = {}
    for word, name in names_of(texts).items():
        if name in rare:
            kinds.setdefault(rare[name], Counter())[word[0]] += 1
    agree = sum(max(c.values()) for c in kinds.values())
    assert len(rare) > 100 and agree >= 0.9 * len(rare)
