"""Each operator on small made-up rows, against plain Python that tries everything."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from rillflow.llm import class_ngrams, line_windows, near_dups, phrase_index, quality, repeats, shards
from tests.llm.texts import SCHEMA, WORD, corpus


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_quality_measures(docs, empty, rows):
    def expected(doc_id, text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            covered |= {i, i + 1, i + 2} if seen[window] > 1 else set()
        return doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    found = quality.document_measures(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, found)) == Counter(expected(*r[:2]) for r in rows)
    assert quality.document_measures(empty).count() == 0
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_near_duplicates_find_all_components(docs, empty, rows):
    sets = []
    for doc_id, text, *_ in rows:
        w = lowered(text)
        sets.append((doc_id, {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((d for (d, _), h in zip(sets, group) if h == g and d is not None), default=None) for g in group}
    expected = Counter((d, len(s), first[g] if s else d) for (d, s), g in zip(sets, group))
    found = near_dups.near_duplicates(docs, size=3, percent=85)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == expected
    assert near_dups.near_duplicates(empty).count() == 0


def test_pairs_at_the_threshold_share_a_bucket():
    import numpy as np

    rng = np.random.default_rng(4)
    functions = near_dups.hash_functions(near_dups.bands_for(0.8))
    apart = 0
    for _ in range(20_000):
        shingles = rng.integers(0, 1 << 63, 50, dtype=np.uint64)
        one, other = (near_dups.runs_of_bands(near_dups.signature(x, functions)) for x in (shingles[:45], shingles[5:]))
        apart += not (one == other).any()
    assert apart == 0


def test_one_of_each_group_stays(docs):
    kept = near_dups.keep_one_of_each(docs)
    texts = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len([t for t in texts if t and len(t) > 30]) == len({t for t in texts if t and len(t) > 30})


def test_blocks_join_components_that_leaders_miss():
    import numpy as np
    import pyarrow as pa

    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:99] + ["x"]), " ".join(f"v{i}" for i in range(100))]
    block = pa.table({"text": texts, "part": [0, 0, 0], "root": np.arange(3), "set_key": np.arange(3) + 10, "low": [0] * 3, "high": [0] * 3})
    assert near_dups._join_components(3, 85)(block).to_pylist() == [{"a": 10, "b": 11}]


def test_line_windows(docs, empty, rows):
    seen, removed = set(), {}
    for doc_id, text in sorted({(-1 if r[0] is None else r[0], r[1] or "") for r in rows}):
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if WORD.search(x)]
        gone = set()
        for k in range(len(full) - 2):
            window = tuple(lines[i] for i in full[k:k + 3])
            gone |= set(full[k:k + 3]) if window in seen else set()
            seen.add(window)
        removed[doc_id, text] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    found = line_windows.remove_repeated_lines(docs).select("row.doc_id", "text").collect()
    assert Counter((r.doc_id, r.text or "") for r in found) == Counter((r[0], removed[-1 if r[0] is None else r[0], r[1] or ""]) for r in rows)
    assert line_windows.keep_new_lines(empty).columns == empty.columns
    assert line_windows.remove_repeated_lines(empty).count() == 0


def test_phrase_index(spark, docs, empty, rows):
    long = next(r[1] for r in rows if r[1] and len(r[1].split()) > 100)
    items = [(1, " ".join(long.split()[20:45])), (1, " ".join(long.split()[20:45])), (10, "A B"), (2, "words that stand nowhere"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item_id, text in items:
        w = lowered(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item_id))
    expected = Counter()
    for doc_id, text, *_ in rows:
        w, hit, found = lowered(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        expected[doc_id, len(w), len(hit), ",".join(sorted(found))] += 1
    got = phrase_index.contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r.item_ids)) for r in got) == expected
    assert phrase_index.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert phrase_index.contamination(empty, benchmark).count() == 0


def test_proximity_matches(spark):
    from pyspark.sql import functions as F

    texts = spark.createDataFrame([(1, "red x green"), (2, "red " + "x " * 30 + "green"), (3, "green red")], "doc_id long, text string")
    index = phrase_index.PhraseIndex(texts.withColumn("text_hash", F.xxhash64("text")), spark.createDataFrame([("7", "red green")], "item_id string, text string").toPandas())
    assert sorted(r.doc_id for r in index.near(within=5).collect()) == [1, 3]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 0])
def test_repeated_strings(docs, empty, rows, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, t in texts:
        gone = set()
        for i in range(len(t) - 199):
            gone |= set(range(i, i + 200)) if seen[t[i:i + 200]] > 1 else set()
        expected[doc_id, len(t), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(t) if i not in gone)] += 1
    found = repeats.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_common_prefix_intervals():
    assert sorted(repeats.common_prefix_intervals([1, 3, 0, 2])) == [(0, 0, 4), (1, 0, 2), (2, 3, 4), (3, 1, 2)]


def test_sharding(docs, empty, rows):
    found = shards.assign_shards(docs, 4).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.assign_shards(empty, 4).count() == 0
    assert shards.smallest_capacity([3, 1, 4, 1, 5, 9, 2], 3) == 11
    assert shards.cut([3, 1, 4, 1, 5, 9, 2], 3) == [0, 0, 0, 0, 1, 2, 2]


def test_language_model(docs, empty, rows):
    found = class_ngrams.score_documents(docs).collect()
    assert {(r.doc_id, r.held_out) for r in found if r.doc_id is not None} == {(r[0], zlib.crc32(str(r[0]).encode()) % 7 == 2) for r in rows if r[0] is not None}
    train = Counter(w for r in rows if r[0] is None or zlib.crc32(str(r[0]).encode()) % 7 != 2 for w in [*lowered(r[1]), None])
    assert {r.train_tokens for r in found} == {sum(train.values())}
    assert Counter((r.doc_id, r.n_tokens, r.n_known) for r in found) == Counter(
        (r[0], len(lowered(r[1])) + 1, sum(w in train for w in [*lowered(r[1]), None])) for r in rows)
    assert all(r.score < 0 for r in found)
    assert class_ngrams.score_documents(empty).count() == 0


def test_word_order_makes_held_out_text_likelier(spark):
    rng = random.Random(3)
    texts = [" ".join(f"{'ab'[i % 2]}{rng.randrange(30)}" for i in range(80)) for _ in range(60)]
    found = class_ngrams.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("held_out").collect()
    assert found and all(r.score > r.base_score for r in found)


def test_exchange_separates_alternating_words():
    import numpy as np

    pairs = np.zeros((6, 6))
    pairs[:3, 3:] = pairs[3:, :3] = 10
    of = class_ngrams.exchange_classes(pairs, classes=2)
    assert len(set(of[:3])) == 1 and len(set(of[3:])) == 1 and of[0] != of[3]
