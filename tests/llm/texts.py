"""Small made-up corpora for the tests: odd rows, copies, near copies and shared passages."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, kept boolean, n_words string, doc string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("tarn velo pim oster quay lund brisk fenno dapple moor".split()) + str(rng.randrange(60)) for _ in range(words))


def corpus() -> list[tuple]:
    """Rows with nulls, empty and long texts, repeated rows and ids, and columns whose names operators use too."""
    rng = random.Random(5)
    shared, base = sentence(rng, 70), sentence(rng, 120)
    block = "\n".join(sentence(rng, 9) for _ in range(4))
    texts = [sentence(rng, rng.randrange(1, 200)) for _ in range(12)]
    texts += [base, base, " ".join(base.split()[:60] + ["changed"] + base.split()[61:]), base.upper()]
    texts += [sentence(rng, 30) + " " + shared + " " + sentence(rng, 20), shared, sentence(rng, 15) + "\n" + shared]
    texts += [sentence(rng, 8) + "\n" + block, block + "\n\n" + sentence(rng, 8), block, "a b", "A  B", "one", "", " \n\t", None, sentence(rng, 4000), "ab" * 300]
    rows = [(i, t, "s", True, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (4, "another text under the same id", None, None, None, None), (None, base, None, None, None, None), (None, None, None, None, None, None)]
