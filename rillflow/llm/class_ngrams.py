"""Language-model scores from a class-based bigram model.

Every word of the training text has a learnt class.  Exchange clustering runs
in two parts.  The most frequent words are exchanged one by one between
classes, as long as the likelihood of the class bigrams rises.  Then whole
rounds over the vocabulary move every word to the class that fits the classes
of its neighbours best; the profile of a word's neighbours is counted and
shuffled by Spark, and classes are a stored table.  A text's probability is
the product of class transitions, smoothed with class frequencies, and of word
emissions, discounted so that each class keeps some probability for new words.

Words that make up at least one ``CARRIED``-th of the text travel with the
tasks, so there are at most that many.  They are the neighbours that profiles
are made of.  All other words are joined by word when texts are scored.

Defined results: null text has only its end; rows without an id are training
text; repeated rows are counted and scored again; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.arrays import running_hash, slices, span_hash, text_bytes, word_spans
from rillflow.llm.storage import stored

END = np.uint64(1)
FIRST_WORDS = 512
CLASSES = 48
ROUNDS = 2
CARRIED = 200_000
DISCOUNT = 0.5
TRANSITION_WEIGHT = 20.0
# A profile entry is a neighbour's class in 7 bits, from 64 on for the word behind, below the bits of the word.
ENTRY_BITS, BEHIND = 7, 64
ENTRIES = 1 << ENTRY_BITS

Batches = Iterator[pa.RecordBatch]


class Tokens(NamedTuple):
    """Hashes of words and text ends, where texts begin, and the places of each token's neighbours.

    The end of a text also stands before its first word.
    """

    words: np.ndarray
    first: np.ndarray
    before: np.ndarray
    behind: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    """Words of each text, each text closed by ``END``."""
    found = word_spans(texts)
    words = np.insert(span_hash(running_hash(found.data), found.starts, found.ends), found.first[1:], END)
    first = found.first + np.arange(len(found.first))
    before, behind = np.arange(len(words)) - 1, np.arange(len(words)) + 1
    before[first[:-1]], behind[first[1:] - 1] = first[1:] - 1, first[:-1]
    return Tokens(words, first, before, behind)


class Known(NamedTuple):
    """Words that tasks know, sorted by hash, with their classes (-1: none yet) and counts."""

    words: np.ndarray
    classes: np.ndarray
    counts: np.ndarray

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each word; -1 and 0 if it is not among them."""
        if not len(self.words):
            return np.full(len(words), -1), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        same = self.words[at] == words
        return np.where(same, self.classes[at], -1), np.where(same, self.counts[at], 0)


def _known(rows: DataFrame) -> Known:
    """At most ``CARRIED`` rows of word, class and n."""
    found = rows.select("word", "class", "n").toPandas()
    words = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Known(words[order], found["class"].to_numpy(np.int64)[order], found["n"].to_numpy(np.int64)[order])


def _counted(keys: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct keys with their counts, given out whenever a million of them are held."""
    def merged() -> tuple[np.ndarray, np.ndarray]:
        every, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(every, kind="stable")
        starts = np.flatnonzero(np.concatenate(([True], np.diff(every[order]) != 0)))
        return every[order][starts], np.add.reduceat(counts[order], starts)

    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for part in keys:
        if len(part):
            parts.append(np.unique(part, return_counts=True))
        if sum(len(p[0]) for p in parts) > 2_000_000:
            parts = [merged()]
            if len(parts[0][0]) > 1_000_000:
                yield parts.pop()
    if parts:
        yield merged()


def _count_words(batches: Batches) -> Batches:
    for words, counts in _counted(tokens_of(rows.column("text")).words for rows in slices(batches)):
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Numbers as one binary value for each stretch between ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), data]).cast(pa.binary())


def _step_rows(total: np.ndarray, names: list[str]) -> pa.RecordBatch:
    steps = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(steps), pa.array(total[steps])], names)


def _count_steps(known: Known, size: int) -> Callable[[Batches], Batches]:
    """How often each of ``size`` classes follows each other one, among words that tasks know."""
    def run(batches: Batches) -> Batches:
        total = np.zeros(size * size, np.int64)
        for rows in slices(batches):
            found = tokens_of(rows.column("text"))
            of = known.look_up(found.words)[0]
            both = (of >= 0) & (of[found.before] >= 0)
            total += np.bincount(of[found.before][both] * size + of[both], minlength=size * size)
        yield _step_rows(total, ["step", "n"])
    return run


def _matrix(steps: DataFrame, size: int) -> np.ndarray:
    """Sums of ``n`` by ``step`` as a square matrix."""
    total, found = np.zeros(size * size), steps.groupBy("step").agg(F.sum("n").alias("n")).toPandas()
    total[found["step"].to_numpy(np.int64)] = found["n"]
    return total.reshape(size, size)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """The class of each unit, from the counts of neighbouring units.

    Each unit in turn moves to the class where the likelihood of the class
    bigrams is highest, until a round moves none.
    """
    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-weight, kind="stable")
    of = np.empty(len(pairs), np.int64)
    of[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    joint = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for u in order[weight[order] > 0].tolist():
            own, itself = of[u], pairs[u, u]
            after, before = pairs[u] @ member, pairs[:, u] @ member
            after[own] -= itself
            before[own] -= itself
            joint[own] -= after
            joint[:, own] -= before
            joint[own, own] -= itself
            rows, columns, both = joint.sum(axis=1), joint.sum(axis=0), np.diag(joint)
            # Totals of other classes change too, but not with the class that the unit joins.
            rows, columns = rows + before, columns + after
            gain = ((f(joint + after) - f(joint)).sum(axis=1) - f(both + after)
                    + (f(joint.T + before) - f(joint.T)).sum(axis=1) - f(both + before)
                    + f(both + after + before + itself) + f(both)
                    - f(rows + after.sum() + itself) + f(rows) - f(columns + before.sum() + itself) + f(columns))
            best = int(np.argmax(gain))
            if gain[best] <= gain[own] + 1e-6:
                best = int(own)
            moved += best != own
            of[u] = best
            member[u] = 0
            member[u, best] = 1
            joint[best] += after
            joint[:, best] += before
            joint[best, best] += itself
        if not moved:
            break
    return of


def _profiles(known: Known) -> Callable[[Batches], Batches]:
    """Per word: how often words of each class stand before and behind it."""
    def run(batches: Batches) -> Batches:
        def entries() -> Iterator[np.ndarray]:
            for rows in slices(batches):
                found = tokens_of(rows.column("text"))
                of = known.look_up(found.words)[0]
                word = found.words & ~np.uint64(ENTRIES - 1)
                sides = ((of[found.before], 0), (of[found.behind], BEHIND))
                yield np.concatenate([word[side >= 0] | (side[side >= 0] + add).astype(np.uint64) for side, add in sides])

        for keys, counts in _counted(entries()):
            words = keys & ~np.uint64(ENTRIES - 1)
            starts = np.flatnonzero(np.concatenate(([True], np.diff(words) != 0)))
            values = (keys & np.uint64(ENTRIES - 1)) | (counts.astype(np.uint64) << np.uint64(ENTRY_BITS))
            yield pa.RecordBatch.from_arrays([pa.array(words[starts].view(np.int64)), _packed(values, np.append(starts, len(keys)))],
                                             ["stem", "profile"])
    return run


def _choose(fit: np.ndarray, start: np.ndarray) -> Callable[[Batches], Batches]:
    """The best class of each word, from its profiles in a row.

    ``fit`` has the gain of a class for each profile entry, ``start`` what each class has without any.
    """
    def chosen(words: np.ndarray, profiles: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.argmax(profiles @ fit + start, axis=1).astype(np.int32))], ["stem", "class"])

    def run(batches: Batches) -> Batches:
        last, held = np.zeros(0, np.int64), np.zeros((0, ENTRIES))
        for batch in batches:
            if not batch.num_rows:
                continue
            words = batch.column("stem").to_numpy()
            data, bounds = text_bytes(batch.column("profile"))
            entries, new = data.view(np.uint64), np.concatenate(([True], np.diff(words) != 0))
            place = np.repeat(np.cumsum(new) - 1, np.diff(bounds) // 8) * ENTRIES + (entries & np.uint64(ENTRIES - 1)).astype(np.int64)
            profiles = np.bincount(place, (entries >> np.uint64(ENTRY_BITS)).astype(float), new.sum() * ENTRIES).reshape(-1, ENTRIES)
            words = words[new]
            if len(last) and last[0] == words[0]:
                profiles[0] += held[0]
            elif len(last):
                yield chosen(last, held)
            if len(words) > 1:
                yield chosen(words[:-1], profiles[:-1])
            last, held = words[-1:], profiles[-1:].copy()
        if len(last):
            yield chosen(last, held)
    return run


def learn_classes(texts: DataFrame) -> DataFrame:
    """Every word of a ``text`` column: ``word`` (its hash), ``n``, ``class``, and whether tasks carry it (``carried``)."""
    texts = texts.select("text")
    counts = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    carried = (F.col("n") * CARRIED >= total) | (F.col("word") == int(END))
    known = _known(counts.where(carried).withColumn("class", F.lit(-1)))
    first = np.argsort(-known.counts, kind="stable")[:FIRST_WORDS]
    numbers = known._replace(classes=np.full(len(known.words), -1))
    numbers.classes[first] = np.arange(len(first))
    pairs = _matrix(texts.mapInArrow(_count_steps(numbers, FIRST_WORDS), "step long, n long"), FIRST_WORDS)
    known.classes[first] = exchange_classes(pairs)[:len(first)]
    words = counts
    for _ in range(ROUNDS):
        joint = _matrix(texts.mapInArrow(_count_steps(known, CLASSES), "step long, n long"), CLASSES)
        sizes = joint.sum(axis=0) + 1
        # How much likelier two classes are neighbours than by chance.
        bond = np.log((joint + sizes[:, None] * sizes / sizes.sum()) / (2 * sizes[:, None] * sizes / sizes.sum()))
        fit = np.zeros((ENTRIES, CLASSES))
        fit[:CLASSES], fit[BEHIND:BEHIND + CLASSES] = bond, bond.T
        start = np.log(sizes / sizes.sum())
        profiles = texts.mapInArrow(_profiles(known), "stem long, profile binary")
        chosen = profiles.repartition("stem").sortWithinPartitions("stem").mapInArrow(_choose(fit, start), "stem long, class int")
        stem = F.col("word").bitwiseAND(F.lit(-ENTRIES))
        words = stored(counts.withColumn("stem", stem).join(chosen, "stem", "left").select(
            "word", "n", F.coalesce("class", F.lit(int(np.argmax(start)))).alias("class"), carried.alias("carried")), "word-classes")
        known = _known(words.where("carried"))
    return words


def _sequences(known: Known) -> Callable[[Batches], Batches]:
    """Per document: steps between classes of known words, what their counts give, and the words still to be looked up."""
    def run(batches: Batches) -> Batches:
        row = TaskContext.get().partitionId() << 36
        for rows in slices(batches):
            found = tokens_of(rows.column("text"))
            of, n = known.look_up(found.words)
            before, behind, starts = of[found.before], of[found.behind], found.first[:-1]
            both, rare = np.flatnonzero((of >= 0) & (before >= 0)), np.flatnonzero(of < 0)
            steps = (before[both] * (CLASSES + 1) + of[both]).astype(np.uint16)
            held_out = np.repeat(rows.column("held_out").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(found.first))
            # One number keeps the rows small that are shuffled twice: place, classes before and behind, held out.
            spots = (((rare << 6 | before[rare] + 1) << 6) | behind[rare] + 1) << 1 | held_out[rare]
            looked_up = pa.StructArray.from_arrays([pa.array(spots), pa.array(found.words[rare].view(np.int64))], ["spot", "word"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(rows.num_rows)), rows.column("doc_id"), rows.column("held_out"), pa.array(np.diff(found.first)),
                 pa.array(np.add.reduceat((n > 0).astype(np.int64), starts)), pa.array(np.add.reduceat(np.log10(n + 1), starts)),
                 pa.array(np.add.reduceat(np.where(of >= 0, np.log10(np.maximum(n - DISCOUNT, DISCOUNT)), 0), starts)),
                 _packed(steps, np.searchsorted(both, found.first)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, found.first).astype(np.int32)), looked_up)],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "emitted", "steps", "rare"])
            row += rows.num_rows
    return run


SEQUENCES = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, emitted double, steps binary, "
             "rare array<struct<spot: long, word: long>>")


def _sum_of_steps(batches: Batches) -> Batches:
    total = np.zeros((CLASSES + 1) ** 2, np.int64)
    for batch in batches:
        total += np.bincount(text_bytes(batch.column("steps"))[0].view(np.uint16), minlength=len(total))
    yield _step_rows(total, ["step", "n"])


def _step_scores(scores: np.ndarray) -> Callable[[Batches], Batches]:
    """Replace the steps of each row by the sum of their ``scores``."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            data, bounds = text_bytes(batch.column("steps"))
            sums = np.concatenate(([0.0], scores[data.view(np.uint16)]))
            given = np.diff(bounds) > 0
            total = np.zeros(batch.num_rows)
            if given.any():
                total[given] = np.add.reduceat(sums, bounds[:-1][given] // 2 + 1)
            at = batch.schema.get_field_index("steps")
            yield batch.set_column(at, "steps", pa.array(total))
    return run


def step_scores(joint: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """log10 probability of each class after each other one, with the share of one token of it.

    ``joint`` counts the steps between classes, ``kinds`` the words of each.
    The last row and column are new words: any class may give them, from what
    the discounts of its words leave.
    """
    sizes = joint.sum(axis=0)
    share = (sizes + 1) / (sizes.sum() + len(sizes))
    steps = (joint + TRANSITION_WEIGHT * share) / (joint.sum(axis=1, keepdims=True) + TRANSITION_WEIGHT)
    left = np.where(sizes > 0, DISCOUNT * kinds / np.maximum(sizes, 1), 1.0)
    source = (kinds + 1 / len(kinds)) / (kinds.sum() + 1)
    steps = np.vstack((steps, source @ steps))
    return np.log10(np.column_stack((steps / np.maximum(sizes, 1), steps @ left)))


def is_held_out(doc_id: Column) -> Column:
    """One document in seven, chosen by the checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents(docs: DataFrame) -> DataFrame:
    """Fit on the training documents and score all of them.

    ``score`` is the log10 probability of the text, ``base_score`` that of an
    add-one unigram model, ``perplexity`` the inverse geometric mean per token.
    """
    texts = docs.select(F.col("doc_id").cast("long"), is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return score_with(learn_classes(texts.where("NOT held_out")), texts)


def score_with(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Score ``texts`` (``doc_id``, ``held_out``, ``text``) with the classes that :func:`learn_classes` gave for those not held out."""
    new, size = F.lit(CLASSES), CLASSES + 1
    rows = stored(texts.mapInArrow(_sequences(_known(words.where("carried"))), SEQUENCES), "class-sequences")
    # Stored on the way, so that the shuffles by word are gone before those by text begin.
    looked_up = stored(rows.select("row", F.inline("rare")).join(words.select("word", "n", "class"), "word", "left").select(
        "row", "spot", "n", F.coalesce("class", new).alias("class")), "looked-up-words")
    spot = F.col("spot")
    before, behind = F.shiftright(spot, 7).bitwiseAND(63) - 1, F.shiftright(spot, 1).bitwiseAND(63) - 1
    # Where neighbours both had to be looked up, the step between them belongs to the later one.
    earlier = F.coalesce(F.lag("class").over(Window.partitionBy("row").orderBy("spot")), new)
    rare = stored(looked_up.select(
        "row", (spot.bitwiseAND(1) == 1).alias("held_out"), "n", (F.when(before >= 0, before).otherwise(earlier) * size + F.col("class")).cast("int").alias("step"),
        F.when(behind >= 0, F.col("class") * size + behind).cast("int").alias("next_step")), "rare-words")
    seen = rare.where("NOT held_out").select(F.explode(F.array("step", "next_step")).alias("step")).where("step IS NOT NULL")
    steps = rows.where("NOT held_out").select("steps").mapInArrow(_sum_of_steps, "step long, n long").unionByName(
        seen.groupBy(F.col("step").cast("long").alias("step")).agg(F.count(F.lit(1)).alias("n")))
    joint, kinds = _matrix(steps, size)[:-1, :-1], np.zeros(CLASSES)
    by_class = words.groupBy("class").count().toPandas()
    kinds[by_class["class"].to_numpy(np.int64)] = by_class["count"]
    scores = step_scores(joint, kinds)
    tokens, zero = int(joint.sum()), F.lit(0.0)

    listed = F.lit(scores.ravel().tolist())
    emitted = F.when(F.col("n").isNotNull(), F.log10(F.col("n") - DISCOUNT)).otherwise(zero)
    behind = F.coalesce(F.get(listed, F.col("next_step")), zero)
    rest = rare.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"),
                                   F.sum(F.get(listed, F.col("step")) + behind + emitted).alias("more_score"))
    summed = rows.drop("rare").mapInArrow(_step_scores(scores.ravel()), SEQUENCES.split(", rare")[0].replace("steps binary", "steps double"))
    whole = summed.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) - F.col("n_tokens") * float(np.log10(tokens + kinds.sum() + 1))).alias("base_score"),
        (F.col("steps") + F.col("emitted") + F.coalesce("more_score", zero)).alias("score"))
    return whole.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row of ``documents``."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
