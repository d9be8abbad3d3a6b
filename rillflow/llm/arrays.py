"""Words and byte strings of many texts as arrays of 64-bit hashes.

Texts of one Arrow column are hashed together: a running polynomial over all
bytes gives the hash of any span by one subtraction, so a word, a run of words
or a fixed window of bytes costs a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U64 = np.uint64
_BASE, _ROUNDS = _U64(0x9E3779B97F4A7C15), (_U64(0xBF58476D1CE4E5B9), _U64(0x94D049BB133111EB))
# Places weigh powers of the base; its inverse takes the weight of a span's start away.
_BASES, _STEP = (_BASE, _U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))), 1 << 16
_SMALL_STEPS = [np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(_STEP - 1, base, np.uint64)))) for base in _BASES]
_BYTE = np.random.default_rng(20250203).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Words(NamedTuple):
    """Word hashes of several texts; those of text ``i`` are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each number over all its bits."""
    x = (x ^ (x >> _U64(30))) * _ROUNDS[0]
    x = (x ^ (x >> _U64(27))) * _ROUNDS[1]
    return x ^ (x >> _U64(31))


def _sizes(column: pa.Array) -> np.ndarray:
    """Bytes of each text, or of each list of 64-bit numbers."""
    sizes = pc.multiply(pc.list_value_length(column), 8) if pa.types.is_list(column.type) else pc.binary_length(column)
    return pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices(batches: Iterator[pa.RecordBatch], *columns: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most`` bytes in ``columns`` (``text`` if none is named); one longer row is a piece of its own."""
    for batch in batches:
        group = np.cumsum(sum(_sizes(batch.column(c)) for c in columns or ("text",))) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the borders between its texts. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return every[bounds[0]:bounds[-1]], bounds - bounds[0]


def _large_steps(k: int, n: int) -> np.ndarray:
    """Every ``_STEP``-th power, as far as places below ``n`` need them."""
    steps = np.full(n // _STEP + 1, pow(int(_BASES[k]), _STEP, 1 << 64), np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    for i, large in enumerate(_large_steps(0, len(data))):
        part = data[i * _STEP:(i + 1) * _STEP]
        terms = _BYTE[part] * (_SMALL_STEPS[0][:len(part)] * large)
        if len(part):
            terms[:1] += sums[i * _STEP]
        np.cumsum(terms, out=sums[i * _STEP + 1:i * _STEP + 1 + len(part)])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the spans ``start:end``; equal strings have equal hashes."""
    large = _large_steps(1, len(sums))
    if isinstance(start, slice):
        undo = np.multiply.outer(large, _SMALL_STEPS[1]).ravel()[:len(sums)][start]
    else:
        undo = _SMALL_STEPS[1][start % _STEP] * large[start // _STEP]
    return mix((sums[end] - sums[start]) * undo)


class Spans(NamedTuple):
    """Where the words of several texts start and end in their joined lower-case bytes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def word_spans(texts: pa.Array, inside: np.ndarray = NOT_SPACE) -> Spans:
    """Words of each text after A-Z became lower case; ``inside`` says which bytes belong to words."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    opens, closes = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    opens[filled] = word[1:-1][filled]
    closes[filled[1:] - 1] = word[1:-1][filled[1:] - 1]
    starts = np.flatnonzero(opens)
    return Spans(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def split_words(texts: pa.Array, inside: np.ndarray = NOT_SPACE) -> Words:
    """Hashes of the words of each text, without regard to the case of A-Z."""
    found = word_spans(texts, inside)
    return Words(span_hash(running_hash(found.data), found.starts, found.ends), found.first)


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words; fewer words are one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _BASE + words[i:len(words) - size + 1 + i]
    return mix(total)


def least_of_windows(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring numbers."""
    span = 1
    while 2 * span <= size:
        x, span = np.minimum(x[:-span], x[span:]), 2 * span
    rest = size - span
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


class Anchors(NamedTuple):
    """Places picked by content: every window with the same content picks the same place in it.

    Windows ``first`` to ``last`` of text ``text`` have their anchor at ``place``.
    """

    text: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray


def anchors(grams: np.ndarray, bounds: np.ndarray, gram: int, window: int) -> Anchors:
    """Anchors of all windows that lie within one text; ``grams`` starts at each place, ``bounds`` parts the texts."""
    none = np.zeros(0, np.int64)
    if bounds[-1] < window:
        return Anchors(none, none, none, none)
    low = np.uint64((1 << int(len(grams)).bit_length()) - 1)
    least = least_of_windows((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
    inside = np.zeros(bounds[-1] + 1, np.int32)
    long = np.diff(bounds) >= window
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - window + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside) > 0)
    if not len(windows):
        return Anchors(none, none, none, none)
    place = (least[windows] & low).astype(np.int64)
    new = np.flatnonzero((np.diff(place) != 0) | (np.diff(windows) != 1)) + 1
    starts, ends = np.concatenate(([0], new)), np.concatenate((new - 1, [len(windows) - 1]))
    first = windows[starts]
    return Anchors(np.searchsorted(bounds, first, "right") - 1, place[starts], first, windows[ends])
