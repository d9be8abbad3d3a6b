"""Key-hash routing compatible with the common log producer partitioner.

Producers place a keyed record in partition
``(murmur2(key bytes) & 0x7fffffff) % n``.  Spark's own ``hash`` is Murmur3
and gives other partitions, so the 32-bit MurmurHash2 is built here from
built-in column functions: it stays inside the JVM, needs no Python worker
and runs on every executor.  32-bit words are held in non-negative longs and
masked after every multiply, so nothing overflows under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash2 constants used by log producers: the seed, the multiplier and
# the shift of the mixing step.
MURMUR2_SEED = 0x9747B28C
MURMUR2_M = 0x5BD1E995
MURMUR2_R = 24

_MASK = 0xFFFFFFFF


def _mul(x: Column) -> Column:
    return (x * F.lit(MURMUR2_M)).bitwiseAND(F.lit(_MASK))


def _hex_byte(hexed: Column, index: Column) -> Column:
    """Byte ``index`` (0-based) of the key, from its hex text."""
    return F.conv(F.substr(hexed, index * 2 + 1, F.lit(2)), 16, 10).cast("bigint")


def _let(value: Column, fn) -> Column:
    """Evaluate ``fn`` on ``value`` once, as a local binding."""
    return F.transform(F.array(value), fn)[0]


def murmur2_unsigned(key_bytes: Column) -> Column:
    """MurmurHash2 of a binary column as an unsigned 32-bit value in a long."""
    hexed = F.hex(key_bytes)
    n = F.octet_length(key_bytes).cast("bigint")
    n4 = F.floor(n / 4).cast("bigint")

    def word(i: Column) -> Column:
        # Four bytes, little-endian.
        parts = [F.substr(hexed, i * 8 + o, F.lit(2)) for o in (7, 5, 3, 1)]
        return F.conv(F.concat(*parts), 16, 10).cast("bigint")

    def step(h: Column, i: Column) -> Column:
        k = _let(_mul(word(i)), lambda k1: _mul(k1.bitwiseXOR(F.shiftright(k1, MURMUR2_R))))
        return _mul(h).bitwiseXOR(k)

    start = (F.lit(MURMUR2_SEED).cast("bigint").bitwiseXOR(n)).bitwiseAND(F.lit(_MASK))
    body = F.aggregate(F.filter(F.sequence(F.lit(0).cast("bigint"), n4), lambda x: x < n4), start, step)
    base = n4 * 4
    rem = n % 4
    tail = (F.when(rem >= 3, F.shiftleft(_hex_byte(hexed, base + 2), 16)).otherwise(F.lit(0).cast("bigint"))
            .bitwiseXOR(F.when(rem >= 2, F.shiftleft(_hex_byte(hexed, base + 1), 8)).otherwise(F.lit(0).cast("bigint")))
            .bitwiseXOR(F.when(rem >= 1, _hex_byte(hexed, base)).otherwise(F.lit(0).cast("bigint"))))
    h = _let(body.bitwiseXOR(tail), lambda x: F.when(rem >= 1, _mul(x)).otherwise(x))
    h = _let(h, lambda x: x.bitwiseXOR(F.shiftright(x, 13)))
    h = _let(h, lambda x: _mul(x))
    return _let(h, lambda x: x.bitwiseXOR(F.shiftright(x, 15)))


def murmur2(key_bytes: Column) -> Column:
    """MurmurHash2 as a signed 32-bit integer."""
    u = murmur2_unsigned(key_bytes)
    return F.when(u >= F.lit(2 ** 31), u - F.lit(2 ** 32)).otherwise(u).cast("int")


def key_hash_partition(key_bytes: Column, num_partitions: int) -> Column:
    """``(murmur2(key) & 0x7fffffff) % n``: the producer's partition for a key."""
    return F.pmod(murmur2_unsigned(key_bytes).bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(num_partitions)).cast("int")
