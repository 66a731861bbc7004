"""A Bloom filter using built-in expressions, for pruning non-matching rows before a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.staging import Stage, materialize

# Bits set per key within one 64-bit word, and target keys per word. These give a false
# positive rate of about 1 in 200.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4

# Caps the filter at 32 MB. Beyond that capacity, the false positive rate increases.
_MAX_WORDS = 1 << 22


def bloom_might_contain(
    table: DataFrame, key: str, stage: Stage = materialize
) -> Column:
    """Build a Bloom filter predicate from the table's keys, for a ``key`` column of the same type."""
    keys = table.select(key).dropna()
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    one = F.lit(1).cast("bigint")
    bitmask = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (
            F.call_function("shiftleft", one, _bit_index(key_hash, i))
            for i in range(_BITS_PER_KEY)
        ),
    )
    bitmap = stage(
        keys.select(word_index.alias("word"), bitmask.alias("bits"))
        .union(table.sparkSession.range(num_words).select("id", F.lit(0)))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "bitmap"
            )
        )
    )
    all_bits_set = (
        F.get(bitmap.scalar(), word_index.cast("int")).bitwiseAND(bitmask) == bitmask
    )
    return F.col(key).isNotNull() & all_bits_set


def _bit_index(key_hash: Column, chunk_index: int) -> Column:
    return F.shiftright(key_hash, 6 * chunk_index).bitwiseAND(63).cast("int")
