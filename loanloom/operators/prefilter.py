"""Bloom filtering to drop non-matching rows before a join's shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 5
_MAX_WORDS = 1 << 20


def _bloom_word_and_mask(key: str, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask in a Bloom filter of 64-bit words."""
    # The constant decorrelates this hash from any hash used to partition the rows.
    key_hash = F.xxhash64(key, F.lit(1))
    positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    ]
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def bloom_prefilter(rows: DataFrame, keys: DataFrame, on: str, size: int) -> DataFrame:
    """Return all rows whose join key is in `keys`, plus some false positives.

    `size` is the approximate number of keys. `rows` is not shuffled; only a Bloom filter of bounded
    size is broadcast. The false positive rate is about 1% and rises beyond five million keys, so an
    exact join must follow. The join key must have the same type on both sides.
    """
    word_index, mask = _bloom_word_and_mask(
        on, min(size // _KEYS_PER_WORD + 1, _MAX_WORDS)
    )
    bloom_filter = keys.groupBy(word_index.alias("_marked_word")).agg(
        F.bit_or(mask).alias("_marked_bits")
    )
    might_contain = F.expr("_word = _marked_word AND (_bits & _marked_bits) = _bits")
    probes = rows.withColumns({"_word": word_index, "_bits": mask})
    return probes.join(F.broadcast(bloom_filter), might_contain, "semi").drop(
        "_word", "_bits"
    )
