"""Approximate distinct counts using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**15 registers give a standard error of about 0.6%.
_REGISTER_BITS = 15


def sketch_key(value: Column) -> Column:
    """Hash a value of any type into a sketch key, preserving nulls.

    Without hashing, sketches would skip empty strings.
    """
    return F.when(value.isNotNull(), F.xxhash64(value))


def distinct_sketch(key: Column | str) -> Column:
    """Aggregate `sketch_key` values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(key, _REGISTER_BITS)
