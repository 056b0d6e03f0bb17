"""Skew-tolerant joins between a large table and a lookup table with few rows per key.

Prefer aggregating the large side first where possible. Use these joins when every row must be
preserved and a single key may account for a large share of them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is hot, and is salted into buckets of about this size.
HOT_KEY_ROWS_SETTING = "spark.loanloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_MAX_SALTED_KEYS = 200
_MAX_SALTS_PER_KEY = 20_000
_SAMPLED_ROWS_PER_SALT = 50
_MANY_TO_MANY_ROWS_PER_SALT = 250
_SALT_COLUMN = "_join_slice"


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def estimate_hot_keys(
    df: DataFrame, on: str | Sequence[str], rows_per_salt: int | None = None
) -> dict[int, int]:
    """Estimate the hottest keys and return a mapping from key hash to number of salts.

    This runs a small job over a sample of the key columns. The estimate only affects how work is
    distributed, never the join result.
    """
    setting = df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    rows_per_salt = rows_per_salt or int(setting)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    num_salts = F.least(
        F.ceil(F.count("*") / (fraction * rows_per_salt)), F.lit(_MAX_SALTS_PER_KEY)
    )
    hot_keys = (
        df.select(_as_list(on))
        .sample(fraction=fraction, seed=0)
        .groupBy(F.xxhash64(*_as_list(on)))
        .agg(num_salts.alias("slices"))
        .filter(F.col("slices") > 1)
        .orderBy(F.desc("slices"))
    )
    return dict(hot_keys.take(_MAX_SALTED_KEYS))


def salt_count(on: str | Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    """Return the number of salts for a row's key, given the result of `estimate_hot_keys`."""
    if not hot_keys:
        return F.lit(1)
    pairs = ", ".join(
        f"{key_hash}L, {num_salts}L" for key_hash, num_salts in hot_keys.items()
    )
    return F.coalesce(
        F.try_element_at(F.expr(f"map({pairs})"), F.xxhash64(*_as_list(on))), F.lit(1)
    )


def _add_salt(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    hot_keys: Mapping[int, int] | None,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of `df` and replicate each lookup row for every salt of its key."""
    if df.select(keys).dtypes != lookup.select(keys).dtypes:
        raise TypeError(f"the types of {keys} differ between the two sides")
    # Salts must be non-nullable, or Spark would push a null filter on them down to the scans.
    if hot_keys:
        num_salts = salt_count(keys, hot_keys)
        salt = F.when(num_salts > 1, F.pmod(F.xxhash64(*df.columns), num_salts))
        row_salt = F.coalesce(salt, F.lit(0))
        lookup_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    else:
        # Always 0, but not a literal, which Spark would drop from the join keys.
        row_salt = lookup_salt = F.xxhash64(*keys).bitwiseAND(0)
    return df.withColumn(_SALT_COLUMN, row_salt), lookup.withColumn(
        _SALT_COLUMN, lookup_salt
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_keys: Mapping[int, int] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join whose skewed partitions can always be split.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, which is not true of a lookup just grouped by the join key. Adding a salt to the join
    keys forces a shuffle on each side. Keys in `hot_keys` (see `estimate_hot_keys`) are spread over
    several salts, and their lookup rows are replicated for each. Spark still broadcasts small
    lookups automatically. Join keys must have the same types on both sides.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join can't be a {how} join")
    df, lookup = _add_salt(df, lookup, _as_list(on), hot_keys)
    return df.join(lookup, [*_as_list(on), _SALT_COLUMN], how).drop(_SALT_COLUMN)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` with hot keys estimated from `df`, which should be cheap to scan."""
    return lookup_join(df, lookup, on, how, estimate_hot_keys(df, on))


def many_to_many_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Perform an inner join in which a key may have many rows on both sides.

    Such keys have small inputs but large outputs, so AQE tends to coalesce their partitions instead
    of splitting them. This join salts them into small buckets and fixes the partition count.
    """
    left, right = _add_salt(
        left, right, [on], estimate_hot_keys(left, on, _MANY_TO_MANY_ROWS_PER_SALT)
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(num_partitions, on, _SALT_COLUMN) for side in (left, right)
    )
    return left.join(right, [on, _SALT_COLUMN]).drop(_SALT_COLUMN)
