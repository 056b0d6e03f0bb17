import math
import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from loanloom.operators import reshape
from loanloom.operators.compare import checksum
from loanloom.operators.ordering import exact_percentiles, with_running_totals
from loanloom.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    estimate_hot_keys,
    lookup_join,
    salted_join,
)
from tests.support import assert_same_rows, get_final_plan, settings, to_sorted_tuples

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 1000)
    return spark.range(12_000, numPartitions=12).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.createDataFrame(
        [(0, "a"), (0, "b"), (2, "c"), (None, "d")], ["key", "value"]
    )
    with settings(spark, {**FORCE_SHUFFLE_SETTINGS, HOT_KEY_ROWS_SETTING: 100}):
        assert len(estimate_hot_keys(skewed, "key")) == 2
        assert_same_rows(
            salted_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
        )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup = skewed.groupBy("key").count()
    with settings(spark, {**FORCE_SHUFFLE_SETTINGS, HOT_KEY_ROWS_SETTING: 50}):
        joined = salted_join(skewed, lookup, "key", "left")
        partition_sizes = Counter(
            row[0] for row in joined.select(F.spark_partition_id(), "count").collect()
        )
    assert max(partition_sizes.values()) < 12_000 / 5


def test_lookup_join_allows_aqe_skew_split_with_aggregated_lookup(spark, skewed):
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    lookup = skewed.groupBy("key").count()
    with settings(spark, {**FORCE_SHUFFLE_SETTINGS, **skew_join_settings}):
        assert "skew=true" not in get_final_plan(skewed.join(lookup, "key"))
        assert "skew=true" in get_final_plan(lookup_join(skewed, lookup, "key"))


def test_lookup_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError):
        lookup_join(skewed, skewed, "key", "full")
    with pytest.raises(TypeError):
        lookup_join(skewed, skewed.select(F.col("key").cast("int")), "key")


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_running_totals_carry_across_range_partitions(spark, groups):
    rng = random.Random(3)
    teams = ["hot"] * 30 + [None] * 15 + list("abcdefghijklmnop")
    rows = [(rng.choice(teams), turn, rng.randint(-5, 9)) for turn in range(600)]
    expected = []
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]) if groups else "", -row[1]))
    for _, group_rows in groupby(sorted_rows, lambda row: row[0] if groups else ""):
        group_rows = list(group_rows)
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        df = spark.createDataFrame(rows, "team string, turn int, points int")
        result = with_running_totals(
            df, groups, [F.desc("turn")], score=F.col("points")
        )
        assert Counter(to_sorted_tuples(result)) == Counter(expected)


def test_exact_percentiles_weight_values_by_frequency(spark):
    rng = random.Random(4)
    rows = [("g", float(value), rng.choice([1, 1, 2, 40])) for value in range(-50, 150)]
    values = [value for _, value, frequency in rows for _ in range(frequency)]
    percentiles = [1, 25, 50, 99, 100]
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        df = spark.createDataFrame(rows, "name string, value double, frequency long")
        (actual,) = to_sorted_tuples(exact_percentiles(df, ["name"], percentiles))
    expected = [
        values[math.ceil(len(values) * percentile / 100) - 1]
        for percentile in percentiles
    ]
    assert actual == ("g", len(values), len(rows), *expected)


def test_top_n_per_group_limits_before_shuffle(skewed):
    plan = get_final_plan(reshape.top_n_per_group(skewed, ["key"], ["id"], 3))
    assert "3, Partial" in plan


def test_oversized_catalogue_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(reshape, "MAX_CATALOGUE_ENTRIES", 3)
    single_row_df = spark.range(1)
    assert single_row_df.select(
        reshape.catalogue_entries(spark.range(3), "id")
    ).first()[0] == [0, 1, 2]
    with pytest.raises(Exception, match="at most 3 entries"):
        single_row_df.select(reshape.catalogue_entries(spark.range(9), "id")).first()


def test_checksum_ignores_row_order_but_detects_duplicates_and_null_position(spark):
    def compute_checksum(*rows):
        df = spark.createDataFrame(rows, "a string, b string")
        return df.agg(checksum(df)).first()[0]

    first, second = ("x", None), ("y", "z")
    assert compute_checksum(first, second) == compute_checksum(second, first)
    assert (
        len(
            {
                compute_checksum(first),
                compute_checksum((None, "x")),
                compute_checksum(("x", "")),
                compute_checksum(first, first, first),
            }
        )
        == 4
    )
