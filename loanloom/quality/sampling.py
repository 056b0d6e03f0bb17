"""Stratified sampling of applications for manual audit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.draws import DEFAULT_SEED, RowRandom
from loanloom.functions.numbers import ceil_divide
from loanloom.operators.loans import filter_not_null

_STRATUM_COLUMNS = ("product_type", "application_channel")
_BAND_BITS = 12


def draw_audit_sample(
    applications: DataFrame, one_in: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly one in `one_in` applications, rounded up, from each product and channel.

    Each application gets a random sort key, and the lowest keys are selected. Keys are uniformly
    distributed over 4096 buckets, whose cumulative counts give each bucket's rank offset. Only the
    lowest buckets are sorted, each independently, regardless of stratum size.
    """
    population_df = (
        filter_not_null(applications, "application_id")
        .select(*_STRATUM_COLUMNS, "application_id")
        .distinct()
    )
    random_key = RowRandom(seed, *_STRATUM_COLUMNS, "application_id").bits("audit")
    population_df = population_df.select(
        F.struct(*_STRATUM_COLUMNS).alias("stratum"),
        F.shiftright(random_key, 64 - _BAND_BITS).alias("band"),
        random_key.alias("ticket"),
        "application_id",
    )
    stratum_window = Window.partitionBy("stratum")
    sample_size = ceil_divide(F.col("stratum_size"), one_in)
    selected_buckets_df = (
        population_df.groupBy("stratum", "band")
        .count()
        .withColumn(
            "before",
            F.sum("count").over(stratum_window.orderBy("band")) - F.col("count"),
        )
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .filter(F.col("before") < sample_size)
    )
    bucket_window = Window.partitionBy("stratum", "band").orderBy(
        "ticket", "application_id"
    )
    return (
        population_df.join(selected_buckets_df, ["stratum", "band"])
        .withColumn("draw_no", F.col("before") + F.row_number().over(bucket_window))
        .filter(F.col("draw_no") <= sample_size)
        .select("stratum.*", "draw_no", "stratum_size", "application_id")
    )
