"""Reconcile and repair the migrated loan applications table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.functions.numbers import sum_counts
from loanloom.functions.parsing import parse_migrated_date
from loanloom.operators.compare import ReconciliationError, count_row_occurrences
from loanloom.operators.skew import lookup_join
from loanloom.reports.customers import REPORT_KEY, customer_ratings
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import LoanTables
from loanloom.sources.versions import VersionedTable

LAYOUT = layouts.MANAGED["loan_applications"]
INSERT, REPLACE, DELETE, KEEP = ACTIONS = ("insert", "replace", "delete", "keep")

_PARITY_METRICS = {
    "applications": "total_applications",
    "approved": "approved_applications",
    "amount": "total_loan_amount",
    "rating": "customer_rating",
}


def cast_application_types(migrated_df: DataFrame) -> DataFrame:
    """Cast date strings and wide numerics to schema types, listing failures in `failed_columns`."""
    columns, failures = [], []
    for field in layouts.APPLICATIONS:
        if field.name not in LAYOUT.names:
            continue
        raw_value = value = F.col(field.name)
        if field.dataType == layouts.DATE:
            value = parse_migrated_date(raw_value)
            failures.append(F.when(value.isNull() & (raw_value != ""), field.name))
        elif field.dataType == layouts.MONEY:
            value = raw_value.try_cast(layouts.MONEY)
            failures.append(F.when(value.isNull() & raw_value.isNotNull(), field.name))
        columns.append(value.alias(field.name))
    return migrated_df.select(
        *columns, F.concat_ws(",", *failures).alias("failed_columns")
    )


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key `id` by wrapping the application id in a struct."""
    return df.withColumn("id", F.struct("application_id"))


def _count_row_occurrences(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    sides = {"source": source_df, "target": target_df}
    return _with_null_safe_key(
        count_row_occurrences(
            {name: layouts.conform_to_schema(df, LAYOUT) for name, df in sides.items()}
        )
    )


def _aggregate_by_id(counts_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return counts_df.groupBy("id").agg(
        F.sum("source").alias("source_rows"),
        F.sum("target").alias("target_rows"),
        F.bool_or(F.col("source") != F.col("target")).alias("differs"),
        *extra_aggs,
    )


def _changed_columns(counts_df: DataFrame) -> DataFrame:
    """For each id, list the columns with a value found only in the source or only in the target."""
    compared_columns = LAYOUT.names[1:]
    values = F.array(*[F.col(name).cast("string") for name in compared_columns])
    changed_names = [
        F.when(F.bool_or(F.col("at") == index), name)
        for index, name in enumerate(compared_columns)
    ]
    return (
        counts_df.select(
            "id", "source", "target", F.posexplode(values).alias("at", "value")
        )
        .groupBy("id", "at", "value")
        .agg(F.least(F.sum("source"), F.sum("target")).alias("on_both_sides"))
        .filter(F.col("on_both_sides") == 0)
        .groupBy("id")
        .agg(F.concat_ws(",", *changed_names).alias("changed_columns"))
    )


def diff_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each application id whose source and target rows differ, with the mismatch details."""
    counts_df = _count_row_occurrences(source_df, target_df)
    has_unmatched_row = F.bool_or(F.least("source", "target") == 0).alias("one_sided")
    mismatch_type = (
        F.when(F.col("target_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "extra")
        .when(F.col("one_sided"), "changed")
        .otherwise("repeat_count")
    )
    mismatches_df = (
        _aggregate_by_id(counts_df, has_unmatched_row)
        .filter("differs")
        .withColumn("finding", mismatch_type)
    )
    is_changed = F.col("finding") == "changed"
    # Compare columns only for changed ids, which are rare after a successful migration.
    column_diff_df = _changed_columns(
        lookup_join(counts_df, mismatches_df.filter(is_changed), "id", "semi")
    )
    return mismatches_df.join(column_diff_df, "id", "left").select(
        "id.application_id",
        "source_rows",
        "target_rows",
        "finding",
        F.when(is_changed, F.coalesce("changed_columns", F.lit(""))).alias(
            "changed_columns"
        ),
    )


def _sync_actions(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the sync `action` for each id whose rows differ."""
    action = (
        F.when(F.col("target_rows") == 0, INSERT)
        .when(F.col("source_rows") == 0, DELETE)
        .otherwise(REPLACE)
    )
    return (
        _aggregate_by_id(_count_row_occurrences(source_df, target_df))
        .filter("differs")
        .select("id", action.alias("action"))
    )


def _sync_summary(
    actions_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    def select_metrics(df: DataFrame, suffix: str) -> DataFrame:
        amount = F.col("loan_amount").alias(f"amount_{suffix}")
        return _with_null_safe_key(df).select(
            "id", F.lit(1).alias(f"rows_{suffix}"), amount
        )

    count_columns = ("rows_before", "rows_after")
    amount_columns = ("amount_before", "amount_after")
    per_id_df = (
        select_metrics(before_df, "before")
        .unionByName(select_metrics(after_df, "after"), allowMissingColumns=True)
        .groupBy("id")
        .agg(*[F.sum(name).alias(name) for name in count_columns + amount_columns])
        .join(actions_df, "id", "left")
        .fillna({"action": KEEP})
    )
    exploded_actions = F.explode(F.lit(list(ACTIONS))).alias("action")
    all_actions_df = actions_df.sparkSession.range(1, numPartitions=1).select(
        exploded_actions
    )
    return (
        per_id_df.unionByName(all_actions_df, allowMissingColumns=True)
        .groupBy("action")
        .agg(
            F.count("id").alias("ids"),
            *[sum_counts(name).alias(name) for name in count_columns],
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in amount_columns],
        )
    )


def sync_applications(
    source_df: DataFrame, target_df: DataFrame, folder: str
) -> DataFrame:
    """Sync the versioned table in `folder` with the source and return totals per action.

    `target_df` is the initial state if no version has been published yet. Only ids that differ are
    copied from the source, and the result is validated against the source before it is published.
    """
    table = VersionedTable(source_df.sparkSession, folder)
    source_df, before_df = (
        layouts.conform_to_schema(source_df, LAYOUT),
        table.latest() or target_df,
    )
    actions_df = materialize(_sync_actions(source_df, before_df), "sync_actions")
    unchanged_df = _with_null_safe_key(before_df).join(actions_df, "id", "anti")
    upserts_df = _with_null_safe_key(source_df).join(actions_df, "id", "semi")

    def validate_against_source(synced_df: DataFrame) -> None:
        mismatch_count = (
            _count_row_occurrences(source_df, synced_df)
            .filter(F.col("source") != F.col("target"))
            .count()
        )
        if mismatch_count:
            raise ReconciliationError(
                f"{mismatch_count} rows still differ from the source"
            )

    after_df = table.publish(
        unchanged_df.unionByName(upserts_df).drop("id"), check=validate_against_source
    )
    return _sync_summary(actions_df, before_df, after_df)


def check_report_parity(tables: LoanTables, migrated_df: DataFrame) -> DataFrame:
    """Return customers whose report metrics or rating change with the migrated applications."""

    def compute_metrics(applications_df: DataFrame, side: str) -> DataFrame:
        rounded_amount = F.col("loan_amount").cast("decimal(32,2)")
        ratings_df = customer_ratings(
            tables._replace(
                applications=applications_df.withColumn("loan_amount", rounded_amount)
            )
        )
        metrics = F.struct(
            *[F.col(column).alias(alias) for alias, column in _PARITY_METRICS.items()]
        )
        return ratings_df.select(
            F.struct(*REPORT_KEY).alias("customer"), metrics.alias(side)
        )

    sides = {"source": tables.applications, "target": migrated_df}
    source_df, target_df = (
        compute_metrics(applications_df, side)
        for side, applications_df in sides.items()
    )
    metric_columns = [
        F.col(side)[metric].alias(f"{side}_{metric}")
        for side in sides
        for metric in _PARITY_METRICS
    ]
    return (
        source_df.join(target_df, "customer", "full")
        .filter(~F.col("source").eqNullSafe(F.col("target")))
        .select("customer.*", *metric_columns)
    )
