"""Test helpers for building small tables and comparing results."""

import io
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom import layouts
from loanloom.sql_checks import load_statement


def _coerce_value(value, data_type: pa.DataType):
    if value is None or isinstance(value, date):
        return value
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return value


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `table`.

    Omitted columns are null. Dates and decimals may be given as strings.
    """
    schema = to_arrow_schema(layouts.TABLE_SCHEMAS[table])
    typed_rows = [
        {name: _coerce_value(v, schema.field(name).type) for name, v in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), layouts.TABLE_SCHEMAS[table]
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for table in layouts.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (v is None, v) if not isinstance(v, float) else (False, round(v, 4))
        for v in row
    )


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls last."""
    return sorted((tuple(row.values()) for row in records(data)), key=_row_sort_key)


def _values_equal(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return type(first) is type(second) and first == second


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str | Path
) -> None:
    expected = run_sql(data_dir, load_statement(query_name))
    assert result.schema.names == expected.schema.names
    assert_same_rows(result, expected)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def evaluate(
    spark: SparkSession, data_type: str, values: Iterable, column_fn: Callable
) -> list:
    """Apply a column function to each value and collect the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(df.value)).collect()]


def make_delivery(table: str, *lines: str, day: int = 1, name: str = "") -> list[dict]:
    """Build the rows of a delivered CSV file: a header followed by `lines`."""
    metadata = {
        "file_name": name or f"{table}_{day}.csv",
        "delivered_at": f"2025-07-{day:02}",
    }
    numbered_lines = enumerate(["header", *lines], start=1)
    return [
        {**metadata, "table_name": table, "line_no": n, "line": line}
        for n, line in numbered_lines
    ]


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


class Interrupted(Exception):
    """Raised to simulate a crash at a chosen point."""


def interrupt(*_arguments, **_options):
    raise Interrupted


def table_rows(columns: str, *values: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in `columns`."""
    return [dict(zip(columns.split(), row)) for row in values]


@contextmanager
def spark_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's Spark metrics.

    The keys are `jobs`, `rows_read` and `bytes_shuffled`.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may already have been evicted from Spark's status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage_data = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage_data.inputRecords(),
            bytes_shuffled=stage_data.shuffleWriteBytes(),
        )
    metrics["jobs"] = len(job_ids)
