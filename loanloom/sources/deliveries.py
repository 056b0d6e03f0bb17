"""Read delivered CSV files as one row per line, with the schema `layouts.DELIVERED_LINES`.

Loaders use raw lines instead of Spark's CSV reader so they can report the file, line number and
reason for each rejected record. A file's name prefix determines its target table, as in
`customers_2025-07-01.csv`. As usual in Spark, names that start with `_` or `.` are ignored.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom import layouts
from loanloom.sources.folders import uri_to_literal_path
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import has_table, read_table

_TARGET_TABLES = {
    "legacy_csv_lines": layouts.LEGACY_SCHEMAS,
    "export_csv_lines": layouts.EXPORT_SCHEMAS,
}
_MAX_NAMES_IN_ERROR = 10


class UnmatchedFilesError(ValueError):
    """Raised when a delivery contains non-empty files that match no target table."""


def _file_metadata_columns(tables: Iterable[str]) -> list[Column]:
    encoded_name = F.col("_metadata.file_name")
    file_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    table_name = F.regexp_extract(
        encoded_name, rf"\A({'|'.join(tables)})(?:[_.-].*)?\.csv\z", 1
    )
    return [
        file_name.alias("file_name"),
        table_name.alias("table_name"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
    ]


def _read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], tables: Iterable[str]
) -> DataFrame:
    """Read all files under `paths` with per-file line numbers. Large files remain splittable."""
    lines_df = spark.read.text(list(paths), recursiveFileLookup=True).select(
        *_file_metadata_columns(tables),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("counter"),
    )
    # The counter is consecutive within a block. Materialize so both uses below see the same IDs.
    lines_df = materialize(lines_df, "delivered_lines")
    unmatched_df = (
        lines_df.filter(F.col("table_name") == "").select("file_name").distinct()
    )
    if names := sorted(row.file_name for row in unmatched_df.take(_MAX_NAMES_IN_ERROR)):
        expected = ", ".join(f"{table}*.csv" for table in tables)
        raise UnmatchedFilesError(
            f"no table would get the lines of {names}; expected {expected}"
        )

    file_window = Window.partitionBy("file").orderBy("block")
    offset = F.sum("lines").over(file_window) - F.col("last_counter")
    offsets_df = (
        lines_df.groupBy("file", "block")
        .agg(F.count("*").alias("lines"), F.max("counter").alias("last_counter"))
        .select("file", "block", offset.alias("offset"))
    )
    numbered_df = lines_df.join(offsets_df, ["file", "block"])
    numbered_df = numbered_df.withColumn("line_no", F.col("counter") + F.col("offset"))
    return layouts.conform_to_schema(numbered_df, layouts.DELIVERED_LINES)


def read_csv_lines(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str] = tuple(layouts.PORTFOLIO_SCHEMAS),
) -> DataFrame:
    """Read a folder's CSV lines. Raise if there are none or if any match no table in `tables`."""
    if spark.read.text(folder, recursiveFileLookup=True).isEmpty():
        raise FileNotFoundError(
            f"{folder} holds no CSV lines; loading it would empty the tables"
        )
    return _read_numbered_lines(spark, [folder], tables)


def read_deliveries(spark: SparkSession, folder: str, lines_table: str) -> DataFrame:
    """Read a delivery folder's lines from `lines_table` if present, otherwise from raw files."""
    if has_table(spark, folder, lines_table):
        return read_table(spark, folder, lines_table)
    return read_csv_lines(spark, folder, _TARGET_TABLES[lines_table])


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the `path` of each file that lands in the folder, without reading its contents."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    files_df = reader.load(
        folder, maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return files_df.select(F.col("_metadata.file_path").alias("path"))


def read_batch_lines(paths_df: DataFrame) -> DataFrame:
    """Read numbered lines from the files in a `stream_file_paths` micro-batch."""
    paths = [uri_to_literal_path(row.path) for row in paths_df.collect()]
    if not paths:
        return paths_df.sparkSession.createDataFrame([], layouts.DELIVERED_LINES)
    return _read_numbered_lines(paths_df.sparkSession, paths, layouts.PORTFOLIO_SCHEMAS)


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out header lines and empty lines."""
    return lines_df.filter((F.col("line_no") > 1) & (F.col("line") != ""))
