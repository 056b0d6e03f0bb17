"""Warehouse databases in the Spark session catalog."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom import layouts
from loanloom.sources import folders
from loanloom.sources.scratch import scratch_folder, tidy_scratch, unique_name
from loanloom.sources.tables import LoanTables, table_path

# Formats that store tables as plain folders of files. Others, such as Iceberg, replace atomically.
_FILE_FORMATS = ("parquet", "orc")

# Marks a staging table that has not yet replaced its target.
_STAGING_SUFFIX = "__staging"
# Held while assigning a managed table's location, which depends on the database location.
_PUBLISH_LOCK = Lock()


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class Database:
    """A catalog database and the storage format used for its new tables."""

    spark: SparkSession
    name: str
    location: str
    table_format: str = "parquet"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        table_format: str = "parquet",
    ) -> "Database":
        """Open the database, creating it (at `location`, if given) if it does not exist."""
        identifier = _quote_identifier(*name.split("."))
        statement = f"CREATE DATABASE IF NOT EXISTS {identifier}"
        if location is None:
            spark.sql(statement)
        else:
            spark.sql(
                statement + " LOCATION {path}",
                path=folders.qualify_path(spark, location),
            )
        metadata = dict(spark.sql(f"DESCRIBE DATABASE {identifier}").collect())
        return cls(spark, name, unquote(metadata.get("Location", "")), table_format)

    def identifier(self, *table: str) -> str:
        """Return the quoted SQL identifier of a table, or of the database if none is given."""
        return _quote_identifier(*self.name.split("."), *table)

    def tables(self) -> list[str]:
        """Return sorted table names, excluding staging tables and temporary views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.identifier()}").collect()
        names = [row.tableName for row in table_rows if not row.isTemporary]
        return sorted(name for name in names if _STAGING_SUFFIX not in name)

    def _details(self, table: str) -> dict[str, str]:
        """Return a table's catalog metadata, or an empty dict if the table does not exist."""
        if not self.spark.catalog.tableExists(self.identifier(table)):
            return {}
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier(table)}"
        )
        return {row.col_name: row.data_type for row in metadata_df.collect()}

    def table_location(self, table: str) -> str | None:
        """Return a table's storage location from the catalog, or None for a view."""
        return self._details(table).get("Location")

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self.identifier(table))

    def read_book(
        self, tables: Iterable[str] = tuple(layouts.LOAN_BOOK_SCHEMAS)
    ) -> LoanTables:
        """Read customers, applications and repayments from the three named tables."""
        return LoanTables(*map(self.read, tables))

    def register(
        self, table: str, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Create or replace an external table over Parquet files without moving them.

        The path may be a glob pattern, such as `/copies/customers/2025-*`.
        """
        # Spark would treat a mistyped path as an empty table.
        if not folders.glob_exists(self.spark, path):
            raise FileNotFoundError(f"there are no files for {table} at {path}")
        if self._details(table).get("Type") == "MANAGED":
            raise ValueError(f"{table} is a managed table, whose rows would be lost")
        self._drop(table)
        location = folders.qualify_path(self.spark, path)
        return self.spark.catalog.createTable(
            self.identifier(table), location, "parquet", schema
        )

    def _drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(table)}")

    def _create(
        self, table: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        columns = schema.toNullable().toDDL()
        statement = f"CREATE TABLE {self.identifier(table)} ({columns}) USING {self.table_format}"
        partition_cols = ", ".join(map(_quote_identifier, partition_by))
        self.spark.sql(
            statement + f" PARTITIONED BY ({partition_cols})" * bool(partition_by)
        )

    def _relocate(self, target: str, location: str) -> None:
        self.spark.sql(f"ALTER {target} SET LOCATION {{location}}", location=location)

    def sync_partitions(self, table: str) -> None:
        """Sync a table's partition metadata with its folders in storage."""
        self.spark.sql(f"REPAIR TABLE {self.identifier(table)} SYNC PARTITIONS")

    def _adopt(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Make a managed table of the folder that already lies in its place. No file is moved."""
        # Spark requires an empty folder for a new managed table, so create it in a temporary one.
        with _PUBLISH_LOCK, tidy_scratch(self.spark):
            temp_path = folders.qualify_path(
                self.spark, scratch_folder(self.spark, "adopting")
            )
            self._relocate(f"DATABASE {self.identifier()}", temp_path)
            try:
                self._create(table, schema, partition_by)
            finally:
                self._relocate(f"DATABASE {self.identifier()}", self.location)
        self._relocate(
            f"TABLE {self.identifier(table)}", f"{self.location}/{table.lower()}"
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a managed table with the rows, and read them from it.

        The rows go to a staging table that is then swapped in. So a write that fails leaves the old
        table as it was, and the rows may come from the table that they replace.
        """
        if self.table_format not in _FILE_FORMATS:
            writer = df.write.format(self.table_format).partitionBy(*partition_by)
            writer.mode("overwrite").saveAsTable(self.identifier(table))
            return self.read(table)
        staging_table = unique_name(table + _STAGING_SUFFIX)
        df = df.select(
            *map(_quote_identifier, [*df.drop(*partition_by).columns, *partition_by])
        )
        with _PUBLISH_LOCK:
            self._create(staging_table, df.schema, partition_by)
        try:
            df.write.insertInto(self.identifier(staging_table))
        except BaseException:
            self._drop(staging_table)
            raise
        self._drop(table)
        # An interrupted run or earlier session can leave table files with no catalog entry.
        if folders.exists(self.spark, f"{self.location}/{table.lower()}"):
            self._adopt(table, df.schema)
            self._drop(table)
        with _PUBLISH_LOCK:
            self.spark.sql(
                f"ALTER TABLE {self.identifier(staging_table)} RENAME TO {self.identifier(table)}"
            )
        if partition_by:
            self.sync_partitions(table)
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, matching columns by name."""
        layouts.conform_to_schema(df, self.read(table).schema).write.insertInto(
            self.identifier(table)
        )
        return self.read(table)

    def replace_partition(
        self, table: str, column: str, value: str, df: DataFrame
    ) -> DataFrame:
        """Overwrite one partition, even if `df` is empty, leaving the others untouched."""
        data_df = df.select(
            [name for name in self.read(table).columns if name != column]
        )
        target = f"{self.identifier(table)} PARTITION ({_quote_identifier(column)} = {{value}})"
        self.spark.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{data}}",
            value=value,
            data=data_df,
        )
        return self.read(table)

    def partition_columns(self, table: str) -> list[str]:
        """Return the names of a table's partition columns."""
        columns = self.spark.catalog.listColumns(self.identifier(table))
        return [column.name for column in columns if column.isPartition]

    def partitions(self, table: str) -> list[str]:
        """Return the values of a table's single partition column, as encoded in folder names."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.identifier(table)}"
        ).collect()
        return [spec.partition("=")[2] for (spec,) in partition_rows]

    def replace_partitions(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        All files are written first, then each partition folder is swapped in as a whole.
        """
        writer = layouts.conform_to_schema(df, self.read(table).schema).write.format(
            self.table_format
        )
        writer = writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")
        writer.partitionBy(self.partition_columns(table)).save(
            self.table_location(table)
        )
        self.sync_partitions(table)
        return self.read(table)

    def attach_folders(self) -> None:
        """Register committed table folders in the database location that have no catalog entry.

        This restores managed tables across sessions when there is no persistent
        metastore.
        """
        committed = folders.list_subfolders_with_marker(
            self.spark, self.location, "_SUCCESS"
        )
        registered = self.tables()
        load = partial(self.spark.read.load, format=self.table_format)
        for table in (
            name
            for name in committed
            if name not in registered and _STAGING_SUFFIX not in name
        ):
            location = f"{self.location}/{table}"
            # An empty partitioned table has no files to infer a schema from.
            if files := self.spark.read.load(location, "binaryFile").inputFiles():
                table_df = load(location)
                partition_by = table_df.drop(
                    *load(folders.uri_to_literal_path(files[0])).columns
                ).columns
                self._adopt(table, table_df.schema, partition_by)
                if partition_by:
                    self.sync_partitions(table)


def create_scratch_database(spark: SparkSession, prefix: str) -> Database:
    """Create an empty, uniquely named database in scratch space."""
    return Database.open(spark, unique_name(prefix), scratch_folder(spark, prefix))


def create_database_from_folder(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> Database:
    """Create a scratch database with the given tables in `folder` registered as external tables."""
    database = create_scratch_database(spark, "portfolio")
    for table in tables:
        database.register(
            table, table_path(spark, folder, table), layouts.TABLE_SCHEMAS[table]
        )
    return database
