"""Generic Spark data sources and sinks, defined by a format and options.

Only the DataFrame reader and writer APIs are required, so remote sessions are supported too.
"""

import shlex
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom import layouts

# File formats that do not store column types and need an explicit schema.
_UNTYPED_FORMATS = ("csv", "json", "xml")
_FILE_FORMATS = (*_UNTYPED_FORMATS, "avro", "orc", "parquet")
_TABLE_PLACEHOLDER = "{table}"


@dataclass(frozen=True)
class System:
    """A data source format and options, with `{table}` as the table name placeholder in values.

    For example `System("orc", {"path": "/warehouse/{table}"})`, or for a connector
    `System("jdbc", {"url": "jdbc:...", "dbtable": "lending.{table}"})`.
    """

    format: str
    # Options may contain passwords, which must not appear in logs.
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self):
        if not any(_TABLE_PLACEHOLDER in value for value in self.options.values()):
            raise ValueError(
                f"an option must hold {_TABLE_PLACEHOLDER}, or all tables would be one"
            )

    @classmethod
    def parse(cls, spec: str) -> "System":
        """Parse a shell-style spec such as `json path=/data/{table} encoding=UTF-8`."""
        format_name, *options = shlex.split(spec)
        return cls(format_name, dict(option.split("=", 1) for option in options))

    def is_files(self) -> bool:
        """Return whether this is a built-in Spark file format rather than a connector."""
        return self.format.lower() in _FILE_FORMATS

    def places(self) -> frozenset[str]:
        """Return the option values that identify table locations."""
        return frozenset(
            value.rstrip("/")
            for name, value in self.options.items()
            if _TABLE_PLACEHOLDER in value or name == "url"
        )

    def options_for(self, table: str) -> dict[str, str]:
        """Return the options with `{table}` replaced by the table name."""
        return {
            name: value.replace(_TABLE_PLACEHOLDER, table)
            for name, value in self.options.items()
        }

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table and conform it to `schema`."""
        reader = spark.read.format(self.format).options(**self.options_for(table))
        if self.format.lower() in _UNTYPED_FORMATS:
            reader = reader.schema(schema).option(
                "mode", self.options.get("mode", "FAILFAST")
            )
        return layouts.conform_to_schema(reader.load(), schema)

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        df.write.format(self.format).options(**self.options_for(table)).mode(
            "overwrite"
        ).save()
        return self.read(df.sparkSession, table, df.schema.toNullable())
