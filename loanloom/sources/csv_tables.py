"""Read and write tables as folders of CSV files, with options that let values round-trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fields may contain line breaks, so files are not splittable and their size must be capped.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite the folder with UTF-8 CSV files. Nulls and empty strings become empty fields."""
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.options(emptyValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, failing on any header or value that does not match the schema."""
    # If unset, charToEscapeQuoteEscaping is NUL, which would corrupt strings that contain NUL.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, charToEscapeQuoteEscaping='"'
    )
    return reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST").csv(
        folder
    )
