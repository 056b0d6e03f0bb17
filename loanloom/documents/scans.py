"""List scanned paper forms, find missing ones, and reconcile them with application records.

Files are passed as a table of `file_path`, `updated_at` and `content` (text or UTF-8 bytes).
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.documents.forms import FILE_PREFIX
from loanloom.functions.text import ascii_lower
from loanloom.layouts import MONEY
from loanloom.operators.loans import filter_not_null
from loanloom.operators.reshape import union_all
from loanloom.operators.skew import lookup_join

LISTING_TABLE = "application_documents"
SCANNING_START_DATE = date(2025, 1, 1)


def _extract_file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def _extract_application_id() -> Column:
    """Extract the application ID from a form's file name; null for any other file."""
    extracted_id = F.regexp_extract(
        _extract_file_name(), rf"(?s)\A{FILE_PREFIX}(.+)\.txt\z", 1
    )
    return F.nullif(extracted_id, F.lit("")).alias("application_id")


def _filter_form_files(files: DataFrame) -> DataFrame:
    return filter_not_null(
        files.select("*", _extract_application_id()), "application_id"
    )


def with_digests(files: DataFrame) -> DataFrame:
    """Add the `size_bytes` and `md5` of each file's content."""
    content = F.col("content").cast("binary")
    return files.withColumns(
        {"size_bytes": F.length(content).cast("bigint"), "md5": F.md5(content)}
    )


def build_file_listing(files: DataFrame) -> DataFrame:
    """List path, size, digest and application ID from `with_digests` or `describe_files` output."""
    return files.select(
        "file_path",
        F.regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder"),
        _extract_file_name().alias("file_name"),
        "size_bytes",
        "md5",
        "updated_at",
        _extract_application_id(),
    )


def check_form_coverage(
    applications: DataFrame,
    files: DataFrame,
    expected_since: date = SCANNING_START_DATE,
) -> DataFrame:
    """Return file count, latest path and finding per application that has or should have a form."""
    is_expected = F.coalesce(F.col("application_date") >= expected_since, F.lit(False))
    application_records = filter_not_null(applications, "application_id").select(
        "application_id", is_expected.alias("expected")
    )
    scan = F.struct("updated_at", "file_path").alias("scan")
    finding = (
        F.when(F.col("file_count") == 0, "missing")
        .when(F.col("expected").isNull(), "unknown_application")
        .when(F.col("file_count") > 1, "several")
        .otherwise("ok")
    )
    return (
        union_all(
            [
                application_records,
                _filter_form_files(files).select("application_id", scan),
            ]
        )
        .groupBy("application_id")
        .agg(
            F.bool_or("expected").alias("expected"),
            F.count("scan").alias("file_count"),
            F.max("scan")["file_path"].alias("latest_path"),
        )
        .filter(F.col("expected") | (F.col("file_count") > 0))
        .select("application_id", "file_count", "latest_path", finding.alias("finding"))
    )


def _extract_field(label: str) -> Column:
    """Extract the value from the first line that starts with `label`; null if there is none."""
    line = F.regexp_substr(
        F.col("content").cast("string"), F.lit(rf"(?md)^{label}:.*\n?")
    )
    return F.trim(F.regexp_replace(line, rf"\A{label}:|\r?\n\z", ""))


def check_form_fields(applications: DataFrame, files: DataFrame) -> DataFrame:
    """Parse each scanned form's amount and product and compare them with application records."""
    amount_text = F.replace(_extract_field("Requested Amount"), F.lit(","))
    amount_digits = F.regexp_extract(amount_text, r"\A\$(\d{1,8}\.\d{2})\z", 1)
    parsed_forms = _filter_form_files(files).select(
        "file_path",
        "application_id",
        amount_digits.try_cast(MONEY).alias("form_amount"),
        _extract_field("Product Type").alias("form_product"),
    )
    application_records = filter_not_null(applications, "application_id")
    known_ids = (
        application_records.select("application_id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    products = application_records.groupBy(
        "application_id", F.col("loan_amount").alias("form_amount")
    ).agg(F.collect_set(ascii_lower(F.col("product_type"))).alias("products"))
    finding = (
        F.when(F.col("known").isNull(), "unknown_application")
        .when(
            F.col("form_amount").isNull() | F.col("form_product").isNull(), "unreadable"
        )
        .when(F.array_contains("products", ascii_lower(F.col("form_product"))), "match")
        .when(F.col("products").isNotNull(), "product_differs")
        .otherwise("amount_differs")
    )
    joined = lookup_join(parsed_forms, known_ids, "application_id", "left")
    joined = lookup_join(joined, products, ["application_id", "form_amount"], "left")
    return joined.select(*parsed_forms.columns, finding.alias("finding"))
