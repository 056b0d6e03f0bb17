"""Application forms populated from application and customer records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.text import dollars, concat_for_display, normalise_whitespace
from loanloom.operators.loans import filter_not_null
from loanloom.operators.skew import salted_join
from loanloom.sources.scratch import materialize_parquet

FILE_PREFIX = "loan_application_"

# Static form text: the title, the sections with their field labels, and the footer.
TITLE = "LOAN APPLICATION FORM"
SECTIONS = {
    "Personal Information": {
        "name": "Full Name",
        "email": "Email",
        "phone": "Phone Number",
    },
    "Application Details": {
        "application_date": "Application Date",
        "product_type": "Product Type",
        "sub_product": "Sub-product",
        "amount": "Requested Amount",
        "description": "Loan Description",
        "application_channel": "Application Channel",
    },
}
FOOTER = "INTERNAL USE ONLY - CONFIDENTIAL"


def build_form_entries(customers: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the IDs and formatted fields of each application with an ID and a matching customer."""
    name = concat_for_display(F.col("first_name"), " ", F.col("last_name")).alias(
        "name"
    )
    contacts = customers.select("customer_id", name, "email", "phone")
    details = filter_not_null(applications, "application_id").select(
        "application_id",
        "customer_id",
        "application_date",
        "product_type",
        "sub_product",
        "loan_amount",
        "description",
        "application_channel",
    )
    entries = salted_join(details, contacts, "customer_id").withColumns(
        {
            "amount": dollars(F.col("loan_amount")),
            "description": normalise_whitespace(F.col("description")),
        }
    )
    text_columns = [
        concat_for_display(F.col(name)).alias(name)
        for fields in SECTIONS.values()
        for name in fields
    ]
    return entries.select("application_id", "customer_id", *text_columns)


def file_name(extension: str) -> Column:
    """Return the file name for an application's form."""
    return concat_for_display(
        FILE_PREFIX, F.col("application_id"), f".{extension}"
    ).alias("file_name")


def render_text_forms(entries: DataFrame) -> DataFrame:
    """Render each form as plain text, one field per line."""
    parts: list[Column | str] = [TITLE]
    for heading, fields in SECTIONS.items():
        parts.append(f"\n{heading}")
        for name, label in fields.items():
            parts += [f"\n{label}: ", F.col(name)]
    form = concat_for_display(*parts, f"\n{FOOTER}").alias("form")
    return entries.select("application_id", "customer_id", file_name("txt"), form)


def store_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Overwrite the document store in `folder`.

    Billions of small files would overwhelm any file system, so documents are packed into Parquet
    files, sorted by name so that a lookup skips all but one page per file. To write individual
    files, see `loanloom.sources.objects.publish_files`.
    """
    return materialize_parquet(documents.sortWithinPartitions("file_name"), folder)


def fetch_document(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return the stored documents with the given file name."""
    return spark.read.parquet(folder).filter(F.col("file_name") == name)
