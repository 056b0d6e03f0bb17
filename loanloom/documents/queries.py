"""Document jobs exposed as queries over a table folder. Any writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.documents import descriptions, forms, pdf, scans
from loanloom.sources.catalog import create_scratch_database
from loanloom.sources.objects import describe_files
from loanloom.sources.scratch import scratch_folder
from loanloom.sources.tables import has_table, read_table, read_tables

_APPLICATION_AND_FILE_TABLES = ("loan_applications", "application_files")


def _load_form_entries(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, ("customers", "loan_applications"))
    return forms.build_form_entries(*tables.values())


def application_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Render and store one text form per application."""
    documents = forms.render_text_forms(_load_form_entries(spark, folder))
    return forms.store_documents(documents, scratch_folder(spark, "forms"))


def application_form_pdfs(spark: SparkSession, folder: str) -> DataFrame:
    """Render and store one single-page PDF form per application."""
    documents = pdf.render_pdf_forms(
        _load_form_entries(spark, folder), fallbacks=pdf.find_fallback_fonts()
    )
    return forms.store_documents(documents, scratch_folder(spark, "forms"))


def description_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each application's description, using the fallback sentence where it is blank."""
    applications = read_table(spark, folder, "loan_applications")
    with_descriptions = descriptions.with_fallback_descriptions(applications)
    return with_descriptions.select("application_id", "description", "is_fallback")


def loan_description_drafting(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a description of two or three sentences for each application."""
    return read_table(spark, folder, "loan_applications").select(
        "application_id",
        "product_type",
        "sub_product",
        "loan_amount",
        descriptions.generate_description().alias("description"),
    )


def application_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List document metadata from `application_files` if present, else from the folder's files."""
    if has_table(spark, folder, "application_files"):
        files = scans.with_digests(read_table(spark, folder, "application_files"))
    else:
        files = describe_files(spark, folder)
    database = create_scratch_database(spark, "documents")
    return database.replace(scans.LISTING_TABLE, scans.build_file_listing(files))


def application_file_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Match applications to scanned forms, flagging missing, duplicate and orphaned forms."""
    return scans.check_form_coverage(
        *read_tables(spark, folder, _APPLICATION_AND_FILE_TABLES).values()
    )


def form_field_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the amount and product on each scanned form with the application record."""
    return scans.check_form_fields(
        *read_tables(spark, folder, _APPLICATION_AND_FILE_TABLES).values()
    )
