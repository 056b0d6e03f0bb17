"""Schemas and declared constraints of the lender's tables.

The same entities exist in four schemas, which differ in column names, order and types. Jobs
therefore map data between schemas by column name, never by position.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(38, 2)
WIDE_MONEY = DecimalType(38, 9)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def _replace_type(schema: StructType, old: DataType, new: DataType) -> StructType:
    return _build_schema(
        **{
            name: new if dtype == old else dtype
            for name, dtype in _get_column_types(schema).items()
        }
    )


CUSTOMERS = _build_schema(
    customer_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    date_of_birth=DATE,
    email=TEXT,
    phone=TEXT,
    registration_date=DATE,
    life_event=TEXT,
)
APPLICATIONS = _build_schema(
    application_id=TEXT,
    customer_id=TEXT,
    application_date=DATE,
    product_type=TEXT,
    sub_product=TEXT,
    loan_amount=MONEY,
    description=TEXT,
    application_status=TEXT,
    approval_date=DATE,
    disbursement_date=DATE,
    application_channel=TEXT,
    marketing_cost=MONEY,
)
REPAYMENTS = _build_schema(
    repayment_id=TEXT,
    loan_id=TEXT,
    repayment_date=DATE,
    amount_due=MONEY,
    amount_paid=MONEY,
    payment_status=TEXT,
    days_past_due=INT,
)
MARKETING_COSTS = _build_schema(
    cost_id=TEXT, channel=TEXT, product_type=TEXT, cost_per_lead=MONEY
)

LOAN_BOOK_SCHEMAS = {
    "customers": CUSTOMERS,
    "loan_applications": APPLICATIONS,
    "loan_repayments": REPAYMENTS,
}
PORTFOLIO_SCHEMAS = {**LOAN_BOOK_SCHEMAS, "marketing_costs": MARKETING_COSTS}

# The legacy warehouse stores dates as strings and has no sub-product or description columns.
LEGACY_SCHEMAS = {
    "customers": _replace_type(CUSTOMERS, DATE, TEXT),
    "loan_applications": _build_schema(
        application_id=TEXT,
        customer_id=TEXT,
        application_date=TEXT,
        product_type=TEXT,
        loan_amount=MONEY,
        application_status=TEXT,
        application_channel=TEXT,
        marketing_cost=MONEY,
        approval_date=TEXT,
        disbursement_date=TEXT,
    ),
    "loan_repayments": _replace_type(REPAYMENTS, DATE, TEXT),
}

# Migrated tables keep the legacy columns but store amounts in the new warehouse's wider decimal.
MANAGED = {
    table: _replace_type(schema, MONEY, WIDE_MONEY)
    for table, schema in LEGACY_SCHEMAS.items()
}

# Exports use the portfolio schemas, with two customer columns renamed.
EXPORT_COLUMN_MAPPING = {"phone": "phone_number", "registration_date": "creation_date"}
EXPORT_SCHEMAS = {
    table: _build_schema(
        **{
            EXPORT_COLUMN_MAPPING.get(name, name): dtype
            for name, dtype in _get_column_types(schema).items()
        }
    )
    for table, schema in PORTFOLIO_SCHEMAS.items()
}

DELIVERED_LINES = _build_schema(
    file_name=TEXT, line_no=BIGINT, table_name=TEXT, delivered_at=TIMESTAMP, line=TEXT
)
STORED_FILES = _build_schema(file_path=TEXT, updated_at=TIMESTAMP, content=TEXT)
REPAYMENT_CHANGES = _build_schema(
    change_id=BIGINT,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    op=TEXT,
    **_get_column_types(REPAYMENTS)
)
APPLICATION_CHANGES = _build_schema(
    change_id=BIGINT,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    application_id=TEXT,
    customer_id=TEXT,
    product_type=TEXT,
    loan_amount=MONEY,
    application_status=TEXT,
    application_channel=TEXT,
)

TABLE_SCHEMAS = {
    **PORTFOLIO_SCHEMAS,
    "sub_products": _build_schema(product_type=TEXT, sub_product=TEXT),
    "legacy_csv_lines": DELIVERED_LINES,
    "export_csv_lines": DELIVERED_LINES,
    "warehouse_applications": MANAGED["loan_applications"],
    "repayment_changes": REPAYMENT_CHANGES,
    "application_changes": APPLICATION_CHANGES,
    "application_files": STORED_FILES,
}

# The constraints below are declared but not enforced by the source systems.
REQUIRED_COLUMNS = {
    "customers": ("customer_id", "registration_date"),
    "loan_applications": (
        "application_id",
        "customer_id",
        "application_date",
        "product_type",
        "sub_product",
        "loan_amount",
        "application_status",
        "marketing_cost",
    ),
    "loan_repayments": tuple(
        name for name in REPAYMENTS.names if name != "days_past_due"
    ),
    "marketing_costs": tuple(MARKETING_COSTS.names),
}
EXPORT_REQUIRED_COLUMNS = {
    table: tuple(EXPORT_COLUMN_MAPPING.get(name, name) for name in names)
    for table, names in REQUIRED_COLUMNS.items()
}
PRIMARY_KEYS = {table: schema.names[0] for table, schema in PORTFOLIO_SCHEMAS.items()}


class ForeignKey(NamedTuple):
    """A foreign key constraint: `child.column` references the primary key of `parent`."""

    name: str
    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("fk_customer", "loan_applications", "customer_id", "customers"),
    ForeignKey("fk_loan", "loan_repayments", "loan_id", "loan_applications"),
)

# The column that holds each row's monetary amount, by table.
AMOUNT_COLUMNS = {"loan_applications": "loan_amount", "loan_repayments": "amount_paid"}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])
