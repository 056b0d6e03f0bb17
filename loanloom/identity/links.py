"""Link customers through shared email addresses and phone numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import sum_money
from loanloom.functions.text import ascii_lower
from loanloom.operators.graph import connected_components, find_nearest_sources
from loanloom.operators.loans import approved, filter_not_null
from loanloom.operators.skew import lookup_join
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import LoanTables

MIN_PHONE_DIGITS = 7

# Node IDs are prefixed with their type, so customer IDs never collide with contact values.
_CUSTOMER, _EMAIL, _PHONE = "c", "e", "p"


def _customer_node() -> Column:
    return F.concat(F.lit(_CUSTOMER), "customer_id")


def _extract_customer_id(node_col: str) -> Column:
    return F.substr(node_col, F.lit(len(_CUSTOMER) + 1))


def _filter_customer_nodes(nodes: DataFrame) -> DataFrame:
    customer_nodes = nodes.filter(F.col("node").startswith(_CUSTOMER))
    return customer_nodes.withColumn("customer_id", _extract_customer_id("node")).drop(
        "node"
    )


def contact_links(customers: DataFrame) -> DataFrame:
    """Build edges from each customer to every email or phone shared with another customer.

    Each shared contact is its own node, so it needs one edge per customer rather than one per pair.
    """
    email = ascii_lower(F.trim("email"))
    phone_digits = F.regexp_replace("phone", "[^0-9]+", "")
    contacts = F.array(
        F.when(email.contains("@"), F.concat(F.lit(_EMAIL), email)),
        F.when(
            F.length(phone_digits) >= MIN_PHONE_DIGITS,
            F.concat(F.lit(_PHONE), phone_digits),
        ),
    )
    edges = filter_not_null(customers, "customer_id").select(
        _customer_node().alias("src"), F.explode(contacts).alias("dst")
    )
    edges = filter_not_null(edges, "dst").distinct()
    shared_contacts = edges.groupBy("dst").count().filter(F.col("count") > 1)
    return materialize(
        lookup_join(edges, shared_contacts, "dst").select("src", "dst"), "contact_links"
    )


def find_link_groups(customers: DataFrame, applications: DataFrame) -> DataFrame:
    """Return each customer's connected component, with its size and total approved credit.

    The group ID is the smallest customer ID in the component.
    """
    components = _filter_customer_nodes(connected_components(contact_links(customers)))
    credit = (
        approved(applications)
        .groupBy("customer_id")
        .agg(F.sum("loan_amount").alias("credit"))
    )
    groups = (
        components.join(credit, "customer_id", "left")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("*").alias("group_size"),
            sum_money("credit").alias("group_amount"),
        )
    )
    # The graph contains only the minority of customers with links; the rest form singleton groups.
    return (
        filter_not_null(customers, "customer_id")
        .select("customer_id")
        .distinct()
        .join(credit, "customer_id", "left")
        .join(lookup_join(components, groups, "component"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce("group_amount", "credit", F.lit(0)).alias("group_amount"),
        )
    )


def compute_distance_to_default(
    tables: LoanTables, min_days_past_due: int = 90
) -> DataFrame:
    """Return the hop count from each reachable customer to the nearest defaulter.

    A defaulter is a customer with a repayment at least `min_days_past_due` days past due.
    """
    defaulted_loans = tables.repayments.filter(
        F.col("days_past_due") >= min_days_past_due
    )
    defaulted_loans = defaulted_loans.select(
        F.col("loan_id").alias("application_id")
    ).distinct()
    applicants = tables.applications.select("application_id", "customer_id")
    defaulters = (
        lookup_join(applicants, defaulted_loans, "application_id", "semi")
        .select("customer_id")
        .distinct()
        .join(tables.customers.select("customer_id").distinct(), "customer_id")
    )
    distances = find_nearest_sources(
        contact_links(tables.customers), defaulters.select(_customer_node())
    )
    # One hop between customers spans two edges: customer -> shared contact -> customer.
    return _filter_customer_nodes(distances).select(
        "customer_id",
        (F.col("hops") / 2).cast("int").alias("hops"),
        _extract_customer_id("source").alias("nearest_source"),
    )
