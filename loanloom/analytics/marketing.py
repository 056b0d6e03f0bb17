"""Marketing analytics: demand and acquisition cost by channel, product and sub-product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import month_start
from loanloom.functions.lending import has_application_status
from loanloom.functions.numbers import sum_money, ratio
from loanloom.operators.loans import approved
from loanloom.operators.reshape import catalogue_entries, share_of_group, union_all
from loanloom.policy import APPLICATION_STATUSES, APPROVED


def application_funnel(applications: DataFrame) -> DataFrame:
    """Report decisions, approved amount, approval time and cost per approval by month and channel."""
    is_approved = has_application_status(APPROVED)
    counts = {"applications": F.count("*")}
    counts |= {
        status.lower(): F.count_if(has_application_status(status))
        for status in APPLICATION_STATUSES
    }
    days_to_approval = F.when(
        is_approved, F.datediff("approval_date", "application_date")
    )
    # Also grouping by days to approval produces a small histogram that gives the exact median.
    histogram = applications.groupBy(
        month_start("application_date").alias("month"),
        "application_channel",
        days_to_approval.alias("days"),
    ).agg(
        *[count.alias(name) for name, count in counts.items()],
        F.sum(F.when(is_approved, F.col("loan_amount"))).alias("approved_amount"),
        F.sum("marketing_cost").alias("marketing_cost"),
    )
    approvals = F.sum("approved")
    return histogram.groupBy("month", "application_channel").agg(
        *[F.sum(name).alias(name) for name in counts],
        ratio(approvals, approvals + F.sum("rejected")).alias("approval_rate"),
        sum_money("approved_amount").alias("approved_amount"),
        sum_money("marketing_cost").alias("marketing_cost"),
        ratio(sum_money("marketing_cost"), approvals).alias("cost_per_approval"),
        F.percentile("days", 0.5, F.col("applications")).alias("median_days"),
    )


def build_channel_product_grid(marketing_costs: DataFrame) -> DataFrame:
    """Return all combinations of the price list's `channel` and `product_type`, priced or not."""
    products = catalogue_entries(marketing_costs, "product_type")
    channels = (
        marketing_costs.select("channel").distinct().withColumn("products", products)
    )
    return channels.select("channel", F.explode("products").alias("product_type"))


def compare_cost_to_list_price(
    marketing_costs: DataFrame, applications: DataFrame
) -> DataFrame:
    """Compare booked marketing cost with the list price per lead for each channel and product."""
    group_keys = ["channel", "product_type"]
    booked_costs = applications.select(
        F.col("application_channel").alias("channel"),
        "product_type",
        "marketing_cost",
        F.lit(True).alias("is_application"),
    )
    grid = build_channel_product_grid(marketing_costs).withColumn(
        "in_grid", F.lit(True)
    )
    cost_at_list_price = F.col("costed") * F.col("list_price")
    return (
        union_all(
            [grid, marketing_costs.select(*group_keys, "cost_per_lead"), booked_costs]
        )
        .groupBy(group_keys)
        .agg(
            F.bool_or("in_grid").alias("in_grid"),
            F.count("cost_per_lead").alias("price_rows"),
            ratio(F.sum("cost_per_lead"), F.count("cost_per_lead")).alias("list_price"),
            F.count("is_application").alias("applications"),
            F.count("marketing_cost").alias("costed"),
            sum_money("marketing_cost").alias("booked_cost"),
        )
        .filter("in_grid")
        .drop("in_grid")
        .withColumn("cost_ratio", ratio(F.col("booked_cost"), cost_at_list_price))
    )


def compute_sub_product_mix(
    sub_products: DataFrame, applications: DataFrame
) -> DataFrame:
    """Compute demand per sub-product, including those with no applications or no catalogue entry."""
    group_keys = ["product_type", "sub_product"]
    catalogue_rows = sub_products.select(*group_keys, F.lit(True).alias("listed"))
    application_rows = applications.select(
        *group_keys, F.lit(False).alias("listed"), "loan_amount"
    )
    return (
        union_all([catalogue_rows, application_rows])
        .groupBy(group_keys)
        .agg(
            F.bool_or("listed").alias("in_catalogue"),
            F.count_if(~F.col("listed")).alias("applications"),
            sum_money("loan_amount").alias("requested_amount"),
        )
        .withColumn("product_share", share_of_group("applications", "product_type"))
    )


def compute_cross_holding(applications: DataFrame) -> DataFrame:
    """Compute confidence and lift for every ordered pair of products held by the same customer.

    Customers are first aggregated into distinct product baskets. Only those few baskets are
    exploded into product pairs, so the exploded row count doesn't scale with the customer count.
    """
    baskets = (
        approved(applications, "customer_id", "product_type")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("product_type")).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("holders"))
    )
    total_holders = baskets.agg(F.sum("holders")).scalar()
    is_same_product = F.col("product_a") == F.col("product_b")

    def count_holders(product_col: str) -> Column:
        return F.max(F.when(is_same_product, F.col("holders_both"))).over(
            Window.partitionBy(product_col)
        )

    return (
        baskets.withColumn("product_a", F.explode("basket"))
        .withColumn("product_b", F.explode("basket"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("holders").alias("holders_both"))
        .withColumns(
            {
                "holders_a": count_holders("product_a"),
                "holders_b": count_holders("product_b"),
            }
        )
        .filter(~is_same_product)
        .withColumn("confidence", ratio(F.col("holders_both"), F.col("holders_a")))
        .withColumn("lift", F.col("confidence") * total_holders / F.col("holders_b"))
        .select(
            "product_a", "product_b", "holders_a", "holders_both", "confidence", "lift"
        )
    )
