"""Generators for synthetic customers, marketing costs, applications and repayments.

Every random value is derived from the seed and the row's number or id, so the output is
deterministic regardless of partitioning.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom import layouts, policy
from loanloom.analytics.marketing import build_channel_product_grid
from loanloom.functions.draws import DEFAULT_SEED, RowRandom
from loanloom.operators.loans import filter_not_null, instalments, loan_terms
from loanloom.operators.ordering import with_running_totals
from loanloom.operators.reshape import catalogue_entries

CUSTOMERS_PER_APPLICATION = 20
AGE_RANGE = (18, 90)

# Life events the lender records, and the probabilities of each event, no event, and each status.
LIFE_EVENTS = (
    "Marriage",
    "New Job",
    "Relocation",
    "Retirement",
    "New Child",
    "Graduation",
    "Home Purchase",
    "Starting Business",
    "Divorce",
    "Career Change",
    "Empty Nest",
    "Medical Event",
    "Inheritance",
)
LIFE_EVENT_PROBABILITIES = {**dict.fromkeys(LIFE_EVENTS, 0.07), None: 0.09}
DECISION_PROBABILITIES = {
    policy.APPROVED: 0.7,
    policy.REJECTED: 0.2,
    policy.PENDING: 0.1,
}
PAYMENT_STATUS_PROBABILITIES = {
    policy.PAID: 0.8,
    policy.LATE: 0.15,
    policy.DEFAULTED: 0.05,
}

# Ranges of days past due for late and defaulted instalments.
LATE_DAYS = (1, 29)
DEFAULTED_DAYS = (30, 89)

# Syllables that are concatenated to generate fictitious names.
_FIRST_NAME_PARTS = (
    (
        "Al",
        "Bre",
        "Cor",
        "Da",
        "El",
        "Fen",
        "Gal",
        "Is",
        "Jo",
        "Ka",
        "Li",
        "Mar",
        "Ne",
        "Ro",
        "Ta",
    ),
    ("la", "ri", "ve", "no", "di", "sa", "mi", "to"),
    ("n", "ra", "s", "th", "l", "na", "x", "m"),
)
_LAST_NAME_PARTS = (
    (
        "Ash",
        "Bram",
        "Cald",
        "Dun",
        "Farn",
        "Gor",
        "Hal",
        "Kest",
        "Lorn",
        "Pell",
        "Thal",
        "Wyn",
    ),
    ("a", "en", "er", "i", "ol", "un", "ow", "ing"),
    ("by", "combe", "dale", "ford", "hurst", "mere", "stead", "wick", "worth", "field"),
)


def make_numbered_rows(spark: SparkSession, count: int, column: str) -> DataFrame:
    """Generate rows numbered 1 to `count`, with partitions sized for downstream processing."""
    num_partitions = max(spark.sparkContext.defaultParallelism, count // 1_000_000)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(column)


def _subtract_years(day: date, years: int) -> date:
    """Subtract `years` from a date, mapping 29 February to the 28th."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - years, day=28 if is_leap_day else day.day)


def _random_date_within_years(
    rng: RowRandom, name: str, years: int, end_date: date
) -> Column:
    return rng.day(
        name, _subtract_years(end_date, years) + timedelta(days=1), end_date
    ).alias(name)


def _name(rng: RowRandom, name: str, parts: tuple[tuple[str, ...], ...]) -> Column:
    syllables = [rng.one_of(f"{name}_{i}", choices) for i, choices in enumerate(parts)]
    return F.concat(*syllables).alias(name)


def make_customers(
    spark: SparkSession,
    count: int,
    seed: int = DEFAULT_SEED,
    as_of: date = policy.EXTRACT_DATE,
) -> DataFrame:
    """Generate adult customers who registered in the five years up to `as_of`.

    The columns are `customer_no` followed by the export schema.
    """
    rng = RowRandom(seed, "customer_no")
    min_age, max_age = AGE_RANGE
    max_birth_date = _subtract_years(as_of, min_age)
    email = F.format_string(
        "%s.%s.%d@example.com", "first_name", "last_name", "customer_no"
    )
    phone = F.format_string(
        "+999-555-%03d-%04d",
        rng.between("exchange", 0, 999),
        rng.between("line", 0, 9999),
    )
    customers = make_numbered_rows(spark, count, "customer_no").select(
        "customer_no",
        rng.uuid("customer_id").alias("customer_id"),
        _name(rng, "first_name", _FIRST_NAME_PARTS),
        _name(rng, "last_name", _LAST_NAME_PARTS),
        _random_date_within_years(
            rng, "date_of_birth", max_age - min_age + 1, max_birth_date
        ),
        phone.alias("phone_number"),
        _random_date_within_years(rng, "creation_date", 5, as_of),
        rng.weighted("life_event", LIFE_EVENT_PROBABILITIES).alias("life_event"),
    )
    customers = customers.withColumn("email", F.lower(email))
    return customers.select("customer_no", *layouts.EXPORT_SCHEMAS["customers"].names)


def make_marketing_costs(price_list: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a cost per lead for every combination of the price list's channels and products."""
    rng = RowRandom(seed, F.to_json(F.array("channel", "product_type")))
    return build_channel_product_grid(price_list).select(
        rng.uuid("cost_id").alias("cost_id"),
        "channel",
        "product_type",
        rng.money("cost_per_lead", *policy.MARKETING_COST_RANGE).alias("cost_per_lead"),
    )


def number_customers(customers: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct customer ids with a consecutive `customer_no` from 1, and their count."""
    ids = filter_not_null(customers, "customer_id").select("customer_id").distinct()
    numbered = with_running_totals(ids, [], ["customer_id"], customer_no=F.lit(1))
    return numbered.select("customer_no", "customer_id"), numbered.count()


def make_applications(
    customers: DataFrame,
    customer_count: int,
    price_list: DataFrame,
    sub_products: DataFrame,
    seed: int = DEFAULT_SEED,
    as_of: date = policy.EXTRACT_DATE,
    count: int | None = None,
) -> DataFrame:
    """Generate applications in the year up to `as_of` for customers 1 to `customer_count`.

    Descriptions are omitted. `count` defaults to one application per twenty customers.
    """
    rng = RowRandom(seed, "application_no")
    if count is None:
        count = -(-customer_count // CUSTOMERS_PER_APPLICATION)
    offers = sub_products.groupBy("product_type").agg(
        F.sort_array(F.collect_set("sub_product")).alias("sub_products")
    )
    catalogues = {
        "offers": catalogue_entries(offers, F.struct("product_type", "sub_products")),
        "channels": catalogue_entries(price_list, "channel"),
    }

    def random_date_if_approved(name: str, delay_range: tuple[int, int]) -> Column:
        day = F.date_add("application_date", rng.between(name, *delay_range))
        return F.when(F.col("application_status") == policy.APPROVED, day)

    base_applications = make_numbered_rows(
        customers.sparkSession, count, "application_no"
    ).withColumns(
        {
            "application_id": rng.uuid("application_id"),
            "customer_no": rng.below("customer", customer_count) + 1,
            "application_date": _random_date_within_years(
                rng, "application_date", 1, as_of
            ),
            "offer": rng.one_of("product_type", catalogues["offers"]),
            "loan_amount": rng.money("loan_amount", *policy.LOAN_AMOUNT_RANGE),
            "application_status": rng.weighted(
                "application_status", DECISION_PROBABILITIES
            ),
            "application_channel": rng.one_of(
                "application_channel", catalogues["channels"]
            ),
            "marketing_cost": rng.money("marketing_cost", *policy.MARKETING_COST_RANGE),
        }
    )
    applications = base_applications.withColumns(
        {
            "product_type": F.col("offer.product_type"),
            "sub_product": rng.one_of("sub_product", F.col("offer.sub_products")),
            "approval_date": random_date_if_approved(
                "approval", policy.APPROVAL_DELAY_RANGE
            ),
            "disbursement_date": random_date_if_approved(
                "disbursement", policy.DISBURSEMENT_DELAY_RANGE
            ),
        }
    )
    columns = [name for name in layouts.APPLICATIONS.names if name != "description"]
    with_customer_ids = applications.join(
        customers.select("customer_no", "customer_id"), "customer_no"
    )
    return with_customer_ids.select("application_no", *columns)


def make_repayments(applications: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate all twelve instalments for each approved loan. Late ones may be half paid."""
    rng = RowRandom(seed, "loan_id", "instalment_no")
    status = F.col("payment_status")
    amount_due = F.col("amount_due")
    amount_paid = (
        F.when(status == policy.DEFAULTED, 0)
        .when(
            (status == policy.LATE) & (rng.fraction("pays_half") < 0.5), amount_due / 2
        )
        .otherwise(amount_due)
    )
    days_past_due = (
        F.when(status == policy.DEFAULTED, rng.between("days", *DEFAULTED_DAYS))
        .when(status == policy.LATE, rng.between("days", *LATE_DAYS))
        .otherwise(0)
    )
    schedule = instalments(loan_terms(applications), "loan_id")
    return schedule.withColumn(
        "payment_status", rng.weighted("status", PAYMENT_STATUS_PROBABILITIES)
    ).select(
        "loan_id",
        "instalment_no",
        rng.uuid("repayment_id").alias("repayment_id"),
        F.col("due_date").alias("repayment_date"),
        amount_due,
        amount_paid.cast(layouts.MONEY).alias("amount_paid"),
        status,
        days_past_due.alias("days_past_due"),
    )
