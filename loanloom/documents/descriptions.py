"""Generate application descriptions: a fallback sentence or templated first-person text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.draws import DEFAULT_SEED, RowRandom
from loanloom.functions.lending import instalment_amount
from loanloom.functions.text import (
    dollars,
    is_blank,
    normalise_whitespace,
    strip_white_space,
)

# Sentence templates. %1$s is the product with its article, and %2$s is the amount.
_REQUEST_TEMPLATES = (
    "I am applying for %1$s of %2$s.",
    "I would like to borrow %2$s through %1$s.",
    "After comparing offers, I am asking for %1$s of %2$s.",
    "Please consider my request for %1$s of %2$s.",
)
_REQUEST_WITHOUT_AMOUNT = "I am applying for %1$s and would like to discuss the amount."

# %1$s is the sub-product, and %2$s is the product's typical purpose.
_REASON_TEMPLATES = (
    "Your %1$s option looks like the best way to %2$s.",
    "I chose the %1$s option because I want to %2$s.",
    "With the %1$s option I could %2$s.",
)
_REASON_WITHOUT_SUB_PRODUCT = "It would allow me to %2$s."
_PURPOSES = {
    "personal loan": "spread a larger personal expense over the year",
    "auto loan": "keep a reliable vehicle on the road",
    "home loan": "finance the home we have in mind",
    "credit card": "manage my regular spending more flexibly",
    "business loan": "take the next step with my business",
    "student loan": "cover the cost of my education",
    "debt consolidation loan": "replace several debts with one payment",
    "home equity loan": "put the value of my home to use",
}
_DEFAULT_PURPOSE = "go ahead with my plans"

# %s is the monthly instalment.
_CLOSING_TEMPLATES = (
    "Monthly payments of about %s fit within my budget.",
    "I have planned for instalments of around %s.",
    "I expect to repay roughly %s a month.",
)
_CLOSING_PROBABILITY = 0.6


def with_fallback_descriptions(applications: DataFrame) -> DataFrame:
    """Trim descriptions and fill blank ones with a default sentence, flagged by `is_fallback`."""
    description = F.col("description")
    fallback = F.concat(
        F.lit("Application for "),
        "sub_product",
        F.lit(" "),
        "product_type",
        F.lit(" of "),
        dollars(F.col("loan_amount")),
        F.lit("."),
    )
    filled = F.when(is_blank(description), fallback).otherwise(
        strip_white_space(description)
    )
    return applications.withColumns(
        {"description": filled, "is_fallback": is_blank(description)}
    )


def _clean_text_or_null(column_name: str) -> Column:
    return F.nullif(normalise_whitespace(F.col(column_name)), F.lit(""))


def generate_description(seed: int = DEFAULT_SEED) -> Column:
    """Generate two or three sentences from an application's product, sub-product and amount.

    Wording varies by application but is deterministic for a given seed. Missing values are omitted.
    """
    rng = RowRandom(seed, "application_id", "loan_amount")
    product = F.coalesce(_clean_text_or_null("product_type"), F.lit("loan"))
    sub_product = _clean_text_or_null("sub_product")
    amount = F.when(F.col("loan_amount") > 0, F.col("loan_amount"))
    article = F.when(product.rlike("(?i)^[aeiou]"), "an ").otherwise("a ")
    purpose_map = F.map_from_arrays(
        F.lit(list(_PURPOSES)), F.lit(list(_PURPOSES.values()))
    )
    purpose = F.coalesce(
        F.try_element_at(purpose_map, F.lower(product)), F.lit(_DEFAULT_PURPOSE)
    )

    request = F.when(amount.isNull(), _REQUEST_WITHOUT_AMOUNT)
    request = request.otherwise(rng.one_of("request", _REQUEST_TEMPLATES))
    reason = F.when(sub_product.isNull(), _REASON_WITHOUT_SUB_PRODUCT)
    reason = reason.otherwise(rng.one_of("reason", _REASON_TEMPLATES))
    closing = F.printf(
        rng.one_of("closing", _CLOSING_TEMPLATES), dollars(instalment_amount(amount))
    )
    return F.concat_ws(
        " ",
        F.printf(request, F.concat(article, product), dollars(amount)),
        F.printf(reason, sub_product, purpose),
        F.when(
            amount.isNotNull() & (rng.fraction("closes") < _CLOSING_PROBABILITY),
            closing,
        ),
    )
