"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in a shuffled order, once per allowed epoch. A document's virtual
finish time is its source's cumulative word count, including the document, divided by the source's
weight. The mix is all queues sorted by finish time and truncated at the budget, so every prefix
also has the target proportions, and any source's shortfall is redistributed by weight.

Only ids, sizes and hashes are sorted, using range partitions that also split up large sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.selection import join_lookup_by_size
from loanloom.operators.ordering import with_running_totals
from loanloom.sources.scratch import materialize


@dataclass(frozen=True)
class Budget:
    """Limits for a mix: `ratio` times the corpus word count, and `epochs` copies per document."""

    ratio: float = 1.0
    epochs: int = 1

    def __post_init__(self):
        if self.ratio < 0 or self.epochs < 1:
            raise ValueError(
                "a budget needs a ratio of at least 0 and at least one epoch"
            )


def _source_join_key() -> Column:
    """Return a null-safe join key for the source."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("flow")


def _shuffle_order_key(seed: int) -> Column:
    """Return a seeded hash that orders documents pseudo-randomly within their source."""
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to the sources round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_totals(
        sources, [], [F.asc_nulls_last("source")], rank=F.lit(1)
    )
    idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit([float(w) for w in weights]), idx).alias("weight")
    )


def _with_targets(sources: DataFrame, word_budget: float, epochs: int) -> DataFrame:
    """Add `target`: each source's weighted share of `word_budget`, capped at its capacity."""
    weight = F.col("weight")
    capacity = F.col("source_size") * epochs
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        [],
        [capacity / weight, "flow"],
        supplied=capacity,
        spent=weight,
    )
    # Water-filling: each row assumes only earlier sources are exhausted; the max is the true level.
    remaining_words = F.lit(word_budget) - F.col("supplied") + capacity
    remaining_weight = F.col("spent_total") - F.col("spent") + weight
    water_level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), weight * water_level)
    )


def build_fair_queue(
    docs: DataFrame, weights: DataFrame, budget: Budget, seed: int = 0
) -> DataFrame:
    """Build the schedule: one row per document and `epoch`, with its 1-based `position` in the mix.

    `weights` has a `weight` per `source`. Multiple weights for a source are summed, and a source
    without a positive weight is never selected. `selected` flags the rows within the budget. Each
    row also has the document's `doc_id`, `size` in words and `finish` time, and its source's
    `source_size` and `target`.

    A null text has size 0, and null is treated as a distinct source. Duplicate rows are queued
    consecutively. Ties are broken by source and shuffled order, so the mix doesn't depend on input
    partitioning. Other columns are ignored, and empty input returns no rows.
    """
    size = (
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
        .cast("long")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = materialize(
        docs.select(
            "doc_id", _source_join_key(), size, _shuffle_order_key(seed), row_id
        ),
        "sizes",
    )

    sources = (
        doc_sizes.groupBy("flow")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_join_key()).agg(F.sum("weight").alias("weight")),
            "flow",
            "left",
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    sources = materialize(sources, "sources")
    word_budget = budget.ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)

    queued = with_running_totals(
        doc_sizes, ["flow"], ["ticket", "row"], served=F.col("size")
    )
    cumulative_words = F.col("epoch") * F.col("source_size") + F.col("served")
    candidates = (
        join_lookup_by_size(
            queued, _with_targets(sources, word_budget, budget.epochs), "flow"
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(budget.epochs - 1))))
        .withColumn("finish", F.try_divide(cumulative_words, "weight"))
        .drop("served", "served_total", "weight")
    )
    order_by = [F.asc_nulls_last("finish"), "flow", "epoch", "ticket", "row"]
    ordered = with_running_totals(
        candidates, [], order_by, reached=F.col("size"), position=F.lit(1)
    )
    is_selected = F.col("finish").isNotNull() & (F.col("reached") <= word_budget)
    return ordered.select(
        *candidates.columns, "position", is_selected.alias("selected")
    )


def compute_mix_counts(
    docs: DataFrame, weights: DataFrame, budget: Budget, seed: int = 0
) -> DataFrame:
    """Count the `copies` and words (`taken`) that `build_fair_queue` selects for each row."""
    metadata_cols = ["doc_id", "size", "source_size", "target", "flow.source"]
    return (
        build_fair_queue(docs, weights, budget, seed)
        .groupBy("row", *metadata_cols)
        .agg(F.count_if("selected").alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("row")
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: Budget, seed: int = 0
) -> DataFrame:
    """Return each full row as many times as `build_fair_queue` selects it, in no particular order.

    Each source contributes a prefix of its queue, so documents only need to be compared with that
    source's cutoff. This avoids shuffling the texts.
    """
    selected_keys = (
        build_fair_queue(docs, weights, budget, seed)
        .groupBy("flow", "epoch", "ticket")
        .agg(
            F.count_if("selected").alias("taken"), F.bool_and("selected").alias("whole")
        )
        .filter(F.col("taken") > 0)
    )
    last_selected = F.max(F.struct("epoch", "ticket", "taken", "whole")).alias("last")
    cutoffs = materialize(
        selected_keys.groupBy("flow").agg(last_selected), "queue_ends"
    )
    joined = join_lookup_by_size(
        docs.select(
            _source_join_key(), _shuffle_order_key(seed), F.struct("*").alias("row")
        ),
        cutoffs,
        "flow",
    )

    def replicate_rows(df: DataFrame, in_last_epoch: Column) -> DataFrame:
        copies = F.col("last.epoch") + in_last_epoch.cast("int")
        return df.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select(
            "row.*"
        )

    # A cutoff can fall among duplicate rows, which share a sort key and need a row number.
    is_tied = (F.col("ticket") == F.col("last.ticket")) & ~F.col("last.whole")
    mixed = replicate_rows(
        joined.filter(~is_tied), F.col("ticket") <= F.col("last.ticket")
    )
    if cutoffs.filter(~F.col("last.whole")).isEmpty():
        return mixed
    tied_rows = materialize(
        joined.filter(is_tied).withColumn("tie", F.monotonically_increasing_id()),
        "tied",
    )
    numbered = with_running_totals(tied_rows, ["flow"], ["tie"], place=F.lit(1))
    return mixed.union(replicate_rows(numbered, F.col("place") <= F.col("last.taken")))
