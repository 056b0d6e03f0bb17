import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from loanloom.llm import queries
from loanloom.llm.corpus import read_corpus
from loanloom.llm.mixing import (
    Budget,
    assign_round_robin_weights,
    build_fair_queue,
    compute_mix_counts,
    mix_documents,
)
from tests.llm.samples import (
    CLUSTER_LIKE_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, records, settings, to_sorted_tuples


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: 2 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def reference_mix(docs) -> list[dict]:
    """Compute the expected mix (150% budget, weights 3, 1, 2) with sequential fair queuing."""
    rows = records(docs.withColumn("ticket", F.xxhash64(F.lit(0), "doc_id", "text")))
    queues = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["ticket"]):
        queues[row["source"]].append(row)
        row.update(size=len(words(row["text"])), taken=0)
    weights = dict(zip(sorted(queues, key=lambda s: (s is None, s)), cycle([3, 1, 2])))
    sizes = {
        source: sum(row["size"] for row in queue) for source, queue in queues.items()
    }
    pending = {source: queue * 2 for source, queue in queues.items()}
    scheduled_words = Counter()

    def finish_time_key(source):
        return (
            (scheduled_words[source] + pending[source][0]["size"]) / weights[source],
            source is not None,
            source,
        )

    while True:
        source = min(
            (source for source in pending if pending[source]), key=finish_time_key
        )
        row = pending[source].pop(0)
        scheduled_words[source] += row["size"]
        if scheduled_words.total() > 1.5 * sum(sizes.values()):
            break
        row["taken"] += row["size"]
    targets = reference_source_targets(sizes, weights)
    return [
        (
            row["doc_id"],
            row["size"],
            sizes[row["source"]],
            float(targets[row["source"]]),
            row["taken"],
        )
        for row in rows
    ]


def assert_matches_expected_mix(spark, actual_df, docs):
    schema = "doc_id long, size long, source_size long, target double, taken long"
    expected_df = spark.createDataFrame(reference_mix(docs), schema)
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_source_mix_query_matches_sequential_scheduler(spark, sample):
    assert_matches_expected_mix(
        spark, queries.source_mix(spark, sample), read_corpus(spark, sample)
    )


def test_mix_handles_edge_cases_and_skewed_source_after_repartition(spark):
    rng = random.Random(1)
    sources = [None, "", "B", "a", "é", "￮", "😀", *["hot"] * 5]
    texts = [*EDGE_CASE_TEXTS[:-1], *("w " * rng.randint(1, 30) for _ in range(300))]
    rows = [
        (doc_id, text, None, rng.choice(sources)) for doc_id, text in enumerate(texts)
    ]
    docs = documents(
        spark, [*rows, *rows[20:40], (None, "no id"), (999, None, None, "wordless")]
    )
    shuffled_df = with_conflicting_columns(docs).repartition(5)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        mix_counts = compute_mix_counts(
            shuffled_df,
            assign_round_robin_weights(shuffled_df, (3, 1, 2)),
            queries.MIX_BUDGET,
        )
        assert_matches_expected_mix(spark, mix_counts, docs)


def test_every_queue_prefix_matches_target_proportions(spark):
    docs = documents(spark, [(n, "one word", None, "abc"[n % 3]) for n in range(300)])
    weights = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0), ("c", 0.0)], ["source", "weight"]
    )
    queue = build_fair_queue(docs, weights, Budget(0.4)).filter("selected")
    positions, sources = zip(*to_sorted_tuples(queue.select("position", "flow.source")))
    assert positions == tuple(range(1, 121))
    assert all(abs(sources[:end].count("a") - 0.75 * end) <= 1 for end in positions)
    assert "c" not in sources


def test_mixed_documents_match_counts_when_budget_cutoff_splits_duplicates(spark):
    rows = [(n, "w " * (n % 7 + 1), "en", [None, "a"][n % 2]) for n in range(60)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *[(77, "the same", None, "b")] * 90])
    )
    weights = assign_round_robin_weights(docs, (3, 1, 2))
    expected_counts = (
        compute_mix_counts(docs, weights, queries.MIX_BUDGET)
        .groupBy("doc_id")
        .sum("copies")
    )
    mixed_rows = records(mix_documents(docs, weights, queries.MIX_BUDGET))
    actual_counts = Counter(row["doc_id"] for row in mixed_rows)
    input_rows = records(docs)
    assert (
        actual_counts == Counter(dict(to_sorted_tuples(expected_counts)))
        and 0 < actual_counts[77] < 90
    )
    assert all(row in input_rows for row in mixed_rows)


def test_handles_empty_input_and_rejects_zero_epochs(spark):
    docs = documents(spark, [])
    assert (
        to_sorted_tuples(
            mix_documents(docs, assign_round_robin_weights(docs, [1]), Budget())
        )
        == []
    )
    with pytest.raises(ValueError):
        Budget(epochs=0)
