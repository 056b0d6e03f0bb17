"""Identity resolution tests. All names and contact details are synthetic."""

from itertools import combinations, product

from pyspark.sql import functions as F

from loanloom.identity import duplicates
from loanloom.identity.duplicates import find_duplicate_pairs
from loanloom.identity.links import find_link_groups
from loanloom.operators.skew import many_to_many_join
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import read_table
from tests.support import (
    get_final_plan,
    make_dataframe,
    table_rows,
    to_sorted_tuples,
    write_tables,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_duplicate_pairs_match_brute_force_for_short_names(spark):
    names = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product("aÉ😀", repeat=length)
    ]
    names_by_id = {f"c{i:03}": name for i, name in enumerate(names + names[:9])}
    rows = [
        {
            "customer_id": key,
            "first_name": name,
            "last_name": "X",
            "date_of_birth": "1900-01-01",
        }
        for key, name in names_by_id.items()
    ]
    rows.append({**rows[0], "customer_id": "younger", "date_of_birth": "1900-01-02"})
    distances = [
        (a, b, edit_distance(names_by_id[a], names_by_id[b]))
        for a, b in combinations(names_by_id, 2)
    ]
    actual = find_duplicate_pairs(make_dataframe(spark, "customers", rows))
    assert to_sorted_tuples(actual) == [pair for pair in distances if pair[2] <= 1]


def test_long_names_match_regardless_of_edit_position(spark):
    base = "a" * 40_000
    names = {"same": base, "longer": base + "a", "far": base + "bb"}
    names |= {
        f"at {pos:05}": f"{base[:pos]}x{base[pos + 1 :]}"
        for pos in (0, 1250, 1251, 39_999)
    }
    rows = [
        {
            "customer_id": key,
            "first_name": "X",
            "last_name": name,
            "date_of_birth": "1900-01-01",
        }
        for key, name in names.items()
    ]
    actual = find_duplicate_pairs(make_dataframe(spark, "customers", rows))
    assert to_sorted_tuples(actual) == [
        (key, "same", 1) for key in sorted(names) if key not in ("same", "far")
    ]


def test_duplicate_detection_does_not_broadcast_customers_or_name_variants(
    spark, tmp_path, monkeypatch
):
    plans = []

    def record_plan(df, label):
        plans.append(get_final_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(duplicates, "materialize", record_plan)
    customer_rows = table_rows(
        "customer_id first_name last_name date_of_birth",
        ("c1", "Ann", "Lee", "1980-01-01"),
        ("c2", "Anne", "Lee", "1980-01-01"),
        ("c3", "ANN", "Lee", "1980-01-01"),
    )
    customers = read_table(
        spark, write_tables(tmp_path, customers=customer_rows), "customers"
    )
    actual = find_duplicate_pairs(customers)
    plans.append(get_final_plan(actual))
    assert to_sorted_tuples(actual) == [
        ("c1", "c2", 1),
        ("c1", "c3", 0),
        ("c2", "c3", 1),
    ]
    assert [plan.count("BroadcastExchange") for plan in plans] == [0, 0]


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    left = spark.range(2000).withColumn("name", F.lit("placeholder"))
    pairs = many_to_many_join(left, left.withColumnRenamed("id", "other"), "name")
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(pairs.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 2000**2
        and max(partition_sizes) <= sum(partition_sizes) / 2
    )


def test_email_and_phone_links_are_transitive_and_ignore_placeholders(spark):
    contacts = [
        ("c3", " A@x.test", "123456"),
        ("c2", "a@X.test", "+1 (555) 010"),
        ("c1", "none", "1555010"),
        ("c4", "none", "123456"),
        (None, "a@x.test", "7777777"),
        ("c5", None, "7777777"),
    ]
    customers = [dict(zip(("customer_id", "email", "phone"), row)) for row in contacts]
    loans = [
        {"customer_id": key, "loan_amount": 10, "application_status": "Approved"}
        for key in ("c1", "c3", "c3", "c4")
    ]
    applications = make_dataframe(spark, "loan_applications", loans)
    groups = find_link_groups(
        make_dataframe(spark, "customers", customers), applications
    )
    assert to_sorted_tuples(groups) == [
        ("c1", "c1", 3, 30),
        ("c2", "c1", 3, 30),
        ("c3", "c1", 3, 30),
        ("c4", "c4", 1, 10),
        ("c5", "c5", 1, 0),
    ]
