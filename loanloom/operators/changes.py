"""Change data capture (CDC) operators for logs with late, out-of-order and duplicate changes.

A row's state is its latest change by `CHANGE_ORDER`, regardless of arrival order or duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.reshape import latest_per_key, union_all
from loanloom.operators.skew import lookup_join

CHANGE_ORDER = ("changed_at", "change_id")
DELETE = "delete"


def is_not_deleted() -> Column:
    """Return a predicate that excludes delete tombstones."""
    return ~F.col("op").eqNullSafe(DELETE)


def merge_changes(
    state: DataFrame,
    changes: DataFrame,
    key: str,
    order: Sequence[str] = CHANGE_ORDER,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge changes into `state`, returning one row per changed key and all other rows unchanged.

    The result includes all change columns (null for unchanged rows) and retains deleted keys as
    tombstones, so an older change in a later log can't overwrite a newer one. The latest changes
    per key are used twice; `keep` can persist them so that the log is deduplicated only once.
    """
    unchanged = state
    if order[-1] in state.columns:
        unchanged = state.filter(F.col(order[-1]).isNull())
        changes = changes.unionByName(state.filter(F.col(order[-1]).isNotNull()))
    latest = keep(latest_per_key(changes, [key], order))
    return union_all([lookup_join(unchanged, latest.select(key), key, "anti"), latest])


def pack_change(columns: Sequence[str]) -> Column:
    """Pack a change and the given columns into a struct that sorts by `CHANGE_ORDER`."""
    return F.struct(*CHANGE_ORDER, "op", *columns)


def signed_delta(change: Column, columns: Sequence[str], sign: int) -> Column:
    """Return a packed change's columns with `weight` set to `sign`, or 0 for a delete or null."""
    weight = F.when(
        change.isNotNull() & ~change["op"].eqNullSafe(DELETE), sign
    ).otherwise(0)
    return F.struct(
        *[change[name].alias(name) for name in columns], weight.alias("weight")
    )


def changes_to_deltas(
    incoming: DataFrame, applied: DataFrame | None, key: str, columns: Sequence[str]
) -> DataFrame:
    """Convert changes into additions and retractions for incremental aggregation.

    `incoming` holds at most one change per key, and `applied` holds changes from earlier calls.
    Each change newer than all applied changes for its key emits its own `columns` with `weight` 1,
    and those of the change it supersedes with `weight` -1.
    """
    new, old = F.col("new"), F.col("old")
    changes = incoming.select(key, pack_change(columns).alias("new"))
    deltas = [signed_delta(new, columns, 1)]
    if applied is not None:
        applied_by_key = lookup_join(
            applied, incoming.select(key), key, "semi"
        ).groupBy(key)
        superseded = applied_by_key.agg(F.max(pack_change(columns)).alias("old"))
        changes = changes.join(superseded, key, "left").filter(
            old.isNull() | (new > old)
        )
        deltas.append(signed_delta(old, columns, -1))
    return changes.select(F.inline(F.array(*deltas))).filter(F.col("weight") != 0)
