"""Deterministic random values derived from a seed and a row's key columns.

Unlike `rand()`, they don't depend on partitioning or row order, so a task retried after an
executor loss produces identical rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.numbers import sum_columns
from loanloom.layouts import MONEY

DEFAULT_SEED = 42

_DOUBLE_BITS = 53

# (fixed prefix, number of random hex digits) for each group of a version 4 UUID.
_UUID_GROUPS = (("", 8), ("-", 4), ("-4", 3), ("-a", 3), ("-", 12))


class RowRandom:
    """Per-row random generator keyed by `key_cols`. Draws with different names are independent."""

    def __init__(self, seed: int, *key_cols: Column | str):
        self._seed = seed
        self._identity = [
            F.col(col) if isinstance(col, str) else col for col in key_cols
        ]

    def _label(self, name: str) -> Column:
        return F.lit(f"{self._seed}/{name}")

    def bits(self, name: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(self._label(name), *self._identity)

    def fraction(self, name: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        return F.shiftrightunsigned(self.bits(name), 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )

    def below(self, name: str, upper_bound: Column | int) -> Column:
        """Sample an integer uniformly from [0, `upper_bound`); null if `upper_bound` is 0."""
        return F.pmod(self.bits(name), F.nullifzero(F.lit(upper_bound)))

    def between(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return (self.below(name, high - low + 1) + low).cast("int")

    def money(self, name: str, low: int, high: int) -> Column:
        """Sample an amount uniformly from `low` to `high`, inclusive, with cent precision."""
        return (
            self.between(name, low * 100, high * 100).cast("decimal(10,0)") / 100
        ).cast(MONEY)

    def day(self, name: str, start: date, end: date) -> Column:
        """Sample a date uniformly from `start` to `end`, inclusive."""
        return F.date_add(F.lit(start), self.between(name, 0, (end - start).days))

    def one_of(self, name: str, choices: Column | Sequence[str]) -> Column:
        """Sample an element uniformly from an array column or a list of strings."""
        array = choices if isinstance(choices, Column) else F.lit(list(choices))
        return F.get(array, self.below(name, F.size(array)).cast("int"))

    def weighted(self, name: str, probabilities: Mapping[str | None, float]) -> Column:
        """Sample a key according to its probability. The probabilities must sum to 1."""
        fraction = self.fraction(name)
        *thresholds, _ = accumulate(probabilities.values())
        index = sum_columns(
            (fraction >= threshold).cast("int") for threshold in thresholds
        )
        return F.get(F.lit(list(probabilities)), index)

    def uuid(self, name: str) -> Column:
        """Generate a string in version 4 UUID format, with 120 random bits."""
        key_strings = [col.cast("string") for col in self._identity]
        digest = F.md5(F.concat_ws("/", self._label(name), *key_strings))
        parts, start = [], 1
        for prefix, length in _UUID_GROUPS:
            parts += [F.lit(prefix), F.substring(digest, start, length)]
            start += length
        return F.concat(*parts)
