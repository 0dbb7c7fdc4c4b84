"""Deterministic pseudo-random values derived only from a seed and a row key.

Spark's `rand` depends on partitioning. These values are hash-based, so results are reproducible
across task retries and cluster sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    elt,
    lit,
    lower,
    lpad,
    pmod,
    regexp_replace,
    xxhash64,
)

FRACTION_STEPS = 2**53


@dataclass(frozen=True)
class SeededRandom:
    """Random values for the row identified by `key`. Different labels give independent values."""

    key: Column
    seed: int

    def bits(self, label: str) -> Column:
        return xxhash64(lit(f"{self.seed}/{label}"), self.key)

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer from `low` to `high`, inclusive."""
        return pmod(self.bits(label), lit(high - low + 1)) + low

    def chance(self, label: str, probability: float) -> Column:
        return self.integer(label, 0, FRACTION_STEPS - 1) < round(
            probability * FRACTION_STEPS
        )

    def choice(self, label: str, values: Sequence[str]) -> Column:
        return elt(self.integer(label, 1, len(values)).cast("int"), *map(lit, values))

    def uuid(self, label: str) -> Column:
        """Return a lowercase version 4 UUID.

        The hash is one-to-one for 64-bit keys and all of its bits go into the UUID, so distinct
        keys never collide.
        """
        unique_hex, filler_hex = (
            lpad(F.hex(self.bits(f"{label}/{half}")), 16, "0") for half in "ab"
        )
        variant = self.choice(f"{label}/variant", "89ab")
        hex_digits = lower(concat(variant, unique_hex, filler_hex))
        group_pattern = r"(.)(.{8})(.{4})(.{3})(.{3})(.{12}).."
        return regexp_replace(hex_digits, group_pattern, "$2-$3-4$4-$1$5-$6")
