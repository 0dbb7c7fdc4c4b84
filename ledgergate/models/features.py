"""Event features encoded as small integers, so that grouped counts have bounded cardinality.

Level 0 is reserved for missing or unknown values, so they need no special handling.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, floor, hour, lit

from ledgergate.model import EVENT_TYPES, SOURCES

AMOUNT_BAND_EDGES = (5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10_000)


@dataclass(frozen=True)
class Feature:
    """A discrete feature whose `column()` encodes every row as an integer from 0 to `levels - 1`."""

    name: str
    levels: int
    compute: Callable[[], Column]

    def column(self) -> Column:
        return coalesce(self.compute().cast("int"), lit(0)).alias(self.name)


def make_categorical_feature(field: str, categories: Sequence[str]) -> Feature:
    def encode_category() -> Column:
        return array_position(lit(list(categories)), col(field))

    return Feature(f"{field}_number", len(categories) + 1, encode_category)


def make_hour_feature(name: str, hours_per_level: int) -> Feature:
    def bucketize_hour() -> Column:
        return floor(hour("event_ts") / hours_per_level) + 1

    return Feature(name, 24 // hours_per_level + 1, bucketize_hour)


EVENT_TYPE_FEATURE = make_categorical_feature("event_type", EVENT_TYPES)
SOURCE_FEATURE = make_categorical_feature("source", SOURCES)
HOUR_FEATURE = make_hour_feature("hour_number", 1)
DAY_PART_FEATURE = make_hour_feature("day_part", 3)
AMOUNT_BAND_FEATURE = Feature(
    "amount_band",
    len(AMOUNT_BAND_EDGES) + 2,
    lambda: 1 + sum((col("amount") >= edge).cast("int") for edge in AMOUNT_BAND_EDGES),
)
