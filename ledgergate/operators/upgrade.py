"""Archive full messages and migrate renamed keys and newer versions to the event schema.

The raw table keeps only declared keys, so a key renamed by a producer is lost once the topic's
retention expires. Stored rows keep the full payload, so they can be upgraded later, once the
schema change is understood.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    lit,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
    sort_array,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from ledgergate import model
from ledgergate.functions import checks, json_text, json_values
from ledgergate.functions.once import with_pushdown_barrier
from ledgergate.model import PAYLOAD_KEYS


@dataclass(frozen=True)
class FieldMapping:
    """Map the value at path `source` to `field` if it exists and all `where` conditions match.

    Paths use dot notation, as in `amount.value`, and `where` maps paths to their expected strings.
    The value can optionally be converted. `words` is a string lookup, e.g. for a new version's
    statuses. `decimals` shifts the decimal point left without precision loss, so 2 converts 1250
    cents (quoted or not) to 12.5. A value that is missing from the lookup or is not numeric is not
    mapped, leaving the field unchanged for the quality gate to validate.
    """

    field: str
    source: str
    where: Mapping[str, str] = field(default_factory=dict)
    words: Mapping[str, str] = field(default_factory=dict)
    decimals: int = 0

    def __post_init__(self):
        if type(self.decimals) is not int or self.decimals < 0:
            raise ValueError(f"the decimals of {self.field} must be a count")
        if self.words and self.decimals:
            raise ValueError(
                f"{self.field} can be converted by words or by decimals, not by both"
            )

    def converted(self, value: Column) -> tuple[Column, Column]:
        """Return the converted tagged value and a flag for whether the conversion succeeded."""
        if self.words:
            lookup = map_from_arrays(
                lit(list(self.words)), lit(list(self.words.values()))
            )
            translated = lookup[json_values.string(value)]
            return json_values.tag_string(translated), translated.isNotNull()
        if self.decimals:
            number = json_values.shift_decimal_point(value, self.decimals)
            return number, number.isNotNull()
        return value, lit(True)


@dataclass(frozen=True)
class Upgrades:
    """Top-level key `renames`, followed by field mappings per `schema_version`, applied in order.

    A rename is skipped if the new key is already present, even with a null value.
    """

    renames: Mapping[str, str] = field(default_factory=dict)
    versions: Mapping[str, Sequence[FieldMapping]] = field(default_factory=dict)

    def __post_init__(self):
        mapped_fields = [
            mapping.field for mappings in self.versions.values() for mapping in mappings
        ]
        if unknown_fields := {*self.renames.values(), *mapped_fields} - set(
            PAYLOAD_KEYS
        ):
            raise ValueError(
                f"the event has no field {', '.join(sorted(unknown_fields))}"
            )
        if declared_keys := self.renames.keys() & set(PAYLOAD_KEYS):
            raise ValueError(
                f"the event's own key {', '.join(sorted(declared_keys))} cannot be renamed"
            )

    @classmethod
    def parse(cls, text: str) -> "Upgrades":
        """Parse a JSON object with the keys `renames` and `versions`."""
        config = json.loads(text)
        versions = {
            version: [FieldMapping(**mapping) for mapping in mappings]
            for version, mappings in config.get("versions", {}).items()
        }
        return cls(**config | {"versions": versions})


def to_stored_rows(messages_df: DataFrame) -> DataFrame:
    """Convert batch or streaming messages to `model.STORED_MESSAGES_SCHEMA` without dropping any.

    `body` is the parsed payload, for queries such as `variant_get(body, '$.device.os')`. A variant
    rounds long numbers and sorts keys, so `verbatim` preserves the original bytes of every payload
    except the common case of a flat object of strings.
    """
    text = json_text.decode_utf8(col("msg_value"))
    body = col("body")
    is_flat = (
        body.isNotNull()
        & text.startswith("{")
        & ~text.rlike(json_text.NON_STRING_VALUE_PATTERN)
    )
    return (
        messages_df.withColumn("body", try_parse_json(text))
        .withColumn("verbatim", when(~checks.holds(is_flat), col("msg_value")))
        .select(*model.STORED_MESSAGES_SCHEMA.names)
    )


def upgrade_events(stored_df: DataFrame, upgrades: Upgrades) -> DataFrame:
    """Upgrade each stored JSON object to an event with string fields, as in text decoding.

    `upgraded_fields` lists the fields that were renamed or mapped. `extras` holds the JSON text of
    the remaining top-level keys, and `extra_keys` their sorted names. Values are not cleaned.
    """
    string_map = try_variant_get("body", "$", "map<string,string>")
    extras = col("extras")
    members = when(
        col("verbatim").isNull(),
        transform_values(string_map, lambda _, text: json_values.tag_string(text)),
    ).otherwise(
        json_values.parse_tagged_members(json_text.decode_utf8(col("verbatim")))
    )
    df = stored_df.withColumn("extras", with_pushdown_barrier(members)).where(
        extras.isNotNull()
    )

    field_states = {
        key: _make_field_state(extras[key], map_contains_key(extras, key))
        for key in PAYLOAD_KEYS
    }
    undeclared_members = map_filter(extras, lambda key, _: ~key.isin(*PAYLOAD_KEYS))
    df = df.withColumns({**field_states, "extras": undeclared_members})
    for old_name, new_name in upgrades.renames.items():
        df = _apply_field_rename(df, old_name, new_name)
    for version, mappings in upgrades.versions.items():
        for mapping in mappings:
            df = _apply_field_mapping(df, version, mapping)

    values = array(*[col(key)["value"] for key in PAYLOAD_KEYS])
    upgraded_fields = checks.matching_condition_names(
        {key: col(key)["upgraded"] for key in PAYLOAD_KEYS}
    )
    return df.withColumn("_texts", transform(values, json_values.as_text)).select(
        *stored_df.drop("body", "verbatim").columns,
        *[col("_texts")[index].alias(key) for index, key in enumerate(PAYLOAD_KEYS)],
        upgraded_fields.alias("upgraded_fields"),
        sort_array(array_distinct(map_keys(extras))).alias("extra_keys"),
        transform_values(extras, lambda _, value: json_values.as_json(value)).alias(
            "extras"
        ),
    )


def _make_field_state(
    value: Column, present: Column | bool = True, upgraded: bool = False
) -> Column:
    """Build a struct that tracks a field's value and whether it is present and was upgraded."""
    flags = lit(present).alias("present"), lit(upgraded).alias("upgraded")
    return struct(value.alias("value"), *flags)


def _apply_field_rename(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    extras = col("extras")
    field_state = col(new_name)
    should_rename = map_contains_key(extras, old_name) & ~field_state["present"]
    remaining_extras = map_filter(
        extras, lambda key, _: (key != old_name) | field_state["present"]
    )
    new_state = when(
        should_rename, _make_field_state(extras[old_name], upgraded=True)
    ).otherwise(field_state)
    return df.withColumns({new_name: new_state, "extras": remaining_extras})


def _apply_field_mapping(
    df: DataFrame, version: str, mapping: FieldMapping
) -> DataFrame:
    is_match = lit(True)
    for path, expected in {"schema_version": version, **mapping.where}.items():
        is_match &= checks.holds(
            json_values.string(_resolve_path(path)[0]) == lit(expected)
        )
    source_value, present = _resolve_path(mapping.source)
    value, convertible = mapping.converted(source_value)
    new_state = when(
        is_match & present & convertible, _make_field_state(value, upgraded=True)
    )
    return df.withColumn(mapping.field, new_state.otherwise(col(mapping.field)))


def _resolve_path(path: str) -> tuple[Column, Column]:
    """Return the tagged value at a dotted path and a flag for whether the path exists."""
    root_key, *nested_keys = path.split(".")
    value = col("extras")[root_key]
    present = map_contains_key("extras", root_key)
    if root_key in PAYLOAD_KEYS:
        value = col(root_key)["value"]
        present = col(root_key)["present"]
    for key in nested_keys:
        members = when(
            json_values.has_type(value, "object"), json_values.members(value)
        )
        value = members[key]
        present = map_contains_key(members, key)
    return value, present
