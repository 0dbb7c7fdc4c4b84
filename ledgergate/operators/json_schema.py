"""Compile JSON Schema documents into column expressions that validate messages.

The whole document is checked at compile time. Unsupported keywords raise an error rather than
being ignored, so a message cannot pass a constraint that was never evaluated.
"""

import json
import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    length,
    lit,
    map_contains_key,
    map_keys,
    sort_array,
    transform,
    when,
)

from ledgergate.functions import checks, json_text, json_values
from ledgergate.functions.json_values import elements, has_type, string
from ledgergate.functions.once import with_pushdown_barrier
from ledgergate.model import DEFAULT_SCHEMA_VERSION
from ledgergate.operators.contract import TIMESTAMP_PATTERN

# Keywords that impose no constraints on their own.
ANNOTATION_KEYWORDS = {
    *("$schema", "$comment", "title", "description"),
    *("default", "examples", "deprecated", "readOnly", "writeOnly"),
}
DEFINITION_KEYWORDS = ("$defs", "definitions")
# Interdependent keywords, which are compiled together as a group.
MEMBER_KEYWORDS = (
    "properties",
    "required",
    "patternProperties",
    "additionalProperties",
)
ITEM_KEYWORDS = ("prefixItems", "items", "contains", "minContains", "maxContains")
GROUPED_KEYWORDS = (*MEMBER_KEYWORDS, *ITEM_KEYWORDS, "then", "else")
# Keywords that depend on which property names an object has.
PROPERTY_NAME_KEYWORDS = (
    *("propertyNames", "minProperties", "maxProperties"),
    *("dependentRequired", "dependentSchemas"),
)
# Maps each bound keyword to the JSON type it applies to and its comparison operator.
BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
# Regex for each date/time format. A matching string must also cast to a valid timestamp.
TIME_FORMATS = {
    "date": r"\d{4}-\d\d-\d\d",
    "date-time": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)",
    "iso-date-time": TIMESTAMP_PATTERN,
}
MAX_MULTIPLE_OF_DIGITS = 17


class SchemaError(ValueError):
    def __init__(self, place: str, problem: str):
        super().__init__(f"{place}: {problem}")


class Value(NamedTuple):
    """A tagged JSON value with its `path` (null at the root) and its `members`, if parsed."""

    tagged: Column
    path: Column
    members: Column | None = None

    def has(self, key: str) -> Column:
        return map_contains_key(self.members, key)

    def member(self, key: Column | str) -> "Value":
        return Value(self.members[key], concat_ws(".", self.path, lit(key)))


Test = Callable[[Value], Column]


@dataclass
class CompiledSchema:
    """A compiled schema: `tests` are predicates on the value, `parts` return violation paths."""

    tests: list[Test] = field(default_factory=list)
    parts: list[Test] = field(default_factory=list)

    def fits(self, value: Value) -> Column:
        parts_valid = [F.size(part(value)) == 0 for part in self.parts]
        return reduce(
            operator.and_, [test(value) for test in self.tests] + parts_valid, lit(True)
        )

    def violations(self, value: Value) -> Column:
        own_path = F.array(coalesce(value.path, lit("payload")))
        own_violations = when(
            CompiledSchema(self.tests).fits(value), _empty_path_array()
        ).otherwise(own_path)
        return concat(own_violations, *[part(value) for part in self.parts])


class SchemaRegistry:
    """Holds one JSON Schema document per `schema_version`, given as JSON text or a mapping.

    Supports `type`, `enum`, `const`, BOUND_KEYWORDS, `multipleOf`, `pattern`, `format` (`uuid`
    and TIME_FORMATS), ITEM_KEYWORDS, MEMBER_KEYWORDS, PROPERTY_NAME_KEYWORDS, `allOf`, `anyOf`,
    `oneOf`, `not`, `if`, `then`, `else`, and local, non-recursive `$ref`. Numbers are compared
    exactly. Anything unsupported raises a SchemaError that includes its location in the
    document.
    """

    def __init__(
        self,
        documents: Mapping[str, str | Mapping],
        default_version: str = DEFAULT_SCHEMA_VERSION,
    ):
        self.default_version = default_version
        self.documents = {
            version: _parse_schema_document(version, doc)
            for version, doc in documents.items()
        }
        self._checks = {
            version: _SchemaCompiler(version, document).compile(document, "#")
            for version, document in self.documents.items()
        }

    def check(self, messages_df: DataFrame) -> DataFrame:
        """Add `schema_version`, `violations` and `conforms` to each message. Supports streaming.

        Messages without a version use the default. `violations` holds the sorted paths of
        missing, invalid and undeclared keys, such as `device.os`; an invalid array element is
        reported under the array's path. It contains `payload` if the message is not a JSON object,
        and `schema_version` if the version is not a string or is not registered. Each message is
        parsed once, and no shuffle is needed.
        """
        members = col("_members")
        version = col("schema_version")
        fallback_version = when(
            ~map_contains_key(members, "schema_version"), self.default_version
        )
        message = Value(lit("{}"), lit(None).cast("string"), members)
        paths = when(members.isNull(), lit(["payload"]))
        for registered_version, compiled in self._checks.items():
            paths = paths.when(
                version == registered_version, compiled.violations(message)
            )
        violations = sort_array(
            array_distinct(paths.otherwise(lit(["schema_version"])))
        )
        text = json_text.decode_utf8(col("msg_value"))
        return (
            messages_df.withColumn("_members", json_values.parse_tagged_members(text))
            .withColumn(
                "schema_version",
                fallback_version.otherwise(string(members["schema_version"])),
            )
            .withColumn("violations", with_pushdown_barrier(violations))
            .withColumn("conforms", F.size("violations") == 0)
            .drop("_members")
        )


class _SchemaCompiler:
    """Compiles the schemas in one document. `place` arguments are JSON pointers into it."""

    def __init__(self, version: str, document: object):
        self.version = version
        self.document = document
        self.open_places = set()

    def compile(self, schema: object, place: str) -> CompiledSchema:
        if isinstance(schema, bool):
            return CompiledSchema([lambda _: lit(schema)])
        self.require(
            isinstance(schema, dict), place, "a schema must be an object or a boolean"
        )
        self.require(
            place not in self.open_places, place, "recursive schemas are not supported"
        )
        self.open_places.add(place)
        compiled = CompiledSchema()
        for keyword, argument in schema.items():
            pointer = f"{place}/{keyword}"
            if keyword in DEFINITION_KEYWORDS:
                self.named_schemas(argument, pointer)
            elif keyword in ("$ref", "allOf"):
                compile_subschemas = (
                    self.referenced if keyword == "$ref" else self.listed_schemas
                )
                for subschema in compile_subschemas(argument, pointer):
                    compiled.tests += subschema.tests
                    compiled.parts += subschema.parts
            elif keyword == "if":
                compiled.parts.append(self.conditional(schema, place))
            elif keyword in PROPERTY_NAME_KEYWORDS:
                compiled.parts.append(
                    _make_object_check(self.keys(keyword, argument, pointer))
                )
            elif (
                keyword not in (*ANNOTATION_KEYWORDS, *GROUPED_KEYWORDS)
                and pointer != "#/$id"
            ):
                compiled.tests.append(self.test(keyword, argument, pointer))
        if schema.keys() & MEMBER_KEYWORDS:
            compiled.parts.append(_make_object_check(self.members(schema, place)))
        if schema.keys() & ITEM_KEYWORDS:
            compiled.tests.append(self.items(schema, place))
        self.open_places.remove(place)
        return compiled

    def test(self, keyword: str, argument: object, place: str) -> Test:
        match keyword:
            case "type":
                type_names = argument if isinstance(argument, list) else [argument]
                is_supported = all(
                    name in (*json_values.JSON_TYPES, "integer") for name in type_names
                )
                self.require(
                    type_names and is_supported,
                    place,
                    f"{argument!r} names no JSON type",
                )
                return lambda value: _any_of(
                    [_has_type(value.tagged, name) for name in type_names]
                )
            case "enum" | "const":
                choices = [argument] if keyword == "const" else argument
                self.require(
                    isinstance(choices, list) and choices, place, "must list values"
                )
                has_nested = any(isinstance(choice, (dict, list)) for choice in choices)
                self.require(
                    not has_nested,
                    place,
                    "objects and arrays are not supported as choices",
                )
                return lambda value: _is_one_of(value.tagged, choices)
            case "anyOf" | "oneOf":
                subschemas = self.listed_schemas(argument, place)
                combine = _any_of if keyword == "anyOf" else _exactly_one
                return lambda value: combine(
                    [subschema.fits(value) for subschema in subschemas]
                )
            case "not":
                negated_schema = self.compile(argument, place)
                return lambda value: ~negated_schema.fits(value)
        json_type, predicate = self.test_of_one_type(keyword, argument, place)

        def check_if_type_matches(value: Value) -> Column:
            return when(
                has_type(value.tagged, json_type), predicate(value.tagged)
            ).otherwise(True)

        return check_if_type_matches

    def test_of_one_type(
        self, keyword: str, argument: object, place: str
    ) -> tuple[str, Callable]:
        """Compile a type-specific keyword into the JSON type it applies to and its predicate."""
        is_number = isinstance(argument, Decimal)
        match keyword:
            case "pattern":
                pattern = self.pattern(argument, place)
                return "string", lambda text: string(text).rlike(pattern)
            case "format":
                is_supported = argument in ("uuid", *TIME_FORMATS)
                self.require(
                    is_supported, place, f"the format {argument!r} is not supported"
                )
                return "string", lambda text: _has_format(string(text), argument)
            case "multipleOf":
                self.require(is_number and argument > 0, place, "must be positive")
                num_digits = len(argument.normalize().as_tuple().digits)
                self.require(
                    num_digits <= MAX_MULTIPLE_OF_DIGITS,
                    place,
                    "so many digits are not supported",
                )
                return "number", lambda number: json_values.is_multiple(
                    number, argument
                )
        self.require(
            keyword in BOUND_KEYWORDS,
            place,
            f"the keyword {keyword!r} is not supported",
        )
        self.require(is_number, place, "must be a number")
        json_type, comparator = BOUND_KEYWORDS[keyword]
        if json_type == "number":
            return json_type, lambda number: comparator(
                json_values.compare(number, argument), 0
            )
        limit = self.count(argument, place)
        if json_type == "string":
            return json_type, lambda text: comparator(length(string(text)), limit)
        return json_type, lambda array: comparator(F.size(elements(array)), limit)

    def members(self, schema: dict, place: str) -> Test:
        properties = self.named_schemas(
            schema.get("properties", {}), f"{place}/properties"
        )
        pointer = f"{place}/patternProperties"
        pattern_schemas = self.named_schemas(
            schema.get("patternProperties", {}), pointer
        )
        patterns = [self.pattern(regex, pointer) for regex in pattern_schemas]
        additional_schema = self.optional(schema, "additionalProperties", place)
        required = schema.get("required", [])
        is_key_list = isinstance(required, list) and all(
            isinstance(key, str) for key in required
        )
        self.require(is_key_list, f"{place}/required", "must list keys")

        def check_members(obj: Value) -> Column:
            def check_property(key: str) -> Column:
                value = obj.member(key)
                if_present = (
                    properties[key].violations(value)
                    if key in properties
                    else _empty_path_array()
                )
                if_absent = (
                    F.array(value.path) if key in required else _empty_path_array()
                )
                return when(obj.has(key), if_present).otherwise(if_absent)

            violations = [
                check_property(key) for key in dict.fromkeys([*properties, *required])
            ]
            keys = map_keys(obj.members)
            matched_keys = [
                _filter_matching_keys(keys, pattern) for pattern in patterns
            ]
            extra_keys = reduce(
                array_except, [lit(list(properties)), *matched_keys], keys
            )
            for key_group, subschema in zip(
                [*matched_keys, extra_keys],
                [*pattern_schemas.values(), additional_schema],
            ):
                violations.append(
                    _collect_key_violations(key_group, subschema, obj.member)
                )
            return concat(*violations)

        return check_members

    def keys(self, keyword: str, argument: object, place: str) -> Test:
        """Compile one of PROPERTY_NAME_KEYWORDS.

        An invalid or missing key is reported under its own path, and a property count violation
        under the object's path.
        """
        if keyword == "propertyNames":
            name_schema = self.compile(argument, place)

            def check_property_names(obj: Value) -> Column:
                def key_to_value(key: Column) -> Value:
                    return Value(json_values.tag_string(key), obj.member(key).path)

                return _collect_key_violations(
                    map_keys(obj.members), name_schema, key_to_value
                )

            return check_property_names
        if keyword in ("minProperties", "maxProperties"):
            comparator = operator.ge if keyword == "minProperties" else operator.le
            limit = self.count(argument, place)
            return CompiledSchema(
                [lambda obj: comparator(F.size(obj.members), limit)]
            ).violations

        self.require(isinstance(argument, dict), place, "must be an object")
        if keyword == "dependentRequired":
            argument = {
                key: {"required": required_keys}
                for key, required_keys in argument.items()
            }
        dependent_schemas = self.named_schemas(argument, place)

        def check_dependencies(obj: Value) -> Column:
            violations = [
                when(obj.has(key), subschema.violations(obj)).otherwise(
                    _empty_path_array()
                )
                for key, subschema in dependent_schemas.items()
            ]
            return concat(_empty_path_array(), *violations)

        return check_dependencies

    def items(self, schema: dict, place: str) -> Test:
        """Compile all ITEM_KEYWORDS into one predicate so that the array is parsed only once."""
        pointer = f"{place}/prefixItems"
        prefix_schemas = (
            self.listed_schemas(schema["prefixItems"], pointer)
            if "prefixItems" in schema
            else []
        )
        items_schema, contains_schema = (
            self.optional(schema, key, place) for key in ("items", "contains")
        )
        min_contains, max_contains = (
            self.count(schema.get(key, Decimal(default)), f"{place}/{key}")
            for key, default in (("minContains", 1), ("maxContains", 2**31))
        )

        def check_elements(array: Column) -> Column:
            size = F.size(array)
            remaining = F.slice(array, len(prefix_schemas) + 1, size)
            is_valid = forall(remaining, _make_element_predicate(items_schema))
            for index, subschema in enumerate(prefix_schemas):
                is_valid &= (size <= index) | _make_element_predicate(subschema)(
                    get(array, index)
                )
            if "contains" in schema:
                is_valid &= F.size(
                    F.filter(array, _make_element_predicate(contains_schema))
                ).between(min_contains, max_contains)
            return is_valid

        def check_array(value: Value) -> Column:
            is_valid = json_values.bound(elements(value.tagged), check_elements)
            return when(has_type(value.tagged, "array"), is_valid).otherwise(True)

        return check_array

    def conditional(self, schema: dict, place: str) -> Test:
        if_schema, then_schema, else_schema = (
            self.optional(schema, key, place) for key in ("if", "then", "else")
        )

        def check_conditional(value: Value) -> Column:
            return when(if_schema.fits(value), then_schema.violations(value)).otherwise(
                else_schema.violations(value)
            )

        return check_conditional

    def referenced(self, reference: object, place: str) -> list[CompiledSchema]:
        is_local = isinstance(reference, str) and reference.split("/")[0] == "#"
        self.require(
            is_local, place, f"{reference!r} is no pointer within the document"
        )
        target = self.document
        for segment in reference.split("/")[1:]:
            key = unquote(segment).replace("~1", "/").replace("~0", "~")
            if isinstance(target, list):
                target = {str(index): element for index, element in enumerate(target)}
            key_exists = isinstance(target, dict) and key in target
            self.require(key_exists, place, f"{reference} leads nowhere")
            target = target[key]
        return [self.compile(target, reference)]

    def optional(self, schema: dict, keyword: str, place: str) -> CompiledSchema:
        return self.compile(schema.get(keyword, True), f"{place}/{keyword}")

    def named_schemas(self, schemas: object, place: str) -> dict[str, CompiledSchema]:
        self.require(isinstance(schemas, dict), place, "must be an object of schemas")
        return {
            name: self.compile(schema, f"{place}/{name}")
            for name, schema in schemas.items()
        }

    def listed_schemas(self, schemas: object, place: str) -> list[CompiledSchema]:
        self.require(isinstance(schemas, list) and schemas, place, "must list schemas")
        return [
            self.compile(schema, f"{place}/{index}")
            for index, schema in enumerate(schemas)
        ]

    def pattern(self, regex: object, place: str) -> str:
        """Validate a JSON Schema regex and translate it for Java.

        In JSON Schema `$` matches only at the end of input, whereas in Java it also matches
        before a trailing line break.
        """
        try:
            # Check the syntax with Python's `re`, which does not support Unicode property escapes.
            re.compile(re.sub(r"\\[pP]\{\w+\}", r"\\w", regex))
        except (re.error, TypeError) as error:
            raise SchemaError(f"version {self.version}, {place}", str(error)) from error
        tokens = re.findall(r"\\.|\[(?:\\.|[^\]\\])*\]|.", regex, re.DOTALL)
        return "".join(r"\z" if token == "$" else token for token in tokens)

    def count(self, number: object, place: str) -> int:
        is_count = (
            isinstance(number, Decimal) and 0 <= number < 2**63 and number % 1 == 0
        )
        self.require(is_count, place, "must be a count")
        return int(number)

    def require(self, condition: object, place: str, problem: str) -> None:
        if not condition:
            raise SchemaError(f"version {self.version}, {place}", problem)


def _parse_schema_document(version: str, document: str | Mapping) -> object:
    """Parse a schema document, reading all numbers as Decimal."""
    try:
        text = document if isinstance(document, str) else json.dumps(document)
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except (TypeError, ValueError) as error:
        raise SchemaError(
            f"version {version}", f"the document is no JSON: {error}"
        ) from error


def _make_object_check(get_violations: Test) -> Test:
    """Wrap a check so that it receives objects with parsed `members`; other values always pass."""

    def check_object(value: Value) -> Column:
        if value.members is not None:
            return get_violations(value)
        members = json_values.members(value.tagged)
        violations = json_values.bound(
            members, lambda parsed: get_violations(value._replace(members=parsed))
        )
        return when(has_type(value.tagged, "object"), violations).otherwise(
            _empty_path_array()
        )

    return check_object


def _collect_key_violations(
    keys: Column, schema: CompiledSchema, get_value: Callable[[Column], Value]
) -> Column:
    return flatten(transform(keys, lambda key: schema.violations(get_value(key))))


def _filter_matching_keys(keys: Column, pattern: str) -> Column:
    return F.filter(keys, lambda key: key.rlike(pattern))


def _make_element_predicate(schema: CompiledSchema) -> Callable[[Column], Column]:
    return lambda element: schema.fits(Value(element, lit("")))


def _has_type(value: Column, type_name: str) -> Column:
    if type_name != "integer":
        return has_type(value, type_name)
    is_integer = json_values.is_multiple(value, Decimal(1))
    return when(has_type(value, "number"), is_integer).otherwise(False)


def _is_one_of(value: Column, choices: list) -> Column:
    string_choices = [choice for choice in choices if isinstance(choice, str)]
    matches = [checks.is_one_of(string(value), string_choices)]
    for choice in choices:
        if isinstance(choice, Decimal):
            matches.append(
                has_type(value, "number") & (json_values.compare(value, choice) == 0)
            )
        elif not isinstance(choice, str):
            matches.append(
                value.eqNullSafe(None if choice is None else json.dumps(choice))
            )
    return _any_of(matches)


def _has_format(text: Column, format_name: str) -> Column:
    if format_name == "uuid":
        return checks.is_uuid(text)
    return (
        checks.matches_fully(text, TIME_FORMATS[format_name])
        & text.try_cast("timestamp").isNotNull()
    )


def _any_of(conditions: list[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _exactly_one(conditions: list[Column]) -> Column:
    return sum(condition.cast("int") for condition in conditions) == 1


def _empty_path_array() -> Column:
    return F.array().cast("array<string>")
