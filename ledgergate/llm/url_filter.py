"""Allow or block URLs by glob rules on their host and path, all matched in one pass."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, translate

from ledgergate.llm.columns import to_valid_utf8, with_struct_fields
from ledgergate.llm.wildcards import first_match

VERDICTS = ("block", "allow")
HOST_AND_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"
# Separates host from path during matching. Neither can contain it, and wildcards never match it.
BOUNDARY_SENTINEL = "#"
ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Browsers strip tabs and line breaks from a URL, and treat a backslash as a slash.
BROWSER_NORMALIZATION_TABLE = str.maketrans("\\", "/", "\t\n\r")
# Percent escapes, excluding `#`, `%`, `/` and `?`, since decoding those changes a URL's structure.
PERCENT_ESCAPE_PATTERN = re.compile(r"(?:%(?!23|25|2F|3F)[0-9A-F]{2})+", re.IGNORECASE)
PORT_PATTERN = re.compile(r":[0-9]*\Z")
MATCH_SCHEMA = "matched_url string, rule string, rule_priority int, verdict string"


@dataclass(frozen=True)
class UrlRule:
    """Matches `host` and its subdomains by `path` prefix, or by exact path if `path` ends in `$`.

    In both fields, `*` matches any sequence of characters and `?` any single character. Host
    matching is ASCII case-insensitive. If several rules match, the highest priority wins, then the
    longest rule, then block over allow.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in VERDICTS or BOUNDARY_SENTINEL in self.name:
            raise ValueError(
                f"{self} must allow or block, and cannot contain {BOUNDARY_SENTINEL}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def precedence(self) -> tuple:
        """Sort key for matching rules; the smallest key takes precedence."""
        return -self.priority, -len(self.name), self.verdict != "block", self.name

    @property
    def pattern(self) -> str:
        path = self.path[:-1] if self.path.endswith("$") else self.path + "*"
        return (
            f"*.{self.host.translate(ASCII_LOWERCASE_TABLE)}{BOUNDARY_SENTINEL}{path}"
        )


def canonicalize_host_and_path(host: str, path: str) -> tuple[str, str]:
    """Return the canonical host and path, so that equivalent URLs cannot bypass a rule.

    The host is lowercased and stripped of user info, port, and leading and trailing dots. Percent
    escapes are decoded, dot segments and duplicate slashes are resolved, and a host without a path
    gets `/`.
    """
    authority, slash, raw_path = (
        (host + path).translate(BROWSER_NORMALIZATION_TABLE).partition("/")
    )
    host = (
        _percent_decode(PORT_PATTERN.sub("", authority.rpartition("@")[2]))
        .translate(ASCII_LOWERCASE_TABLE)
        .strip(".")
    )
    segments = _percent_decode(raw_path).split("/")
    resolved = []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    trailing_slash = [""] if segments[-1] in ("", ".", "..") and (host or slash) else []
    return host, "/".join(["", *resolved, *trailing_slash])


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = "allow",
    url: str = "url",
    canonical: bool = True,
) -> DataFrame:
    """Add each URL's `host` and `path`, the matched `rule`, its `rule_priority`, and the `verdict`.

    Any number of rules is supported. They are matched against the output of
    `canonicalize_host_and_path`, or against the raw host and path if `canonical` is false.
    `matched_url` holds the value used for matching.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased;
    the path runs from there to the next `?` or `#`. Both are empty for a null URL or one without
    `://`. If no rule matches, `rule` is null and the verdict is `default`.

    URLs are never truncated. Rows are evaluated independently, without a shuffle, so duplicate
    rows get the same verdict and empty input gives empty output. Other columns are preserved
    unless an output column has the same name.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    sorted_rules = sorted(rules, key=lambda rule: rule.precedence)
    patterns = pa.array([rule.pattern for rule in sorted_rules], pa.string())
    rule_lookup = pa.StructArray.from_arrays(
        [
            pa.array([None, *(rule.name for rule in sorted_rules)], pa.string()),
            pa.array([None, *(rule.priority for rule in sorted_rules)], pa.int32()),
            pa.array([default, *(rule.verdict for rule in sorted_rules)]),
        ],
        ["rule", "rule_priority", "verdict"],
    )

    @arrow_udf(MATCH_SCHEMA)
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        raw_urls = zip(hosts.to_pylist(), paths.to_pylist())
        urls = [
            canonicalize_host_and_path(*parts) if canonical else parts
            for parts in raw_urls
        ]
        match_keys = pa.array(
            [f".{host}{BOUNDARY_SENTINEL}{path}" for host, path in urls], pa.string()
        )
        matches = rule_lookup.take(
            first_match(patterns, match_keys, BOUNDARY_SENTINEL) + 1
        )
        columns = [pa.array(map("".join, urls), pa.string()), *matches.flatten()]
        return pa.StructArray.from_arrays(columns, ["matched_url", *matches.type.names])

    host, path = (
        regexp_extract(to_valid_utf8(url), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    parsed_df = pages.withColumns({"host": host, "path": path})
    return with_struct_fields(parsed_df, match_rules("host", "path"))


def _percent_decode(text: str) -> str:
    return PERCENT_ESCAPE_PATTERN.sub(lambda match: unquote(match[0]), text)
