"""Compare a query's result with its reference SQL, run in DuckDB on the same tables."""

from collections import Counter
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgergate.plans import catalog
from ledgergate.sources import tables

QUERIES = catalog()


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in tables.ALL:
            path = Path(table.path(data_dir))
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_reference(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the schema and rows match the reference, ignoring row order and rounding floats to nine decimals."""
    actual = result_df.toArrow()
    expected = run_reference_sql(get_reference_sql(query_name), data_dir)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra_rows = actual_rows - expected_rows
    missing_rows = expected_rows - actual_rows
    assert (
        not extra_rows and not missing_rows
    ), f"surplus {list(extra_rows)[:3]}, lacking {list(missing_rows)[:3]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        zip(*[map(normalize, column.to_pylist()) for column in table.columns])
    )
