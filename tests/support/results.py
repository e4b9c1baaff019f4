"""Helpers for comparing Spark results with other DataFrames, SQL results and Python values."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from tillworks.model.schemas import SCHEMAS

SIGNIFICANT_DIGITS = 12


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dicts, converting nested structs to dicts as well."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def query_duckdb(data_dir: str, query: str) -> list[dict[str, Any]]:
    """Run a DuckDB query over the Parquet tables in a directory and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that rows, duplicate counts and column order match, ignoring row order."""
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, Mapping):
        return tuple(
            (name, _normalize_value(field_value)) for name, field_value in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.{SIGNIFICANT_DIGITS}g}")
    return value
