"""Helpers for building small test tables with the declared schemas."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.model.schemas import SCHEMAS

Rows = Sequence[Mapping | tuple]


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with a named table's schema or a DDL schema. Rows are dicts or tuples and may omit columns."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every declared table as Parquet, leaving omitted tables empty. Requires an active SparkSession."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(schema: str, rows: Rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)
