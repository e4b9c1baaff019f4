"""Ingestion of CSV files from upstream systems. Every record is either loaded or quarantined."""

import re
from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StringType, StructField

from tillworks.functions.columns import quoted
from tillworks.model.schemas import SALES_TABLES, SCHEMAS
from tillworks.operators.joins import union_all, union_tagged
from tillworks.operators.profiling import aggregate_per_column
from tillworks.plans.loads.screening import quarantine_of
from tillworks.runtime import files
from tillworks.runtime.scratch import scratch_scope
from tillworks.runtime.threads import run_in_parallel
from tillworks.sources.csv_files import MAX_RECORD_BYTES, REASON_COLUMN, CsvFiles
from tillworks.sources.delivery import ERROR_COLUMNS, read_delivery, build_typed_columns
from tillworks.sources.destination import Destination, PendingSnapshot, Snapshot
from tillworks.sources.formats import read_files
from tillworks.sources.inference import TYPE_NAMES, get_header_column, infer_schema

DELIVERED_TABLES = ("products", *SALES_TABLES)

_COLUMN_REPORT_SCHEMA = """
    table_name string, column_name string, column_type string, total_rows bigint, filled_rows bigint,
    control_total decimal(38,3)
"""


def csv_delivery_load(
    spark: SparkSession, data: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV files into typed tables for reporting, quarantining malformed records.

    For products, customers, purchases and lines, `data` contains a file or directory `<table>.csv` or a
    directory `<table>`. A record with malformed quoting, the wrong number of fields or a value that cannot
    be cast goes to `<table>_quarantine` with its source file, raw text and error reason. If a header is
    missing a column, `MissingColumn` is raised and nothing is loaded.

    Returns each column's non-null count (`filled_rows`) and `control_total` for reconciliation with the
    sender. The total is the sum of numeric values, string lengths or days since the Unix epoch.
    """
    pending = Destination(spark, output_dir).draft()

    def load_table(name: str) -> None:
        with scratch_scope():
            _route_records(
                read_delivery(
                    spark, [_resolve_csv_path(spark, data, name)], SCHEMAS[name]
                ),
                name,
                ERROR_COLUMNS,
                pending,
            )

    run_in_parallel(spark, load_table, DELIVERED_TABLES)
    snapshot = pending.publish()
    return union_tagged(
        {name: _build_load_report(snapshot, name) for name in DELIVERED_TABLES},
        "table_name",
    )


def csv_large_file_load(
    spark: SparkSession,
    data: str,
    output_dir: str | None = None,
    table: str = "store_customers",
    schema: str | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Load a single large CSV file in parallel and report each record's status by record number.

    `data` is the file path. The file uses the schema of `table`, or the DDL string in `schema`, such as
    'id bigint, name string'. Multiline fields and mixed line endings are supported. A record that has an
    unterminated quote or is otherwise malformed goes to `<table>_quarantine` with its number, raw text and
    error reason, and does not affect subsequent records.

    Returns every `record_no` (1-based, in file order) with its `verdict`: 'loaded', with the parsed
    values, or 'quarantined', with nulls.
    """
    table_schema = schema or SCHEMAS[table]
    pending = Destination(spark, output_dir).draft()
    with scratch_scope():
        records = read_delivery(
            spark,
            [data],
            table_schema,
            numbered=True,
            max_record_bytes=max_record_bytes,
        )
        _route_records(records, table, ["record_no", *ERROR_COLUMNS], pending)
    snapshot = pending.publish()
    # Read the Parquet files directly: they contain `record_no`, but the table schema does not.
    accepted = read_files(
        spark, snapshot.paths(table), "parquet", f"record_no bigint, {table_schema}"
    )
    records_by_status = {
        "loaded": accepted,
        "quarantined": snapshot[quarantine_of(table)].select("record_no"),
    }
    return union_tagged(records_by_status, "verdict").select(
        "record_no", "verdict", *snapshot[table].columns
    )


def csv_schemaless_load(
    spark: SparkSession,
    data: str,
    output_dir: str | None = None,
    find_times: bool = False,
) -> DataFrame:
    """Load CSV files with no declared schema into typed tables using lossless schema inference.

    Each `<table>.csv` file or directory in `data`, and each directory `<table>`, becomes a table. Headers
    may differ between files: columns are matched by exact name and are null where missing. Every column
    gets the narrowest type that represents all its values exactly: 'integer', 'decimal', 'date', 'time'
    (only with `find_times`) or, as a fallback, 'text'. A record that does not match its file's header goes
    to `<table>_quarantine`.

    Returns each column's `column_type`, the table's `total_rows`, the column's non-null count (`filled_rows`)
    and its `control_total`: the sum of numeric values, string lengths or days since the Unix epoch.
    """
    pending = Destination(spark, output_dir).draft()
    sources = {
        name: CsvFiles(spark, paths)
        for name, paths in _discover_tables(spark, data).items()
    }
    table_names = [name for name, source in sources.items() if source.headings]
    if collisions := set(table_names).intersection(map(quarantine_of, table_names)):
        raise ValueError(
            f"These names are needed for quarantines: {', '.join(sorted(collisions))}"
        )

    def load_table(name: str) -> None:
        with scratch_scope():
            records = sources[name].records()
            typed_columns = build_typed_columns(
                sources[name], infer_schema(sources[name], find_times)
            )
            pending.write(
                name, records.where(F.isnull(REASON_COLUMN)).select(*typed_columns)
            )
            pending.write(
                quarantine_of(name),
                records.where(F.isnotnull(REASON_COLUMN)).select(*ERROR_COLUMNS),
            )

    run_in_parallel(spark, load_table, table_names)
    snapshot = pending.publish()
    reports = (
        _profile_columns(snapshot[name]).withColumn("table_name", F.lit(name))
        for name in table_names
    )
    return union_all([spark.createDataFrame([], _COLUMN_REPORT_SCHEMA), *reports])


def _resolve_csv_path(spark: SparkSession, input_dir: str, name: str) -> str:
    return (
        f"{input_dir}/{name}.csv"
        if files.exists(spark, f"{input_dir}/{name}.csv")
        else f"{input_dir}/{name}"
    )


def _discover_tables(spark: SparkSession, input_dir: str) -> dict[str, list[str]]:
    paths_by_table = defaultdict(list)
    for entry, is_dir in files.entries(spark, input_dir).items():
        csv_match = re.fullmatch(r"(.+)\.csv(\.\w+)?", entry, re.IGNORECASE)
        if csv_match or (is_dir and not entry.endswith((".parquet", ".json"))):
            paths_by_table[csv_match[1] if csv_match else entry].append(
                files.literally(f"{input_dir}/{entry}")
            )
    return paths_by_table


def _route_records(
    records: DataFrame, name: str, error_columns: list[str], pending: PendingSnapshot
) -> None:
    target_table = F.when(F.isnull(REASON_COLUMN), name).otherwise(quarantine_of(name))
    pending.route(
        records,
        target_table,
        {
            name: records.drop(*error_columns).columns,
            quarantine_of(name): error_columns,
        },
    )


def _build_load_report(snapshot: Snapshot, name: str) -> DataFrame:
    aggregates = {
        field.name: {"rows_loaded": F.count("*"), **_control_total_aggregates(field)}
        for field in snapshot[name].schema
    }
    quarantine_count = (
        snapshot[quarantine_of(name)]
        .agg(F.count("*"))
        .scalar()
        .alias("rows_quarantined")
    )
    column_stats = aggregate_per_column(snapshot[name], aggregates)
    return column_stats.select(
        "column_name", "rows_loaded", quarantine_count, "filled_rows", "control_total"
    )


def _profile_columns(df: DataFrame) -> DataFrame:
    aggregates = {}
    for field in df.schema:
        (header_name, duplicate_index), column_type = get_header_column(field), F.lit(
            TYPE_NAMES[type(field.dataType)]
        )
        display_name = field.name if duplicate_index else header_name
        aggregates[display_name] = {
            "column_type": column_type,
            "total_rows": F.count("*"),
            **_control_total_aggregates(field),
        }
    return aggregate_per_column(df, aggregates)


def _control_total_aggregates(field: StructField) -> dict[str, Column]:
    """Build a column's non-null count and control total. The total is null only on decimal overflow."""
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        value = F.length(value)
    elif not isinstance(field.dataType, NumericType):
        value = F.datediff(value.cast("date"), F.lit(date(1970, 1, 1)))
    total = F.try_sum(
        value
        if isinstance(field.dataType, DecimalType)
        else value.cast("decimal(28,0)")
    )
    non_null_count = F.count(value)
    return {
        "filled_rows": non_null_count,
        "control_total": F.when(non_null_count > 0, total)
        .otherwise(0)
        .try_cast("decimal(38,3)"),
    }
