"""Read CSV files from external systems into typed columns.

Each file is parsed using its own header, so files of the same table may differ in column order,
extra columns and line endings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tillworks.functions.text import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
)
from tillworks.sources.csv_files import MAX_RECORD_BYTES, REASON_COLUMN, CsvFiles
from tillworks.sources.inference import get_header_column, infer_schema

# Diagnostic columns for records that fail to load.
ERROR_COLUMNS = ["source_file", "record_text", REASON_COLUMN]

# Accepted string formats for each type. Spark's casts alone would also accept "2026" as a date.
_TYPE_PATTERNS = {
    "boolean": "true|false",
    "short": INTEGER_PATTERN,
    "integer": INTEGER_PATTERN,
    "long": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN + "([eE][-+]?[0-9]+)?",
    "date": DATE_PATTERN,
    "timestamp_ntz": DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?",
}


class MissingColumn(Exception):
    """Raised when a file's header is missing a declared column."""


def read_delivery(
    spark: SparkSession,
    paths: list[str],
    schema: str,
    numbered: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read all records under `paths` with the declared columns, `ERROR_COLUMNS` and, if `numbered`, `record_no`.

    The error columns are null for valid records. Otherwise `reason` reports malformed quoting, invalid
    UTF-8, a wrong field count, or the columns whose values cannot be cast exactly to their type.
    Empty fields become null, and all other text is preserved as is.

    Raises:
        MissingColumn: if a header lacks a declared column. Checked before any record is read.
    """
    source = CsvFiles(spark, paths, max_record_bytes)
    records_df, columns = _validate_records(
        source, _resolve_declared_schema(source, schema), numbered
    )
    error_columns = (
        F.when(F.isnotnull(REASON_COLUMN), F.col(name)).alias(name)
        for name in ERROR_COLUMNS
    )
    return records_df.select(*columns, *error_columns, *["record_no"] * numbered)


def read_strict(
    spark: SparkSession, paths: list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read the declared columns, or all columns with types from `infer_schema` if `schema` is omitted.

    An invalid record fails any query that reads it.
    """
    source = CsvFiles(spark, paths)
    return parse_records_strict(
        source,
        (
            infer_schema(source)
            if schema is None
            else _resolve_declared_schema(source, schema)
        ),
    )


def parse_records_strict(source: CsvFiles, schema: StructType) -> DataFrame:
    """Parse records into rows of `schema`. An invalid record fails any query that reads it."""
    records_df, columns = _validate_records(source, schema)
    assertion = F.assert_true(
        F.isnull(REASON_COLUMN),
        F.concat_ws(": ", "source_file", REASON_COLUMN, "record_text"),
    )
    # The generator blocks predicate pushdown, so downstream filters cannot hide a record from the assertion.
    return records_df.select(
        F.inline(F.array(F.when(F.isnull(assertion), F.struct(*columns))))
    )


def build_typed_columns(source: CsvFiles, schema: StructType) -> list[Column]:
    """Build expressions that cast the source's fields to `schema`. Values that fail to cast become null."""
    columns = (
        _try_cast_field(source.text_of(get_header_column(field)), field)
        for field in schema
    )
    return [
        column.alias(field.name, metadata=field.metadata)
        for column, field in zip(columns, schema)
    ]


def _validate_records(
    source: CsvFiles, schema: StructType, numbered: bool = False
) -> tuple[DataFrame, list[Column]]:
    """Return the records with cast failures added to `reason`, and expressions selecting the `schema` columns."""
    raw_columns = [source.text_of(get_header_column(field)) for field in schema]
    fields_by_alias = {f"value_{index}": field for index, field in enumerate(schema)}
    typed_columns = (
        column.alias(name)
        for column, name in zip(build_typed_columns(source, schema), fields_by_alias)
    )
    failed_column_names = (
        F.when(F.isnull(name) & raw_column.isNotNull(), field.name)
        for raw_column, (name, field) in zip(raw_columns, fields_by_alias.items())
        if not isinstance(field.dataType, StringType)
    )
    cast_error = F.concat(
        F.lit("unconvertible "),
        F.nullif(F.concat_ws(", ", *failed_column_names), F.lit("")),
    )
    # Use two projections to keep the generated code within the JVM's compilation size limit.
    records_df = (
        source.records(numbered)
        .select("*", *typed_columns)
        .withColumn(REASON_COLUMN, F.coalesce(REASON_COLUMN, cast_error))
    )
    return records_df, [
        F.col(name).alias(field.name, metadata=field.metadata)
        for name, field in fields_by_alias.items()
    ]


def _resolve_declared_schema(source: CsvFiles, schema: StructType | str) -> StructType:
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    for header, paths in source.by_header.items():
        if missing := [
            field.name
            for field in declared_schema
            if get_header_column(field) not in header
        ]:
            raise MissingColumn(f"The header of {paths[0]} lacks {', '.join(missing)}")
    return declared_schema


def _try_cast_field(raw_column: Column, field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return raw_column
    if isinstance(data_type, DecimalType):
        pattern = rf"-?[0-9]+(\.(?=[0-9])[0-9]{{0,{data_type.scale}}}0*)?"
    else:
        pattern = _TYPE_PATTERNS[data_type.typeName()]
    return F.when(is_full_match(raw_column, pattern), raw_column.try_cast(data_type))
