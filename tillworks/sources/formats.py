"""Read and write Parquet, CSV and JSON Lines with options that preserve values on a round trip."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
    parse_date,
)
from tillworks.operators.profiling import aggregate_per_column
from tillworks.sources.csv_files import CsvFiles
from tillworks.sources.delivery import read_strict, parse_records_strict
from tillworks.sources.inference import build_string_schema

FILE_FORMATS = ("parquet", "csv", "json")

# RFC 4180: a header row, quotes escaped by doubling, and line breaks allowed in quoted fields.
_CSV_DIALECT = {"header": "true", "escape": '"', "encoding": "UTF-8"}
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "true", **_TIMESTAMP_FORMAT_OPTIONS},
    "csv": {
        **_CSV_DIALECT,
        **_TIMESTAMP_FORMAT_OPTIONS,
        "emptyValue": "",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Cap the file size because most readers cannot split multiline CSV.
        "maxRecordsPerFile": "2000000",
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    },
}


def write_files(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame to a new folder. In CSV, both nulls and empty strings become empty fields."""
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    (writer.partitionBy(*partition_by) if partition_by else writer).save(path)


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    schema: StructType | str,
) -> DataFrame:
    """Read files with an explicit schema, failing on a type mismatch or a mismatched CSV header."""
    return (
        spark.read.format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .schema(schema)
        .load(paths)
    )


def read_csv_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files of any size as string columns, taking the column names from the headers."""
    source = CsvFiles(spark, [paths] if isinstance(paths, str) else paths)
    return parse_records_strict(source, build_string_schema(source.headings))


def read_csv_by_name(
    spark: SparkSession, paths: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files of any size, matching columns by header name. Without `schema`, infer types for all columns."""
    return read_strict(spark, [paths] if isinstance(paths, str) else paths, schema)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Return the `inferred_type`, `total_rows` and `empty_fields` of each string column.

    The type is the first of 'integer', 'decimal', 'date' and 'text' to match every value; all-null columns are 'text'.
    Spark's built-in inference would trim whitespace and accept exponents and other date formats.
    """

    def infer_type(name: str) -> Column:
        type_checks = {
            "integer": is_full_match(name, INTEGER_PATTERN),
            "decimal": is_full_match(name, DECIMAL_PATTERN),
            "date": parse_date(name).isNotNull(),
        }
        inferred_type = F.when(F.count(name) == 0, "text")
        for type_name, matches_type in type_checks.items():
            inferred_type = inferred_type.when(
                F.count_if(matches_type) == F.count(name), type_name
            )
        return inferred_type.otherwise("text")

    aggregations = {
        name: {
            "inferred_type": infer_type(name),
            "total_rows": F.count("*"),
            "empty_fields": F.count("*") - F.count(name),
        }
        for name in df.columns
    }
    return aggregate_per_column(df, aggregations)
