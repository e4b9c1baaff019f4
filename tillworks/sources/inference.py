"""Lossless schema inference for CSV files.

Each value has a set of candidate types, and a column's candidates are the intersection of those sets. The
result can be merged in any order: within tasks, across tasks, and across files with different headers.
Spark's built-in inference would read `007` as 7, long decimals as doubles and several formats as dates, and
it assumes one header for all files.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntFlag
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillworks.functions.text import TIME_PATTERN, is_full_match, parse_date
from tillworks.sources.csv_files import REASON_COLUMN, CsvFiles, HeaderColumn

TYPE_NAMES = {
    LongType: "integer",
    DecimalType: "decimal",
    DateType: "date",
    TimestampNTZType: "time",
    StringType: "text",
}

_MAX_PRECISION = 38
# Values with extra leading zeros are identifiers, so they must not match as numbers.
_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?"
_HEADER_METADATA_KEY = "heading"


class CandidateTypes(IntFlag):
    """Bit flags for the candidate types that are narrower than string."""

    TEXT_ONLY = 0
    INTEGER = 1
    DECIMAL = 2
    DATE = 4
    TIME = 8


@dataclass(frozen=True)
class Evidence:
    """Column statistics: the types that fit every value, and the max digits before and after the decimal point."""

    fits: CandidateTypes = CandidateTypes.TEXT_ONLY
    digits: int = 0
    places: int = 0

    def merge(self, other: "Evidence") -> "Evidence":
        """Combine the statistics of two sets of values."""
        return Evidence(
            self.fits & other.fits,
            max(self.digits, other.digits),
            max(self.places, other.places),
        )

    def narrowest_type(self) -> DataType:
        """Return the first of bigint, decimal, date, timestamp_ntz and string that represents every value exactly."""
        if CandidateTypes.INTEGER in self.fits:
            return LongType()
        if (
            CandidateTypes.DECIMAL in self.fits
            and self.digits + self.places <= _MAX_PRECISION
        ):
            return DecimalType(self.digits + self.places, self.places)
        if CandidateTypes.DATE in self.fits:
            return DateType()
        return TimestampNTZType() if CandidateTypes.TIME in self.fits else StringType()


def infer_schema(source: CsvFiles, infer_timestamps: bool = True) -> StructType:
    """Infer the narrowest type of each `build_string_schema` column from all values of all parseable records.

    Values are not trimmed. A number must have no extra leading zeros and an integer part that fits in 64 bits.
    A date must be a valid YYYY-MM-DD date. If `infer_timestamps` is set, a date followed by HH:MM:SS and up to
    six fractional digits is a timestamp. Columns with no values default to string.
    """
    values_df = (
        source.records()
        .where(F.isnull(REASON_COLUMN))
        .select("header", F.posexplode("fields").alias("place", "text"))
    )
    integer_part = F.substring_index("text", ".", 1)
    stats_df = (
        values_df.where("text <> ''")
        .groupBy("header", "place")
        .agg(
            F.bit_and(
                _infer_candidate_types(F.col("text"), integer_part, infer_timestamps)
            ),
            F.max(F.length(integer_part) - integer_part.startswith("-").cast("int")),
            F.max(F.greatest(F.length("text") - F.length(integer_part) - 1, F.lit(0))),
        )
    )
    headers = list(source.by_header)
    stats_by_column = {}
    for header_index, position, type_flags, integer_digits, scale in stats_df.collect():
        header_column = headers[header_index][position]
        stats = Evidence(CandidateTypes(type_flags), integer_digits, scale)
        stats_by_column[header_column] = stats_by_column.get(
            header_column, stats
        ).merge(stats)

    def with_inferred_type(field: StructField) -> StructField:
        return StructField(
            field.name,
            stats_by_column.get(get_header_column(field), Evidence()).narrowest_type(),
            True,
            field.metadata,
        )

    return StructType(
        [with_inferred_type(field) for field in build_string_schema(source.headings)]
    )


def build_string_schema(header_columns: Iterable[HeaderColumn]) -> StructType:
    """Build a schema with one string field per header column.

    Spark column names are case-insensitive, so names that are duplicated, empty or differ only in case get a
    numeric suffix. `get_header_column` still returns the original.
    """
    header_columns, fields = list(header_columns), {}
    reserved_names = {name.lower() for name, _ in header_columns}
    for header_column in header_columns:
        original = header_column[0]
        suffixed_names = (
            f"{original}_{suffix}"
            for suffix in count(2)
            if f"{original}_{suffix}".lower() not in reserved_names
        )
        name = next(
            name
            for name in chain([original], suffixed_names)
            if name and name.lower() not in fields
        )
        metadata = (
            {}
            if header_column == (name, 0)
            else {_HEADER_METADATA_KEY: _format_header_column(header_column)}
        )
        fields[name.lower()] = StructField(name, StringType(), True, metadata)
    return StructType(list(fields.values()))


def get_header_column(field: StructField) -> HeaderColumn:
    """Return the CSV header column that a schema field is read from."""
    name, _, occurrence = field.metadata.get(
        _HEADER_METADATA_KEY, _format_header_column((field.name, 0))
    ).rpartition("#")
    return name, int(occurrence)


def _format_header_column(header_column: HeaderColumn) -> str:
    return "{}#{}".format(*header_column)


def _infer_candidate_types(
    text: Column, integer_part: Column, infer_timestamps: bool
) -> Column:
    is_number = (
        is_full_match(text, _NUMBER_PATTERN)
        & integer_part.try_cast("bigint").isNotNull()
    )
    numeric_flags = F.when(
        text == integer_part, int(CandidateTypes.INTEGER | CandidateTypes.DECIMAL)
    ).otherwise(int(CandidateTypes.DECIMAL))
    temporal_flags = F.when(parse_date(text).isNotNull(), int(CandidateTypes.DATE))
    if infer_timestamps:
        is_timestamp = (
            is_full_match(text, TIME_PATTERN)
            & text.try_cast("timestamp_ntz").isNotNull()
        )
        temporal_flags = temporal_flags.when(is_timestamp, int(CandidateTypes.TIME))
    return F.coalesce(
        F.when(is_number, numeric_flags),
        temporal_flags,
        F.lit(int(CandidateTypes.TEXT_ONLY)),
    )
