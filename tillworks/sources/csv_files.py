"""Parallel reader for CSV files with headers.

Spark's built-in reader assigns a whole file to one task in multiline mode, and an unclosed quote consumes
the records after it. This module reads files as splittable lines, assembles them into records with
`csv_framing`, and parses fields with column expressions. Only lines at split boundaries are shuffled.
"""

import csv
import io
from collections import Counter, defaultdict
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.text import is_full_match
from tillworks.operators.joins import lookup_join, union_all
from tillworks.runtime import files
from tillworks.runtime.scratch import materialize
from tillworks.runtime.threads import run_in_parallel
from tillworks.sources.csv_framing import (
    CONTEXT,
    COUNT,
    FRAMED_SCHEMA,
    SPLIT_METADATA_COLUMNS,
    RECORD,
    TAIL,
    frame_seams,
    frame_splits,
)

REASON_COLUMN = "reason"
# A quote still open this many bytes past its record's first line is treated as unclosed.
MAX_RECORD_BYTES = 1 << 20

_SPLIT_KEY = ["source_file", "split"]
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# (column name, zero-based occurrence index), which distinguishes duplicate names in a header.
HeaderColumn = tuple[str, int]


class UnreadableHeader(Exception):
    """Raised when a file does not start with a UTF-8 header record ending in LF or CRLF."""


class CsvFiles:
    """Reader for the CSV files under `paths`, optionally compressed, each with its own header.

    Line endings may be LF, CRLF or a mix. Only the headers are read until `records` is called.

    Raises:
        UnreadableHeader: for the first file whose header cannot be parsed.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: list[str],
        max_record_bytes: int = MAX_RECORD_BYTES,
    ):
        self.spark = spark
        self._max_record_bytes = max_record_bytes
        self.by_header: dict[tuple[HeaderColumn, ...], list[str]] = defaultdict(list)
        file_paths = list(files.list_data_files(spark, paths))
        for path, header in zip(
            file_paths, run_in_parallel(spark, partial(_read_header, spark), file_paths)
        ):
            self.by_header[header].append(path)

    @property
    def headings(self) -> list[HeaderColumn]:
        """The distinct columns of all files in order of first appearance, starting with the widest header."""
        widest_first = sorted(self.by_header, key=len, reverse=True)
        return list(
            dict.fromkeys(column for header in widest_first for column in header)
        )

    def records(self, numbered: bool = False) -> DataFrame:
        """Return all data records with `source_file`, `record_text` and the `fields` array used by `text_of`.

        `reason` is null unless the record cannot be parsed into its header's fields. If `numbered`, add
        `record_no`, the 1-based position in the file. Results do not depend on how the files are split.
        """
        records_df = _add_record_numbers(self._framed) if numbered else self._framed
        text = F.col("record_text")
        has_quotes = text.contains('"')
        raw_fields = F.regexp_extract_all(
            F.concat(F.lit(","), text), F.lit(rf"\G,({_FIELD_PATTERN})"), 1
        )
        fields = F.when(has_quotes, F.transform(raw_fields, _unquote_field)).otherwise(
            F.split(text, ",")
        )
        reason = (
            F.when(~F.is_valid_utf8(text), "not UTF-8")
            .when(
                has_quotes
                & ~is_full_match(text, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
                "broken quote",
            )
            .when(F.size("fields") != F.col("width"), "wrong field count")
        )
        return (
            records_df.where("split > 0 OR place > 0")
            .withColumn("record_text", F.col("text").cast("string"))
            # The generator makes Spark compute the fields once instead of inlining them into every filter.
            .withColumn("fields", F.explode(F.array(fields)))
            .withColumns(
                {REASON_COLUMN: reason, "record_text": F.make_valid_utf8(text)}
            )
            .drop("text", "split", "place", "width", "role")
        )

    def text_of(self, column: HeaderColumn) -> Column:
        """Return a column's string value, or null if it is empty or missing from the record's file."""
        indices = [
            header.index(column) if column in header else -1
            for header in self.by_header
        ] or [-1]
        index = (
            indices[0]
            if len(set(indices)) == 1
            else f"get(array({', '.join(map(str, indices))}), header)"
        )
        return F.expr(f"if(get(fields, {index}) = '', NULL, get(fields, {index}))")

    @cached_property
    def _framed(self) -> DataFrame:
        """All records, including headers, indexed consecutively by `place` within each `split` of a file."""
        header_groups = enumerate(self.by_header.items() or [((), [])])
        lines_df = union_all(
            self._lines(paths, header_id, len(header))
            for header_id, (header, paths) in header_groups
        )
        framed_df = materialize(
            lines_df.mapInArrow(
                partial(frame_splits, max_record_bytes=self._max_record_bytes),
                FRAMED_SCHEMA,
            )
        )
        boundary_df = _get_split_boundary_lines(framed_df).mapInArrow(
            partial(frame_seams, max_record_bytes=self._max_record_bytes), FRAMED_SCHEMA
        )
        return framed_df.where(F.col("role") == RECORD).unionByName(
            materialize(boundary_df)
        )

    def _lines(self, paths: list[str], header_id: int, num_fields: int) -> DataFrame:
        return self.spark.read.text(
            list(map(files.literally, paths)), lineSep="\n"
        ).selectExpr(
            "_metadata.file_path AS source_file",
            "_metadata.file_block_start AS split",
            f"{header_id} AS header",
            f"{num_fields} AS width",
            "binary(value) AS line",
        )


def format_csv_record(columns: list[Column]) -> Column:
    """Format string columns as a CSV record with no line ending, quoting as needed. Nulls become empty fields."""
    return F.concat_ws(",", *map(csv_field, columns))


def csv_field(text: Column) -> Column:
    """Format one field for `format_csv_record`, quoting and escaping it as needed."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[",\r\n]'), quoted), text, F.lit(""))


def _read_header(spark: SparkSession, path: str) -> tuple[HeaderColumn, ...]:
    head_bytes = files.read_head_bytes(spark, path)
    stream = io.BytesIO(head_bytes)
    try:
        names = next(
            csv.reader((line.decode("utf-8-sig") for line in stream), strict=True), []
        )
    except (csv.Error, UnicodeDecodeError) as error:
        raise UnreadableHeader(
            f"The header of {path} cannot be read: {error}"
        ) from error
    if not names or stream.tell() == files.HEAD_BYTES:
        raise UnreadableHeader(
            f"The header of {path} is empty or has over {files.HEAD_BYTES} bytes"
        )
    name_counts, header = Counter(), []
    for name in names:
        header.append((name, name_counts[name]))
        name_counts[name] += 1
    return tuple(header)


def _get_split_boundary_lines(framed_df: DataFrame) -> DataFrame:
    """Return unresolved boundary lines in order, each keyed by the split of the last known record start before it."""
    role = F.col("role")
    non_record_df = framed_df.where(role != RECORD)
    splits_df = non_record_df.groupBy(*_SPLIT_KEY).agg(
        F.max(F.when(role == COUNT, F.struct("split", "place"))).alias("own")
    )
    preceding_window = (
        Window.partitionBy("source_file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    owning_split = F.when(role == TAIL, F.col("own")).otherwise(F.col("earlier"))
    return (
        non_record_df.where(role != COUNT)
        .join(
            splits_df.withColumn("earlier", F.max("own").over(preceding_window)),
            _SPLIT_KEY,
        )
        .withColumns(
            {
                "read_in": F.col("split"),
                "split": owning_split["split"],
                "settled": owning_split["place"],
            }
        )
        .withColumn(
            "own_lines",
            F.count_if(role != CONTEXT).over(Window.partitionBy(*_SPLIT_KEY)),
        )
        .where("own_lines > 0")
        .sortWithinPartitions(*_SPLIT_KEY, "read_in", "place")
        .select(
            *SPLIT_METADATA_COLUMNS, "settled", "own_lines", F.col("text").alias("line")
        )
    )


def _add_record_numbers(records_df: DataFrame) -> DataFrame:
    """Add a per-file `record_no` using a prefix sum of the splits' record counts. The header is record 0."""
    cumulative_window = Window.partitionBy("source_file").orderBy("split")
    offset = F.sum("count").over(cumulative_window) - F.col("count")
    offsets_df = materialize(
        records_df.groupBy(*_SPLIT_KEY)
        .count()
        .select(*_SPLIT_KEY, offset.alias("before"))
    )
    return (
        lookup_join(records_df, offsets_df, _SPLIT_KEY)
        .withColumn("record_no", F.expr("before + place"))
        .drop("before")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
