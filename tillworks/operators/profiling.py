"""Exact column profiling. Each profile scans its table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import any_of, all_not_null
from tillworks.functions.numbers import rounded_ratio, share_percent
from tillworks.operators.joins import union_tagged
from tillworks.operators.ordered import OrderedGroups, running_sum
from tillworks.operators.ranking import top_k_per_group
from tillworks.runtime.scratch import materialize

QUARTILES = {"q1": Decimal("0.25"), "q3": Decimal("0.75")}
PROFILE_PERCENTILES = {
    "p05": Decimal("0.05"),
    "q1": Decimal("0.25"),
    "p50": Decimal("0.50"),
    "q3": Decimal("0.75"),
    "p95": Decimal("0.95"),
}

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = Decimal("1.5")


def row_counts(
    tables: Mapping[str, DataFrame], output_col: str = "row_count"
) -> DataFrame:
    """Return one row per table with its `table_name` and row count."""
    count = F.count("*")
    counts = (df.select(F.lit(table), count) for table, df in tables.items())
    return reduce(lambda acc, df: acc.union(df), counts).toDF("table_name", output_col)


def row_counts_by_stage(stages: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Return row counts per `table_name`, pivoted into one column per stage."""
    counts = union_tagged(
        {stage: row_counts(tables) for stage, tables in stages.items()}, "stage"
    )
    stage_cols = [
        F.max(F.when(F.col("stage") == stage, F.col("row_count"))).alias(stage)
        for stage in stages
    ]
    return counts.groupBy("table_name").agg(*stage_cols)


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the metrics for all columns in a single pass and return one row per `column_name`."""
    records = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        for column, agg_exprs in metrics.items()
    ]
    return df.agg(F.array(*records).alias("records")).select(F.inline("records"))


def completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `total_rows`, `filled_rows` (non-null), `filled_pct` and exact `distinct_values` per column."""
    metrics = {
        name: {
            "total": F.count("*"),
            "filled": F.count(name),
            "distinct_values": F.count_distinct(name),
        }
        for name in columns
    }
    return aggregate_per_column(df, metrics).select(
        "column_name",
        F.col("total").alias("total_rows"),
        F.col("filled").alias("filled_rows"),
        share_percent("filled", "total").alias("filled_pct"),
        "distinct_values",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `frequency` of each `value` per `column_name`, including null. Columns must share a type."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("frequency")
    )


def most_frequent_values(
    df: DataFrame, columns: Sequence[str], n: int, other_label: str
) -> DataFrame:
    """Return each column's `n` most frequent values as strings, with the rest in one row ranked `n + 1`.

    Null counts as a value. Ties are broken by ascending string order, nulls last. The remainder is
    the total row count minus the top frequencies, so the long tail is never ranked.
    """
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    order = [F.desc("frequency"), F.asc_nulls_last("value")]
    top_values = top_k_per_group(
        value_counts(string_df, columns), ["column_name"], order, n
    )
    per_column = top_values.groupBy("column_name").agg(
        F.collect_list(
            F.struct("place", F.col("value").alias("category"), "frequency")
        ).alias("top"),
        F.sum("frequency").alias("covered"),
    )
    other_bucket = F.struct(
        F.lit(n + 1).alias("place"),
        F.lit(other_label).alias("category"),
        (F.col("total") - F.col("covered")).alias("frequency"),
    )
    return (
        per_column.withColumn("total", df.agg(F.count("*")).scalar())
        .select("column_name", "total", F.inline(F.array_append("top", other_bucket)))
        .where("frequency > 0")
        .withColumn("share_pct", share_percent("frequency", "total"))
        .drop("total")
    )


def percentiles(counts: DataFrame, fractions: Mapping[str, Decimal]) -> DataFrame:
    """Compute exact, linearly interpolated percentiles per `column_name` from materialized `value_counts`.

    Spark's built-in `percentile` collects every distinct value in a single task. This instead finds
    the two values around each position from cumulative counts, which are computed slice by slice.
    """
    non_null = counts.where(all_not_null("value"))
    sizes = non_null.groupBy("column_name").agg(F.sum("frequency").alias("size"))
    groups = OrderedGroups.of(non_null, ["column_name"], ["value"])
    cumulative = groups.running(through=running_sum("frequency")).rows()

    def interpolate(fraction: Decimal) -> Column:
        position = (F.col("size") - 1) * fraction
        lower = F.min(F.when(F.col("through") > F.floor(position), F.col("value")))
        upper = F.min(F.when(F.col("through") > F.ceil(position), F.col("value")))
        return lower + (upper - lower) * (position % 1)

    return (
        _with_column_stats(cumulative, sizes)
        .groupBy("column_name", "size")
        .agg(
            *(interpolate(fraction).alias(name) for name, fraction in fractions.items())
        )
        .drop("size")
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mean, sample stddev, range, percentiles, and zero, negative and outlier counts.

    The table is aggregated to value counts in a single scan, and all statistics are derived from those.
    """
    counts = materialize(value_counts(df, columns))
    value = F.col("value")
    frequency = F.col("frequency")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency))

    non_null_count = count_where(value.isNotNull())
    total = F.sum(value * frequency)
    means = counts.groupBy("column_name").agg((total / non_null_count).alias("mean"))
    with_stats = _with_column_stats(counts, means)
    with_stats = _with_column_stats(
        with_stats, percentiles(counts, PROFILE_PERCENTILES)
    )

    low_fence, high_fence = _fences()
    variance = F.try_divide(
        F.sum(F.pow(value - F.col("mean"), 2) * frequency), non_null_count - 1
    )
    count_exprs = {
        "total_rows": F.sum(frequency),
        "zeros": count_where(value == 0),
        "negatives": count_where(value < 0),
        "outliers": count_where((value < low_fence) | (value > high_fence)),
    }
    summary = with_stats.groupBy("column_name").agg(
        rounded_ratio(total, non_null_count).alias("mean_value"),
        # The first cast removes floating-point error so that an exact half rounds up.
        F.sqrt(variance).cast("decimal(38,9)").cast("decimal(38,2)").alias("std_dev"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *(F.max(name).cast("double").alias(name) for name in PROFILE_PERCENTILES),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    all_columns = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return (
        _with_column_stats(all_columns, summary)
        .fillna(0, list(count_exprs))
        .select(
            "column_name",
            "total_rows",
            "mean_value",
            "std_dev",
            "min_value",
            *PROFILE_PERCENTILES,
            "max_value",
            "zeros",
            share_percent("zeros", "total_rows").alias("zeros_pct"),
            "negatives",
            share_percent("negatives", "total_rows").alias("negatives_pct"),
            "outliers",
        )
    )


def outlier_fences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the IQR outlier bounds `low` and `high` for each `column_name` with non-null values."""
    quartiles = percentiles(materialize(value_counts(df, columns)), QUARTILES)
    low, high = _fences()
    return quartiles.select("column_name", low.alias("low"), high.alias("high"))


def outliers(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return one row for each input row and column whose value is strictly outside the IQR fences.

    The output has `column_name`, the `id_cols`, `observed`, `side` and `fence`. The fences (two
    numbers per column) are collected to the driver and used as literals in a second scan.
    """
    fences = {
        name: (low, high) for name, low, high in outlier_fences(df, columns).collect()
    }
    outlier_conditions, outlier_structs = [], []
    for name in columns:
        value = F.col(name)
        low, high = map(F.lit, fences.get(name, (None, None)))
        outlier_conditions.append((value < low) | (value > high))
        outlier_structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                value.alias("observed"),
                F.when(value < low, "low").when(value > high, "high").alias("side"),
                F.when(value < low, low).otherwise(high).cast("double").alias("fence"),
            )
        )
    return (
        df.where(any_of(outlier_conditions))
        .select(*id_cols, F.inline(F.array(*outlier_structs)))
        .where(all_not_null("side"))
        .select("column_name", *id_cols, "observed", "side", "fence")
    )


def _fences() -> tuple[Column, Column]:
    margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    return F.col("q1") - margin, F.col("q3") + margin


def _with_column_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join `stats`, which has one row per profiled column and so is safe to broadcast."""
    return df.join(F.broadcast(stats), "column_name", "left")
