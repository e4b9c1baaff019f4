"""Approximate column profiling in a single scan, shuffling only fixed-size sketches.

Sketches are merged in two stages so that no task receives one from every input partition.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.operators.profiling import aggregate_per_column

# 2^14 registers give a standard error of about 0.8%; small counts are nearly exact.
DISTINCT_SKETCH_BITS = 14
# Each of the next two settings adds a rank error of at most the row count divided by its value.
PERCENTILE_ACCURACY = 10_000
PERCENTILE_STEPS = 2_000
PARTITIONS_PER_MERGE = 512


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(all_not_null(column), F.xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def merged_distinct_estimate(sketch_col: str) -> Column:
    """Aggregate a column of `distinct_sketch` results into an estimated distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def _aggregate_per_merge_group(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    merge_group = F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.withColumn("_merge_group", merge_group)
        .groupBy("_merge_group")
        .agg(*agg_exprs)
    )


def estimate_distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count (`filled_rows`) and a `distinct_estimate` for each column."""
    partial_aggs, final_aggs = {}, {}
    for name in columns:
        partial_aggs |= {
            f"{name}_filled": F.count(name),
            f"{name}_sketch": distinct_sketch(name),
        }
        final_aggs[name] = {
            "filled_rows": F.coalesce(F.sum(f"{name}_filled"), F.lit(0)),
            "distinct_estimate": merged_distinct_estimate(f"{name}_sketch"),
        }
    return aggregate_per_column(
        _aggregate_per_merge_group(rows.select(*columns), partial_aggs), final_aggs
    )


def estimate_percentiles(
    rows: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the exact `value_count` and a percentile `estimate` for each column and `pct`.

    Each merge group is reduced to evenly spaced quantiles, each representing an equal fraction of its
    values. An estimate is always a value from the column, with a rank error of at most 0.06%.
    """
    fractions_sql = ", ".join(
        f"{step / PERCENTILE_STEPS}D" for step in range(1, PERCENTILE_STEPS + 1)
    )
    summaries = {
        name: F.struct(
            F.count(name).alias("weight"),
            F.percentile_approx(
                name, F.expr(f"array({fractions_sql})"), PERCENTILE_ACCURACY
            ).alias("quantiles"),
        )
        for name in columns
    }
    column_window = Window.partitionBy("column_name")
    weighted_quantiles = (
        _aggregate_per_merge_group(rows.select(*columns), summaries)
        .unpivot([], list(columns), "column_name", "summary")
        .select(
            "column_name",
            "summary.weight",
            F.explode("summary.quantiles").alias("value"),
        )
        .withColumn("through", F.sum("weight").over(column_window.orderBy("value")))
        .withColumn("total", F.sum("weight").over(column_window))
    )

    def build_metrics(name: str) -> dict[str, Column]:
        matches_column = F.col("column_name") == name
        conditions = [
            matches_column & (F.col("through") / F.col("total") >= pct / 100)
            for pct in percents
        ]
        return {
            "value_count": F.coalesce(
                F.max(F.when(matches_column, F.expr(f"total DIV {PERCENTILE_STEPS}"))),
                F.lit(0),
            ),
            "estimates": F.array(
                *(F.min(F.when(condition, F.col("value"))) for condition in conditions)
            ),
        }

    return (
        aggregate_per_column(
            weighted_quantiles, {name: build_metrics(name) for name in columns}
        )
        .select("*", F.posexplode(F.lit(list(percents))).alias("index", "pct"))
        .select(
            "column_name",
            "pct",
            "value_count",
            F.get("estimates", "index").alias("estimate"),
        )
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find each column's non-null values with relative frequency of at least `support`, as strings in `category`.

    There are no false negatives, values below `support / 2` are never reported, and `frequency_estimate` is
    off by at most `support / 4` of the row count. Each column therefore yields at most `2 / support` rows.
    """
    # The sketch's count error is at most 3.5 times the row count divided by the number of items tracked.
    max_tracked = math.ceil(3.5 / (support / 4))
    max_results = math.ceil(2 / support)
    sketches = {
        name: F.expr(f"approx_top_k_accumulate(string(`{name}`), {max_tracked})")
        for name in columns
    }
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_results})"
    )
    return (
        _aggregate_per_merge_group(
            rows.select(*columns), {"_rows": F.count("*"), **sketches}
        )
        .unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("_rows").alias("total"), top_items.alias("top"))
        .select(
            "column_name",
            "total",
            F.inline("top").alias("category", "frequency_estimate"),
        )
        .where(
            all_not_null("category")
            & (F.col("frequency_estimate") >= F.col("total") * (0.75 * support))
        )
        .drop("total")
    )
