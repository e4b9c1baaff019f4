"""Top-k selection, ranking and period-over-period growth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnLike, all_not_null
from tillworks.functions.numbers import percent
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import OrderedGroups, running_sum
from tillworks.runtime.scratch import materialize


def top_k(rows: DataFrame, order: Sequence[ColumnLike], k: int) -> DataFrame:
    """Return the first `k` rows by `order`, with a 1-based rank in `place`. Each task emits at most `k` rows."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], k: int
) -> DataFrame:
    """Return each group's first `k` rows by `order`, with a 1-based rank in `place`.

    Spark applies the limit both before and after the shuffle, so a skewed group shuffles only `k`
    rows per task (for `k` up to spark.sql.optimizer.windowGroupLimitThreshold, 1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= k)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: ColumnLike) -> DataFrame:
    """Return the full row with the lowest `order` per key, using partial aggregation before the shuffle."""
    return _one_per_key(rows, keys, F.min_by(_other_columns(rows, keys), order))


def last_per_key(rows: DataFrame, keys: Sequence[str], order: ColumnLike) -> DataFrame:
    """Return the full row with the highest `order` per key, using partial aggregation before the shuffle."""
    return _one_per_key(rows, keys, F.max_by(_other_columns(rows, keys), order))


def _other_columns(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in rows.columns if name not in keys))


def _one_per_key(rows: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(agg_expr.alias("_row"))
        .select(*keys, "_row.*")
        .select(*rows.columns)
    )


def rows_at_maximum(rows: DataFrame, metric: str) -> DataFrame:
    """Return all rows tied for the maximum `metric`."""
    # Aggregating the full row gives both uses of `rows` the same plan, so Spark reuses its shuffles.
    return rows.where(
        F.col(metric) == rows.agg(F.max_by(F.struct("*"), metric)[metric]).scalar()
    )


def with_row_number(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a global 1-based row number in ascending `order` as the bigint column `place`."""
    return OrderedGroups.of(materialize(rows), [], order).numbered("place").rows()


def with_dense_rank(
    rows: DataFrame, metric: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add `place`, the descending dense rank of a numeric `metric`, partitioned by `keys`.

    Ties share a rank and leave no gaps. Rows with a null key or metric get a null rank. Only
    distinct values are ranked, so large ties add no ranking cost.
    """
    rows = materialize(rows).withColumn("_level", -F.col(metric))
    sort_values = rows.select(*keys, "_level").where(all_not_null("_level"))
    ranks = (
        OrderedGroups.of(sort_values, keys, ["_level"])
        .distinct()
        .numbered("place")
        .rows()
    )
    ranked = lookup_join(rows, ranks, [*keys, "_level"])
    return ranked.withColumn("place", F.col("place").cast("int")).drop("_level")


def with_count_rank(
    totals: DataFrame, count_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank aggregated counts like `with_dense_rank`, without triggering an action or materializing data.

    Producing n distinct counts takes about n^2 / 2 rows, so a trillion rows yield under 1.5 million. A single
    window can therefore rank them at any input size, while the rows themselves stay distributed.
    """
    # The digest does not affect the result. It gives both uses of `totals` the same plan, so Spark reuses its shuffles.
    counts = (
        totals.groupBy(*keys, count_col)
        .agg(F.expr("max(hash(struct(*))) AS digest"))
        .where(all_not_null("digest"))
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(count_col)))
    # With coalesce(1), the task that merges the distinct counts also ranks them, avoiding the window's shuffle.
    return lookup_join(
        totals,
        counts.coalesce(1).select(*keys, count_col, rank.alias("place")),
        [*keys, count_col],
    )


def with_count_below(
    rows: DataFrame, bound: str, values: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, the number of single-column `values` below each row's `bound` (0 for a null bound).

    An inequality join would compare every row with every value. Instead, the distinct bounds and
    values are sorted together, and a running count gives the result for each bound.
    """
    weighted = values.toDF(bound).withColumn("_weight", F.lit(1))
    points = weighted.unionByName(
        rows.select(bound).withColumn("_weight", F.lit(0))
    ).where(all_not_null(bound))
    points = materialize(points.groupBy(bound).agg(F.sum("_weight").alias("_weight")))
    cumulative = (
        OrderedGroups.of(points, [], [bound])
        .running(_through=running_sum("_weight"))
        .rows()
    )
    counts_below = cumulative.select(
        bound, (F.col("_through") - F.col("_weight")).alias(output_col)
    )
    return lookup_join(rows, counts_below, [bound]).fillna(0, [output_col])


def top_and_bottom(
    rows: DataFrame,
    keys: Sequence[str],
    metric: str,
    n: int,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose `metric` is among their group's `n` largest or `n` smallest distinct values.

    Adds the dense ranks `best_rank` and `worst_rank`, each null when above `n`. Rows with a null key or
    metric are dropped. Pass `like` to detect skewed groups from a cheaper proxy DataFrame.
    """
    orders = {"best_rank": F.desc(metric), "worst_rank": F.asc(metric)}

    def rank_with_windows(regular_df: DataFrame) -> DataFrame:
        ranks = {
            name: F.dense_rank().over(Window.partitionBy(*keys).orderBy(order))
            for name, order in orders.items()
        }
        masked_ranks = {name: F.when(F.col(name) <= n, F.col(name)) for name in orders}
        return (
            regular_df.withColumns(ranks)
            .where(F.least(*orders) <= n)
            .withColumns(masked_ranks)
        )

    def rank_by_distinct_values(skewed_df: DataFrame) -> DataFrame:
        values = skewed_df.select(*keys, metric).distinct()
        top, bottom = (
            top_k_per_group(values, keys, [order], n).withColumnRenamed("place", name)
            for name, order in orders.items()
        )
        return lookup_join(
            skewed_df, top.join(bottom, values.columns, "full"), values.columns, "inner"
        )

    groups = Colocated.by(rows.where(all_not_null(*keys, metric)), keys, like)
    return groups.step(
        rank_with_windows,
        lambda skewed_df: rank_by_distinct_values(materialize(skewed_df)),
    ).rows()


def with_period_growth(
    totals: DataFrame, keys: Sequence[str], period_col: str, metric: str
) -> DataFrame:
    """Compare each period's total with that of the group's previous available period.

    `totals` has one row per group and period, so group size is bounded by the number of periods. Adds
    `previous_<metric>`, `net_growth` and `growth_pct`, and drops each group's first period.
    """
    previous_col = f"previous_{metric}"
    return (
        totals.withColumn(
            previous_col,
            F.lag(metric).over(Window.partitionBy(*keys).orderBy(period_col)),
        )
        .where(all_not_null(previous_col))
        .withColumn("net_growth", F.col(metric) - F.col(previous_col))
        .withColumn("growth_pct", percent("net_growth", previous_col))
    )
