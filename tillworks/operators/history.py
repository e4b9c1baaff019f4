"""Validity periods (SCD Type 2) and event counts per period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.operators.joins import lookup_join, union_all
from tillworks.operators.ordered import OrderedGroups, running_count, running_sum
from tillworks.runtime.scratch import materialize


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], order_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Convert a change log into one row per period in which a key's `value_col` is constant and non-null.

    Changes are deduplicated and applied in `order_col` order. `version_no` numbers a key's periods from 1.
    `valid_from` and `valid_to` are the `time_col` values of the changes that start and end the period;
    `valid_to` is null for the current period.
    """
    lagged = (
        OrderedGroups.of(df, keys, [order_col])
        .distinct()
        .with_previous("_before", [value_col])
    )
    transitions = lagged.where(
        ~F.col(value_col).eqNullSafe(F.col("_before")[value_col])
    )
    periods = (
        transitions.with_next("_after", [time_col])
        .running(version_no=running_count(all_not_null(value_col)))
        .rows()
    )
    bounds = F.col(time_col).alias("valid_from"), F.col("_after")[time_col].alias(
        "valid_to"
    )
    return periods.where(all_not_null(value_col)).select(
        *keys, "version_no", value_col, *bounds
    )


def with_event_counts(
    periods: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    **conditions: Column,
) -> DataFrame:
    """Add one column per condition, counting the key's matching events within each period.

    A period covers [`valid_from`, `valid_to`) and is open-ended if `valid_to` is null. Periods must be distinct
    but may overlap. One that ends before it starts gets a count of 0. Events with a null key or time are ignored.

    Joining on the key would pair each event with all of that key's periods. Instead, a sweep line sorts events
    and period bounds together, and takes the difference between the running counts at each period's two bounds.
    """
    matched_df = lookup_join(
        events.where(all_not_null(time_col)),
        periods.select(*keys).distinct(),
        keys,
        "semi",
    )
    counts_df = matched_df.groupBy(*keys, F.col(time_col).alias("_time")).agg(
        *(
            F.count_if(condition).alias(f"_{name}")
            for name, condition in conditions.items()
        )
    )
    # Bounds sort before events with the same timestamp; a null `valid_to` sorts after all events.
    bounds = (
        periods.select(
            *keys,
            F.col(bound).alias("_time"),
            F.lit(sign).alias("_sign"),
            F.struct("*").alias("_period"),
        )
        for bound, sign in (("valid_from", -1), ("valid_to", 1))
    )
    timeline_df = union_all([counts_df, *bounds]).withColumns(
        {"_open": F.isnull("_time"), "_event": F.isnull("_sign")}
    )
    totals = {
        name: running_sum(F.coalesce(f"_{name}", F.lit(0))) for name in conditions
    }
    totals_df = (
        OrderedGroups.of(materialize(timeline_df), keys, ["_open", "_time", "_event"])
        .running(**totals)
        .rows()
    )
    period_counts = (
        F.greatest(F.sum(F.col("_sign") * F.col(name)), F.lit(0)).alias(name)
        for name in conditions
    )
    return (
        totals_df.where("NOT _event")
        .groupBy("_period")
        .agg(*period_counts)
        .select("_period.*", *conditions)
    )
