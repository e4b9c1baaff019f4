"""Market basket analysis: frequently co-occurring item pairs."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.runtime.scratch import materialize


def find_frequent_pairs(
    df: DataFrame,
    basket_column: str,
    item_column: str,
    min_baskets: int,
    min_support: Fraction,
) -> DataFrame:
    """Find item pairs that co-occur in at least `min_baskets` baskets and a `min_support` fraction of all baskets.

    Columns: item_a < item_b, `together`, baskets_a, baskets_b and `lift`. The result is exact.

    A pair cannot be more frequent than either item, so infrequent items are dropped before pairing
    (Apriori pruning). That bounds basket size by the number of frequent items, at most the mean basket size
    divided by `min_support`, regardless of table size. Identical baskets are then aggregated into counts,
    as are identical suffixes of the sorted baskets; the latter step also distributes a large basket across
    many tasks.
    """
    basket_items = materialize(
        df.select(basket_column, item_column).toDF("basket", "item").distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(basket_count * min_support))

    # Materialize the frequent items so Spark knows their size and can broadcast them without shuffling the baskets.
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent_items = materialize(item_counts.where(F.col("baskets") >= min_count))
    distinct_baskets = (
        lookup_join(basket_items, frequent_items, ["item"], "semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .where("size(items) > 1")
        .groupBy("items")
        .agg(F.count("*").alias("together"))
    )
    suffixes = (
        distinct_baskets.select("*", F.posexplode("items").alias("index", "item_a"))
        .where("index + 1 < size(items)")
        .groupBy("item_a", F.expr("slice(items, index + 2, size(items))").alias("tail"))
        .agg(F.sum("together").alias("together"))
    )
    pairs = (
        suffixes.select("item_a", F.explode("tail").alias("item_b"), "together")
        .groupBy("item_a", "item_b")
        .agg(F.sum("together").alias("together"))
        .where(F.col("together") >= min_count)
    )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pairs.join(frequent_items.toDF("item_a", "baskets_a"), "item_a")
        .join(frequent_items.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "together", "baskets_a", "baskets_b")
        .withColumn(
            "lift", F.col("together").cast("double") * basket_count / lift_denominator
        )
    )
