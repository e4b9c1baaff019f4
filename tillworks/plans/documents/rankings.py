"""Chain-wide rankings of customers' favourite products and fillings.

By default the join key is the product code alone, so a customer counts once for every product document
with that code. To avoid a many-to-many join, both sides are pre-aggregated by code and their counts
are multiplied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.model.schemas import FAVORITE_TO_PRODUCT, FILLED
from tillworks.model.views import Tables
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import with_count_rank
from tillworks.sources.tables import Source, open_tables


def favorite_ranking(
    spark: SparkSession,
    data: Source,
    own_store: bool = False,
    once_per_customer: bool = False,
) -> DataFrame:
    """Rank product names by favourite count, including the first document's kind and code.

    With `own_store`, a favourite matches only documents from the customer's store. With
    `once_per_customer`, matching documents that share a name count once per customer.
    """
    tables = open_tables(spark, data)
    stats = _favorite_product_stats(
        tables,
        tables["product_docs"],
        ["product_name"],
        ["kind", "product_code"],
        own_store,
    )
    return with_count_rank(
        _pair_counts(stats, ["product_name"], once_per_customer), "pair_count"
    )


def filling_ranking(
    spark: SparkSession,
    data: Source,
    own_store: bool = False,
    once_per_customer: bool = False,
) -> DataFrame:
    """Rank fillings by favourite count, including the first document's ingredient names.

    See `favorite_ranking` for the options.
    """
    tables = open_tables(spark, data)
    fillings = (
        tables["product_docs"]
        .where(F.col("kind") == FILLED)
        .selectExpr(
            "*",
            "filling.filling_name",
            "filling.ingredients.ingredient_name AS ingredient_names",
        )
    )
    stats = _favorite_product_stats(
        tables, fillings, ["filling_name"], ["ingredient_names"], own_store
    )
    return with_count_rank(
        _pair_counts(stats, ["filling_name"], once_per_customer), "pair_count"
    )


def compute_rankings(tables: Tables) -> DataFrame:
    """Compute both rankings in one pass, returning `pair_count` and `place` per `ranking` and `label`."""
    unpivoted = (
        tables["product_docs"]
        .withColumns(
            {"product": F.col("product_name"), "filling": F.col("filling.filling_name")}
        )
        .unpivot(
            ["doc_id", "product_code", "kind"],
            ["product", "filling"],
            "ranking",
            "label",
        )
        .where((F.col("ranking") == "product") | (F.col("kind") == FILLED))
    )
    group_cols = ["ranking", "label"]
    return with_count_rank(
        _pair_counts(
            _favorite_product_stats(tables, unpivoted, group_cols), group_cols
        ),
        "pair_count",
        ["ranking"],
    )


def _favorite_product_stats(
    tables: Tables,
    products: DataFrame,
    group_cols: list[str],
    extra_cols: Sequence[str] = (),
    own_store: bool = False,
) -> DataFrame:
    """Aggregate by favourite and `group_cols`.

    Returns the customer count (`fans`), the product document count (`documents`) and the document with
    the lowest ID (`first`).
    """
    join_keys = FAVORITE_TO_PRODUCT if own_store else {"favorite_code": "product_code"}
    customer_counts = (
        tables["customer_docs"].groupBy(*join_keys).agg(F.expr("count(*) AS fans"))
    )
    first_doc = F.expr(
        f"min_by(struct({', '.join(['doc_id', *extra_cols])}), doc_id) AS first"
    )
    product_counts = products.groupBy(*join_keys.values(), *group_cols).agg(
        F.expr("count(*) AS documents"), first_doc
    )
    return lookup_join(
        product_counts,
        customer_counts,
        {product_col: customer_col for customer_col, product_col in join_keys.items()},
        "inner",
    )


def _pair_counts(
    stats: DataFrame, group_cols: list[str], once_per_customer: bool = False
) -> DataFrame:
    count_expr = "fans" if once_per_customer else "fans * documents"
    return (
        stats.groupBy(*group_cols)
        .agg(
            F.expr("min_by(first, first.doc_id) AS first"),
            F.expr(f"sum({count_expr}) AS pair_count"),
        )
        .selectExpr(*group_cols, "first.*", "pair_count")
        .drop("doc_id")
    )
