"""Views over the raw tables, shared across jobs.

Purchases and lines may be delivered more than once. Purchases with the same id are duplicates; lines
are duplicates only if all five columns match. `purchase_lines` is by far the largest table, and each
view that reads it shuffles it once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnLike, all_not_null
from tillworks.model.schemas import FILLED, PRODUCT_KEY
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join

Tables = Mapping[str, DataFrame]


def line_amount() -> Column:
    """Return the exact line amount: quantity times unit price."""
    return F.col("quantity_kg") * F.col("unit_price")


def priced_lines(tables: Tables) -> DataFrame:
    """Return the lines with a non-null quantity and price, including duplicates."""
    return tables["purchase_lines"].where(all_not_null("quantity_kg", "unit_price"))


def deduplicate_purchases(purchases: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return one row per purchase_id, with the given columns."""
    return purchases.select("purchase_id", *columns).dropDuplicates(["purchase_id"])


def join_purchase_lines(
    lines: DataFrame, purchases: DataFrame, *columns: str, like: DataFrame | None = None
) -> Colocated:
    """Join `lines` to the given columns of `purchases` and deduplicate the result.

    If `lines` is the result of a join, pass its source table as `like` for hot key detection.
    """
    return (
        Colocated.by(lines, ["purchase_id"], like)
        .join(deduplicate_purchases(purchases, *columns))
        .distinct()
    )


def with_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join `lines` to `products` on the product key, keeping duplicate lines."""
    return Colocated.by(lines, PRODUCT_KEY).join(products).rows()


def purchase_totals(lines: DataFrame, purchases: DataFrame, *columns: str) -> DataFrame:
    """Return each purchase that has lines, with the given columns and its total amount as `ticket`."""
    totals = (
        Colocated.by(lines, ["purchase_id"])
        .distinct()
        .aggregate(F.sum(line_amount()).alias("ticket"))
    )
    return totals.join(deduplicate_purchases(purchases, *columns)).rows()


def purchases_with_store(tables: Tables, *columns: str) -> DataFrame:
    """Return deduplicated purchases of known customers: purchase_id, customer_id, `columns` and store_id."""
    purchases = (
        tables["purchases"]
        .where(all_not_null("customer_id"))
        .select("purchase_id", "customer_id", *columns)
    )
    customers = tables["store_customers"].select("customer_id", "store_id")
    return Colocated.by(purchases, ["customer_id"]).distinct().join(customers).rows()


def spend_per_customer(tables: Tables) -> DataFrame:
    """Return `purchase_count` and `spend` per customer_id, including unknown ids, for purchases with priced lines."""
    return (
        purchase_totals(
            priced_lines(tables),
            tables["purchases"].where(all_not_null("customer_id")),
            "customer_id",
        )
        .groupBy("customer_id")
        .agg(F.count("*").alias("purchase_count"), F.sum("ticket").alias("spend"))
    )


def purchases_per_customer(tables: Tables) -> DataFrame:
    """Return `purchase_count` per customer_id, including unknown ids."""
    purchases = (
        tables["purchases"]
        .where(all_not_null("customer_id"))
        .select("customer_id", "purchase_id")
    )
    by_customer = Colocated.by(purchases, ["customer_id"])
    return by_customer.distinct().aggregate(F.count("*").alias("purchase_count")).rows()


def kilos_per_product(tables: Tables) -> DataFrame:
    """Return `total_kg` per store and product code, over distinct lines with a non-null quantity."""
    lines = tables["purchase_lines"].where(all_not_null("product_code", "quantity_kg"))
    by_product = Colocated.by(lines, PRODUCT_KEY, like=tables["purchase_lines"])
    return (
        by_product.distinct().aggregate(F.sum("quantity_kg").alias("total_kg")).rows()
    )


def filled_listings(tables: Tables) -> DataFrame:
    """Return the listings of the filled subtype: one per product, with its filling and declared daily kilos."""
    return tables["product_subtypes"].where(F.col("subtype") == FILLED).drop("subtype")


def with_address(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the address and street columns, which are null where the lookup finds no match."""
    return lookup_join(
        lookup_join(df, tables["addresses"], ["address_id"]),
        tables["streets"],
        ["street_id"],
    )


def store_districts(tables: Tables) -> DataFrame:
    """Return each store_id with its `store_district`, which is null if unknown."""
    return with_address(tables["stores"], tables).selectExpr(
        "store_id", "district_name AS store_district"
    )
