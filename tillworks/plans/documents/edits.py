"""Single-step mutations of a document collection. Each returns the full updated collection."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.model.schemas import DRY, FAVORITE_TO_PRODUCT, FILLED
from tillworks.operators import documents
from tillworks.operators.deletes import CLEARED, clear_references
from tillworks.sources.tables import Source, open_table, open_tables

NEW_PRODUCT = {
    "store_id": "ST-0000001",
    "product_code": "D-01",
    "product_name": "Torcuvelli",
    "price_per_kg": 3000,
    "kind": DRY,
}
NEW_CUSTOMER = {
    "store_id": "ST-0000001",
    "first_name": "Tavelo",
    "last_name": "Urquenal",
}

FILLED_PRICE_RISE = 500.0
LOWEST_PRICE = 3000.0


def add_products(
    spark: SparkSession,
    data: Source,
    new_docs: Sequence[Mapping[str, Any]] = (NEW_PRODUCT,),
) -> DataFrame:
    """Insert product documents with new IDs, without deduplicating against existing documents."""
    return documents.insert(open_table(spark, data, "product_docs"), new_docs)


def add_ingredient(
    spark: SparkSession,
    data: Source,
    filling: str = "Brasalino",
    ingredient: str = "Pimarel",
    quantity_kg: float = 0.05,
) -> DataFrame:
    """Append an ingredient to the recipe of every product document with the given filling."""
    products = open_table(spark, data, "product_docs")
    element = {"ingredient_name": ingredient, "quantity_kg": quantity_kg}
    return documents.push(
        products,
        F.col("filling.filling_name") == filling,
        "filling.ingredients",
        element,
    )


def raise_filled_prices(
    spark: SparkSession, data: Source, rise: float = FILLED_PRICE_RISE
) -> DataFrame:
    """Increase the price of every filled product by `rise`, treating a null price as 0."""
    products = open_table(spark, data, "product_docs")
    return documents.increment(products, F.col("kind") == FILLED, "price_per_kg", rise)


def withdraw_cheap_products(
    spark: SparkSession, data: Source, lowest: float = LOWEST_PRICE
) -> DataFrame:
    """Delete product documents priced below `lowest`. Documents with a null price are kept."""
    return documents.delete(
        open_table(spark, data, "product_docs"), _is_below_price(lowest)
    )


def clear_cheap_favorites(
    spark: SparkSession, data: Source, lowest: float = LOWEST_PRICE
) -> DataFrame:
    """Clear favourites that reference a product priced below `lowest` in the customer's store.

    Any match below the threshold clears the favourite, even if a higher-priced document has the same
    store and code.
    """
    tables = open_tables(spark, data)
    cheap_products = tables["product_docs"].where(_is_below_price(lowest))
    customers = clear_references(
        tables["customer_docs"], cheap_products, FAVORITE_TO_PRODUCT, ["favorite_code"]
    )
    return customers.drop(CLEARED)


def set_favorite(
    spark: SparkSession,
    data: Source,
    document_no: str = "0000000101",
    product_code: str = "F-02",
) -> DataFrame:
    """Set the favourite product of the first customer document matching `document_no`."""
    customers = open_table(spark, data, "customer_docs")
    return _update_customer(customers, document_no, "favorite_code", product_code)


def move_customer(
    spark: SparkSession,
    data: Source,
    document_no: str = "0000000202",
    district: str = "Orvesán",
) -> DataFrame:
    """Update only the district of the first customer document matching `document_no`."""
    customers = open_table(spark, data, "customer_docs")
    return _update_customer(customers, document_no, "address.district_name", district)


def remove_customer(
    spark: SparkSession,
    data: Source,
    first_name: str = "Tavelo",
    last_name: str = "Urquenal",
) -> DataFrame:
    """Delete the first customer document matching the given first and last name."""
    customers = open_table(spark, data, "customer_docs")
    matches_name = (F.col("first_name") == first_name) & (
        F.col("last_name") == last_name
    )
    return documents.delete(
        customers, documents.first_match_condition(customers, matches_name)
    )


def _is_below_price(lowest: float) -> Column:
    return F.col("price_per_kg") < lowest


def _update_customer(
    customers: DataFrame, document_no: str, path: str, value: str
) -> DataFrame:
    is_first_match = documents.first_match_condition(
        customers, F.col("document_no") == document_no
    )
    return documents.set_field(customers, is_first_match, path, value)
