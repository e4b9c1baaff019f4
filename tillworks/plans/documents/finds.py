"""Read-only queries on the document collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.model.schemas import FAVORITE_TO_PRODUCT, FILLED
from tillworks.operators import documents
from tillworks.sources.tables import Source, open_table, open_tables


def find_customers_nested(
    spark: SparkSession,
    data: Source,
    store_id: str = "ST-0000001",
    district: str = "Quintalba",
) -> DataFrame:
    """Find a store's customers whose embedded address is in the given district."""
    condition = (F.col("store_id") == store_id) & (
        F.col("address.district_name") == district
    )
    customers = open_table(spark, data, "customer_docs")
    return documents.find(
        customers, condition, ["first_name", "last_name", "document_no"]
    )


def find_customer(
    spark: SparkSession, data: Source, document_no: str = "0000000101"
) -> DataFrame:
    """Return the ID, name and district of the first customer document matching `document_no`."""
    first_match = documents.find_one(
        open_table(spark, data, "customer_docs"), F.col("document_no") == document_no
    )
    return first_match.select(
        "doc_id", "first_name", "last_name", "address.district_name"
    )


def find_products_price_band(
    spark: SparkSession,
    data: Source,
    filling: str = "Hortelán",
    low: float = 3000.0,
    high: float = 6000.0,
) -> DataFrame:
    """Find filled products with the given filling that cost at most `low` or at least `high`."""
    price = F.col("price_per_kg")
    # Exclude NaN explicitly because Spark treats it as greater than any number.
    outside_band = ((price <= low) | (price >= high)) & ~F.isnan(price)
    condition = (
        (F.col("kind") == FILLED)
        & (F.col("filling.filling_name") == filling)
        & outside_band
    )
    products = open_table(spark, data, "product_docs")
    return documents.find(
        products, condition, ["store_id", "product_code", "product_name"]
    )


def project_ingredient_names(
    spark: SparkSession, data: Source, filling: str = "Brasalino"
) -> DataFrame:
    """Project the ingredient names of products with the given filling, preserving the nested structure."""
    products = open_table(spark, data, "product_docs")
    paths = ["doc_id", "filling.ingredients.ingredient_name"]
    return documents.find(products, F.col("filling.filling_name") == filling, paths)


def lookup_favorite_products(spark: SparkSession, data: Source) -> DataFrame:
    """Embed in each customer document all product documents matching its store and favourite code."""
    tables = open_tables(spark, data)
    fields = ["doc_id", "product_name", "kind"]
    customers = documents.embed_matches(
        tables["customer_docs"],
        tables["product_docs"],
        FAVORITE_TO_PRODUCT,
        "favorites",
        fields,
    )
    return customers.select("doc_id", "favorite_code", "favorites")


def unwind_ingredients(spark: SparkSession, data: Source) -> DataFrame:
    """Explode the embedded ingredient arrays into one row per ingredient."""
    products = open_table(spark, data, "product_docs")
    ingredients = documents.unwind(
        products, "filling.ingredients", "doc_id", "filling.filling_name"
    )
    return ingredients.select(
        "doc_id", "element_no", "filling_name", "ingredient_name", "quantity_kg"
    )
