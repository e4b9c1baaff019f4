"""Jobs that denormalize relational rows into nested documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.model import views
from tillworks.model.schemas import FILLED, PERSON_KEY, PRODUCT_KEY
from tillworks.operators.documents import collect_ordered_list
from tillworks.operators.inserts import OUTCOME, get_max_id, with_new_ids
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.ranking import last_per_key
from tillworks.runtime.scratch import materialize
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables

FILLING_TYPE = """
    struct<filling_name: string, ingredients: array<struct<ingredient_name: string, quantity_kg: decimal(10,3)>>>
"""
ADDRESS_FIELDS = ("street_name", "door_number", "district_name", "postal_code")
# Fields copied from the customer row into a new document, in addition to the address.
COPIED_FIELDS = (*PERSON_KEY, "first_name", "last_name", "email")


def embed_product_documents(spark: SparkSession, data: Source) -> DataFrame:
    """Build nested product documents, embedding the recipe for filled products only."""
    tables = open_tables(spark, data)
    filling = F.struct(
        F.min_by("filling_name", "ingredient_id").alias("filling_name"),
        collect_ordered_list(
            F.struct("ingredient_name", "quantity_kg"), "ingredient_id"
        ).alias("ingredients"),
    )
    recipes = (
        tables["recipe_lines"]
        .groupBy("filling_id")
        .agg(filling.cast(FILLING_TYPE).alias("filling"))
    )
    products = (
        tables["products"]
        .join(views.filled_listings(tables), list(PRODUCT_KEY), "left")
        .withColumn("filling_id", F.when(F.col("kind") == FILLED, F.col("filling_id")))
    )
    return lookup_join(products, recipes, ["filling_id"]).select(
        *tables["products"].columns, "filling"
    )


def customer_docs_upsert(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert customers into the document collection: update the address if matched, otherwise insert.

    The merge key is store and identity number. For each key, the latest customer row is the source and the
    first document is the target. Publishes `customer_docs` and returns it with each document's `outcome`.
    """
    tables = open_tables(spark, data)
    docs = tables["customer_docs"]
    customers = tables["store_customers"].select(
        "customer_id", "address_id", *COPIED_FIELDS
    )
    latest_customers = last_per_key(
        customers.where(all_not_null("document_no")), PERSON_KEY, "customer_id"
    )
    targets = docs.groupBy(*PERSON_KEY).agg(F.min("doc_id").alias("doc_id"))
    sources = materialize(
        views.with_address(
            latest_customers.join(targets, list(PERSON_KEY), "left"), tables
        ).select(
            "customer_id",
            "doc_id",
            *COPIED_FIELDS,
            F.struct(*ADDRESS_FIELDS).alias("address")
        )
    )

    address_updates = sources.where(all_not_null("doc_id")).selectExpr(
        "doc_id", "address AS new_address"
    )
    existing = (
        docs.join(address_updates, "doc_id", "left")
        .withColumn("address", F.coalesce("new_address", "address"))
        .withColumn(
            OUTCOME, F.when(all_not_null("new_address"), "updated").otherwise("kept")
        )
    )
    new_docs = (
        sources.where(~all_not_null("doc_id"))
        .drop("doc_id")
        .withColumn(OUTCOME, F.lit("inserted"))
    )
    inserted = with_new_ids(
        OrderedGroups.of(new_docs, [], ["customer_id"]),
        "doc_id",
        get_max_id(docs, "doc_id"),
    )
    merged = existing.unionByName(inserted, allowMissingColumns=True).select(
        *docs.columns, OUTCOME
    )

    draft = Destination(spark, output_dir).draft()
    written = draft.write("customer_docs", merged, remarks=[OUTCOME])
    draft.publish()
    return written
