"""Jobs for loading documents and cached records into the relational tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.text import cache_key_part, is_cache_key, parse_price
from tillworks.model.constraints import CUSTOMERS_PER_STORE_CAP, TEXT_LIMITS
from tillworks.model.schemas import DRY, FILLED, ID_COUNTERS, PERSON_KEY, PRODUCT_KEY
from tillworks.model.views import Tables
from tillworks.operators import inserts
from tillworks.operators.joins import lookup_join, union_tagged
from tillworks.operators.keyed_state import current_fields
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.rules import ConstraintViolation
from tillworks.runtime.scratch import materialize
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables


def conform_types(spark: SparkSession, data: Source) -> DataFrame:
    """Cast documents to the relational column types, flagging overflow, invalid dates and overlong strings."""
    tables = open_tables(spark, data)
    target_types = {"price_per_kg": "decimal(10,2)", "birth_date": "date"}
    collections = {
        "customer_docs": tables["customer_docs"].withColumn(
            "price_per_kg", F.lit(None).cast("double")
        ),
        "product_docs": tables["product_docs"].withColumn(
            "birth_date", F.lit(None).cast("string")
        ),
    }
    conformed = {
        name: inserts.cast_and_validate(docs, target_types, TEXT_LIMITS).select(
            "doc_id", *target_types, "bad_fields"
        )
        for name, docs in collections.items()
    }
    return union_tagged(conformed, "source_table")


def admit_with_cap(
    spark: SparkSession,
    data: Source,
    limit: int = CUSTOMERS_PER_STORE_CAP.limit,
    strict: bool = False,
) -> DataFrame:
    """Flag which incoming customer documents fit within their store's limit, in `doc_id` order.

    With `strict`, the batch is all-or-nothing: any document over the limit raises `ConstraintViolation`.
    """
    tables = open_tables(spark, data)
    candidates = (
        _new_customers(tables)
        .where(all_not_null("store_id"))
        .select("doc_id", "store_id")
    )
    ordered_candidates = OrderedGroups.of(
        materialize(candidates), ["store_id"], ["doc_id"]
    )
    decisions = inserts.with_cap_admission(
        ordered_candidates, tables["store_customers"], limit
    )
    if strict and (rejected_row := decisions.where("NOT admitted").first()):
        raise ConstraintViolation(
            f"Store {rejected_row.store_id!r} would have more than {limit} customers"
        )
    return decisions


def assign_surrogate_keys(spark: SparkSession, data: Source) -> DataFrame:
    """Assign consecutive ids to incoming customer documents, starting after the current maximum.

    In a loaded database, ids that the id counter has reserved for quarantined rows are also skipped.
    """
    tables = open_tables(spark, data)
    max_id = inserts.get_max_id(tables["store_customers"], "customer_id")
    if ID_COUNTERS in tables:
        counter = tables[ID_COUNTERS].where("column_name = 'customer_id'")
        max_id = max(max_id, inserts.get_max_id(counter, "next_id") - 1)
    new_docs = materialize(_new_customers(tables).select("doc_id"))
    return inserts.with_new_ids(
        OrderedGroups.of(new_docs, [], ["doc_id"]), "customer_id", max_id
    )


def product_upsert(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert cached product changes, such as new prices, into the product table.

    A malformed price or unknown kind is ignored, and an unknown product is inserted only if its
    record is complete. Publishes `products` and returns it with each row's `outcome`.
    """
    tables = open_tables(spark, data)
    merged = inserts.upsert_fields(
        tables["products"], _cached_products(tables["kv_commands"]), PRODUCT_KEY
    )
    draft = Destination(spark, output_dir).draft()
    written = draft.write("products", merged, remarks=[inserts.OUTCOME])
    draft.publish()
    return written


def _new_customers(tables: Tables) -> DataFrame:
    existing_keys = tables["store_customers"].select(*PERSON_KEY).distinct()
    return lookup_join(tables["customer_docs"], existing_keys, PERSON_KEY, "anti")


def _cached_products(log: DataFrame) -> DataFrame:
    def pivot_field(name: str, value: Column) -> Column:
        return F.max(F.when(F.col("field_name") == name, value)).alias(name)

    payload = F.col("payload")
    key_cols = [
        cache_key_part("entry_key", position).alias(name)
        for position, name in enumerate(PRODUCT_KEY, 1)
    ]
    return (
        current_fields(
            log.where(is_cache_key("entry_key", "product", len(PRODUCT_KEY)))
        )
        .groupBy(*key_cols)
        .agg(
            pivot_field("product_name", payload),
            pivot_field("price_per_kg", parse_price(payload)),
            pivot_field("kind", F.when(payload.isin(DRY, FILLED), payload)),
        )
    )
