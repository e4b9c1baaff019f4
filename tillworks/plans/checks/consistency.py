"""Cross-table consistency checks that cannot be expressed as a single constraint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import to_calendar_date
from tillworks.model import views
from tillworks.model.constraints import ADDRESS_STREET_FK
from tillworks.model.schemas import DRY, FILLED, PRODUCT_KEY
from tillworks.operators import integrity
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join, union_tagged
from tillworks.sources.tables import Source, open_tables


def check_subtypes(spark: SparkSession, data: Source) -> DataFrame:
    """Find products that have neither the dry nor the filled subtype, or have both."""
    tables = open_tables(spark, data)
    subtype_flags = (
        tables["product_subtypes"]
        .where(F.col("subtype").isin(DRY, FILLED))
        .groupBy(*PRODUCT_KEY)
        .agg(
            (
                F.bool_or(F.col("subtype") == DRY)
                & F.bool_or(F.col("subtype") == FILLED)
            ).alias("in_both")
        )
    )
    return (
        tables["products"]
        .join(subtype_flags, list(PRODUCT_KEY), "left")
        .where("in_both IS NOT FALSE")
        .select(
            *PRODUCT_KEY,
            "kind",
            F.when(F.col("in_both"), "both").otherwise("neither").alias("problem")
        )
    )


def check_line_store(spark: SparkSession, data: Source) -> DataFrame:
    """Find purchases with lines from a store other than the customer's."""
    return (
        _find_cross_store_lines(open_tables(spark, data))
        .groupBy(
            "purchase_id", F.col("store_id").alias("line_store_id"), "customer_store_id"
        )
        .agg(F.count("*").alias("line_count"))
    )


def _find_cross_store_lines(tables: views.Tables) -> DataFrame:
    """Return distinct purchase lines whose store differs from the customer's, adding `customer_store_id`."""
    customer_stores = views.purchases_with_store(tables).selectExpr(
        "purchase_id", "store_id AS customer_store_id"
    )
    lines = (
        Colocated.by(tables["purchase_lines"], ["purchase_id"])
        .join(customer_stores)
        .rows()
    )
    return lines.where("store_id <> customer_store_id").distinct()


def check_empty_purchases(spark: SparkSession, data: Source) -> DataFrame:
    """Find purchases that have no lines."""
    tables = open_tables(spark, data)
    purchases = views.deduplicate_purchases(
        tables["purchases"], "customer_id", "purchased_at"
    )
    line_counts = integrity.with_reference_counts(
        purchases, ["purchase_id"], {"lines": tables["purchase_lines"]}
    )
    return line_counts.where("lines = 0").drop("lines")


def check_purchase_before_opening(spark: SparkSession, data: Source) -> DataFrame:
    """Find purchases dated before the opening date of the customer's store."""
    tables = open_tables(spark, data)
    return before_opening(
        views.purchases_with_store(tables, "purchased_at"), tables["stores"]
    )


def before_opening(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Return purchases dated before their store opened. `purchases` must include the customer's `store_id`."""
    return (
        lookup_join(purchases, stores, ["store_id"], "inner")
        .where(to_calendar_date("purchased_at") < F.col("opened_on"))
        .select("purchase_id", "store_id", "purchased_at", "opened_on")
    )


def check_unowned_addresses(spark: SparkSession, data: Source) -> DataFrame:
    """Find addresses that are not referenced by any store or customer."""
    return filter_unowned_addresses(
        find_address_owner_violations(open_tables(spark, data))
    )


def check_shared_addresses(spark: SparkSession, data: Source) -> DataFrame:
    """Find addresses with more than one owner among stores and customers."""
    return shared(find_address_owner_violations(open_tables(spark, data)))


def check_geography(spark: SparkSession, data: Source) -> DataFrame:
    """Find streets without a district and addresses without a street."""
    tables = open_tables(spark, data)
    orphan_streets = tables["streets"].where("district_name IS NULL")
    orphan_addresses = integrity.find_orphans(
        tables["addresses"], tables["streets"], ADDRESS_STREET_FK
    )
    orphans_by_level = {
        "street": orphan_streets.selectExpr(
            "street_id AS node_id", "district_id AS parent_id"
        ),
        "address": orphan_addresses.selectExpr(
            "address_id AS node_id", "street_id AS parent_id"
        ),
    }
    return union_tagged(orphans_by_level, "level_name")


def find_address_owner_violations(tables: views.Tables) -> DataFrame:
    """Return addresses that do not have exactly one owner, with their `store_count` and `customer_count`."""
    owners = {
        "store_count": tables["stores"],
        "customer_count": tables["store_customers"],
    }
    owner_counts = integrity.with_reference_counts(
        tables["addresses"], ["address_id"], owners
    )
    return owner_counts.where("store_count + customer_count <> 1")


def filter_unowned_addresses(violations: DataFrame) -> DataFrame:
    """Filter the output of `find_address_owner_violations` to addresses with no owner."""
    return violations.where("store_count + customer_count = 0").drop(
        "store_count", "customer_count"
    )


def shared(violations: DataFrame) -> DataFrame:
    """Filter the output of `find_address_owner_violations` to addresses with multiple owners."""
    return violations.where("store_count + customer_count > 1").select(
        "address_id", "store_count", "customer_count"
    )
