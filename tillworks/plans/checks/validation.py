"""The eleven integrity checks that run after every load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.times import to_calendar_date
from tillworks.model.constraints import (
    CUSTOMERS_PER_STORE_CAP,
    CUSTOMER_FAVORITE_FK,
    INGREDIENTS_PER_FILLING_CAP,
)
from tillworks.model.views import Tables
from tillworks.operators import integrity
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join, union_tagged
from tillworks.operators.rules import GroupCap
from tillworks.plans.checks import consistency
from tillworks.runtime.scratch import materialize
from tillworks.runtime.threads import run_in_parallel
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables


def validate_dataset(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Run the eleven integrity checks, then write and count each check's violations.

    Returns `violations` per `check_no`, in the order of `find_violations_by_check`.
    """
    violations = find_violations_by_check(spark, open_tables(spark, data))
    written = Destination(spark, output_dir).replace(violations)
    counts = [
        written[name].agg(F.count("*").alias("violations")) for name in violations
    ]
    return union_tagged(dict(enumerate(counts, 1)), "check_no")


def find_violations_by_check(
    spark: SparkSession, tables: Tables
) -> dict[str, DataFrame]:
    """Return violations keyed by check name. Intermediate results shared between checks are materialized once."""

    def find_cap_violations(cap: GroupCap, table: str) -> DataFrame:
        return integrity.find_oversized_groups(tables[table], cap.columns, cap.limit)

    shared_tasks = [
        _sales_findings,
        lambda tables: materialize(consistency.find_address_owner_violations(tables)),
    ]
    sales_violations, address_violations = run_in_parallel(
        spark, lambda task: task(tables), shared_tasks
    )
    customers = tables["store_customers"].select(
        "customer_id", *CUSTOMER_FAVORITE_FK.columns
    )
    return {
        "overfull_stores": find_cap_violations(
            CUSTOMERS_PER_STORE_CAP, "store_customers"
        ),
        "overfull_fillings": find_cap_violations(
            INGREDIENTS_PER_FILLING_CAP, "recipe_lines"
        ),
        "products_in_both_or_no_lists": consistency.check_subtypes(spark, tables),
        "favorites_not_sold_by_store": integrity.find_orphans(
            customers, tables["products"], CUSTOMER_FAVORITE_FK
        ),
        **sales_violations,
        "unowned_addresses": consistency.filter_unowned_addresses(address_violations),
        "shared_addresses": consistency.shared(address_violations),
        "places_without_parent": consistency.check_geography(spark, tables),
        "invalid_door_numbers": tables["addresses"].where("door_number <= 0"),
    }


def _sales_findings(tables: Tables) -> dict[str, DataFrame]:
    """Run the three sales checks in one pass each over purchases and lines, materializing only the violations."""
    customers = tables["store_customers"].select("customer_id", "store_id")
    customer_stores = lookup_join(
        customers, tables["stores"].select("store_id", "opened_on"), ["store_id"]
    )
    purchases = Colocated.by(tables["purchases"].drop("received_at"), ["customer_id"])
    headers = (
        purchases.distinct()
        .join(
            customer_stores.withColumnRenamed("store_id", "customer_store_id"), "left"
        )
        .rows()
    )

    lines = Colocated.by(tables["purchase_lines"], ["purchase_id"])
    # A purchase with a hot key always has lines, so only non-hot purchases can be empty.
    non_hot_headers = headers if lines.is_hot is None else headers.where(~lines.is_hot)
    joined = lines.step(
        lambda non_hot: non_hot.withColumn("has_line", F.lit(True)).join(
            non_hot_headers, "purchase_id", "right"
        ),
        lambda hot: lines.join(headers).hot.withColumn("has_line", F.lit(True)),
    )
    cross_store_line = F.when(
        F.col("store_id") != F.col("customer_store_id"), F.struct(*lines.usual.columns)
    )
    is_before_opening = to_calendar_date("purchased_at") < F.col("opened_on")
    flagged = joined.rows().select(
        *headers.columns, "has_line", cross_store_line.alias("foreign_line")
    )
    violations = materialize(
        flagged.where(
            ~all_not_null("has_line") | all_not_null("foreign_line") | is_before_opening
        ).distinct()
    )
    date_violations = violations.where(is_before_opening).withColumnRenamed(
        "customer_store_id", "store_id"
    )
    store_violations = violations.where(all_not_null("foreign_line"))
    return {
        "lines_from_other_stores": store_violations.select(
            "foreign_line.*", "customer_store_id"
        ),
        "empty_purchases": violations.where("has_line IS NULL").select(
            "purchase_id", "customer_id", "purchased_at"
        ),
        "purchases_before_opening": date_violations.select(
            "purchase_id", "store_id", "purchased_at", "opened_on"
        ).distinct(),
    }
