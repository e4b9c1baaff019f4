"""Delete jobs that apply foreign key ON DELETE actions. The input is never modified."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import key_text
from tillworks.model.constraints import INGREDIENTS_PER_FILLING_CAP, build_constraints
from tillworks.operators import deletes
from tillworks.operators.integrity import find_oversized_groups
from tillworks.operators.joins import union_all
from tillworks.operators.profiling import row_counts_by_stage
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables, select_tables

OLD_STORES_OPENED_BEFORE = date(2010, 1, 1)


def delete_cascade(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    opened_before: date = OLD_STORES_OPENED_BEFORE,
) -> DataFrame:
    """Delete stores opened before `opened_before` and cascade the delete to their dependent rows.

    Publishes the remaining rows of each affected table and returns the row counts. Rows that
    would block the delete are reported by `delete_restrict`.
    """
    tables = open_tables(spark, data)
    remaining = deletes.cascade_delete(
        tables, build_constraints(), "stores", F.col("opened_on") < opened_before
    ).remaining
    published = Destination(spark, output_dir).replace(remaining)
    stages = {
        "rows_before": select_tables(tables, remaining),
        "rows_after": select_tables(published, remaining),
    }
    return row_counts_by_stage(stages).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def delete_restrict(
    spark: SparkSession,
    data: Source,
    district: str = "Quintalba",
    opened_before: date = OLD_STORES_OPENED_BEFORE,
) -> DataFrame:
    """Report the rows that would block four proposed deletes, without deleting anything.

    The requests are evaluated independently. They target a district's streets, addresses with an invalid
    door number, fillings with too many ingredients, and the oldest stores with their dependent rows.
    """
    tables = open_tables(spark, data)
    constraints = build_constraints()
    oversized_fillings = find_oversized_groups(
        tables["recipe_lines"], ["filling_id"], INGREDIENTS_PER_FILLING_CAP.limit
    )
    requests = {
        "district": ("streets", F.col("district_name") == district),
        "address": ("addresses", F.col("door_number") <= 0),
        "filling": (
            "recipe_lines",
            F.col("filling_id").isin(oversized_fillings.select("filling_id")),
        ),
        "store": ("stores", F.col("opened_on") < opened_before),
    }
    return union_all(
        blocking_refs.select(
            F.lit(name).alias("request_name"),
            F.lit(child_table).alias("child_table"),
            key_text(fk.columns).alias("parent_key"),
            "blocking_rows",
        )
        for name, request in requests.items()
        for child_table, fk, blocking_refs in deletes.find_blocking_references(
            tables, constraints, deletes.cascade_delete(tables, constraints, *request)
        )
    )


def delete_set_null(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    price_under: Decimal = Decimal(3000),
) -> DataFrame:
    """Delete products priced below `price_under` and set the customer favourites that reference them to null.

    Publishes the remaining products and the updated customers as one version. Returns every
    customer's favourite and whether it was `cleared`.
    """
    tables = open_tables(spark, data)
    constraints = {
        name: build_constraints()[name] for name in ("products", "store_customers")
    }
    deletion = deletes.cascade_delete(
        tables, constraints, "products", F.col("price_per_kg") < price_under
    )
    customers = deletes.apply_set_null(tables, constraints, deletion)["store_customers"]

    draft = Destination(spark, output_dir).draft()
    draft.write_all(deletion.remaining)
    written = draft.write("store_customers", customers, remarks=[deletes.CLEARED])
    draft.publish()
    return written.select("customer_id", "store_id", "favorite_code", deletes.CLEARED)
