"""CSV and JSON exports for exchanging tables with other systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.model.constraints import BUSINESS_DATE
from tillworks.model.schemas import COLLECTIONS, DRY, PRODUCT_KEY, RELATIONAL_TABLES
from tillworks.model.views import Tables, filled_listings
from tillworks.operators.integrity import FAILED_RULES
from tillworks.operators.joins import union_tagged
from tillworks.operators.profiling import row_counts, row_counts_by_stage
from tillworks.plans.loads.bootstrap import all_rules
from tillworks.plans.loads.screening import quarantine_of, validate_and_quarantine
from tillworks.runtime.scratch import create_scratch_folder
from tillworks.sources.destination import Destination, Snapshot
from tillworks.sources.formats import infer_column_types, read_csv_text
from tillworks.sources.tables import Source, open_tables, select_tables


class ExportRowCountMismatch(Exception):
    """Raised when exported and source row counts differ. Nothing is published."""


def dataset_csv_export(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    returned_table: str = "store_customers",
) -> DataFrame:
    """Export every relational table as CSV with a header, and return `returned_table` read back from the export.

    All values round-trip except empty strings, which are read back as null.
    """
    tables = select_tables(open_tables(spark, data), RELATIONAL_TABLES)
    return export_with_validation(tables, Destination(spark, output_dir), "csv")[
        returned_table
    ]


def normalized_export(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    file_format: str = "csv",
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Export the dataset as thirteen fully normalized tables for loading into a relational database.

    Districts, fillings, ingredients, dry products and filled products are split into separate tables.
    Duplicates are dropped, and rows that violate any constraint are written to `<table>_quarantine`.
    Returns the row count of each table and quarantine table, read back from the export.
    """
    raw_tables = open_tables(spark, data)
    staging = Destination(spark, create_scratch_folder(spark)).draft()
    validate_and_quarantine(raw_tables, all_rules(raw_tables, as_of), staging)
    tables = select_tables(staging, RELATIONAL_TABLES)
    streets = tables["streets"]
    recipes = tables["recipe_lines"]
    tables |= {
        "districts": streets.select(
            "district_id", "district_name", "postal_code"
        ).distinct(),
        "streets": streets.drop("district_name", "postal_code"),
        "fillings": recipes.select("filling_id", "filling_name").distinct(),
        "ingredients": recipes.select("ingredient_id", "ingredient_name").distinct(),
        "recipe_lines": recipes.drop("filling_name", "ingredient_name"),
        "dry_products": tables["product_subtypes"]
        .where(F.col("subtype") == DRY)
        .select(*PRODUCT_KEY),
        "filled_products": filled_listings(tables),
    }
    del tables["product_subtypes"]
    failure_reasons = F.array_join(FAILED_RULES, " ")
    tables |= {
        name: staging[name].withColumn(FAILED_RULES, failure_reasons)
        for name in map(quarantine_of, RELATIONAL_TABLES)
    }
    return row_counts(
        select_tables(
            export_with_validation(tables, Destination(spark, output_dir), file_format),
            tables,
        )
    )


def document_collections_load(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Overwrite both document collections as JSON Lines, and return the products read back from the export.

    Missing fields are omitted from the files at every nesting level.
    """
    collections = select_tables(open_tables(spark, data), COLLECTIONS)
    return export_with_validation(collections, Destination(spark, output_dir), "json")[
        "product_docs"
    ]


def csv_infer_types(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Export customers, products and purchase lines as CSV, and infer column types from the files.

    The result shows the types a consumer would infer without the schema.
    """
    tables = select_tables(
        open_tables(spark, data), ["store_customers", "products", "purchase_lines"]
    )
    exported = Destination(spark, output_dir).replace(tables, "csv", export=True)
    inferred_types = {
        name: infer_column_types(read_csv_text(spark, exported.paths(name)))
        for name in tables
    }
    return union_tagged(inferred_types, "table_name")


def export_with_validation(
    tables: Tables, destination: Destination, file_format: str
) -> Snapshot:
    """Write the tables, read them back, and publish them only if all row counts match the source."""
    draft = destination.draft()
    draft.write_all(tables, file_format, export=True)
    counts = row_counts_by_stage(
        {"in_table": tables, "in_files": select_tables(draft, tables)}
    )
    if mismatches := counts.where("in_table <> in_files").collect():
        raise ExportRowCountMismatch(
            f"Row counts differ: {[row.asDict() for row in mismatches]}"
        )
    return draft.publish()
