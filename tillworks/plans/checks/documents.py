"""Validation of the two document collections, which have no database-enforced schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import parse_date
from tillworks.model.constraints import INGREDIENTS_PER_FILLING_CAP
from tillworks.model.schemas import DRY, FILLED, PRODUCT_KEY
from tillworks.model.views import Tables
from tillworks.operators.designs import DocumentSpec, find_spec_violations
from tillworks.operators.joins import union_tagged
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables

FINDINGS = "document_findings"


def validate_documents(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate both document collections against their specs, and write one finding per field and problem.

    A field is 'missing' if it is required but absent; only filled products require a filling, and an empty
    string counts as present. 'invalid' marks an unknown kind, an invalid date, a filling on a dry product, or
    a recipe with zero or too many ingredients. 'unknown' marks a nonexistent store, or a favourite that is not
    among the store's product documents. 'repeated' marks a duplicate identity number across all stores, or a
    duplicate product code within a store.
    """
    tables = open_tables(spark, data)
    violations = {
        name: find_spec_violations(tables[name], spec)
        for name, spec in build_collection_specs(tables).items()
    }
    return Destination(spark, output_dir).replace(
        {FINDINGS: union_tagged(violations, "collection")}
    )[FINDINGS]


def build_collection_specs(tables: Tables) -> dict[str, DocumentSpec]:
    """Build the validation spec for each collection."""
    kind = F.col("kind")
    store_reference = {("store_id",): tables["stores"].select("store_id")}
    return {
        "customer_docs": DocumentSpec(
            required_when=dict.fromkeys(
                ["phone", "birth_date", "favorite_code"], F.lit(False)
            ),
            invalid_when={"birth_date": parse_date("birth_date").isNull()},
            references={
                **store_reference,
                ("store_id", "favorite_code"): tables["product_docs"].select(
                    *PRODUCT_KEY
                ),
            },
            unique=[("document_no",)],
        ),
        "product_docs": DocumentSpec(
            required_when={"filling": kind == FILLED},
            invalid_when={
                "kind": ~kind.isin(DRY, FILLED),
                "filling": kind == DRY,
                "filling.ingredients": ~F.size("filling.ingredients").between(
                    1, INGREDIENTS_PER_FILLING_CAP.limit
                ),
            },
            references=store_reference,
            unique=[PRODUCT_KEY],
        ),
    }
