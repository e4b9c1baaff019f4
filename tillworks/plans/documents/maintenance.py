"""Migrations that apply several `edits` and publish the collections as a single new snapshot."""

from collections import ChainMap
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.model.schemas import COLLECTIONS
from tillworks.model.views import Tables
from tillworks.operators import documents
from tillworks.plans.documents import edits
from tillworks.plans.documents.rankings import compute_rankings
from tillworks.sources.destination import Destination, Snapshot
from tillworks.sources.tables import (
    FolderCatalog,
    Source,
    open_table,
    open_tables,
    select_tables,
)

# A migration step: the target collection's name and a function that returns the updated collection.
Step = tuple[str, Callable[[SparkSession, Source], DataFrame]]


def product_docs_maintenance(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert a product, append an ingredient, raise filled product prices and delete cheap products."""
    steps = [
        ("product_docs", edits.add_products),
        ("product_docs", edits.add_ingredient),
        ("product_docs", edits.raise_filled_prices),
        ("product_docs", edits.withdraw_cheap_products),
    ]
    return apply_migration(
        spark, data, output_dir, "product maintenance", steps, ["product_docs"]
    )["product_docs"]


def customer_docs_maintenance(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert a customer, update two, delete one, and clear favourites that reference cheap products.

    The price increase only determines which products are below the threshold; products are not written.
    """
    steps = [
        ("customer_docs", _add_new_customer),
        ("customer_docs", edits.set_favorite),
        ("customer_docs", edits.move_customer),
        ("customer_docs", edits.remove_customer),
        ("product_docs", edits.raise_filled_prices),
        ("customer_docs", edits.clear_cheap_favorites),
    ]
    migrated = apply_migration(
        spark, data, output_dir, "customer maintenance", steps, ["customer_docs"]
    )
    return migrated["customer_docs"]


def rankings_after_maintenance(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Raise prices, remove cheap products and references to them, then rank products and fillings.

    Both collections are published atomically, and the rankings are computed from the published data.
    """
    steps = [
        ("product_docs", edits.raise_filled_prices),
        ("customer_docs", edits.clear_cheap_favorites),
        ("product_docs", edits.withdraw_cheap_products),
    ]
    return compute_rankings(
        apply_migration(spark, data, output_dir, "price revision", steps, COLLECTIONS)
    )


def apply_migration(
    spark: SparkSession,
    data: Source,
    output_dir: str | None,
    migration_name: str,
    steps: Sequence[Step],
    output_collections: Sequence[str],
) -> Tables:
    """Apply the steps in order, each to the previous result, and publish `output_collections`.

    Each published collection records `migration_name` in its history, which makes reruns idempotent.
    If the input already has the migration, the collections are published unchanged. Nothing is written
    when a job is rerun in place on its own output.
    """
    source = open_tables(spark, data)
    origin = source.published if isinstance(source, FolderCatalog) else source
    history = {
        name: origin.applied(name) if isinstance(origin, Snapshot) else []
        for name in output_collections
    }
    state = ChainMap({}, source)
    pending = Destination(spark, output_dir).draft()
    if not any(migration_name in applied for applied in history.values()):
        for name, edit in steps:
            state[name] = edit(spark, state)
        history = {
            name: [*applied, migration_name] for name, applied in history.items()
        }
    elif pending.home.root == origin.home.root:
        return source

    pending.write_all(select_tables(state, output_collections))
    for name, applied in history.items():
        pending.mark_applied(name, *applied)
    return pending.publish()


def _add_new_customer(spark: SparkSession, data: Source) -> DataFrame:
    return documents.insert(
        open_table(spark, data, "customer_docs"), [edits.NEW_CUSTOMER]
    )
