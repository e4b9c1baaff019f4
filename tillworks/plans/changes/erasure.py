"""Customer data erasure across the relational tables, the documents and the cache command log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import cache_key
from tillworks.model.schemas import PERSON_KEY
from tillworks.model.views import Tables
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join, mark_matches, union_all
from tillworks.runtime.scratch import materialize
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables

RECEIPTS = "erasure_receipts"


def customer_erasure(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Erase the requested customers from the tables, documents and cache log, and return a receipt for each.

    `requests` is the path to a Parquet table of `customer_id` values (default: `erasure_requests.parquet` in `data`).
    """
    customer_ids = spark.read.parquet(requests or f"{data}/erasure_requests.parquet")
    return erase_customers(
        open_tables(spark, data), customer_ids, Destination(spark, output_dir)
    )


def erase_customers(
    tables: Tables, requests: DataFrame, destination: Destination
) -> DataFrame:
    """Publish six tables without the requested customers as one version, and return the receipts.

    Erasing a customer also deletes their purchases and purchase lines, the documents matching their store
    and non-empty identity number, all commands on their cached record, and their address unless it is
    still referenced. Unknown ids are ignored, so the job can safely be rerun on its own output. Receipt
    counts include duplicate rows, and rows shared by several customers are counted for each of them.

    The input and earlier versions of the destination are left for the retention policy to delete.
    """
    customers = tables["store_customers"]
    requested_ids = requests.select("customer_id").distinct()
    erasure_keys = materialize(
        customers.join(requested_ids, "customer_id", "semi").select(
            "customer_id",
            "address_id",
            "store_id",
            F.nullif("document_no", F.lit("")).alias("document_no"),
            cache_key("customer", "customer_id").alias("entry_key"),
        )
    )
    remaining = {"store_customers": customers.join(erasure_keys, "customer_id", "anti")}
    receipts = erasure_keys

    def delete_matching(table_name: str, keys_df: DataFrame, *on: str) -> DataFrame:
        """Store the table's unmatched rows in `remaining` and return the matched rows joined to `keys_df`."""
        colocated = Colocated.by(tables[table_name], on)
        remaining[table_name] = colocated.join(keys_df.select(*on), "anti").rows()
        return colocated.join(keys_df).rows()

    purchases = delete_matching(
        "purchases", erasure_keys.select("customer_id"), "customer_id"
    )
    purchases = materialize(purchases.groupBy("purchase_id", "customer_id").count())
    lines = delete_matching("purchase_lines", purchases, "purchase_id")
    documents = delete_matching(
        "customer_docs", erasure_keys.select(*PERSON_KEY).distinct(), *PERSON_KEY
    )
    commands = delete_matching(
        "kv_commands", erasure_keys.select("entry_key"), "entry_key"
    )
    removed_counts = {
        "purchases_removed": purchases.groupBy("customer_id").sum("count"),
        "lines_removed": lines.groupBy("customer_id").count(),
        "documents_removed": documents.groupBy(*PERSON_KEY).count(),
        "commands_removed": commands.groupBy("entry_key").count(),
    }
    for count_col, counts in removed_counts.items():
        *join_keys, _ = counts.columns
        receipts = lookup_join(receipts, counts.toDF(*join_keys, count_col), join_keys)

    referenced_addresses = union_all(
        df.select("address_id")
        for df in (remaining["store_customers"], tables["stores"])
    )
    addresses_to_delete = (
        tables["addresses"]
        .select("address_id")
        .join(erasure_keys, "address_id", "semi")
    )
    addresses_to_delete = materialize(
        addresses_to_delete.join(referenced_addresses.distinct(), "address_id", "anti")
    )
    remaining["addresses"] = tables["addresses"].join(
        addresses_to_delete, "address_id", "anti"
    )
    receipts = mark_matches(
        receipts, addresses_to_delete, ["address_id"], "address_removed"
    )
    receipts = receipts.select(
        "customer_id", *removed_counts, "address_removed"
    ).fillna(0)
    return destination.replace({**remaining, RECEIPTS: receipts})[RECEIPTS]
