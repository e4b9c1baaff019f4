"""Tests that the task count scales with table size, so the data per task stays bounded."""

import pytest

from tests.support.plans import measure_execution
from tillworks.jobs import all_jobs
from tillworks.model.constraints import BUSINESS_DATE
from tillworks.model.schemas import PRODUCT_KEY
from tillworks.operators import reduction
from tillworks.operators.colocation import Colocated
from tillworks.operators.integrity import with_failed_rules
from tillworks.operators.rules import ForeignKey, Unique
from tillworks.plans.loads.atomic import LoadCounts, key_rules, load_atomically
from tillworks.plans.loads.bootstrap import all_rules
from tillworks.plans.loads.screening import sales_load, validate_and_quarantine
from tillworks.plans.marts.sales import sales_fact_build
from tillworks.runtime import session
from tillworks.sources.destination import Destination
from tillworks.sources.tables import open_table, open_tables

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
JOBS = [
    "check_foreign_keys",
    "database_bootstrap",
    "normalized_export",
    "favorite_prediction",
    "production_queue_feed",
    "favorite_vs_bought",
    "check_unique_keys",
    "dataset_load_atomic",
    "top_by_volume",
    "sales_load",
    "price_history_build",
    "ingredient_demand",
    "largest_baskets",
    "purchases_by_size",
    "incremental_monthly_revenue",
    "daily_kilos_refresh",
    "basket_pairs",
]
# Global row numbering is only partitioned above these thresholds, so scale them down with the other sizes.
SKEW_CONFIG_BY_JOB = {
    "purchases_by_size": {
        "spark.sql.autoBroadcastJoinThreshold": "10k",
        session.HOT_KEY_ROWS_SETTING: "50",
    }
}


@pytest.mark.parametrize("name", JOBS)
def test_no_task_fetches_most_of_a_large_table(
    spark, sample_data, tmp_path, monkeypatch, name
):
    # Scale the size thresholds from MB to KB so the sample is treated as a large table.
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 20 << 10)
    monkeypatch.setitem(session.TASK_SIZE_SETTINGS, ADVISORY_SIZE, "16k")
    new_spark = spark.newSession()
    new_spark.conf.set("spark.sql.shuffle.partitions", "1")
    new_spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    for setting, value in SKEW_CONFIG_BY_JOB.get(name, {}).items():
        new_spark.conf.set(setting, value)
    metrics = measure_execution(
        new_spark, tmp_path, lambda: all_jobs()[name](new_spark, sample_data).toArrow()
    )
    assert (
        metrics.most_fetched_by_one_task
        < open_table(new_spark, sample_data, "purchase_lines").count() / 3
    )


def measure_max_task_share(spark, data_dir, monkeypatch, job_name, sales=100_000):
    """Run a job on sales of a single store and product, and return the largest fraction fetched by one task."""
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 32 << 10)
    monkeypatch.setitem(session.TASK_SIZE_SETTINGS, ADVISORY_SIZE, "16k")
    lines_df = spark.range(sales).selectExpr(
        "xxhash64(id) AS purchase_id",
        "'ST-0000001' AS store_id",
        "'N001' AS product_code",
        "CAST(1 AS DECIMAL(10, 3)) AS quantity_kg",
        "CAST(2 AS DECIMAL(10, 2)) AS unit_price",
    )
    lines_df.write.parquet(f"{data_dir}/purchase_lines.parquet")
    new_spark = spark.newSession()
    new_spark.conf.set("spark.sql.shuffle.partitions", "1")
    new_spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    new_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    new_spark.conf.set(session.HOT_KEY_ROWS_SETTING, "500")
    metrics = measure_execution(
        new_spark,
        data_dir,
        lambda: all_jobs()[job_name](new_spark, str(data_dir)).toArrow(),
    )
    return metrics.most_fetched_by_one_task / sales


def test_queue_partitioning_scales_with_table_size(spark, tmp_path, monkeypatch):
    assert (
        measure_max_task_share(spark, tmp_path, monkeypatch, "production_queue_feed")
        < 1 / 6
    )


def test_row_numbering_partitioning_scales_with_table_size(
    spark, tmp_path, monkeypatch
):
    assert (
        measure_max_task_share(spark, tmp_path, monkeypatch, "purchases_by_size")
        < 1 / 6
    )


def test_sales_history_partitioning_scales_with_table_size(
    spark, tmp_path, monkeypatch
):
    start = "TIMESTAMP_NTZ '2026-01-01 00:00:00'"
    purchase_exprs = [
        "xxhash64(id) AS purchase_id",
        f"timestampadd(SECOND, id, {start}) AS purchased_at",
    ]
    spark.range(100_000).selectExpr(*purchase_exprs).write.parquet(
        f"{tmp_path}/purchases.parquet"
    )
    price_exprs = [
        "'price:ST-0000001:N001' AS entry_key",
        "'SET' AS op",
        "'2.00' AS payload",
        f"{start} AS issued_at",
    ]
    spark.range(1).selectExpr("id AS seq", *price_exprs).write.parquet(
        f"{tmp_path}/kv_commands.parquet"
    )
    assert (
        measure_max_task_share(
            spark, tmp_path, monkeypatch, "price_history_build", sales=100_000
        )
        < 1 / 6
    )


def test_rows_are_fetched_once_when_violations_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reduction, "MAX_BROADCAST_BYTES", 0)
    new_spark, results = spark.newSession(), []
    new_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # The first 100 rows are duplicated, and one row in 50 has no parent.
    df = new_spark.range(10_100).selectExpr(
        "id % 10000 AS row_id", "id % 50 AS parent_id"
    )
    rules = [
        Unique("row", ("row_id",), primary=True),
        ForeignKey(("parent_id",), "parents"),
    ]
    validated_df = with_failed_rules(
        df,
        rules,
        {"parents": new_spark.range(1, 50).toDF("parent_id")},
        drop_copies=True,
    )
    metrics = measure_execution(
        new_spark, tmp_path, lambda: results.extend(validated_df.collect())
    )
    assert sorted(results) == [
        (n, n % 50, [] if n % 50 else ["parent_id_not_in_parents"])
        for n in range(10_000)
    ]
    assert metrics.rows_fetched == metrics.rows_shuffled < 11_000


@pytest.fixture
def walk_ins(spark, empty_data, tmp_path, monkeypatch):
    """Return a session and tables with 60,000 purchases by unknown customers, half sharing one customer ID."""
    # Scale the size thresholds from MB to KB, and make the orphan customer keys exceed the broadcast limit.
    for setting, size in session.TASK_SIZE_SETTINGS.items():
        monkeypatch.setitem(session.TASK_SIZE_SETTINGS, setting, size.replace("m", "k"))
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 20 << 10)
    monkeypatch.setattr(reduction, "MAX_BROADCAST_BYTES", 0)
    purchases_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "xxhash64(id) AS purchase_id", "id % 2 * id AS customer_id"
    )
    purchases_df.write.parquet(f"{tmp_path}/purchases.parquet")
    new_spark = spark.newSession()
    new_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return new_spark, {
        **open_tables(new_spark, empty_data),
        "purchases": open_table(new_spark, tmp_path, "purchases"),
    }


def test_validation_spreads_skewed_orphan_key_across_tasks(
    walk_ins, tmp_path, output_dir
):
    new_spark, tables = walk_ins
    rules = {"purchases": all_rules(tables, BUSINESS_DATE)["purchases"]}
    draft = Destination(new_spark, output_dir).draft()
    metrics = measure_execution(
        new_spark, tmp_path, lambda: validate_and_quarantine(tables, rules, draft)
    )
    orphans_df = draft["purchases_quarantine"].where(
        "array_contains(failed_rules, 'customer_id_not_in_store_customers')"
    )
    assert (draft["purchases"].count(), orphans_df.count()) == (0, 60_000)
    assert metrics.most_fetched_by_one_task < 60_000 / 6


def test_rejected_atomic_load_spreads_skewed_orphan_key_across_tasks(
    walk_ins, tmp_path, output_dir
):
    new_spark, tables = walk_ins
    rules = key_rules(("store_customers", "purchases"))
    destination = Destination(new_spark, output_dir)
    counts = {}
    metrics = measure_execution(
        new_spark,
        tmp_path,
        lambda: counts.update(load_atomically(tables, rules, destination)),
    )
    assert counts["purchases"] == LoadCounts(rows=60_000, bad_rows=60_000)
    assert not destination.current()
    assert metrics.most_fetched_by_one_task < 60_000 / 6


def test_sales_load_spreads_skewed_orphan_key_across_tasks(
    walk_ins, tmp_path, output_dir
):
    (new_spark, tables), counts = walk_ins, []
    metrics = measure_execution(
        new_spark,
        tmp_path,
        lambda: counts.extend(sales_load(new_spark, tables, output_dir).collect()),
    )
    assert ("purchases", 60_000, 0, 60_000, 0) in counts
    assert metrics.most_fetched_by_one_task < 60_000 / 6


def test_shuffle_partitions_scale_with_table_size_and_user_advisory_size_is_preserved(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 8000)
    new_spark = spark.newSession()
    partition_counts = []
    new_spark.conf.set(ADVISORY_SIZE, "1g")
    for num_rows in (10, 20_000, 200_000):
        spark.range(num_rows).selectExpr("xxhash64(id) AS id").write.parquet(
            f"{tmp_path}/ids_{num_rows}.parquet"
        )
        open_table(new_spark, tmp_path, f"ids_{num_rows}")
        partition_counts.append(new_spark.conf.get(INITIAL_PARTITIONS, None))
    assert partition_counts == [None, "21", "201"]
    assert new_spark.conf.get(ADVISORY_SIZE) == "1g"


def test_lines_join_products_before_header_columns_are_added(
    spark, tiny_data, monkeypatch
):
    columns_by_join_key = {}
    original_join = Colocated.join

    def spy_join(colocated, *args):
        columns_by_join_key[tuple(colocated.keys)] = colocated.usual.columns
        return original_join(colocated, *args)

    monkeypatch.setattr(Colocated, "join", spy_join)
    lines_df = open_table(spark, tiny_data, "purchase_lines")
    assert sales_fact_build(spark, tiny_data).count() == lines_df.distinct().count()
    assert columns_by_join_key[PRODUCT_KEY] == lines_df.columns
