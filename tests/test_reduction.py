"""Tests for rankings that avoid materialization and joins that avoid shuffling unmatched rows."""

import pytest

from tests.support.plans import get_final_plan, measure_execution
from tests.support.results import collect_sorted_tuples
from tests.support.tables import make_df
from tillworks.operators import reduction
from tillworks.operators.integrity import is_valid, with_failed_rules
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import with_count_rank, with_dense_rank
from tillworks.operators.rules import ForeignKey, Unique
from tillworks.plans.documents.rankings import favorite_ranking, filling_ranking
from tillworks.plans.reports.sales import widest_reach
from tillworks.runtime.session import overridden


@pytest.mark.parametrize("job", [favorite_ranking, filling_ranking, widest_reach])
def test_ranking_is_lazy_and_scans_each_table_once(
    either_spark, tiny_data, tmp_path, job
):
    assert (
        measure_execution(
            either_spark, tmp_path, lambda: job(either_spark, tiny_data)
        ).rows_read
        == 0
    )
    (second_run_dir := tmp_path / "second").mkdir()
    tables = (
        ["products", "purchase_lines"]
        if job is widest_reach
        else ["customer_docs", "product_docs"]
    )
    total_rows = sum(
        either_spark.read.parquet(f"{tiny_data}/{name}.parquet").count()
        for name in tables
    )
    assert (
        measure_execution(
            either_spark, second_run_dir, job(either_spark, tiny_data).collect
        ).rows_read
        == total_rows
    )
    assert "ReusedExchange" in get_final_plan(job(either_spark, tiny_data))


@pytest.mark.parametrize("keys", [[], ["team"]])
def test_count_rank_matches_dense_rank(either_spark, keys):
    teams = ["a", "b", None]
    df = make_df(
        either_spark,
        "team string, n long",
        [(teams[n % 3], n * n % 17 or None) for n in range(60)],
    )
    assert collect_sorted_tuples(
        with_count_rank(df, "n", keys)
    ) == collect_sorted_tuples(with_dense_rank(df, "n", keys))


@pytest.mark.parametrize(
    "broadcast_bytes, filter_words",
    [(reduction.MAX_BROADCAST_BYTES, 1), (0, 1), (0, 4096)],
)
def test_bloom_filtered_lookup_is_exact_even_when_filter_is_saturated(
    spark, monkeypatch, broadcast_bytes, filter_words
):
    monkeypatch.setattr(reduction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(reduction, "FILTER_WORDS", filter_words)
    df = spark.range(900).selectExpr(
        "nullif(int(id % 300), 0) AS a", "string(id % 7) AS b", "id"
    )
    single_key_df = spark.range(0, 600, 4).selectExpr("id AS a", "id * 2 AS twice")
    composite_key_df = spark.range(40).selectExpr(
        "id * 9 AS id", "string(id % 7) AS b", "true AS marked"
    )
    actual_df = reduction.bloom_filtered_lookup(
        df, {("a",): single_key_df, ("id", "b"): composite_key_df}
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        lookup_join(
            lookup_join(df, single_key_df, ["a"]), composite_key_df, ["id", "b"]
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [0, reduction.MAX_BROADCAST_BYTES])
def test_load_shuffles_valid_rows_once(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(reduction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    lines_df = spark.range(0, 40_000, 1, 2).selectExpr("id", "id % 500 AS product")
    parents = {"products": spark.range(495).selectExpr("id AS product")}
    rules = [
        Unique("line", ("id",), primary=True),
        ForeignKey(("product",), "products"),
    ]

    def load():
        with_failed_rules(lines_df, rules, parents, drop_copies=True).write.parquet(
            str(tmp_path / "judged")
        )

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_execution(spark, tmp_path, load).rows_shuffled < 1.1 * 40_000
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "judged"))
        .groupBy(is_valid().alias("valid"))
        .count()
    ) == [
        (False, 400),
        (True, 39_600),
    ]
