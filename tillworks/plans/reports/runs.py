"""Entry points that generate several reports in one run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.model.schemas import SALES_TABLES, SCHEMAS
from tillworks.operators.joins import union_tagged
from tillworks.operators.profiling import row_counts
from tillworks.operators.ranking import top_k
from tillworks.plans.profiles import exact
from tillworks.plans.reports import sales
from tillworks.runtime.scratch import materialize
from tillworks.runtime.threads import run_in_parallel
from tillworks.sources.destination import Destination
from tillworks.sources.formats import read_csv_by_name
from tillworks.sources.tables import Source, open_tables, select_tables

ANALYSIS_REPORTS = (
    sales.monthly_revenue_growth,
    sales.best_worst_sellers,
    exact.profile_completeness,
    exact.profile_numeric,
    exact.profile_frequencies,
)


def analysis_report_run(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly growth, best and worst sellers and the three purchase line profiles as one snapshot.

    All five reports are replaced atomically. Returns each `report` with its `row_count`.
    """
    tables = open_tables(spark, data)
    draft = Destination(spark, output_dir).draft()
    run_in_parallel(
        spark,
        lambda report: draft.write(report.__name__, report(spark, tables)),
        ANALYSIS_REPORTS,
    )
    published_reports = select_tables(
        draft.publish(), [report.__name__ for report in ANALYSIS_REPORTS]
    )
    return row_counts(published_reports).withColumnRenamed("table_name", "report")


def csv_sales_reports(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    bottom_n_stores: int = 15,
) -> DataFrame:
    """Export the sales tables as CSV and compute four reports using only the exported files.

    Returns a `figure` per `report` and `label`: 'reach' and 'volume' by product name, 'ticket' for
    the stores with the lowest average ticket, and 'season' by month of year.
    """
    table_names = ("products", *SALES_TABLES)
    exported = Destination(spark, output_dir).replace(
        select_tables(open_tables(spark, data), table_names), "csv", export=True
    )
    tables = {
        name: read_csv_by_name(spark, exported.paths(name), SCHEMAS[name])
        for name in table_names
    }
    # Three reports read the lines, so materialize them to parse the CSV only once.
    tables["purchase_lines"] = materialize(tables["purchase_lines"])
    # Empty strings are read back from CSV as null, which is not a valid metric label.
    tables["products"] = tables["products"].where(all_not_null("product_name"))
    tables["store_customers"] = tables["store_customers"].where(
        all_not_null("store_id")
    )

    lowest_ticket_stores = top_k(
        sales.compute_store_ticket_stats(tables),
        ["average_ticket", "store_id"],
        bottom_n_stores,
    )
    reports = {
        "reach": _select_labeled_metric(
            sales.widest_reach(spark, tables), "product_name", "listings"
        ),
        "ticket": _select_labeled_metric(
            lowest_ticket_stores, "store_id", "average_ticket"
        ),
        "volume": _select_labeled_metric(
            sales.top_by_volume(spark, tables), "product_name", "total_kg"
        ),
        "season": _select_labeled_metric(
            sales.seasonality(spark, tables), "month_of_year", "purchase_count"
        ),
    }
    return union_tagged(reports, "report")


def _select_labeled_metric(
    report: DataFrame, label_col: str, metric_col: str
) -> DataFrame:
    return report.select(
        F.col(label_col).alias("label"),
        F.col(metric_col).cast("decimal(38,3)").alias("figure"),
    )
