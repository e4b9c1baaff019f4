"""Customer segmentation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import is_on_or_before, to_calendar_date
from tillworks.model import views
from tillworks.model.constraints import BUSINESS_DATE
from tillworks.operators import learning
from tillworks.runtime.scratch import materialize
from tillworks.sources.tables import Source, open_tables

RFM_FEATURES = ("purchase_count", "spend", "idle_days")
# Target upper bound on the fraction of variance between buyers that the segments leave unexplained.
UNEXPLAINED_VARIANCE_THRESHOLD = 0.5


def customer_segments(
    spark: SparkSession,
    data: Source,
    segments: int = 4,
    as_of: date = BUSINESS_DATE,
    seed: int = 42,
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM).

    The three features are log-transformed and standardized, then clustered with k-means. Segments are
    numbered from 0 in ascending order of purchase frequency.
    """
    rfm = materialize(_build_rfm_features(open_tables(spark, data), as_of))
    scaled_features = learning.standardize_features(
        rfm, [F.log1p(name) for name in RFM_FEATURES]
    )
    centres = learning.fit_cluster_centres(
        rfm, scaled_features, segments, seed, UNEXPLAINED_VARIANCE_THRESHOLD
    )
    return rfm.withColumn("segment", learning.nearest_centre(scaled_features, centres))


def _build_rfm_features(tables: views.Tables, as_of: date) -> DataFrame:
    paid_lines = tables["purchase_lines"].where("quantity_kg > 0 AND unit_price > 0")
    purchases = tables["purchases"].where(is_on_or_before("purchased_at", as_of))
    return (
        views.purchase_totals(paid_lines, purchases, "customer_id", "purchased_at")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_count"),
            F.sum("ticket").cast("decimal(38,5)").alias("spend"),
            F.datediff(F.lit(as_of), to_calendar_date(F.max("purchased_at"))).alias(
                "idle_days"
            ),
        )
        .join(tables["store_customers"].select("customer_id"), "customer_id")
    )
