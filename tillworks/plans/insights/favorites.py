"""Favourite product prediction from customer purchase history."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.functions.draws import RowRandom
from tillworks.model import views
from tillworks.model.schemas import FAVORITE_TO_PRODUCT, PRODUCT_KEY
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import mark_matches
from tillworks.operators.learning import with_learned_rate
from tillworks.runtime.scratch import materialize
from tillworks.sources.destination import Destination
from tillworks.sources.tables import Source, open_tables

logger = logging.getLogger(__name__)

# Feature sets, from coarse to fine. Each feature is a boolean or a bin index from 0 to TOP_BAND.
FEATURE_LEVELS = (
    ("times_band", "most_bought"),
    ("times_band", "most_bought", "volume_band", "basket_band"),
)
TOP_BAND = 8
PRIOR_WEIGHT = 50.0


def favorite_prediction(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    held_out_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Train on stated favourites and purchases to predict a favourite product for every buyer.

    The model estimates the probability that a product is the favourite from how often the customer
    bought it, their total purchase volume and the smallest basket containing it. A `held_out_share` of
    customers, sampled deterministically by ID, have their labels excluded from training. Publishes
    `suggestions` and their `accuracy` on the held-out customers, and returns the suggestions.
    """
    is_held_out = all_not_null("stated_code") & RowRandom(seed, "customer_id").chance(
        "held out", held_out_share
    )
    candidates = _build_candidate_features(open_tables(spark, data))
    examples = materialize(
        candidates.withColumn("held_out", is_held_out).withColumn(
            "is_favorite",
            F.when(~F.col("held_out"), F.col("product_code") == F.col("stated_code")),
        )
    )
    purchase_share = F.col("times") / F.col("customer_total")
    scored = with_learned_rate(
        examples, "is_favorite", FEATURE_LEVELS, purchase_share, PRIOR_WEIGHT
    )
    top_product = F.min_by(
        "product_code", F.struct(-F.col("rate"), -F.col("times"), "product_code")
    )
    customer_cols = ["customer_id", "store_id", "stated_code", "held_out"]

    pending = Destination(spark, output_dir).draft()
    suggestions = pending.write(
        "suggestions",
        scored.groupBy(*customer_cols).agg(top_product.alias("predicted_code")),
    )
    accuracy = pending.write("accuracy", held_out_accuracy(suggestions))
    pending.publish()
    logger.info("Favourite suggestions: %s", accuracy.first().asDict())
    return suggestions


def held_out_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return a single row with the number of `held_out_customers` and the `accuracy` of their suggestions."""
    is_correct = (F.col("predicted_code") == F.col("stated_code")).cast("int")
    held_out = suggestions.where("held_out")
    return held_out.agg(
        F.count("*").alias("held_out_customers"), F.avg(is_correct).alias("accuracy")
    )


def _build_candidate_features(tables: views.Tables) -> DataFrame:
    """Build one feature row per customer and product they bought from their own store."""
    lines = tables["purchase_lines"].select("purchase_id", *PRODUCT_KEY)
    purchases = tables["purchases"].where(all_not_null("customer_id"))
    product_lines = views.with_product(lines, tables["products"].select(*PRODUCT_KEY))
    customer_lines = views.join_purchase_lines(
        product_lines, purchases, "customer_id", like=lines
    ).with_totals(basket_size=F.count("*"))
    customers = mark_matches(
        tables["store_customers"], tables["products"], FAVORITE_TO_PRODUCT, "sold_here"
    )
    stated_code = F.when(F.col("sold_here"), F.col("favorite_code")).alias(
        "stated_code"
    )
    purchase_stats = (
        Colocated.by(customer_lines.rows(), ["customer_id"], like=purchases)
        .join(
            customers.select(
                "customer_id", F.col("store_id").alias("own_store_id"), stated_code
            )
        )
        .where("store_id = own_store_id")
        .aggregate(
            F.count("*").alias("times"),
            _band(F.min("basket_size")).alias("basket_band"),
            also_by=[*PRODUCT_KEY, "stated_code"],
        )
        .with_totals(customer_total=F.sum("times"), customer_top=F.max("times"))
    )
    features = {
        "times_band": _band(F.col("times")),
        "volume_band": _band(F.log2("customer_total")),
        "most_bought": F.col("times") == F.col("customer_top"),
    }
    return purchase_stats.rows().withColumns(features).drop("customer_top")


def _band(value: Column) -> Column:
    return F.least(F.floor(value), F.lit(TOP_BAND))
