"""Forecasting the chain's daily purchases.

Spark aggregates purchases into daily counts. The model is fitted on the driver to that time series,
whose length depends on the date range and not on the size of the chain.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.times import to_calendar_date, in_date_range
from tillworks.model.constraints import BUSINESS_DATE
from tillworks.model.views import deduplicate_purchases
from tillworks.sources.tables import Source, open_table

DAYS_IN_YEAR = 365.25
MAX_HARMONICS = 3
NEWTON_STEPS = 30
# L2 regularization keeps the coefficients finite when, for example, a weekday has no purchases.
RIDGE = 0.01


def purchase_forecast(
    spark: SparkSession,
    data: Source,
    learn_from: date = date(2024, 6, 9),
    learn_until: date = date(2026, 2, 28),
    forecast_until: date = BUSINESS_DATE,
) -> DataFrame:
    """Fit the chain's weekly and yearly seasonality and forecast daily purchases.

    Returns one row per day after `learn_until` with the `forecast`, the `actual` count and a `baseline`,
    which is the mean for that weekday over the training period.
    """
    if not learn_from + timedelta(days=6) <= learn_until < forecast_until:
        raise ValueError(
            "Learning needs a week or more, and must end before the forecast does"
        )
    in_period = in_date_range("purchased_at", learn_from, forecast_until)
    purchases = deduplicate_purchases(
        open_table(spark, data, "purchases").where(in_period), "purchased_at"
    )
    counts_by_date = dict(
        purchases.groupBy(to_calendar_date("purchased_at")).count().collect()
    )

    days = pd.date_range(learn_from, forecast_until)
    counts = np.array([counts_by_date.get(day, 0) for day in days.date], dtype="int64")
    train_mask = days.date <= learn_until
    weekday_means = (
        pd.Series(counts[train_mask])
        .groupby(days.weekday[train_mask])
        .mean()
        .to_numpy()
    )
    columns = {
        "sale_date": days.date,
        "actual": counts,
        "baseline": weekday_means[days.weekday],
        "forecast": predict_counts(days, counts[train_mask]),
    }
    return spark.createDataFrame(
        pa.table({name: values[~train_mask] for name, values in columns.items()})
    )


def predict_counts(days: pd.DatetimeIndex, history: np.ndarray) -> np.ndarray:
    """Predict the count for each of `days`, where `history` holds the observed counts of the earliest days.

    Fits Poisson regressions on the day of the week, with optional trend and yearly seasonality terms,
    and selects the model with the lowest Bayesian information criterion (BIC).
    """
    if not history.any():
        return np.zeros(len(days))
    candidates = []
    for design in _candidate_design_matrices(days):
        log_rates = design @ _fit_poisson(design[: len(history)], history)
        train_log_rates = log_rates[: len(history)]
        deviance = 2 * np.sum(np.exp(train_log_rates) - history * train_log_rates)
        candidates.append(
            (deviance + design.shape[1] * np.log(len(history)), log_rates)
        )
    _, log_rates = min(candidates, key=lambda candidate: candidate[0])
    # Cap predictions so that a trend fitted to a sudden ramp-up cannot grow without bound.
    return np.exp(np.minimum(log_rates, np.log(2 * history.max())))


def _candidate_design_matrices(days: pd.DatetimeIndex) -> list[np.ndarray]:
    weekday_dummies = np.eye(7)[days.weekday]
    month_dummies = np.eye(12)[days.month - 1, 1:]
    elapsed_years = np.arange(len(days)) / DAYS_IN_YEAR
    fourier_terms = [
        fn(2 * np.pi * k * elapsed_years)
        for k in range(1, MAX_HARMONICS + 1)
        for fn in (np.sin, np.cos)
    ]
    seasonalities = [
        fourier_terms[: 2 * harmonics] for harmonics in range(MAX_HARMONICS + 1)
    ] + [[month_dummies]]
    return [
        np.column_stack([weekday_dummies, *seasonality, *trend])
        for seasonality in seasonalities
        for trend in ([], [elapsed_years])
    ]


def _fit_poisson(design: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit by iteratively reweighted least squares, with initial rates midway between the counts and their mean."""
    penalty = RIDGE * np.eye(design.shape[1])
    log_rates = np.log((counts + counts.mean()) / 2)
    for _ in range(NEWTON_STEPS):
        rates = np.exp(log_rates)
        hessian = (design.T * rates) @ design + penalty
        coefficients = np.linalg.solve(
            hessian, design.T @ (rates * log_rates + counts - rates)
        )
        log_rates = np.minimum(design @ coefficients, np.log(counts.sum()))
    return coefficients
