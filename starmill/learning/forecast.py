"""Seasonal forecasting of monthly revenue per product category."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from itertools import accumulate
from math import exp, log
from statistics import median
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import months_after, months_crossed
from starmill.functions.numbers import sum_or_zero
from starmill.operators.frames import create_literal_df
from starmill.operators.staging import materialize
from starmill.plans.revenue import product_revenue
from starmill.plans.star import Star

_FIT_ITERATIONS = 10

# Upper bound on log revenue. Extrapolating to an order line misdated by centuries could overflow.
_LOG_MAX_BIGINT = log(2**63)


class Trend(NamedTuple):
    """A trend model, defined by a transform that linearizes revenue and its inverse."""

    to_line: Callable[[float], float]
    to_revenue: Callable[[float], float]


# Linear and exponential growth.
TRENDS = (
    Trend(float, float),
    Trend(log, lambda log_revenue: exp(min(log_revenue, _LOG_MAX_BIGINT))),
)


def forecast_category_revenue(star: Star, cutoff: date, months: int = 6) -> DataFrame:
    """Return forecast and actual revenue per category for up to twelve months from ``cutoff``.

    The forecast is the product of the company-wide trend, the month's seasonal factor and the
    category's mean revenue share. The full history before the cutoff is used for fitting and
    for selecting the trend model by backtest. Trend and seasonality are estimated with medians
    for robustness to outlier months, such as one with a delivery loaded many times. Each month
    is weighted by its year's median monthly revenue, so a few misdated order lines in a distant
    year have negligible effect.
    """
    if cutoff.day != 1 or not 1 <= months <= 12:
        raise ValueError(
            "The cutoff must be the first of a month, and months from 1 to 12."
        )
    month = F.col("month")
    revenue = F.col("total_revenue")
    month_offset = months_crossed(F.lit(cutoff), "order_date")
    monthly_df = materialize(product_revenue(star, "category", month=month_offset))
    train_df = monthly_df.filter((month < 0) & (revenue > 0))
    monthly_totals = dict(train_df.groupBy("month").agg(F.sum(revenue)).collect())
    weights = _compute_month_weights(monthly_totals)
    company_forecast = _forecast_company_revenue(monthly_totals, months)

    # Contribution of one unit of each month's revenue to a category's weighted mean share.
    unit_shares = [
        (t, weights[t] / sum(weights.values()) / monthly_totals[t])
        for t in monthly_totals
    ]
    share = sum_or_zero(F.when(revenue > 0, revenue * F.col("unit_share")))
    forecast_structs = (
        F.struct(
            months_after(cutoff, step).alias("forecast_month"),
            sum_or_zero(F.when(month == step, revenue)).alias("actual_revenue"),
            F.round(share * company_forecast[step], 2).alias("forecast_revenue"),
        )
        for step in range(months)
    )
    unit_shares_df = create_literal_df(
        monthly_df.sparkSession, unit_shares, "month int, unit_share double"
    )
    return (
        monthly_df.join(unit_shares_df, "month", "left")
        .groupBy("category")
        .agg(
            F.min(month).alias("first_month"),
            F.array(*forecast_structs).alias("outlook"),
        )
        .filter(F.col("first_month") < 0)
        .select("category", F.inline("outlook"))
    )


def _compute_month_weights(monthly_totals: Mapping[int, int]) -> dict[int, float]:
    """Weight each month by the median revenue of its twelve-month period."""
    revenues_by_year = defaultdict(list)
    for t, revenue in monthly_totals.items():
        revenues_by_year[t // 12].append(revenue)
    return {t: median(revenues_by_year[t // 12]) for t in monthly_totals}


def _forecast_company_revenue(
    monthly_totals: Mapping[int, int], months: int
) -> list[float]:
    """Forecast total monthly revenue using the trend model with the lowest backtest error."""
    train_totals = {
        t + months: revenue for t, revenue in monthly_totals.items() if t < -months
    }

    def compute_backtest_error(trend: Trend) -> float:
        predictions = enumerate(
            _extrapolate(train_totals, trend, months), start=-months
        )
        return sum(
            abs(revenue - monthly_totals.get(t, 0)) for t, revenue in predictions
        )

    return _extrapolate(monthly_totals, min(TRENDS, key=compute_backtest_error), months)


def _extrapolate(
    monthly_totals: Mapping[int, int], trend: Trend, months: int
) -> list[float]:
    """Alternately fit the trend and seasonal factors, then forecast the next ``months`` months."""
    weights, seasonal_factors = _compute_month_weights(monthly_totals), [1.0] * 12
    slope = intercept = 0.0

    def predict_trend(t: int) -> float:
        return (
            max(trend.to_revenue(intercept + slope * t), 0.0) if monthly_totals else 0.0
        )

    for _ in range(_FIT_ITERATIONS):
        linearized = {
            t: trend.to_line(revenue / seasonal_factors[t % 12])
            for t, revenue in monthly_totals.items()
        }
        slope = _weighted_median(
            (
                (linearized[t] - linearized[t - 12]) / 12,
                min(weights[t], weights[t - 12]),
            )
            for t in linearized
            if t - 12 in linearized
        )
        intercept = _weighted_median(
            (linearized[t] - slope * t, weights[t]) for t in linearized
        )
        ratios_by_season = [[] for _ in seasonal_factors]
        for t in (t for t in monthly_totals if predict_trend(t) >= 1):
            ratios_by_season[t % 12].append(
                (monthly_totals[t] / predict_trend(t), weights[t])
            )
        seasonal_factors = [
            _weighted_median(ratios) or 1.0 for ratios in ratios_by_season
        ]
    return [predict_trend(step) * seasonal_factors[step] for step in range(months)]


def _weighted_median(weighted_values: Iterable[tuple[float, float]]) -> float:
    """Return the lower weighted median of (value, weight) pairs, or 0 for empty input."""
    sorted_pairs = sorted(weighted_values)
    half_weight = sum(weight for _, weight in sorted_pairs) / 2
    cum_weights = accumulate(weight for _, weight in sorted_pairs)
    return next(
        (
            value
            for (value, _), total in zip(sorted_pairs, cum_weights)
            if total >= half_weight
        ),
        0.0,
    )
