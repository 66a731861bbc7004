"""Repeat purchase propensity scoring."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import months_after
from starmill.operators.staging import materialize
from starmill.plans.star import Star

# Light regularization keeps coefficients finite when a feature perfectly separates the classes.
_REG_PARAM = 1e-3


def predict_repeat_purchases(star: Star, cutoff: date, months: int = 6) -> DataFrame:
    """Predict the probability of a repeat purchase within ``months`` months of ``cutoff``.

    Only customers with an order before the cutoff are scored. A logistic regression is trained
    on the previous period, whose labels are already known, and applied at the cutoff. This
    prevents data leakage from the cutoff onward; ``ordered_again`` holds the actual outcome.
    """

    def aggregate_histories(lines_df: DataFrame, customer_column: str) -> DataFrame:
        order_dates_df = lines_df.select(customer_column, "order_date").distinct()
        return order_dates_df.groupBy(customer_column).agg(
            _aggregate_order_history(months_after(cutoff, -months), months).alias(
                "earlier"
            ),
            _aggregate_order_history(F.lit(cutoff), months).alias("at_cutoff"),
        )

    histories_df = star.per_customer(
        ["customer_key"], ["order_date"], aggregate_histories
    )
    histories_df = materialize(histories_df.dropna(subset="customer_key"))
    train_df, scoring_df = (
        histories_df.select("customer_key", f"{period}.*").filter(F.col("visits") > 0)
        for period in ("earlier", "at_cutoff")
    )
    score = _fit(train_df).alias("score")
    return scoring_df.select("customer_key", "last_order_date", "ordered_again", score)


def _aggregate_order_history(cutoff: Column, months: int) -> Column:
    """Aggregate a customer's order dates into a struct of pre-cutoff features and the label."""
    order_date = F.col("order_date")
    prior_order_date = F.when(order_date < cutoff, order_date)
    return F.struct(
        F.max(prior_order_date).alias("last_order_date"),
        F.max(
            (order_date >= cutoff) & (order_date < F.add_months(cutoff, months))
        ).alias("ordered_again"),
        F.datediff(cutoff, F.max(prior_order_date)).alias("days_quiet"),
        F.datediff(cutoff, F.min(prior_order_date)).alias("days_known"),
        F.count(prior_order_date).alias("visits"),
        F.count_if(prior_order_date >= F.add_months(cutoff, -12)).alias(
            "visits_last_year"
        ),
    )


def _feature_columns() -> dict[str, Column]:
    recency = F.col("days_quiet")
    tenure = F.col("days_known")
    frequency = F.col("visits")
    return {
        "quiet": F.log1p(recency),
        "long_quiet": F.sqrt(recency),
        "known": F.log1p(tenure),
        "frequency": F.log(frequency),
        "recent_frequency": F.log1p("visits_last_year"),
        "visits_missed": F.log1p(recency * frequency / tenure),
    }


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return the probability as a column expression, so scoring uses codegen."""
    num_customers, num_positives = train_df.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if num_positives in (0, num_customers):
        return F.lit((num_positives + 1) / (num_customers + 2))

    features = _feature_columns()
    labeled_df = train_df.select(
        F.col("ordered_again").cast("double").alias("label"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    vectors_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labeled_df)
    # With so few features, Newton's method (IRLS) converges in a few passes over the data.
    model = GeneralizedLinearRegression(family="binomial", regParam=_REG_PARAM).fit(
        vectors_df
    )
    terms = zip(model.coefficients.toArray().tolist(), features.values(), strict=True)
    log_odds = sum(
        (weight * feature for weight, feature in terms), F.lit(model.intercept)
    )
    return F.round(1 / (1 + F.exp(-log_odds)), 6)
