"""Customer analytics: segmentation, cohort retention, RFM scores and rolling activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import month_start, months_crossed
from starmill.functions.numbers import sum_or_zero
from starmill.operators.quantiles import build_quantile_scores
from starmill.operators.sketches import rolling_distinct
from starmill.operators.staging import materialize
from starmill.plans.reports import customer_segment
from starmill.plans.revenue import customer_revenue
from starmill.plans.star import Star

# Log2 of the register count per HyperLogLog sketch; gives a standard error of about 1%.
HLL_PRECISION = 13


def get_dated_purchases(star: Star, *columns: str) -> DataFrame:
    """Return fact rows with a non-null customer key and order date, plus any extra ``columns``."""
    required_cols = ["customer_key", "order_date"]
    return star.sales(*required_cols, *columns).dropna(subset=required_cols)


def summarize_segments(customer_report: DataFrame) -> DataFrame:
    """Aggregate customers, sales, mean recency and sales share by value segment and age group."""
    segment_totals = (
        customer_report.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_segments", "age_groups")
        .agg(
            F.count("*").alias("total_customers"),
            sum_or_zero("total_sales").alias("total_sales"),
            F.avg("recency").alias("avg_recency"),
        )
    )
    # An unpartitioned window is safe here: one row per segment and age group, 15 at most.
    grand_total = F.sum("total_sales").over(Window.partitionBy())
    return segment_totals.withColumn(
        "sales_share", F.try_divide("total_sales", grand_total)
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Order lines are pre-aggregated to one row per customer and month before finding
    the cohort month, so high-volume customers do not cause skew.
    """
    first_month = F.min("order_month").over(Window.partitionBy("customer_key"))
    cohort_activity = (
        customer_revenue(star, "customer_key", order_month=month_start("order_date"))
        .dropna(subset=["customer_key", "order_month"])
        .withColumn("cohort_month", first_month)
        .withColumn("months_since", months_crossed("cohort_month", "order_month"))
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"),
            sum_or_zero("total_revenue").alias("total_sales"),
        )
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "total_sales",
    )


def compute_segment_migration(star: Star, as_of: date) -> DataFrame:
    """Count customer transitions between segments for each month before ``as_of``.

    A customer's segment can change only in a month with orders, so inactive customers are
    counted with a running balance per segment. This avoids a row per customer for every month.
    """

    def aggregate_monthly_sales(lines: DataFrame, customer_col: str) -> DataFrame:
        prior_lines = lines.filter(F.col("order_date") < as_of)
        by_month = prior_lines.groupBy(
            customer_col, month_start("order_date").alias("snapshot_month")
        )
        return by_month.agg(F.sum("sales_amount").alias("sales"))

    month = F.col("snapshot_month")
    customer_count = F.col("total_customers")
    customer_window = Window.partitionBy("customer_key").orderBy(month)
    segment = customer_segment(
        months_crossed(F.min(month).over(customer_window), month),
        F.sum("sales").over(customer_window),
    )
    group_cols = ["snapshot_month", "from_segment", "to_segment"]
    active_counts = materialize(
        star.per_customer(
            ["customer_key"], ["order_date", "sales_amount"], aggregate_monthly_sales
        )
        .dropna(subset="customer_key")
        .withColumn("to_segment", segment)
        .withColumn("from_segment", F.lag("to_segment").over(customer_window))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("total_customers"), F.sum("sales").alias("month_sales"))
    )

    # Subtract buyers from their old segment's inactive count; add them to the new one next month.
    outflows = active_counts.dropna(subset="from_segment").select(
        month, "from_segment", -customer_count
    )
    inflows = active_counts.select(F.add_months(month, 1), "to_segment", customer_count)
    segment_window = Window.partitionBy("segment").orderBy("since")
    last_month = month_start(F.lit(as_of - timedelta(days=1)))
    interval_end = F.least(
        F.add_months(F.lead("since").over(segment_window), -1), last_month
    )
    inactive_counts = (
        outflows.union(inflows)
        .toDF("since", "segment", "change")
        .filter(F.col("since") <= last_month)
        .groupBy("since", "segment")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "total_customers": F.sum("change").over(segment_window),
                "until": interval_end,
            }
        )
        .filter(customer_count > 0)
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), months_crossed("since", "until")))
        )
        .select(
            F.add_months("since", "step").alias("snapshot_month"),
            *(F.col("segment").alias(name) for name in group_cols[1:]),
            customer_count,
        )
    )
    return (
        active_counts.unionByName(inactive_counts, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("total_customers", "month_sales")
            )
        )
    )


def compute_rfm_scores(star: Star, levels: int = 5) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) quantile scores for customers with orders."""
    totals = materialize(
        get_dated_purchases(star, "order_number", "sales_amount")
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_number").alias("order_count"),
            sum_or_zero("sales_amount").alias("total_sales"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_order_date"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("total_sales"),
    }
    return totals.withColumns(build_quantile_scores(totals, measures, levels))


def active_customers(star: Star, window_days: int = 90) -> DataFrame:
    """Count daily lines and estimate distinct buyers over the last ``window_days``, by category."""
    daily_sketches = (
        get_dated_purchases(star, "category")
        .groupBy("category", "order_date")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_key", HLL_PRECISION).alias("buyers"),
        )
    )
    return rolling_distinct(
        daily_sketches,
        "category",
        "order_date",
        "buyers",
        window_days,
        "active_customers",
    )
