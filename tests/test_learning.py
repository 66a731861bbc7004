"""Tests for the ML models on post-cutoff holdout data and on sparse or anomalous inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starmill.defaults import TRAINING_CUTOFF as CUTOFF
from starmill.learning import queries
from starmill.learning.categories import classify_names
from starmill.learning.clusters import FEATURES
from starmill.operators.frames import create_literal_df, run_concurrently
from tests.comparison import get_expected_rows, collect_rows
from tests.samples import EXTRACT_COLUMNS, make_sales_row, write_extracts


@cache
def dated_sales(data_dir: str) -> list[dict]:
    return [
        row
        for row in get_expected_rows("described_sales", data_dir)
        if row["order_date"]
    ]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def validate_repeat_scores(spark, data_dir: str) -> pd.DataFrame:
    scores = (
        queries.customer_repeat_purchase_scores(spark, data_dir).toArrow().to_pandas()
    )
    dates_by_customer = defaultdict(list)
    for row in dated_sales(data_dir):
        dates_by_customer[row["customer_key"]].append(row["order_date"])
    expected = [
        (
            customer_key,
            max(day for day in order_dates if day < CUTOFF),
            any(CUTOFF <= day <= date(2024, 12, 31) for day in order_dates),
        )
        for customer_key, order_dates in dates_by_customer.items()
        if customer_key and min(order_dates) < CUTOFF
    ]
    assert sorted(row[:3] for row in scores.itertuples(index=False)) == sorted(expected)
    assert scores.score.between(0, 1).all()
    return scores


def validate_clusters(spark, data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    report = pd.DataFrame(get_expected_rows("report_customers", data_dir)).dropna(
        subset="customer_key"
    )
    clusters = queries.customer_behavior_clusters(spark, data_dir).toArrow().to_pandas()
    customers = report.merge(clusters, on="customer_key", how="outer", validate="1:1")
    log_features = np.log1p(customers[FEATURES].astype(float).fillna(0).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.cluster_id).transform("mean")
    assert len(customers) == len(report) == len(clusters)
    assert np.allclose(
        customers.distance, np.linalg.norm(scaled_features - centroids, axis=1)
    )
    return customers, scaled_features


def validate_forecast(spark, data_dir: str) -> tuple[list, Counter]:
    revenue = Counter()
    for row in dated_sales(data_dir):
        revenue[row["category"], row["order_date"].replace(day=1)] += (
            row["sales_amount"] or 0
        )
    forecast = queries.category_sales_forecast(spark, data_dir).collect()
    assert Counter(row[:3] for row in forecast) == Counter(
        (category, date(2024, month, 1), revenue[category, date(2024, month, 1)])
        for category in {category for category, month in revenue if month < CUTOFF}
        for month in range(7, 13)
    )
    assert all(0 <= row.forecast_revenue < float("inf") for row in forecast)
    return forecast, revenue


@pytest.mark.parametrize("freak_days", [[], [20240505], [20230808]])
def test_forecast_reproduces_seasonality_despite_outliers(spark, tmp_path, freak_days):
    sales = [
        make_sales_row(day=year * 10000 + month * 100 + 1, price=100 * month)
        for year in range(2021, 2025)
        for month in range(1, 13)
    ]
    sales += [make_sales_row(day=day, price=500) for day in freak_days] * 100
    data_dir = write_extracts(tmp_path, crm_sales_details=sales)
    forecast = sorted(
        queries.category_sales_forecast(spark, data_dir).drop("category").collect()
    )
    assert [row.forecast_revenue for row in forecast] == pytest.approx(
        range(700, 1300, 100)
    )


def test_earliest_months_affect_forecast(spark, tmp_path):
    days = [
        year * 10000 + month * 100 + 1
        for year in range(2021, 2025)
        for month in range(1, 13)
    ]
    baseline = [
        make_sales_row(product=name, day=day) for day in days for name in ("TENT", "X")
    ]

    def forecast_tent_revenue(extra_sales: int) -> float:
        data_dir = write_extracts(
            tmp_path / str(extra_sales),
            crm_prd_info=[
                (1, "AA-BB-TENT", "Tent", 1, "M", datetime(2020, 1, 1), None)
            ],
            erp_px_cat_g1v2=[("AA_BB", "Shelter", "Tents", "No")],
            crm_sales_details=baseline
            + [make_sales_row(product="TENT", day=20210105)] * extra_sales,
        )
        forecast = queries.category_sales_forecast(spark, data_dir)
        return forecast.where("category = 'Shelter'").first().forecast_revenue

    assert forecast_tent_revenue(0) == 10 < forecast_tent_revenue(8)


def test_forecast_tracks_steep_growth_and_ignores_misdated_rows(spark, tmp_path):
    sales = [
        make_sales_row(
            day=year * 10000 + month * 100 + 1, price=1000 * 3 ** (year - 2021)
        )
        for year in range(2021, 2025)
        for month in range(1, 13)
    ]
    data_dir = write_extracts(
        tmp_path, crm_sales_details=[*sales, make_sales_row(day=10000701)]
    )
    forecast = queries.category_sales_forecast(spark, data_dir).collect()
    assert [row.forecast_revenue for row in forecast] == [27_000] * 6


def validate_categories(spark, data_dir: str) -> list:
    products = get_expected_rows("dim_products", data_dir)
    train_mask = [
        row["category"] is not None and row["product_key"] % 5 != 0 for row in products
    ]
    flagged_products = list(zip(products, train_mask, strict=True))
    predictions = queries.product_category_prediction(spark, data_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (row["product_key"], row["category"])
        for row, is_train in flagged_products
        if not is_train
    )
    train_categories = {
        row["category"] for row, is_train in flagged_products if is_train
    }
    assert {row.predicted_category for row in predictions} <= train_categories
    return predictions


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], [None, None, None]),
        ([(None, "")], ["", "", ""]),
        (
            [("Red Tent", "Shelter"), ("Cot", "Sleep"), ("Red Cot", "Sleep")],
            ["Shelter", "Sleep", "Sleep"],
        ),
    ],
)
def test_classifier_handles_small_or_empty_training_set(spark, training, expected):
    schema = "product_name string, category string"
    products = create_literal_df(
        spark, [(" blue TENT", None), ("cot", None), (None, None)], schema
    )
    predictions = classify_names(create_literal_df(spark, training, schema), products)
    assert [row.predicted_category for row in predictions.collect()] == expected


def test_identical_customers_share_one_cluster(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path,
        crm_cust_info=[(cst_id, "K", "A", "B", "M", "M", None) for cst_id in (1, 2, 3)],
        crm_sales_details=[make_sales_row(customer=cst_id) for cst_id in (1, 2, 3)],
    )
    clusters = queries.customer_behavior_clusters(spark, data_dir)
    assert collect_rows(clusters) == Counter([(1, 0, 0.0), (2, 0, 0.0), (3, 0, 0.0)])


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [
        (queries.customer_repeat_purchase_scores, ["ordered_again"]),
        (queries.category_sales_forecast, ["actual_revenue"]),
    ],
)
def test_no_data_leakage_from_post_cutoff_orders(
    spark, small_dir, tmp_path, model, outcomes
):
    for name in EXTRACT_COLUMNS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        if name == "crm_sales_details":
            table = table.filter(pc.field("sls_order_dt") < int(f"{CUTOFF:%Y%m%d}"))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    full_data_predictions, pre_cutoff_predictions = run_concurrently(
        spark,
        lambda: collect_rows(model(spark, small_dir).drop(*outcomes)),
        lambda: collect_rows(model(spark, str(tmp_path)).drop(*outcomes)),
    )
    assert full_data_predictions == pre_cutoff_predictions
