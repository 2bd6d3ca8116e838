"""Test the models for held-out accuracy, row coverage and data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.samples import write_feed
from tiffinlake.learning import DEFAULT_AS_OF as AS_OF
from tiffinlake.learning.classifier import fit_predict_probability
from tiffinlake.learning.clusters import customer_clusters
from tiffinlake.learning.demand import restaurant_demand_forecast
from tiffinlake.learning.propensities import (
    campaign_read_model,
    cancellation_risk_model,
    customer_return_model,
)
from tiffinlake.learning.recommendations import restaurant_recommendations
from tiffinlake.plans.tables_sql import AGG_CUSTOMER_BEHAVIOR, DIM_RESTAURANTS, MESSAGES
from tiffinlake.reports.sales_sql import DATED_ORDERS
from tiffinlake.sources.feeds import CHAT_ORDERS
from tiffinlake.star.views import open_star_schema

KNOWN_SHOP_ORDERS = f"""
SELECT customer_contact, shop_id, order_date
FROM ({DATED_ORDERS}) SEMI JOIN ({DIM_RESTAURANTS}) USING (shop_id)
"""

# Maps each classifier to the SQL for its expected rows (label last) and its minimum AUC.
CLASSIFIERS = {
    cancellation_risk_model: (
        f"SELECT order_id, is_cancelled FROM ({DATED_ORDERS}) WHERE order_date >= '{AS_OF}'",
        0.6,
    ),
    campaign_read_model: (
        f"""SELECT row_seq, mobile_number, is_read FROM ({MESSAGES})
        WHERE mobile_number IS NOT NULL AND sent_at >= '{AS_OF}'""",
        0.65,
    ),
    customer_return_model: (
        f"""SELECT customer_contact, count(*) FILTER (age > 0) AS past, min(age) FILTER (age > 0),
            bool_or(age BETWEEN -27 AND 0)::INT
        FROM (SELECT *, DATE '{AS_OF}' - order_date AS age FROM ({DATED_ORDERS}))
        WHERE customer_contact IS NOT NULL GROUP BY 1 HAVING past > 0""",
        0.68,
    ),
}


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].mean() - (positives + 1) / 2) / (len(labels) - positives)


@pytest.mark.parametrize("model", CLASSIFIERS)
def test_classifiers(spark, data_dir, medium_dir, model):
    expected_sql, min_auc = CLASSIFIERS[model]
    result = model(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in result], fetch_sql_rows(data_dir, expected_sql)
    )
    labels, probs = np.array([row[-2:] for row in result], dtype=float).T
    assert ((probs >= 0) & (probs <= 1)).all()
    if data_dir == medium_dir:
        assert compute_roc_auc(labels, probs) >= min_auc
        assert abs(probs.mean() - labels.mean()) <= 0.05


def test_cancellation_risk_is_calibrated_for_single_shop(spark, tmp_path):
    cancelled = np.random.default_rng(0).random(3000) < 0.2
    lines = (
        {
            "pos_order_id": f"GFFW{i}",
            "created": str(AS_OF - timedelta(days=i % 3)),
            "provider_id": "S1",
            "ondc_status": "cancelled" if is_cancelled else "completed",
        }
        for i, is_cancelled in enumerate(cancelled)
    )
    write_feed(tmp_path, CHAT_ORDERS, lines)
    (mean_risk,) = (
        cancellation_risk_model(spark, str(tmp_path)).agg(F.avg("risk")).first()
    )
    assert abs(mean_risk - cancelled.mean()) <= 0.05


def test_non_convergence_is_logged(spark, small_dir, caplog):
    customer_clusters(spark, small_dir, max_iterations=1)
    fit_predict_probability(
        spark.range(50),
        F.col("id") % 7 > 2,
        "chance",
        [F.col("id") % 7],
        max_iterations=1,
    )
    assert caplog.text.count("not converged after 1 iterations") == 2


def test_clusters(spark, data_dir, medium_dir):
    result = customer_clusters(spark, data_dir)
    expected_sql = f"""SELECT customer_contact, max(last_order_date) OVER () - last_order_date,
        total_orders, total_gmv, customer_segment
        FROM ({AGG_CUSTOMER_BEHAVIOR}) WHERE last_order_date IS NOT NULL"""
    assert_same_rows(result.drop("cluster_id"), fetch_sql_rows(data_dir, expected_sql))
    customers = result.toPandas()
    assert set(customers.cluster_id) <= {0, 1, 2, 3}
    if data_dir == medium_dir:
        log_totals = np.log1p(customers[["total_orders", "total_gmv"]].clip(lower=0))
        points = np.column_stack([customers.recency_days, log_totals])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[customers.cluster_id == k].mean(axis=0) for k in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == customers.cluster_id).mean() >= 0.95
        assert ((points - centroids[customers.cluster_id]) ** 2).sum() <= 0.4 * (
            points**2
        ).sum()


def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, data_dir, medium_dir
):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, shop, day in fetch_sql_rows(data_dir, KNOWN_SHOP_ORDERS):
        if customer:
            (history if day < AS_OF else holdout)[customer].add(shop)
    popularity = Counter(shop for shops in history.values() for shop in shops)
    ranked_shops = sorted(popularity, key=lambda shop: (-popularity[shop], shop))

    recommended = defaultdict(list)
    for customer, rank, shop in sorted(
        restaurant_recommendations(spark, data_dir).collect()
    ):
        recommended[customer].append(shop)
        assert customer in history and rank == len(recommended[customer])
    hits = baseline_hits = 0
    for customer, shops in history.items():
        unseen = [shop for shop in ranked_shops if shop not in shops]
        assert len(recommended[customer]) == min(5, len(unseen))
        assert len(set(recommended[customer]) & set(unseen)) == len(
            recommended[customer]
        )
        hits += bool(holdout[customer].intersection(recommended[customer]))
        baseline_hits += bool(holdout[customer].intersection(unseen[:5]))
    assert hits >= baseline_hits
    if data_dir == medium_dir:
        assert hits >= 1.3 * baseline_hits


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, medium_dir):
    actual = Counter(
        (shop, day) for _, shop, day in fetch_sql_rows(data_dir, KNOWN_SHOP_ORDERS)
    )
    horizon = [AS_OF + timedelta(days=offset) for offset in range(28)]
    shops = {shop for shop, day in actual if day < AS_OF}
    result = restaurant_demand_forecast(spark, data_dir).collect()
    expected = [(shop, day, actual[shop, day]) for shop in shops for day in horizon]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row.forecast_orders < np.inf for row in result)

    if data_dir == medium_dir:
        order_counts = Counter(
            shop for shop, day in actual.elements() if day <= horizon[-1]
        )
        loss = baseline_loss = 0
        for shop, day, orders, forecast in result:
            same_weekday = AS_OF + timedelta(days=(day - AS_OF).days % 7 - 7)
            loss += (forecast - orders) ** 2 / order_counts[shop]
            baseline_loss += (actual[shop, same_weekday] - orders) ** 2 / order_counts[
                shop
            ]
        assert loss <= 0.9 * baseline_loss


def test_models_have_no_target_leakage(spark, medium_dir, warehouse):
    def assert_same_predictions(model, label_col: str) -> None:
        changed, original = (
            model(spark, path).drop(label_col) for path in (warehouse.root, medium_dir)
        )
        assert_same_rows(changed, original)

    def flip_holdout_labels(label_col: str, date_col: str):
        return F.when(F.to_date(date_col) >= AS_OF, 1 - F.col(label_col)).otherwise(
            F.col(label_col)
        )

    star = open_star_schema(spark, medium_dir)
    orders = warehouse.replace("fact_orders", star.named_orders)
    # Shop attributes may come from a later order, so using them would leak future data.
    warehouse.replace("dim_restaurants", star.restaurants.select("shop_id"))
    messages = star.messages.withColumn(
        "is_read", flip_holdout_labels("is_read", "sent_at")
    )
    warehouse.replace(
        "fact_campaigns", messages.drop("read_at", "delivered_at", "pitch_response")
    )
    assert_same_predictions(campaign_read_model, "is_read")

    relabelled = orders.withColumn(
        "is_cancelled", flip_holdout_labels("is_cancelled", "order_date")
    )
    warehouse.replace("fact_orders", relabelled.drop("order_status", "cancelled_by"))
    assert_same_predictions(cancellation_risk_model, "is_cancelled")

    for table, fact in (
        ("fact_orders", orders),
        ("fact_order_geo", star.order_locations),
    ):
        warehouse.replace(table, fact.where(F.col("order_date") < AS_OF))
    assert_same_predictions(customer_return_model, "returned")
    assert_same_predictions(restaurant_demand_forecast, "actual_orders")
    assert_same_predictions(restaurant_recommendations, "")
