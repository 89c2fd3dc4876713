"""Tests that evaluate the models on held-out orders and check for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from orderflow.learning.customers import predict_customer_return, segment_customers
from orderflow.learning.deliveries import predict_dispatch_time, predict_late_delivery
from orderflow.learning.forecast import forecast_city_orders
from orderflow.learning.recommendations import recommend_items
from tests.support import (
    STATUS_CATALOG_ROWS,
    to_multiset,
    collect_dicts,
    query_duckdb,
    read_shuffled_tables,
    collect_sorted_tuples,
    write_export,
)

DELIVERIES_SQL = """
    SELECT d.id AS delivery_id, time_placed, delivery_time_actual,
           delivery_time_actual > delivery_time_planned AS is_late, confirmed_at,
           (epoch_us(delivery_time_actual) - epoch_us(confirmed_at)) / 3600e6 AS actual_hours
    FROM delivery d JOIN placed_order o ON o.id = d.placed_order_id
    LEFT JOIN (
        SELECT placed_order_id, min(status_time) AS confirmed_at
        FROM order_status JOIN status_catalog c ON c.id = status_catalog_id
        WHERE status_name = 'order confirmed' GROUP BY ALL
    ) USING (placed_order_id)
"""
# Reference queries for the non-prediction columns in each model's output.
GROUND_TRUTH_QUERIES = {
    predict_dispatch_time: f"""
        SELECT delivery_id, actual_hours FROM ({DELIVERIES_SQL}) WHERE time_placed >= '2024-05-01' AND confirmed_at IS NOT NULL
    """,
    predict_late_delivery: f"SELECT delivery_id, is_late FROM ({DELIVERIES_SQL}) WHERE time_placed >= '2024-05-01'",
    predict_customer_return: """
        SELECT customer_id, count(*) FILTER (time_placed < '2024-05-15') AS past_orders,
               bool_or(time_placed >= '2024-05-15' AND time_placed < '2024-06-14') AS ordered_again
        FROM placed_order GROUP BY ALL HAVING past_orders > 0
    """,
    forecast_city_orders: """
        SELECT *, (SELECT count(*) FROM placed_order o
                   WHERE o.delivery_city_id = c.delivery_city_id AND time_placed::DATE = order_date) AS actual_orders
        FROM (SELECT DISTINCT delivery_city_id, DATE '2024-06-01' + unnest(range(14))::INTEGER AS order_date
              FROM placed_order WHERE time_placed < '2024-06-01') c
    """,
    segment_customers: """
        SELECT customer_id, DATE '2024-06-15' - max(time_placed)::DATE AS recency_days,
               count(DISTINCT o.id) AS order_count, coalesce(sum(price), 0) AS total_spend
        FROM placed_order o LEFT JOIN order_item ON placed_order_id = o.id GROUP BY ALL
    """,
}


def area_under_curve(labels, scores):
    is_positive = labels.astype(bool)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def get_purchases(shop, comparison_op):
    purchases = defaultdict(set)
    query = f"""
        SELECT customer_id, item_id FROM placed_order o JOIN order_item ON placed_order_id = o.id
        WHERE quantity > 0 AND time_placed {comparison_op} '2024-05-01'
    """
    for customer, item in to_multiset(query_duckdb(shop, query)):
        purchases[customer].add(item)
    return purchases


def get_validated_recommendations(spark, shop):
    """Return each customer's ranked items, asserting they are complete, not yet purchased and sorted by descending score."""
    purchases = get_purchases(shop, "<")
    recommendations = defaultdict(list)
    for row in sorted(
        collect_dicts(recommend_items(spark, shop)), key=lambda row: row["item_rank"]
    ):
        recommendations[row["customer_id"]].append(row)
    candidates = set().union(*purchases.values())
    assert set(recommendations) <= set(purchases)
    for customer, purchased in purchases.items():
        ranks, item_ids, scores = (
            [row[name] for row in recommendations[customer]]
            for name in ("item_rank", "item_id", "score")
        )
        assert ranks == list(range(1, min(10, len(candidates) - len(purchased)) + 1))
        assert (
            len(set(item_ids)) == len(item_ids)
            and set(item_ids) <= candidates
            and not set(item_ids) & purchased
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        customer: [row["item_id"] for row in rows]
        for customer, rows in recommendations.items()
    }


@pytest.fixture(scope="module")
def one_order_shop(tmp_path_factory):
    """Write a shop export with one order between the cutoff dates, giving a row to score but no training data."""
    tables = {
        "placed_order": [{"time_placed": datetime(2024, 5, 10)}],
        "order_status": [{"status_catalog_id": 2}],
        "status_catalog": STATUS_CATALOG_ROWS,
        "delivery": [{}],
    }
    return write_export(tmp_path_factory.mktemp("one-order"), tables)


@pytest.mark.parametrize("shop_name", ["awkward_shop", "one_order_shop", "empty_shop"])
@pytest.mark.parametrize("job", GROUND_TRUTH_QUERIES)
def test_every_row_gets_a_finite_prediction(spark, request, job, shop_name):
    shop = request.getfixturevalue(shop_name)
    result = job(spark, shop).toArrow()
    ground_truth = query_duckdb(shop, GROUND_TRUTH_QUERIES[job])
    assert to_multiset(result.select(ground_truth.column_names)) == to_multiset(
        ground_truth
    )
    assert all(map(math.isfinite, result.columns[-1].to_pylist()))


@pytest.mark.parametrize("shop_name", ["awkward_shop", "small_shop", "empty_shop"])
def test_recommendations_are_complete_with_few_candidates(spark, request, shop_name):
    get_validated_recommendations(spark, request.getfixturevalue(shop_name))


@pytest.mark.parametrize("shop_name", ["awkward_shop", "medium_shop"])
def test_recommendations_match_brute_force_top_k_scores(spark, request, shop_name):
    shop = request.getfixturevalue(shop_name)
    baskets_sql = """
        SELECT list(DISTINCT item_id) FROM placed_order o JOIN order_item ON placed_order_id = o.id
        WHERE quantity > 0 AND time_placed < '2024-05-01' GROUP BY o.id
    """
    baskets = query_duckdb(shop, baskets_sql)[0].to_pylist()
    purchases = get_purchases(shop, "<")
    support, buyer_counts = (
        Counter(item for items in itemsets for item in items)
        for itemsets in (baskets, purchases.values())
    )
    rules = defaultdict(dict)
    for (antecedent, consequent), count in Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    ).items():
        confidence = count / support[antecedent]
        if (
            count >= 5
            and confidence >= 0.05
            and confidence * len(baskets) / support[consequent] >= 3
        ):
            rules[consequent][antecedent] = confidence

    unpurchased_share = {
        customer: 1 - sum(map(buyer_counts.get, items)) / buyer_counts.total()
        for customer, items in purchases.items()
    }

    def compute_score(candidate, customer):
        confidence_sum = sum(
            rules[candidate].get(item, 0) for item in purchases[customer]
        )
        return buyer_counts[candidate] / len(purchases) / unpurchased_share[
            customer
        ] + confidence_sum / math.sqrt(len(purchases[customer]))

    recommended_scores = defaultdict(list)
    for row in collect_dicts(recommend_items(spark, shop)):
        recommended_scores[row["customer_id"]].append(
            compute_score(row["item_id"], row["customer_id"])
        )
        assert row["score"] == pytest.approx(
            recommended_scores[row["customer_id"]][-1], abs=1e-4
        )
        assert row["score"] > buyer_counts[row["item_id"]] / len(purchases)
    for customer, items in purchases.items():
        top_scores = sorted(
            compute_score(candidate, customer)
            for candidate in buyer_counts.keys() - items
        )[-10:]
        assert sorted(recommended_scores[customer]) == pytest.approx(
            top_scores, abs=1e-4
        )


def create_three_city_shop(directory, hours_by_city):
    """Write a shop export with training orders for cities 1 and 2 and post-cutoff orders for cities 1, 3 and 2."""
    orders = [(datetime(2024, 4, 1), city) for city in (1, 2) * 200]
    orders += [(datetime(2024, 5, 6), city) for city in (1, 3, 2)]
    tables = {
        "status_catalog": STATUS_CATALOG_ROWS,
        "placed_order": [],
        "order_status": [],
        "delivery": [],
    }
    for order_id, (time, city) in enumerate(orders, 1):
        order_fk = {"placed_order_id": order_id}
        planned, actual = (
            time + timedelta(hours=hours) for hours in (24, hours_by_city[city])
        )
        tables["placed_order"].append({"time_placed": time, "delivery_city_id": city})
        tables["order_status"] += [
            order_fk | {"status_catalog_id": status, "status_time": time}
            for status in (2, 3)
        ]
        tables["delivery"].append(
            order_fk
            | {"delivery_time_planned": planned, "delivery_time_actual": actual}
        )
    return write_export(directory, tables)


def test_dispatch_model_trains_on_negative_durations(spark, tmp_path):
    predictions = collect_sorted_tuples(
        predict_dispatch_time(
            spark, create_three_city_shop(tmp_path, {1: -10, 2: 10, 3: 1})
        )
    )
    assert [row[-1] for row in predictions] == pytest.approx([-10, 0, 10], abs=0.2)


def test_models_learn_city_effect_and_use_average_for_unseen_city(spark, tmp_path):
    shop = create_three_city_shop(tmp_path, {1: 10, 2: 40, 3: 1})
    assert [
        row[-1] for row in collect_sorted_tuples(predict_dispatch_time(spark, shop))
    ] == pytest.approx([10, 20, 40], rel=0.02)
    fast_city_prob, unseen_city_prob, slow_city_prob = (
        row[-1] for row in collect_sorted_tuples(predict_late_delivery(spark, shop))
    )
    assert (
        fast_city_prob < 0.05
        and unseen_city_prob == pytest.approx(0.5)
        and slow_city_prob > 0.95
    )


def test_forecast_extrapolates_trend_and_weekly_seasonality(spark, tmp_path):
    def get_order_count(day):
        return (5 + day // 7) * (3 if day % 7 == 0 else 1)

    order_dates = [
        datetime(2024, 6, 1) + timedelta(days=day)
        for day in range(-28, 0)
        for _ in range(get_order_count(day))
    ]
    history = [
        {"time_placed": day, "delivery_city_id": city}
        for day in order_dates
        for city in (1, 2, 2)
    ]
    forecast = collect_sorted_tuples(
        forecast_city_orders(spark, write_export(tmp_path, {"placed_order": history}))
    )
    expected = [scale * get_order_count(day) for scale in (1, 2) for day in range(14)]
    assert [row[-1] for row in forecast] == pytest.approx(expected)


def test_forecast_trains_on_full_history_of_any_length(spark, tmp_path):
    def run_forecast(*ages_in_days):
        orders = [
            {"time_placed": datetime(2024, 6, 1) - timedelta(days=age)}
            for age in ages_in_days
        ]
        shop = write_export(tmp_path, {"placed_order": orders})
        return [
            row[-1] for row in collect_sorted_tuples(forecast_city_orders(spark, shop))
        ]

    history_days = range(1, 280)
    assert run_forecast(*history_days) == pytest.approx([1] * 14)
    assert run_forecast(*history_days, 250) != pytest.approx([1] * 14)
    assert run_forecast(1, 1) == pytest.approx([2] * 14)


def test_dispatch_model_outperforms_median_baseline(spark, large_shop):
    training_filter = "greatest(time_placed, delivery_time_actual) < '2024-05-01'"
    median = query_duckdb(
        large_shop,
        f"SELECT median(actual_hours) FROM ({DELIVERIES_SQL}) WHERE {training_filter}",
    )[0][0].as_py()
    scored_pdf = predict_dispatch_time(spark, large_shop).toPandas().dropna()
    model_mae, baseline_mae = (
        (scored_pdf.actual_hours - pred).abs().mean()
        for pred in (scored_pdf.predicted_hours, median)
    )
    assert model_mae < 0.75 * baseline_mae


def test_late_deliveries_get_higher_probabilities(spark, large_shop):
    scored_pdf = predict_late_delivery(spark, large_shop).toPandas().dropna()
    assert scored_pdf.late_probability.between(0, 1).all()
    assert area_under_curve(scored_pdf.is_late, scored_pdf.late_probability) > 0.8


def test_returning_customers_get_higher_probabilities(spark, medium_shop):
    scored_pdf = predict_customer_return(spark, medium_shop).toPandas()
    assert (
        area_under_curve(scored_pdf.ordered_again, scored_pdf.return_probability) > 0.8
    )
    assert scored_pdf.return_probability.mean() == pytest.approx(
        scored_pdf.ordered_again.mean(), abs=0.1
    )


def test_forecast_outperforms_mean_baseline(spark, large_shop):
    baseline_sql = """
        SELECT delivery_city_id, count(*) / (DATE '2024-06-01' - min(min(time_placed)::DATE) OVER ()) AS flat
        FROM placed_order WHERE time_placed < '2024-06-01' GROUP BY delivery_city_id
    """
    daily_pdf = (
        forecast_city_orders(spark, large_shop)
        .toPandas()
        .merge(query_duckdb(large_shop, baseline_sql).to_pandas())
    )
    assert (daily_pdf.forecast_orders >= 0).all()
    model_sse, baseline_sse = (
        ((daily_pdf.actual_orders - pred) ** 2).sum()
        for pred in (daily_pdf.forecast_orders, daily_pdf.flat)
    )
    assert model_sse < 0.5 * baseline_sse


def test_recommendations_outperform_popularity_baseline(spark, large_shop):
    train_purchases = get_purchases(large_shop, "<")
    holdout_purchases = get_purchases(large_shop, ">=")
    buyer_counts = Counter(item for items in train_purchases.values() for item in items)
    items_by_popularity = sorted(
        buyer_counts, key=lambda item: (-buyer_counts[item], item)
    )
    baseline = {
        customer: [n for n in items_by_popularity[: len(items) + 10] if n not in items][
            :10
        ]
        for customer, items in train_purchases.items()
    }

    def count_hits(recommendations):
        return sum(
            len(holdout_purchases[customer].intersection(items))
            for customer, items in recommendations.items()
        )

    personalized = get_validated_recommendations(spark, large_shop)
    assert count_hits(personalized) >= 1.05 * count_hits(baseline)
    assert (
        sum(personalized[customer] != items for customer, items in baseline.items())
        > len(baseline) / 2
    )


@pytest.mark.parametrize("shop_name", ["medium_shop", "large_shop"])
def test_segments_have_low_within_cluster_variance(spark, request, shop_name):
    customers_pdf = segment_customers(
        spark, request.getfixturevalue(shop_name)
    ).toPandas()
    features = np.log1p(
        customers_pdf[["recency_days", "order_count", "total_spend"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.total_spend.is_monotonic_increasing
    )
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.97
    assert (
        squared_distances[customers_pdf.index, customers_pdf.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )


def test_segments_are_independent_of_input_layout(spark, small_shop):
    assert to_multiset(segment_customers(spark, small_shop)) == to_multiset(
        segment_customers(spark, read_shuffled_tables(spark, small_shop))
    )


@pytest.mark.parametrize(
    "job, cutoff, outcome",
    [
        (predict_customer_return, "2024-05-15", "ordered_again"),
        (forecast_city_orders, "2024-06-01", "actual_orders"),
        (recommend_items, "2024-05-01", None),
    ],
)
def test_post_cutoff_orders_do_not_leak_into_predictions(
    spark, small_shop, job, cutoff, outcome
):
    tables = read_shuffled_tables(spark, small_shop)
    tables["placed_order"] = tables["placed_order"].where(
        f"time_placed < TIMESTAMP_NTZ '{cutoff}'"
    )
    full_history_df, pre_cutoff_df = (
        job(spark, source) for source in (small_shop, tables)
    )
    non_label_columns = [name for name in pre_cutoff_df.columns if name != outcome]
    assert to_multiset(full_history_df.select(non_label_columns)) == to_multiset(
        pre_cutoff_df.select(non_label_columns)
    )


@pytest.mark.parametrize(
    "job, outcome",
    [(predict_dispatch_time, "actual_hours"), (predict_late_delivery, "is_late")],
)
def test_post_cutoff_deliveries_do_not_leak_into_predictions(
    spark, small_shop, job, outcome
):
    tables = read_shuffled_tables(spark, small_shop)
    masked_delivery_time = expr(
        "IF(delivery_time_actual < TIMESTAMP_NTZ '2024-05-01', delivery_time_actual, NULL)"
    )
    tables["delivery"] = tables["delivery"].withColumn(
        "delivery_time_actual", masked_delivery_time
    )
    tables["order_status"] = tables["order_status"].where("status_catalog_id <> 4")
    tables["placed_order"] = tables["placed_order"].drop(
        "grade_customer", "grade_employee"
    )
    assert to_multiset(job(spark, small_shop).drop(outcome)) == to_multiset(
        job(spark, tables).drop(outcome)
    )
