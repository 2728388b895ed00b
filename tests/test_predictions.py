"""Test models for holdout accuracy, reproducibility and leakage of post-cutoff data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from martwright.plans.predictions.customers import (
    customer_segments,
    repeat_purchase_scores,
)
from martwright.plans.predictions.demand import (
    category_demand_forecast,
    forecast_weekly_series,
)
from martwright.plans.predictions.recommendations import (
    PRIOR_PURCHASES,
    product_recommendations,
)
from tests.comparing import rows, run_sql, sql_rows
from tests.shops import at, write_shop

CUTOFF_DATE = date(2026, 8, 16)
KNOWN_CUSTOMER_FILTER = "customer_id IN (SELECT id FROM raw_customers)"
ORDER_LINES_SQL = """
    SELECT customer_id, order_id, product_id, lower(category) AS category, ordered_at::DATE AS day
    FROM raw_order_items JOIN raw_orders o ON o.id = order_id
    JOIN raw_products p ON p.id = product_id
    WHERE lower(status) <> 'cancelled' AND ordered_at IS NOT NULL
"""


@pytest.fixture(scope="module")
def large_shop(samples):
    return str(samples / "sf0.1")


def purchases(source: str, condition: str) -> dict[int, set[int]]:
    products_by_customer = defaultdict(set)
    for customer, _, product, *_ in sql_rows(
        f"{ORDER_LINES_SQL} AND {KNOWN_CUSTOMER_FILTER} AND {condition}", source
    ):
        products_by_customer[customer].add(product)
    return products_by_customer


def copy_source_with_order_cutoff(
    source: str, output_dir: Path, orders_before: date
) -> str:
    for name in (
        "raw_customers",
        "raw_products",
        "raw_orders",
        "raw_order_items",
        "raw_payments",
    ):
        predicate = (
            f"ordered_at < '{orders_before}'" if name == "raw_orders" else "true"
        )
        table = run_sql(f"FROM {name} WHERE {predicate} ORDER BY hash(id)", source)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("shop", ["sample_shop", "large_shop"])
def test_segments_form_compact_clusters(spark, request, shop):
    result = np.array(
        rows(customer_segments(spark, request.getfixturevalue(shop))), dtype=float
    )
    features, segments = np.log1p(result[:, 1:4].clip(0)), result[:, 4].astype(int) - 1
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.9
    assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (features**2).sum()


@pytest.mark.parametrize("shop", ["sample_shop", "large_shop"])
def test_repeat_purchase_scores_beat_order_count_and_constant_baselines(
    spark, request, shop
):
    result = rows(repeat_purchase_scores(spark, request.getfixturevalue(shop)))
    _, order_counts, labels, scores = np.array(result, dtype=float).T

    def compute_auc(values):
        return (np.sign(values[labels == 1, None] - values[labels == 0]).mean() + 1) / 2

    assert compute_auc(scores) > compute_auc(order_counts)
    assert ((scores - labels) ** 2).mean() < labels.var()


def test_repeat_purchase_labels_match_reference_sql(spark, awkward_shop):
    expected_sql = f"""
        SELECT customer_id, count(*) FILTER (ordered_at < '{CUTOFF_DATE}') AS n, max(ordered_at) >= '{CUTOFF_DATE}'
        FROM raw_orders
        WHERE lower(status) <> 'cancelled' AND ordered_at < '2026-08-30' AND {KNOWN_CUSTOMER_FILTER}
        GROUP BY 1 HAVING n > 0 ORDER BY 1
    """
    result = rows(repeat_purchase_scores(spark, awkward_shop))
    assert [row[:3] for row in result] == sql_rows(expected_sql, awkward_shop)
    assert all(0 <= row[3] <= 1 for row in result)


@pytest.mark.parametrize("shop", ["sample_shop", "awkward_shop"])
def test_recommendations_match_full_catalog_ranking(spark, request, shop):
    source = request.getfixturevalue(shop)
    history = purchases(source, f"ordered_at < '{CUTOFF_DATE}'")
    category = dict(sql_rows("SELECT id, lower(category) FROM raw_products", source))
    buyers = Counter(product for products in history.values() for product in products)
    sales = Counter(category[product] for product in buyers.elements())
    recommended = defaultdict(list)
    for customer, _, product in rows(product_recommendations(spark, source)):
        recommended[customer].append(product)

    assert set(recommended) <= set(history)
    for customer, purchased in history.items():
        counts = Counter(category[product] for product in purchased)
        affinity = {
            c: counts[c] / sales[c] + PRIOR_PURCHASES / sales.total() for c in sales
        }
        scores = {
            p: buyers[p] * affinity[category[p]] for p in buyers if p not in purchased
        }
        expected = sorted(scores.values(), reverse=True)[:5]
        assert [
            scores[p] for p in dict.fromkeys(recommended[customer])
        ] == pytest.approx(expected)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_shop):
    train = purchases(sample_shop, f"ordered_at < '{CUTOFF_DATE}'")
    holdout = purchases(sample_shop, f"ordered_at >= '{CUTOFF_DATE}'")
    buyers = Counter(product for products in train.values() for product in products)
    popular = sorted(buyers, key=lambda product: (-buyers[product], product))
    baseline = {
        c: [p for p in popular if p not in purchased][:5]
        for c, purchased in train.items()
    }
    baseline_hits = [c for c in train if holdout[c].intersection(baseline[c])]
    hits = {
        c
        for c, _, p in rows(product_recommendations(spark, sample_shop))
        if p in holdout[c]
    }
    assert len(hits) > len(baseline_hits)


@pytest.mark.parametrize(
    ("shop", "allowed_error"), [("large_shop", 0.7), ("awkward_shop", None)]
)
def test_forecast_beats_category_mean_baseline(spark, request, shop, allowed_error):
    source = request.getfixturevalue(shop)
    demand_sql = f"""
        SELECT category, day, count(DISTINCT order_id) FROM ({ORDER_LINES_SQL})
        WHERE category IS NOT NULL AND day >= '2026-07-01' GROUP BY ALL
    """
    actual, mean = Counter(), Counter()
    for category, day, orders in sql_rows(demand_sql, source):
        actual[category, day] = orders
        if day < date(2026, 8, 23):
            mean[category] += orders / 53
    result = rows(category_demand_forecast(spark, source))
    week = [date(2026, 8, day) for day in range(23, 30)]
    assert [row[:3] for row in result] == [
        (c, d, actual[c, d]) for c in sorted(mean) for d in week
    ]
    assert all(0 <= row[3] < np.inf for row in result)
    if allowed_error:
        error = sum(abs(orders - forecast) for _, _, orders, forecast in result)
        assert error <= allowed_error * sum(
            abs(orders - mean[c]) for c, _, orders, _ in result
        )


def test_forecast_is_robust_to_outliers():
    clean_series = [(100 + day) * (1, 1, 2, 2, 3, 4, 1)[day % 7] for day in range(63)]
    observed = clean_series[:56]
    observed[11], observed[52] = 0, 5000
    assert forecast_weekly_series(observed, 7) == pytest.approx(
        clean_series[56:], rel=0.02
    )


@pytest.mark.parametrize(
    ("job", "cut", "hindsight"),
    [
        (customer_segments, date(2026, 8, 30), []),
        (repeat_purchase_scores, CUTOFF_DATE, ["ordered_again"]),
        (product_recommendations, CUTOFF_DATE, []),
        (category_demand_forecast, date(2026, 8, 23), ["actual_orders"]),
    ],
)
def test_ignores_row_order_and_post_cutoff_data(
    spark, sample_shop, tmp_path, job, cut, hindsight
):
    pre_cutoff_df = job(
        spark, copy_source_with_order_cutoff(sample_shop, tmp_path, cut)
    )
    assert rows(pre_cutoff_df.drop(*hindsight)) == rows(
        job(spark, sample_shop).drop(*hindsight)
    )


@pytest.mark.parametrize(
    ("job", "tidy_rows"),
    [
        (customer_segments, 2),
        (repeat_purchase_scores, 2),
        (product_recommendations, 0),
        (category_demand_forecast, 7),
    ],
)
def test_handles_sparse_or_empty_history(spark, tidy_shop, empty_shop, job, tidy_rows):
    assert len(rows(job(spark, tidy_shop).dropna())) == tidy_rows
    assert rows(job(spark, empty_shop)) == []


@pytest.mark.parametrize(("customers", "segments"), [(201, 4), (2, 2), (1, 1)])
def test_outlier_does_not_cause_empty_clusters(spark, tmp_path, customers, segments):
    source = write_shop(
        tmp_path,
        raw_customers=[(i,) for i in range(customers)],
        raw_orders=[(i, i, "placed", at(5)) for i in range(customers)],
        raw_payments=[(i, i, "pix", 100_000 + i) for i in range(1, customers)],
    )
    assert len(set(rows(customer_segments(spark, source), "segment"))) == segments
