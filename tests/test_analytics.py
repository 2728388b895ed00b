"""Compare graph, market basket, percentile and sketch operators with brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from martwright.operators.baskets import co_occurrence
from martwright.operators.graphs import connected_components, page_rank
from martwright.operators.quantiles import percentile_of_histogram
from martwright.operators.sketches import heavy_hitters, trailing_distinct
from martwright.plans.reports import traffic
from martwright.plans.reports.customers import customer_identity_groups
from tests.comparing import rows, sql_rows


@pytest.fixture(params=["sample_shop", "awkward_shop", "empty_shop"])
def source(request):
    return request.getfixturevalue(request.param)


def expected_components(nodes, linked_groups) -> list[tuple]:
    components = {node: {node} for node in nodes}
    for group in linked_groups:
        merged = set().union(*(components[node] for node in group))
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def assert_ranked(ranks, edges) -> None:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((len(nodes),) * 2)
    for src, dst, weight in edges:
        weights[node_index[dst], node_index[src]] = weight
    transitions = weights / np.maximum(weights.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions, np.ones(len(nodes))
    )
    assert [row[:2] for row in ranks] == list(
        zip(nodes, weights.sum(axis=1), strict=True)
    )
    assert np.abs([row[2] for row in ranks] - scores / scores.sum()).sum() < 1e-9


def test_identity_groups(spark, source):
    customers = sql_rows("SELECT id, email, address, city FROM raw_customers", source)
    ids_by_match_key = {}
    for customer_id, *fields in customers:
        email, *address = ((field or "").strip(" ").lower() for field in fields)
        for match_key in filter(all, [(email,), tuple(address)]):
            ids_by_match_key.setdefault(match_key, []).append(customer_id)
    expected = expected_components(
        [row[0] for row in customers], ids_by_match_key.values()
    )
    assert rows(customer_identity_groups(spark, source)) == expected


def test_connected_components_of_long_chain_star_and_cycle(frame):
    chain = random.Random(1).sample(range(-300, 300), 600)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(400, 700))]
    edges += [(801, 802), (802, 803), (803, 801), (801, 802), (900, 900)]
    expected = expected_components({node for edge in edges for node in edge}, edges)
    assert rows(connected_components(frame("a bigint, b bigint", *edges))) == expected


def test_page_ranks(spark, source):
    transitions_sql = """
        WITH steps AS (
            SELECT split_part(page, '?', 1) AS here, lag(split_part(page, '?', 1)) OVER w AS before,
                event_ts - lag(event_ts) OVER w AS pause
            FROM raw_events
            WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL AND page IS NOT NULL
            WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts, id))
        SELECT before, here, count(*) FROM steps
        WHERE before <> here AND pause <= INTERVAL 30 MINUTE GROUP BY ALL
    """
    assert_ranked(
        rows(traffic.page_navigation_rank(spark, source)),
        sql_rows(transitions_sql, source),
    )


def test_page_rank_with_dangling_and_zero_in_degree_nodes(frame):
    edges = [("", "a", 1), ("a", "b", 5), ("a", "c", 1), ("b", "a", 1), ("b", "d", 9)]
    ranks = page_rank(frame("source string, target string, weight bigint", *edges))
    assert_ranked(rows(ranks), edges)


def test_co_occurrence_counts_are_exact_for_chunked_baskets(frame):
    rng = random.Random(5)
    baskets = [rng.sample(range(60), size) for size in [50, 45, 9, 4, 3, 2, 1] * 2]
    line_items = [
        (n, item) for n, items in enumerate(baskets) for item in items * 2
    ] + [(0, None)]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    pairs_df = co_occurrence(
        frame("id int, item int", *line_items), "id", "item", items_per_piece=4
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 2)
    assert rows(pairs_df, "a", "b", "baskets_both") == expected


@pytest.mark.parametrize("percent", [0, 50, 99, 100])
def test_percentiles_across_buckets(frame, percent):
    rng = random.Random(percent)
    groups = {
        key: [rng.randint(-40, 40) * 1024 for _ in range(200)] for key in (None, "a")
    }
    histogram = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    histogram = frame("key string, value int, count bigint", *histogram)
    rank = max(math.ceil(2 * percent), 1)
    expected = [(key, sorted(values)[rank - 1]) for key, values in groups.items()]
    assert (
        rows(percentile_of_histogram(histogram, "key", "value", percent, "p"))
        == expected
    )


def test_active_customer_estimates(spark, source):
    exact_sql = """
        WITH seen AS (
            SELECT event_ts::DATE AS day, customer_id FROM raw_events
            WHERE customer_id IS NOT NULL AND event_ts >= '2026-07-01' AND event_ts < '2026-08-30')
        SELECT day, count(*), count(DISTINCT customer_id),
            (SELECT count(DISTINCT customer_id) FROM seen w WHERE w.day BETWEEN s.day - 6 AND s.day)
        FROM seen s GROUP BY day ORDER BY day
    """
    estimates = rows(traffic.approx_active_customers(spark, source))
    for estimate, expected in zip(estimates, sql_rows(exact_sql, source), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_high_cardinality_distinct_estimates_ignore_duplicates_and_order(spark):
    events_df = spark.range(300_000).selectExpr(
        "date '2026-07-01' + int(id % 2) as day", "id"
    )
    baseline = rows(
        trailing_distinct(events_df, "day", "id", 7), "day", "on_day", "trailing"
    )
    result_df = trailing_distinct(
        events_df.union(events_df).repartition(3), "day", "id", 7
    )
    assert rows(result_df, "day", "on_day", "trailing") == baseline
    assert baseline[1][1:] == pytest.approx((150_000, 300_000), rel=0.05)


def test_top_page_estimates(spark, source):
    counts = dict(
        sql_rows("SELECT page, count(page) FROM raw_events GROUP BY ALL", source)
    )
    total = sum(counts.values())
    estimates = dict(rows(traffic.approx_top_pages(spark, source)))
    assert {page for page, count in counts.items() if count >= 0.002 * total} <= set(
        estimates
    )
    for page, estimate in estimates.items():
        assert counts[page] >= 0.001 * total >= abs(estimate - counts[page])


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "case when id % 100 = 0 then -1 when id % 250 = 1 then -2 else id end as v"
    )
    frequent_df = heavy_hitters(spark.range(500_000).selectExpr(value_expr), "v", 0.01)
    [(value, estimate, total)] = rows(frequent_df)
    assert (value, total) == (-1, 500_000) and estimate == pytest.approx(5000, abs=1250)
