"""Compare graph reports with brute-force reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.support import assert_rows_equal, make_click_event, frame, page
from tillflow.reports.networks import resolve_identities, compute_sku_page_rank


def test_resolve_identities_finds_connected_components_with_long_chains(spark):
    rng = random.Random(1)
    edges = [(f"chain{n:03d}", f"link{n + step}") for n in range(60) for step in (0, 1)]
    edges += [
        (
            f"d{rng.randrange(80)}",
            rng.choice([None, "", "shared", *map(str, range(60))]),
        )
        for _ in range(90)
    ]
    edges += [("same", None), ("ｚ", "same"), ("🎁", "same")]

    components = []
    for mid, uid in edges:
        component = {("device", mid), *([("user", uid)] if uid else [])}
        overlapping = [other for other in components if other & component]
        components = [other for other in components if not other & component] + [
            component.union(*overlapping)
        ]
    expected = []
    for component in components:
        devices = [node_id for node_type, node_id in component if node_type == "device"]
        expected += [
            (mid, min(devices), len(devices), len(component) - len(devices))
            for mid in devices
        ]
    assert_rows_equal(
        resolve_identities(frame(spark, "mid string, uid string", edges * 2)), expected
    )


def test_sku_page_rank_matches_power_iteration(spark):
    rng = random.Random(2)
    clicks = [
        (rng.choice("abc"), rng.randrange(40) * 600, seq, rng.randrange(9))
        for seq in range(70)
    ]
    clicks += [("z", 0, 100, 0), ("z", 1799, 101, 50), ("z", 3599, 102, 60)]
    edges = Counter(
        (a[3], b[3])
        for a, b in pairwise(sorted(clicks))
        if a[0] == b[0] and a[3] != b[3] and b[1] - a[1] < 1800
    )
    click_counts = Counter(sku for *_, sku in clicks)
    out_degree = Counter(source for source, _ in edges.elements())
    scores = dict.fromkeys(click_counts, 1 / len(click_counts))
    for _ in range(20):
        dangling_mass = sum(
            score for sku, score in scores.items() if not out_degree[sku]
        )
        inflow = {
            sku: sum(
                scores[a] * n / out_degree[a] for (a, b), n in edges.items() if b == sku
            )
            for sku in scores
        }
        scores = {
            sku: 0.15 / len(scores) + 0.85 * (inflow[sku] + dangling_mass / len(scores))
            for sku in scores
        }

    rows = [
        make_click_event(seq, seconds, sku, mid=mid)
        for mid, seconds, seq, sku in clicks
    ] + [page(200, 5, "z"), make_click_event(201, 6, "x", mid="z")]
    ranked = compute_sku_page_rank(frame(spark, "page_log", rows)).collect()
    assert {row.sku_id: row.click_ct for row in ranked} == click_counts
    assert {row.sku_id: row.score for row in ranked} == pytest.approx(scores, rel=1e-12)
