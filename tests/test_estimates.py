"""Tests for approximate and heuristic jobs, checked against exact results and their guaranteed bounds."""

import math
from collections import defaultdict

import pytest

from lanescope.analytics.communities import trade_communities
from lanescope.analytics.prices import approx_unit_value_quantiles
from lanescope.analytics.rollups import approx_distinct_sources, heavy_origin_headings
from tests.support import collect_sorted_rows, run_spec_query


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_sources_are_within_five_percent(spark, data_dir):
    sources = defaultdict(list)
    for flow in run_spec_query(data_dir, "screened_flows").to_pylist():
        if flow["to_member"] and flow["at_risk"]:
            for group in [
                (importer, t)
                for importer in (flow["importer_iso3"], None)
                for t in (flow["t"], None)
            ]:
                sources[group].append((flow["exporter_iso3"], flow["k"]))
    actual = collect_sorted_rows(approx_distinct_sources(spark, data_dir))
    assert len(actual) == len(sources)
    for importer, t, flow_count, source_count in actual:
        exact_count = len(set(sources[importer, t]))
        assert flow_count == len(sources[importer, t])
        assert abs(source_count - exact_count) <= max(2, 0.05 * exact_count)


def test_price_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    prices = defaultdict(list)
    for flow in (
        run_spec_query(data_dir, "priced_flows").sort_by("unit_value").to_pylist()
    ):
        prices[flow["t"], flow["k"][:4]].append(flow["unit_value"])
    actual = collect_sorted_rows(approx_unit_value_quantiles(spark, data_dir))
    assert len(actual) == len(prices)
    for t, heading, count, *quantiles in actual:
        sorted_prices = prices[t, heading]
        assert count == len(sorted_prices) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            lower_bound = sorted_prices[
                max(math.floor((probability - 0.01) * count), 1) - 1
            ]
            upper_bound = sorted_prices[
                min(math.ceil((probability + 0.01) * count) + 1, count) - 1
            ]
            assert lower_bound * (1 - 1e-9) <= quantile <= upper_bound * (1 + 1e-9)


def test_heavy_headings_are_exactly_those_meeting_share_threshold(spark, data_dir):
    totals = defaultdict(int)
    for flow in run_spec_query(data_dir, "screened_flows").to_pylist():
        if flow["at_risk"] and (flow["value_usd"] or 0) > 0:
            totals[flow["exporter_iso3"], flow["k"][:4]] += flow["value_usd"]
    threshold = 0.0015 * sum(totals.values())
    expected = sorted(
        (*group, value) for group, value in totals.items() if value >= threshold
    )
    assert 0 < len(expected) < len(totals)
    assert collect_sorted_rows(heavy_origin_headings(spark, data_dir)) == expected


def modularity(edges: dict, labels: dict) -> float:
    total_weight = sum(edges.values())
    strength = defaultdict(float)
    for edge, weight in edges.items():
        for node in edge:
            strength[labels[node]] += weight / (2 * total_weight)
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if labels[a] == labels[b]
    )
    return internal_weight / total_weight - sum(share**2 for share in strength.values())


def greedy_modularity_communities(edges: dict) -> dict:
    labels = {node: node for edge in edges for node in edge}
    total_weight = sum(edges.values())
    while True:
        strength, pair_weights = defaultdict(int), defaultdict(int)
        for edge, weight in edges.items():
            a, b = sorted(labels[node] for node in edge)
            strength[a] += weight
            strength[b] += weight
            pair_weights[a, b] += weight
        gains = [
            (2 * total_weight * weight - strength[a] * strength[b], a, b)
            for (a, b), weight in pair_weights.items()
            if a != b
        ]
        gain, target_label, source_label = max(gains, default=(0, None, None))
        if gain <= 0:
            return labels
        labels = {
            country: target_label if label == source_label else label
            for country, label in labels.items()
        }


def test_communities_reach_greedy_modularity_and_are_deterministic(
    spark, data_dir, configure
):
    edges = defaultdict(lambda: defaultdict(int))
    for lane in run_spec_query(data_dir, "network_lanes").to_pylist():
        edges[lane["k"][:2]][lane["exporter_iso3"], lane["importer_iso3"]] += lane[
            "value_usd"
        ]
    actual = collect_sorted_rows(trade_communities(spark, data_dir))
    labels_by_chapter = defaultdict(dict)
    for chapter, country, community in actual:
        labels_by_chapter[chapter][country] = community
    assert labels_by_chapter.keys() == edges.keys() and sum(
        map(len, labels_by_chapter.values())
    ) == len(actual)
    for chapter, labels in labels_by_chapter.items():
        greedy_labels = greedy_modularity_communities(edges[chapter])
        assert labels.keys() == greedy_labels.keys()
        assert all(
            labels[label] == label and label <= country
            for country, label in labels.items()
        )
        assert (
            modularity(edges[chapter], labels)
            >= modularity(edges[chapter], greedy_labels) - 1e-9
        )
    configure("spark.sql.shuffle.partitions", "3")
    assert collect_sorted_rows(trade_communities(spark, data_dir)) == actual
