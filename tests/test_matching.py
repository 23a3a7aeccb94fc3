"""Tests for rule matching and rule reduction, checked against a nested-loop reference implementation."""

import random
from collections import Counter

import pytest

from lanescope.operators.matching import RuleIndex
from lanescope.operators.materialize import MAX_BROADCAST_BYTES_KEY
from lanescope.operators.rules import flag_outermost_rules, filter_outermost_rules
from tests.support import assert_same_rows, make_df, collect_sorted_rows

rng = random.Random(3)


def random_code(*lengths):
    return "".join(rng.choices("019", k=rng.choice(lengths)))


RULES = [
    (rng.choice("ABC"), rng.choice("xyz"), random_code(1, 2, 3, 3, 4, 4, 5, 6))
    for _ in range(40)
]
FLOWS = [
    (flow_id, rng.choice("AAABCD"), random_code(1, 2, 5, 6, 6, 6))
    for flow_id in range(400)
]
EXPECTED_MATCHES = [
    (*flow, *rule)
    for flow in FLOWS
    for rule in RULES
    if flow[1] == rule[0] and flow[2].startswith(rule[2])
]


@pytest.fixture
def rules(spark):
    return make_df(spark, "origin_iso3 string, good string, hs_code string", RULES)


@pytest.fixture
def flows(spark):
    return make_df(spark, "flow int, exporter_iso3 string, k string", FLOWS)


@pytest.mark.parametrize("broadcast", [True, False])
def test_index_finds_same_matches_as_nested_loop_join(
    configure, rules, flows, broadcast
):
    if not broadcast:
        configure(MAX_BROADCAST_BYTES_KEY, "0")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    index = RuleIndex(rules)
    matched_flows = {match[:3] for match in EXPECTED_MATCHES}
    assert 0 < len(matched_flows) < len(FLOWS)
    assert_same_rows(index.match(flows), EXPECTED_MATCHES)
    assert_same_rows(index.at_risk(flows), matched_flows)
    assert_same_rows(
        index.flag(flows), [(*flow, flow in matched_flows) for flow in FLOWS]
    )


def test_outermost_rules_match_each_flow_once_per_scope(rules, flows):
    matches_df = (
        RuleIndex(filter_outermost_rules(rules, "good"))
        .match(flows)
        .select("flow", "good")
    )
    assert_same_rows(matches_df, {(match[0], match[4]) for match in EXPECTED_MATCHES})


def test_each_rule_maps_to_its_shortest_covering_prefix(rules):
    flagged_rules = collect_sorted_rows(flag_outermost_rules(rules))
    for origin, _, code, _, outermost_code in flagged_rules:
        assert outermost_code == min(
            (
                prefix
                for rule_origin, _, prefix in RULES
                if rule_origin == origin and code.startswith(prefix)
            ),
            key=len,
        )
    outermost_counts = Counter(
        (origin, code)
        for origin, _, code, is_outermost, _ in flagged_rules
        if is_outermost
    )
    assert outermost_counts == Counter(
        {(origin, outermost_code) for origin, _, _, _, outermost_code in flagged_rules}
    )
