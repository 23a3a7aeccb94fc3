"""Test each analytics job against hand-computed results on synthetic rows covering ties, nulls and boundaries."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from lanescope.catalog import get_all_jobs
from tests.support import assert_same_rows, write_tables

A = "AAA"
B = "BBB"
D = "DDD"
E = "EEE"
F = "FFF"
G = "GGG"
SHIRT = "610910"
GLOVE = "611691"
COFFEE = "090111"
GOLD = "710812"


def flow(exporter, importer, product, usd, tons=None, year=2024):
    return (
        year,
        exporter,
        importer,
        product,
        usd and Decimal(usd) / 1000,
        tons and Decimal(tons),
    )


def listed(good, country="Alpha"):
    return country, good, None, "X", None


def lines(file_name, *texts):
    return [(file_name, line_no, text) for line_no, text in enumerate(texts, 1)]


def utc_datetime(month, day, hour=0):
    return datetime(2025, month, day, hour, tzinfo=timezone.utc)


# Alpha is the origin on the risk list. Beta, which has two country codes, is in the EU, and Gamma is in EFTA.
FLOWS = [
    flow(1, 2, SHIRT, 100, 2),
    flow(1, 3, "6109.10", 50),
    flow(1, 2, GLOVE, 30, 1),
    flow(1, 4, COFFEE, 20, 4),
    flow(1, 4, "071080", 10, 1),
    flow(5, 2, SHIRT, 150, 1),
    flow(1, 5, SHIRT, 40, 4),
    flow(1, 2, "520100", 70, 7),
    flow(1, 4, "950300", -30),
]
RISK_LIST = [
    *map(listed, ["Garments", "Coffee", "Gold", "Textiles"]),
    ("Alpha", "Gloves", None, None, "X"),
    ("Alpha", "Toys", "X", "x", None),
    listed("Glovs", "Ghost"),
    listed("Rice", "Alhpa"),
]
GOOD_CODES = [
    ("Garments", "61"),
    ("Garments", "6109"),
    ("Gloves", "6116.91.0010"),
    ("Shirts", SHIRT),
    ("Coffee", "0901"),
    ("Gold", "7108"),
    ("Textiles", "50-52"),
    ("Toys", "9503"),
]
EDITIONS = [
    (2020, *listed("Garments")),
    (2020, *listed("Garments", "Echo")),
    (2022, "Alpha", "Toys", "X", None, None),
    (2024, *listed("GARMENTS ")),
    (2024, *listed("Toys")),
]
TABLES = {
    "trade_flows": FLOWS,
    "countries": [
        (1, "Alpha", None, A),
        (2, "Beta", None, B),
        (3, "Old Beta", None, B),
        (4, "Gamma", None, G),
        (5, "Delta", None, D),
        (6, "Echo", None, E),
        (7, "Foxtrot", None, F),
    ],
    "alias_overrides": [("ghost", "XXX")],
    "bloc_members": [("EU", B), ("EU", "YYY"), ("EFTA", G)],
    "risk_list": RISK_LIST,
    "good_codes": GOOD_CODES,
    "risk_editions": EDITIONS,
    "watch_rules": [
        (1, A, "a", "61"),
        (1, A, "b", "61"),
        (1, A, None, "6109.10"),
        (1, A, None, "99"),
        (2, D, None, "6"),
        (2, "aaa", None, "61"),
        (3, None, None, "61"),
    ],
}

NETWORK_FLOWS = [
    flow(*edge, SHIRT, usd)
    for *edge, usd in [(1, 5, 60), (6, 5, 40), (5, 2, 50), (2, 3, 99), (1, 4, 0)]
]
FLOWS_AROUND_LISTING = [
    flow(exporter, importer, SHIRT, usd, year=year)
    for year, exporter, importer, usd in [
        (2018, 1, 2, 9),
        (2019, 1, 2, 100),
        (2020, 1, 4, 30),
        (2020, 1, 5, 50),
        (2021, 1, 5, 9),
        (2019, 5, 2, 10),
        (2020, 5, 4, 50),
        (2020, 5, 4, -8),
        (2020, 1, 6, 5),
        (2020, 6, 2, 5),
        (2020, 1, 7, 5),
        (2019, 7, 2, 5),
        (2020, 7, 2, 5),
    ]
]


def expected_alpha_hub_score(iterations):
    """Return Alpha's PageRank score after the given number of iterations.

    The other two nodes link only to Alpha, so each iteration updates its score a to 0.05 + 0.85 * (1 - a).
    """
    return 0.9 / 1.85 + (1 / 3 - 0.9 / 1.85) * (-0.85) ** iterations


def example(*expected, **table_overrides):
    return {**TABLES, **table_overrides}, expected


EXAMPLES = {
    "exposure_counted_once": example(
        (B, 400, 3, 180, 3, 360, 0.45), (G, 0, 1, 20, 4, 20, None)
    ),
    "most_specific_rule_exposure": example(
        (B, A, "Garments", "6109", 150, 2, 2),
        (B, A, "Gloves", GLOVE, 30, 1, 1),
        (G, A, "Coffee", "0901", 20, 4, 1),
        risk_list=[*RISK_LIST, listed("gloves")],
    ),
    "good_overlap_pairs": example(
        ("Garments", "Gloves", 1, 30, 1),
        ("Garments", "garments", 3, 180, 3),
        ("Gloves", "garments", 1, 30, 1),
        risk_list=[*RISK_LIST, listed("garments")],
    ),
    "good_families": example(
        *[(good, "Garments", 3, 180) for good in ("Garments", "Gloves", "Shirts")],
        ("Coffee", "Coffee", 1, 20),
        risk_list=[*RISK_LIST, listed("Shirts")],
    ),
    "flow_attrition": example(
        ("other_year", 1, 1, 1),
        ("blank_code", 1, 2, 0),
        ("unknown_exporter", 1, 3, 1),
        ("unknown_importer", 0, 0, 0),
        ("importer_not_member", 1, 40, 4),
        ("origin_not_listed", 1, 150, 1),
        ("product_not_listed", 3, 50, 8),
        ("matched", 4, 200, 7),
        trade_flows=[
            *FLOWS,
            flow(99, 99, None, 1, 1, None),
            flow(99, 2, "none", 2),
            flow(None, 99, "61", 3, 1),
        ],
    ),
    "trade_quality_profile": example(
        (2024, 1, 3, 1, 1, 1, 1, 1, 2, 1),
        (None, None, 1, 1, 0, 1, 0, 0, 0, 1),
        trade_flows=[
            flow(1, 2, SHIRT, 1, 1),
            flow(1, 99, "6109.10", None, 0),
            flow(1, 2, "x", -1),
            flow(None, 2, "61", 1, 1, None),
        ],
    ),
    "duplicate_flow_keys": example(
        (2024, 1, 99, SHIRT, 3, 2, 5, 7),
        (2024, 1, 2, "61", 2, 1, None, None),
        trade_flows=[
            flow(1, 99, SHIRT, 5),
            flow(1, 99, "6109.10", 5),
            flow(1, 99, SHIRT, 7, 1),
            flow(1, 3, "61", 1),
        ]
        + [flow(1, 2, "61", None), flow(1, 2, "61", 1, 1, None)] * 2,
    ),
    "leading_zero_impact": example(
        (A, "Coffee", "0901", 1, 20, 0, 0), (A, "Gold", "7108", 0, 0, 1, 10)
    ),
    "coverage_gaps": example(
        ("good_without_code", None, None, "Glovs", None),
        ("good_without_code", None, None, "Rice", None),
        ("origin_not_in_countries", "XXX", None, None, None),
        ("member_not_in_countries", "YYY", None, None, None),
        ("unknown_country_code", None, 99, None, None),
        ("rule_without_flow", A, None, "Gold", "7108"),
        ("rule_without_flow", A, None, "Textiles", "5052"),
        trade_flows=[
            *FLOWS,
            flow(99, None, None, 1, year=2019),
            flow(1, 2, GOLD, 1, year=2023),
        ],
    ),
    "mapping_breadth": example(
        ("Garments", "chapter", 1, 180, 180 / 330),
        ("Garments", "heading", 1, 150, 150 / 330),
        ("Gloves", "widened", 1, 30, 1.0),
        ("Shirts", "exact", 1, 150, 1.0),
        ("Coffee", "heading", 1, 0, None),
        risk_list=[*RISK_LIST, listed("Shirts")],
        trade_flows=[*FLOWS, flow(1, 2, COFFEE, -20)],
    ),
    "name_suggestions": example(
        ("country", "alhpa", "alpha", 2),
        ("country", "deta", "beta", 1),
        ("good", "glovs", "gloves", 1),
        ("good", "rice", None, None),
        risk_list=[*RISK_LIST, listed(None, "Deta")],
    ),
    "supplier_concentration": example(
        (B, SHIRT, 300, 2, 0.5, 0.5, A),
        (B, GLOVE, 30, 1, 1.0, 1.0, A),
        (G, COFFEE, 20, 1, 1.0, 1.0, A),
    ),
    "origin_market_dependence": example(
        (A, "Garments", 220, 180, 180, 2, 180 / 220),
        (A, "Gloves", 30, 30, 30, 1, 1.0),
        (A, "Coffee", 20, 0, 20, 1, 1.0),
        (A, "Gold", 0, 0, 0, 1, None),
        trade_flows=[*FLOWS, flow(1, 5, GOLD, None)],
    ),
    "alternative_suppliers": example(
        (B, SHIRT, D, 1, 150, 150, 150),
        (B, SHIRT, E, 2, 150, 150, 0),
        (B, SHIRT, F, 3, 150, 5, 0),
        trade_flows=FLOWS
        + [
            flow(exporter, 5, SHIRT, usd)
            for exporter, usd in [(6, 150), (4, 5), (7, 5), (2, 999)]
        ],
    ),
    "importer_similarity": example(
        (B, G, 1, 150 * 15 / (math.hypot(150, 30) * 25)),
        trade_flows=[*FLOWS, flow(1, 4, SHIRT, 15)],
    ),
    "unit_value_outliers": example(
        *[(2024, A, D, "99", 1, 1, 1.0, 20.0), (2024, A, D, "99", 201, 1, 201.0, 20.0)]
        * 2,
        trade_flows=[
            flow(1, 5, "99", usd, 1) for usd in (0, 1, 1, 2, 10, 30, 200, 201, 201)
        ]
        + [flow(1, 5, "99", 5, 0)],
    ),
    "imputed_exposure_weight": example(
        (B, 3, 50 / 30 + 60 / 20, 2, 1),
        (G, 4, 0.0, 0, 0),
        trade_flows=FLOWS
        + [
            flow(1, 2, "6110", 60),
            flow(5, 6, "6110", 10, 1),
            flow(6, 5, "6110", 30, 1),
            flow(1, 2, "6199", 5),
        ],
    ),
    "listed_price_gap": example(
        (A, SHIRT, 140 / 6, 150.0, 1, 140 / 6 / 150),
        (A, GLOVE, 30.0, None, 0, None),
        (A, COFFEE, 5.0, None, 0, None),
    ),
    "indirect_exposure": example((B, D, A, 1, 30.0), trade_flows=NETWORK_FLOWS),
    "propagated_risk_share": example(
        (SHIRT, A, True, 1.0),
        (SHIRT, E, False, 0.0),
        (SHIRT, D, False, 0.6),
        (SHIRT, B, False, 0.6),
        trade_flows=NETWORK_FLOWS,
    ),
    "reexport_hops": example(
        (SHIRT, A, 0, A),
        (SHIRT, E, 0, E),
        (SHIRT, D, 1, A),
        (SHIRT, B, 2, A),
        trade_flows=[*NETWORK_FLOWS, flow(7, 2, SHIRT, 1), flow(2, 6, SHIRT, 1)],
        risk_list=[*RISK_LIST, listed("Shirts", "Echo")],
    ),
    "trade_hub_rank": example(
        (SHIRT, A, expected_alpha_hub_score(20)),
        (SHIRT, B, 0.05 + 0.85 * 0.75 * expected_alpha_hub_score(19)),
        (SHIRT, D, 0.05 + 0.85 * 0.25 * expected_alpha_hub_score(19)),
        trade_flows=[
            flow(*edge, SHIRT, usd)
            for *edge, usd in [(1, 2, 30), (1, 5, 10), (2, 1, 5), (5, 1, 7)]
        ]
        + [flow(5, 1, GOLD, 1), flow(1, 2, "99", 1)],
    ),
    "exposure_cube": example(
        *[
            (2024, importer, exporter, *values)
            for importer in (B, None)
            for exporter in (A, None)
            for values in [
                (None, 3, 180, 3),
                ("Garments", 3, 180, 3),
                ("Gloves", 1, 30, 1),
            ]
        ],
        trade_flows=FLOWS[:3],
    ),
    "product_tree_exposure": example(
        (2, "61", 260, 110, 1, 110 / 260),
        (4, "6109", 250, 100, 1, 0.4),
        (6, SHIRT, 250, 100, 1, 0.4),
        (4, "611", 10, 10, 1, 1.0),
        (6, "611", 10, 10, 1, 1.0),
        *[(level, "99", 0, 0, 0, None) for level in (2, 4, 6)],
        trade_flows=[FLOWS[0], FLOWS[5], flow(1, 2, "611", 10), flow(1, 2, "99", None)],
    ),
    "exposure_with_ranges": example(
        (B, A, "Textiles", "50", 5, 0),
        (B, A, "Textiles", "52", 70, 7),
        (G, A, "Coffee", "0901", 20, 4),
        trade_flows=[*FLOWS[3:], flow(1, 2, "505200", 5), flow(1, 2, "530100", 9)],
    ),
    "flag_scenario_exposure": example(
        ("child_labor", G, 1, -30, 0),
        ("forced_child_labor", B, 1, 30, 1),
        ("any", G, 2, -10, 4),
        ("forced_labor", G, 1, 20, 4),
        ("default", G, 1, 20, 4),
        *[(scenario, B, 3, 180, 3) for scenario in ("forced_labor", "default", "any")],
    ),
    "list_swap_impact": example(
        (B, A, "garments", "kept", 180, 3),
        (B, A, "gloves", "removed", 30, 1),
        (G, A, "coffee", "removed", 20, 4),
        (G, A, "toys", "added", -30, 0),
    ),
    "exposure_as_listed": example(
        *[
            (year, B, edition, 1, 10, 1)
            for year, edition in [
                (2020, 2020),
                (2021, 2020),
                (2024, 2024),
                (2025, 2024),
            ]
        ],
        trade_flows=[flow(1, 2, SHIRT, 10, 1, year) for year in range(2019, 2026)],
    ),
    "listing_trade_shift": example(
        (A, "garments", 2020, 100, 30, 0, 60),
        (E, "garments", 2020, 0, 5, 0, 0),
        trade_flows=FLOWS_AROUND_LISTING,
    ),
    "rerouting_after_listing": example(
        (A, "garments", D, 2020, 70, 50, 40, 40), trade_flows=FLOWS_AROUND_LISTING
    ),
    "authority_priorities": example(
        *[
            (B, A, f"Good {n}", 100 - n, 0, n - 9, n - 8, (100 - n) / 1749)
            for n in range(10, 30)
        ],
        (B, A, "Good 31", 69, 1, 22, 1, 69 / 1749),
        trade_flows=[flow(1, 2, str(n), 100 - n, int(n == 31)) for n in range(10, 32)],
        risk_list=[listed(f"Good {n}") for n in range(10, 32)],
        good_codes=[(f"Good {n}", str(n)) for n in range(10, 32)],
    ),
    "core_exposure_lanes": example(
        (A, B, "612", 40, 1, 40, 0.4),
        (A, G, "611", 40, 2, 80, 0.8),
        trade_flows=[
            flow(1, 4, "611", 40),
            flow(1, 2, "612", 40),
            flow(1, 2, "613", 20),
            flow(1, 2, "613", -5),
        ],
    ),
    "audit_sample": example(
        (B, A, "611", 1, 1),
        (B, A, "613", 48, 24),
        trade_flows=[flow(1, 2, "611", 1), flow(1, 2, "612", 1), flow(1, 2, "613", 48)],
    ),
    "exposure_growth": example(
        (B, "Coffee", 2020, 0, None, None, 0, 1),
        (B, "Coffee", 2021, 10, 0, None, 10, 1),
        (B, "Coffee", 2023, 20, None, None, 30, 1),
        (B, "Coffee", 2024, 30, 20, 1.5, 50, 2),
        (B, "Gold", 2024, 30, None, None, 30, 1),
        trade_flows=[
            flow(1, 2, COFFEE, usd, 1, year)
            for year, usd in [(2020, 0), (2021, 10), (2023, 20), (2024, 30)]
        ]
        + [flow(1, 2, GOLD, 30, 2)],
    ),
    "exposure_change_drivers": example(
        (B, 87, 9, -7, 50.0, 30.0, 5),
        trade_flows=[
            flow(1, 2, *lane, 2023)
            for lane in [("611", 100, 2), ("612", 10, None), ("613", 7, 1)]
        ]
        + [
            flow(1, 2, *lane)
            for lane in [("611", 180, 3), ("612", 15, 1), ("613", 0, 1), ("614", 9, 1)]
        ],
    ),
    "lane_spells": example(
        (A, B, SHIRT, 2018, 2019, 5, None),
        (A, B, SHIRT, 2022, 2022, 4, 2),
        trade_flows=[
            flow(1, 2, SHIRT, usd, 1, year)
            for year, usd in [(2018, 1), (2019, 2), (2019, 2), (2020, 0), (2022, 4)]
        ],
    ),
    "exposure_by_vintage": example(
        (date(2025, 1, 1), B, 30, 3),
        (date(2025, 1, 1), G, 20, 2),
        (date(2025, 3, 1), B, 30, 3),
        trade_flows=[flow(1, 2, COFFEE, 10, 1), flow(1, 4, COFFEE, 20, 2)],
        flow_revisions=[
            (
                1,
                utc_datetime(1, 20),
                utc_datetime(1, 31, 23),
                "upsert",
                *flow(1, 2, COFFEE, 30, 3),
            ),
            (
                2,
                utc_datetime(1, 10),
                utc_datetime(3, 1),
                "upsert",
                *flow(1, 2, COFFEE, 99, 9),
            ),
            (
                3,
                utc_datetime(1, 30),
                utc_datetime(3, 5),
                "delete",
                *flow(1, 4, COFFEE, None),
            ),
        ],
    ),
    "watchlist_exposure": example(
        (1, 3, 2, 3, 180, 3), (2, 2, 1, 1, 150, 1), (3, 0, 0, 0, 0, 0)
    ),
    "watchlist_lane_hits": example(
        (A, B, SHIRT, 150, True, 1, SHIRT),
        (A, D, SHIRT, 40, True, 1, SHIRT),
        (A, B, GLOVE, 30, True, 1, "61"),
        (A, G, COFFEE, 20, True, 0, None),
        (D, B, SHIRT, 150, False, 1, "6"),
    ),
    "minimal_watch_rules": example(
        (1, A, "61", 1), (1, A, "99", 0), (2, D, "6", 0), (2, "aaa", "61", 0)
    ),
    "similar_watchlists": example(
        (1, 2, 4, 0.8),
        (3, 4, 3, 1.0),
        watch_rules=[
            (n, A, str(n), f"1{'.' * n}{code}")
            for n, size in enumerate([5, 4, 3, 3], 1)
            for code in range(size)
        ],
    ),
    "exposure_forecast": example(
        (B, A, "Coffee", 1, 7.0, 42.0),
        (B, A, "Gold", 1, -7.0, 0.0),
        trade_flows=[
            flow(1, 2, COFFEE, 84),
            flow(1, 2, GOLD, 84, year=2017),
            flow(1, 2, GOLD, 999, year=2025),
        ],
    ),
    "release_differences": example(
        (2024, 1, 2, "62", "changed", 1, None, 1, 0),
        (2024, 1, 2, "63", "removed", 1, None, None, None),
        (2024, 1, 2, "64", "added", None, None, 4, 5),
        trade_flows=[flow(1, 2, product, 1000) for product in ("61", "6.1", "62", "63")]
        + [flow(5, 2, "63", 1)],
        trade_lines=lines(
            "a.csv",
            "t,i,j,k,v,q",
            "2024,1,2,61,2,NA",
            "2024,1,2,62,1,0",
            "2024,1,2,64,4,5",
        ),
    ),
    "adopt_new_release": example(
        (B, 0, "stored", 10, 1, 0, 0),
        (B, 1, "trade", 15, 1, 5, 0),
        (B, 2, "countries", 95, 9, 80, 8),
        (B, 3, "risk_list", 115, 11, 20, 2),
        (B, 4, "good_codes", 115, 11, 0, 0),
        *[
            (member, *step, 0, 0, 0, 0)
            for member in (G, "YYY")
            for step in enumerate(
                ["stored", "trade", "countries", "risk_list", "good_codes"]
            )
        ],
        trade_flows=[
            flow(1, 2, COFFEE, 10, 1),
            flow(5, 2, COFFEE, 20, 2),
            flow(6, 2, COFFEE, 80, 8),
        ],
        trade_lines=lines(
            "a.csv",
            "t,i,j,k,v,q",
            "2024,1,2,090111,0.015,1",
            "2024,5,2,090111,broken,1",
        ),
        lookup_lines=lines(
            "countries.csv",
            "country_code,country_name,country_iso2,country_iso3",
            "1,Alpha,,AAA",
            "2,Beta,,BBB",
            "5,Delta,,DDD",
            "6,Echo,,EEE",
            "6,East Alpha,,AAA",
        )
        + lines(
            "risk_list.csv",
            "country,good,child_labor,forced_labor,forced_child_labor",
            "Alpha,Coffee,,X,",
            "Delta,Coffee,,X,",
        ),
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield futures for the selected examples, run concurrently because a small job leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        tables, expected = EXAMPLES[name]
        assert_same_rows(
            get_all_jobs()[name](spark, write_tables(base_dir / name, tables)), expected
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_example, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_computed_rows(outcomes, name):
    outcomes[name].result()
