"""Tests for the models: agreement with dense NumPy reference fits and accuracy on held-out data."""

import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from lanescope.models.clusters import lane_trend_clusters
from lanescope.models.expected_trade import unexpected_trade_model
from lanescope.models.listings import listing_likelihood, listing_model_backtest
from lanescope.models.new_suppliers import (
    next_supplier_prediction,
    supplier_model_backtest,
)
from lanescope.models.survival import lane_survival_model
from lanescope.models.weights import missing_weight_model
from tests.made_up import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_spec_query,
    write_tables,
)

LANE_KEY = ["exporter_iso3", "importer_iso3", "k"]
YEARS = list(range(2017, 2025))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_lane(df) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().set_index(LANE_KEY, verify_integrity=True).sort_index()
    )


def load_yearly_values(data_dir) -> pd.DataFrame:
    flows = (
        run_spec_query(data_dir, "screened_flows")
        .to_pandas()
        .query("value_usd > 0 and 2017 <= t <= 2024")
    )
    yearly_values = (
        flows.groupby([*LANE_KEY, "to_member", "at_risk", "t"])["value_usd"]
        .sum()
        .unstack(fill_value=0)
    )
    return yearly_values.reindex(columns=YEARS, fill_value=0).reset_index(
        ["to_member", "at_risk"]
    )


def test_expected_trade_matches_dense_least_squares_fit(spark, data_dir):
    lanes = run_spec_query(data_dir, "lanes").to_pandas()
    design_matrix = pd.get_dummies(lanes[LANE_KEY]).to_numpy(float)
    fixed_effects = np.linalg.lstsq(
        design_matrix, np.log(lanes["value_usd"]), rcond=1e-10
    )[0]
    expected = (
        lanes.assign(fit=np.exp(design_matrix @ fixed_effects))
        .query("to_member and at_risk")
        .set_index(LANE_KEY)
        .sort_index()
    )
    actual = index_by_lane(unexpected_trade_model(spark, data_dir))
    assert actual["value_usd"].to_dict() == expected["value_usd"].to_dict()
    np.testing.assert_allclose(actual["expected_value_usd"], expected["fit"], rtol=1e-9)
    np.testing.assert_allclose(
        actual["excess_factor"], expected["value_usd"] / expected["fit"], rtol=1e-9
    )


def test_expected_trade_fits_disconnected_lanes_exactly(spark, tmp_path):
    flows = [
        (2024, 1, 2, "610910", Decimal(5), None),
        (2024, 4, 5, "710812", Decimal(900), None),
    ]
    data_dir = write_tables(tmp_path, {**make_edge_case_tables(), "trade_flows": flows})
    assert_same_rows(
        unexpected_trade_model(spark, data_dir),
        [("AAA", "BBB", "610910", 5000, 5000.0, 1.0)],
    )


def test_survival_model_matches_newton_raphson_logistic_fit(spark, data_dir):
    lanes = load_yearly_values(data_dir)

    def build_features(df, year):
        return np.column_stack(
            [np.ones(len(df)), np.log(df[year]), df[year - 1] > 0, df["at_risk"]]
        )

    active_lanes = {year: lanes[lanes[year] > 0] for year in YEARS}
    design_matrix = np.vstack(
        [build_features(active_lanes[year], year) for year in YEARS[1:-1]]
    )
    survived = np.concatenate(
        [active_lanes[year][year + 1] > 0 for year in YEARS[1:-1]]
    )
    coefficients = np.zeros(4)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        coefficients += np.linalg.solve(
            design_matrix.T * (probs * (1 - probs)) @ design_matrix,
            design_matrix.T @ (survived - probs),
        )
    lanes_to_score = active_lanes[2024].query("to_member and at_risk")
    actual = index_by_lane(lane_survival_model(spark, data_dir))
    assert actual["value_usd"].to_dict() == lanes_to_score[2024].to_dict()
    expected = 1 / (1 + np.exp(-build_features(lanes_to_score, 2024) @ coefficients))
    np.testing.assert_allclose(actual["survival_probability"], expected, rtol=1e-7)


def test_clusters_are_compact_and_lanes_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    values = load_yearly_values(data_dir).query("at_risk")[YEARS]
    actual = index_by_lane(lane_trend_clusters(spark, data_dir))
    assert actual["value_usd"].to_dict() == values.sum(axis=1).to_dict()
    assert actual["cluster_no"].between(0, 7).all()
    yearly_shares = values.div(values.sum(axis=1), axis=0)
    centroids = yearly_shares.groupby(actual["cluster_no"]).mean()
    distances = ((yearly_shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[
        np.arange(len(yearly_shares)), centroids.index.get_indexer(actual["cluster_no"])
    ]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_distances.sum()
        <= 0.6 * ((yearly_shares - yearly_shares.mean()) ** 2).to_numpy().sum()
    )


def test_weight_model_outperforms_product_median_price_baseline(spark, sample_dir):
    train_df = run_spec_query(sample_dir, "priced_flows").to_pandas().query("t < 2024")
    test_df = (
        index_by_lane(missing_weight_model(spark, sample_dir)).dropna().reset_index()
    )
    median_price = (
        test_df["k"]
        .map(train_df.groupby("k")["unit_value"].median())
        .fillna(train_df["unit_value"].median())
    )

    def mean_abs_log_error(predicted):
        return np.abs(
            np.log(predicted / test_df["weight_metric_tons"].astype(float))
        ).mean()

    assert mean_abs_log_error(test_df["predicted_weight"]) <= 0.7 * mean_abs_log_error(
        test_df["value_usd"] / median_price
    )


@pytest.mark.parametrize(
    "first_year", [2016, 2024], ids=["with history", "without history"]
)
def test_weight_model_predicts_every_lane_without_target_leakage(
    spark, tmp_path, first_year
):
    tables = make_edge_case_tables()
    flows = [flow for flow in tables["trade_flows"] if (flow[0] or 0) >= first_year]
    altered_flows = [
        flow if flow[0] < 2024 else (*flow[:5], Decimal(77)) for flow in flows
    ]
    original_dir = write_tables(tmp_path / "original", {**tables, "trade_flows": flows})
    altered_dir = write_tables(
        tmp_path / "altered", {**tables, "trade_flows": altered_flows}
    )
    actual = index_by_lane(missing_weight_model(spark, original_dir))
    current_lanes = (
        run_spec_query(original_dir, "clean_trade_flows")
        .to_pandas()
        .query("t == 2024 and value_usd > 0")
        .groupby(LANE_KEY)
    )
    weights_by_lane = {
        lane: list(tons) for lane, tons in current_lanes["weight_metric_tons"]
    }
    assert actual["value_usd"].to_dict() == current_lanes["value_usd"].sum().to_dict()
    assert actual["weight_metric_tons"].to_dict() == {
        lane: sum(tons) if all((weight or 0) > 0 for weight in tons) else None
        for lane, tons in weights_by_lane.items()
    }
    assert (
        np.isfinite(actual["predicted_weight"]).all()
        and (actual["predicted_weight"] > 0).all()
    )
    altered_result = index_by_lane(missing_weight_model(spark, altered_dir))
    np.testing.assert_allclose(
        altered_result["predicted_weight"], actual["predicted_weight"], rtol=1e-9
    )


def test_listing_model_outperforms_baseline_on_held_out_edition(spark, sample_dir):
    backtest = listing_model_backtest(spark, sample_dir).first()
    assert backtest.positives > 10
    assert backtest.model_auc > max(0.8, backtest.baseline_auc)


def test_listing_model_learns_that_low_priced_exports_get_listed(spark, tmp_path):
    rng = random.Random(19)
    goods = range(10, 70)
    low_priced_goods = rng.sample(goods, 24)
    flows = [
        (
            year,
            exporter,
            2,
            f"{good}0000",
            Decimal(100),
            Decimal(9 if exporter == 1 and good in low_priced_goods else 1),
        )
        for year in range(2019, 2025)
        for exporter in (1, 4, 5)
        for good in goods
    ]
    editions = [
        (year, "Alpha", f"Good {good}", None, "X", None)
        for year, count in ((2020, 6), (2022, 12), (2024, 18))
        for good in low_priced_goods[:count]
    ]
    tables = {
        "trade_flows": flows,
        "risk_editions": editions,
        "good_codes": [(f"good {n}", str(n)) for n in goods],
    }
    ranked_df = listing_likelihood(
        spark, write_tables(tmp_path, {**make_edge_case_tables(), **tables})
    )
    top_ranked_df = ranked_df.where("row_no <= 6").select("origin_iso3", "good_norm")
    assert_same_rows(
        top_ranked_df, [("AAA", f"good {good}") for good in low_priced_goods[18:]]
    )


def test_listing_ranking_excludes_currently_flagged_pairs(spark, awkward_dir):
    listings = (
        run_spec_query(awkward_dir, "all_listings")
        .to_pandas()
        .query("flagged and edition_year == 2026")
    )
    ranked_df = (
        listing_likelihood(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .sort_values("row_no")
    )
    pairs = set(zip(ranked_df["origin_iso3"], ranked_df["good_norm"]))
    assert pairs and pairs.isdisjoint(
        zip(listings["origin_iso3"], listings["good_norm"])
    )
    assert ranked_df["row_no"].tolist() == list(range(1, len(pairs) + 1))
    assert (
        ranked_df["likelihood"].is_monotonic_decreasing
        and ranked_df["likelihood"].between(0, 1).all()
    )


def test_supplier_model_outperforms_baseline_on_held_out_year(spark, large_sample_dir):
    # The smaller sample has too few positives (candidate lanes that become active) for a meaningful AUC.
    backtest = supplier_model_backtest(spark, large_sample_dir).first()
    assert backtest.positives > 10
    assert backtest.model_auc > max(0.8, backtest.baseline_auc)


def test_supplier_model_learns_that_large_origins_gain_importers_and_ranks_every_candidate(
    spark, tmp_path
):
    origins = range(1, 6)
    members = range(10, 22)
    years = range(2017, 2025)
    flows = [
        (year, 30, member, "610910", Decimal(1), None)
        for year in years
        for member in members
    ]
    flows += [
        (year, origin, 30, "610910", Decimal(10**origin), None)
        for year in years
        for origin in origins
    ]
    # Each year, the largest origin starts exporting to one more bloc member.
    flows += [
        (year, 5, member, "610910", Decimal(1), None)
        for year in years
        for member in members[: year - 2017]
    ]
    tables = {
        "trade_flows": flows,
        "countries": [
            (code, f"Land {code}", None, f"L{code:02d}")
            for code in (*origins, *members, 30)
        ],
        "bloc_members": [("EU", f"L{member}") for member in members],
        "risk_list": [
            (f"Land {origin}", "Garments", None, "X", None) for origin in origins
        ],
    }
    predictions_df = next_supplier_prediction(
        spark, write_tables(tmp_path, {**make_edge_case_tables(), **tables})
    )
    ranked_rows = (
        predictions_df.where("importer_iso3 = 'L21'").orderBy("place").collect()
    )
    assert [(row.place, row.exporter_iso3) for row in ranked_rows] == [
        (6 - n, f"L0{n}") for n in reversed(origins)
    ]
    assert ranked_rows[0].probability > 3 * ranked_rows[1].probability


def test_predicted_suppliers_are_listed_and_new(spark, data_dir):
    existing_lanes = set(load_yearly_values(data_dir).index)
    rules = collect_sorted_rows(
        run_spec_query(data_dir, "risk_rules").select(["origin_iso3", "hs_code"])
    )
    members = set(run_spec_query(data_dir, "members")["iso3"].to_pylist())
    predictions_df = index_by_lane(next_supplier_prediction(spark, data_dir))
    assert len(predictions_df) and existing_lanes.isdisjoint(predictions_df.index)
    assert predictions_df["probability"].between(0, 1).all()
    ranks = predictions_df.groupby(["importer_iso3", "k"])["place"]
    assert (ranks.min() == 1).all() and (ranks.max() == ranks.nunique()).all()
    rule_keys = set(rules)
    for exporter, importer, k in predictions_df.index:
        assert importer in members and exporter != importer
        assert any((exporter, k[:length]) in rule_keys for length in range(1, 7))
