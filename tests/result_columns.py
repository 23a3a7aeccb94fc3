"""Expected output schema of each job: the columns and types that downstream consumers rely on."""

RESULT_SCHEMAS = {
    "adopt_new_release": (
        "importer_iso3 string, step_no int, step string, total_value_usd long, "
        "total_weight_metric_tons decimal(28,3), change_usd long, change_metric_tons decimal(28,3)"
    ),
    "alternative_suppliers": (
        "importer_iso3 string, k string, supplier_iso3 string, place int, at_risk_value_usd long, "
        "world_value_usd long, current_value_usd long"
    ),
    "approx_distinct_sources": "importer_iso3 string, t int, flow_count long, source_count long",
    "approx_unit_value_quantiles": "t int, heading string, flow_count long, p10 double, p50 double, p90 double",
    "audit_sample": "importer_iso3 string, exporter_iso3 string, k string, value_usd long, hits int",
    "authority_priorities": (
        "importer_iso3 string, exporter_iso3 string, good string, value_usd long, weight_metric_tons decimal(28,3), "
        "value_place long, weight_place long, value_share double"
    ),
    "backfill_exposure_years": (
        "t int, importer_iso3 string, exporter_iso3 string, good string, hs_code string, value_usd long, "
        "weight_metric_tons decimal(28,3)"
    ),
    "bloc_exposure": (
        "importer_iso3 string, exporter_iso3 string, good string, hs_code string, value_usd long, "
        "weight_metric_tons decimal(28,3), row_no long"
    ),
    "bloc_summary": (
        "importer_iso3 string, total_value_usd long, total_weight_metric_tons decimal(28,3), top_good string, "
        "top_value_usd long, top_weight_metric_tons decimal(28,3)"
    ),
    "bloc_top_goods": "bloc string, good string, value_usd long, weight_metric_tons decimal(28,3), row_no long",
    "check_stages": "stage string, row_count long, ok boolean",
    "clean_trade_flows": (
        "t int, i long, j long, k string, exporter_iso3 string, importer_iso3 string, value_usd long, "
        "weight_metric_tons decimal(18,3)"
    ),
    "core_exposure_lanes": (
        "exporter_iso3 string, importer_iso3 string, k string, value_usd long, row_no long, running_value_usd long, "
        "running_share double"
    ),
    "country_aliases": "name_key string, iso3 string, is_override boolean, candidate_count long",
    "coverage_gaps": "gap_kind string, iso3 string, country_code long, good string, hs_code string",
    "duplicate_flow_keys": (
        "t int, i long, j long, k string, row_count long, variant_count long, min_value_usd long, max_value_usd long"
    ),
    "export_importer_extracts": (
        "importer_iso3 string, exporter_iso3 string, k string, good string, hs_code string, value_usd string, "
        "weight_metric_tons string"
    ),
    "exposure_as_listed": (
        "t int, importer_iso3 string, edition_year int, flow_count long, value_usd long, "
        "weight_metric_tons decimal(28,3)"
    ),
    "exposure_by_origin": (
        "importer_iso3 string, exporter_iso3 string, good string, hs_code string, value_usd long, "
        "weight_metric_tons decimal(28,3), exporter_is_efta boolean, row_no long"
    ),
    "exposure_by_vintage": (
        "vintage_month date, importer_iso3 string, total_value_usd long, total_weight_metric_tons decimal(28,3)"
    ),
    "exposure_change_drivers": (
        "importer_iso3 string, change_usd long, new_usd long, ended_usd long, volume_usd double, price_usd double, "
        "unsplit_usd long"
    ),
    "exposure_counted_once": (
        "importer_iso3 string, import_value_usd long, at_risk_flows long, at_risk_value_usd long, "
        "at_risk_weight_metric_tons decimal(28,3), per_rule_value_usd long, at_risk_share double"
    ),
    "exposure_cube": (
        "t int, importer_iso3 string, exporter_iso3 string, good string, flow_count long, value_usd long, "
        "weight_metric_tons decimal(28,3)"
    ),
    "exposure_forecast": (
        "importer_iso3 string, exporter_iso3 string, good string, active_years int, slope_usd double, "
        "forecast_usd double"
    ),
    "exposure_growth": (
        "importer_iso3 string, good string, t int, value_usd long, previous_value_usd long, growth_factor double, "
        "three_year_value_usd long, place long"
    ),
    "exposure_with_ranges": (
        "importer_iso3 string, exporter_iso3 string, good string, hs_code string, value_usd long, "
        "weight_metric_tons decimal(28,3)"
    ),
    "flag_scenario_exposure": (
        "scenario string, importer_iso3 string, flow_count long, value_usd long, weight_metric_tons decimal(28,3)"
    ),
    "flow_attrition": "outcome string, flow_count long, value_usd long, weight_metric_tons decimal(28,3)",
    "flow_version_history": (
        "revision_id long, t int, i long, j long, k string, v decimal(18,3), q decimal(18,3), valid_from timestamp, "
        "valid_to timestamp, version_no long"
    ),
    "flows_touching_origins": (
        "exporter_iso3 string, importer_iso3 string, k string, value_usd long, weight_metric_tons decimal(18,3), "
        "exporter_listed boolean, importer_listed boolean"
    ),
    "good_code_crosswalk": "good_norm string, hs_codes array<string>",
    "good_families": "good string, family string, family_size long, family_value_usd long",
    "good_overlap_pairs": (
        "good_a string, good_b string, flow_count long, value_usd long, weight_metric_tons decimal(28,3)"
    ),
    "heavy_origin_headings": "exporter_iso3 string, heading string, estimated_value_usd long",
    "importer_similarity": "importer_a string, importer_b string, shared_sources long, similarity double",
    "importer_summary": (
        "importer_iso3 string, total_value_usd long, total_weight_metric_tons decimal(28,3), top_good string, "
        "top_value_usd long"
    ),
    "imputed_exposure_weight": (
        "importer_iso3 string, reported_weight_metric_tons decimal(28,3), imputed_weight_metric_tons double, "
        "filled_flows long, unfilled_flows long"
    ),
    "indirect_exposure": (
        "importer_iso3 string, hub_iso3 string, origin_iso3 string, product_count long, indirect_value_usd double"
    ),
    "lane_spells": (
        "exporter_iso3 string, importer_iso3 string, k string, first_year int, last_year int, value_usd long, "
        "gap_years int"
    ),
    "lane_survival_model": (
        "exporter_iso3 string, importer_iso3 string, k string, value_usd long, survival_probability double"
    ),
    "lane_trend_clusters": "exporter_iso3 string, importer_iso3 string, k string, value_usd long, cluster_no int",
    "leading_zero_impact": (
        "exporter_iso3 string, good string, hs_code string, missed_flows long, missed_value_usd long, "
        "false_flows long, false_value_usd long"
    ),
    "legacy_bloc_exposure": (
        "importer_iso3 string, exporter_iso3 string, good string, hs_code string, value_usd long, "
        "weight_metric_tons decimal(28,3)"
    ),
    "list_swap_impact": (
        "importer_iso3 string, exporter_iso3 string, good_norm string, status string, value_usd long, "
        "weight_metric_tons decimal(28,3)"
    ),
    "listed_price_gap": (
        "exporter_iso3 string, k string, unit_value double, unlisted_unit_value double, unlisted_exporters long, "
        "price_ratio double"
    ),
    "listing_trade_shift": (
        "origin_iso3 string, good_norm string, listed_year int, member_before_usd long, member_after_usd long, "
        "other_before_usd long, other_after_usd long"
    ),
    "load_lookup_files": "file_name string, line_no long, column_name string, field_text string",
    "load_trade_files": (
        "file_name string, line_no long, t int, i long, j long, k string, v decimal(18,3), q decimal(18,3)"
    ),
    "mapping_breadth": "good string, breadth string, code_count long, value_usd long, share_of_good double",
    "merge_flow_revisions": "t int, i long, j long, k string, v decimal(28,3), q decimal(28,3), revision_id long",
    "minimal_watch_rules": "watchlist_id long, origin_iso3 string, hs_code string, covered_rules long",
    "missing_weight_model": (
        "exporter_iso3 string, importer_iso3 string, k string, value_usd long, weight_metric_tons decimal(28,3), "
        "predicted_weight double"
    ),
    "most_specific_rule_exposure": (
        "importer_iso3 string, exporter_iso3 string, good string, hs_code string, value_usd long, "
        "weight_metric_tons decimal(28,3), flow_count long"
    ),
    "name_suggestions": "name_kind string, name_key string, suggestion string, edit_distance int",
    "origin_market_dependence": (
        "exporter_iso3 string, good string, world_value_usd long, eu_value_usd long, eea_value_usd long, "
        "market_count long, eea_share double"
    ),
    "product_tree_exposure": (
        "code_level int, code string, import_value_usd long, at_risk_value_usd long, at_risk_origins long, "
        "at_risk_share double"
    ),
    "propagated_risk_share": "k string, country_iso3 string, listed boolean, risk_share double",
    "quarantine_trade_lines": "file_name string, line_no long, line_text string, reason string",
    "reexport_hops": "k string, country_iso3 string, hops int, nearest_origin_iso3 string",
    "refresh_exposure": (
        "importer_iso3 string, exporter_iso3 string, good string, hs_code string, value_usd long, "
        "weight_metric_tons decimal(28,3), old_value_usd long, old_weight_metric_tons decimal(28,3), status string"
    ),
    "release_differences": (
        "t int, i long, j long, k string, change_kind string, old_v decimal(28,3), old_q decimal(28,3), "
        "new_v decimal(28,3), new_q decimal(28,3)"
    ),
    "reload_delivered_slices": (
        "t int, i long, replaced boolean, row_count long, value_usd long, weight_metric_tons decimal(28,3)"
    ),
    "report_bundle": "report string, line_no long, line_text string",
    "reports_from_files": (
        "importer_iso3 string, total_value_usd string, total_weight_metric_tons string, top_good string, "
        "top_value_usd string"
    ),
    "rerouting_after_listing": (
        "origin_iso3 string, good_norm string, hub_iso3 string, listed_year int, direct_drop_usd long, "
        "hub_inflow_rise_usd long, hub_outflow_rise_usd long, suspect_value_usd long"
    ),
    "resolve_countries": "country string, good string, country_norm string, country_iso3 string",
    "risk_rules": "origin_iso3 string, good string, hs_code string, listings long",
    "similar_watchlists": "watchlist_a long, watchlist_b long, shared_rules long, similarity double",
    "stream_daily_revisions": (
        "published_day date, exporter_iso3 string, upsert_count long, delete_count long, at_risk_count long"
    ),
    "stream_importer_summary": (
        "t int, importer_iso3 string, total_value_usd long, total_weight_metric_tons decimal(28,3), top_good string, "
        "top_value_usd long"
    ),
    "stream_new_lane_alerts": (
        "exporter_iso3 string, importer_iso3 string, k string, revision_id long, received_at timestamp, t int, "
        "value_usd long"
    ),
    "stream_revised_exposure": "bloc string, good string, value_usd long, weight_metric_tons decimal(28,3)",
    "stream_revision_bursts": (
        "i long, first_published_at timestamp, last_published_at timestamp, revision_count long, earliest_year int, "
        "latest_year int"
    ),
    "stream_revision_intake": "revision_id long, published_at timestamp, status string",
    "stream_trade_subset": (
        "t int, i long, j long, k string, value_usd long, weight_metric_tons decimal(18,3), exporter_iso3 string, "
        "importer_iso3 string, good string, hs_code string"
    ),
    "supplier_concentration": (
        "importer_iso3 string, k string, import_value_usd long, supplier_count long, concentration double, "
        "at_risk_share double, top_supplier_iso3 string"
    ),
    "trade_communities": "chapter string, country_iso3 string, community string",
    "trade_hub_rank": "k string, country_iso3 string, hub_score double",
    "trade_quality_profile": (
        "t int, i long, row_count long, unknown_country_rows long, blank_code_rows long, odd_code_rows long, "
        "missing_value_rows long, missing_weight_rows long, nonpositive_rows long, product_count long"
    ),
    "trade_subset": (
        "t int, i long, j long, k string, value_usd long, weight_metric_tons decimal(18,3), exporter_iso3 string, "
        "importer_iso3 string, match_side string, matched_country_iso3 string, good string, hs_code string, "
        "row_no long"
    ),
    "unexpected_trade_model": (
        "exporter_iso3 string, importer_iso3 string, k string, value_usd long, expected_value_usd double, "
        "excess_factor double"
    ),
    "unit_value_outliers": (
        "t int, exporter_iso3 string, importer_iso3 string, k string, value_usd long, "
        "weight_metric_tons decimal(18,3), unit_value double, median_unit_value double"
    ),
    "unresolved_countries": "country string, flagged_rows long",
    "watchlist_exposure": (
        "watchlist_id long, rule_count long, matched_rules long, flow_count long, value_usd long, "
        "weight_metric_tons decimal(28,3)"
    ),
    "watchlist_lane_hits": (
        "exporter_iso3 string, importer_iso3 string, k string, value_usd long, on_risk_list boolean, "
        "watchlist_count long, longest_watch_code string"
    ),
}
