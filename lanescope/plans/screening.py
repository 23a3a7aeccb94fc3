"""Shared query plan that derives rules, cleaned flows and exposure from the input tables for all jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lanescope import presets
from lanescope.functions.keys import without_leading_zeros
from lanescope.operators.blocs import (
    Blocs,
    select_members_in_scope,
    roll_up_blocs,
    filter_importers,
    union_bloc_members,
)
from lanescope.operators.cleaning import (
    convert_units,
    drop_incomplete_rows,
    filter_year,
    normalize_flow_keys,
)
from lanescope.operators.countries import (
    build_alias_candidates,
    join_trade_countries,
    build_country_code_lookup,
    apply_alias_overrides,
    resolve_countries,
)
from lanescope.operators.exposure import aggregate_by_good, aggregate_exposure
from lanescope.operators.matching import RuleIndex
from lanescope.operators.materialize import broadcast_by_file_size, coalesce_if_tiny
from lanescope.operators.rules import (
    deduplicate_risk_rules,
    expand_risk_rules,
    filter_flagged_goods,
    get_good_code_pairs,
    normalize_tariff_mapping,
)
from lanescope.sources.tables import TableFolder


@dataclass(frozen=True, eq=False)
class Screening:
    """Input tables and the options that determine what counts as exposure.

    Attributes:
        tables: DataFrames keyed by table name, as declared in :mod:`lanescope.sources.schemas`.
        flags: Risk list columns to check. A row is flagged if any of them equals ``marker``.
        marker: The exact value that marks a row as flagged.
        blocs: Mapping of each reported bloc to the ``bloc_members`` groups it comprises.
        expand_ranges: Expand mapping entries such as ``50-63`` to every code in the range.
        drop_leading_zeros: Strip leading zeros from product codes, as a numeric cast would, to reproduce legacy figures.
    """

    tables: Mapping[str, DataFrame]
    flags: Sequence[str] = presets.FORCED_LABOR_FLAGS
    marker: str = presets.FLAG_MARKER
    blocs: Blocs = field(default_factory=presets.BLOCS.copy)
    expand_ranges: bool = False
    drop_leading_zeros: bool = False

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, **choices) -> "Screening":
        """Create a screening from the Parquet tables in ``data_dir``."""
        return cls(TableFolder(spark, data_dir), **choices)

    @cached_property
    def country_codes(self) -> DataFrame:
        """Lookup from numeric country code to ISO3 code."""
        return broadcast_by_file_size(
            build_country_code_lookup(self.lookup("countries"))
        )

    @cached_property
    def aliases(self) -> DataFrame:
        """Lookup from normalized country name to ISO3 code."""
        return apply_alias_overrides(
            build_alias_candidates(self.lookup("countries")),
            self.lookup("alias_overrides"),
        )

    @cached_property
    def members(self) -> DataFrame:
        """The ``iso3`` codes of in-scope importers. May contain duplicates, so use it in semi joins."""
        return broadcast_by_file_size(
            select_members_in_scope(self.tables["bloc_members"], self.blocs)
        )

    @cached_property
    def membership(self) -> DataFrame:
        """Mapping of each reported ``bloc`` to the ``iso3`` codes of its members."""
        return union_bloc_members(self.lookup("bloc_members"), self.blocs)

    @cached_property
    def mapping(self) -> DataFrame:
        """Valid tariff mapping rows with normalized names and codes."""
        return normalize_tariff_mapping(self.lookup("good_codes"), self.expand_ranges)

    @cached_property
    def listed(self) -> DataFrame:
        """Flagged risk list rows with their resolved countries."""
        return resolve_countries(self.flagged(self.lookup("risk_list")), self.aliases)

    @cached_property
    def rules(self) -> DataFrame:
        """Deduplicated risk rules with their listing counts."""
        return deduplicate_risk_rules(
            self.rules_of(self.flagged(self.lookup("risk_list")))
        )

    @cached_property
    def index(self) -> RuleIndex:
        """Rule index for matching, built on first access."""
        return RuleIndex(self.rules)

    def lookup(self, name: str) -> DataFrame:
        """Return a typically small input table, such as a list or mapping, coalescing it if it is tiny."""
        return coalesce_if_tiny(self.tables[name])

    def flagged(self, listings_df: DataFrame) -> DataFrame:
        """Filter any risk list or edition to its flagged rows."""
        return filter_flagged_goods(listings_df, self.flags, self.marker)

    def rules_of(self, listings_df: DataFrame) -> DataFrame:
        """Expand listings to one row per product code, adding ``origin_iso3``, ``good_norm`` and ``hs_code``."""
        resolved_df = resolve_countries(listings_df, self.aliases).withColumnRenamed(
            "country_iso3", "origin_iso3"
        )
        return expand_risk_rules(
            drop_incomplete_rows(resolved_df, "origin_iso3"),
            get_good_code_pairs(self.mapping),
        )

    def into_members(self, flows_df: DataFrame) -> DataFrame:
        """Filter flows or lanes to in-scope importers."""
        return filter_importers(flows_df, self.members)

    def clean(
        self,
        raw_flows_df: DataFrame,
        *country_filters: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Clean batch or streaming flows: add both ISO3 codes, normalize product codes and convert to USD and tons.

        Country filters are applied directly after the country joins so that Catalyst pushes them down to the lookup
        tables. Unwanted flows are then dropped by the first join on an integer country code.
        """
        flows_df = join_trade_countries(raw_flows_df, self.country_codes)
        for country_filter in country_filters:
            flows_df = country_filter(flows_df)
        flows_df = normalize_flow_keys(flows_df)
        if self.drop_leading_zeros:
            flows_df = flows_df.withColumn("k", without_leading_zeros("k"))
        return convert_units(flows_df)

    def bearing_on_exposure(self, keyed_df: DataFrame) -> DataFrame:
        """Filter flows or revisions with normalized keys to member imports matching a rule, adding both ISO3 codes."""
        return self.index.at_risk(
            self.into_members(join_trade_countries(keyed_df, self.country_codes))
        )

    def raw_flows(self, year: int | None = None) -> DataFrame:
        """Return the stored flows for ``year``, or for all years if None. The methods below take the same argument."""
        flows_df = self.tables["trade_flows"]
        return flows_df if year is None else filter_year(flows_df, year)

    def flows(self, year: int | None = None) -> DataFrame:
        """Return the cleaned flows."""
        return self.clean(self.raw_flows(year))

    def imports(self, year: int | None = None) -> DataFrame:
        """Return the cleaned flows imported by member countries."""
        return self.clean(self.raw_flows(year), self.into_members)

    def flows_at_risk(self, year: int | None = None) -> DataFrame:
        """Return the cleaned flows that match at least one rule, one row per flow."""
        return self.index.at_risk(
            self.clean(self.raw_flows(year), self.index.from_origins)
        )

    def imports_at_risk(self, year: int | None = None) -> DataFrame:
        """Return the cleaned member imports that match at least one rule, one row per flow."""
        return self.index.at_risk(
            self.clean(self.raw_flows(year), self.into_members, self.index.from_origins)
        )

    def matches(self, year: int | None = None) -> DataFrame:
        """Join the cleaned flows to the rules, returning one row per flow and matching rule."""
        return self.index.match(
            self.clean(self.raw_flows(year), self.index.from_origins)
        )

    def matched_imports(self, year: int | None = None) -> DataFrame:
        """Join the cleaned member imports to the rules, returning one row per flow and matching rule."""
        return self.index.match(
            self.clean(self.raw_flows(year), self.into_members, self.index.from_origins)
        )

    def exposure(self, year: int) -> DataFrame:
        """Aggregate member exposure for one year by importer, exporter, good and rule code."""
        return aggregate_exposure(self.matched_imports(year))

    def bloc_exposure(self, year: int) -> DataFrame:
        """Roll up exposure to bloc level, treating each bloc as a single importer."""
        return roll_up_blocs(self.exposure(year), self.membership)

    def bloc_goods(self, year: int) -> DataFrame:
        """Aggregate exposure by bloc and good."""
        return roll_up_blocs(
            aggregate_by_good(self.matched_imports(year)), self.membership
        )
