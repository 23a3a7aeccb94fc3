"""Match flows to rules where the exporter is the rule's origin and the product code starts with the rule's code."""

from collections.abc import Mapping
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_overlap,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    sequence,
    split,
    substring,
    transform,
    when,
)

from lanescope.functions.keys import CHAPTER_DIGITS, LANE_KEY, PRODUCT_DIGITS, chapter
from lanescope.functions.measures import VALUE_COLUMN
from lanescope.operators.materialize import broadcast_if_small


class RuleIndex:
    """Materialized rules keyed for prefix matching. Each rule needs an ``origin_iso3`` and a non-empty ``hs_code``.

    ``startswith`` alone would be planned as a nested loop join. Using origin and chapter as join keys enables a hash
    join that compares each flow only with the few rules in its chapter. If the rules are small enough to broadcast,
    flows are matched without a shuffle. Flows must have ``exporter_iso3`` and the normalized product code ``k``.
    """

    def __init__(self, rules: DataFrame):
        self._rules = _key_by_chapter(rules)

    def match(self, flows: DataFrame, how: str = "inner") -> DataFrame:
        """Return one row per flow and matching rule, with the rule's columns. ``how="left"`` keeps unmatched flows."""
        origin_condition = col("exporter_iso3") == col("origin_iso3")
        return flows.join(
            self._rules, origin_condition & _product_match_condition(col("k")), how
        ).drop("_chapter")

    def at_risk(self, flows: DataFrame) -> DataFrame:
        """Return the flows that match at least one rule, without duplicating them."""
        return self.match(flows, "left_semi")

    def flag(
        self, flows: DataFrame, flag_col: str = "at_risk", origin: str = "exporter_iso3"
    ) -> DataFrame:
        """Flag whether the country in the ``origin`` column is listed for the product. Preserves the row count."""
        join_condition = (col(origin) == col("_origin")) & (
            chapter(col("k")) == col("_chapter")
        )
        prefixes = array(
            *[substring("k", 1, digits + 1) for digits in range(PRODUCT_DIGITS)]
        )
        is_listed = arrays_overlap("_codes", prefixes).eqNullSafe(True)
        flows_with_codes = flows.join(self._codes_by_chapter, join_condition, "left")
        return flows_with_codes.withColumn(flag_col, is_listed).drop(
            *self._codes_by_chapter.columns
        )

    def from_origins(self, flows: DataFrame) -> DataFrame:
        """Prefilter to flows whose exporter has a rule, since no others can match. Requires no product code."""
        return flows.join(
            self.origins(), col("exporter_iso3") == col("iso3"), "left_semi"
        )

    def of_listed_products(self, flows: DataFrame) -> DataFrame:
        """Return the flows whose product code starts with any rule's code, regardless of origin."""
        return match_products(
            flows, self._rules.select("hs_code").distinct(), "left_semi"
        )

    def origins(self) -> DataFrame:
        """Return the ``iso3`` of every rule's origin, including duplicates."""
        return self._rules.select(col("origin_iso3").alias("iso3"))

    @cached_property
    def _codes_by_chapter(self) -> DataFrame:
        """Codes per origin and chapter, for a left join. Unlike an existence join, that can be split on skewed keys."""
        delimited_codes = array_join(collect_set("hs_code"), " ")
        chapter_codes = (
            self._rules.groupBy("origin_iso3", "_chapter")
            .agg(delimited_codes)
            .toDF("_origin", "_chapter", "_codes")
        )
        return broadcast_if_small(chapter_codes).withColumn(
            "_codes", split("_codes", " ")
        )


def match_products(flows: DataFrame, codes: DataFrame, how: str = "inner") -> DataFrame:
    """Join flows to the rows whose ``hs_code`` is a prefix of their product code, regardless of exporter."""
    return flows.join(
        _key_by_chapter(codes), _product_match_condition(col("k")), how
    ).drop("_chapter")


def _key_by_chapter(codes: DataFrame) -> DataFrame:
    return broadcast_if_small(
        codes.withColumn("_chapter", explode(_covered_chapter_keys(col("hs_code"))))
    )


def _covered_chapter_keys(code: Column) -> Column:
    """Return the chapter keys a code prefix can match. A single digit expands to itself and its ten chapters."""
    expanded_chapters = transform(
        sequence(lit(0), lit(9)), lambda digit: concat(code, digit)
    )
    is_single_digit = length(code) < CHAPTER_DIGITS
    return when(is_single_digit, array_append(expanded_chapters, code)).otherwise(
        array(chapter(code))
    )


def _product_match_condition(product_code: Column) -> Column:
    return (chapter(product_code) == col("_chapter")) & product_code.startswith(
        col("hs_code")
    )


def annotate_matches(matches: DataFrame) -> DataFrame:
    """Add ``match_side`` and ``matched_country_iso3``. Rules always match on the exporter side."""
    return matches.withColumns(
        {"match_side": lit("exporter"), "matched_country_iso3": col("origin_iso3")}
    )


def repeat_per_listing(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per occurrence of its rule in the risk list."""
    return matches.withColumn("_copy", explode(sequence(lit(1), "listings"))).drop(
        "_copy", "listings"
    )


def union_matches(flows: DataFrame, rule_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Match flows against several rule sets in one scan, keeping duplicates. ``rule_set`` holds each set's name."""
    labeled_rules = [
        rules.select(lit(name).alias("rule_set"), "*")
        for name, rules in rule_sets.items()
    ]
    matches = RuleIndex(
        reduce(lambda left, right: left.unionByName(right), labeled_rules)
    ).match(flows)
    return matches.select("rule_set", *matches.drop("rule_set").columns)


def aggregate_lanes(flows: DataFrame, *group_cols: str) -> DataFrame:
    """Sum positive flow values by lane (exporter, importer and product)."""
    return (
        flows.filter(col(VALUE_COLUMN) > 0)
        .groupBy(*LANE_KEY, *group_cols)
        .agg(F.sum(VALUE_COLUMN).alias(VALUE_COLUMN))
    )
