"""End-to-end release update: apply delivered trade and lookup data, publish the reports, and attribute the changes."""

from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, explode, lag, lit

from lanescope.catalog import job
from lanescope.concurrency import run_concurrently
from lanescope.functions.measures import SUMMED_AMOUNT_TYPE, total, total_weight
from lanescope.maintenance.releases import SLICE_KEY, read_release
from lanescope.operators.cleaning import convert_units, filter_year, normalize_flow_keys
from lanescope.operators.countries import (
    build_country_code_lookup,
    unresolved_countries,
)
from lanescope.operators.matching import RuleIndex
from lanescope.operators.materialize import broadcast_if_small, materialize
from lanescope.plans.publishing import publish_reports
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR
from lanescope.sources import deliveries
from lanescope.sources.tables import TableFolder, replace_table
from lanescope.sources.workspace import resolve_output_dir

# Steps are cumulative: each one after the baseline replaces one more input.
UPDATE_STEPS = ("stored", "trade", "countries", "risk_list", "good_codes")


def apply_release(
    stored_tables: Mapping[str, DataFrame],
    trade_lines: DataFrame,
    lookup_lines: DataFrame,
    output: str,
    year: int,
) -> DataFrame:
    """Publish the nine reports from the stored inputs with a delivery applied, and return the change report.

    Delivered flows replace their slices, and each delivered lookup file replaces its entire table. The Parquet tables
    ``quarantined_lines``, ``unresolved_countries`` and ``changes`` are also written to ``output``. If any screening
    stage is empty, only the first two are written. The stored inputs are not modified, so reruns are idempotent.
    """
    spark = trade_lines.sparkSession
    rejected_lines = deliveries.get_rejected_lines(
        deliveries.validate_trade_lines(trade_lines)
    )
    write_quarantine = partial(
        replace_table, rejected_lines, f"{output}/quarantined_lines"
    )
    release, lookups, _ = run_concurrently(
        spark,
        [
            partial(read_release, trade_lines),
            partial(_parse_delivered_lookups, lookup_lines),
            write_quarantine,
        ],
    )
    flows = _tag_flows_with_step_range(
        filter_year(stored_tables["trade_flows"], year), filter_year(release, year)
    )

    screenings = [Screening(stored_tables)]
    overrides = [
        {"trade_flows": flows.filter(col("last_step") > 0).select(*release.columns)}
    ]
    for override in overrides + [
        {name: lookups[name]} if name in lookups else {} for name in UPDATE_STEPS[2:]
    ]:
        screenings.append(Screening(ChainMap(override, screenings[-1].tables)))

    replace_table(
        unresolved_countries(screenings[-1].listed), f"{output}/unresolved_countries"
    )
    publish_reports(screenings[-1], output, year)
    return replace_table(
        attribute_exposure_changes(flows, screenings), f"{output}/changes"
    )


def attribute_exposure_changes(
    flows: DataFrame, screenings: Sequence[Screening]
) -> DataFrame:
    """Compute each member's exposure under each step's lookups, and its change from the previous step.

    A raw flow applies from its ``first_step`` through its ``last_step``. The lookups of all steps are unioned so that
    the flows are scanned only once.
    """
    country_codes = _union_with_index(
        (build_country_code_lookup(step.lookup("countries")) for step in screenings),
        "step_no",
    )
    country_codes = broadcast_if_small(country_codes)
    baseline = screenings[0]
    in_step_range = col("step_no").between(col("first_step"), col("last_step"))
    imports = baseline.into_members(
        flows.join(country_codes.toDF("j", "importer_iso3", "step_no"), "j")
    ).filter(in_step_range)
    imports = convert_units(
        normalize_flow_keys(
            imports.join(
                country_codes.toDF("i", "exporter_iso3", "step_no"), ["i", "step_no"]
            )
        )
    )
    rule_index = RuleIndex(
        _union_with_index((step.rules for step in screenings), "rule_step")
    )
    matches = rule_index.match(imports).filter(col("rule_step") == col("step_no"))

    # Key-only rows keep members with no matches in the output without affecting the sums.
    step_no = explode(lit(list(range(len(screenings))))).alias("step_no")
    member_steps = baseline.members.select(col("iso3").alias("importer_iso3"), step_no)
    value_col = "total_value_usd"
    weight_col = "total_weight_metric_tons"
    exposure = (
        matches.unionByName(member_steps, allowMissingColumns=True)
        .groupBy("importer_iso3", "step_no")
        .agg(
            lit(list(UPDATE_STEPS))[col("step_no")].alias("step"),
            total().alias(value_col),
            total_weight().alias(weight_col),
        )
    )
    step_window = Window.partitionBy("importer_iso3").orderBy("step_no")
    change_usd, change_tons = (
        col(name) - coalesce(lag(name).over(step_window), name)
        for name in (value_col, weight_col)
    )
    return exposure.withColumns(
        {
            "change_usd": change_usd,
            "change_metric_tons": change_tons.cast(SUMMED_AMOUNT_TYPE),
        }
    )


def _union_with_index(dfs: Iterable[DataFrame], index_col: str) -> DataFrame:
    indexed_dfs = [df.withColumn(index_col, lit(index)) for index, df in enumerate(dfs)]
    return reduce(lambda acc, df: acc.unionByName(df), indexed_dfs)


def _parse_delivered_lookups(lookup_lines: DataFrame) -> dict[str, DataFrame]:
    lines = lookup_lines.filter(
        col("file_name").isin(*deliveries.LOOKUP_FILES.values())
    )
    delivered_files = {
        name for (name,) in lines.select("file_name").distinct().collect()
    }
    tables = deliveries.split_lookup_tables(
        materialize(deliveries.parse_lookup_records(lines))
    )
    return {
        name: table
        for name, table in tables.items()
        if deliveries.LOOKUP_FILES[name] in delivered_files
    }


def _tag_flows_with_step_range(
    stored_flows: DataFrame, release: DataFrame
) -> DataFrame:
    """Union stored and delivered flows, tagging each with the ``first_step`` and ``last_step`` in which it applies."""
    final_step = lit(len(UPDATE_STEPS) - 1)
    replaced_slices = broadcast_if_small(
        release.select(*SLICE_KEY, lit(0).alias("last_step")).distinct()
    )
    tagged_flows = stored_flows.join(replaced_slices, SLICE_KEY, "left")
    return tagged_flows.withColumns(
        {"first_step": lit(0), "last_step": coalesce("last_step", final_step)}
    ).unionByName(release.withColumns({"first_step": lit(1), "last_step": final_step}))


@job
def adopt_new_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Apply delivered trade and lookup data, republish the reports, and break down each member's change by cause."""
    tables = TableFolder(spark, data_dir)
    return apply_release(
        tables,
        tables["trade_lines"],
        tables["lookup_lines"],
        resolve_output_dir(spark, output),
        year,
    )
