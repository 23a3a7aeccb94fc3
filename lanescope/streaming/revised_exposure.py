"""Incrementally maintain bloc exposure from the flow revision feed.

A ledger table stores the versions of the flows that affect exposure. Each micro-batch looks up its revised keys in
the ledger and adds only the delta between their old and new versions to the stored totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from lanescope.catalog import job
from lanescope.functions.keys import FLOW_KEY
from lanescope.functions.measures import subtotal_aggregates
from lanescope.operators.cleaning import filter_year, normalize_flow_keys
from lanescope.operators.countries import join_trade_countries
from lanescope.operators.materialize import KeySet, materialize
from lanescope.operators.revisions import (
    VERSION_COLUMNS,
    build_initial_versions,
    get_latest_versions,
    build_revised_versions,
    filter_valid_revisions,
    version_deltas,
)
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR
from lanescope.sources.stored_table import StoredTable
from lanescope.sources.workspace import resolve_output_dir
from lanescope.streaming.runner import (
    Stream,
    checkpoint_path,
    append_batch_with_compaction,
    is_batch_committed,
    read_stream,
)


class RevisedTotals:
    """Maintains the ``ledger`` of flow versions and the ``totals`` by bloc and good, both stored under ``output``."""

    def __init__(
        self, spark: SparkSession, screening: Screening, output: str, year: int
    ):
        self._screening = screening
        self._year = year
        self._ledger = StoredTable(spark, f"{output}/ledger")
        self._totals = StoredTable(spark, f"{output}/totals")

    def initialize(self) -> None:
        """Bootstrap each table from the unrevised flows if it does not already exist."""
        if not self._ledger.exists():
            flows = normalize_flow_keys(self._screening.raw_flows(self._year))
            self._ledger.overwrite(
                build_initial_versions(
                    self._screening.bearing_on_exposure(flows)
                ).orderBy(*FLOW_KEY)
            )
        if not self._totals.exists():
            versions = self._ledger.read().withColumn("is_new", lit(True))
            self._totals.overwrite(self._sum_changes(versions))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of revisions to the totals and the ledger.

        The ledger is written last, so a batch replayed after a restart reads the same previous versions.
        """
        revisions = self._screening.bearing_on_exposure(
            filter_valid_revisions(filter_year(batch_df, self._year))
        )
        incoming = materialize(get_latest_versions(build_revised_versions(revisions)))
        if not is_batch_committed(self._totals, batch_id):
            existing = self._known_versions(incoming)
            versions = existing.withColumn("is_new", lit(False)).unionByName(
                incoming.withColumn("is_new", lit(True))
            )
            updated = self._totals.read().unionByName(self._sum_changes(versions))
            self._totals.overwrite(
                updated.groupBy("bloc", "good").agg(*subtotal_aggregates()),
                batch_id=batch_id,
            )
        append_batch_with_compaction(
            self._ledger,
            incoming,
            batch_id,
            lambda df: get_latest_versions(df).orderBy(*FLOW_KEY),
        )

    def read(self) -> DataFrame:
        """Return the value and weight for each bloc and good that still has a matching flow."""
        return self._totals.read().filter(col("flow_count") > 0).drop("flow_count")

    def _known_versions(self, incoming: DataFrame) -> DataFrame:
        """Return the ledger rows whose keys appear in ``incoming``.

        Exporters publish in bursts and compaction keeps the ledger sorted by exporter, so filtering on the batch's
        exporters (limited to known countries) lets the scan skip most of the data.
        """
        exporters = [code for (code,) in incoming.select("i").distinct().collect()]
        return KeySet(incoming, FLOW_KEY).keep(
            self._ledger.read().filter(col("i").isin(exporters))
        )

    def _sum_changes(self, versions: DataFrame) -> DataFrame:
        """Sum the deltas from ``is_new`` rows by bloc and good. Versions older than their key's latest contribute 0."""
        version = struct(*VERSION_COLUMNS)
        before = F.max(when(~col("is_new"), version))
        after = F.max(version)
        deltas = versions.groupBy(*FLOW_KEY).agg(*version_deltas(before, after))
        matches = self._screening.index.match(
            join_trade_countries(deltas, self._screening.country_codes)
        )
        importer_deltas = matches.groupBy(
            col("importer_iso3").alias("iso3"), "good"
        ).agg(*subtotal_aggregates())
        return (
            importer_deltas.join(self._screening.membership, "iso3")
            .groupBy("bloc", "good")
            .agg(*subtotal_aggregates())
        )


def track_revised_exposure(
    revisions: DataFrame, screening: Screening, output: str, year: int = REPORT_YEAR
) -> Stream:
    """Maintain the totals under ``output``. The screening rules must not change while that directory is in use."""
    totals = RevisedTotals(revisions.sparkSession, screening, output, year)
    totals.initialize()
    writer = revisions.writeStream.foreachBatch(totals.apply)
    return Stream(
        revisions.sparkSession, writer, checkpoint_path(output, "totals"), totals.read
    )


@job
def stream_revised_exposure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Update each bloc's exposure per good from a stream of corrections and deletions."""
    revisions = read_stream(spark, data_dir, "flow_revisions")
    return track_revised_exposure(
        revisions,
        Screening.of(spark, data_dir),
        resolve_output_dir(spark, output),
        year,
    ).catch_up()
