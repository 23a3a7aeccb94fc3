"""A stored flow table partitioned for per-exporter updates, since corrections and releases arrive by exporter."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from lanescope.sources.stored_table import StoredTable

DEFAULT_EXPORTER_BUCKETS = 8


def exporter_bucket(buckets: int = DEFAULT_EXPORTER_BUCKETS) -> Column:
    """Return the hash bucket of the exporter code ``i``. Null codes also get a bucket."""
    return pmod(F.hash(col("i").cast("long")), lit(buckets))


class FlowStore:
    """A table partitioned by year ``t`` and by hash bucket of exporter ``i``.

    More buckets mean less data rewritten per update, but also smaller files. The bucket count is fixed at creation.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_EXPORTER_BUCKETS
    ):
        self._table = StoredTable(spark, path, partition_by=["t", "bucket"])
        self._buckets = self._table.note("buckets", buckets)

    def exists(self) -> bool:
        """Return whether the store has been created."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._table.read().drop("bucket")

    def create(self, df: DataFrame) -> None:
        """Initialize the store with the rows of ``df``."""
        self._table.overwrite(self._arranged(df), buckets=self._buckets)

    def update(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``changes`` by applying ``merge_fn`` to their existing rows."""
        self._table.update(
            self._with_bucket(changes),
            lambda existing_df: self._arranged(merge_fn(existing_df.drop("bucket"))),
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", exporter_bucket(self._buckets))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add the bucket column and rebalance, so small partitions get one file and large ones split across tasks."""
        return self._with_bucket(df).hint("rebalance", "t", "bucket")
