"""A Parquet table with atomic writes.

Spark's overwrite mode deletes existing data before writing, and cannot write to a directory that it is reading.
Here each write goes to a new directory and then adds a small commit file listing the directories in the current
snapshot. A job that fails midway therefore leaves the previous snapshot readable, and nothing is ever deleted.
Data is stored under a hidden directory, so a plain Parquet read finds no files instead of mixing old and new rows.
Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanescope.sources import files
from lanescope.sources.tables import create_empty_df

# Named like a partition directory so that Spark can read multiple writes under one base path.
_WRITE_PREFIX = "write=w"


class StoredTable:
    """A table stored at ``path`` and partitioned by the integer columns in ``partition_by``.

    The partition columns are fixed by the first write. Until then, reading returns an empty DataFrame if a
    ``schema`` was provided and raises ``FileNotFoundError`` otherwise.

    Writes accept ``notes``: small JSON metadata values, such as a batch ID, committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
    ):
        self._spark = spark
        self._path = path
        self._commits = f"{path}/_commits"
        self._writes = f"{path}/_writes"
        self._schema = schema
        self._last_seen = {
            "number": 0,
            "partition_by": list(partition_by),
            "folders": [],
            "notes": {},
        }

    @property
    def partition_by(self) -> list[str]:
        """The partition columns."""
        return self._last_commit()["partition_by"]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._last_commit()["number"] > 0

    def note(self, key: str, default=None):
        """Return the latest committed metadata value for ``key``, or ``default`` if there is none."""
        return self._last_commit()["notes"].get(key, default)

    def read(self, partitions: Iterable[Sequence[int]] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        commit = self._last_commit()
        schema = (
            StructType.fromJson(commit["schema"]) if commit["number"] else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"No table has been committed at {self._path}")
        data_dirs = (
            commit["folders"]
            if partitions is None
            else _get_partition_dirs(commit, partitions)
        )
        if not data_dirs:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._writes)
        return reader.parquet(
            *[f"{self._writes}/{data_dir}" for data_dir in data_dirs]
        ).select(*schema.names)

    def overwrite(self, df: DataFrame, **notes) -> None:
        """Overwrite the entire table with ``df``."""
        last_commit = self._last_commit()
        self._commit(last_commit, df, self._write(df), notes)

    def append(self, df: DataFrame, **notes) -> None:
        """Append ``df`` to the table."""
        last_commit = self._last_commit()
        self._commit(last_commit, df, last_commit["folders"] + self._write(df), notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Sequence[int]], **notes
    ) -> None:
        """Overwrite partitions, identified by their values, with ``df``. Those with no rows in ``df`` become empty."""
        last_commit = self._last_commit()
        replaced_dirs = set(_get_partition_dirs(last_commit, partitions))
        retained_dirs = [
            data_dir
            for data_dir in last_commit["folders"]
            if data_dir not in replaced_dirs
        ]
        self._commit(last_commit, df, retained_dirs + self._write(df), notes)

    def update(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[Sequence[int]]:
        """Rewrite the partitions affected by ``changes`` by applying ``merge_fn`` to their existing rows.

        Returns the affected partitions. No other partition is read or written.
        """
        affected_partitions = changes.select(self.partition_by).distinct().collect()
        if affected_partitions:
            self.replace_partitions(
                merge_fn(self.read(affected_partitions)), affected_partitions
            )
        return affected_partitions

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted data directories, which the table's owner may clean up."""
        active_dirs = set(self._last_commit()["folders"])
        all_dirs = self._partition_folders(files.list_names(self._spark, self._writes))
        return [
            f"{self._writes}/{data_dir}"
            for data_dir in all_dirs
            if data_dir not in active_dirs
        ]

    def _last_commit(self) -> dict:
        """Return the latest commit. Once one is cached, probe for newer versions instead of listing all commits."""
        version = self._last_seen["number"]
        if not version and (
            commit_files := files.list_names(self._spark, self._commits)
        ):
            version = int(commit_files[-1].removesuffix(".json"))
        while files.is_file(
            self._spark, f"{self._commits}/{_commit_file_name(version + 1)}"
        ):
            version += 1
        if version > self._last_seen["number"]:
            self._last_seen = json.loads(
                files.read_text(
                    self._spark, f"{self._commits}/{_commit_file_name(version)}"
                )
            )
        return self._last_seen

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new directory and return its partition directories, relative to ``_writes``."""
        write_dir = f"{_WRITE_PREFIX}{uuid.uuid4().hex}"
        df.write.parquet(f"{self._writes}/{write_dir}", partitionBy=self.partition_by)
        return self._partition_folders([write_dir])

    def _partition_folders(self, data_dirs: list[str]) -> list[str]:
        for _ in self.partition_by:
            data_dirs = [
                f"{data_dir}/{name}"
                for data_dir in data_dirs
                for name in files.list_names(self._spark, f"{self._writes}/{data_dir}")
            ]
        return data_dirs

    def _commit(
        self, last_commit: dict, df: DataFrame, data_dirs: list[str], notes: dict
    ) -> None:
        version = last_commit["number"] + 1
        commit = {
            "number": version,
            "schema": df.schema.jsonValue(),
            "partition_by": last_commit["partition_by"],
            "folders": data_dirs,
            "notes": {**last_commit["notes"], **notes},
        }
        files.create_text(
            self._spark, self._commits, _commit_file_name(version), json.dumps(commit)
        )
        self._last_seen = commit


def _get_partition_dirs(commit: dict, partitions: Iterable[Sequence[int]]) -> list[str]:
    partition_cols = commit["partition_by"]
    partition_paths = {
        "/".join(f"{name}={value}" for name, value in zip(partition_cols, values))
        for values in partitions
    }
    return [
        data_dir
        for data_dir in commit["folders"]
        if data_dir.partition("/")[2] in partition_paths
    ]


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
