"""The shared directory for checkpoints and for the output of jobs run without an output directory."""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``DataFrame.checkpoint``.

    Only a session on a single machine may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lanescope-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{ensure_checkpoint_dir(spark)}/lanescope-{uuid.uuid4().hex}"
