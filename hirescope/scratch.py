"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hirescope.session import is_local
from hirescope.sources.files import HadoopPath

log = logging.getLogger(__name__)

KEEP_FILES_CONF = "spark.hirescope.keepWorkingFiles"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; a local session may do without the setting."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="hirescope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory under the shared directory.

    It is deleted when the application exits, unless the session sets `KEEP_FILES_CONF` to true.
    """
    scratch_dir = (
        HadoopPath(spark, get_shared_dir(spark))
        / f"hirescope-{purpose}-{uuid.uuid4().hex}"
    )
    if spark.conf.get(KEEP_FILES_CONF, "false") == "true":
        log.info("Keeping %s", scratch_dir)
        scratch_dir.make_folder()
    else:
        scratch_dir.make_temporary_folder()
    return str(scratch_dir)


def freeze(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, purpose: str) -> DataFrame:
    """Like `freeze`, for large data: uses Parquet for compression, column pruning and pushdown."""
    path = f"{create_scratch_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
