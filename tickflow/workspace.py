"""Working directories on shared cluster storage."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickflow import filesystem
from tickflow.session import PARQUET_TIMESTAMP_CONFIG, temporary_settings
from tickflow.settings import SettingError

log = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise SettingError(
            "spark.checkpoint.dir must name a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickflow-"))
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique directory path for the tables, checkpoints and models of one job run."""
    location = f"{get_checkpoint_dir(spark)}/tickflow/{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, location)
    return location


def write_and_reload(df: DataFrame, location: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new plain Parquet table and read it back."""
    spark = df.sparkSession
    with temporary_settings(spark, PARQUET_TIMESTAMP_CONFIG):
        df.write.parquet(location, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table and read it back.

    This truncates the lineage in a way that tolerates executor loss. It also gives the planner
    accurate size statistics, so the result is broadcast only if it is actually small.
    """
    spark = df.sparkSession
    scratch_dir = f"{get_checkpoint_dir(spark)}/tickflow/scratch-{uuid.uuid4().hex}"
    filesystem.make_temp_dir(spark, scratch_dir)
    return write_and_reload(df, f"{scratch_dir}/rows")
