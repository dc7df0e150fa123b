"""Checkpoint intermediate results to shared storage, so that they survive executor loss."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ludorec.runtime.files import Location

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    uri = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not uri:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        uri = tempfile.mkdtemp(prefix="ludorec-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(uri)
    return Location(spark, uri)


def resolve_output_dir(spark: SparkSession, output: str | None) -> Location:
    """Return ``output`` if given, otherwise a new location under the checkpoint directory."""
    if output is not None:
        return Location(spark, output)
    output_dir = get_checkpoint_dir(spark) / f"output-{uuid.uuid4().hex}"
    log.info("writing to %s", output_dir.uri)
    return output_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet, so later reads can prune columns and skip row groups."""
    spark = df.sparkSession
    table_dir = get_checkpoint_dir(spark).new_temporary_folder() / "rows"
    df.write.parquet(table_dir.uri)
    return spark.read.schema(df.schema).parquet(table_dir.uri)
