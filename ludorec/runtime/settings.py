"""Size thresholds for choosing an execution strategy. They never affect exact results."""

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.ludorec.broadcastBytes"
COLLECT_BYTES_KEY = "spark.ludorec.collectBytes"
CHUNK_ROWS_KEY = "spark.ludorec.chunkRows"

# About ten seconds of work per task in each training iteration.
MAX_CHUNKS_PER_TASK = 128
# Maximum number of scan tasks that send their sketch or top-k list to a single merge task.
MAX_SUMMARIES = 2048


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def max_collect_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of per-game sums that one task may collect per training iteration."""
    return int(spark.conf.get(COLLECT_BYTES_KEY, str(256 << 20)))


def chunk_rows(spark: SparkSession) -> int:
    """Return the rows per chunk for hot keys, replicated rows and the smallest training block."""
    return int(spark.conf.get(CHUNK_ROWS_KEY, "100000"))


def iteration_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for cached, repeatedly read data, which AQE no longer resizes.

    The count is high enough to bound task duration and to use every core, given enough chunks.
    """
    n_chunks = n_rows // chunk_rows(spark) + 1
    n_cores = spark.sparkContext.defaultParallelism
    return min(
        n_chunks, n_cores * math.ceil(n_chunks / (n_cores * MAX_CHUNKS_PER_TASK))
    )


def get_task_count(spark: SparkSession, n_parts: int) -> int:
    """Return the task count for ``n_parts`` bounded-size chunks, processed sequentially per task.

    Each chunk gets its own task, up to the session's number of shuffle partitions.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(n_parts, n_partitions), math.ceil(n_parts / MAX_CHUNKS_PER_TASK))
