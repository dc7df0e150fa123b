"""Skew-aware joins that stay balanced when one key holds a large share of the rows."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from ludorec.functions.columns import comparable_columns, named, unique_column_name
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint

# Only this many of the most frequent keys are salted, which bounds the broadcast hot-key list.
# Any other key holds less than a 100,000th of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000
# Sampling this many rows per chunk estimates a hot key's row count to within about 10%.
SAMPLES_PER_CHUNK = 100
# Salt buckets are hash-partitioned, so the load is only balanced with several buckets per task.
SALT_BUCKETS_PER_TASK = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def total_bytes(table: DataFrame) -> Column:
    """Return an aggregate for the in-memory size of a table of scalars, strings and numeric arrays."""
    return coalesce(F.sum(sum(map(_field_bytes, table.schema), lit(16))), lit(0))


def measure_bytes(table: DataFrame) -> int:
    """Scan a table to measure its in-memory size, which can exceed its compressed file size.

    For an unfiltered stored table whose files are too large to broadcast, return their size instead.
    """
    if (scan_bytes := _estimate_scan_bytes(table)) > settings.max_broadcast_bytes(
        table.sparkSession
    ):
        return scan_bytes
    return table.select(total_bytes(table)).collect()[0][0]


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    dimension_bytes: int | None = None,
) -> DataFrame:
    """Join possibly skewed facts to a dimension: inner, left, left_semi or left_anti.

    The dimension is broadcast if its measured size allows; otherwise the join is salted. Pass
    ``dimension_bytes`` if the size has been measured already.
    """
    if dimension_bytes is None:
        dimension_bytes = measure_bytes(dimension)
    if dimension_bytes <= settings.max_broadcast_bytes(facts.sparkSession):
        return facts.join(broadcast(dimension), list(on), how)
    return salted_join(facts, dimension, on, how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_rows: int | None = None,
) -> DataFrame:
    """Shuffle join with salting to spread each hot key's fact rows across tasks.

    A key is hot above ``hot_rows`` fact rows (default: one chunk), and only hot keys' dimension
    rows are replicated. Unlike AQE skew join handling, this also works next to aggregations and
    in streams. Non-key columns may have any name and type.
    """
    join_keys = list(on)
    salt_column, n_buckets_column = (
        unique_column_name(name, facts, dimension) for name in ("_salt", "_pieces")
    )
    if facts.isStreaming:
        # A stream cannot be counted up front, so every key is salted. The square root balances
        # each task's share of a hot key against the dimension's replication factor.
        n_buckets = lit(math.isqrt(_get_shuffle_partitions(facts)) + 1)
        replicated = dimension
        row_hash = xxhash64(*comparable_columns(facts), spark_partition_id())
        tagged = facts.withColumn(salt_column, row_hash)
    else:
        hot_keys = find_hot_keys(facts, join_keys, hot_rows).toDF(
            *join_keys, n_buckets_column
        )
        if hot_keys.isEmpty():
            return facts.join(dimension, join_keys, how)
        n_buckets = coalesce(n_buckets_column, lit(1))
        replicated = dimension.join(broadcast(hot_keys), join_keys, "left")
        tagged = with_row_id(facts, salt_column).join(
            broadcast(hot_keys), join_keys, "left"
        )
    salted = tagged.withColumn(salt_column, pmod(xxhash64(salt_column), n_buckets))
    replicated = replicated.withColumn(
        salt_column, explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        salted.drop(n_buckets_column)
        .join(replicated.drop(n_buckets_column), [*join_keys, salt_column], how)
        .drop(salt_column)
    )


@contextmanager
def joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins run in this block skip the shuffle if co-partitioned on a subset of the join keys.

    By default Spark reshuffles on all join keys to avoid skew, so the caller must rule out skew.
    """
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row id, so that even duplicate rows can be sent to different tasks.

    A retried task may read its rows in a different order. Sorting first makes the ids
    deterministic, so losing an executor neither drops nor duplicates rows in a shuffle on them.
    """
    columns = comparable_columns(df)
    sorted_df = df.sortWithinPartitions(xxhash64(*columns), *columns)
    return sorted_df.withColumn(name, monotonically_increasing_id())


def find_hot_keys(
    facts: DataFrame, keys: list[str], hot_rows: int | None = None
) -> DataFrame:
    """Return keys with more than about ``hot_rows`` rows and their salt bucket count, ``_pieces``.

    Row counts are estimated from a sample, which only affects partitioning, never correctness.
    """
    chunk_rows = hot_rows or settings.chunk_rows(facts.sparkSession)
    fraction = min(1.0, SAMPLES_PER_CHUNK / chunk_rows)
    n_buckets = SALT_BUCKETS_PER_TASK * least(
        ceil("_chunks"), lit(_get_shuffle_partitions(facts))
    )
    return checkpoint(
        facts.select(keys)
        .sample(fraction, seed=0)
        .groupBy(keys)
        .agg((count("*") / (fraction * chunk_rows)).alias("_chunks"))
        .filter(col("_chunks") > 1)
        .orderBy(desc("_chunks"))
        .limit(MAX_HOT_KEYS)
        .select(*keys, n_buckets.alias("_pieces"))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_scan_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for the projected columns of an unfiltered scan, otherwise 0."""
    plan = table._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return (
        int(str(plan.stats().sizeInBytes()))
        if source.nodeName() == "LogicalRelation"
        else 0
    )


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return 24 + 8 * coalesce(array_size(named(field.name)), lit(0)).cast("long")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 16 + coalesce(octet_length(named(field.name)), lit(0)).cast("long")
    return lit(8)
