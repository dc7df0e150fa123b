"""Row positions and running totals in a sort order, without shuffling a whole group to one task.

Rows are range-partitioned, so a large group is spread over many partitions. Each *span* (a group's
rows within one partition) is aggregated, and prefix sums over the few spans give their offsets.
"""

import math
from collections.abc import Sequence
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from ludorec.functions.batches import Batches
from ludorec.operators.joins import join_dimension, with_row_id
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint, checkpoint_to_parquet
from ludorec.runtime.shipping import map_batches

Order = Sequence[Column | str]


def sort_with_salt(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort like ``orderBy``, salting the keys so that hot keys are split across partitions."""
    partitioned = (
        with_row_id(df, "_tag").repartitionByRange(*order_by, "_tag").drop("_tag")
    )
    return partitioned.sortWithinPartitions(*order_by)


def with_position(
    df: DataFrame, order_by: Order, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a contiguous, 0-based ``position`` and ``group_size`` within each group of non-null keys.

    Tied rows get consecutive positions.
    """
    partitioned = _materialize_range_partitions(
        sort_with_salt(df, [*group_cols, *order_by])
    )
    span_key = [*group_cols, "_range"]
    window = Window.partitionBy(*group_cols)
    span_end = F.sum("_rows").over(window.orderBy("_range"))
    spans = (
        partitioned.groupBy(span_key)
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            *span_key,
            (span_end - 1 - col("_last")).alias("_shift"),
            F.sum("_rows").over(window).alias("group_size"),
        )
    )
    return _join_spans(partitioned, spans, group_cols).select(
        *df.columns, (col("_serial") + col("_shift")).alias("position"), "group_size"
    )


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Order,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<value>_so_far`` (including the current row) and ``<value>_total`` within each group.

    The input should be pre-aggregated to one row per group and sort key.
    """
    sort_keys = [*group_cols, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    copied = sorted_df.withColumns(
        {f"_{name}_in_range": col(name) for name in value_cols}
    )
    cumsum = partial(_cumsum_partition, names=copied.columns[len(df.columns) :])
    partitioned = _materialize_range_partitions(
        map_batches(copied, cumsum, copied.schema.toNullable().toDDL())
    )
    span_key = [*group_cols, "_range"]
    window = Window.partitionBy(*group_cols)
    spans = (
        partitioned.groupBy(span_key)
        .agg(
            *(F.sum(name).alias(name) for name in value_cols),
            *(
                max_by(f"_{name}_in_range", "_serial").alias(f"_{name}_end")
                for name in value_cols
            ),
        )
        .select(
            *span_key,
            *(
                (
                    F.sum(name).over(window.orderBy("_range")) - col(f"_{name}_end")
                ).alias(f"_{name}_shift")
                for name in value_cols
            ),
            *(F.sum(name).over(window).alias(f"{name}_total") for name in value_cols),
        )
    )
    return _join_spans(partitioned, spans, group_cols).select(
        *df.columns,
        *(
            expr(f"_{name}_in_range + _{name}_shift AS {name}_so_far")
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )


def with_copy_number(df: DataFrame) -> DataFrame:
    """Add a 0-based ``copy_no`` that distinguishes duplicate rows.

    Duplicates are counted before the shuffle and exploded again after it. Large groups of
    duplicates are split into chunks that are exploded by different tasks.
    """
    chunk_size = settings.chunk_rows(df.sparkSession)
    n_copies = col("_copies")
    counts = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    small_groups = counts.filter(n_copies <= chunk_size).withColumn(
        "_first", lit(0).cast("long")
    )
    large_groups = (
        counts.filter(n_copies > chunk_size)
        .withColumn("_first", explode(sequence(lit(0), n_copies - 1, lit(chunk_size))))
        .repartition(*df.columns, "_first")
    )
    copy_numbers = sequence("_first", least(col("_first") + chunk_size, n_copies) - 1)
    return small_groups.unionByName(large_groups).select(
        *df.columns, explode(copy_numbers).alias("copy_no")
    )


def first_rows(df: DataFrame, n: int, order_by: Order) -> DataFrame:
    """Return the first ``n`` rows in the given order. Each task emits at most ``n`` rows.

    If there are too many partitions for one task to merge, the results are merged in two levels.
    """
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions > settings.MAX_SUMMARIES:
        # The lower 33 bits of this id are the row index within the partition.
        row_index = monotonically_increasing_id() % (1 << 33)
        indexed = df.sortWithinPartitions(*order_by).withColumn("_place", row_index)
        df = (
            indexed.filter(col("_place") < n)
            .drop("_place")
            .repartition(math.isqrt(n_partitions))
        )
    return df.orderBy(*order_by).limit(n)


def top_rows(
    df: DataFrame, k: int, order_by: Order, group_cols: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def _cumsum_partition(batches: Batches, names: Sequence[str]) -> Batches:
    """Replace columns with per-partition running totals, avoiding the shuffle a window needs."""
    totals = dict.fromkeys(names, 0)
    for batch in filter(len, batches):
        for name in names:
            cumsum = pc.cumulative_sum(batch[name].fill_null(0), totals[name])
            batch = batch.set_column(batch.column_names.index(name), name, cumsum)
            totals[name] = cumsum[-1]
        yield batch


def _materialize_range_partitions(sorted_df: DataFrame) -> DataFrame:
    """Add the partition id ``_range`` and a ``_serial`` that is consecutive within each partition.

    Checkpointing keeps the sampled range boundaries and the row ids stable for downstream reads.
    """
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return checkpoint_to_parquet(sorted_df.withColumns(id_cols))


def _join_spans(
    partitioned: DataFrame, spans: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    if group_cols:
        return join_dimension(partitioned, checkpoint(spans), [*group_cols, "_range"])
    # Safe to broadcast: without groups there is one span per partition, regardless of row count.
    return partitioned.join(broadcast(spans), "_range")
