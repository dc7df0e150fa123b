"""Hash-partition pieces into pools of bounded size and pack each pool in a separate task."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from ludorec.functions.batches import Batches, coalesce_batches
from ludorec.llm.packing import search
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint_to_parquet
from ludorec.runtime.shipping import map_batches

_POSITION_COLUMNS = ("sequence_id", "offset")


def pack_pieces(
    pieces_df: DataFrame, capacity: int, pool_size: int = 50_000, max_sweeps: int = 20
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Pieces are hash-partitioned into pools of about ``pool_size``, so each pool follows the corpus's
    length distribution and packs almost as tightly as a global packing. Offsets are contiguous from
    0, and equal-length pieces are processed in id order. Duplicate rows and null ids are packed
    normally, existing output columns are overwritten, and empty input produces empty output. The
    job fails if a length is null or outside the range 1 to ``capacity``.
    """
    checkpoint_df = checkpoint_to_parquet(pieces_df.drop(*_POSITION_COLUMNS))
    n_pools = checkpoint_df.count() // pool_size + 1
    pool_id = pmod(xxhash64(*checkpoint_df.columns), lit(n_pools)).cast("int")
    partitioned_df = checkpoint_df.repartitionById(
        settings.get_task_count(pieces_df.sparkSession, n_pools), pool_id
    )
    # Give each piece a unique id; each sequence then uses the id of its first piece.
    numbered_df = partitioned_df.sortWithinPartitions(
        "doc_id", "piece", *checkpoint_df.columns
    ).withColumns(
        {"sequence_id": monotonically_increasing_id(), "offset": lit(0).cast("long")}
    )
    pack_fn = partial(
        _pack, capacity=capacity, most_pieces=2 * pool_size, max_sweeps=max_sweeps
    )
    return map_batches(numbered_df, pack_fn, numbered_df.schema.toNullable().toDDL())


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` as bytes and its pieces' doc ids and offsets."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pack(
    batches: Batches, capacity: int, most_pieces: int, max_sweeps: int
) -> Batches:
    for pool in coalesce_batches(batches, most_pieces):
        sizes = pool["length"].fill_null(0).to_pylist()
        if min(sizes) < 1 or max(sizes) > capacity:
            raise ValueError(f"every piece must have from 1 to {capacity} tokens")
        bins = search.improve_packing(
            search.best_fit_decreasing(sizes, capacity), sizes, capacity, max_sweeps
        )
        packed = pool.take(np.concatenate(bins))
        counts = list(map(len, bins))
        bin_starts = np.repeat(np.cumsum(counts) - counts, counts)
        lengths = packed["length"].to_numpy().astype(np.int64)
        pool_offsets = np.cumsum(lengths) - lengths
        yield from (
            packed.drop_columns(list(_POSITION_COLUMNS))
            .append_column("sequence_id", packed["sequence_id"].take(bin_starts))
            .append_column("offset", pa.array(pool_offsets - pool_offsets[bin_starts]))
            .to_batches()
        )
