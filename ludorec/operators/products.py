"""Top-k matches and score quantiles between two vector tables, using block matrix multiplication.

Both tables have ``trial_id``, ``id`` and ``features``. The large side may also have ``excluded``,
the small-side ids that a row must not be matched with. Scores are only materialized as small
matrices within a task, and are reduced before any rows are emitted.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    rint,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludorec.functions.batches import (
    Batches,
    ArrowRows,
    group_by_trial,
    flatten,
    coalesce_batches,
    split_runs,
    to_list_array,
    to_matrix,
)
from ludorec.functions.selection import (
    top_k_per_row,
    quantile_ranks,
    weighted_quantiles,
)
from ludorec.operators.joins import measure_bytes
from ludorec.operators.ordering import top_rows
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint
from ludorec.runtime.shipping import map_batches, ship_package

MATCHES_SCHEMA = "trial_id BIGINT, id BIGINT, place INT, other_id BIGINT, score DOUBLE"
QUANTILES_SCHEMA = (
    "trial_id BIGINT, id BIGINT, origin BIGINT, n BIGINT, points ARRAY<DOUBLE>"
)

# Scores per block, sized to fit in a CPU core's cache.
BLOCK_CELLS = 1 << 18
# Quantiles per summary. Each merge level adds a rank error of 1 / (2 * N_QUANTILE_POINTS).
N_QUANTILE_POINTS = 1000
# Summaries merged per group.
FAN_IN = 500
# Summaries (8 kB each) that a task buffers and merges before they are checkpointed.
MAX_BUFFERED_SUMMARIES = 16_000


class ScoreBlock(NamedTuple):
    """Score matrix of ``ids`` by ``other_ids``, both ascending; excluded pairs are -inf."""

    trial_id: int
    ids: np.ndarray
    other_ids: np.ndarray
    values: np.ndarray


Reducer = Callable[[ScoreBlock], pa.RecordBatch]


def top_k_for_large_side(
    large: DataFrame, small: DataFrame, k: int, decimals: int | None = None
) -> DataFrame:
    """Return the top ``k`` dot products with ``small`` for each row of ``large``.

    Ties go to the lower id. With ``decimals``, scores are rounded to compare but returned unrounded.
    """
    small_bytes = measure_bytes(small)
    reducer = partial(_select_top_k, k=k, decimals=decimals)
    matches = _reduce_scores(
        large, small, small_bytes, reducer, MATCHES_SCHEMA, per_few=False
    )
    if small_bytes <= settings.max_broadcast_bytes(small.sparkSession):
        return matches
    score = col("score") if decimals is None else rint(col("score") * 10**decimals)
    return top_rows(matches, k, [score.desc(), "other_id"], ["trial_id", "id"])


def top_k_for_small_side(large: DataFrame, small: DataFrame, k: int) -> DataFrame:
    """Return each ``small`` row's top ``k`` dot products with ``large``; ties go to the lower id."""
    reducer = partial(_select_top_k, k=k, decimals=None)
    matches = _reduce_scores(
        large, small, measure_bytes(small), reducer, MATCHES_SCHEMA, per_few=True
    )
    return top_rows(matches, k, [desc("score"), "other_id"], ["trial_id", "id"])


def quantiles_for_small_side(large: DataFrame, small: DataFrame) -> DataFrame:
    """Summarize each ``small`` row's ``n`` dot products with ``large`` as quantile ``points``.

    The quantiles are evenly spaced, and every score is computed and counted. Each task summarizes
    its partition, and the summaries are merged in a tree of depth logarithmic in the data size.
    """
    partials = _reduce_scores(
        large,
        small,
        measure_bytes(small),
        _summarize_quantiles,
        QUANTILES_SCHEMA,
        per_few=True,
    )
    summaries = checkpoint(
        map_batches(partials, _merge_partition_summaries, QUANTILES_SCHEMA)
    )
    max_per_id = (
        summaries.groupBy("trial_id", "id").count().agg(F.max("count")).collect()[0][0]
        or 0
    )
    while max_per_id > 1:
        max_per_id = math.ceil(max_per_id / FAN_IN)
        summaries = (
            summaries.withColumn("origin", pmod(xxhash64("origin"), max_per_id))
            .groupBy("trial_id", "id", "origin")
            .applyInArrow(_merge_summaries, QUANTILES_SCHEMA)
        )
    return summaries.drop("origin")


def _reduce_scores(
    large: DataFrame,
    small: DataFrame,
    small_bytes: int,
    reducer: Reducer,
    schema: str,
    per_few: bool,
) -> DataFrame:
    """Reduce score blocks, which have one row per id of ``small`` if ``per_few``, else ``large``."""
    spark = large.sparkSession
    chunk_size = settings.chunk_rows(spark)
    ship_package(spark)

    def reduce_tile(
        large_rows: ArrowRows, small_rows: ArrowRows
    ) -> Iterator[pa.RecordBatch]:
        small_by_trial = dict(group_by_trial(small_rows, "id"))
        for trial_id, trial_rows in group_by_trial(large_rows, "id"):
            if trial_id in small_by_trial:
                yield from map(
                    reducer,
                    _score_blocks(
                        trial_id, trial_rows, small_by_trial[trial_id], per_few
                    ),
                )

    if small_bytes <= settings.max_broadcast_bytes(spark):
        small_broadcast = spark.sparkContext.broadcast(small.toArrow())

        def reduce_partition(batches: Batches) -> Batches:
            for large_rows in coalesce_batches(batches, chunk_size):
                yield from reduce_tile(large_rows, small_broadcast.value)

        return large.mapInArrow(reduce_partition, schema)

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_group(large_rows: pa.Table, small_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            list(reduce_tile(large_rows, small_rows)), arrow_schema
        )

    n_large_buckets, n_small_buckets = (
        max(1, math.ceil(df.count() / chunk_size)) for df in (large, small)
    )
    large_tiles = _group_into_tiles(
        large, "_stripe", n_large_buckets, "_band", n_small_buckets
    )
    small_tiles = _group_into_tiles(
        small, "_band", n_small_buckets, "_stripe", n_large_buckets
    )
    return large_tiles.cogroup(small_tiles).applyInArrow(reduce_group, schema)


def _group_into_tiles(
    vectors: DataFrame, bucket_col: str, n_buckets: int, other_col: str, n_other: int
) -> GroupedData:
    """Hash vectors into bounded buckets, and replicate each to every bucket of the other side."""
    return vectors.select(
        *(col(name).alias(name) for name in vectors.columns),
        pmod(xxhash64("id"), n_buckets).cast("int").alias(bucket_col),
        explode(sequence(lit(0), lit(n_other - 1))).alias(other_col),
    ).groupBy("trial_id", "_stripe", "_band")


def _score_blocks(
    trial_id: int, large: ArrowRows, small: ArrowRows, per_few: bool
) -> Iterator[ScoreBlock]:
    excluded = _excluded_cells(large, small["id"].to_numpy())
    if per_few:
        row_side = small
        col_side = large
        excluded = excluded[::-1, np.argsort(excluded[1])]
    else:
        row_side, col_side = large, small
    ids = row_side["id"].to_numpy()
    other_ids = col_side["id"].to_numpy()
    left = to_matrix(row_side["features"])
    right = to_matrix(col_side["features"]).T.copy()
    block_rows = max(1, BLOCK_CELLS // len(other_ids))
    for start in range(0, len(ids), block_rows):
        # Unlike BLAS, einsum sums every cell in the same order, so equal vectors tie exactly.
        values = np.einsum("ik,kj->ij", left[start : start + block_rows], right)
        rows, columns = excluded[
            :, slice(*np.searchsorted(excluded[0], [start, start + block_rows]))
        ]
        values[rows - start, columns] = -np.inf
        yield ScoreBlock(trial_id, ids[start : start + block_rows], other_ids, values)


def _excluded_cells(large: ArrowRows, small_ids: np.ndarray) -> np.ndarray:
    """Return excluded cells as two rows of indexes: into ``large`` (ascending) and ``small_ids``."""
    if "excluded" not in large.column_names:
        return np.empty((2, 0), dtype=np.intp)
    rows, excluded_ids = flatten(large["excluded"])
    columns = np.searchsorted(small_ids, excluded_ids).clip(max=len(small_ids) - 1)
    matched = small_ids[columns] == excluded_ids
    return np.stack([rows[matched], columns[matched]])


def _select_top_k(scores: ScoreBlock, k: int, decimals: int | None) -> pa.RecordBatch:
    sort_keys = (
        scores.values if decimals is None else np.rint(scores.values * 10**decimals)
    )
    rows, ranks, columns = top_k_per_row(sort_keys, k)
    return pa.record_batch(
        {
            "trial_id": np.full(len(rows), scores.trial_id),
            "id": scores.ids[rows],
            "place": ranks,
            "other_id": scores.other_ids[columns],
            "score": scores.values[rows, columns],
        }
    )


def _summarize_quantiles(scores: ScoreBlock) -> pa.RecordBatch:
    n_rows, n_cols = scores.values.shape
    points = np.sort(scores.values, axis=1)[
        :, quantile_ranks(n_cols, N_QUANTILE_POINTS).astype(np.intp)
    ]
    return pa.record_batch(
        {
            "trial_id": np.full(n_rows, scores.trial_id),
            "id": scores.ids,
            "origin": np.full(n_rows, scores.other_ids[0]),
            "n": np.full(n_rows, n_cols),
            "points": to_list_array(points),
        }
    )


def _merge_partition_summaries(summaries: Batches) -> Batches:
    for buffered in coalesce_batches(summaries, MAX_BUFFERED_SUMMARIES):
        for _, trial_summaries in group_by_trial(buffered, "id"):
            merged = pa.concat_tables(
                map(_merge_summaries, split_runs(trial_summaries, "id"))
            )
            yield from merged.combine_chunks().to_batches()


def _merge_summaries(summaries: pa.Table) -> pa.Table:
    parent_indices, values = flatten(summaries["points"])
    counts = summaries["n"].to_numpy()
    points = weighted_quantiles(
        values,
        (counts / np.bincount(parent_indices))[parent_indices],
        N_QUANTILE_POINTS,
    )
    key = summaries.select(["trial_id", "id", "origin"]).slice(0, 1)
    return key.append_column("n", [[counts.sum()]]).append_column("points", [[points]])
