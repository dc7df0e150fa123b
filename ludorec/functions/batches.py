"""Conversions between Arrow batches and numpy arrays inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]
ArrowRows = pa.RecordBatch | pa.Table


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def coalesce_batches(batches: Batches, n_rows: int) -> Iterator[pa.Table]:
    """Join consecutive batches into non-empty tables of about ``n_rows`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= n_rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def coalesce_batches_by_key(
    batches: Batches, key: str, n_rows: int
) -> Iterator[pa.Table]:
    """Like ``gather``, for rows that are sorted by a key, never cutting inside its run."""
    held = []
    for table in coalesce_batches(batches, n_rows):
        table = pa.concat_tables([*held, table])
        cut = find_run_starts(table[key].to_numpy())[-1] if len(table) >= n_rows else 0
        if cut:
            yield table.slice(0, cut)
        held = [table.slice(cut)]
    yield from held


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row number and the value of every element in a column of lists."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists).to_numpy()


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The first index of each run of consecutive rows that agree on all keys."""
    changed = np.ones(len(keys[0]), dtype=bool)
    changed[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(changed)


def split_runs(rows: ArrowRows, *keys: str) -> Iterator[ArrowRows]:
    """Slices of consecutive rows that agree on the key columns."""
    starts = find_run_starts(*(rows[key].to_numpy() for key in keys))
    for start, length in zip(starts, np.diff(starts, append=len(rows))):
        yield rows.slice(start, length)


def group_by_trial(rows: ArrowRows, order: str) -> Iterator[tuple[int, ArrowRows]]:
    """Each trial's rows, sorted by one column. Vectors have equal length within a trial."""
    ordered = rows.take(
        np.lexsort((rows[order].to_numpy(), rows["trial_id"].to_numpy()))
    )
    for part in split_runs(ordered, "trial_id"):
        yield part["trial_id"][0].as_py(), part
