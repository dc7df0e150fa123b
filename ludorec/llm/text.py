"""Text utilities for Python workers: Arrow UDFs, UTF-8 bytes, and word and n-gram hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from ludorec.functions.batches import Batches
from ludorec.runtime.shipping import map_batches, ship_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that is evaluated once, however often its result is referenced."""
    ship_package(spark)
    _limit_arrow_batch_size(spark)
    # Spark would inline a deterministic UDF into every filter that references its result.
    return arrow_udf(lambda texts: func(texts), return_type).asNondeterministic()


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with batch limits and memory cleanup suited to document-sized rows."""

    def run_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        # Release both pools: workers are reused, and the allocators do not share free memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return map_batches(df, run_and_release, schema)


def utf8_values(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating nulls as empty."""
    return (value.as_py() or b"" for value in texts.cast(pa.large_binary()))


def split_bytes(content: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``content`` at ascending ``offsets`` into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def batch_by_size[T](
    items: Iterable[T], limit: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield non-empty batches of consecutive items, flushing once the size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item) + 1
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashed_words: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, or an empty array for fewer than ``n`` words."""
    n_windows = max(len(hashed_words) - n + 1, 0)
    hashes = hashed_words[:n_windows].copy()
    for offset in range(1, n):
        hashes ^= hashes >> _SHIFT
        hashes *= _MULTIPLIER
        hashes += hashed_words[offset : offset + n_windows]
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster on hashes than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    equal_to_next = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    duplicate_mask = np.zeros(len(values), dtype=bool)
    duplicate_mask[order[equal_to_next]] = duplicate_mask[order[equal_to_next + 1]] = (
        True
    )
    return duplicate_mask


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With documents, the JVM and every Python worker would each
    hold several off-heap buffers of tens of megabytes.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, MAX_BATCH_BYTES)
