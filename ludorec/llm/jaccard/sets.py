"""Document shingle sets, range-partitioned by the shingles' 64-bit hashes.

A *fragment* is a range of the hash space, and a *segment* is the part of a set in one fragment.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, octet_length, xxhash64
from xxhash import xxh3_128_digest

from ludorec.functions.batches import Batches, find_run_starts, split_runs
from ludorec.llm import text
from ludorec.operators.joins import join_dimension
from ludorec.runtime import settings
from ludorec.runtime.scratch import checkpoint_to_parquet

# Number of fragments used to count pairwise overlaps.
PAIR_FRAGMENTS = 4
# Bytes of input text per fragment when counting overlaps with the whole corpus.
TEXT_BYTES_PER_FRAGMENT = 8 << 20
SHINGLES_PER_BLOCK = 1 << 19
BITMAP_WORDS = 8

# Arrays serialized to bytes for the shuffle: shingles unique to one document in a block, with their
# owners; shingles found in several documents; and document ids with their shared shingle counts.
_PAYLOAD_DTYPES = {
    "single": np.uint32,
    "owner": np.int64,
    "common": np.uint32,
    "sharer": np.int64,
    "n_shared": np.uint32,
}
_PAYLOAD_SCHEMA = "target INT, " + ", ".join(
    f"{name} BINARY" for name in _PAYLOAD_DTYPES
)
_SET_SCHEMA = (
    "doc_id BIGINT, size BIGINT, fingerprint BINARY, bitmap ARRAY<BIGINT>, "
    "segments ARRAY<ARRAY<BIGINT>>"
)
_SET_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "bitmap": pa.list_(pa.int64()),
        "segments": pa.list_(pa.list_(pa.int64())),
    }
)


@dataclass(frozen=True)
class Similarity:
    """Match criteria: the shingle length ``n_words`` and the Jaccard similarity ``threshold``."""

    n_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    def shingles(self, utf8: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. Text shorter than ``n_words`` is one shingle."""
        words = text.word_hashes(utf8.lower().split())
        return text.sorted_distinct(
            text.ngram_hashes(words, min(self.n_words, len(words)))
        )

    def is_met(self, overlap: Column | int, union: Column | int) -> Column | bool:
        """Check ``overlap / union >= threshold`` in integer arithmetic, so exact ties match."""
        return overlap * self._ratio.denominator >= union * self._ratio.numerator

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def build_shingle_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute and checkpoint the shingle set ``size`` of each ``doc_id``/``text`` row.

    Sets that overlap the rest of the corpus enough to be match candidates also get a
    ``fingerprint``, a parity ``bitmap`` and ``segments``. The rest, usually most, are pruned here.
    """
    keyed_docs = docs.withColumn("owner", coalesce("doc_id", xxhash64("text")))
    bounds = checkpoint_to_parquet(
        _corpus_overlap_bounds(keyed_docs.select("owner", "text"), similarity)
    )
    docs_with_bounds = join_dimension(keyed_docs, bounds, ["owner"], "left").fillna(
        {"n_shared": 0}
    )
    build_batches = partial(_build_set_batches, similarity=similarity)
    return checkpoint_to_parquet(
        text.map_texts(docs_with_bounds, build_batches, _SET_SCHEMA)
    )


def assign_fragments(shingles: np.ndarray, n_fragments: int) -> np.ndarray:
    """Assign each shingle to one of ``n_fragments`` equal-width hash ranges."""
    return (shingles >> 32) * np.uint64(n_fragments) >> 32


def _corpus_overlap_bounds(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute ``n_shared``, an upper bound on the shingles each ``owner`` shares with other rows.

    Fragments are counted independently and the counts are summed per document. Shingles are
    deduplicated within each block of documents before the shuffle. Within a fragment, hashes are
    truncated to 32 bits; an occasional collision only raises the bound.
    """
    spark = docs.sparkSession
    n_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    n = max(
        n_bytes // TEXT_BYTES_PER_FRAGMENT + 1, spark.sparkContext.defaultParallelism
    )

    def map_and_shuffle(df: DataFrame, map_fn: Callable[..., Batches]) -> DataFrame:
        payloads = text.map_texts(df, partial(map_fn, n=n), _PAYLOAD_SCHEMA)
        partitioned = payloads.repartitionById(
            settings.get_task_count(spark, n), "target"
        )
        return partitioned.sortWithinPartitions("target")

    fragments = map_and_shuffle(
        docs, partial(_partition_shingles, similarity=similarity)
    )
    counts = map_and_shuffle(fragments, _count_shared_shingles)
    return text.map_texts(counts, _sum_counts, "owner BIGINT, n_shared BIGINT")


def _partition_shingles(batches: Batches, similarity: Similarity, n: int) -> Batches:
    docs = (
        (owner, similarity.shingles(utf8))
        for batch in batches
        for owner, utf8 in zip(
            batch["owner"].to_pylist(), text.utf8_values(batch["text"])
        )
    )
    for block in text.batch_by_size(docs, SHINGLES_PER_BLOCK, lambda doc: len(doc[1])):
        ids, sets = zip(*block)
        shingles = np.concatenate(sets)
        owners = np.repeat(ids, list(map(len, sets)))
        is_shared = text.is_duplicated(shingles)
        unique = shingles[~is_shared]
        shared = text.sorted_distinct(shingles[is_shared])
        doc_ids, counts = np.unique(owners[is_shared], return_counts=True)
        yield _pack_payloads(
            assign_fragments(unique, n), single=unique, owner=owners[~is_shared]
        )
        yield _pack_payloads(assign_fragments(shared, n), common=shared)
        yield _pack_counts(doc_ids, counts, n)


def _count_shared_shingles(batches: Batches, n: int) -> Batches:
    for payload in _unpack_payloads(batches):
        is_shared = text.is_duplicated(
            np.concatenate([payload["single"], payload["common"]])
        )
        owners = payload["owner"][is_shared[: len(payload["single"])]]
        doc_ids = np.concatenate([owners, payload["sharer"]])
        counts = np.concatenate([np.ones(len(owners)), payload["n_shared"]])
        yield _pack_counts(*_sum_by_key(doc_ids, counts), n)


def _sum_counts(batches: Batches) -> Batches:
    for payload in _unpack_payloads(batches):
        owners, counts = _sum_by_key(payload["sharer"], payload["n_shared"])
        yield pa.record_batch({"owner": owners, "n_shared": counts})


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(group_ids, counts).astype(np.int64)


def _pack_counts(doc_ids: np.ndarray, counts: np.ndarray, n: int) -> pa.RecordBatch:
    """Pack counts partitioned by a hash of the document id, to avoid skew from strided ids."""
    id_hashes = doc_ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return _pack_payloads(
        assign_fragments(id_hashes, n), sharer=doc_ids, n_shared=counts
    )


def _pack_payloads(targets: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Group the array elements by target and serialize them into one row per target."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(targets[order])
    columns = {"target": targets[order[starts]].astype(np.int32)}
    columns |= dict.fromkeys(_PAYLOAD_DTYPES, pa.nulls(len(starts), pa.binary()))
    for name, array in arrays.items():
        values = array.astype(_PAYLOAD_DTYPES[name])[order]
        offsets = np.append(starts, len(values)) * values.itemsize
        columns[name] = text.split_bytes(values.tobytes(), offsets).cast(pa.binary())
    return pa.record_batch(columns)


def _unpack_payloads(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
    """Yield the deserialized arrays of each target. The input must be sorted by target."""
    runs = (run for batch in batches for run in split_runs(batch, "target"))
    for _, target_runs in groupby(runs, lambda run: run["target"][0].as_py()):
        buffers = {name: bytearray() for name in _PAYLOAD_DTYPES}
        for payloads in target_runs:
            for name, buffer in buffers.items():
                buffer += b"".join(payloads[name].drop_null().to_pylist())
        yield {
            name: np.frombuffer(buffers[name], dtype)
            for name, dtype in _PAYLOAD_DTYPES.items()
        }


def _build_set_batches(batches: Batches, similarity: Similarity) -> Batches:
    for batch in batches:
        sets = map(similarity.shingles, text.utf8_values(batch["text"]))
        docs = zip(batch["doc_id"].to_pylist(), batch["n_shared"].to_pylist(), sets)
        for block in text.batch_by_size(
            docs, SHINGLES_PER_BLOCK, lambda doc: len(doc[2])
        ):
            rows = [_build_set_record(*doc, similarity) for doc in block]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _SET_TYPE))


def _build_set_record(
    doc_id: int | None, n_shared: int, shingles: np.ndarray, similarity: Similarity
) -> dict:
    size = len(shingles)
    if doc_id is None or not size or not similarity.is_met(n_shared, size):
        return {"doc_id": doc_id, "size": size}
    n_bits = 64 * BITMAP_WORDS
    parities = np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits) & 1
    split_points = np.searchsorted(
        assign_fragments(shingles, PAIR_FRAGMENTS), range(1, PAIR_FRAGMENTS)
    )
    return {
        "doc_id": doc_id,
        "size": size,
        "fingerprint": xxh3_128_digest(shingles),
        "bitmap": np.packbits(parities).view(np.int64),
        "segments": np.split(shingles.view(np.int64), split_points),
    }
