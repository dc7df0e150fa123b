"""Approximate cosine similarity self-join over an inverted multi-index.

Each vector is indexed in one home cell and probes its nearest cells as a query. Only its quantized
code is shuffled to all probed cells. The full vector is shuffled, for exact verification, only to
the cells where its code could not rule out a link.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ludorec.functions.batches import Batches, ArrowRows, to_list_array, to_matrix
from ludorec.functions.draws import hash_uniform
from ludorec.llm.components import connected_components, spanning_stars
from ludorec.llm.embeddings import codes
from ludorec.llm.embeddings.multi_index import (
    MultiIndex,
    l2_normalize,
    probed_cell_mask,
)
from ludorec.llm.text import split_bytes
from ludorec.operators.joins import join_dimension
from ludorec.runtime.scratch import checkpoint, checkpoint_to_parquet
from ludorec.runtime.shipping import map_batches
from ludorec.runtime.small_tables import create_local_relation

log = logging.getLogger(__name__)

MIN_CODEWORDS = 4
SAMPLES_PER_CODEWORD = 8
# Sentinel `stop` value that indexes a vector in its home cell. Other values are probed cell ids.
HOME_PROBE = -1

_PROBES_SCHEMA = "node BIGINT, stop INT"
_LINKS_SCHEMA = "node BIGINT, n_links BIGINT, parent BIGINT"


@dataclass(frozen=True)
class Search:
    """Parameters for finding ``target_recall`` of the pairs with cosine at least ``threshold``.

    Each embedding dimension has its own codebooks, fitted on at most ``sample_size`` vectors, with
    enough codewords for about ``cell_size`` vectors per cell. Recall is measured by comparing
    ``n_probes`` sampled query vectors with all rows of that dimension. If a dimension's vectors fit
    in one cell, they are compared exhaustively. A cell with more than ``tile_size`` indexed or
    query vectors is split into tiles that are spread across tasks.
    """

    threshold: float = 0.93
    target_recall: float = 0.99
    sample_size: int = 32_768
    cell_size: int = 64
    n_probes: int = 1_000
    tile_size: int = 1_024


def link_vectors(vectors: DataFrame, search: Search = Search()) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    The result has one row per input row. Only ``embedding`` values with the same ``label`` and
    dimension are compared, by cosine similarity in double precision. The component id is the
    minimum id in the connected component, and that row is kept. Exact duplicates are searched once
    and count as links, as do repeated rows. A row has no links if its id, label or vector is null,
    or if the vector is zero or has a null or non-finite element. Other columns are ignored, and
    empty input gives an empty result.
    """
    vector = col("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall(vector, lambda element: F.abs(element) < math.inf)
        & exists(vector, lambda element: element != 0)
    )
    fingerprint = array(*(xxhash64(lit(seed), "label", vector) for seed in range(2)))
    fingerprinted = vectors.select(
        col("vec_id").cast("long"),
        "label",
        vector,
        when(is_valid, fingerprint).alias("copy_of"),
    )
    has_fingerprint = col("copy_of").isNotNull()
    deduplicated = checkpoint_to_parquet(
        fingerprinted.filter(has_fingerprint)
        .groupBy(
            "copy_of", struct("label", array_size(vector).alias("width")).alias("group")
        )
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("n_copies"),
            first(vector).alias("embedding"),
        )
    )
    links = _find_links(deduplicated, search)
    components = connected_components(links.select("node", "parent").dropna())
    n_links = coalesce("n_links", lit(0)) + col("n_copies") - 1
    assignments = checkpoint_to_parquet(
        deduplicated.select("copy_of", "node", "n_copies")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(components, "node", "left")
        .select(
            "copy_of",
            n_links.alias("n_links"),
            coalesce("component", "node").alias("first"),
        )
        .filter("n_links > 0")
    )
    ids = fingerprinted.select("vec_id", "copy_of")
    component = coalesce("first", "vec_id")
    return (
        join_dimension(ids, assignments, ["copy_of"], "left")
        .fillna({"n_links": 0})
        .select("vec_id", "n_links", component.alias("component_id"))
        .withColumn("kept", col("component_id").eqNullSafe(col("vec_id")))
    )


def measure_recall(
    vectors: DataFrame,
    queries: np.ndarray,
    index: MultiIndex,
    n_probed_cells: int,
    threshold: float,
) -> float:
    """Return recall over the queries' links, excluding self-matches, or 1 if there are none."""

    def count_links(batches: Batches) -> Batches:
        for batch in batches:
            for _, unit_vectors in _group_by_dimension(batch):
                if unit_vectors.shape[1] == queries.shape[1]:
                    cosines = unit_vectors @ queries.T
                    linked = (cosines >= threshold) & (cosines < 1 - 1e-12)
                    has_link = linked.any(axis=1)
                    found = linked[has_link] & index.meet(
                        unit_vectors[has_link], queries, n_probed_cells
                    )
                    yield pa.record_batch(
                        {"found": [found.sum()], "linked": [linked.sum()]}
                    )

    counts = map_batches(
        vectors.select("embedding"), count_links, "found BIGINT, linked BIGINT"
    )
    found, linked = counts.select(F.sum("found"), F.sum("linked")).first()
    return found / linked if linked else 1.0


def _find_links(deduplicated: DataFrame, search: Search) -> DataFrame:
    """Return each tile's link counts per linked vector, and edges that preserve connectivity."""
    group_sizes = deduplicated.groupBy("group").count()
    dim_stats = (
        group_sizes.groupBy("group.width").agg(F.sum("count"), F.max("count")).collect()
    )
    if not dim_stats:
        return create_local_relation(deduplicated.sparkSession, [], _LINKS_SCHEMA)
    indexes = {
        dim: _fit_index(
            deduplicated.filter(col("group.width") == dim),
            n_vectors,
            max_group_size,
            search,
        )
        for dim, n_vectors, max_group_size in dim_stats
        if n_vectors > search.cell_size
    }
    assigned = _assign_cells(deduplicated.drop("copy_of"), indexes)
    all_probes = array_append("cells", HOME_PROBE).alias("stops")
    encoded = assigned.select("group", "node", "cells", "code", all_probes)
    candidate_probes = _compare_by_tile(
        encoded, _screen_candidates, _PROBES_SCHEMA, search
    )
    probes_by_node = checkpoint_to_parquet(
        candidate_probes.groupBy("node").agg(collect_set("stop").alias("stops"))
    )
    candidates = join_dimension(assigned.drop("code"), probes_by_node, ["node"])
    return checkpoint_to_parquet(
        _compare_by_tile(candidates, _verify_candidates, _LINKS_SCHEMA, search)
    )


def _fit_index(
    vectors: DataFrame, n_vectors: int, max_group_size: int, search: Search
) -> tuple[MultiIndex, int]:
    """Fit an index for one dimension, and tune the number of probed cells to the target recall."""
    sample = _sample_unit_vectors(vectors, n_vectors, search.sample_size)
    target_codewords = max(
        math.ceil(math.sqrt(max_group_size / search.cell_size)), MIN_CODEWORDS
    )
    index = MultiIndex.fit(
        sample, min(target_codewords, math.ceil(len(sample) / SAMPLES_PER_CODEWORD))
    )
    return index, _tune_n_probes(vectors, sample[-search.n_probes :], index, search)


def _assign_cells(
    vectors: DataFrame, indexes: Mapping[int, tuple[MultiIndex, int]]
) -> DataFrame:
    """Add each row's nearest ``cells`` (home cell first) and quantized ``code``, then checkpoint.

    All vectors of a dimension that has no index share one cell.
    """

    def find_cells(unit_vectors: np.ndarray) -> np.ndarray:
        if unit_vectors.shape[1] not in indexes:
            return np.zeros((len(unit_vectors), 1), np.int32)
        index, n_probed_cells = indexes[unit_vectors.shape[1]]
        return index.nearest_cells(unit_vectors, n_probed_cells)

    def assign_and_encode(batches: Batches) -> Batches:
        for batch in batches:
            for subset, unit_vectors in _group_by_dimension(batch):
                encoded = codes.encode(unit_vectors)
                offsets = np.arange(0, encoded.size + 1, encoded.shape[1])
                subset = subset.append_column(
                    "cells", to_list_array(find_cells(unit_vectors))
                )
                yield subset.append_column(
                    "code", split_bytes(encoded.tobytes(), offsets).cast("binary")
                )

    schema = f"{vectors.schema.toDDL()}, cells ARRAY<INT>, code BINARY"
    return checkpoint_to_parquet(map_batches(vectors, assign_and_encode, schema))


def _sample_unit_vectors(vectors: DataFrame, n_vectors: int, size: int) -> np.ndarray:
    """Sample up to ``size`` vectors of one dimension, L2-normalized and in random order."""
    randomized = vectors.select("embedding", hash_uniform(0, "node").alias("draw"))
    oversampled = randomized.filter(col("draw") < (2 * size + 50) / n_vectors)
    sample = oversampled.sort("draw").limit(size).toArrow()
    return l2_normalize(to_matrix(sample["embedding"]))


def _tune_n_probes(
    vectors: DataFrame, queries: np.ndarray, index: MultiIndex, search: Search
) -> int:
    """Increase the number of probed cells until worst-case and real links meet the target recall.

    Worst-case links are generated by rotating each query in a random direction until its cosine
    similarity to the original equals the threshold.
    """
    noise = np.random.default_rng(0).normal(size=queries.shape)
    orthogonal = noise - queries * (noise * queries).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-300)
    rotated = (
        search.threshold * queries + math.sqrt(1 - search.threshold**2) * orthogonal
    )
    n_probed_cells = 1
    while n_probed_cells < index.n_cells:
        if (
            index.meet(queries, rotated, n_probed_cells).diagonal().mean()
            >= search.target_recall
        ):
            recall = measure_recall(
                vectors, queries, index, n_probed_cells, search.threshold
            )
            log.info(
                "recall %.4f with %d of %d cells", recall, n_probed_cells, index.n_cells
            )
            if recall >= search.target_recall:
                return n_probed_cells
        n_probed_cells = math.ceil(1.2 * n_probed_cells)
    return index.n_cells


def _compare_by_tile(
    vectors: DataFrame,
    compare: Callable[[pa.Table, float], pa.Table],
    schema: str,
    search: Search,
) -> DataFrame:
    """Shuffle rows to the cells in ``stops``, and compare each tile's indexed and query vectors."""
    tiles = _build_tiles(vectors, search.tile_size)
    grouped = tiles.groupBy("group", "cell", "resident_part", "visitor_part")
    return grouped.applyInArrow(lambda tile: compare(tile, search.threshold), schema)


def _build_tiles(vectors: DataFrame, tile_size: int) -> DataFrame:
    """Salt and replicate rows so that each indexed-query pair in a cell shares exactly one tile.

    Only indexed rows keep their ``cells``; the column is null for query rows.
    """
    cell_keys = ["group", "cell"]
    home_cell = col("cells")[0]
    is_home_probe = col("stop") == HOME_PROBE
    exploded = (
        vectors.withColumn("stop", explode("stops"))
        .withColumns(
            {
                "home": home_cell,
                "cell": when(is_home_probe, home_cell).otherwise(col("stop")),
            }
        )
        .withColumn("cells", when(is_home_probe, col("cells")))
        .drop("stop", "stops")
    )
    is_indexed = col("cells").isNotNull()
    skewed_cells = checkpoint(
        exploded.groupBy(cell_keys)
        .agg(
            ceil(count_if(is_indexed) / tile_size).alias("resident_parts"),
            ceil(count_if(~is_indexed) / tile_size).alias("visitor_parts"),
        )
        .filter("resident_parts > 1 OR visitor_parts > 1")
    )

    def explode_salts(count_col: str, is_salted_side: Column) -> Column:
        n_salts = greatest(count_col, lit(1))
        salt = array(pmod(xxhash64("node"), n_salts))
        return explode(
            when(is_salted_side, salt).otherwise(sequence(lit(0), n_salts - 1))
        )

    return (
        join_dimension(exploded, skewed_cells, cell_keys, "left")
        .withColumn("resident_part", explode_salts("resident_parts", is_indexed))
        .withColumn("visitor_part", explode_salts("visitor_parts", ~is_indexed))
        .drop("resident_parts", "visitor_parts")
    )


def _screen_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the tile's probes for which the quantized codes cannot rule out a link."""
    indexed, queries = _split_indexed_and_queries(tile)
    is_candidate = np.zeros((len(indexed), len(queries)), bool)
    if is_candidate.size:
        indexed_codes, query_codes = (
            np.frombuffer(b"".join(side["code"].to_pylist()), np.uint8).reshape(
                len(side), -1
            )
            for side in (indexed, queries)
        )
        is_candidate = codes.may_reach_threshold(
            indexed_codes, query_codes, threshold
        ) & _unique_pair_mask(indexed, queries)
    indexed_ids = indexed["node"].to_numpy()[is_candidate.any(axis=1)]
    query_ids = queries["node"].to_numpy()[is_candidate.any(axis=0)]
    probes = np.repeat(
        np.int32([HOME_PROBE, tile["cell"][0].as_py()]),
        [len(indexed_ids), len(query_ids)],
    )
    return pa.table({"node": np.concatenate([indexed_ids, query_ids]), "stop": probes})


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify pairs by exact cosine similarity. Return per-vector link counts and spanning edges."""
    indexed, queries = _split_indexed_and_queries(tile)
    nodes = counts = children = parents = np.empty(0, np.int64)
    if len(indexed) and len(queries):
        indexed_ids = indexed["node"].to_numpy()
        query_ids = queries["node"].to_numpy()
        unit_vectors = [
            l2_normalize(to_matrix(side["embedding"])) for side in (indexed, queries)
        ]
        linked = (unit_vectors[0] @ unit_vectors[1].T >= threshold) & _unique_pair_mask(
            indexed, queries
        )
        nodes = np.concatenate([indexed_ids, query_ids])
        counts = np.concatenate(
            [
                linked @ queries["n_copies"].to_numpy(),
                indexed["n_copies"].to_numpy() @ linked,
            ]
        )
        rows, columns = np.nonzero(linked)
        children, parents = spanning_stars(indexed_ids[rows], query_ids[columns])
    link_counts = pa.table({"node": nodes[counts > 0], "n_links": counts[counts > 0]})
    edges = pa.table({"node": children, "parent": parents})
    return pa.concat_tables([link_counts, edges], promote_options="default")


def _split_indexed_and_queries(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_indexed = tile["cells"].is_valid()
    return tile.filter(is_indexed), tile.filter(pc.invert(is_indexed))


def _unique_pair_mask(indexed: pa.Table, queries: pa.Table) -> np.ndarray:
    """Return a mask that deduplicates pairs. For mutual probes, keep the lower id as the query."""
    is_mutual = probed_cell_mask(
        to_matrix(indexed["cells"]), queries["home"].to_numpy()
    )
    return ~is_mutual | (
        queries["node"].to_numpy() < indexed["node"].to_numpy()[:, None]
    )


def _group_by_dimension(rows: ArrowRows) -> Iterator[tuple[ArrowRows, np.ndarray]]:
    """Yield the rows of each embedding dimension, along with their L2-normalized vectors."""
    dims = pc.list_value_length(rows["embedding"]).to_numpy()
    for dim in np.unique(dims):
        subset = rows.filter(dims == dim)
        yield subset, l2_normalize(to_matrix(subset["embedding"]))
