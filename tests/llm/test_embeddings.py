import math
from itertools import product

import numpy as np
import pytest

from ludorec.llm import jobs
from ludorec.llm.embeddings import Search, codes, link_vectors
from ludorec.llm.embeddings.multi_index import MultiIndex, l2_normalize
from ludorec.runtime.small_tables import create_local_relation
from tests.llm.brute_force import find_connected_components
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def make_embeddings_df(spark, rows):
    schema = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
    return with_conflicting_columns(create_local_relation(spark, rows, schema))


def make_clustered_vectors(n_vectors, n_clusters, spread, width=64):
    rng = np.random.default_rng(n_vectors)
    centroids = rng.normal(size=(n_clusters, width))[
        rng.integers(n_clusters, size=n_vectors)
    ]
    return (centroids + spread * rng.normal(size=centroids.shape)).astype(np.float32)


def link_vectors_brute_force(vectors, labels):
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = find_connected_components(np.argwhere(np.triu(adjacency)).tolist())
    return adjacency.sum(axis=1), np.array(
        [component_ids.get(n, n) for n in range(len(unit_vectors))]
    )


def run_vector_search(spark, vectors, labels, search=Search()):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return (
        link_vectors(make_embeddings_df(spark, rows), search)
        .toPandas()
        .sort_values("vec_id")
    )


def test_nearest_cells_are_sorted_by_distance():
    unit_vectors = l2_normalize(np.random.default_rng(0).normal(size=(500, 10)))
    index = MultiIndex.fit(unit_vectors, 7)
    centroids = np.array([[*row, *column] for row, column in product(*index.codebooks)])
    by_distance = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for n_probes in (1, 5, 49):
        assert np.array_equal(
            index.nearest_cells(unit_vectors, n_probes), by_distance[:, :n_probes]
        )


@pytest.mark.parametrize("width", [1, 2, 9, 64, 768])
@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.93, 1.0])
def test_quantized_prefilter_has_no_false_negatives(width, threshold):
    axes = np.eye(width)[:5]
    unit_vectors = l2_normalize(
        np.concatenate([make_clustered_vectors(300, 20, 0.28, width), axes, axes])
    )
    encoded = codes.encode(unit_vectors)
    assert encoded.shape[1] == 1 + math.ceil(width / 2)
    assert codes.may_reach_threshold(encoded, encoded, threshold)[
        unit_vectors @ unit_vectors.T >= threshold
    ].all()


def test_quantized_prefilter_prunes_dissimilar_vectors():
    encoded = codes.encode(
        l2_normalize(np.random.default_rng(0).normal(size=(500, 64)))
    )
    assert np.array_equal(
        codes.may_reach_threshold(encoded, encoded, 0.93), np.eye(500)
    )


def test_link_recall_near_threshold(spark):
    vectors = make_clustered_vectors(4000, 500, spread=0.28)
    labels = np.arange(4000) % 2
    n_links, components = link_vectors_brute_force(vectors, labels)
    result = run_vector_search(spark, vectors, labels, Search(cell_size=8))
    assert (
        result.n_links <= n_links
    ).all() and result.n_links.sum() >= 0.97 * n_links.sum() > 2000
    assert (components[result.component_id] == components).all()


def test_meets_recall_target_for_mixed_embedding_dimensions(spark):
    groups = [
        make_clustered_vectors(700, 4, 0.01, 24),
        make_clustered_vectors(600, 100, 0.26),
        make_clustered_vectors(40, 8, 0.26, 96),
    ]
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(vector for group in groups for vector in group)
    ]
    result = (
        link_vectors(make_embeddings_df(spark, rows)).toPandas().sort_values("vec_id")
    )
    for group, actual_counts in zip(
        groups, np.split(result.n_links.to_numpy(), [700, 1300])
    ):
        unit_vectors = l2_normalize(group.astype(float))
        n_links = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
        assert (
            actual_counts <= n_links
        ).all() and actual_counts.sum() >= 0.98 * n_links.sum() > 0


def test_skewed_cells_count_each_link_once(spark, any_size):
    clustered = make_clustered_vectors(300, 2, spread=0.25, width=9)
    vectors = np.concatenate(
        [clustered, np.repeat(clustered[:1], 150, axis=0), 2 * clustered[:5]]
    )
    labels = np.zeros(len(vectors), int)
    n_links, components = link_vectors_brute_force(vectors, labels)
    result = run_vector_search(
        spark, vectors, labels, Search(target_recall=1.0, tile_size=40)
    )
    assert list(result.n_links) == list(n_links) and list(result.component_id) == list(
        components
    )
    assert list(result.kept) == list(result.vec_id == result.component_id)


def test_invalid_and_unmatched_rows_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    rows += [(23, [1.0, 2.0, 0.0], 0), (24, [-1.0], 0)]
    linked_rows = [(30, [1.0, 2.0], 0), (30, [1.0, 2.0], 0), (31, [1e30, 2e30], 0)]
    result = link_vectors(
        make_embeddings_df(spark, [*rows, *linked_rows, (None, [1.0, 2.0], 0)])
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in [(None, 0, 0), *rows]]
    assert collect_sorted_rows(result) == [
        *singletons,
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [3.0], 0)]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert collect_sorted_rows(link_vectors(make_embeddings_df(spark, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)


def test_job_meets_recall_target_at_low_threshold(spark, sample_dir):
    embeddings = (
        jobs.read_corpus(spark, sample_dir, "embeddings")
        .toPandas()
        .sort_values("vec_id")
    )
    unit_vectors = l2_normalize(np.stack(embeddings.embedding).astype(float))
    labels = embeddings.label.to_numpy()
    n_links = (
        (unit_vectors @ unit_vectors.T >= 0.25) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    result = (
        jobs.embedding_dedup(spark, sample_dir, Search(0.25))
        .toPandas()
        .sort_values("vec_id")
    )
    assert (
        result.n_links <= n_links
    ).all() and result.n_links.sum() >= 0.97 * n_links.sum() > 0
