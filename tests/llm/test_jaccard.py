import random
from itertools import combinations

import pytest

from ludorec.llm import definitions, jobs
from ludorec.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    join,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.brute_force import jaccard_groups, shingles
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text, run_sql
from tests.support import assert_same_rows, collect_sorted_rows


def apply_random_edits(text, seed, n_edits, replacements):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(replacements)
    return " ".join(words)


def make_edge_case_corpus():
    """Build a corpus of near-threshold clusters, sliding windows, boilerplate, and short and long texts."""
    chain_words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 70)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é b",
        "é\tB\n",
        long_text,
        f"x {long_text}",
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    texts += [f"{boilerplate} {generate_text(10 + n, n % 14)}" for n in range(40)]
    texts += [
        apply_random_edits(generate_text(100 + n % 5, 120), n, 1 + n % 3, "xyz")
        for n in range(120)
    ]
    ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    return dict(zip(ids, texts))


@pytest.mark.parametrize(
    ("n_words", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.5")]
)
def test_groups_match_brute_force(spark, n_words, threshold):
    texts = make_edge_case_corpus()
    similarity = Similarity(n_words, float(threshold))
    result = near_duplicate_groups(make_documents_df(spark, texts.items()), similarity)
    assert collect_sorted_rows(result) == jaccard_groups(texts, n_words, threshold)


def test_groups_match_brute_force_with_hot_shingles_and_extra_leader_rounds(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(join, "FEW_PAIRS", 50)
    monkeypatch.setattr(join, "HOT_HOLDERS", 5)
    texts = make_edge_case_corpus()
    result = near_duplicate_groups(make_documents_df(spark, texts.items()))
    assert collect_sorted_rows(result) == jaccard_groups(texts, 5, "0.8")


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = dict(sorted(make_edge_case_corpus().items()))
    canonical_ids = {}
    expected_members = [(None, None)]
    for doc_id, text in texts.items():
        shingle_set = frozenset(shingles(text, 5))
        expected_members.append(
            (
                doc_id,
                (
                    canonical_ids.setdefault(shingle_set, doc_id)
                    if shingle_set
                    else doc_id
                ),
            )
        )
    expected_pairs = sorted(
        (canonical_ids[a], canonical_ids[b], len(a & b), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    )
    result = similar_pairs(make_documents_df(spark, [*texts.items(), (None, "one")]))
    assert (
        collect_sorted_rows(result.pairs) == expected_pairs
        and len(expected_pairs) > 100
    )
    assert collect_sorted_rows(result.members) == expected_members


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(23)]
    rows = [(1, words), (2, words[:20]), (3, words[4:])]
    docs = make_documents_df(
        spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
    )
    result = near_duplicate_groups(docs, Similarity(4, 0.85))
    assert collect_sorted_rows(result) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


def test_large_group_verifies_about_one_pair_per_member(spark, monkeypatch):
    base_text = generate_text(5, 200)
    pair_counts = []
    verify_pairs = join._links

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(join, "_links", count_and_verify)
    texts = [apply_random_edits(base_text, n, 1, [f"own{n}"]) for n in range(600)] + [
        base_text
    ] * 300
    result = near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result.groupBy("component_id").count()) == [(0, 900)]
    assert sum(pair_counts) <= 1200


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (9, text),
        (None, text),
        (None, text),
    ]
    docs = make_documents_df(spark, [*rows, (3, None), (4, None), (7, other_text)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (None, text),
        (None, text),
        (3, None),
        (4, None),
        (5, text),
        (7, other_text),
    ]
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == expected


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert all(df.isEmpty() for df in similar_pairs(make_documents_df(spark, [])))


def test_job_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(definitions.JACCARD_JOIN, larger_sample_dir)
    assert_same_rows(jobs.jaccard_join(spark, larger_sample_dir).toArrow(), expected)
