import random

from pyspark.sql.functions import col

from ludorec.llm import jobs
from ludorec.llm.quality import fit_quality_model, score_quality, statistics_of
from ludorec.runtime.small_tables import create_local_relation
from tests.llm.brute_force import compute_text_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_texts,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_text_counts_match_brute_force():
    rng = random.Random(9)
    fragments = [*"ab \n\n\r\t\x0b\x1c#|é😀\u00a0\u0085", "a b c "]
    for text in ("".join(rng.choices(fragments, k=n % 60)) for n in range(2000)):
        stats = statistics_of(text.encode())
        actual = (
            stats.n_words,
            stats.word_chars,
            stats.n_symbols,
            stats.n_dup_lines,
            stats.n_repeat_words,
        )
        assert actual == compute_text_counts(text)


def test_falls_back_to_base_rules_without_labels(spark):
    unique_words = [f"w{n}" for n in range(60)]
    half_repeated, over_half_repeated = (
        " ".join(["x"] * n + unique_words[:30]) for n in (30, 31)
    )
    passing_texts = [
        " ".join(unique_words[:50]),
        half_repeated,
        " ".join(f"w{n}" for n in range(200_000)),
    ]
    texts = [
        *passing_texts,
        *EDGE_CASE_TEXTS,
        " ".join(unique_words[:49]),
        over_half_repeated,
    ]
    docs = make_documents_df(
        spark, [*enumerate(texts), (None, passing_texts[0]), (None, passing_texts[0])]
    )
    model = fit_quality_model(
        docs,
        create_local_relation(spark, [(None, 1), (0, None), (99, 0)], LABELS_SCHEMA),
    )
    scored = score_quality(docs, model).select(
        "doc_id", "verdict.base_failed", "verdict.kept"
    )
    expected = [(doc_id, doc_id > 2, doc_id <= 2) for doc_id in range(len(texts))]
    assert collect_sorted_rows(scored) == [(None, False, True)] * 2 + expected
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_score_never_increases_with_symbol_count(spark):
    texts = [generate_text(n, 80).replace("a", "#", n % 20) for n in range(400)]
    docs = make_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    labels = [(n, int(n % 20 < 8 or n % 20 == 15)) for n in range(400)]
    model = fit_quality_model(
        docs, create_local_relation(spark, labels * 2, LABELS_SCHEMA)
    )
    variants = make_documents_df(
        spark, [(n, generate_text(0, 80).replace("a", "#", n)) for n in range(20)]
    )
    scored = score_quality(variants, model).select("doc_id", "verdict.score")
    scores = [score for _, score in collect_sorted_rows(scored)]
    assert scores == sorted(scores, reverse=True) and scores[0] > 0.5 > scores[-1]


def test_held_out_accuracy(spark, larger_sample_dir):
    docs = jobs.read_corpus(spark, larger_sample_dir)
    labels = jobs.read_corpus(spark, larger_sample_dir, "labels")
    is_held_out = col("doc_id") % 3 == 0
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~is_held_out)))
    held_out_docs = scored.filter("not verdict.base_failed").join(
        labels.filter(is_held_out), "doc_id"
    )
    outcomes = held_out_docs.select("verdict.kept", col("quality") == 1).collect()
    assert sum(prediction == label for prediction, label in outcomes) >= 0.95 * len(
        outcomes
    )
    assert sum(not prediction and not label for prediction, label in outcomes) >= 5


def test_job_computes_statistics_for_every_document(spark, larger_sample_dir):
    texts = load_texts(larger_sample_dir)
    for row in jobs.quality_rules(spark, larger_sample_dir).collect():
        assert row[1:6] == compute_text_counts(texts.pop(row.doc_id))
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.score >= 0.5)
    assert not texts
