import numpy as np
import pytest

from ludorec.llm import jobs
from ludorec.llm.language import (
    fit_language_model,
    identify_language,
    infer_mixtures,
    filter_by_language_score,
)
from ludorec.runtime.small_tables import create_local_relation
from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_sorted_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra",
    "bb": "sch ung ei ge tz ü",
    "cc": "да не по ро ст ы",
}
LABELLED_SCHEMA = "lang STRING, text STRING"


def generate_language_text(lang, n_words, seed=999):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 60, seed))
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [
        (None, "unlabelled"),
        ("und", "unknown"),
        ("dd", None),
        ("ee", "123"),
        *rows[:1] * 99,
    ]
    return fit_language_model(create_local_relation(spark, rows, LABELLED_SCHEMA))


def predict_languages(spark, model, texts):
    result = identify_language(make_documents_df(spark, enumerate(texts)), model)
    return [
        prediction
        for _, prediction in sorted(result.select("doc_id", "language").collect())
    ]


def test_estimates_language_proportions_in_mixed_text(spark, model):
    parts = {
        "aa": generate_language_text("aa", 100),
        "bb": generate_language_text("bb", 600),
        "cc": generate_language_text("cc", 300),
    }
    text = " ".join(parts.values())
    (prediction,) = predict_languages(spark, model, [text])
    assert model.languages == ("aa", "bb", "cc")
    assert [lang for lang, _ in prediction.languages] == ["bb", "cc", "aa"]
    proportions = {lang: len(part) / len(text) for lang, part in parts.items()}
    assert dict(prediction.languages) == pytest.approx(proportions, abs=0.02)
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(proportions["bb"], abs=0.02),
    )


def test_penalty_excludes_languages_with_weak_evidence():
    weak, strong = ([[0.0] * 10, [-30.0] * 8 + [nats] * 2] for nats in (4.0, 30.0))
    proportions = infer_mixtures(np.hstack([weak, strong]), np.array([10, 10]))
    np.testing.assert_allclose(proportions, [[1, 0.8], [0, 0.2]], atol=1e-6)


@pytest.mark.parametrize("n_present", [5, 9, 12])
def test_mixture_includes_all_languages_with_strong_evidence(n_present):
    language_ids = np.concatenate(
        [np.repeat(np.arange(n_present), 10), np.zeros(7, int)]
    )
    evidence = np.where(np.arange(12)[:, None] == language_ids, 30, 0).astype(
        np.float32
    )
    multilingual, monolingual = infer_mixtures(
        evidence, np.array([10 * n_present, 7])
    ).T
    np.testing.assert_allclose(
        multilingual, (np.arange(12) < n_present) / n_present, atol=1e-6
    )
    assert list(monolingual) == [1] + [0] * 11


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_language_text('aa', 20_000)} {generate_language_text('cc', 100_000).upper()}"
    assert predict_languages(spark, model, [text])[0].lang_pred == "cc"


def test_handles_non_alphabetic_text_and_unseen_languages(spark, model):
    *non_alphabetic, unseen, short = predict_languages(
        spark, model, [None, "", "12 ²½ !😀", "語言文字" * 30, "k"]
    )
    assert non_alphabetic == [("und", 0.0, [])] * 3
    assert unseen.lang_pred in SYLLABLES and unseen.score == 0
    assert short.lang_pred in SYLLABLES and 0 <= short.score <= 1


def test_filter_returns_passing_rows_unchanged(spark, model):
    text = generate_language_text("aa", 30)
    docs = make_documents_df(
        spark, [(None, text), (None, text), (1, None), (2, "語言文字" * 30)]
    )
    assert collect_sorted_rows(
        filter_by_language_score(docs, model)
    ) == collect_sorted_rows(docs.filter("doc_id is null"))


def test_breaks_ties_alphabetically(spark):
    text = generate_language_text("aa", 50)
    tied_model = fit_language_model(
        create_local_relation(spark, [("y", text), ("x", text)], LABELLED_SCHEMA)
    )
    assert predict_languages(spark, tied_model, [text])[0][:2] == (
        "x",
        pytest.approx(0.5),
    )


@pytest.mark.parametrize(
    "filler", [None, generate_language_text("aa", 20, 0)], ids=["nulls", "copies"]
)
def test_duplicate_and_null_texts_do_not_shrink_training_sample(spark, filler):
    rows = [("aa", generate_language_text("aa", 20, seed)) for seed in range(40)]
    baseline_model, model_with_filler = (
        fit_language_model(
            create_local_relation(spark, training_rows, LABELLED_SCHEMA),
            docs_per_language=20,
        )
        for training_rows in (rows, rows + [("aa", filler)] * 20_000)
    )
    assert model_with_filler.languages == baseline_model.languages == ("aa",)
    assert np.array_equal(model_with_filler.log_ratios, baseline_model.log_ratios)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert predict_languages(spark, model, []) == []
    untrained = fit_language_model(create_local_relation(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, untrained, ["some words"]) == [("und", 0.0, [])]


def test_held_out_accuracy(spark, larger_sample_dir):
    docs = jobs.read_corpus(spark, larger_sample_dir)
    rows = jobs.language_id(spark, larger_sample_dir).join(docs, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > len(rows) / 4 and np.mean(is_correct) >= 0.97
