"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from ludorec.llm import jobs
from ludorec.llm.pii import find_personal_data, fit_detector, redact_personal_data
from ludorec.llm.pii.model import estimate_reliabilities, fit_classifier
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_shuffle,
    make_documents_df,
    load_texts,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *[
        "a",
        "_",
        "@",
        "@b.org",
        ".",
        ".",
        "-",
        " ",
        " ",
        "+",
        "+1 (",
        ")",
        "é😀",
        "\n",
        "٣",
    ],
    *[
        "0",
        "7",
        "255",
        "256",
        "000",
        "1.2",
        "10.0.0.",
        "4111 1111 1111 1111",
        "555-0100",
    ],
]
PII_EXAMPLES = {
    "Please call (555) 010-4477 today.": ("local_phone", "(555) 010-4477"),
    "Their SSN is 219-09-9999.": ("ssn", "219-09-9999"),
    "Pay to IBAN DE89 3704 0044 0532 0130 00 soon.": (
        "iban",
        "DE89 3704 0044 0532 0130 00",
    ),
    "They were born on 1980-02-29 at home.": ("birth_date", "1980-02-29"),
    "The address is 12 Old Mill Road, upstairs.": ("address", "12 Old Mill Road"),
    "Write to kim [at] example [dot] org now.": (
        "masked_email",
        "kim [at] example [dot] org",
    ),
    "We met Dr. Maria Quellenberg there.": ("name", "Maria Quellenberg"),
    "Dear John Doeling, thanks.": ("name", "John Doeling"),
    "Ring +1 (555) 010-4477 today.": ("phone", "+1 (555) 010-4477"),
}
NON_PII_TEXTS = [
    "Under the General Public License, version 3.",
    "It was released on 2021-03-04 and sold 1990-1995.",
    "See order 123-45-6789 and build 300.400.500.600.",
    "Word Word Word Word, or Quiet Waters.",
    "Code XX00 1234 5678 9012 is not an account.",
]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        make_documents_df(
            spark, enumerate([*PII_EXAMPLES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS] * 5)
        )
    )


def collect_spans_by_text(spark, detector, texts):
    result = find_personal_data(make_documents_df(spark, enumerate(texts)), detector)
    return dict(result.select("text", "personal_data").collect())


def test_base_spans_match_reference_patterns(spark, detector):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1500)),
    ]
    kinds = set()
    for text, spans in collect_spans_by_text(spark, detector, texts).items():
        assert [
            span[:3] for span in spans if span.base
        ] == brute_force.find_validated_pii_spans(text)
        kinds.update(span.kind for span in spans if span.base)
    assert kinds == {"email", "ip", "card", "phone"}


def test_weak_supervision_adds_spans_without_false_positives(spark, detector):
    actual = {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in collect_spans_by_text(
            spark, detector, [*PII_EXAMPLES, *NON_PII_TEXTS]
        ).items()
    }
    assert actual == {
        text: [span] for text, span in PII_EXAMPLES.items()
    } | dict.fromkeys(NON_PII_TEXTS, [])


def test_estimates_labeler_reliabilities_from_agreement_alone():
    rng = np.random.default_rng(8)
    true_reliabilities = np.array([0.97, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((30_000, 1)) < 0.3, 1, -1)
    votes = true_labels * np.where(rng.random((30_000, 5)) < true_reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts, 0.3) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_classifier_uses_features_when_labelers_abstain():
    votes = np.array([[1, 1], [1, 0], [-1, -1], [0, -1]])
    features = np.array([[3], [3], [9], [9]])
    model = fit_classifier(votes, features, np.full(4, 5000.0), prior=0.4)
    assert model.bias + model.trait_weights[3] > 0 > model.bias + model.trait_weights[9]


def test_redaction_handles_duplicate_edge_case_and_long_texts(spark, detector):
    unchanged = [
        *EDGE_CASE_TEXTS,
        "a" * 300_000 + "@",
        "1 " * 100_000,
        "7" * 200_000,
        "+1" + "(" * 9999,
    ]
    expected_by_text = {
        "é a@b.org " * 5_000: "é <PII> " * 5_000,
        "a@b" + ".c" * 50_000: "<PII>",
    }
    expected_by_text |= dict(zip(unchanged, unchanged))
    docs = make_documents_df(
        spark, [*enumerate(expected_by_text), (None, "a@b.org"), (None, "a@b.org")]
    )
    redacted = redact_personal_data(docs, detector)
    expected = [(None, "<PII>"), (None, "<PII>"), *enumerate(expected_by_text.values())]
    assert (
        redacted.columns == docs.columns
        and collect_sorted_rows(redacted.select("doc_id", "text")) == expected
    )


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert find_personal_data(docs, fit_detector(docs)).collect() == []


def test_job_reports_every_document_without_python_udfs_or_shuffle(
    spark, larger_sample_dir
):
    result = jobs.personal_data(spark, larger_sample_dir)
    texts = load_texts(larger_sample_dir)
    assert_no_python_or_shuffle(result)
    for doc_id, *counts, digest, spans in result.collect():
        text = texts.pop(doc_id)
        validated_spans = brute_force.find_validated_pii_spans(text)
        kinds = [kind for kind, _, _ in validated_spans]
        assert counts == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert (
            digest
            == hashlib.sha256(brute_force.listed(validated_spans).encode()).hexdigest()
        )
        assert all(
            brute_force.listed([span]) in spans.split(",") for span in validated_spans
        )
        assert not spans or any(map(str.isdigit, text))
    assert not texts
