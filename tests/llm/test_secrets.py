"""All credentials in these tests are synthetic."""

import hashlib
import random
import string

from pyspark.sql.functions import col

from ludorec.llm import jobs
from ludorec.llm.secrets import (
    ScannerConfig,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_shuffle,
    make_documents_df,
    load_texts,
)
from tests.support import collect_sorted_rows

BASE64 = string.ascii_letters + string.digits + "+/"
RANDOM_KEY = "q7Zk2LmX9vRt4BwN8cYd1HsJ"
FRAGMENTS = [
    *[
        "password",
        "Token",
        "API_KEY",
        "apikey",
        "ſecret",
        "toKen",
        " ",
        "=",
        ": ",
        '"',
        "'",
        "\n",
    ],
    *["AKIA", "ABCDEF", "0123456789abcdef", "f", "short", "é😀", "."],
]
NON_SECRET_VALUES = [
    "123e4567-e89b-42d3-a456-426614174000",
    "sha512-Zk2LmX9vRt4BwN8cYd1HsJq7Zk2Lm",
    "YOUR_KEY_q7Zk2LmX9vRt4B_EXAMPLE",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Donaudampfschifffahrtsgesellschaftskapitaenswitwe",
    "quickBrownFoxJumpsOverTheLazyDog",
    "com/blog/2024/Why-quick-zebras-jump_v2",
    "A" * 50 + "1a",
]


def collect_spans_by_id(spark, texts, config=ScannerConfig()):
    secrets_df = find_secrets(make_documents_df(spark, enumerate(texts)), config)
    return dict(secrets_df.select("doc_id", "secrets").collect())


def test_known_secret_formats_match_reference_patterns(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=60)) for _ in range(1500)),
    ]
    spans_by_id = collect_spans_by_id(spark, texts)
    kinds = set()
    for doc_id, text in enumerate(texts):
        rule_spans = [
            (span.kind, span.start, span.end)
            for span in spans_by_id[doc_id]
            if span.entropy is None
        ]
        assert rule_spans == brute_force.find_known_secret_spans(text)
        kinds.update(kind for kind, _, _ in rule_spans)
    assert kinds == {"assign", "access", "hex"}


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(5)
    values = ["".join(rng.choices(BASE64[: 1 + n], k=20 + 3 * n)) for n in range(64)]
    entropy_df = make_documents_df(spark, enumerate(values)).select(
        "text", peak_entropy(col("text"), 20)
    )
    for value, entropy in entropy_df.collect():
        assert abs(entropy - brute_force.max_window_entropy(value, 20)) < 1e-9


def test_detects_random_strings_from_each_alphabet(spark):
    rng = random.Random(6)
    alphabets = [
        BASE64,
        string.hexdigits[:16].upper(),
        string.ascii_uppercase + "234567",
    ] * 100
    spans_by_id = collect_spans_by_id(
        spark,
        [f"é key {''.join(rng.choices(alphabet, k=40))}." for alphabet in alphabets],
    )
    assert (
        sum(
            [(span.start, span.end) for span in spans] == [(6, 46)]
            for spans in spans_by_id.values()
        )
        >= 290
    )


def test_sliding_window_detects_secret_inside_padding(spark):
    ((span,),) = collect_spans_by_id(
        spark, ["z" * 300 + RANDOM_KEY + "z" * 300]
    ).values()
    assert (span.kind, span.start, span.end) == ("entropy_base64", 0, 624)


def test_allowlist_suppresses_only_entropy_findings(spark):
    assert not any(collect_spans_by_id(spark, NON_SECRET_VALUES).values())
    assert (
        sum(
            map(
                bool,
                collect_spans_by_id(
                    spark, NON_SECRET_VALUES, ScannerConfig(allowed=())
                ).values(),
            )
        )
        >= 5
    )
    spans_by_id = collect_spans_by_id(
        spark, [f"token={RANDOM_KEY}"], ScannerConfig(allowed=["^q7Z"])
    )
    assert [span.kind for span in spans_by_id[0]] == ["assign"]


def test_redacts_keys_adjacent_to_allowlisted_fragments(spark):
    url_safe_key = f"{RANDOM_KEY[:8]}_{RANDOM_KEY[8:16]}/{RANDOM_KEY[16:]}"
    templates = [
        "https://api.host.com/v1/examples/{}",
        "{}/dummy",
        "EXAMPLE_API_KEY_{}",
        "{}-changeme",
    ]
    templates += ["xxxxxxx{}xxxxx", "0123456789/{}", "abcdefgh{}"]
    texts = [
        template.format(key)
        for template in templates
        for key in (RANDOM_KEY, url_safe_key)
    ]
    non_secret_texts = [
        "https://api.host.com/v1/examples/getting-started",
        "x" * 60,
        "EXAMPLE_0123456789" * 3,
    ]
    redacted_df = redact_secrets(
        make_documents_df(spark, enumerate(texts + non_secret_texts))
    ).select("doc_id", "text")
    expected = ["https://api.host.<SECRET>"] * 2 + ["<SECRET>"] * 12 + non_secret_texts
    assert [text for _, text in collect_sorted_rows(redacted_df)] == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    text = f'\ufeff😀 token = "{"ab" * 20}" \ufeffand {RANDOM_KEY}\ufeff'
    rows = [(None, text), (None, text), *enumerate(EDGE_CASE_TEXTS)]
    docs_df = make_documents_df(spark, rows)
    redacted_df = redact_secrets(docs_df)
    expected = [(None, '\ufeff😀 <SECRET>" \ufeffand <SECRET>\ufeff')] * 2 + rows[2:]
    assert collect_sorted_rows(redacted_df.select("doc_id", "text")) == expected
    assert collect_sorted_rows(redacted_df.drop("text")) == collect_sorted_rows(
        docs_df.drop("text")
    )


def test_handles_very_long_texts_and_empty_input(spark):
    texts = ["é passwd=hunter22 " * 30_000, "f" * 200_000, "token" + " " * 200_000]
    redacted_df = redact_secrets(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", "text"
    )
    assert [text for _, text in collect_sorted_rows(redacted_df)] == [
        "é <SECRET> " * 30_000,
        "<SECRET>",
        texts[2],
    ]
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_job_reports_every_document_without_python_udfs_or_shuffle(
    spark, larger_sample_dir
):
    result_df = jobs.secret_scan(spark, larger_sample_dir)
    texts = load_texts(larger_sample_dir)
    assert_no_python_or_shuffle(result_df)
    for doc_id, *counts, digest, spans in result_df.collect():
        expected_spans = brute_force.find_known_secret_spans(texts.pop(doc_id))
        kinds = [kind for kind, _, _ in expected_spans]
        assert counts == [kinds.count(kind) for kind in ("assign", "access", "hex")]
        assert (
            digest
            == hashlib.sha256(brute_force.listed(expected_spans).encode()).hexdigest()
        )
        assert bool(spans) == bool(expected_spans)
    assert not texts
