"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams. A text is a sequence of
short windows, each drawn from one language, and expectation-maximisation (EM) estimates the mixture
weights (Lui, Lau and Baldwin, TACL 2014). A language is added to a document's set only if the
log-likelihood gain exceeds a penalty. A uniform background component absorbs unknown languages.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from ludorec.functions.batches import Batches
from ludorec.functions.draws import hash_uniform
from ludorec.llm import text
from ludorec.runtime.small_tables import create_local_relation

UNDETERMINED = "und"
MAX_LANGUAGES = 256

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
N_BUCKETS = 1 << BUCKET_BITS
WINDOW_SIZE = 32
CHARACTERS_PER_CHUNK = 1024 * WINDOW_SIZE
TEXT_BYTES_PER_BLOCK = 1 << 19
# Fraction of each language's probability mass spread uniformly over all n-grams, seen or unseen.
SMOOTHING = 0.05
# Cap on the evidence, in nats, that a single window can contribute against a language.
MAX_LOG_LIKELIHOOD_RATIO = 40.0
# Each additional language must raise the log-likelihood by this many nats plus log(n_windows).
PENALTY = 12.0
EM_ITERATIONS = 6

_RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)
_RESULT_SCHEMA = (
    "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang STRING, share DOUBLE>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability ratios against the background, indexed by n-gram bucket and language."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, docs_per_language: int = 2_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping duplicates and rows where either is null.

    Samples about ``docs_per_language`` distinct texts per language by text hash, regardless of how
    often each text occurs.
    """
    spark = labelled_df.sparkSession
    valid_df = (
        labelled_df.select("lang", "text").dropna().filter(col("lang") != UNDETERMINED)
    )
    hashes_df = valid_df.select("lang", xxhash64("text")).distinct()
    doc_counts = sorted(hashes_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    rates = [
        (lang, idx, docs_per_language / n) for idx, (lang, n) in enumerate(doc_counts)
    ]
    rates = create_local_relation(
        spark, rates, "lang STRING, language INT, rate DOUBLE"
    )
    sample_df = valid_df.join(broadcast(rates), "lang").filter(
        hash_uniform(0, "text") < col("rate")
    )
    ngram_counts = (
        text.map_texts(
            sample_df.select("language", "text").distinct(),
            _count_ngrams,
            "cell BIGINT, n BIGINT",
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(doc_counts), N_BUCKETS), np.float32)
    counts.flat[ngram_counts["cell"].to_numpy()] = ngram_counts["n"].to_numpy()
    observed_langs = np.flatnonzero(counts.any(axis=1))
    probs = counts[observed_langs] / counts[observed_langs].sum(axis=1, keepdims=True)
    log_ratios = np.log((1 - SMOOTHING) * N_BUCKETS * probs + SMOOTHING)
    return LanguageModel(
        tuple(doc_counts[idx].lang for idx in observed_langs), log_ratios.T.copy()
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct of ``lang_pred``, ``score`` and ``languages`` for the full ``text``.

    ``languages`` lists the detected languages by descending share, with ties broken by name. The
    score is the primary language's share times its confidence, or 0 if only the background fits.
    The result is ``und`` with score 0 if the text is null, has no letters, or the model has no
    languages. Rows are scored independently. An existing ``language`` column is overwritten.
    """
    spark = docs.sparkSession
    predict = partial(_predict_batch, model=spark.sparkContext.broadcast(model))
    return docs.withColumn(
        "language", text.make_text_udf(spark, predict, _RESULT_SCHEMA)("text")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the unmodified rows whose primary language is known and scores at least ``min_score``."""
    scored_df = identify_language(docs.select("text", struct("*").alias("row")), model)
    identified_df = scored_df.filter(col("language.lang_pred") != UNDETERMINED)
    return identified_df.filter(col("language.score") >= min_score).select("row.*")


def infer_mixtures(log_probs: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Estimate (component, document) mixture weights from (component, window) log-likelihoods.

    Compares the top-k components by weight for each k up to the number of components. The search
    stops early for a document only when no choice of weights could offset a larger set's penalty.
    """
    likelihoods = np.exp(
        np.maximum(log_probs - log_probs.max(axis=0), -MAX_LOG_LIKELIHOOD_RATIO)
    )
    uniform_weights = np.ones((len(log_probs), len(n_windows)), np.float32)
    full_weights, _ = _run_em(likelihoods, n_windows, uniform_weights, EM_ITERATIONS)
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    upper_bound = _log_likelihood_upper_bound(likelihoods, n_windows, full_weights)
    penalty = PENALTY + np.log(n_windows)
    best_weights = full_weights.copy()
    best_score = np.full(len(n_windows), -np.inf)
    for k in range(1, len(log_probs) + 1):
        can_improve = upper_bound - k * penalty > best_score
        if not can_improve.any():
            break
        docs = np.flatnonzero(can_improve)
        windows = likelihoods.compress(np.repeat(can_improve, n_windows), axis=1)
        init_weights = full_weights * (ranks < k)
        n_iter = 0 if k == 1 else EM_ITERATIONS // 2
        weights, log_likelihood = _run_em(
            windows, n_windows[docs], init_weights[:, docs], n_iter
        )
        score = log_likelihood - k * penalty[docs]
        improved = score > best_score[docs]
        best_weights[:, docs[improved]], best_score[docs[improved]] = (
            weights[:, improved],
            score[improved],
        )
    return best_weights


def _log_likelihood_upper_bound(
    likelihoods: np.ndarray, n_windows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Bound each document's log-likelihood over all mixtures by Jensen's inequality at ``weights``.

    Adds a small tolerance per window to cover float32 rounding error.
    """
    starts = np.cumsum(n_windows) - n_windows
    marginals = (likelihoods * np.repeat(weights, n_windows, axis=1)).sum(axis=0)
    gradients = np.add.reduceat(
        likelihoods / marginals, starts, axis=1, dtype=np.float64
    )
    max_gain = n_windows * (np.log(gradients.max(axis=0) / n_windows) + 1e-4)
    return np.add.reduceat(np.log(marginals), starts, dtype=np.float64) + max_gain


def _run_em(
    likelihoods: np.ndarray, n_windows: np.ndarray, weights: np.ndarray, n_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM over all documents and return their mixture weights and log-likelihoods."""
    starts = np.cumsum(n_windows) - n_windows
    for _ in range(n_iter):
        joint = likelihoods * np.repeat(weights, n_windows, axis=1)
        weights = np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1)
    weights = weights / weights.sum(axis=0)
    marginals = (likelihoods * np.repeat(weights, n_windows, axis=1)).sum(axis=0)
    return weights, np.add.reduceat(np.log(marginals), starts, dtype=np.float64)


def _predict_batch(texts: pa.Array, model: Broadcast) -> pa.Array:
    blocks = text.batch_by_size(text.utf8_values(texts), TEXT_BYTES_PER_BLOCK)
    return pa.array(
        [row for block in blocks for row in _predict_languages(block, model.value)],
        _RESULT_TYPE,
    )


def _predict_languages(texts: list[bytes], model: LanguageModel) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    codes_by_row = {
        row: codes
        for row, codes in enumerate(map(_normalize_code_points, texts))
        if codes.any()
    }
    if not codes_by_row or not model.languages:
        return predictions
    windows = [
        _window_log_likelihood_ratios(codes, model) for codes in codes_by_row.values()
    ]
    with_background = np.pad(np.concatenate(windows), ((0, 0), (0, 1))).T.copy()
    mixtures = infer_mixtures(with_background, np.array(list(map(len, windows))))
    for row, log_ratios, weights in zip(
        codes_by_row, windows, mixtures[:-1].T.astype(float)
    ):
        primary = (weights if weights.any() else log_ratios.sum(axis=0)).argmax()
        is_primary = (
            np.where(weights > 0, log_ratios, -np.inf).argmax(axis=1) == primary
        )
        logits = log_ratios[is_primary].sum(axis=0, dtype=float)
        confidence = np.exp(logits[primary] - np.logaddexp.reduce(logits))
        detected = np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]
        languages = [(model.languages[idx], weights[idx]) for idx in detected]
        predictions[row] = (
            model.languages[primary],
            min(weights[primary] * confidence, 1.0),
            languages,
        )
    return predictions


def _window_log_likelihood_ratios(
    codes: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return log-likelihood ratios by window and language, averaged over the n-gram lengths."""
    parts = []
    for buckets in map(_hash_ngrams, _overlapping_chunks(codes)):
        char_ratios = model.log_ratios.take(buckets, axis=0).sum(axis=0)
        parts.append(
            np.add.reduceat(char_ratios, np.arange(0, len(char_ratios), WINDOW_SIZE))
        )
    return np.concatenate(parts) / (MAX_NGRAM_LENGTH - 1)


def _overlapping_chunks(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield overlapping chunks that cover each n-gram exactly once, to bound memory usage."""
    for start in range(0, len(codes) - MAX_NGRAM_LENGTH + 1, CHARACTERS_PER_CHUNK):
        yield codes[start : start + CHARACTERS_PER_CHUNK + MAX_NGRAM_LENGTH - 1]


def _hash_ngrams(codes: np.ndarray) -> np.ndarray:
    """Return the hash bucket of the n-gram at each position, with one row per length n >= 2."""
    n_positions = len(codes) - MAX_NGRAM_LENGTH + 1
    hashes = codes[:n_positions] * np.uint32(0x85EBCA6B)
    buckets = np.empty((MAX_NGRAM_LENGTH - 1, n_positions), np.intp)
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (
            hashes + codes[offset : offset + n_positions] + np.uint32(1)
        ) * np.uint32(0x9E3779B1)
        buckets[offset - 1] = hashes >> (32 - BUCKET_BITS)
    return buckets


def _normalize_code_points(utf8: bytes) -> np.ndarray:
    """Return lowercase code points with one 0 before, between and after words, padded for n-grams."""
    padded = f" {utf8.decode(errors='replace')}{' ' * (MAX_NGRAM_LENGTH - 1)}"
    codes = _lowercase_lookup_table().take(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    )
    keep_mask = np.ones(len(codes), bool)
    keep_mask[1 : 2 - MAX_NGRAM_LENGTH] = (codes[1:] | codes[:-1])[
        : 2 - MAX_NGRAM_LENGTH
    ] > 0
    return codes[keep_mask]


@cache
def _lowercase_lookup_table() -> np.ndarray:
    """Build a table mapping letters to their lowercase code points and other characters to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype="u4").view("U1"))
    )
    table[letters] = np.strings.lower(letters.astype("u4").view("U1")).view("u4")
    return table


def _count_ngrams(batches: Batches) -> Batches:
    cell_indices = (
        language * N_BUCKETS + _hash_ngrams(chunk).ravel()
        for batch in batches
        for language, utf8 in zip(
            batch["language"].to_pylist(), text.utf8_values(batch["text"])
        )
        if (codes := _normalize_code_points(utf8)).any()
        for chunk in _overlapping_chunks(codes)
    )
    for block in text.batch_by_size(cell_indices, 1 << 22):
        cells, counts = np.unique(np.concatenate(block), return_counts=True)
        yield pa.record_batch({"cell": cells, "n": counts})
