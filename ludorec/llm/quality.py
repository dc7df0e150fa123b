"""Text quality filtering: two heuristic rules, then gradient-boosted trees on text statistics."""

import re
import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from ludorec.llm import text
from ludorec.llm.boosting import BoostingParams, Forest, fit_forest
from ludorec.operators.ordering import first_rows

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"


class TextStats(NamedTuple):
    """Counts over a whole text. Words are delimited by ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_capitals: int
    n_digits: int
    n_stops: int
    n_shouts: int
    n_lines: int
    n_dup_lines: int
    n_closed_lines: int
    n_distinct_words: int
    n_repeat_words: int


class Feature(NamedTuple):
    """A count or a ratio of two counts.

    ``direction`` is a monotonic constraint: with -1, a higher value never raises the score.
    """

    count: str
    per: str | None
    direction: int


FEATURES = (
    Feature("n_words", None, 1),
    Feature("word_chars", "n_words", 0),
    Feature("n_symbols", "n_words", -1),
    Feature("n_symbols", "word_chars", -1),
    Feature("n_capitals", "word_chars", -1),
    Feature("n_digits", "word_chars", -1),
    Feature("n_stops", "n_words", 0),
    Feature("n_shouts", "n_words", -1),
    Feature("n_words", "n_lines", 0),
    Feature("n_dup_lines", "n_lines", -1),
    Feature("n_closed_lines", "n_lines", 1),
    Feature("n_distinct_words", "n_words", 0),
    Feature("n_repeat_words", "n_words", -1),
)
# Labels are noisy, so use shallow trees and a high minimum split gain.
BOOSTING_PARAMS = BoostingParams(n_trees=60, depth=3, min_gain=4.0)

_TERMINAL_PUNCTUATION = re.compile(rb"""[.!?]["')]?$""")
_VERDICT_SCHEMA = ", ".join(
    [
        *(f"{name} BIGINT" for name in TextStats._fields),
        "base_failed BOOLEAN, score DOUBLE, kept BOOLEAN",
    ]
)
# One byte mask per TextStats field, from word_chars (first byte of each character) to n_shouts.
_BYTE_CLASSES = np.array(
    [
        [not (0x80 <= byte < 0xC0 or bytes([byte]).isspace()) for byte in range(256)],
        *(
            [chr(byte) in chars for byte in range(256)]
            for chars in (SYMBOLS, string.ascii_uppercase, string.digits, ".,;:", "!?")
        ),
    ],
    np.int64,
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> Forest:
    """Train a quality model on ``docs`` joined by ``doc_id`` to 0/1 ``quality`` labels.

    At most ``max_examples`` are sampled by a hash of the id. Null ids and labels are skipped.
    With no training examples, the model accepts every text.
    """
    valid_labels = labels.select("doc_id", (col("quality") > 0).alias("good")).dropna()
    sampled_labels = first_rows(
        valid_labels, max_examples, [xxhash64("doc_id"), "good"]
    ).distinct()
    features_udf = text.make_text_udf(
        docs.sparkSession, _extract_features, "ARRAY<DOUBLE>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "good", features_udf("text").alias("features"))
        .groupBy("doc_id", "good")
        .agg(F.min("features").alias("features"))
    )
    examples = sorted(examples.collect())
    feature_matrix = np.array([example.features for example in examples]).reshape(
        -1, len(FEATURES)
    )
    targets = np.array([example.good for example in examples], float)
    return fit_forest(
        feature_matrix,
        targets,
        [feature.direction for feature in FEATURES],
        BOOSTING_PARAMS,
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add a ``verdict`` struct: the ``TextStats`` fields, ``base_failed``, ``score`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words, or if over half of them are in
    repeated trigrams. Otherwise it is kept if its score is at least ``min_score``. A null or empty
    text has counts of 0 and fails. Rows are scored independently, so duplicate rows and other
    columns are preserved. An existing ``verdict`` column is overwritten.
    """
    score_fn = partial(_score_batch, model=model, min_score=min_score)
    verdict_udf = text.make_text_udf(docs.sparkSession, score_fn, _VERDICT_SCHEMA)
    return docs.withColumn("verdict", verdict_udf("text"))


def statistics_of(utf8: bytes) -> TextStats:
    """Compute the statistics for one text. Blank lines are not counted."""
    word_hashes = text.word_hashes(utf8.split())
    lines = [line for line in utf8.split(b"\n") if line.strip()]
    is_duplicate_ngram = text.is_duplicated(
        text.ngram_hashes(word_hashes, REPEAT_WINDOW)
    )
    repeat_word_mask = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        repeat_word_mask[
            offset : offset + len(is_duplicate_ngram)
        ] |= is_duplicate_ngram
    return TextStats(
        len(word_hashes),
        *(
            _BYTE_CLASSES @ np.bincount(np.frombuffer(utf8, np.uint8), minlength=256)
        ).tolist(),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_closed_lines=sum(
            bool(_TERMINAL_PUNCTUATION.search(line.rstrip()[-2:])) for line in lines
        ),
        n_distinct_words=len(text.sorted_distinct(word_hashes)),
        n_repeat_words=np.count_nonzero(repeat_word_mask),
    )


def _compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    stats = np.array(list(map(statistics_of, text.utf8_values(texts))), np.int64)
    return dict(zip(TextStats._fields, stats.reshape(-1, len(TextStats._fields)).T))


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[name] / (counts[denom].clip(min=1) if denom else 1)
            for name, denom, _ in FEATURES
        ]
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        list(_build_feature_matrix(_compute_text_stats(texts))), pa.list_(pa.float64())
    )


def _score_batch(texts: pa.Array, model: Forest, min_score: float) -> pa.Array:
    counts = _compute_text_stats(texts)
    n_words = counts["n_words"]
    scores = model.probability(_build_feature_matrix(counts))
    is_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    fields = {**counts, "base_failed": base_failed, "score": scores}
    fields["kept"] = ~base_failed & (scores >= min_score)
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
