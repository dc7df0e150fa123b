"""Generate candidate PII spans, aggregate labeler votes over the corpus, and apply classifiers."""

import json
from collections.abc import Callable, Mapping
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    exp,
    flatten,
    from_json,
    inline,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from ludorec.llm.pii import labelers
from ludorec.llm.pii.kinds import ENTITY_TYPES
from ludorec.llm.pii.model import SpanClassifier, fit_classifier
from ludorec.llm.spans import split_on_matches, let, placed, redact_spans

Detector = Mapping[str, SpanClassifier]


def fit_detector(docs: DataFrame) -> Detector:
    """Fit one classifier per entity type from the labeler votes on all candidates in ``text``.

    Spark aggregates candidates into one count per combination of votes and features. There are
    under 100,000 combinations per entity type regardless of corpus size. The corpus may be empty.
    """

    def featurize(type_id: Column, match: Column) -> Column:
        return struct(
            type_id.alias("kind_no"),
            labelers.votes(type_id, match).alias("votes"),
            labelers.traits(match).alias("traits"),
        )

    candidates_df = docs.select(inline(_find_candidates(col("text"), featurize)))
    pattern_counts = sorted(
        candidates_df.groupBy("kind_no", "votes", "traits").count().collect()
    )
    detector = {}
    for idx, entity_type in enumerate(ENTITY_TYPES):
        type_rows = [row for row in pattern_counts if row.kind_no == idx]
        votes = np.array([row.votes for row in type_rows], int).reshape(
            -1, len(labelers.LABELERS)
        )
        features = np.array([row.traits for row in type_rows], int).reshape(
            -1, len(labelers.FEATURE_CARDINALITIES)
        )
        counts = np.array([row["count"] for row in type_rows], float)
        detector[entity_type.name] = fit_classifier(
            votes, features, counts, entity_type.prior
        )
    return detector


def find_personal_data(
    docs: DataFrame, detector: Detector, min_score: float = 0.5
) -> DataFrame:
    """Add a ``personal_data`` column of PII spans in the full ``text``, ordered by type and start.

    A span is included if its classifier ``score`` is at least ``min_score``. Valid email addresses,
    IP addresses, card numbers and international phone numbers are included regardless of score and
    flagged as ``base``. Null or empty text has no spans. Rows are scored independently, so
    duplicates and other columns are preserved, except that an existing ``personal_data`` column is
    overwritten.
    """
    return docs.withColumn(
        "personal_data", _detect_spans(col("text"), detector, min_score)
    )


def redact_personal_data(
    docs: DataFrame,
    detector: Detector,
    min_score: float = 0.5,
    placeholder: str = "<PII>",
) -> DataFrame:
    """Replace PII in ``text`` with ``placeholder``, preserving nulls and all other data."""
    text = col("text")
    spans = _detect_spans(text, detector, min_score)
    return docs.withColumn(
        "text", let(spans, lambda detected: redact_spans(text, detected, placeholder))
    )


def _detect_spans(text: Column, detector: Detector, min_score: float) -> Column:
    def score_match(type_id: Column, match: Column) -> Column:
        def build_span(votes: Column) -> Column:
            return struct(
                lit([entity_type.name for entity_type in ENTITY_TYPES])[type_id].alias(
                    "kind"
                ),
                match["start"].alias("start"),
                match["end"].alias("end"),
                (
                    lit([entity_type.base for entity_type in ENTITY_TYPES])[type_id]
                    & (votes[0] >= 0)
                ).alias("base"),
                _score_candidate(
                    detector, type_id, votes, labelers.traits(match)
                ).alias("score"),
            )

        return let(labelers.votes(type_id, match), build_span)

    return F.filter(
        _find_candidates(text, score_match),
        lambda span: span["base"] | (span["score"] >= min_score),
    )


def _score_candidate(
    detector: Detector, type_id: Column, votes: Column, features: Column
) -> Column:
    fields = ("bias", "vote_weights", "trait_weights")
    models = [
        {
            name: np.asarray(getattr(detector[entity_type.name], name)).tolist()
            for name in fields
        }
        for entity_type in ENTITY_TYPES
    ]
    schema = "ARRAY<STRUCT<bias DOUBLE, vote_weights ARRAY<DOUBLE>, trait_weights ARRAY<DOUBLE>>>"
    # Use a single JSON literal, which Spark parses once, instead of one expression per weight.
    model = from_json(lit(json.dumps(models)), schema)[type_id]
    terms = concat(
        zip_with(votes, model["vote_weights"], lambda vote, weight: vote * weight),
        transform(features, lambda feature: model["trait_weights"][feature]),
    )
    return 1 / (1 + exp(-aggregate(terms, model["bias"], lambda acc, term: acc + term)))


def _find_candidates(
    text: Column, map_fn: Callable[[Column, Column], Column]
) -> Column:
    """Find all pattern matches and return ``map_fn(type_id, match)`` for each.

    Entity types that share a trigger regex are skipped together when it does not match.
    """
    splits_by_type = []
    for trigger, entity_types in groupby(
        ENTITY_TYPES, lambda entity_type: entity_type.trigger
    ):
        splits = [
            split_on_matches(text, entity_type.pattern) for entity_type in entity_types
        ]
        nulls = lit([None] * len(splits))
        splits_by_type.append(
            when(text.rlike(trigger), array(*splits)).otherwise(nulls)
        )

    def map_matches(parts: Column, type_id: Column) -> Column:
        return transform(placed(parts), lambda match: map_fn(type_id, match))

    return flatten(transform(concat(*splits_by_type), map_matches))
