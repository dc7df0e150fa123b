"""Labeling functions and additional categorical features for candidate PII spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    least,
    length,
    lit,
    lower,
    pmod,
    rtrim,
    shiftright,
    substring_index,
    when,
    zeroifnull,
)

from ludorec.llm.pii.kinds import (
    NEGATIVE_CUES,
    ENTITY_TYPES,
    EntityType,
    any_word_pattern,
)

LABELERS = (
    "regex_valid",
    "regex_layout",
    "regex_filler",
    "gazetteer_listed",
    "gazetteer_stop_listed",
    "context_cue",
    "context_counter_cue",
    "context_glued",
)
# Cardinality of each feature: previous word hash, length bucket, and whether a space follows.
FEATURE_CARDINALITIES = (32, 4, 2)

_FILLER_PATTERN = r"^\D*+([0-9])(?:\D*+\1)++$|^(\S++) \2$"


def votes(type_index: Column, match: Column) -> Column:
    """Return one vote per labeler: 1 for PII, -1 for not PII, and 0 to abstain."""
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def dispatch_by_type(check: Callable[[EntityType], Column | None]) -> Column:
        result = lit(None)
        for index, entity in enumerate(ENTITY_TYPES):
            if (check_expr := check(entity)) is not None:
                result = when(type_index == index, check_expr).otherwise(result)
        return result

    def vote(sign: int, condition: Column) -> Column:
        return when(condition, sign).otherwise(0)

    def is_preceded_by(words: str, max_gap_words: int) -> Column:
        return before.rlike(
            rf"(?iu){any_word_pattern(words)}(?:\W++\w++){{0,{max_gap_words}}}\W*+$"
        )

    return array(
        zeroifnull(
            2
            * dispatch_by_type(
                lambda entity: entity.valid and entity.valid(value)
            ).cast("int")
            - 1
        ),
        vote(
            1,
            dispatch_by_type(
                lambda entity: entity.layout and value.rlike(entity.layout)
            ),
        ),
        vote(-1, value.rlike(_FILLER_PATTERN)),
        vote(
            1,
            dispatch_by_type(
                lambda entity: entity.listed and value.rlike(entity.listed)
            ),
        ),
        vote(
            -1,
            dispatch_by_type(
                lambda entity: entity.stop_listed and value.rlike(entity.stop_listed)
            ),
        ),
        vote(1, dispatch_by_type(lambda entity: is_preceded_by(entity.cues, 2))),
        vote(-1, is_preceded_by(NEGATIVE_CUES, 1)),
        vote(-1, before.rlike(r"[\p{L}0-9]\z") | after.rlike(r"^[\p{L}0-9]")),
    )


def traits(match: Column) -> Column:
    """Return each feature's one-hot index, in disjoint ranges sized by ``FEATURE_CARDINALITIES``."""
    n_word_buckets, n_length_buckets, _ = FEATURE_CARDINALITIES
    previous_word = lower(substring_index(rtrim(match["before"]), " ", -1))
    return array(
        pmod(F.hash(previous_word), lit(n_word_buckets)),
        n_word_buckets
        + least(shiftright(length(match["value"]), 3), lit(n_length_buckets - 1)),
        n_word_buckets + n_length_buckets + match["after"].startswith(" ").cast("int"),
    )
