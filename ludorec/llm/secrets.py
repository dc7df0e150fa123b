"""Detect credentials with regex rules and entropy thresholds, using Spark SQL expressions.

For each character class, every long run of its characters is a candidate. Shannon entropy is
computed over a sliding window, updating two character counts per step. A candidate is reported as a
secret if any window reaches the entropy threshold, unless the candidate is allowlisted. Allowlisted
fragments, such as placeholder words, are removed and the remaining parts are still scored.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    col,
    concat,
    get,
    least,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from ludorec.llm.spans import let, find_matches, redact_spans


@dataclass(frozen=True)
class Rule:
    """A known secret format: matches of ``pattern`` that also contain a match of ``required``."""

    kind: str
    pattern: str
    required: str = ""


@dataclass(frozen=True)
class CharacterClass:
    """An encoding's ASCII alphabet, with its window size and entropy threshold in ``bits``."""

    kind: str
    characters: str
    window: int
    bits: float

    def __post_init__(self) -> None:
        if not 1 < self.window < 128:
            raise ValueError("a window has from 2 to 127 characters")


@dataclass(frozen=True)
class AllowedFragment:
    """An allowlist entry that exempts only the matched substring, not the whole candidate."""

    pattern: str


# Assignments to credential-like names, cloud access key ids, and long lowercase hex strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]+""",
        required=r"""^[^:=]*[:=] *+["']?+.{8}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Each threshold is about three standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 32, 3.2),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.5),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.65),
)
# Known false positives: high-entropy strings that are not secrets.
ALLOWLIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    AllowedFragment(
        r"(?i)example|placeholder|changeme|dummy|redacted|xxxxx"
    ),  # placeholders
    AllowedFragment(
        r"(?i)0123456789|1234567890|abcdefgh|qwertyuiop"
    ),  # alphabets and keyboard rows
    r"^([^a-z0-9]*+|[^A-Z0-9]*+)$",  # all-uppercase or all-lowercase letters
    r"^(?:[A-Z]{0,5}+[a-z]{3,}+|[A-Z][a-z]{1,2}(?=[A-Z][a-z]{2}|$)|[/_+-])*+\d{0,4}$",  # identifiers
    r"^(?:(?:[A-Z]?[a-z]*+\d{0,4}+|[A-Z]++\d{0,4}+|\d++)(?:[/_+-]|$))*+$",  # paths and slugs
)


@dataclass(frozen=True)
class ScannerConfig:
    """Secret scanner settings. ``allowed`` patterns suppress entropy findings, never rule matches.

    A string pattern exempts any candidate containing a match; an ``AllowedFragment`` exempts only
    the matched substrings.
    """

    rules: Sequence[Rule] = RULES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str | AllowedFragment] = ALLOWLIST

    def spans(self, text: Column) -> Column:
        """Return the secret spans, sorted by start and then detector. See ``find_secrets``."""
        findings = [self._by_rule(text, rule) for rule in self.rules]
        findings += [self._by_entropy(text, char_class) for char_class in self.classes]
        return let(sort_array(concat(*findings)), _deduplicate_spans)

    def _by_rule(self, text: Column, rule: Rule) -> Column:
        matches = F.filter(
            find_matches(text, rule.pattern),
            lambda match: match["value"].rlike(rule.required),
        )
        return transform(matches, lambda match: self._span(match, rule, lit(None)))

    def _by_entropy(self, text: Column, char_class: CharacterClass) -> Column:
        allowlist_pattern = _any_of_pattern(
            entry for entry in self.allowed if isinstance(entry, str)
        )
        fragment_pattern = _any_of_pattern(
            entry.pattern
            for entry in self.allowed
            if isinstance(entry, AllowedFragment)
        )

        def compute_entropy(candidate: Column) -> Column:
            remaining_parts = F.filter(
                transform(split(candidate, fragment_pattern), _strip_label_prefix),
                lambda part: (length(part) >= char_class.window)
                & ~part.rlike(allowlist_pattern),
            )
            parts = when(candidate.rlike(fragment_pattern), remaining_parts).otherwise(
                array(candidate)
            )
            return array_max(
                transform(parts, lambda part: peak_entropy(part, char_class.window))
            )

        # The lookbehind stops the regex from retrying at every character of a short run.
        candidates = find_matches(
            text,
            f"(?<![{char_class.characters}])[{char_class.characters}]{{{char_class.window},}}",
        )
        scored_spans = transform(
            F.filter(
                candidates, lambda match: ~match["value"].rlike(allowlist_pattern)
            ),
            lambda match: self._span(
                match, char_class, compute_entropy(match["value"])
            ),
        )
        return F.filter(scored_spans, lambda span: span["entropy"] >= char_class.bits)

    def _span(
        self, match: Column, detector: Rule | CharacterClass, entropy: Column
    ) -> Column:
        return struct(
            match["start"].alias("start"),
            lit([*self.rules, *self.classes].index(detector)).alias("rank"),
            match["end"].alias("end"),
            lit(detector.kind).alias("kind"),
            entropy.cast("double").alias("entropy"),
        )


def find_secrets(docs: DataFrame, config: ScannerConfig = ScannerConfig()) -> DataFrame:
    """Add a ``secrets`` column with all secret spans in ``text``.

    Each span has its peak ``entropy``, which is null for rule matches. Spans are sorted by start,
    with ties broken by the configured order of rules and classes. A null or empty text has no
    spans. Rows are scanned independently, so duplicate rows and other columns are preserved. An
    existing ``secrets`` column is overwritten.
    """
    return docs.withColumn("secrets", config.spans(col("text")))


def redact_secrets(
    docs: DataFrame, config: ScannerConfig = ScannerConfig(), marker: str = "<SECRET>"
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``. Null texts and other columns are unchanged."""
    text = col("text")
    return docs.withColumn(
        "text", let(config.spans(text), lambda spans: redact_spans(text, spans, marker))
    )


def peak_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum sliding-window entropy of an ASCII string, in bits.

    The string must have at least ``window`` characters. The entropy is
    ``log2(window) - nlogn_sum / window``, where ``nlogn_sum`` is the sum of ``n * log2(n)`` over
    the character counts. The counts are encoded as the characters of a string, which makes
    updating a single count cheap.
    """
    nlogn_values = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    nlogn_lookup = array(*map(lit, nlogn_values))

    def make_state(counts: Column, nlogn_sum: Column, min_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), nlogn_sum.alias("mass"), min_sum.alias("least")
        )

    def update_count(
        state: Column, code: Column, delta: int, is_full: Column
    ) -> Column:
        def apply_delta(n: Column) -> Column:
            nlogn_sum = state["mass"] + nlogn_lookup[n + delta] - nlogn_lookup[n]
            min_sum = least(state["least"], when(is_full, nlogn_sum))
            return make_state(
                overlay(state["counts"], F.char(n + delta), code, 1), nlogn_sum, min_sum
            )

        return let(F.ascii(substring(state["counts"], code, 1)), apply_delta)

    def find_min_sum(codes: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            after_eviction = when(
                index >= window,
                update_count(state, codes[index - window], -1, lit(False)),
            )
            is_full = index >= window - 1
            return let(
                after_eviction.otherwise(state),
                lambda acc: update_count(acc, codes[index], 1, is_full),
            )

        initial_state = make_state(
            repeat(F.char(lit(0)), 127), lit(0.0), lit(nlogn_values[-1])
        )
        return aggregate(
            sequence(lit(0), array_size(codes) - 1), initial_state, slide_window
        )["least"]

    codes = transform(split(candidate, ""), lambda char: F.ascii(char))
    return math.log2(window) - let(codes, find_min_sum) / window


def _any_of_pattern(patterns: Iterable[str]) -> str:
    return "|".join(f"(?:{pattern})" for pattern in patterns) or "(?!)"


def _strip_label_prefix(part: Column) -> Column:
    """Strip prefixes like ``YOUR_KEY_``, which could pad a short placeholder to the window size."""
    return regexp_replace(part, r"^_?(?:[A-Z]{2,}+_){2,}+", "")


def _deduplicate_spans(spans: Column) -> Column:
    """Drop entropy findings with the same start and end as the previous span."""

    def should_keep(span: Column, index: Column) -> Column:
        previous = get(spans, index - 1)
        is_duplicate = previous["start"].eqNullSafe(span["start"]) & previous[
            "end"
        ].eqNullSafe(span["end"])
        return span["entropy"].isNull() | ~is_duplicate

    return transform(F.filter(spans, should_keep), lambda span: span.dropFields("rank"))
