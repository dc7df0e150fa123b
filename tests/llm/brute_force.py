"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Span = tuple[str, int, int]


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None, n: int) -> set[tuple]:
    words = WORD_PATTERN.findall((text or "").translate(LOWER_CASE))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}


def jaccard_groups(
    texts: Mapping[int, str | None], n: int, threshold: str
) -> list[tuple]:
    sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    roots = find_connected_components(
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    )
    return sorted(
        (doc_id, len(doc_shingles), roots.get(doc_id, doc_id))
        for doc_id, doc_shingles in sets.items()
    )


def compute_text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def find_validated_pii_spans(text: str | None) -> list[Span]:
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_known_secret_spans(text: str | None) -> list[Span]:
    key_pattern = "(?ai)(?:password|passwd|secret|token|api_?key)"
    detectors = {
        "assign": (
            key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def max_window_entropy(value: str, window: int) -> float:
    return max(
        -sum(
            n / window * math.log2(n / window)
            for n in Counter(value[i : i + window]).values()
        )
        for i in range(len(value) - window + 1)
    )


def listed(spans: Iterable[Span]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)
