"""Column expressions for finding and redacting text spans without shuffles or Python UDFs.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are in code points and ``end`` is
exclusive. Offsets are never resolved by rescanning from the start of the text, so long texts with
many spans stay cheap to process.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_size,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SCAN_BLOCK_SIZE = 128
CONTEXT_CHARACTERS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark would recompute it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0.

    Appending copies the array, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_prefix(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return F.slice(
            aggregate(items, array(initial), append_prefix), 1, array_size(items)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        return flatten(zip_with(blocks, scan(totals, lit(0)), scan))

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), array_size(items) + 1, lit(SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, SCAN_BLOCK_SIZE))

    return let(let(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern. See ``placed`` for the schema."""
    return let(split_on_matches(text, pattern), placed)


def split_on_matches(text: Column, pattern: str) -> Column:
    """Return the matched ``values`` and the ``gaps`` around them, or null if nothing matches.

    The pattern must not match the empty string.
    """

    def add_gaps(values: Column) -> Column:
        parts = struct(values.alias("values"), split(text, pattern).alias("gaps"))
        return when(array_size(values) > 0, parts)

    return let(regexp_extract_all(text, lit(pattern), 0), add_gaps)


def placed(parts: Column) -> Column:
    """Compute the offsets and context of each match in a ``split_on_matches`` result.

    Each match is a struct of ``start``, ``end``, ``value``, and the context ``before`` and
    ``after`` it, which stops at the adjacent match.
    """
    values, gaps = parts["values"], parts["gaps"]

    def build_match(offset: Column, index: Column) -> Column:
        start = offset + length(gaps[index])
        return struct(
            start.alias("start"),
            (start + length(values[index])).alias("end"),
            values[index].alias("value"),
            right(gaps[index], lit(CONTEXT_CHARACTERS)).alias("before"),
            left(gaps[index + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    strides = transform(
        values, lambda value, index: length(gaps[index]) + length(value)
    )
    matches = transform(
        exclusive_scan(strides, lambda acc, stride: acc + stride), build_match
    )
    return when(parts.isNotNull(), matches).otherwise(array())


def listed(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span, or group of overlapping spans, with a single ``marker``."""

    def redact(sorted_spans: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve a U+FEFF in the text.
            part = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), part), "UTF-32")

        def build_segment(span: Column, max_end: Column) -> Column:
            segment = concat(slice_text(max_end, span["start"]), lit(marker))
            return when(span["start"] >= max_end, segment)

        max_ends = exclusive_scan(
            sorted_spans["end"], lambda acc, end: greatest(acc, end)
        )
        tail = slice_text(array_max(sorted_spans["end"]), shiftright(length(utf32), 2))
        return concat(
            array_join(zip_with(sorted_spans, max_ends, build_segment), ""), tail
        )

    def get_bounds(span: Column) -> Column:
        return struct(span["start"].alias("start"), span["end"].alias("end"))

    redacted = let(
        sort_array(transform(spans, get_bounds)),
        lambda sorted_spans: let(
            encode(text, "UTF-32"), lambda utf32: redact(sorted_spans, utf32)
        ),
    )
    return when(array_size(spans) > 0, redacted).otherwise(text)
