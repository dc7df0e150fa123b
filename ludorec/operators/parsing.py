"""Parse DataFrames of text lines (``line_id``, ``line_text``, ...) into typed rows."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    replace,
    split,
    struct,
    when,
    zeroifnull,
)

from ludorec.functions import fields
from ludorec.operators.joins import join_dimension
from ludorec.runtime.scratch import checkpoint

FieldReader = Callable[[Column], Column]

# Line statuses in order of precedence; the first match applies.
SHORT = "short"
LONG = "long"
BAD_AMOUNT = "bad_amount"
BAD_ID = "bad_id"
VALID = "valid"
# Assigned only by ``mark_headers``.
HEADER = "header"
ERROR_STATUSES = (SHORT, LONG, BAD_AMOUNT, BAD_ID)


@dataclass(frozen=True)
class Layout:
    """Field layout of a delimited line: ids, then text attributes, then amounts.

    Quotes do not escape separators, and trailing empty fields are ignored. ``damage`` lists
    the error statuses that indicate data loss and are quarantined; other invalid lines, such as
    headers and footers, are not data records.
    """

    ids: Mapping[str, FieldReader]
    amounts: Mapping[str, FieldReader]
    attributes: Sequence[str] = ()
    separator: str = ","
    allow_extra_fields: bool = False
    damage: Sequence[str] = (BAD_ID,)

    @property
    def readers(self) -> dict[str, FieldReader]:
        """The reader for each field, in field order."""
        return {
            **self.ids,
            **dict.fromkeys(self.attributes, lambda text: text),
            **self.amounts,
        }


_PAIR_IDS = {"pub_id": fields.integer, "game_id": fields.quoted_integer}

INTERACTIONS = Layout(_PAIR_IDS, {"amount": fields.number}, allow_extra_fields=True)
WIDE_INTERACTIONS = Layout(
    _PAIR_IDS,
    {"amount": fields.number},
    attributes=("gender", "theme", "style", "community", "type1", "type2", "mobile"),
)
ACTIVITY = Layout(
    {"pub_id": fields.integer, "game_id": fields.integer},
    {"login_days": fields.integer, "saving": fields.integer},
    damage=ERROR_STATUSES,
)
STAR_RATINGS = Layout(
    {"user_id": fields.integer, "title_id": fields.integer},
    {"rating": fields.finite_number},
    separator="::",
    allow_extra_fields=True,
)


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's typed fields (null if unparseable) and each line's ``status``."""
    n_fields = len(layout.readers)
    raw_fields = [get("_fields", index) for index in range(n_fields + 1)]
    values = [
        reader(raw).alias(name)
        for (name, reader), raw in zip(layout.readers.items(), raw_fields)
    ]
    has_extra = replace(raw_fields[n_fields], lit(layout.separator), lit("")) != ""
    length_status = when(has_extra, None if layout.allow_extra_fields else LONG).when(
        coalesce(raw_fields[n_fields - 1], lit("")) == "", SHORT
    )
    status = (
        when(col("status").isNotNull(), col("status"))
        .when(_any_null(layout.amounts), BAD_AMOUNT)
        .when(_any_null(layout.ids), BAD_ID)
        .otherwise(VALID)
    )
    # The generator blocks predicate pushdown. Without it, each filter on a field or the
    # status would split and parse the line again.
    typed_fields = inline(array(struct(*values, length_status.alias("status"))))
    return (
        lines.withColumn(
            "_fields", split("line_text", re.escape(layout.separator), n_fields + 1)
        )
        .select(*lines.columns, typed_fields)
        .withColumn("status", status)
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows, without ``status`` and ``line_text``."""
    return parsed.filter(col("status") == VALID).drop("status", "line_text")


def clear_valid_line_text(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Keep ``line_text`` only for quarantined lines, to reduce storage."""
    is_quarantined = col("status").isin(*layout.damage)
    return parsed.withColumn("line_text", when(is_quarantined, col("line_text")))


def summarize_errors_by_file(lines: DataFrame, invalid_lines: DataFrame) -> DataFrame:
    """Count each file's lines by status and find its first bad id, which fails a strict load.

    Errors come from ``invalid_lines``, so the other lines are only counted, not parsed again.
    """
    file_key = ["input_path", "file_name"]
    errors = (SHORT, BAD_AMOUNT, BAD_ID)
    status = col("status")
    error_counts = invalid_lines.groupBy(file_key).agg(
        count("*").alias("n_lost"),
        *(count_if(status == error).alias(error) for error in errors),
        F.min(when(status == BAD_ID, col("line_id"))).alias("first_bad_id_line"),
    )
    line_counts = lines.groupBy(file_key).agg(count("*").alias("n_lines"))
    return line_counts.join(error_counts, file_key, "left").select(
        *line_counts.columns,
        *(zeroifnull(error).alias(f"n_{error}") for error in errors),
        (col("n_lines") - zeroifnull("n_lost")).alias("n_valid"),
        "first_bad_id_line",
        isnull("first_bad_id_line").alias("strict_ok"),
    )


def drop_first_lines(lines: DataFrame, group_col: str = "input_path") -> DataFrame:
    """Drop the line with the lowest ``line_id`` per ``group_col``, regardless of its content."""
    first_ids = checkpoint(
        lines.groupBy(group_col).agg(F.min("line_id").alias("line_id"))
    )
    return join_dimension(lines, first_ids, [group_col, "line_id"], "left_anti").select(
        lines.columns
    )


def drop_copies_of_first_line(lines: DataFrame) -> DataFrame:
    """Drop the line with the lowest ``line_id`` and every line with identical text."""
    header = lines.select("line_id", "line_text").orderBy("line_id").first()
    return (
        lines if header is None else lines.filter(col("line_text") != header.line_text)
    )


def mark_headers(parsed: DataFrame) -> DataFrame:
    """Set the status to ``HEADER`` for each input's first line and its duplicates in that input."""
    first_line = min_by("line_text", "line_id").alias("_header")
    headers = checkpoint(parsed.groupBy("input_path").agg(first_line))
    status = when(col("line_text") == col("_header"), HEADER).otherwise(col("status"))
    return (
        join_dimension(parsed, headers, ["input_path"])
        .withColumn("status", status)
        .drop("_header")
    )


def extract_digit_fields(
    lines: DataFrame, names: Sequence[str], separator: str = ","
) -> DataFrame:
    """Add the leading fields as ``names``, keeping lines where all are present and digits-only."""
    raw_fields = [get("_fields", index).alias(name) for index, name in enumerate(names)]
    extracted = lines.withColumn(
        "_fields", split("line_text", re.escape(separator), len(names) + 1)
    ).select(*lines.columns, inline(array(struct(*raw_fields))))
    for name in names:
        extracted = extracted.filter(fields.is_all_digits(col(name)))
    return extracted


def _any_null(names: Mapping[str, FieldReader]) -> Column:
    return greatest(lit(False), *(isnull(name) for name in names))
