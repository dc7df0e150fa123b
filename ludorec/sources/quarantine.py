"""Quarantine table for malformed input lines."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ludorec.runtime.files import Location
from ludorec.sources.versions import VersionedTable

log = logging.getLogger(__name__)

# Columns stored for each quarantined line, if the source provides them.
QUARANTINE_COLUMNS = (
    "input_path",
    "file_name",
    "line_no",
    "line_id",
    "status",
    "line_text",
)


class MalformedInputError(ValueError):
    """Raised when a strict load finds malformed lines. The message gives the quarantine path."""


def quarantine_table(output: Location) -> VersionedTable:
    """Return the quarantine table in a job's output directory."""
    return VersionedTable(output / "quarantine")


def quarantine(
    classified_df: DataFrame,
    error_statuses: Sequence[str],
    output: Location,
    strict: bool = False,
) -> None:
    """Quarantine lines with an error status, then raise if there are any and ``strict`` is set."""
    table = quarantine_table(output)
    table.replace(select_malformed_lines(classified_df, error_statuses))
    report_malformed_lines(table.read().count(), output, strict)


def report_malformed_lines(count: int, output: Location, strict: bool) -> None:
    """Log a warning if any lines were quarantined, or raise instead in ``strict`` mode."""
    if count:
        message = f"{count} damaged lines are quarantined in {quarantine_table(output).root.uri}"
        if strict:
            raise MalformedInputError(message)
        log.warning(message)


def select_malformed_lines(
    classified_df: DataFrame, error_statuses: Sequence[str]
) -> DataFrame:
    """Return the source location, status and text of lines with one of ``error_statuses``."""
    columns = [name for name in QUARANTINE_COLUMNS if name in classified_df.columns]
    return classified_df.filter(col("status").isin(*error_statuses)).select(columns)
