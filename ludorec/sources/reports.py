"""Outputs for users and downstream tools: prediction files, metrics lines and warnings."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, format_string, lit

from ludorec.functions.measures import CONFUSION_RATIOS
from ludorec.operators.ordering import sort_with_salt
from ludorec.runtime.files import Location
from ludorec.runtime.small_tables import collect_settings_rows
from ludorec.sources.versions import Commit, VersionedFolder, overwrite_table

log = logging.getLogger(__name__)

# Tab-separated fields of a prediction line; the last has four decimal places.
PREDICTION_FIELDS = "pub_id BIGINT, game_id BIGINT, rating DOUBLE, prediction DOUBLE"
# Comma-separated fields of a metrics line: three integers, then nine with four decimal places.
METRICS_INTEGERS = ("trial_id", "rank", "max_iter")
METRICS_DECIMALS = ("reg_param", "alpha", *CONFUSION_RATIOS)
METRICS_FILE = "metrics.csv"


def write_prediction_files(
    scored_df: DataFrame, output_dir: Location, partition_col: str
) -> None:
    """Write predictions partitioned by ``partition_col``, sorted by player and game across files."""
    sort_cols = [partition_col, "pub_id", "game_id"]
    sorted_df = sort_with_salt(
        scored_df.select(*sort_cols, "rating", "prediction"), sort_cols
    )
    line = concat_ws(
        "\t", "pub_id", "game_id", "rating", _format_four_decimals("prediction")
    )
    sorted_df.select(partition_col, line).write.partitionBy(partition_col).text(
        output_dir.uri
    )


def export_predictions(scored_df: DataFrame, root: Location) -> None:
    """Replace the export at ``root`` with prediction files partitioned by trial."""
    export = VersionedFolder(root)
    version = export.next_version()
    write_prediction_files(scored_df, export.folder(version), "trial_id")
    export.commit(Commit([version]))


def read_exported_predictions(root: Location) -> DataFrame:
    """Read the current export into numeric columns, including the ``trial_id`` partition column."""
    reader = root.spark.read.schema(f"{PREDICTION_FIELDS}, trial_id BIGINT")
    lines = reader.csv(VersionedFolder(root).current().uri, sep="\t", mode="FAILFAST")
    return lines.select("trial_id", "pub_id", "game_id", "rating", "prediction")


def format_metrics_line() -> Column:
    """Format a trial's metrics as a twelve-field CSV line, with NaN for undefined ratios."""
    return concat_ws(
        ",", *METRICS_INTEGERS, *map(_format_four_decimals, METRICS_DECIMALS)
    )


def write_metrics_files(metrics: DataFrame, root: Location) -> None:
    """Write one single-line file per trial without overwriting existing files."""
    root.make_folder()
    for trial_id, line in collect_settings_rows(
        metrics.select("trial_id", format_metrics_line())
    ):
        (root / f"trial_id={trial_id}").create_file(METRICS_FILE, line + "\n")


def read_metrics_files(root: Location) -> DataFrame:
    """Read ``trial_id`` and ``line`` from each file ``write_metrics_files`` wrote to ``root``."""
    lines = root.spark.read.schema("line STRING, trial_id BIGINT").csv(
        root.uri, sep="\t"
    )
    return lines.select("trial_id", "line")


def report_collisions(collisions: DataFrame, output: Location) -> None:
    """Write real players that have a padding id to ``padding_collisions`` and warn if any exist."""
    table = output / "padding_collisions"
    if not overwrite_table(collisions, table).isEmpty():
        log.warning("real players share their ids with the padding; see %s", table.uri)


def _format_four_decimals(name: str) -> Column:
    """Format a column to four decimal places, rounding half away from zero.

    The slower ``format_string`` is only used for values that cannot be cast to a decimal.
    """
    fallback = format_string("%.4f", coalesce(name, lit(float("nan"))))
    return coalesce(col(name).try_cast("decimal(18, 4)").cast("string"), fallback)
