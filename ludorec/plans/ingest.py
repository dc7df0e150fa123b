"""Jobs that read, validate and parse the text exports.

Parsing jobs write malformed lines to ``<output>/quarantine``, and fail on them in ``strict`` mode.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from ludorec.experiments.datasets import (
    by_dataset,
    input_paths,
    load_ratings,
    read_datasets,
    record_input_counts,
)
from ludorec.functions.grades import binary_rating
from ludorec.operators import parsing
from ludorec.operators.ratings import PAIR_KEY
from ludorec.plans.inputs import scan_dataset_text, export_text, saving_lines
from ludorec.runtime.files import Location
from ludorec.runtime.scratch import resolve_output_dir, checkpoint_to_parquet
from ludorec.sources.patterns import PATTERN_COLUMNS, scan_patterns
from ludorec.sources.quarantine import quarantine, quarantine_table
from ludorec.sources.tables import read_table
from ludorec.sources.text import FILE, ORIGIN, number_lines, scan_all, scan_inputs
from ludorec.sources.versions import overwrite_table

# Default glob patterns for the portal's exports.
PORTAL_INPUT_PATTERNS = {
    "history": "exports/web/train,exports/retired",
    "tests": "exports/web/test_*",
    "mixed": "exports/*/{train,test_broad}/saving-????[02468].txt,exports/web/test_broad",
}


def scan_text(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    paths: Sequence[str] | None = None,
    export_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read text files as lines, keeping each line's input, file and position.

    Reads ``paths`` under ``input_root`` on any file system, defaulting to all its subdirectories.
    If ``input_root`` is not set, ``saving_lines`` is first exported to ``export_root`` (a new
    directory) or to a temporary directory. Missing inputs and unreadable files are reported, and
    fail the scan in ``strict`` mode.
    """
    if input_root is None:
        root = export_text(read_table(spark, data_dir, "saving_lines"), export_root)
    else:
        root = Location(spark, input_root)
    scan = scan_all(root, strict) if paths is None else scan_inputs(root, paths, strict)
    return number_lines(scan).drop("line_id")


def load_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load every dataset's training and test text files into one stored table of binary ratings.

    Files are read from ``input_root``, or first exported from ``saving_lines`` if it is not set.
    Ratings are written to ``<output>/ratings``, partitioned by dataset and split. Line and rating
    counts for each input are written to ``<output>/input_counts``.
    """
    datasets = read_datasets(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    lines = scan_dataset_text(spark, data_dir, datasets, input_root, strict).drop(
        *ORIGIN
    )
    input_ratings = load_ratings(
        lines, dict.fromkeys(input_paths(datasets), "plain"), output_dir, strict
    )
    ratings = by_dataset(input_ratings, datasets).select(
        "dataset", "split", *PAIR_KEY, "rating"
    )
    # Spark reads an empty-string partition value back as null.
    return overwrite_table(
        ratings, output_dir / "ratings", ["dataset", "split"]
    ).fillna("", ["dataset"])


def load_input_patterns(
    spark: SparkSession,
    data_dir: str,
    *,
    inputs: Mapping[str, str] = PORTAL_INPUT_PATTERNS,
    input_root: str | None = None,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load binary ratings, tagged by source file, from globs, comma-separated paths and URIs.

    Patterns that are not full URIs are relative to ``input_root``; if it is not set,
    ``saving_lines`` is exported first. ``<output>/pattern_files`` lists the files each pattern read
    lines from, and ``<output>/input_counts`` has the totals. In ``strict`` mode, a pattern with no
    matches fails the load.
    """
    output_dir = resolve_output_dir(spark, output)
    layout = parsing.INTERACTIONS
    if input_root is None:
        root = export_text(read_table(spark, data_dir, "saving_lines"))
    else:
        root = Location(spark, input_root)
    classified = parsing.parse_lines(
        scan_patterns(root, inputs, strict).drop(*ORIGIN), layout
    )
    parsed = checkpoint_to_parquet(parsing.clear_valid_line_text(classified, layout))
    quarantine(parsed, layout.damage, output_dir, strict)
    counts_by_file = parsed.groupBy(*PATTERN_COLUMNS, *FILE).agg(
        count("*").alias("n_lines"),
        count_if(col("status") == parsing.VALID).alias("n_ratings"),
    )
    pattern_files = overwrite_table(counts_by_file, output_dir / "pattern_files")
    totals = pattern_files.groupBy("input_name").sum("n_lines", "n_ratings").collect()
    record_input_counts(
        dict.fromkeys(inputs, (0, 0)) | {row[0]: row[1:] for row in totals}, output_dir
    )
    rating = binary_rating(col("amount")).alias("rating")
    return parsing.filter_valid_rows(parsed).select(
        "input_name", *FILE, *PAIR_KEY, rating
    )


def parse_interactions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse (player, game, amount) lines into typed rows, dropping invalid lines."""
    return _parse_and_quarantine(
        saving_lines(spark, data_dir), parsing.INTERACTIONS, output, strict
    )


def parse_wide_interactions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the ten-field export into binary ratings with player and game attributes."""
    lines = read_table(spark, data_dir, "wide_lines")
    parsed = _parse_and_quarantine(lines, parsing.WIDE_INTERACTIONS, output, strict)
    return parsed.withColumn("rating", binary_rating(col("amount"))).drop("amount")


def parse_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse lines of exactly four integers, treating any other non-header line as malformed."""
    return _parse_and_quarantine(
        drop_header_copies(spark, data_dir), parsing.ACTIVITY, output, strict
    )


def parse_star_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse ``user::title::stars`` film ratings, leaving the star values unchanged."""
    lines = read_table(spark, data_dir, "star_lines")
    return _parse_and_quarantine(lines, parsing.STAR_RATINGS, output, strict)


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the first line of each text input, regardless of its content."""
    lines = read_table(spark, data_dir, "saving_lines")
    return parsing.drop_first_lines(lines.select("line_id", "input_path", "line_text"))


def drop_header_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of the header from the concatenated activity files."""
    return parsing.drop_copies_of_first_line(
        read_table(spark, data_dir, "activity_lines")
    )


def filter_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the lines whose id and amount fields contain only digits."""
    field_names = ["pub_text", "game_text", "saving_text"]
    lines = read_table(spark, data_dir, "saving_lines")
    return parsing.extract_digit_fields(lines, field_names).select(
        "line_id", *field_names
    )


def validate_input_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report each file's rejected line counts by reason, and whether a strict load would fail.

    Every invalid line, including headers, is quarantined with its error status.
    """
    output_dir = resolve_output_dir(spark, output)
    classified = parsing.parse_lines(
        saving_lines(spark, data_dir), parsing.INTERACTIONS
    )
    quarantine(classified, parsing.ERROR_STATUSES, output_dir)
    lines = read_table(spark, data_dir, "saving_lines")
    return parsing.summarize_errors_by_file(lines, quarantine_table(output_dir).read())


def _parse_and_quarantine(
    lines: DataFrame, layout: parsing.Layout, output: str | None, strict: bool
) -> DataFrame:
    """Quarantine malformed lines, and return ``line_id`` and the typed fields of valid lines."""
    classified = parsing.parse_lines(lines, layout)
    quarantine(
        classified,
        layout.damage,
        resolve_output_dir(lines.sparkSession, output),
        strict,
    )
    return parsing.filter_valid_rows(classified).select("line_id", *layout.readers)
