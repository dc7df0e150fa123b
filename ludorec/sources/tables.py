"""Input tables, each stored as a ``<name>.parquet`` file or directory under a common root."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"
_PLAYS_SCHEMA = (
    "play_id BIGINT, pub_id BIGINT, game_id BIGINT, login_days INT, saving DOUBLE, "
    "updated_at TIMESTAMP_NTZ"
)
SCHEMAS = {
    "saving_lines": f"{_LINES_SCHEMA}, input_path STRING",
    "activity_lines": _LINES_SCHEMA,
    "wide_lines": _LINES_SCHEMA,
    "star_lines": _LINES_SCHEMA,
    "dataset_files": "dataset STRING, train_path STRING, test_path STRING",
    "game_plays": _PLAYS_SCHEMA,
    "holdout_plays": _PLAYS_SCHEMA,
    "model_trials": "trial_id BIGINT, rank INT, max_iter INT, reg_param DOUBLE, alpha DOUBLE",
    "player_factors": "trial_id BIGINT, pub_id BIGINT, features ARRAY<FLOAT>",
    "game_factors": "trial_id BIGINT, game_id BIGINT, features ARRAY<FLOAT>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a streaming file source."""
    # The file source rejects a plain path to a single file; a glob matches a file or a directory.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
