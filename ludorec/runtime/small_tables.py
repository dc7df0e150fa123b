"""Helpers for small job metadata tables, such as lists of datasets and trials."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Large enough for one row per point of the default parameter grid.
MAX_SETTINGS_ROWS = 500_000


def collect_settings_rows(df: DataFrame) -> list[Row]:
    """Collect and sort a settings table, raising if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"a table of settings may have at most {MAX_SETTINGS_ROWS} rows"
        )
    return sorted(rows)


def create_local_relation(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
