"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from ludorec.runtime.small_tables import create_local_relation

EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r ", "one", "\ufeffé\u00a0😀 \x00 x y"]
# Column names that the operators use themselves.
CONFLICTING_COLUMNS = """
    base block component count fingerprint found ids key kept language length n_shared name node
    offset owner payload personal_data piece position row score secrets sequence_id size slot
    verdict _pieces _range _salt _serial _tag
""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate random words. Texts from different seeds share almost no phrases."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_local_relation(spark, rows, "doc_id BIGINT, text STRING")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and a map with a dotted name. Spark cannot hash or sort maps."""
    conflicting_df = df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    ).repartition(3)
    return conflicting_df.withColumn("meta.tags", create_map(lit("whose"), lit("mine")))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the corpus tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def load_texts(data_dir: str) -> dict[int, str]:
    return dict(
        zip(
            *run_sql("SELECT doc_id, text FROM documents", data_dir)
            .to_pydict()
            .values()
        )
    )


def assert_no_python_or_shuffle(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python execution or shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Exchange", "RDD")
    )
