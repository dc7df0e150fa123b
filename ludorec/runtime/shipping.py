"""Make this package importable in Python tasks, so executors need only numpy and pyarrow."""

import gc
import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from types import SimpleNamespace

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ludorec.functions.batches import Batches
from ludorec.runtime.scratch import get_checkpoint_dir

PACKAGE = Path(__file__).parents[1]
# Up to this size, serialising a value in the task closure is faster than broadcasting it.
CLOSURE_BYTES = 1 << 18

_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the zipped package to the executors via shared storage, once per application."""
    with _lock:
        # If the package is not a directory, it is in an archive that Spark already distributed.
        if spark.sparkContext in _shipped_contexts or not PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        zip_name = f"{PACKAGE.name}-{uuid.uuid4().hex}.zip"
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for source in sorted(PACKAGE.rglob("*.py")):
                zip_file.writestr(
                    str(source.relative_to(PACKAGE.parent)), source.read_bytes()
                )
        temp_dir = get_checkpoint_dir(spark).new_temporary_folder()
        temp_dir.create_file(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile((temp_dir / zip_name).qualified_uri())
        _shipped_contexts.add(spark.sparkContext)


@contextmanager
def lent(
    spark: SparkSession, value: object, n_bytes: int
) -> Iterator[Broadcast | SimpleNamespace]:
    """Yield a broadcast of ``value``, destroyed on exit. Small values go in the task closure."""
    if n_bytes <= CLOSURE_BYTES:
        yield SimpleNamespace(value=value)
        return
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


@cache
def settle_worker() -> None:
    """Exclude a Python worker's imports from the full garbage collection run after each task.

    That collection takes longer than a short task and blocks the next one.
    """
    gc.freeze()


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Distribute this package to the executors, then apply ``task`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(task, schema)
