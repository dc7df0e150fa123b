"""Run checkpointed streaming queries that can be stopped and resumed at any point."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ludorec.runtime.files import Location
from ludorec.runtime.scratch import checkpoint
from ludorec.runtime.small_tables import create_local_relation


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming query.

    Without ``every``, the query processes all available data and stops. With an interval such as
    ``"1 minute"``, it runs until it fails or the application is stopped.
    """

    files_per_batch: int = 1000
    every: str | None = None


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: Location,
    pace: TriggerConfig,
) -> None:
    """Run a stream until it terminates, passing each micro-batch and its id to ``write_batch``.

    Batches contain only new or updated rows. If no batch has ever run, ``write_batch`` is called
    with an empty batch and id -1 so that its output tables exist.
    """
    trigger = (
        {"availableNow": True} if pace.every is None else {"processingTime": pace.every}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=checkpoint_dir.uri)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not (checkpoint_dir / "commits").names():
        write_batch(
            create_local_relation(stream.sparkSession, [], stream.schema.toDDL()), -1
        )


def materialize_batches(
    write_batch: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap ``write_batch`` so each batch is fully computed exactly once, however it is read.

    Stateful queries require this to commit their state.
    """
    return lambda batch_df, batch_id: write_batch(checkpoint(batch_df), batch_id)
