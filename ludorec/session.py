"""Build a Spark session with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "ludorec",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Training runs one short Python stage per iteration, where TCP adds 40 ms to every task.
    "spark.python.unix.domain.socket.enabled": "true",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep state for every report and player, which exceeds the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Sweeps run for days, so delete checkpoints as soon as they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying ``DEFAULTS`` then ``overrides`` over the cluster config."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
