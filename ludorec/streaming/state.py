"""Stateful streaming operators. Reports can arrive arbitrarily late, so no watermark is used.

Both operators are aggregations, so Spark partially aggregates within each task before the shuffle.
A hot key, such as a heavily duplicated row or a shared account, therefore reaches its state
partition as one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    collect_list,
    current_timestamp,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from ludorec.functions.ridge import sums_width
from ludorec.operators.least_squares import partial_sums

# Maximum sums per state row. Wider aggregates are slower, so long arrays are split into chunks.
MAX_PIECE_WIDTH = 17


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update mode.

    ``dropDuplicates`` gives the same result, but first shuffles every duplicate to one task.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def accumulate_least_squares_sums(observations: DataFrame, max_rank: int) -> DataFrame:
    """Emit running least-squares sums for each trial and id with new observations, in update mode.

    State size per id is constant regardless of the number of observations. Pass each output batch
    to ``merge_sum_pieces``.
    """
    width = min(sums_width(max_rank), MAX_PIECE_WIDTH)
    sum_exprs = [f"sum(get(sums, offset + {index}))" for index in range(width)]
    return (
        partial_sums(observations)
        .withColumn("offset", explode(sequence(lit(0), size("sums") - 1, lit(width))))
        .groupBy("trial_id", "id", "offset")
        .agg(expr(f"array({', '.join(sum_exprs)})").alias("piece"))
    )


def merge_sum_pieces(pieces: DataFrame) -> DataFrame:
    """Merge a batch from ``accumulate_least_squares_sums`` into one ``sums`` per trial and id."""
    piece = struct("offset", array_compact("piece").alias("values"))
    sorted_pieces = sort_array(collect_list(piece))
    return pieces.groupBy("trial_id", "id").agg(
        flatten(sorted_pieces["values"]).alias("sums")
    )
