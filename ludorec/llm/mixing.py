"""Interleave sources so that every prefix of the stream matches their target weights.

Uses proportionate-fair (Pfair) scheduling (Baruah et al., 1996). Block ``k`` (zero-based) of a
source with weight ``w`` is released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) /
w)``. Each slot is assigned to the released block with the earliest deadline. This meets every
deadline, so after any ``t`` slots a source deviates from ``w * t`` by less than one block.

Weights are exact integer shares of a period, after which the schedule repeats. Spark numbers each
source's rows and looks up each block's slot in a single-period table, which tasks compute in
segments. The backlog after a slot depends only on release times, so each segment can determine
which blocks carry over from earlier ones. The result matches a sequential pass over all slots.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)

from ludorec.functions.batches import Batches
from ludorec.operators.joins import join_dimension, salted_join
from ludorec.operators.ordering import with_position
from ludorec.runtime.scratch import checkpoint_to_parquet
from ludorec.runtime.shipping import map_batches
from ludorec.runtime.small_tables import create_local_relation

Source = str | None

# Number of slots a task schedules at a time (one segment). Does not affect the result.
STRETCH_SLOTS = 100_000
MAX_SOURCES = 100_000

_SOURCES_SCHEMA = "name STRUCT<source STRING>, number BIGINT, weight DOUBLE, share BIGINT, n_blocks BIGINT"
_CARRYOVER_COLUMNS = ("stretch", "number", "room")
_TURN_COLUMNS = ("number", "turn", "release", "deadline", "slot")


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    ``weights`` are relative row counts by source; sources without a weight are excluded. By
    default, sources above the mean size are weighted ``mean * (size / mean) ** damping`` and the
    rest by their size. To weight by tokens, mix equal-length rows such as packed sequences.
    """

    weights: Mapping[Source, float] | None = None
    damping: float = 0.5
    block_rows: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (self.weights or {}).values()
        if self.block_rows < 1 or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "a block needs a row, and weights must be finite and not negative"
            )

    def targets(self, n_blocks: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return the positive weights of non-empty sources, normalised to sum to 1."""
        weights = self.weights
        if weights is None:
            mean = sum(n_blocks.values()) / max(len(n_blocks), 1)
            damped = {
                name: mean * (n / mean) ** self.damping for name, n in n_blocks.items()
            }
            weights = {
                name: min(n, math.ceil(damped[name])) for name, n in n_blocks.items()
            }
        exact_weights = {
            name: Fraction(str(weights[name])) for name in n_blocks if weights.get(name)
        }
        total = sum(exact_weights.values())
        return {name: weight / total for name, weight in exact_weights.items()}


def schedule_sources(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Assign a stream position to each distinct (``doc_id``, ``source``) pair.

    Each source's rows are shuffled using the seed and split into blocks. A row gets its source's
    ``weight``, its ``block`` with ``release``, ``deadline`` and ``slot``, a ``position`` sort key,
    and a ``selected`` flag. Rows are selected if they precede the first slot assigned to an
    exhausted source, where the target weights stop holding. Sources are never oversampled.

    Null is a valid source or id. Deadline ties are broken by source name, and duplicate rows share
    a position. Rows from a source without a weight are unselected and have no slot. Weights for
    empty sources are ignored, as are other columns. Empty input produces empty output.

    Cost scales with the smaller of the period and the last deadline. By default that is at most the
    number of blocks, but a tiny explicit weight pushes its source's last deadline far beyond that.
    """
    return _build_schedule(docs, config, selected_only=False)


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, with all their columns, in stream order."""
    join_key = struct("doc_id", "source").alias("key")
    positions_df = _build_schedule(docs, config, selected_only=True).select(
        join_key, "position"
    )
    joined_df = salted_join(
        docs.select(join_key, struct("*").alias("row")), positions_df, ["key"]
    )
    return joined_df.orderBy("position").select("row.*")


def schedule_period(
    shares: Mapping[Source | int, int],
    n_scheduled: Sequence[int] = (),
    stop: int | None = None,
) -> dict[Source | int, list[int]]:
    """Assign each source its share of one period's slots, earliest deadline first.

    For a partial period, pass the per-source block counts so far (``n_scheduled``) and ``stop``.
    """
    counts = list(shares.values())
    period = sum(shares.values())
    next_block = list(n_scheduled) or [0] * len(counts)
    slots: list[list[int]] = [[] for _ in counts]
    release_heap = sorted(
        (block * period // counts[src], src) for src, block in enumerate(next_block)
    )
    deadline_heap: list[tuple[int, int]] = []
    for slot in range(sum(next_block), period if stop is None else stop):
        while release_heap and release_heap[0][0] <= slot:
            _, source = heapq.heappop(release_heap)
            _, deadline = _scheduling_window(next_block[source], counts[source], period)
            heapq.heappush(deadline_heap, (deadline, source))
        _, source = heapq.heappop(deadline_heap)
        slots[source].append(slot)
        next_block[source] += 1
        heapq.heappush(
            release_heap, (next_block[source] * period // counts[source], source)
        )
    return dict(zip(shares, slots))


@dataclass(frozen=True)
class ScheduleSegments:
    """The first ``n_slots`` of a period, split into segments of ``length``. Sources are indices."""

    shares: Sequence[int]
    n_slots: int
    length: int

    def __len__(self) -> int:
        return -(-self.n_slots // self.length)

    def carried(self, segment: int) -> Iterator[tuple[int, int | None, int]]:
        """Yield (later segment, source, minimum backlog) for blocks that may carry over.

        Emits a row for each later segment that starts within the window of a block released in this
        one. The minimum backlog (the ``room`` column) is the fewest blocks pending after any slot
        from the release to the end of this segment. The first row has no source and holds the
        minimum backlog over this entire segment.
        """
        start, stop = self._bounds(segment)
        period = sum(self.shares)
        block_ranges = [
            range(-(-start * n // period), -(-stop * n // period)) for n in self.shares
        ]
        offsets = (
            k * period // n - start
            for n, blocks in zip(self.shares, block_ranges)
            for k in blocks
        )
        n_released = np.bincount(np.fromiter(offsets, np.intp), minlength=stop - start)
        backlog = (
            sum(blocks.start for blocks in block_ranges)
            - start
            + np.cumsum(n_released - 1)
        )
        min_backlogs = _suffix_minima(backlog)
        yield segment, None, min_backlogs[0]
        for source, blocks in enumerate(block_ranges):
            if blocks:
                release, deadline = _scheduling_window(
                    blocks[-1], self.shares[source], period
                )
                for later_segment in range(
                    segment + 1, min(-(-deadline // self.length), len(self))
                ):
                    yield later_segment, source, min_backlogs[release - start]

    def turns(
        self, segment: int, carryover: Mapping[int, int], min_backlogs: Sequence[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (source, block index, release, deadline, slot) for each block in the segment.

        The block index (the ``turn`` column) is relative to the period. ``carryover`` holds minimum
        backlogs by source, and ``min_backlogs`` by segment. Wherever carried-over blocks exceed the
        backlog, those with the earliest deadlines have already been scheduled.
        """
        start, stop = self._bounds(segment)
        period = sum(self.shares)
        n_scheduled = [start * share // period for share in self.shares]
        min_backlog_after = [*_suffix_minima(min_backlogs[1:segment]), math.inf]
        windows = sorted(
            (*_scheduling_window(n_scheduled[src], self.shares[src], period), src)
            for src in carryover
        )
        pending: list[tuple[int, int]] = []
        for release, deadline, source in windows:
            heapq.heappush(pending, (deadline, source))
            if len(pending) > min(
                carryover[source], min_backlog_after[release // self.length]
            ):
                n_scheduled[heapq.heappop(pending)[1]] += 1
        for source, slots in schedule_period(
            dict(enumerate(self.shares)), n_scheduled, stop
        ).items():
            for block, slot in enumerate(slots, n_scheduled[source]):
                yield source, block, *_scheduling_window(
                    block, self.shares[source], period
                ), slot

    def _bounds(self, segment: int) -> tuple[int, int]:
        return segment * self.length, min((segment + 1) * self.length, self.n_slots)


def _build_schedule(
    docs: DataFrame, config: MixtureConfig, selected_only: bool
) -> DataFrame:
    spark = docs.sparkSession
    keys_df = docs.select("doc_id", struct("source").alias("name")).distinct()
    sort_keys = [xxhash64(lit(config.seed), "doc_id"), "doc_id"]
    numbered_df = with_position(keys_df, sort_keys, ["name"])
    n_blocks = _count_blocks_by_source(numbered_df, config.block_rows)
    target_weights = config.targets(n_blocks)
    period = math.lcm(*(weight.denominator for weight in target_weights.values()))
    shares = {name: int(weight * period) for name, weight in target_weights.items()}
    # The selection ends before the deadline of any source's first missing block.
    deadlines = [
        min(
            (
                _scheduling_window(n_blocks[src], n, period)[1]
                for src, n in shares.items()
            ),
            default=0,
        )
    ]
    if not selected_only:
        deadlines += [
            _scheduling_window(n_blocks[src] - 1, n, period)[1]
            for src, n in shares.items()
        ]
    n_slots = min(period, max(deadlines))
    segments = ScheduleSegments(list(shares.values()), n_slots, STRETCH_SLOTS)
    slots_df = _assign_slots(spark, segments, [n_blocks[name] for name in shares])
    # Only a complete period repeats. If it is truncated, its shares may overflow 64 bits.
    is_full_period = n_slots == period
    sources = [
        (
            (name,),
            idx,
            share / period,
            share if is_full_period else n_blocks[name] + 1,
            n_blocks[name],
        )
        for idx, (name, share) in enumerate(shares.items())
    ]
    sources = broadcast(create_local_relation(spark, sources, _SOURCES_SCHEMA))

    def to_global_slot(col_name: str, block: str = "block") -> Column:
        return _int_div(col(block), col("share")) * n_slots + col(col_name)

    first_missing_df = slots_df.join(sources, "number").filter(
        "turn = n_blocks % share"
    )
    cutoff_slot = (
        first_missing_df.select(F.min(to_global_slot("slot", "n_blocks"))).first()[0]
        or 0
    )
    blocks_df = (
        numbered_df.join(sources, "name", "left")
        .withColumn("block", _int_div(col("position"), lit(config.block_rows)))
        .withColumn("turn", col("block") % col("share"))
        .drop("group_size", "n_blocks")
    )
    slot = to_global_slot("slot")
    schedule_df = join_dimension(
        blocks_df, slots_df, ["number", "turn"], "left"
    ).select(
        "doc_id",
        "name.source",
        coalesce("weight", lit(0.0)).alias("weight"),
        "block",
        *(to_global_slot(name).alias(name) for name in ("release", "deadline", "slot")),
        (slot * config.block_rows + col("position") % config.block_rows).alias(
            "position"
        ),
        coalesce(slot < cutoff_slot, lit(False)).alias("selected"),
    )
    return schedule_df.filter("selected") if selected_only else schedule_df


def _assign_slots(
    spark: SparkSession, stretches: ScheduleSegments, n_blocks: Sequence[int]
) -> DataFrame:
    """Compute each block's scheduling window and slot, up to its source's first missing block."""

    def compute_carryover(batches: Batches) -> Batches:
        for batch in batches:
            for segment in batch["id"].to_pylist():
                yield _to_record_batch(stretches.carried(segment), _CARRYOVER_COLUMNS)

    def schedule_segment(table: pa.Table) -> pa.Table:
        blocks = table.drop_null().to_pydict()
        carryover = dict(zip(blocks["number"], blocks["room"]))
        assignments = stretches.turns(
            table["stretch"][0].as_py(), carryover, min_backlogs
        )
        return pa.table(
            _to_record_batch(
                (row for row in assignments if row[1] <= n_blocks[row[0]]),
                _TURN_COLUMNS,
            )
        )

    n_tasks = max(min(len(stretches), 4 * spark.sparkContext.defaultParallelism), 1)
    segment_ids_df = spark.range(len(stretches), numPartitions=n_tasks)
    carryover_df = checkpoint_to_parquet(
        map_batches(
            segment_ids_df, compute_carryover, _bigint_schema(_CARRYOVER_COLUMNS)
        )
    )
    min_backlogs = (
        carryover_df.filter("number IS NULL")
        .toArrow()
        .sort_by("stretch")["room"]
        .to_numpy()
    )
    by_segment = carryover_df.repartition(n_tasks, "stretch").groupBy("stretch")
    return checkpoint_to_parquet(
        by_segment.applyInArrow(schedule_segment, _bigint_schema(_TURN_COLUMNS))
    )


def _count_blocks_by_source(
    numbered_df: DataFrame, block_rows: int
) -> dict[Source, int]:
    sizes = (
        numbered_df.select("name.source", "group_size").distinct().take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"at most {MAX_SOURCES} sources can be mixed; group the small ones"
        )
    sorted_by_name = sorted(sizes, key=lambda row: (row.source is not None, row.source))
    return {name: -(-n_rows // block_rows) for name, n_rows in sorted_by_name}


def _scheduling_window(block: int, share: int, period: int) -> tuple[int, int]:
    """Return the block's release slot and deadline."""
    return block * period // share, -(-(block + 1) * period // share)


def _suffix_minima(values: Sequence[int]) -> list[int]:
    """Return ``min(values[i:])`` for each index ``i``."""
    return np.minimum.accumulate(values[::-1])[::-1].tolist()


def _to_record_batch(rows: Iterable[tuple], names: Sequence[str]) -> pa.RecordBatch:
    fields = pa.struct(dict.fromkeys(names, pa.int64()))
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), fields))


def _bigint_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} BIGINT" for name in names)


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
