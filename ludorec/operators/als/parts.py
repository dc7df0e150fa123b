"""Task-side functions of the join solver, each operating on a partition of players or games.

A partition holds its *owners* (the ids being solved) and their pairs. Ids on the opposite side are
*others*. An owner is normally solved from the others' vectors, each of which is sent to a partition
only once, regardless of how many pairs reference it. A *wide* owner (a hot key) has too many pairs
for that, so its pairs are pre-aggregated in the others' partitions and only partial sums are sent.
"""

import pickle
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ludorec.functions import ridge
from ludorec.functions.batches import (
    Batches,
    group_by_trial,
    find_run_starts,
    to_list_array,
    to_matrix,
)
from ludorec.operators.als.params import AlsParams
from ludorec.operators.least_squares import TOTAL_COLUMNS
from ludorec.runtime.shipping import settle_worker

_ROUTING_FIELDS = [("part", pa.int32()), ("trial_id", pa.int64())]
_LOSS_FIELDS = [
    ("n_ratings", pa.int64()),
    ("squared_error", pa.float64()),
    ("objective", pa.float64()),
]
MESSAGES_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("origin", pa.int32()), ("content", pa.binary())]
)
STATES_SCHEMA = pa.schema([*_ROUTING_FIELDS, *_LOSS_FIELDS, ("content", pa.binary())])


class RoutingTable(NamedTuple):
    """The required vector rows and the wide owner ids of each destination partition."""

    parts: range
    rows: list[np.ndarray]
    wide_ids: list[np.ndarray]


class Partition(NamedTuple):
    """Sorted owner ids, the pairs of non-wide owners, and the pairs of wide opposite-side ids."""

    number: int
    ids: np.ndarray
    own: ridge.RidgeProblems
    of_wide: ridge.RidgeProblems | None
    routes: RoutingTable


class PartitionState(NamedTuple):
    """A partition's factor vectors for one trial, plus the data needed to build its messages."""

    ids: np.ndarray
    counts: np.ndarray
    vectors: np.ndarray
    errors: np.ndarray
    wide_sums: np.ndarray
    routes: RoutingTable


class Message(NamedTuple):
    """Payload sent between partitions.

    ``gram`` is the Gram matrix of all the sender's vectors, used for implicit feedback.
    """

    vectors: np.ndarray
    wide_ids: np.ndarray
    wide_sums: np.ndarray
    gram: np.ndarray


def pack_partition(pairs: pa.Table, partitions_by_set: Mapping[int, range]) -> pa.Table:
    """Serialize a partition's pairs, indexing opposite-side ids in message arrival order."""
    partition_id = pairs["part"][0].as_py()
    dest_partitions = partitions_by_set[pairs["set_id"][0].as_py()]
    columns = ("wide", "other", "other_part", "other_wide", *TOTAL_COLUMNS)
    is_wide, other_ids, other_partitions, other_is_wide, *totals = (
        pairs[name].to_numpy() for name in columns
    )
    ids, owner_indices = np.unique(pairs["id"].to_numpy(), return_inverse=True)

    other_indices = np.zeros(len(pairs), dtype=np.intp)
    other_indices[~is_wide], _ = _index_by_partition(
        other_ids[~is_wide], other_partitions[~is_wide], dest_partitions
    )
    local_problems = ridge.build_problems(
        owner_indices, other_indices, *(values * ~is_wide for values in totals)
    )
    outgoing_rows = owner_indices[~other_is_wide].astype(np.min_scalar_type(len(ids)))
    _, rows = _index_by_partition(
        outgoing_rows, other_partitions[~other_is_wide], dest_partitions
    )
    wide_indices, wide_ids = _index_by_partition(
        other_ids[other_is_wide], other_partitions[other_is_wide], dest_partitions
    )
    wide_columns = (values[other_is_wide] for values in (owner_indices, *totals))
    wide_problems = (
        ridge.build_problems(wide_indices, *wide_columns) if len(wide_indices) else None
    )
    partition = Partition(
        partition_id,
        ids,
        local_problems,
        wide_problems,
        RoutingTable(dest_partitions, rows, wide_ids),
    )
    return (
        pairs.select(["part"])
        .slice(0, 1)
        .append_column("packed", [[pickle.dumps(partition)]])
    )


def start(packed: pa.Table, given: pa.Table) -> pa.Table:
    """Build the initial ``STATES_SCHEMA`` rows from each trial's ``id`` and ``features``."""
    rows = []
    for trial_id, vectors in group_by_trial(given, "id"):
        partition = pickle.loads(packed["packed"][0].as_buffer())
        indices = np.searchsorted(vectors["id"].to_numpy(), partition.ids)
        zeros = np.zeros(len(partition.ids))
        state = _build_state(
            partition, zeros, to_matrix(vectors["features"])[indices], zeros
        )
        rows.append((partition.number, trial_id, 0, 0.0, 0.0, pickle.dumps(state)))
    return _table(rows, STATES_SCHEMA)


def solve(
    packed: pa.Table, messages: pa.Table, trials: Mapping[int, AlsParams]
) -> pa.Table:
    """Solve a partition from its incoming messages and return ``STATES_SCHEMA`` rows."""
    rows = []
    for partition_id, trial_id, state, objective in _solve_partition(
        packed, messages, trials
    ):
        loss = state.counts.sum(), state.errors.sum(), objective
        rows.append((partition_id, trial_id, *loss, pickle.dumps(state)))
    return _table(rows, STATES_SCHEMA)


def answer(
    packed: pa.Table, messages: pa.Table, trials: Mapping[int, AlsParams]
) -> pa.Table:
    """Run ``solve`` and ``send`` in one step, for vectors that do not need to be persisted."""
    solved = _solve_partition(packed, messages, trials, with_loss=False)
    return _table(
        [row for *sender, _ in solved for row in _build_messages(*sender)],
        MESSAGES_SCHEMA,
    )


def send(states: Batches) -> Batches:
    """Yield ``MESSAGES_SCHEMA`` batches from each state to the opposite side's partitions."""
    settle_worker()
    for sender in _read_states(states):
        yield from _table(list(_build_messages(*sender)), MESSAGES_SCHEMA).to_batches()


def list_vectors(states: Batches) -> Batches:
    """Unpack partition states into one row per owner."""
    for _, trial_id, state in _read_states(states):
        yield pa.record_batch(
            {
                "trial_id": np.full(len(state.ids), trial_id),
                "id": state.ids,
                "n_ratings": state.counts,
                "features": to_list_array(state.vectors),
                "squared_error": state.errors,
            }
        )


def _index_by_partition(
    values: np.ndarray, partition_ids: np.ndarray, partitions: range
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Deduplicate and sort values by partition.

    Return each row's index into the concatenated distinct values, and each partition's values.
    """
    order = np.lexsort((values, partition_ids))
    starts = find_run_starts(values[order], partition_ids[order])
    indices = np.empty(len(order), dtype=np.intp)
    indices[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    first_rows = order[starts]
    return indices, np.split(
        values[first_rows], np.searchsorted(partition_ids[first_rows], partitions[1:])
    )


def _solve_partition(
    packed: pa.Table,
    messages: pa.Table,
    trials: Mapping[int, AlsParams],
    with_loss: bool = True,
) -> Iterator[tuple[int, int, PartitionState, float]]:
    """Yield the partition id, trial id, solved state and partial objective for each trial."""
    settle_worker()
    if not len(packed):
        return
    partition = pickle.loads(packed["packed"][0].as_buffer())
    for trial_id, trial_messages in group_by_trial(messages, "origin"):
        *fields, grams = zip(
            *(pickle.loads(value.as_buffer()) for value in trial_messages["content"])
        )
        fixed_vectors, wide_ids, partial_sums = map(np.concatenate, fields)
        penalty = trials[trial_id].penalty(sum(grams))
        counts = partition.own.counts.copy()
        vectors = ridge.solve_problems(partition.own, fixed_vectors, penalty)
        errors, objectives = np.zeros((2, len(vectors)))
        if with_loss:
            _, errors, objectives = ridge.evaluate_solution(
                partition.own, fixed_vectors, vectors, penalty
            )
        if len(wide_ids):
            order = np.argsort(wide_ids, kind="stable")
            starts = find_run_starts(wide_ids[order])
            sums = np.add.reduceat(partial_sums[order], starts)
            wide_rows = np.searchsorted(partition.ids, wide_ids[order[starts]])
            vectors[wide_rows], errors[wide_rows], objectives[wide_rows] = (
                ridge.solve_sums(sums, penalty)
            )
            counts[wide_rows] = sums[:, 0]
        yield partition.number, trial_id, _build_state(
            partition, counts, vectors, errors
        ), objectives.sum()


def _build_state(
    partition: Partition, counts: np.ndarray, vectors: np.ndarray, errors: np.ndarray
) -> PartitionState:
    n_wide = sum(map(len, partition.routes.wide_ids))
    sums = np.zeros((n_wide, ridge.sums_width(vectors.shape[1])))
    if n_wide:
        ridge.accumulate_sums(partition.of_wide, vectors, sums, np.arange(n_wide))
    return PartitionState(
        partition.ids, counts.astype(np.int64), vectors, errors, sums, partition.routes
    )


def _build_messages(
    source_partition: int, trial_id: int, state: PartitionState
) -> Iterator[tuple[int, int, int, bytes]]:
    gram, offset = state.vectors.T @ state.vectors, 0
    for dest_partition, rows, wide_ids in zip(*state.routes):
        sums = state.wide_sums[offset : offset + len(wide_ids)]
        offset = offset + len(wide_ids)
        message = Message(state.vectors.take(rows, axis=0), wide_ids, sums, gram)
        yield dest_partition, trial_id, source_partition, pickle.dumps(message)


def _read_states(states: Batches) -> Iterator[tuple[int, int, PartitionState]]:
    for batch in states:
        for partition_id, trial_id, content in zip(
            batch["part"], batch["trial_id"], batch["content"]
        ):
            yield partition_id.as_py(), trial_id.as_py(), pickle.loads(
                content.as_buffer()
            )


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
