"""Pack training sets into blocks, one per row: compact arrays of all pairs for a group of players.

Packing happens once, so each iteration transfers a few large values to Python instead of every
pair. Overlapping sets share blocks: each pair is stored once, tagged with the sets that contain it.
"""

import pickle
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ludorec.functions import ridge
from ludorec.functions.batches import Batches, coalesce_batches_by_key, find_run_starts
from ludorec.operators.als.sets import TrainingSets
from ludorec.operators.joins import union_all
from ludorec.operators.least_squares import TOTAL_COLUMNS
from ludorec.runtime import settings
from ludorec.runtime.shipping import map_batches

# To share a block, a set must contain this fraction of its pairs, since it processes all of them.
MIN_OVERLAP = 0.7
# The number of NumPy calls per block is roughly constant, and at low ranks their overhead rivals
# the arithmetic. Below this rank, blocks grow as the rank decreases, up to MAX_CHUNKS_PER_BLOCK.
SINGLE_CHUNK_RANK = 40
MAX_CHUNKS_PER_BLOCK = 4


class Pairs(NamedTuple):
    """One set's pairs in a block, grouped by player and by game. ``knows`` flags its players."""

    knows: np.ndarray
    by_player: ridge.RidgeProblems
    by_game: ridge.RidgeProblems


class Block(NamedTuple):
    """The pairs of a group of players, for the training sets in the ``sets`` bitmask.

    Set membership is dictionary-encoded: each pair and player indexes a bitmask in ``kinds``.
    """

    sets: int
    kinds: np.ndarray
    pub_ids: np.ndarray
    game_ids: np.ndarray
    player_kinds: np.ndarray
    by_player: ridge.SharedRidgeProblems
    by_game: ridge.SharedRidgeProblems

    def of_set(self, set_id: int) -> Pairs:
        """Return the block's pairs, giving zero weight to those outside the given set."""
        in_set = self.kinds >> set_id & 1 == 1
        return Pairs(
            in_set[self.player_kinds],
            self.by_player.only(in_set),
            self.by_game.only(in_set),
        )


def pack_blocks(
    sets: TrainingSets, set_ids: Collection[int] | None = None
) -> DataFrame:
    """Pack the training sets in ``set_ids`` (all sets by default) into blocks."""
    pair_dfs = sets.pairs_by_player()
    if set_ids is not None and len(set_ids) < len(sets.implicit):
        set_mask = col("sets").bitwiseAND(sum(1 << set_id for set_id in set_ids))
        pair_dfs = [
            pairs.withColumn("sets", set_mask).filter("sets != 0") for pairs in pair_dfs
        ]
    n_chunks = min(max(SINGLE_CHUNK_RANK // sets.max_rank, 1), MAX_CHUNKS_PER_BLOCK)
    block_rows = n_chunks * settings.chunk_rows(sets.spark)
    pack_fn = partial(_pack, implicit=sets.implicit, block_rows=block_rows)
    return union_all(map_batches(pairs, pack_fn, "block BINARY") for pairs in pair_dfs)


def unpack_blocks(batches: Batches) -> Iterator[Block]:
    """Deserialise the blocks in one partition of the ``pack_blocks`` output."""
    for batch in batches:
        for value in batch["block"]:
            yield pickle.loads(value.as_buffer())


def _pack(pairs: Batches, implicit: Sequence[bool], block_rows: int) -> Batches:
    """Yield one block per group of overlapping sets for each batch of players."""
    for table in coalesce_batches_by_key(pairs, "pub_id", block_rows):
        sort_keys = [table[name].to_numpy() for name in ("sets", "game_id", "pub_id")]
        table = _with_totals(table.take(np.lexsort(sort_keys)))
        for group_mask, is_implicit in _group_overlapping_sets(sort_keys[0], implicit):
            rows = table.filter(table["sets"].to_numpy() & group_mask != 0)
            yield pa.record_batch(
                {"block": [pickle.dumps(_build_block(group_mask, rows, is_implicit))]}
            )


def _with_totals(rows: pa.Table) -> pa.Table:
    """Derive totals for unaggregated ratings, which is cheaper than sending them from the JVM."""
    if "rating" not in rows.column_names:
        return rows
    rating = rows["rating"].to_numpy()
    for name, values in zip(
        (*TOTAL_COLUMNS, "liked"), (rating**0, rating, rating**2, rating > 0)
    ):
        rows = rows.append_column(name, pa.array(values))
    return rows.drop_columns("rating")


def _group_overlapping_sets(
    masks: np.ndarray, implicit: Sequence[bool]
) -> Iterator[tuple[int, bool]]:
    """Group the non-empty sets by row overlap; yield each group's bitmask and implicit flag."""
    masks, counts = np.unique(masks, return_counts=True)

    def count_rows(set_mask: int) -> int:
        return counts[masks & set_mask != 0].sum()

    remaining = sorted(
        (count_rows(1 << set_id), set_id) for set_id in range(len(implicit))
    )
    while remaining:
        (min_rows, first_id), *candidates = remaining
        group_mask, remaining = 1 << first_id, []
        for candidate in candidates:
            merged_mask = group_mask | 1 << candidate[1]
            if implicit[candidate[1]] == implicit[
                first_id
            ] and min_rows >= MIN_OVERLAP * count_rows(merged_mask):
                group_mask = merged_mask
            else:
                remaining.append(candidate)
        if min_rows:
            yield group_mask, implicit[first_id]


def _build_block(group_mask: int, rows: pa.Table, implicit: bool) -> Block:
    """Build a block from sorted rows. Explicit ratings are aggregated by pair and set bitmask."""
    pub_ids = rows["pub_id"].to_numpy()
    game_ids = rows["game_id"].to_numpy()
    masks = rows["sets"].to_numpy() & group_mask
    if implicit:
        pair_starts = find_run_starts(pub_ids, game_ids)
        pair_masks = np.bitwise_or.reduceat(
            masks * rows["liked"].to_numpy(), pair_starts
        )
        totals = [(pair_masks != 0).astype(np.float64)] * len(TOTAL_COLUMNS)
        pair_masks[pair_masks == 0] = group_mask
    else:
        pair_starts = find_run_starts(pub_ids, game_ids, masks)
        pair_masks = masks[pair_starts]
        totals = [
            np.add.reduceat(rows[name].to_numpy(), pair_starts)
            for name in TOTAL_COLUMNS
        ]
    player_masks = np.bitwise_or.reduceat(masks, find_run_starts(pub_ids))
    unique_masks, mask_codes = np.unique(
        np.concatenate([pair_masks, player_masks]), return_inverse=True
    )
    pair_codes = (
        mask_codes[: len(pair_starts)] if np.any(unique_masks != group_mask) else None
    )
    player_codes = mask_codes[len(pair_starts) :].astype(
        np.min_scalar_type(len(unique_masks))
    )
    pub_ids, player_indices = np.unique(pub_ids[pair_starts], return_inverse=True)
    game_ids, game_indices = np.unique(game_ids[pair_starts], return_inverse=True)
    # A player whose ratings are all 0 gets the zero vector, regardless of the game factors.
    is_active = (
        np.bincount(player_indices, totals[TOTAL_COLUMNS.index("total")] != 0) > 0
    )[player_indices]
    by_player = ridge.build_shared_problems(
        player_indices, game_indices, *totals, pair_codes, is_active
    )
    by_game = ridge.build_shared_problems(
        game_indices, player_indices, *totals, pair_codes, is_active
    )
    return Block(
        group_mask, unique_masks, pub_ids, game_ids, player_codes, by_player, by_game
    )
