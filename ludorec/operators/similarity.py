"""Game-to-game similarity, based on factor vectors or overlap in paying players."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    exists,
    expr,
    lit,
    sqrt,
    struct,
    transform,
)

from ludorec.functions.batches import Batches, flatten, coalesce_batches
from ludorec.functions.vectors import dot
from ludorec.operators.joins import join_dimension
from ludorec.operators.products import top_k_for_large_side
from ludorec.runtime.scratch import checkpoint
from ludorec.runtime.shipping import map_batches

# Matrix tile dimensions: players per tile and maximum games per tile.
TILE_PLAYERS = 15_000
TILE_GAMES = 256


def normalize_vectors(factors: DataFrame, id_column: str) -> DataFrame:
    """Drop zero vectors and L2-normalize the rest, so dot products are cosine similarities."""
    unit_vector = transform("features", lambda value: value / col("length"))
    return (
        factors.filter(exists("features", lambda value: value != 0))
        .withColumn("length", sqrt(dot("features", "features")))
        .select("trial_id", col(id_column).alias("id"), unit_vector.alias("features"))
    )


def exclude_self_matches(vectors: DataFrame) -> DataFrame:
    """Set ``excluded`` to each vector's own id so it cannot match itself."""
    return vectors.withColumn("excluded", array("id"))


def find_nearest_games(games: DataFrame, k: int) -> DataFrame:
    """Find each game's exact ``k`` nearest neighbours by cosine similarity, to nine decimals."""
    normalized = normalize_vectors(games, "game_id")
    nearest = top_k_for_large_side(
        exclude_self_matches(normalized), normalized, k, decimals=9
    )
    return nearest.toDF("trial_id", "game_id", "place", "other_game_id", "similarity")


def compute_audience_overlap(pairs: DataFrame) -> DataFrame:
    """Compute audience sizes, overlap and Jaccard index for game pairs that share a player."""
    products = column_dot_products(
        pairs.select("pub_id", "game_id", lit(1.0).alias("value"))
    )
    overlap = products.select(*(col(name).cast("long") for name in products.columns))
    counts = overlap.toDF("game_a", "game_b", "n_both", "n_a", "n_b")
    return counts.withColumn("jaccard", expr("n_both / (n_a + n_b - n_both)"))


def column_dot_products(entries: DataFrame) -> DataFrame:
    """Compute the non-zero pairwise dot products of the columns of a player-by-game matrix.

    ``entries`` has one distinct ``value`` per (player, game) pair; duplicate rows are allowed.
    Each output row has ``game_a < game_b``, their dot ``product``, and their squared norms
    ``square_a`` and ``square_b``. Each task computes partial products over its own players, which
    avoids a per-player row explosion for players with many games. Entries are deduplicated before
    the shuffle, so the number per player is bounded by the catalogue size.
    """
    entry = struct(col("game_id").cast("long").alias("game_id"), "value")
    baskets = entries.groupBy("pub_id").agg(collect_set(entry).alias("cells"))
    products = checkpoint(
        baskets.select("cells.game_id", "cells.value")
        .transform(
            map_batches,
            _compute_gram_tiles,
            "game_a BIGINT, game_b BIGINT, product DOUBLE",
        )
        .groupBy("game_a", "game_b")
        .agg(F.sum("product").alias("product"))
    )
    squared_norms = products.filter("game_a = game_b").select("game_a", "product")
    pairs = products.filter("game_a < game_b")
    pairs = join_dimension(pairs, squared_norms.toDF("game_a", "square_a"), ["game_a"])
    pairs = join_dimension(pairs, squared_norms.toDF("game_b", "square_b"), ["game_b"])
    return pairs.select("game_a", "game_b", "product", "square_a", "square_b")


def _compute_gram_tiles(baskets: Batches) -> Batches:
    """Yield the upper triangle and diagonal of each chunk's Gram matrix, tile by tile."""
    for chunk in coalesce_batches(baskets, TILE_PLAYERS):
        (players, games), (_, values) = flatten(chunk["game_id"]), flatten(
            chunk["value"]
        )
        game_ids, game_indices = np.unique(games, return_inverse=True)
        tiles, columns = np.divmod(game_indices, TILE_GAMES)
        for left_tile in np.unique(tiles):
            tile_players = np.unique(players[tiles == left_tile])
            mask = np.isin(players, tile_players) & (tiles >= left_tile)
            entries = (
                np.searchsorted(tile_players, players[mask]),
                columns[mask],
                values[mask],
            )
            build_tile = partial(_build_tile, len(tile_players), *entries, tiles[mask])
            left = build_tile(left_tile)
            for right_tile in np.unique(tiles[mask]):
                right = left if right_tile == left_tile else build_tile(right_tile)
                products = np.triu(
                    left.T @ right, (left_tile - right_tile) * TILE_GAMES
                )
                a, b = np.nonzero(products)
                yield pa.record_batch(
                    {
                        "game_a": game_ids[left_tile * TILE_GAMES + a],
                        "game_b": game_ids[right_tile * TILE_GAMES + b],
                        "product": products[a, b],
                    }
                )


def _build_tile(
    n_rows: int,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    tiles: np.ndarray,
    tile: int,
) -> np.ndarray:
    matrix = np.zeros((n_rows, TILE_GAMES))
    in_tile = tiles == tile
    matrix[rows[in_tile], columns[in_tile]] = values[in_tile]
    return matrix
