"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning."""

from ludorec.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from ludorec.llm.jaccard.sets import Similarity

__all__ = [
    "Similarity",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similar_pairs",
]
