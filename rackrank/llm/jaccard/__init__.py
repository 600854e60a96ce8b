"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping based on it."""

from rackrank.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_sets,
)
from rackrank.llm.jaccard.segments import Similarity

__all__ = [
    "Similarity",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similar_sets",
]
