"""Near-duplicate detection: circulant MinHash finds candidate pairs, and exact Jaccard similarity verifies them."""

from pickpost.llm.duplicates.groups import drop_near_duplicates, near_duplicate_groups
from pickpost.llm.duplicates.signatures import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_groups"]
