"""Exact Jaccard similarity self-join on word shingles, with near-duplicate grouping.

| module      | step                                                                         |
|-------------|------------------------------------------------------------------------------|
| `shingles`  | converts texts to shingle sets and defines the threshold for linking them    |
| `screening` | prunes texts that share too few shingles with the rest of the corpus         |
| `segments`  | indexes the rest by the pigeonhole principle and picks the cheapest probes   |
| `linking`   | verifies candidates in blocks; for groups, only those needed to connect them |
| `groups`    | runs these steps and returns pairs, groups or deduplicated documents         |
"""

from wardlake.llm.jaccard.groups import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from wardlake.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "similar_pairs", "similarity_groups"]
