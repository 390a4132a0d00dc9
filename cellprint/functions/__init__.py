"""Column expressions shared by the jobs; all are built-in Spark functions."""

from cellprint.functions.coords import (
    e4_from_text,
    e4_text,
    grid_e4,
    half_up_mean_e4,
    truncated_text,
)
from cellprint.functions.geo import great_circle_m
from cellprint.functions.maps import canonical_entries, map_from_lists_last_wins, merge_right_wins
from cellprint.functions.parse import strict_long, trim_space_cr
from cellprint.functions.labels import cause_name
from cellprint.functions.scoring import euclidean, similarity

__all__ = [
    "canonical_entries",
    "cause_name",
    "e4_from_text",
    "e4_text",
    "euclidean",
    "great_circle_m",
    "grid_e4",
    "half_up_mean_e4",
    "map_from_lists_last_wins",
    "merge_right_wins",
    "similarity",
    "strict_long",
    "trim_space_cr",
    "truncated_text",
]
