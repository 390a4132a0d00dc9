"""Choosing few places that together cover the most."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greedy_cover(groups: DataFrame, limit: int) -> list[tuple[int, int, int, int, int]]:
    """Up to ``limit`` grid squares, each covering the most of what is still open.

    ``groups`` has ``n``, the size of a group of things covered alike, and
    ``squares``, the array<struct<lon_e4, lat_e4>> that cover it. Ties go to the
    smallest square. Returns (rank, lon_e4, lat_e4, newly covered, still open).

    Each choice is one aggregate over the groups left, and only the chosen square
    comes back. The groups stay in executor memory meanwhile, spilling to disk;
    what a lost executor held is computed again."""
    groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_open = groups.agg(F.sum("n")).first()[0] or 0
        chosen: list[tuple[int, int, int, int, int]] = []
        while n_open and len(chosen) < limit:
            left = groups
            if chosen:
                taken = F.array(*[F.struct(F.lit(lon).alias("lon_e4"), F.lit(lat).alias("lat_e4")) for _, lon, lat, _, _ in chosen])
                left = groups.where(~F.arrays_overlap("squares", taken))
            gains = left.select("n", F.explode("squares").alias("square")).groupBy("square").agg(F.sum("n").alias("n"))
            best = gains.agg(F.min(F.struct(-F.col("n"), "square.lon_e4", "square.lat_e4"))).first()[0]
            if best is None:
                break
            n_new = -best[0]
            n_open -= n_new
            chosen.append((len(chosen) + 1, best[1], best[2], n_new, n_open))
        return chosen
    finally:
        groups.unpersist()
