"""Where cells stand, and which positions have another site nearer than their own.

The search files every site under cubes of several sizes, in metres from the
earth's centre, so that neither the poles nor the date line need care. A position
looks only into the cubes that touch the ball reaching to its own site. A cube is at
least as wide as that ball, so there are eight at most, and their number does not
grow with the sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellprint.functions.geo import EARTH_RADIUS_M, great_circle_m
from cellprint.functions.parse import number

#: Cube edges are powers of two, from about a kilometre to more than the earth.
LEVELS = range(10, 27)
#: A site counts as nearer from this difference on.
NEARER_M = 1.0
CUBE = ["level", "x", "y", "z"]


def cell_sites(rows: DataFrame) -> DataFrame:
    """Per cell the position that most of its lines give (objid, site_lon,
    site_lat); ties go to the smallest. Positions that are no numbers, or lie
    outside the globe, are ignored."""
    given = rows.select("objid", number(F.col("cell_lon")).alias("site_lon"), number(F.col("cell_lat")).alias("site_lat"))
    counts = given.where("abs(site_lon) <= 180 AND abs(site_lat) <= 90").groupBy("objid", "site_lon", "site_lat").agg(
        F.count("*").alias("n"))
    best = counts.groupBy("objid").agg(F.min(F.struct(-F.col("n"), "site_lon", "site_lat")).alias("best"))
    return best.select("objid", "best.site_lon", "best.site_lat")


def _axes(lon: Column, lat: Column) -> dict[str, Column]:
    """Metres from the earth's centre along three axes."""
    a, b = F.radians(lon), F.radians(lat)
    axes = {"x": F.cos(b) * F.cos(a), "y": F.cos(b) * F.sin(a), "z": F.sin(b)}
    return {name: F.lit(EARTH_RADIUS_M) * value for name, value in axes.items()}


def with_nearer_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """The ``points`` (est_lon, est_lat and own_m, the distance to their own site)
    that have a site more than NEARER_M nearer. Stops at the first such site."""
    edge = F.pow(F.lit(2.0), F.col("level"))
    filed = sites.select("site_lon", "site_lat").distinct().withColumn(
        "level", F.explode(F.array(*map(F.lit, LEVELS))))
    filed = filed.select("*", *[F.floor(v / edge).alias(c) for c, v in _axes(F.col("site_lon"), F.col("site_lat")).items()])

    reach = F.col("own_m") + NEARER_M
    looked = points.where(F.col("own_m") > NEARER_M).withColumn(
        "level", F.greatest(F.lit(LEVELS[0]), F.ceil(F.log2(2 * reach)).cast("int")))
    for c, v in _axes(F.col("est_lon"), F.col("est_lat")).items():
        looked = looked.withColumn(c, F.explode(F.sequence(F.floor((v - reach) / edge), F.floor((v + reach) / edge))))
    metres = great_circle_m(*map(F.col, ("est_lat", "est_lon", "site_lat", "site_lon")))
    same_cube = [looked[c] == filed[c] for c in CUBE]
    nearer = metres < F.col("own_m") - NEARER_M
    found = looked.join(filed, [*same_cube, nearer], "left_semi")
    return found.select(*points.columns).distinct()
