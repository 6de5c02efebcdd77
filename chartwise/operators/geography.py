"""Country centroids and distances from border vertices.

Vertices are projected with an equal-area conic projection and each ring's
area and centroid follow the planar shoelace formulas. Outlines (ring 0) add,
holes subtract. Only the vertex table is scanned; the pair table is formed
from one centroid row per country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.geo import EPSG_3310, AlbersParams, albers_inverse, albers_xy, haversine_km

RING = ("country_code", "polygon", "ring")
#: Vertices of a ring that one task follows at a time.
STRETCH = 10_000


def project_vertices(vertices: DataFrame, params: AlbersParams = EPSG_3310) -> DataFrame:
    """Add projected ``x`` and ``y`` in metres to each vertex."""
    x, y = albers_xy(F.col("lon"), F.col("lat"), params)
    return vertices.withColumns({"x": x, "y": y})


def ring_edges(vertices: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The edge from each vertex (``x``, ``y``) to the next one of its ring (``x2``, ``y2``).

    A ring is cut into stretches of ``stretch`` vertices by their numbers, so one very long
    outline spreads over tasks; the edges between stretches follow from their ends.
    """
    part = [*RING, "stretch"]
    along = Window.partitionBy(*part).orderBy("seq")
    point = F.struct("x", "y")
    placed = vertices.withColumn("stretch", F.floor(F.col("seq") / stretch))
    within = placed.select(*RING, "x", "y", F.lead(point).over(along).alias("next"))
    ends = placed.groupBy(*part).agg(F.min_by(point, "seq").alias("first"), F.max_by(point, "seq").alias("last"))
    following = F.lead("first").over(Window.partitionBy(*RING).orderBy("stretch"))
    between = ends.select(*RING, "last.x", "last.y", following.alias("next"))
    edges = within.union(between).where(F.col("next").isNotNull())
    return edges.select(*RING, "x", "y", F.col("next.x").alias("x2"), F.col("next.y").alias("y2"))


def ring_moments(vertices: DataFrame, params: AlbersParams = EPSG_3310, stretch: int = STRETCH) -> DataFrame:
    """Signed area and first moments of each ring, from consecutive vertex pairs."""
    edges = ring_edges(project_vertices(vertices, params), stretch)
    cross = F.col("x") * F.col("y2") - F.col("x2") * F.col("y")
    return edges.groupBy(*RING).agg(
        (F.sum(cross) / F.lit(2.0)).alias("area"),
        F.sum((F.col("x") + F.col("x2")) * cross).alias("mx"),
        F.sum((F.col("y") + F.col("y2")) * cross).alias("my"),
    )


def country_centroids(vertices: DataFrame, params: AlbersParams = EPSG_3310) -> DataFrame:
    """Area-weighted centroid (metres) and net area (km²) of each country."""
    rings = ring_moments(vertices, params)
    # A ring's centroid is (mx, my) / (6 * signed area), whatever its orientation.
    cx = F.col("mx") / (F.lit(6.0) * F.col("area"))
    cy = F.col("my") / (F.lit(6.0) * F.col("area"))
    sign = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    weight = sign * F.abs(F.col("area"))
    weighted = rings.where(F.col("area") != 0).select(
        "country_code", weight.alias("w"), (weight * cx).alias("wx"), (weight * cy).alias("wy")
    )
    return weighted.groupBy("country_code").agg(
        (F.sum("wx") / F.sum("w")).alias("x_m"),
        (F.sum("wy") / F.sum("w")).alias("y_m"),
        (F.sum("w") / F.lit(1e6)).alias("area_km2"),
    )


def country_distances(centroids: DataFrame, metric: str = "planar", params: AlbersParams = EPSG_3310) -> DataFrame:
    """Kilometres between the centroids of every ordered pair of countries.

    ``metric="planar"`` measures straight lines in the projected plane;
    ``metric="haversine"`` maps each centroid back to longitude and latitude
    and measures the great circle, which stays true far from the projection's
    standard parallels. The centroid table has one row per country, so it is
    broadcast and joined to itself; pairs at distance 0 are dropped.
    """
    if metric == "planar":
        a = centroids.select(
            F.col("country_code").alias("country_a"), F.col("x_m").alias("xa"), F.col("y_m").alias("ya")
        )
        b = centroids.select(
            F.col("country_code").alias("country_b"), F.col("x_m").alias("xb"), F.col("y_m").alias("yb")
        )
        d = F.sqrt((F.col("xa") - F.col("xb")) ** 2 + (F.col("ya") - F.col("yb")) ** 2) / F.lit(1000.0)
    elif metric == "haversine":
        lon, lat = albers_inverse(F.col("x_m"), F.col("y_m"), params)
        geo = centroids.select("country_code", lon.alias("lon"), lat.alias("lat"))
        a = geo.select(F.col("country_code").alias("country_a"), F.col("lon").alias("xa"), F.col("lat").alias("ya"))
        b = geo.select(F.col("country_code").alias("country_b"), F.col("lon").alias("xb"), F.col("lat").alias("yb"))
        d = haversine_km(F.col("xa"), F.col("ya"), F.col("xb"), F.col("yb"))
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return (
        a.join(F.broadcast(b), F.col("country_a") != F.col("country_b"), "inner")
        .select("country_a", "country_b", d.alias("distance_km"))
        .where(F.col("distance_km") != 0)
    )
