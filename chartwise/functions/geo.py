"""Ellipsoidal Albers equal-area projection as column expressions.

The formulas follow Snyder, *Map Projections: A Working Manual* (USGS 1987),
equations 3-12, 14-3, 14-12, 14-13, 14-14 and 14-15 (ellipsoid form).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid: semi-major axis in metres and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101


@dataclass(frozen=True)
class AlbersParams:
    """Parameters of an Albers equal-area conic projection (degrees, metres)."""

    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    a: float = GRS80_A
    inv_f: float = GRS80_INV_F


# EPSG:3310 (California Albers, NAD83): parallels 34 and 40.5 N, origin 0 N 120 W,
# false northing -4,000,000 m, GRS80.
EPSG_3310 = AlbersParams(lat1=34.0, lat2=40.5, lat0=0.0, lon0=-120.0, false_northing=-4_000_000.0)


def albers_constants(p: AlbersParams) -> tuple[float, float, float, float]:
    """The cone constant n, C, rho0 and eccentricity e of a projection."""
    f = 1.0 / p.inv_f
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def m(phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - e2 * s * s)

    def q(phi: float) -> float:
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    phi1, phi2, phi0 = (math.radians(v) for v in (p.lat1, p.lat2, p.lat0))
    m1, m2 = m(phi1), m(phi2)
    q1, q2, q0 = q(phi1), q(phi2), q(phi0)
    n = (m1 * m1 - m2 * m2) / (q2 - q1)
    c = m1 * m1 + n * q1
    rho0 = p.a * math.sqrt(c - n * q0) / n
    return n, c, rho0, e


def albers_xy(lon: Column, lat: Column, p: AlbersParams = EPSG_3310) -> tuple[Column, Column]:
    """Project longitude/latitude in degrees to (x, y) metres.

    Longitude differences from the central meridian are wrapped into (-180, 180].
    """
    n, c, rho0, e = albers_constants(p)
    e2 = e * e
    phi = F.radians(lat)
    s = F.sin(phi)
    q = F.lit(1 - e2) * (
        s / (F.lit(1.0) - F.lit(e2) * s * s)
        - F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s))
    )
    rho = F.lit(p.a / n) * F.sqrt(F.lit(c) - F.lit(n) * q)
    dlon = lon - F.lit(p.lon0)
    # wrap into (-180, 180]
    wrapped = F.lit(180.0) - F.pmod(F.lit(180.0) - dlon, F.lit(360.0))
    theta = F.lit(n) * F.radians(wrapped)
    x = F.lit(p.false_easting) + rho * F.sin(theta)
    y = F.lit(p.false_northing) + F.lit(rho0) - rho * F.cos(theta)
    return x, y


def albers_xy_sql(lon: str, lat: str, p: AlbersParams = EPSG_3310) -> tuple[str, str]:
    """The same projection as SQL text over columns ``lon`` and ``lat``."""
    n, c, rho0, e = albers_constants(p)
    e2 = e * e
    s = f"sin(radians({lat}))"
    q = f"({1 - e2!r} * ({s} / (1.0 - {e2!r} * {s} * {s}) - {1 / (2 * e)!r} * ln((1.0 - {e!r} * {s}) / (1.0 + {e!r} * {s}))))"
    rho = f"({p.a / n!r} * sqrt({c!r} - {n!r} * {q}))"
    d = f"({lon} - {p.lon0!r})"
    wrapped = f"(180.0 - ((((180.0 - {d}) % 360.0) + 360.0) % 360.0))"
    theta = f"({n!r} * radians({wrapped}))"
    x = f"({p.false_easting!r} + {rho} * sin({theta}))"
    y = f"({p.false_northing!r} + {rho0!r} - {rho} * cos({theta}))"
    return x, y


def albers_inverse(x: Column, y: Column, p: AlbersParams = EPSG_3310) -> tuple[Column, Column]:
    """Projected (x, y) metres back to (longitude, latitude) degrees.

    Latitude comes from the authalic latitude by Snyder's series (equation
    3-18), a closed form accurate to about 1e-7 degrees, so the expression
    stays small instead of unrolling an iteration.
    """
    n, c, rho0, e = albers_constants(p)
    e2 = e * e
    e4, e6 = e2 * e2, e2 * e2 * e2
    q_pole = (1 - e2) * (1 / (1 - e2) - (1 / (2 * e)) * math.log((1 - e) / (1 + e)))
    xs = x - F.lit(p.false_easting)
    ys = F.lit(rho0) - (y - F.lit(p.false_northing))
    rho2 = xs * xs + ys * ys
    theta = F.atan2(xs, ys)
    q = (F.lit(c) - rho2 * F.lit(n * n / (p.a * p.a))) / F.lit(n)
    beta = F.asin(F.least(F.greatest(q / F.lit(q_pole), F.lit(-1.0)), F.lit(1.0)))
    phi = (
        beta
        + F.lit(e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * F.sin(F.lit(2.0) * beta)
        + F.lit(23 * e4 / 360 + 251 * e6 / 3780) * F.sin(F.lit(4.0) * beta)
        + F.lit(761 * e6 / 45360) * F.sin(F.lit(6.0) * beta)
    )
    lon = F.lit(p.lon0) + F.degrees(theta / F.lit(n))
    wrapped = F.lit(180.0) - F.pmod(F.lit(180.0) - lon, F.lit(360.0))
    return wrapped, F.degrees(phi)


# Mean Earth radius in kilometres (IUGG), for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
