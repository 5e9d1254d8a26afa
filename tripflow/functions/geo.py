"""Distances and nearest-centre labels on (longitude, latitude) in degrees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from tripflow import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lon1, lat1, lon2, lat2, radius: float = config.EARTH_RADIUS_KM) -> Column:
    """Great-circle distance, ``2R atan2(sqrt(a), sqrt(1 - a))``.

    ``a = sin^2(dlat / 2) + cos(lat1) cos(lat2) sin^2(dlon / 2)``, in radians.
    ``a`` is kept at most 1 against rounding.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


def squared_distance(lon, lat, c_lon: float, c_lat: float) -> Column:
    """Squared Euclidean distance in degrees to a fixed point."""
    dx = _col(lon) - F.lit(float(c_lon))
    dy = _col(lat) - F.lit(float(c_lat))
    return dx * dx + dy * dy


def nearest_centre(lon, lat, centres: Sequence[tuple[int, float, float]]) -> Column:
    """Id of the nearest centre by squared Euclidean distance; ties go to the
    smaller id.

    ``centres`` is a short list of ``(id, longitude, latitude)``.  Each row
    computes one distance per centre and picks, in id order, the first centre
    whose distance is at most that of every later centre, which is the first
    centre at the minimum.  It is plain arithmetic and comparisons in
    generated code: no join, no pairing of rows with centres, no per-row
    arrays.
    """
    if not centres:
        raise ValueError("no centres given")
    ordered = sorted(centres, key=lambda c: c[0])
    dists = [squared_distance(lon, lat, cx, cy) for _, cx, cy in ordered]
    ids = [int(c[0]) for c in ordered]
    if len(ordered) == 1:
        return F.lit(ids[0])
    out = None
    for i in range(len(ordered) - 1):
        later = dists[i + 1] if i + 1 == len(ordered) - 1 else F.least(*dists[i + 1:])
        cond = dists[i] <= later
        out = F.when(cond, F.lit(ids[i])) if out is None else out.when(cond, F.lit(ids[i]))
    return out.otherwise(F.lit(ids[-1]))


def nearest_distance(lon, lat, centres: Sequence[tuple[int, float, float]]) -> Column:
    """Squared Euclidean distance to the nearest centre."""
    ds = [squared_distance(lon, lat, cx, cy) for _, cx, cy in centres]
    return ds[0] if len(ds) == 1 else F.least(*ds)
