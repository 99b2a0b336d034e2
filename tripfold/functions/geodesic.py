"""Distances on the WGS-84 ellipsoid as native column expressions.

Two tools:

* Earth-centred (ECEF) coordinates and chord lengths. Similarity tests compare
  squared chords against a fixed threshold, which is exact to well under a
  millimetre at a 10 km radius and stays inside code generation.
* Vincenty's inverse formula for full trip lengths at any range, as an
  Arrow-batched vectorized kernel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# WGS-84 ellipsoid: semi-major axis (km) and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_B_KM = WGS84_A_KM * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)
# Mean Earth radius (km) used to turn a short chord into an arc length.
MEAN_RADIUS_KM = 6371.0088



def ecef_km(lat_deg: Column, lon_deg: Column) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in km of a point on the WGS-84 ellipsoid surface."""
    lat = F.radians(lat_deg)
    lon = F.radians(lon_deg)
    n = F.lit(WGS84_A_KM) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.sin(lat) * F.sin(lat))
    x = n * F.cos(lat) * F.cos(lon)
    y = n * F.cos(lat) * F.sin(lon)
    z = n * F.lit(1.0 - WGS84_E2) * F.sin(lat)
    return x, y, z


def ecef_km_py(lat_deg: float, lon_deg: float) -> tuple[float, float, float]:
    """Plain-Python twin of :func:`ecef_km`, with the same operation order."""
    lat = math.radians(lat_deg)
    lon = math.radians(lon_deg)
    n = WGS84_A_KM / math.sqrt(1.0 - WGS84_E2 * math.sin(lat) * math.sin(lat))
    return (
        n * math.cos(lat) * math.cos(lon),
        n * math.cos(lat) * math.sin(lon),
        n * (1.0 - WGS84_E2) * math.sin(lat),
    )


def chord_sq(x1: Column, y1: Column, z1: Column, x2: Column, y2: Column, z2: Column) -> Column:
    """Squared straight-line distance (km²) between two ECEF points."""
    dx, dy, dz = x1 - x2, y1 - y2, z1 - z2
    return dx * dx + dy * dy + dz * dz


def chord_limit_sq(radius_km: float) -> float:
    """Squared chord of an arc of ``radius_km``: chord² below it means arc below it."""
    c = 2.0 * MEAN_RADIUS_KM * math.sin(radius_km / (2.0 * MEAN_RADIUS_KM))
    return c * c


def arc_from_chord_km(chord_sq_km2: Column) -> Column:
    """Surface distance (km) for a short chord, 2R·asin(c / 2R)."""
    r2 = F.lit(2.0 * MEAN_RADIUS_KM)
    return r2 * F.asin(F.least(F.lit(1.0), F.sqrt(chord_sq_km2) / r2))


def _nearly_antipodal_km(u1, u2, apart):
    """Shortest path (km) by search for its azimuth at one end, for any two points.

    Takes reduced latitudes and the longitude difference in radians. Seen from the
    end farther from the equator, the path reaches the other latitude at a longitude
    that grows with the azimuth, so halving the range of azimuths finds the path.
    Longitude and length are integrals along it, summed at Gauss-Legendre nodes.
    """
    swap = np.abs(u1) < np.abs(u2)
    u1, u2 = np.where(swap, u2, u1), np.where(swap, u1, u2)
    u1, u2, apart = -np.abs(u1), np.where(u1 > 0, -u2, u2), np.abs(apart)
    nodes, weights = np.polynomial.legendre.leggauss(24)

    def path(azimuth):
        east, north = np.sin(azimuth) * np.cos(u1), np.cos(azimuth) * np.cos(u1)
        north_there = np.sqrt(np.maximum(north**2 + np.cos(u2) ** 2 - np.cos(u1) ** 2, 0))
        start, end = np.arctan2(np.sin(u1), north), np.arctan2(np.sin(u2), north_there)
        turned = [np.arctan2(east * np.sin(s), np.cos(s)) for s in (start, end)]
        half = (end - start) / 2
        at = (start + end)[:, None] / 2 + half[:, None] * nodes
        stretch = np.sqrt(1 + (WGS84_E2 / (1 - WGS84_E2) * (1 - east**2))[:, None] * np.sin(at) ** 2)
        lag = WGS84_F * east * half * ((2 - WGS84_F) / (1 + (1 - WGS84_F) * stretch) @ weights)
        return turned[1] - turned[0] - lag, WGS84_B_KM * half * (stretch @ weights)

    low, high = np.zeros(len(u1)), np.full(len(u1), np.pi)
    for _ in range(60):
        middle = (low + high) / 2
        short = path(middle)[0] < apart
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    return path(high)[1]


def vincenty_km_np(lat1, lon1, lat2, lon2, max_iter: int = 30, tol: float = 1e-12):
    """Vincenty's inverse formula on NumPy arrays (degrees in, km out).

    Longitude difference is taken the short way across ±180; identical points
    give 0. The formula doesn't converge for nearly antipodal points; those still
    open after ``max_iter`` steps are solved by their azimuth.
    """

    f, a, b = WGS84_F, WGS84_A_KM, WGS84_B_KM
    lat1, lon1, lat2, lon2 = (np.radians(np.asarray(v, dtype="float64")) for v in (lat1, lon1, lat2, lon2))
    big_l = np.arctan2(np.sin(lon2 - lon1), np.cos(lon2 - lon1))
    u1 = np.arctan((1 - f) * np.tan(lat1))
    u2 = np.arctan((1 - f) * np.tan(lat2))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    active = np.ones(lam.shape, dtype=bool)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iter):
            sl, cl = np.sin(lam), np.cos(lam)
            sin_s = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
            cos_s = su1 * su2 + cu1 * cu2 * cl
            sigma = np.arctan2(sin_s, cos_s)
            sin_a = np.where(sin_s == 0, 0.0, cu1 * cu2 * sl / sin_s)
            cos2_a = 1 - sin_a * sin_a
            cos_2sm = np.where(cos2_a == 0, 0.0, cos_s - 2 * su1 * su2 / cos2_a)
            c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
            new = big_l + (1 - c) * f * sin_a * (
                sigma + c * sin_s * (cos_2sm + c * cos_s * (-1 + 2 * cos_2sm * cos_2sm))
            )
            done = np.abs(new - lam) <= tol
            lam = np.where(active, new, lam)
            active &= ~done
            if not active.any():
                break
        sl, cl = np.sin(lam), np.cos(lam)
        sin_s = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        cos_s = su1 * su2 + cu1 * cu2 * cl
        sigma = np.arctan2(sin_s, cos_s)
        sin_a = np.where(sin_s == 0, 0.0, cu1 * cu2 * sl / sin_s)
        cos2_a = 1 - sin_a * sin_a
        cos_2sm = np.where(cos2_a == 0, 0.0, cos_s - 2 * su1 * su2 / cos2_a)
        u_sq = cos2_a * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = big_b * sin_s * (
            cos_2sm
            + big_b / 4 * (
                cos_s * (-1 + 2 * cos_2sm * cos_2sm)
                - big_b / 6 * cos_2sm * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * cos_2sm * cos_2sm)
            )
        )
        km = np.array(b * big_a * (sigma - d_sigma))
        active |= np.abs(lam) > np.pi
        if active.any():
            km[active] = _nearly_antipodal_km(*(np.asarray(v)[active] for v in (u1, u2, big_l)))
        return km


@F.pandas_udf(DoubleType())
def _geodesic_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    return pd.Series(vincenty_km_np(lat1, lon1, lat2, lon2), index=lat1.index)


def geodesic_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Shortest distance (km) on the WGS-84 ellipsoid, by Vincenty's inverse method.

    Runs as an Arrow-batched vectorized kernel (the iteration count varies by
    row, which native expressions cannot express without a fixed unroll).
    Accurate to well under a metre for any two points.
    """
    return _geodesic_udf(lat1, lon1, lat2, lon2)
