"""Column expressions shared by the jobs.

All of them are built from Spark built-ins so they stay inside whole-stage code generation; none of
them is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteledger.config import (
    EARTH_RADIUS_KM,
    NO_EMISSIONS_SECTOR_LABEL,
    OTHER_SECTOR,
    RANK_TIER_CUTS,
    RANK_TIER_NONE,
    RANK_TIER_OTHER,
    SECTOR_CODES,
    STATUS_LABELS,
)

# A decimal number: optional sign, digits with an optional fraction, optional exponent. Up to 200 digits
# and a positive exponent below 100 always fit a double, so nothing that matches becomes infinite.
_DECIMAL_PATTERN = r"^[+-]?([0-9]{1,200}\.?[0-9]*|\.[0-9]+)([eE](\+?0*[0-9]{1,2}|-[0-9]+))?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, decimals: int) -> Column:
    """Round half away from zero, computed on the double so it never depends on decimal text.

    ``+ 0.0`` turns a negative zero into zero.
    """
    x = col(c).cast("double")
    scale = float(10**decimals)
    return (F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)) + F.lit(0.0)


def to_mt(c: str | Column) -> Column:
    """Tonnes to million tonnes."""
    return col(c).cast("double") / F.lit(1e6)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when either side is NULL or the denominator is 0."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    return F.when(d != 0, n / d)


def pct(num: str | Column, den: str | Column) -> Column:
    return F.lit(100.0) * ratio(num, den)


def parse_decimal(c: str | Column) -> Column:
    """A string read as a finite decimal number after trimming blanks; NULL otherwise.

    Comma decimals, ``nan``, ``Infinity``, empty text and numbers too large for a double do not parse.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))


def lenient_year(c: str | Column) -> Column:
    """Whole part of a year written as ``2005`` or ``2005.0``; NULL when unreadable."""
    v = parse_decimal(c)
    return F.when(F.abs(v) < 1e9, F.floor(v).cast("int"))


def sector_of(code: str | Column, power_label: str | None = None) -> Column:
    """Activity code, compared as exact text, to its sector."""
    c = col(code)
    expr = None
    for name, codes in SECTOR_CODES:
        label = power_label if (power_label and name == SECTOR_CODES[0][0]) else name
        cond = c.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_SECTOR))


def status_of(revocation: str | Column, em_report: str | Column, em_last_value: str | Column) -> Column:
    """First match wins: revoked permit, emitting in the report year, never emitted, stopped."""
    return (
        F.when(col(revocation).isNotNull(), F.lit("closed"))
        .when(col(em_report) > 0, F.lit("reporting"))
        .when(col(em_last_value).isNull(), F.lit("never"))
        .otherwise(F.lit("stopped"))
    )


def revoked_year_of(revocation: str | Column) -> Column:
    """First four characters of the revocation date read as an integer."""
    head = F.substring(col(revocation), 1, 4)
    return F.when(head.rlike(r"^[+-]?[0-9]+$"), head.try_cast("int"))


def rank_tier_of(rank: str | Column) -> Column:
    r = col(rank)
    a, b, c = RANK_TIER_CUTS
    return (
        F.when(r <= a, F.lit(f"Top {a}"))
        .when(r <= b, F.lit(f"Top {b}"))
        .when(r <= c, F.lit(f"Top {c}"))
        .when(r.isNotNull(), F.lit(RANK_TIER_OTHER))
        .otherwise(F.lit(RANK_TIER_NONE))
    )


def status_label_of(status: str | Column) -> Column:
    s = col(status)
    expr = None
    for key, label in STATUS_LABELS.items():
        expr = F.when(s == key, F.lit(label)) if expr is None else expr.when(s == key, F.lit(label))
    return expr


def map_sector_label(sector: str | Column, em_last_value: str | Column) -> Column:
    return F.when(col(em_last_value).isNull(), F.lit(NO_EMISSIONS_SECTOR_LABEL)).otherwise(col(sector))


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance on the mean-radius sphere."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = p2 - p1
    dlon = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_sphere(lat: str | Column, lon: str | Column) -> tuple[Column, Column, Column]:
    """(x, y, z) of a point on the unit sphere."""
    la, lo = F.radians(col(lat)), F.radians(col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def chord_for_km(km: float) -> float:
    """Straight-line distance through the unit sphere between points ``km`` apart on its surface."""
    return 2.0 * math.sin(km / (2.0 * EARTH_RADIUS_KM))
