"""Wind bands, compass sectors and seasons as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxforge import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# 2^27 + 1: splits a double into two halves whose products with small integers are exact.
_SPLITTER = 134217729.0


def round_tenth_exact(value) -> Column:
    """A double rounded to one decimal as its exact binary value dictates, ties to even.

    ``value * 10`` is carried exactly as ``p + e`` (a Veltkamp split makes both partial
    products exact), so the rare values whose rounded product lands on a half are sent
    the way their exact value lies. Plain double arithmetic, so it stays in codegen."""
    q = _col(value)
    c = q * _SPLITTER
    hi = c - (c - q)
    lo = q - hi
    p = q * 10.0
    e = (hi * 10.0 - p) + lo * 10.0
    base = F.floor(p)
    tie = (p - base) == 0.5
    n = F.when(tie & (e > 0), base + 1).when(tie & (e < 0), base).otherwise(F.rint(p))
    return F.when(F.abs(q) < 1e15, n / 10.0).otherwise(F.bround(q, 1))


def kmh_to_ms(speed_kmh) -> Column:
    """km/h -> m/s rounded to one decimal (exact binary value, ties to the even tenth);
    NaN gives null."""
    x = _col(speed_kmh)
    return F.when(~F.isnan(x), round_tenth_exact(x / 3.6))


def wind_strength(speed_kmh, bands=config.WIND_BANDS) -> Column:
    """Wind-strength label of a speed in km/h; null when missing, NaN or below every band.

    The label comes from the unrounded ``speed / 3.6`` against cut points that reproduce
    rounding to 0.1 m/s first, which Spark's decimal-based rounding cannot reproduce
    exactly.
    """
    x = _col(speed_kmh)
    v = x / 3.6
    expr = None
    for label, op, cut in reversed(bands):
        test = v > cut if op == ">" else v >= cut
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return F.when(x.isNotNull() & ~F.isnan(x), expr)


def compass_sector(bearing_deg, points=config.COMPASS_POINTS) -> Column:
    """Compass point of a bearing; each sector is centred on its direction."""
    x = _col(bearing_deg)
    width = 360.0 / len(points)
    normalised = F.pmod(x, F.lit(360.0))
    index = F.floor(F.pmod(normalised + width / 2, F.lit(360.0)) / width).cast("int")
    names = F.array(*[F.lit(p) for p in points])
    return F.when(x.isNotNull() & ~F.isnan(x), F.element_at(names, index + 1))


def season_of_month(month, seasons=config.SEASONS) -> Column:
    """Season name of a month number (1..12); anything unlisted is the last season."""
    m = _col(month)
    expr = None
    for name, months, _, _ in seasons[:-1]:
        test = m.isin(list(months))
        expr = F.when(test, name) if expr is None else expr.when(test, name)
    return F.when(m.isNotNull(), expr.otherwise(seasons[-1][0]))


def season_order(season, seasons=config.SEASONS) -> Column:
    """Report position (1-based) of a season name."""
    s = _col(season)
    expr = None
    for i, (name, _, _, _) in enumerate(seasons, start=1):
        expr = F.when(s == name, i) if expr is None else expr.when(s == name, i)
    return expr


def season_bounds(season, seasons=config.SEASONS) -> tuple[Column, Column]:
    """Allowed (low, high) mean temperature for a season name."""
    s = _col(season)
    lo = hi = None
    for name, _, low, high in seasons:
        lo = F.when(s == name, low) if lo is None else lo.when(s == name, low)
        hi = F.when(s == name, high) if hi is None else hi.when(s == name, high)
    return lo, hi
