"""Missing-value handling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxforge import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN means missing: turn it into SQL NULL so means, medians and gates skip it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def missing_to_null(c, tokens: Iterable[str] = config.MISSING_TOKENS) -> Column:
    """Empty text and the missing-value tokens of landed CSV files become NULL."""
    x = _col(c)
    return F.when((x != "") & ~x.isin(list(tokens)), x)


def same_double(a, b, rel_tol: float = 1e-9) -> Column:
    """Doubles equal within a relative tolerance; two nulls are equal, null vs value is not."""
    x, y = _col(a), _col(b)
    close = F.abs(x - y) <= F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y))
    both_nan = F.isnan(x) & F.isnan(y)
    return (
        F.when(x.isNull() & y.isNull(), True)
        .when(x.isNull() | y.isNull(), False)
        .otherwise((x == y) | close | both_nan)
    )
