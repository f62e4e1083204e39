"""Price arithmetic as JVM-side column expressions.

``change`` is the open-to-adjusted-close move of one bar and ``factor`` the
growth of money bought at the open and valued at the adjusted close.  Both
are null where a price is missing or NaN, and ``factor`` is null for a zero
open, so a bad bar is never valued and never counts as a gainer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_price(c) -> Column:
    """True when the price is present and a number (not NaN)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def change(open_col="open", adj_close_col="adj_close") -> Column:
    """adj_close - open in 64-bit floats; null when either is null or NaN.

    The close is adjusted for later splits and dividends while the open is
    not, so bars long before a split show large negative changes.
    """
    o, a = _col(open_col), _col(adj_close_col)
    o, a = o.cast("double"), a.cast("double")
    return F.when(valid_price(o) & valid_price(a), a - o)


def factor(open_col="open", adj_close_col="adj_close") -> Column:
    """1 + change / open; null when the change is null or the open is 0."""
    o = _col(open_col).cast("double")
    ch = change(open_col, adj_close_col)
    return F.when(ch.isNotNull() & (o != 0), F.lit(1.0) + ch / o)


def is_gainer(change_col="change") -> Column:
    """A bar gained when its change is strictly positive (never null/NaN)."""
    c = _col(change_col)
    return F.coalesce(c > 0, F.lit(False))
