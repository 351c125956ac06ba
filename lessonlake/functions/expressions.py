"""Column expressions shared by the operators.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typed time text accepted from the front desk, after trimming blanks at both ends:
# a date, a blank or 'T', then hours and minutes with optional seconds.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"

# Price text: digits, optionally a point and at most two decimals.
PRICE_TEXT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(text) -> Column:
    """Parse request time text to a TIMESTAMP_NTZ, or NULL when it is not a real instant.

    The layout is checked by a regular expression; the calendar (month
    lengths, leap days) and the clock ranges by ``try_make_timestamp_ntz``
    plus explicit bounds, because ``make_timestamp`` would roll second 60
    over into the next minute.
    """
    t = F.trim(_col(text))
    ok = t.rlike(TIME_TEXT_PATTERN)
    has_sec = F.length(t) == 19

    def part(pos, n):
        return F.substring(t, pos, n).cast("int")

    hh, mi = part(12, 2), part(15, 2)
    ss = F.when(has_sec, part(18, 2)).otherwise(F.lit(0))
    in_range = (hh < 24) & (mi < 60) & (ss < 60)
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), hh, mi, ss.cast("decimal(8,6)"))
    return F.when(ok & in_range, ts)


def time_text_valid(text) -> Column:
    return parse_time_text(text).isNotNull()


def parse_price_text(text) -> Column:
    """Price text to DECIMAL(12,2), NULL unless it is digits with at most two decimals."""
    t = _col(text)
    return F.when(t.rlike(PRICE_TEXT_PATTERN), t.try_cast("decimal(12,2)"))


def price_text_valid(text) -> Column:
    t = _col(text)
    return t.isNotNull() & t.rlike(PRICE_TEXT_PATTERN) & parse_price_text(t).isNotNull()


def overlaps(s1, e1, s2, e2) -> Column:
    """SQL ``(s1, e1) OVERLAPS (s2, e2)``.

    Each interval's ends are put in order first; two intervals overlap when
    their starts are equal or each starts before the other ends. So touching
    intervals do not overlap, while an instant overlaps an interval starting
    at the same moment.
    """
    a1, b1 = F.least(_col(s1), _col(e1)), F.greatest(_col(s1), _col(e1))
    a2, b2 = F.least(_col(s2), _col(e2)), F.greatest(_col(s2), _col(e2))
    return (a1 == a2) | ((a1 < b2) & (a2 < b1))


def rtrim_blanks(c) -> Column:
    """Remove trailing blanks only, as CHAR comparison does."""
    return F.rtrim(_col(c))


def stable_rank_key(seed: int, *cols) -> Column:
    """A deterministic pseudo-random key for picking "any one" row.

    The same inputs give the same pick on every rerun and every partitioning,
    which a real random choice would not.
    """
    return F.xxhash64(F.lit(seed), *[_col(c) for c in cols])


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp or date, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def add_months_keep_time(ts, months) -> Column:
    """Add calendar months keeping the time of day; the day is clamped to the month end."""
    return _col(ts) + F.make_ym_interval(F.lit(0), _col(months))


def english_month_abbrev(ts) -> Column:
    return F.date_format(_col(ts), "MMM")


def key_text(*cols) -> Column:
    """Key columns as text, joined by '|' (numbers in decimal)."""
    return F.concat_ws("|", *[_col(c).cast("string") for c in cols])


def hour_floor(ts) -> Column:
    """A TIMESTAMP_NTZ truncated to the hour from its own fields (``date_trunc`` would go through a time zone)."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
