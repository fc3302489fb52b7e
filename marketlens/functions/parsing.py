"""Column expressions that turn raw text fields into typed values.

Every raw table holds its fields as text, exactly as the delimited source
file carried them. These expressions are the only place where text becomes
numbers, times and keys, so every job reads a field the same way. All of
them are built-in Spark expressions: they run inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number once the text is trimmed of spaces: optional sign, digits
# with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# A whole number once the text is trimmed of spaces.
WHOLE_TEXT = r"^[+-]?[0-9]+$"

# The two wall-clock layouts found in sales records: 'MM/dd/yyyy HH:mm:ss'
# and 'yyyy-MM-dd HH:mm:ss'. Both put the time at positions 12-19.
US_CLOCK = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
ISO_CLOCK = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"

MONEY_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: str | Column, dtype: str = MONEY_TYPE) -> Column:
    """Text read as a decimal number, surrounding spaces allowed, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))


def money(c: str | Column) -> Column:
    """A currency amount: every '$' removed, then a decimal to the cent.

    '$1,234.50', '', 'N/A' and NULL give NULL. Amounts stay exact decimals so
    that sums do not depend on how rows are partitioned.
    """
    return decimal_text(F.replace(_col(c), F.lit("$"), F.lit("")))


def whole_number(c: str | Column) -> Column:
    """Text read as an int, surrounding spaces allowed; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_TEXT), t.try_cast("int"))


def number(c: str | Column) -> Column:
    """Text read as a double, surrounding spaces and decimals allowed."""
    return decimal_text(c, "double")


def _clock(c: Column, pattern: str, date_at: tuple[int, int, int]) -> Column:
    """Once the layout matches, the fields sit at fixed positions."""

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    y, m, d = date_at
    return F.when(
        c.rlike(pattern),
        F.try_make_timestamp_ntz(part(y, 4), part(m, 2), part(d, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def wall_clock(c: str | Column) -> Column:
    """Text in 'MM/dd/yyyy HH:mm:ss' or 'yyyy-MM-dd HH:mm:ss' as timestamp_ntz.

    The time is a wall-clock reading with no zone, so it is built from its
    parts rather than parsed through the session time zone. Impossible dates
    such as 02/30 give NULL.
    """
    c = _col(c)
    # 1-based start positions of year, month and day in each layout.
    return F.coalesce(_clock(c, US_CLOCK, (7, 1, 4)), _clock(c, ISO_CLOCK, (1, 6, 9)))


def day_text(c: str | Column) -> Column:
    """The text before the first space (the whole text if it has none)."""
    return F.substring_index(_col(c), " ", 1)


def month_text(ts: str | Column) -> Column:
    """A timestamp as 'yyyy-MM'."""
    return F.date_format(_col(ts), "yyyy-MM")


def dash_key(*cols: str | Column) -> Column:
    """Parts joined with '-'; NULL when any part is NULL (unlike concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("-"))
        parts.append(_col(c))
    return F.concat(*parts)


def normalized_label(c: str | Column) -> Column:
    """Trimmed of spaces and lower-cased, so ' Kitchen ' and 'KITCHEN' agree."""
    return F.lower(F.trim(_col(c)))


def url_host(url: str | Column) -> Column:
    """Lower-cased host: the text after '://' up to '/', '?' or '#'.

    NULL when the URL has no '://'.
    """
    u = _col(url)
    return F.when(u.contains("://"), F.lower(F.regexp_extract(u, r"://([^/?#]*)", 1)))


def marks_total(english: Column, hindi: Column, math: Column, computers: Column) -> Column:
    """Sum of the four subject marks; NULL when any mark is NULL."""
    return english + hindi + math + computers
