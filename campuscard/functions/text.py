"""Line and field expressions with the semantics of the exported text files.

The source systems split lines on tabs the way Java's ``String.split`` does
(trailing empty fields dropped), trim with ``String.trim`` (every character up
to U+0020) and parse numbers with ``Integer.parseInt``.  Spark's own ``split``,
``trim`` and ``cast`` differ on each point, so the expressions below restate
those rules with built-in functions.

Regular expressions anchor with ``\\z`` rather than ``$``: Java's ``$`` also
matches before a final line terminator, which would accept ``"123456\\r"`` as
six digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line: str | Column = "line", strip_bom: bool = True) -> Column:
    """The line without one trailing carriage return and, optionally, a leading BOM.

    Written with ``endswith`` and ``substr`` rather than regular expressions:
    the rules of a line refer to its fields many times and Spark may inline
    this expression into each reference, so it must be cheap.
    """
    c = _col(line)
    out = F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
    if strip_bom:
        out = F.when(out.startswith("\ufeff"), out.substr(F.lit(2), F.length(out))).otherwise(out)
    return out


def is_blank(clean: str | Column) -> Column:
    """A cleaned line with no characters at all."""
    return _col(clean) == F.lit("")


def split_fields(clean: str | Column) -> Column:
    """Tab-separated fields with trailing empty fields dropped, as Java splits."""
    return F.split(F.rtrim(_col(clean), F.lit("\t")), "\t", -1)


def field_count(fields: str | Column) -> Column:
    return F.size(_col(fields))


def field(fields: str | Column, position: int) -> Column:
    """The field at 1-based ``position``; null when the line is shorter."""
    return F.get(_col(fields), F.lit(position - 1))


def last_field(fields: str | Column) -> Column:
    f = _col(fields)
    return F.get(f, F.size(f) - 1)


# Every character up to U+0020: what Java's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def strip_control(c: str | Column) -> Column:
    """Remove leading and trailing characters up to U+0020, like Java's trim."""
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_digits(c: str | Column, n: int) -> Column:
    """Exactly ``n`` ASCII digits."""
    return F.coalesce(_col(c).rlike(f"^[0-9]{{{n}}}\\z"), F.lit(False))


def is_int_text(c: str | Column, min_len: int = 1, max_len: int | None = None) -> Column:
    """An optionally signed decimal that fits a 32-bit int, of the given length."""
    col = _col(c)
    upper = "" if max_len is None else str(max_len)
    shape = f"^(?=.{{{min_len},{upper}}}\\z)[+-]?[0-9]+\\z" if (min_len > 1 or max_len) else "^[+-]?[0-9]+\\z"
    ok = col.rlike(shape) & col.try_cast("int").isNotNull()
    return F.coalesce(ok, F.lit(False))


def is_long_text(c: str | Column) -> Column:
    """An optionally signed decimal that fits a 64-bit integer."""
    col = _col(c)
    ok = col.rlike("^[+-]?[0-9]+\\z") & col.try_cast("bigint").isNotNull()
    return F.coalesce(ok, F.lit(False))


def is_timestamp_text(c: str | Column) -> Column:
    """A valid calendar time written exactly as ``yyyy-MM-dd HH:mm:ss``."""
    return F.coalesce(parse_timestamp(c).isNotNull(), F.lit(False))


def parse_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp without time zone, else null."""
    col = _col(c)
    pattern = "^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\\z"
    shaped = col.rlike(pattern)

    def part(i: int) -> Column:
        return F.regexp_extract(col, pattern, i).cast("int")

    second = part(6)
    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                  second.cast("decimal(16,6)"))
    return F.when(F.coalesce(shaped, F.lit(False)) & (second < 60), ts)


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first check that does not hold, or null if all hold."""
    out = None
    for reason, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out
