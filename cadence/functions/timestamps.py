"""Parsing of the mixed-format received timestamp text.

Accepted text is ``yyyy-MM-dd``, then ``T`` or one space, ``HH:mm:ss``, an
optional fraction of 1 to 6 digits, then ``Z``, a ``+hh:mm``/``-hh:mm`` offset,
or nothing (read as UTC).  Anything else, including impossible dates such as
month 13, parses to null.  The result is an instant, independent of the
session time zone; dates are taken in UTC from the instant's epoch value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted timestamp: date, 'T' or space, time, fraction, zone.
ACCEPTED_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
FRACTION = r":\d{2}\.\d{1,6}"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_text(text: Column | str) -> Column:
    """UTC instant of accepted timestamp text; null for null or rejected text.

    The regular expression fixes the accepted shape; Spark's own string to
    timestamp cast then reads the value (and rejects impossible dates such as
    month 13 or February 30).  Text without a zone gets 'Z', so it is read as
    UTC whatever the session time zone.
    """
    s = _col(text)
    zoned = F.when(_has_zone(s), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ACCEPTED_TIMESTAMP), zoned.try_cast("timestamp"))


def parse_timestamp_patterns(text: Column | str, patterns: Sequence[str]) -> tuple[Column, Column]:
    """UTC instant of ``text`` and the number of the form it is written in; both null where nothing fits.

    Form 0 is that of :func:`parse_timestamp_text`; forms 1, 2, ... are ``patterns`` in Spark's notation,
    without a zone and read as UTC.  The first that fits the whole text as a real date and time wins.
    """
    s = _col(text)
    times = [parse_timestamp_text(s), *[F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(f"{p}XXX")) for p in patterns]]
    fits = F.coalesce(*[F.when(t.isNotNull(), F.lit(i)) for i, t in enumerate(times)])
    return F.coalesce(*times), fits


def _has_zone(s: Column) -> Column:
    """For text of the accepted shape: ends in 'Z' or in a +hh:mm/-hh:mm offset."""
    return (F.substring(s, -1, 1) == "Z") | F.substring(s, -6, 1).isin("+", "-")


def timestamp_status(text: Column | str, parsed: Column | str) -> Column:
    """'ok' when parsed, 'null' when the text is null, else 'invalid'."""
    s, t = _col(text), _col(parsed)
    return F.when(s.isNull(), F.lit("null")).when(t.isNull(), F.lit("invalid")).otherwise(F.lit("ok"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def rejection_reason(text: Column | str) -> Column:
    """'blank' for empty or white-space-only text, otherwise 'unparseable'."""
    s = _col(text)
    return F.when(s.rlike(r"^\s*$"), F.lit("blank")).otherwise(F.lit("unparseable"))


def format_family(text: Column | str, parsed: Column | str) -> Column:
    """Format family of timestamp text: utc_z, offset, naive, null or invalid."""
    s, t = _col(text), _col(parsed)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(t.isNull(), F.lit("invalid"))
        .when(s.endswith(F.lit("Z")), F.lit("utc_z"))
        .when(s.rlike(ZONE_SUFFIX), F.lit("offset"))
        .otherwise(F.lit("naive"))
    )


def has_fraction(text: Column | str) -> Column:
    """True when timestamp text carries a fractional second."""
    return F.coalesce(_col(text).rlike(FRACTION), F.lit(False))
