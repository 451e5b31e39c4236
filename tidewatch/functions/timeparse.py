"""Strict, time-zone-free parsing of the date text found in the inputs.

Every parser checks the layout with one regular expression, then builds the
timestamp from fixed-position digits with ``try_make_timestamp_ntz``, so an
impossible date (2024-04-31, 2019-02-30) becomes NULL instead of rolling
over, no session time zone or daylight-saving gap is involved, and the whole
expression stays inside whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measurement timestamps: a date, or a date and a time, nothing else.  The end
# is \z because $ would also match before a final line break.
ISO_DATE_TIME = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):([0-5]\d))?\z"
ISO_DATE_ONLY = r"^(\d{4})-(\d{2})-(\d{2})\z"
ISO_WITH_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
DAY_MONTH_YEAR = r"^(\d{2})/(\d{2})/(\d{4})\z"
BARE_YEAR = r"^(\d{4})\z"

# The digits that each field of a layout stands for.
LAYOUT_FIELDS = {"YYYY": r"\d{4}", "MM": r"\d{2}", "DD": r"\d{2}", "hh": r"\d{2}", "mm": r"\d{2}", "ss": r"[0-5]\d"}
# Further layouts in which incident reports are dated.
REPORT_LAYOUTS = ("DD/MM/YYYY", "YYYY")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(text: Column, pos: int, length: int) -> Column:
    """Digits at a fixed position (1-based) of text already checked by a
    pattern; a plain substring, so only the pattern check runs a regex."""
    return F.substring(text, pos, length).cast("int")


def _make(y, mo, d, h=None, mi=None, s=None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y, mo, d, h if h is not None else zero, mi if mi is not None else zero,
        (s if s is not None else zero).cast("decimal(8,6)"))


def _iso(t: Column) -> Column:
    with_time = F.length(t) == 19
    return _make(_num(t, 1, 4), _num(t, 6, 2), _num(t, 9, 2),
                 F.when(with_time, _num(t, 12, 2)).otherwise(0),
                 F.when(with_time, _num(t, 15, 2)).otherwise(0),
                 F.when(with_time, _num(t, 18, 2)).otherwise(0))


def parse_iso_timestamp(c) -> Column:
    """``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DD HH:MM:SS`` naming a real
    calendar date and time; anything else, including surrounding spaces,
    gives NULL.  This is the rule for measurement timestamps and request
    bounds."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_TIME), _iso(t))


def parse_layout(c, layout: str) -> Column:
    """Text in a fixed layout such as ``DD/MM/YYYY`` or ``YYYYMMDD hh:mm:ss``
    that names a real date and time; anything else gives NULL.  A month or day
    that the layout lacks is the first, a missing time is midnight."""
    t = _col(c)
    pattern = re.escape(layout)
    for field, digits in LAYOUT_FIELDS.items():
        pattern = pattern.replace(field, digits)
    field = lambda name, default: _num(t, layout.index(name) + 1, len(name)) if name in layout else F.lit(default)
    made = _make(field("YYYY", 1), field("MM", 1), field("DD", 1), field("hh", 0), field("mm", 0), field("ss", 0))
    return F.when(t.rlike(rf"^{pattern}\z"), made)


def parse_dates(c, layouts: Sequence[str] = ()) -> Column:
    """``parse_iso_timestamp``, or else the first of the ``layouts`` that fits."""
    return F.coalesce(parse_iso_timestamp(c), *[parse_layout(c, layout) for layout in layouts])


def parse_report_date(c, layouts: Sequence[str] = REPORT_LAYOUTS) -> Column:
    """Incident report dates, after trimming surrounding spaces: ISO dates with
    or without a time, and the ``layouts`` (by default ``DD/MM/YYYY`` or a bare
    year).  Unreal dates and any other text give NULL."""
    return parse_dates(F.trim(_col(c)), layouts)


def report_date_form(c) -> Column:
    """Classify the written form of a report date (after trimming):
    missing, iso_date, iso_datetime, day_month_year, year or invalid."""
    t = F.trim(_col(c))
    valid = parse_report_date(c).isNotNull()
    return (F.when(t.isNull() | (t == ""), F.lit("missing"))
            .when(t.rlike(ISO_DATE_ONLY) & valid, F.lit("iso_date"))
            .when(t.rlike(ISO_WITH_TIME) & valid, F.lit("iso_datetime"))
            .when(t.rlike(DAY_MONTH_YEAR) & valid, F.lit("day_month_year"))
            .when(t.rlike(BARE_YEAR) & valid, F.lit("year"))
            .otherwise(F.lit("invalid")))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def present(c) -> Column:
    """True for a double that is neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zoneless timestamp,
    independent of the session time zone."""
    x = _col(c)
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), x)
