"""Scalar column expressions: parsing, dates, sizes and distances.

All are native Spark expressions, so they stay inside whole-stage code
generation and are safe under ANSI mode (malformed input gives NULL, never an
error).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text format of the marketplace and weather timestamps (zone-less).
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Score texts accepted as valid survey answers.
VALID_SCORES = ("0", "1", "2", "3", "4", "5")
# Earth radius used by the distance feature, in miles; 7912 is its diameter.
EARTH_RADIUS_MILES = 3956.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(col: Column | str, fmt: str = TS_FORMAT) -> Column:
    """Zone-less timestamp from text; NULL when the text does not parse.

    ``try_to_timestamp`` only validates; the value comes from
    ``to_timestamp_ntz``, which keeps the wall-clock time whatever the session
    time zone.  ``when`` evaluates it only for valid text.
    """
    c = _col(col)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def date_of(col: Column | str) -> Column:
    """Calendar date of a timestamp column or of timestamp text."""
    return F.to_date(_col(col))


def date_of_text(col: Column | str, fmt: str = TS_FORMAT) -> Column:
    return F.to_date(parse_ts(col, fmt))


def quarter_of(col: Column | str) -> Column:
    return F.quarter(_col(col))


def month_of(col: Column | str, fmt: str = TS_FORMAT) -> Column:
    """Month 1..12 of timestamp text; NULL when the text does not parse."""
    return F.month(parse_ts(col, fmt))


def split_field(col: Column | str, sep: str, i: int) -> Column:
    """Zero-based field ``i`` of ``col`` split on the regex ``sep``; NULL when absent."""
    return F.get(F.split(_col(col), sep), i)


def prefix_text(col: Column | str, prefix: str) -> Column:
    return F.concat(F.lit(prefix), _col(col))


def box_volume(length: Column | str, height: Column | str, width: Column | str) -> Column:
    """Product of three integer dimensions, widened to long so it cannot overflow."""
    return _col(length).cast("long") * _col(height).cast("long") * _col(width).cast("long")


def haversine_miles(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Great-circle distance in miles between two points given in degrees.

    2R * asin(sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlng/2))) with R = 3956.
    The asin argument is clamped at 1 so rounding never yields NaN; a NULL
    coordinate gives NULL.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    root = F.sqrt(h)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(clamped)


def valid_score(col: Column | str) -> Column:
    """True when the score text is exactly one of '0'..'5' (NULL and padded text are not)."""
    return _col(col).isin(*VALID_SCORES) & _col(col).isNotNull()


def lenient_number(col: Column | str) -> Column:
    """Number read from text after trimming spaces: ' 4' and '4.0' read as 4.0; 'n/a' is NULL."""
    return F.trim(_col(col)).try_cast("double")
