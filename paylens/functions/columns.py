"""Scalar and aggregate column expressions.

Exactness rules the shapes here. Means and shares are stored as decimals rounded once,
half away from zero. Spark's `avg` returns a double for integers and rounds twice for
decimals, and a decimal quotient is itself rounded to a fixed scale, so the helpers
below divide integers with an exact floor and round with integer arithmetic.

Elapsed times are computed on `TIMESTAMP_NTZ` values by interval subtraction, which
involves no session time zone, so no daylight-saving rule can move a result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Status values the metrics match exactly: case and surrounding spaces count.
ACCEPTED = "accepted"
REFUSAL_STATUSES = ("refused", "cancelled")

# Text layout of the month-first export timestamps, e.g. 3/24/2023 4:52:21.
MONTH_FIRST_PATTERN = "M/d/yyyy H:mm:ss"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_status(c: Column | str, status: str = ACCEPTED) -> Column:
    """Exact text equality; NULL status is never a match."""
    return _col(c) == F.lit(status)


def in_statuses(c: Column | str, statuses: tuple[str, ...] = REFUSAL_STATUSES) -> Column:
    """True when the status is exactly one of `statuses`, false otherwise (NULL included)."""
    return F.coalesce(_col(c).isin(*statuses), F.lit(False))


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor of num / den for integral decimals with den > 0.

    The remainder is taken first, so the final division is exact and the decimal
    rounding of Spark's `/` cannot push a result over an integer boundary.
    """
    rem = F.pmod(num, den)
    return ((num - rem) / den).cast(T.DecimalType(38, 0))


def ratio_half_up(num: Column | str, den: Column | str, places: int = 2, precision: int = 12) -> Column:
    """num / den rounded once, half away from zero, to `places` decimals.

    Both operands are integers. NULL when either is NULL or den is 0. The result type
    is DECIMAL(precision, places); with places = 0 it is a whole number.
    """
    n = _col(num).cast(T.DecimalType(38, 0))
    d = _col(den).cast(T.DecimalType(38, 0))
    scale = 10**places
    # round(|n| / d, places) = floor((2 * scale * |n| + d) / (2 * d))
    q = _floor_div(F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    valid = d.isNotNull() & (d != F.lit(0)) & n.isNotNull()
    if places == 0:
        out = signed.cast(T.DecimalType(precision, 0))
    else:
        step = F.lit(Decimal(1).scaleb(-places))
        out = (signed * step).cast(T.DecimalType(precision, places))
    return F.when(valid, out)


def mean_half_up(c: Column | str, places: int = 2, precision: int = 12) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded once, half away from zero."""
    x = _col(c).cast(T.DecimalType(38, 0))
    return ratio_half_up(F.sum(x), F.count(x), places, precision)


def mean_floor(c: Column | str) -> Column:
    """Aggregate: the mean of the non-NULL integer values, rounded down, as a BIGINT."""
    x = _col(c).cast(T.DecimalType(38, 0))
    n = F.count(x).cast(T.DecimalType(38, 0))
    return F.when(n > 0, _floor_div(F.sum(x), n).cast(T.LongType()))


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Spark's `round` is HALF_UP on decimals, unlike `bround`."""
    return F.round(_col(c), places)


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """Decimal quotient of two integers; 18 places survive, and a zero divisor gives NULL."""
    return _col(num).cast(T.DecimalType(20, 0)) / null_if_zero(den)


def null_if_zero(c: Column | str) -> Column:
    return F.nullif(_col(c), F.lit(0))


def coalesce_default(c: Column | str, default=0) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def timestamp_gap(start: Column | str, end: Column | str) -> Column:
    """end - start as a day-time interval; zone-free on TIMESTAMP_NTZ."""
    return _col(end) - _col(start)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from start to end, truncated toward zero (INT).

    This is the DAY field of the interval, not a count of midnights: 1 day 23 hours is 1.
    """
    return F.extract(F.lit("DAY"), timestamp_gap(start, end))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from start to end (BIGINT), from the interval's fields."""
    gap = timestamp_gap(start, end)
    days = F.extract(F.lit("DAY"), gap).cast(T.LongType())
    hours = F.extract(F.lit("HOUR"), gap).cast(T.LongType())
    minutes = F.extract(F.lit("MINUTE"), gap).cast(T.LongType())
    seconds = F.extract(F.lit("SECOND"), gap)  # DECIMAL(8,6), fraction included
    micros = (seconds * F.lit(_MICROS_PER_SECOND)).cast(T.LongType())
    return (
        days * F.lit(_MICROS_PER_DAY)
        + hours * F.lit(3_600 * _MICROS_PER_SECOND)
        + minutes * F.lit(60 * _MICROS_PER_SECOND)
        + micros
    )


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, rounded down (BIGINT)."""
    micros = elapsed_micros(start, end).cast(T.DecimalType(38, 0))
    return _floor_div(micros, F.lit(_MICROS_PER_SECOND).cast(T.DecimalType(38, 0))).cast(T.LongType())


def format_month_first(c: Column | str) -> Column:
    """Month-first text without leading zeros on month, day and hour, e.g. 3/24/2023 4:52:21.

    Built from the timestamp's fields, so no zone or pattern locale is involved.
    """
    ts = _col(c)
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%d/%d/%04d %d:%02d:%02d",
            F.month(ts),
            F.dayofmonth(ts),
            F.year(ts),
            F.hour(ts),
            F.minute(ts),
            F.floor(F.second(ts)).cast(T.IntegerType()),
        ),
    )


def parse_month_first(c: Column | str) -> Column:
    """Parse month-first text into TIMESTAMP_NTZ; malformed text fails under ANSI mode."""
    return F.to_timestamp_ntz(_col(c), F.lit(MONTH_FIRST_PATTERN))


def parse_typed_timestamp(c: Column | str) -> Column:
    """Parse ISO text (2023-03-24 04:52:21) or the month-first export layout.

    The layout is chosen by the text's shape, so parsing stays zone-free; malformed text
    fails under ANSI mode and NULL stays NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^\d{4}-"), F.to_timestamp_ntz(text)).otherwise(parse_month_first(text))


def parse_typed(c: Column | str, kind: T.DataType) -> Column:
    """Text as a value of `kind`; text that is none raises an error, whatever the session's settings.

    Times may be ISO text or month-first (3/24/2023 4:52:21) and are taken as written, in no
    zone. NULL stays NULL, and text stays as it is.
    """
    text = _col(c)
    if isinstance(kind, T.StringType):
        return text
    written = text
    if isinstance(kind, T.TimestampNTZType):
        written = F.regexp_replace(F.trim(text), r"^(\d{1,2})/(\d{1,2})/(\d{4}) ", "$3-$1-$2 ")
    value = written.try_cast(kind)
    wrong = F.raise_error(F.concat(F.lit("not of type " + kind.simpleString() + ": "), text)).cast(kind)
    return F.when(value.isNotNull() | text.isNull(), value).otherwise(wrong)
