"""Time expressions that do not depend on the session time zone.

Counts are stamped with UTC seconds.  Rendering and parsing go through epoch
microseconds and calendar dates, so a job gives the same answer whatever
``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Wire-format layouts for a reading's time.
SECOND_LAYOUT = "yyyy-MM-dd HH:mm:ss"
DASHED_LAYOUT = "yyyy-MM-dd-HH-mm-ss"
DATE_LAYOUT = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    m = F.unix_micros(_col(ts))
    return ((m - F.pmod(m, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")


def floor_time(ts, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` holding ``ts``; windows are
    aligned to the epoch, so minutes, hours and days start on the UTC clock."""
    m = F.unix_micros(_col(ts))
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(m - F.pmod(m, F.lit(step)))


def minute_start(ts) -> Column:
    return floor_time(ts, 60)


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` on the UTC clock."""
    s = epoch_seconds(ts)
    day = ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_text(ts, layout: str = SECOND_LAYOUT) -> Column:
    """Render ``ts`` on the UTC clock to the second, dropping any fraction.

    ``layout`` is one of the wire layouts: ``yyyy-MM-dd HH:mm:ss``,
    ``yyyy-MM-dd-HH-mm-ss`` or ``yyyy-MM-dd_HH-mm-ss``.
    """
    s = epoch_seconds(ts)
    sod = F.pmod(s, F.lit(SECONDS_PER_DAY))
    date_text = F.date_format(utc_date(ts), DATE_LAYOUT)
    h, mi, se = _two(F.floor(sod / 3600)), _two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), _two(F.pmod(sod, F.lit(60)))
    if layout == SECOND_LAYOUT:
        return F.concat(date_text, F.lit(" "), h, F.lit(":"), mi, F.lit(":"), se)
    if layout == DASHED_LAYOUT:
        return F.concat(date_text, F.lit("-"), h, F.lit("-"), mi, F.lit("-"), se)
    if layout == "yyyy-MM-dd_HH-mm-ss":
        return F.concat(date_text, F.lit("_"), h, F.lit("-"), mi, F.lit("-"), se)
    raise ValueError(f"unsupported layout {layout!r}")


# Zero-padded layouts: every field sits at a fixed position, so one anchored
# pattern check followed by substrings reads them.
_LAYOUT_PATTERNS = {
    SECOND_LAYOUT: r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    DASHED_LAYOUT: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}\z",
}


def parse_utc(text, layout: str = SECOND_LAYOUT) -> Column:
    """Parse zero-padded text in one exact layout as a UTC instant.

    Text that does not match the layout, or names a date or clock time that
    does not exist, gives null.  ``yyyy-MM-dd`` reads as midnight.
    """
    t = _col(text)
    if layout == DATE_LAYOUT:
        d = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, DATE_LAYOUT))
        return F.timestamp_seconds(F.unix_date(d).cast("long") * SECONDS_PER_DAY)
    ok = t.rlike(_LAYOUT_PATTERNS[layout])
    d = F.try_to_date(F.substring(t, 1, 10), DATE_LAYOUT)
    h, mi, se = (F.substring(t, pos, 2).try_cast("int") for pos in (12, 15, 18))
    valid = ok & d.isNotNull() & (h < 24) & (mi < 60) & (se < 60)
    secs = F.unix_date(d).cast("long") * SECONDS_PER_DAY + h * 3600 + mi * 60 + se
    return F.when(valid, F.timestamp_seconds(secs))


def parse_utc_any(text, layouts=(SECOND_LAYOUT, DASHED_LAYOUT)) -> Column:
    """Parse text in the first of ``layouts`` that it matches."""
    return F.coalesce(*[parse_utc(text, lay) for lay in layouts])


def normalize_time(df, column: str = "time"):
    """Require a ``time`` column and make it a timestamp.

    Text is read as a UTC second or a date-only value (midnight); text in
    any other form becomes null.  Raises ``ValueError`` when the column is
    missing.
    """
    if column not in df.columns:
        raise ValueError(f"input has no {column!r} column")
    dtype = df.schema[column].dataType.typeName()
    if dtype == "timestamp":
        return df
    if dtype == "string":
        return df.withColumn(column, parse_utc_any(column, (SECOND_LAYOUT, DATE_LAYOUT)))
    return df.withColumn(column, F.col(column).try_cast("timestamp"))
