"""Lenient conversions of the all-text order data.

The order system exports every code, date, amount and quantity as text, and the
text is dirty.  These helpers turn it into typed values with built-in Spark
expressions only, so they stay inside whole-stage code generation, never raise on
junk (they work with ANSI mode on) and do not depend on the session time zone.

Each helper has a DuckDB twin (the ``*_sql`` functions) used by the tests'
reference queries, so both engines apply exactly the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# [sign]digits[.digits] with surrounding white space: the integer part is the code.
STATUS_CODE_PATTERN = r"^\s*([+-]?\d+)(\.\d+)?\s*$"

# A decimal or exponent literal such as 12, -3.5, .5, 2.0 or 1e2.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Accepted order-date shapes after trimming: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and
# the ISO form yyyy-MM-ddTHH:mm:ss with an optional Z or +hh:mm / -hh:mm offset.
INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?)?$"
)

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_code(c: Column | str) -> Column:
    """Integer part of a status text: '03' -> 3, ' 2.7 ' -> 2; junk, NULL and
    overflow -> NULL."""
    return F.regexp_extract(_col(c), STATUS_CODE_PATTERN, 1).try_cast("int")


def parse_number(c: Column | str) -> Column:
    """Trimmed decimal or exponent literal as a double; '1,234', 'abc', '1.2.3',
    'USD 12' and NULL -> NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_true(c: Column | str) -> Column:
    """True when the trimmed text equals 'true' ignoring case; NULL is false."""
    return F.coalesce(F.lower(F.trim(_col(c))) == F.lit("true"), F.lit(False))


def _instant_parts(c: Column | str):
    t = F.trim(_col(c))
    ok = t.rlike(INSTANT_PATTERN)
    y = F.substring(t, 1, 4).try_cast("int")
    mo = F.substring(t, 6, 2).try_cast("int")
    d = F.substring(t, 9, 2).try_cast("int")
    has_time = F.length(t) >= 19
    h = F.when(has_time, F.substring(t, 12, 2).try_cast("int")).otherwise(F.lit(0))
    mi = F.when(has_time, F.substring(t, 15, 2).try_cast("int")).otherwise(F.lit(0))
    s = F.when(has_time, F.substring(t, 18, 2).try_cast("int")).otherwise(F.lit(0))
    offset = F.substring(t, 20, 6)
    zone = F.when((offset == F.lit("")) | (offset == F.lit("Z")), F.lit("UTC")).otherwise(offset)
    # make_timestamp reads second 60 as the next minute; a written :60 is no time.
    ok = ok & (s < F.lit(60))
    return ok, y, mo, d, h, mi, s, zone


def order_instant(c: Column | str) -> Column:
    """The order instant as a timestamp.

    Forms without an offset are UTC wall-clock times, a date alone is midnight
    UTC, and an offset converts local clock time to UTC.  Other shapes and
    impossible dates such as 2023-02-30 give NULL.
    """
    ok, y, mo, d, h, mi, s, zone = _instant_parts(c)
    return F.when(ok, F.try_make_timestamp(y, mo, d, h, mi, s, zone))


def written_date(c: Column | str) -> Column:
    """The calendar date written at the start of the text, ignoring time and
    offset; NULL whenever :func:`order_instant` is NULL."""
    _, y, mo, d, h, mi, s, _ = _instant_parts(c)
    return F.when(order_instant(c).isNotNull(), F.try_make_timestamp_ntz(y, mo, d, h, mi, s).cast("date"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_day_text(ts: Column | str) -> Column:
    """UTC day of a timestamp as yyyy-MM-dd text."""
    return utc_date(ts).cast("string")


def utc_month_text(ts: Column | str) -> Column:
    """UTC month of a timestamp as yyyy-MM text."""
    return F.substring(utc_day_text(ts), 1, 7)


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing a timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def iso_week_year(d: Column | str) -> Column:
    """ISO week-based year of a date (2022-01-01 -> 2021)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO week number 1-53 of a date."""
    return F.weekofyear(_col(d))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    dd = _col(d)
    return F.date_sub(dd, (F.dayofweek(dd) + F.lit(5)) % F.lit(7))


def normalize_text(c: Column | str) -> Column:
    """Collapse every run of white space to one space, trim and lower-case."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


# ---------------------------------------------------------------------------
# DuckDB twins, used only by reference queries in tests.
# ---------------------------------------------------------------------------


def status_code_sql(c: str) -> str:
    return (
        f"TRY_CAST(NULLIF(regexp_extract({c}, '{STATUS_CODE_PATTERN}', 1), '') AS INTEGER)"
    )


def parse_number_sql(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '{NUMBER_PATTERN}') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)"
    )


def is_true_sql(c: str) -> str:
    return f"coalesce(lower(trim({c})) = 'true', false)"


def order_instant_sql(c: str) -> str:
    """UTC instant as a naive DuckDB TIMESTAMP."""
    t = f"trim({c})"
    local = (
        f"try_strptime(CASE WHEN length({t}) = 10 THEN {t} || ' 00:00:00' "
        f"ELSE replace(substr({t}, 1, 19), 'T', ' ') END, '%Y-%m-%d %H:%M:%S')"
    )
    off = f"substr({t}, 20, 6)"
    minutes = (
        f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(substr({off}, 5, 2) AS INTEGER)) END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '{INSTANT_PATTERN}') "
        f"THEN {local} - to_minutes({minutes}) END)"
    )


def written_date_sql(c: str) -> str:
    t = f"trim({c})"
    return (
        f"(CASE WHEN {order_instant_sql(c)} IS NOT NULL "
        f"THEN CAST(substr({t}, 1, 10) AS DATE) END)"
    )


def utc_day_text_sql(c: str) -> str:
    return f"strftime({order_instant_sql(c)}, '%Y-%m-%d')"


def normalize_text_sql(c: str) -> str:
    return f"lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"


def utc_date_sql(c: str) -> str:
    return f"CAST({order_instant_sql(c)} AS DATE)"


def kept_code_sql(c: str = "status") -> str:
    """The status code exists and is not the canceled code (2)."""
    return f"coalesce({status_code_sql(c)} <> 2, false)"


def latest_sql(table: str, key: str) -> str:
    """Each key's row with the greatest updated_at."""
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY updated_at DESC) = 1)")


# Calendar functions over text dates, as the marts use them -------------------

def format_day(c: Column | str) -> Column:
    """UTC day of the order instant as yyyy-MM-dd text."""
    return utc_day_text(order_instant(c))


def extract_year(c: Column | str) -> Column:
    """Calendar year of the written date (not the ISO week-year)."""
    return F.year(written_date(c))


def extract_month(c: Column | str) -> Column:
    """Month 1-12 of the written date."""
    return F.month(written_date(c))


def extract_iso_week(c: Column | str) -> Column:
    """ISO week 1-53 of the written date."""
    return iso_week(written_date(c))


def shift_months(d: Column | str, months: int) -> Column:
    """A date moved by whole calendar months, clamped to the month's end."""
    return F.add_months(_col(d), months)
