"""Exchange-local time arithmetic.

The exchanges keep local time UTC+8 with no daylight saving. All local
quantities are computed from epoch milliseconds with integer arithmetic, so
results never depend on the Spark session's time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _idiv(a: Column, b: int) -> Column:
    """Floor division of a long column by a positive constant, exactly."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def local_millis(ts) -> Column:
    """Local wall-clock milliseconds since the epoch of an instant."""
    return F.unix_millis(_col(ts)) + F.lit(LOCAL_OFFSET_MS)


def local_time_of_day_ms(ts) -> Column:
    """Milliseconds since local midnight."""
    return F.pmod(local_millis(ts), F.lit(DAY_MS))


def local_date(ts) -> Column:
    """The local calendar date of an instant."""
    return F.date_from_unix_date(_idiv(local_millis(ts), DAY_MS).cast("int"))


def trade_time(ts) -> Column:
    """Local time as the number yyyyMMddHHmmss."""
    d = local_date(ts)
    sec = _idiv(local_time_of_day_ms(ts), 1000)
    hh = _idiv(sec, 3600)
    mm = _idiv(F.pmod(sec, F.lit(3600)), 60)
    ss = F.pmod(sec, F.lit(60))
    return (F.year(d).cast("long") * 10_000_000_000 + F.month(d).cast("long") * 100_000_000
            + F.dayofmonth(d).cast("long") * 1_000_000 + hh * 10_000 + mm * 100 + ss)


def archive_time_text(ts) -> Column:
    """Local 'yyyy-MM-dd HH:mm:ss.f', f being the milliseconds without trailing zeros."""
    tod = local_time_of_day_ms(ts)
    sec = _idiv(tod, 1000)
    frac = F.regexp_replace(F.lpad(F.pmod(tod, F.lit(1000)).cast("string"), 3, "0"), "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.format_string(
        "%s %02d:%02d:%02d.%s", F.date_format(local_date(ts), "yyyy-MM-dd"),
        _idiv(sec, 3600), _idiv(F.pmod(sec, F.lit(3600)), 60), F.pmod(sec, F.lit(60)), frac)


def parse_time(text, fmt: str) -> Column:
    """Local date-time text in `fmt` to an instant; null when it does not parse.

    The exchanges' offset is parsed along with the text, so the session's
    time zone plays no part.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +08:00")), F.lit(f"{fmt} XXX"))


def local_clock_ms(hhmm: str) -> int:
    """'HH:mm' or 'HH:mm:ss.SSS' as milliseconds since local midnight."""
    parts = hhmm.split(":")
    h, m = int(parts[0]), int(parts[1])
    s = float(parts[2]) if len(parts) > 2 else 0.0
    return int(round((h * 3600 + m * 60 + s) * 1000))


def local_days_ms(start: str, end: str) -> tuple[int, int]:
    """First and last epoch millisecond of the local days from `start` to `end` (yyyy-MM-dd), both included."""
    first, last = [dt.date.fromisoformat(day).toordinal() - dt.date(1970, 1, 1).toordinal() for day in (start, end)]
    return first * DAY_MS - LOCAL_OFFSET_MS, (last + 1) * DAY_MS - LOCAL_OFFSET_MS - 1


def session_bounds(date_col, open_hhmm: str = "09:30", close_hhmm: str = "15:00"):
    """The session's open and close instants on a local date."""
    day_ms = F.unix_date(_col(date_col)).cast("long") * F.lit(DAY_MS) - F.lit(LOCAL_OFFSET_MS)
    return (F.timestamp_millis(day_ms + F.lit(local_clock_ms(open_hhmm))),
            F.timestamp_millis(day_ms + F.lit(local_clock_ms(close_hhmm))))
