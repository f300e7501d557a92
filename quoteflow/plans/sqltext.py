"""Text builders for the DuckDB queries that state each job's result in SQL.

These queries run over the stored tables registered as views under
their own names. Exact ratios use integer arithmetic on HUGEINT, because
DuckDB divides decimals as doubles.
"""

from __future__ import annotations

OFFSET_MS = 28_800_000


def ratio_sql(a: str, b: str, unit: int = 10_000, scale: int = 2, precision: int = 18) -> str:
    """a / b rounded half away from zero; null when b is 0 or null.

    `unit` is 10 to the largest scale of a and b, so that a * unit and b * unit
    are whole numbers.
    """
    ai = f"abs(CAST(({a}) * {unit} AS HUGEINT))"
    bi = f"abs(CAST(({b}) * {unit} AS HUGEINT))"
    m = 10 ** scale
    q = f"(({2 * m} * {ai} + {bi}) // (2 * {bi}))"
    sign = f"(CASE WHEN (({a}) < 0) <> (({b}) < 0) THEN -1 ELSE 1 END)"
    return (f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN NULL ELSE "
            f"CAST(CAST({sign} * {q} AS DECIMAL(38,0)) * {1 / m:.{scale}f} "
            f"AS DECIMAL({precision},{scale})) END)")


def ts_of_ms(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


def local_date_of_ms(ms: str) -> str:
    return f"CAST(make_timestamp((({ms}) + {OFFSET_MS}) * 1000) AS DATE)"


def epoch_ms(ts: str) -> str:
    return f"epoch_ms({ts})"


def trade_time_of_ms(ms: str) -> str:
    return f"CAST(strftime(make_timestamp((({ms}) + {OFFSET_MS}) * 1000), '%Y%m%d%H%M%S') AS BIGINT)"


def window_start_ms(ms: str, width_ms: int) -> str:
    return f"(({ms}) - (({ms}) % {width_ms}))"
