"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from quoteflow.functions.numeric import ratio, to_price
from quoteflow.functions.times import (
    LOCAL_OFFSET_MS,
    archive_time_text,
    local_date,
    local_millis,
    local_time_of_day_ms,
    parse_time,
    session_bounds,
    trade_time,
)

__all__ = [
    "LOCAL_OFFSET_MS", "archive_time_text", "local_date", "local_millis",
    "local_time_of_day_ms", "parse_time", "ratio", "session_bounds", "to_price", "trade_time",
]
