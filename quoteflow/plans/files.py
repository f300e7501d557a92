"""Jobs over stored snapshot text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.plans.sqltext import ratio_sql
from quoteflow.sources import snapshot_text as ST
from quoteflow.sources.tables import read_table


def read_snapshot_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.parse_snapshot_lines(read_table(spark, data_dir, "snapshot_lines"))


def snapshot_line_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot lines set aside because they are empty or lack 13 fields."""
    return ST.quarantined_lines(read_table(spark, data_dir, "snapshot_lines"))


def snapshot_file_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.snapshot_file_metrics(read_table(spark, data_dir, "snapshot_lines"))


# ---------------------------------------------------------------------------
# The results of the jobs above stated in SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

_F = "trim(f[{i}], ' ' || chr(9))"
_SPLIT = """
SELECT file_name, line_no, string_split(line, '|') AS f FROM snapshot_lines
WHERE trim(line, ' ' || chr(9)) <> '' AND len(string_split(line, '|')) = 13
"""


def _f(i: int) -> str:
    return _F.format(i=i)


_TIME = f"""(CASE WHEN regexp_full_match({_f(13)}, '\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}') THEN
  CAST(epoch_ms(CAST(strptime(regexp_extract(file_name, '(\\d{{8}})', 1), '%Y%m%d') AS TIMESTAMP))
       + CAST(substr({_f(13)}, 1, 2) AS BIGINT) * 3600000 + CAST(substr({_f(13)}, 4, 2) AS BIGINT) * 60000
       + CAST(substr({_f(13)}, 7, 2) AS BIGINT) * 1000 + CAST(substr({_f(13)}, 10, 3) AS BIGINT)
       - 28800000 AS BIGINT) END)"""

READ_SNAPSHOT_TEXT_SQL = f"""
SELECT file_name, line_no, {_f(1)} AS md_stream_id, {_f(2)} AS security_id, {_f(3)} AS symbol,
       TRY_CAST({_f(4)} AS BIGINT) AS trade_volume,
       CAST(trunc(TRY_CAST({_f(5)} AS DECIMAL(38,10))) AS BIGINT) AS total_value_traded,
       TRY_CAST({_f(6)} AS DOUBLE) AS pre_close_px, TRY_CAST({_f(7)} AS DOUBLE) AS open_price,
       TRY_CAST({_f(8)} AS DOUBLE) AS high_price, TRY_CAST({_f(9)} AS DOUBLE) AS low_price,
       TRY_CAST({_f(10)} AS DOUBLE) AS trade_price, TRY_CAST({_f(11)} AS DOUBLE) AS close_px,
       {_f(12)} AS trading_phase_code, {_TIME} AS quote_time
FROM ({_SPLIT}) s
"""

_D = "TRY_CAST({x} AS DECIMAL(24,8))"


def _d(i: int) -> str:
    return _D.format(x=_f(i))


SNAPSHOT_FILE_METRICS_SQL = f"""
SELECT file_name, line_no, security_id, symbol,
       CAST(tp - pc AS DECIMAL(18,4)) AS updown,
       {ratio_sql('tp - pc', 'pc', unit=100_000_000)} AS increase,
       {ratio_sql('hp - lp', 'pc', unit=100_000_000)} AS amplitude,
       CASE WHEN vol = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE {ratio_sql('amt', 'vol', unit=1)} END
         AS avg_price
FROM (SELECT file_name, line_no, {_f(2)} AS security_id, {_f(3)} AS symbol,
             {_d(10)} AS tp, {_d(6)} AS pc, {_d(8)} AS hp, {_d(9)} AS lp,
             TRY_CAST({_f(4)} AS BIGINT) AS vol,
             CAST(trunc(TRY_CAST({_f(5)} AS DECIMAL(38,10))) AS BIGINT) AS amt,
             TRY_CAST({_f(10)} AS DOUBLE) AS tpd, TRY_CAST({_f(9)} AS DOUBLE) AS lpd,
             TRY_CAST({_f(8)} AS DOUBLE) AS hpd, TRY_CAST({_f(7)} AS DOUBLE) AS opd
      FROM ({_SPLIT}) s) x
WHERE tpd IS NOT NULL AND tpd <> 0 AND hpd IS NOT NULL AND hpd <> 0 AND lpd IS NOT NULL
  AND lpd <> 0 AND opd IS NOT NULL AND opd <> 0
"""

SNAPSHOT_LINE_QUARANTINE_SQL = """
SELECT file_name, line_no, line FROM snapshot_lines
WHERE trim(line, ' ' || chr(9)) = '' OR len(string_split(line, '|')) <> 13
"""
