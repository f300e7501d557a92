"""Dimension tables: keyed rows, grouped rows or a single row.

Dimension tables live in Parquet or behind JDBC. They are read as
DataFrames and joined, never collected, except when a table is known to be
one row (a set of limits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict | None = None) -> DataFrame:
    """A table (or a parenthesised query) from a JDBC database."""
    return spark.read.jdbc(url, table, properties=properties or {})


def keyed_rows(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the last by `order_col` wins (a map loaded from a table)."""
    others = [c for c in df.columns if c not in keys]
    last = F.max_by(F.struct(*others), F.col(order_col))
    return df.groupBy(*keys).agg(last.alias("_v")).select(*keys, "_v.*")


def grouped_rows(df: DataFrame, keys: list[str], values: list[str],
                 name: str = "items") -> DataFrame:
    """One row per key with its rows' values as a sorted list (a multimap)."""
    return df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(*values))).alias(name))


def single_row(df: DataFrame) -> dict:
    """The only row of a one-row table as a dict; fails if there are more rows."""
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, found {len(rows)}")
    return rows[0].asDict()
