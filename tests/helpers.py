"""Helpers for building small made-up logs for tests and comparing results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pitboss.model import DEALT_CARDS, WAGERS

T0 = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)
LOGS = ["dealt_cards", "wagers", "wager_shoes", "floor_tables", "feed_messages", "player_updates", "case_reviews"]


def cards_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Made-up cards from (seq, face) or (seq, face, table_id) tuples; other columns filled in."""
    out = []
    for r in rows:
        seq, face = r[0], r[1]
        table = r[2] if len(r) > 2 else 1
        t = T0 + dt.timedelta(seconds=seq)
        out.append((seq, table, 1, face, t, t, "shoe-scan"))
    return spark.createDataFrame(out, DEALT_CARDS)


def wagers_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Made-up wagers from (wager_id, seq, player_id, amount) or (..., table_id) tuples."""
    out = []
    for r in rows:
        wid, seq, player, amount = r[:4]
        table = r[4] if len(r) > 4 else 1
        t = T0 + dt.timedelta(seconds=seq)
        out.append((wid, table, 1, seq, player, amount, t, t))
    return spark.createDataFrame(out, WAGERS)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per log of ``sf_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LOGS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted(
        (tuple(_norm_value(x) for x in r) for r in df.collect()), key=lambda t: repr(t)
    )


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm_value(x) for x in r) for r in cur.fetchall()), key=lambda t: repr(t))
    return cols, rows
