"""Comparison of Spark results with DuckDB SQL stating them, over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["form_responses", "response_exports", "lot_discharge", "report_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return "None"
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        return repr(round(v, 6) + 0.0)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return "None"
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if hasattr(v, "tolist") and not isinstance(v, str):
        return repr([_cell(x) for x in v.tolist()])
    if isinstance(v, (list, tuple)):
        return repr([_cell(x) for x in v])
    if v is pd.NaT:
        return "None"
    try:
        if pd.isna(v):
            return "None"
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return str(v)


def rows_of(df: pd.DataFrame, date_columns: set[str] = frozenset()) -> list[tuple]:
    cols = list(df.columns)
    dates = [c in date_columns for c in cols]
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(
            _cell(rec[i].date() if dates[i] and isinstance(rec[i], pd.Timestamp) and not pd.isna(rec[i])
                  else rec[i])
            for i in range(len(cols))
        ))
    return out


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> int:
    """Spark result equals the SQL result: same columns and the same rows (as a multiset)."""
    date_columns = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    a = spark_df.toPandas()
    b = con.execute(sql).df()
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    ra, rb = rows_of(a, date_columns), rows_of(b, date_columns)
    if not ordered:
        ra, rb = sorted(ra), sorted(rb)
    if ra != rb:
        ca, cb = Counter(ra), Counter(rb)
        only_a = list((ca - cb).elements())[:5]
        only_b = list((cb - ca).elements())[:5]
        raise AssertionError(f"rows differ ({len(ra)} vs {len(rb)}): spark-only {only_a} sql-only {only_b}")
    return len(ra)
