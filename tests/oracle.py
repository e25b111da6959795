"""Row-for-row comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import re

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ride_events", "ride_messages", "ride_files", "text_lines", "documents", "events")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        if re.search(rf"\bFROM {t}\b", sql, re.IGNORECASE):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _cell(x, kind: str):
    if x is None or x is pd.NaT or x is pd.NA:
        return None
    if kind == "int" and isinstance(x, (float, np.floating, np.integer, int)):
        return None if math.isnan(x) else int(x)
    if isinstance(x, pd.Timestamp):
        return int(x.tz_localize("UTC").value if x.tzinfo is None else x.value) // 1000
    if isinstance(x, (float, np.floating)):
        if math.isnan(x):
            return "NaN"
        return str(np.float32(x)) if kind == "float" else repr(float(x))
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x).hex()
    if isinstance(x, (np.bool_, bool)):
        return bool(x)
    if isinstance(x, (np.integer, int)):
        return int(x)
    return str(x)


def normalize(df: pd.DataFrame, kinds: dict[str, str]) -> list[tuple]:
    cols = list(df.columns)
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_cell(v, kinds.get(c, "")) for c, v in zip(cols, rec)))
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, sql: str, data_dir: str) -> int:
    """Assert that the Spark result and the SQL hold the same multiset of rows; return the count."""
    kinds = {}
    for f in spark_df.schema.fields:
        t = f.dataType.typeName()
        kinds[f.name] = "float" if t == "float" else ("int" if t in ("byte", "short", "integer", "long") else t)
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalize(got, kinds), normalize(want, kinds)
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(f"{len(g)} vs {len(w)} rows; only in spark {sorted(gs - ws, key=str)[:5]}; "
                             f"only in sql {sorted(ws - gs, key=str)[:5]}")
    return len(g)
