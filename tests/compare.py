"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ["channels", "videos", "video_snapshots", "channel_snapshots", "api_responses",
          "channel_requests", "browse_requests", "api_keys", "api_attempt_keys"]


def data_root(scale: str) -> str:
    """Folder of the tables at ``scale`` (sf0.001, sf0.01, sf0.1 or odd) below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def compare(spark_df, root: str, sql: str, columns: list[str] | None = None) -> tuple[bool, str]:
    """True when the Spark frame and the SQL give the same rows (order ignored)."""
    left = spark_frame(spark_df)
    right = duckdb_frame(root, sql)
    cols = columns or list(left.columns)
    missing = [c for c in cols if c not in right.columns]
    if missing:
        return False, f"SQL lacks columns {missing}"
    a, b = normalized_rows(left, cols), normalized_rows(right, cols)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a, only_b = list(sa - sb)[:3], list(sb - sa)[:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark {only_a}; only sql {only_b}"
