"""Compare a Spark result with a DuckDB result of the reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from string import Template

import duckdb
import pandas as pd

from lexicode.schemas import DECLARED

RUN_TS_SQL = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in DECLARED:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(con, sql: str) -> pd.DataFrame:
    return con.execute(Template(sql).substitute(run_ts=RUN_TS_SQL)).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pd.notna(pdf[list(columns)]), None)
    out = [tuple(_norm_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, columns=None) -> int:
    """Assert equal multisets of rows; returns the row count."""
    got = spark_df.toPandas()
    if columns is None:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
        columns = list(got.columns)
    a, b = _rows(got, columns), _rows(expected, columns)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs sql {len(b)}\nonly spark: {only_a}\nonly sql: {only_b}"
        )
    return len(a)
