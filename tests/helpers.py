import datetime
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["patients", "payers", "encounters", "procedures", "organizations", "encounter_files"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetch_df()


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, float, decimal.Decimal, np.integer, np.floating)):
        if isinstance(v, (float, np.floating)) and math.isnan(v):
            return None
        return f"{float(v):.6f}"
    if isinstance(v, (datetime.datetime, datetime.date, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    return str(v)


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    df = df.astype(object).copy()
    df.columns = [c.lower() for c in df.columns]
    for c in df.columns:
        df[c] = df[c].map(_value)
    return df.sort_values(list(df.columns), key=lambda s: s.fillna("\x00")).reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame):
    got = normalized(spark_df.toPandas())
    want = normalized(expected)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    pd.testing.assert_frame_equal(got, want)
