"""Each batch query against its reference SQL, run by DuckDB over the same tables."""

import duckdb
import pandas as pd
import pytest
from clickrank.plans import profiles as P


def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("behavior_log", "behavior_lines", "topic_records", "events"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def canon(df: pd.DataFrame, cols) -> list:
    def norm(v):
        if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA:
            return None
        if isinstance(v, float):
            return round(v, 9)
        if hasattr(v, "item"):
            return v.item()
        return v

    rows = [tuple(norm(v) for v in r) for r in df[cols].astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    cols = list(expected.columns)
    assert sorted(got.columns) == sorted(cols)
    assert len(got) == len(expected)
    assert canon(got, cols) == canon(expected, cols)


def test_view_bursts_matches_sql(spark, odd):
    assert_same(P.run_view_bursts(spark, odd, threshold=2), duck(odd).sql(P.view_bursts_sql(2)).df())


def test_small_sessions_chunks_merge_across_chunks(spark, sf01):
    # A chunk much shorter than the gap forces sessions to be stitched across chunks.
    assert_same(P.run_user_sessions(spark, sf01, chunk_s=600), duck(sf01).sql(P.USER_SESSIONS_SQL).df())
