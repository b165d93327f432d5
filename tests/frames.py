"""Helpers to compare a Spark result with the result of independent DuckDB SQL."""

import math
import os

import duckdb
import numpy as np

TABLES = ["series_wide", "series_labels", "sax_sentences", "sax_word_grid", "prediction_files", "readings",
          "devices", "search_scores", "encode_configs", "query_shapes"]


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall(), [d[0] for d in con.sql(sql).description]


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_equal(spark_rows, duck_rows, digits=6):
    """Multiset equality after rounding floats (NaN equals NaN)."""
    a = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in duck_rows), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"only spark: {list(sa - sb)[:3]} only duckdb: {list(sb - sa)[:3]} sizes {len(a)} {len(b)}"
