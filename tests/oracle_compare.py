"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["bids", "bid_uploads", "train_bidders", "test_bidders", "bag_votes", "network_bids"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _is_float(v):
    return isinstance(v, float)


def _key(row):
    return tuple("\x00" if v is None else (f"{v:.6g}" if _is_float(v) else str(v)) for v in row)


def _split(row):
    return tuple(v for v in row if not _is_float(v))


def same_rows(spark_rows, duck_rows, rel=1e-9):
    """Multiset equality; floats compared with a relative tolerance."""
    if len(spark_rows) != len(duck_rows):
        return False, f"row counts {len(spark_rows)} != {len(duck_rows)}"
    a = sorted((tuple(r) for r in spark_rows), key=lambda r: (_key(_split(r)), _key(r)))
    b = sorted((tuple(r) for r in duck_rows), key=lambda r: (_key(_split(r)), _key(r)))
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if u is None or v is None:
                if u is not v:
                    return False, f"{x} != {y}"
            elif _is_float(u) or _is_float(v):
                u, v = float(u), float(v)
                if math.isnan(u) and math.isnan(v):
                    continue
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-12):
                    return False, f"{x} != {y}"
            elif hasattr(u, "__len__") and not isinstance(u, str):
                if list(u) != list(v):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
