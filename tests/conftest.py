"""Shared fixtures: one local Spark session, the table folders and a DuckDB connection
over the same tables, plus a comparison of results that ignores row order."""

import math
import os

import duckdb
import pytest

from cellscope.session import local_session

TABLES = ("formula_cells", "workbook_meta", "workbook_process_map", "meta_files")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="cellscope-tests")
    yield session
    session.stop()


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def same_value(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, ordered: bool = False, rel: float = 1e-9):
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w) and all(same_value(x, y, rel) for x, y in zip(g, w)), \
            f"row {i}: {g} != expected {w}"


def assert_matches_sql(df, tables_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9):
    """The DataFrame has the SQL result's column names and the same rows."""
    names, want = sql_rows(tables_dir, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, want, ordered, rel)
