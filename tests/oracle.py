"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duck(root: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


DUCK_TO_SPARK = {"TIMESTAMP": "timestamp_ntz", "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string",
                 "BOOLEAN": "boolean", "FLOAT": "float", "DOUBLE[]": "array<double>",
                 "INTEGER[]": "array<int>", "VARCHAR[]": "array<string>", "FLOAT[]": "array<float>"}


def assert_matches_sql(df, sql: str, root: str, rel: float = 1e-9, ordered: bool = False):
    con = duck(root)
    expected_types = [(r[0], DUCK_TO_SPARK.get(r[1], r[1])) for r in con.execute(f"DESCRIBE {sql}").fetchall()]
    assert df.dtypes == expected_types, (df.dtypes, expected_types)
    expected = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    expected_cols = [d[0] for d in con.description]
    got = rows_of_spark(df)
    assert df.columns == expected_cols, (df.columns, expected_cols)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=lambda r: repr(r))
        expected = sorted(expected, key=lambda r: repr(r))
    for g, e in zip(got, expected):
        assert _close(g, e, rel), (g, e)
