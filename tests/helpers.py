"""Comparison helpers for Spark results against DuckDB statements."""

import datetime
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df):
    return Counter(repr(tuple(norm(x) for x in r)) for r in df.collect())


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(repr(tuple(norm(x) for x in r)) for r in res.fetchall())


def assert_same(df, con, sql):
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (sorted(missing.elements())[:3], sorted(extra.elements())[:3])
