"""Row-set comparison of a Spark result with a pandas frame, tolerant on floats."""

import math

import pandas as pd


def _plain(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns):
    return [tuple(_plain(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, bool) else int(v))) for v in row)


def _same(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, sort_by=None):
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    order = list(sort_by) if sort_by else cols
    idx = [cols.index(c) for c in order]
    a = sorted(rows_of(actual, cols), key=lambda r: _key([r[i] for i in idx]))
    b = sorted(rows_of(expected, cols), key=lambda r: _key([r[i] for i in idx]))
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            assert _same(x, y, rel), f"column {c}: {x!r} != {y!r}\n row {ra}\n expected {rb}"
