"""Comparing DataFrames with plain rows."""

import collections
import datetime as dt


def norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v
    return v


def rows_of(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_bag(got, expected, label=""):
    g, e = bag(got), bag(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"{label}: {sum(g.values())} rows vs {sum(e.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
