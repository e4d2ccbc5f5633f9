"""Run a job and its DuckDB cross-check SQL over the same Parquet folder and compare the rows.

Used by the tests; DuckDB sees each input as a view named after its table.
"""

from __future__ import annotations

import math
import os
import re

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = (
    "installations",
    "installation_years",
    "nuts_regions",
    "stat_cubes",
    "phaseout_factors",
    "map_selections",
    "comparisons",
    "drawn_areas",
    "search_terms",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between a job's rows and the expected rows, compared as multisets; empty if equal."""
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing or len(cols) != len(expected.columns):
        return [f"columns differ: job {cols}, expected {list(expected.columns)}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False, name=None)]
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != expected {len(exp)}")
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        if not _close(g, e, rel, abs_):
            problems.append(f"row differs:\n  job      {g}\n  expected {e}")
            if len(problems) > 5:
                break
    return problems
