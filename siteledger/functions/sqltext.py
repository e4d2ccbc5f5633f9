"""Helpers that compose the DuckDB cross-check SQL used to test the Spark jobs in tests.

The cross-check SQL is written independently of the DataFrame code (joins where the jobs use
``max_by``, plain windows where the jobs use the distributed ranking) so that agreement means
something.
"""

from __future__ import annotations


def rnd(expr: str, d: int) -> str:
    """Round half away from zero, the same rule as ``round_half_away``."""
    s = 10**d
    return f"(sign(({expr})::DOUBLE) * floor(abs(({expr})::DOUBLE) * {s} + 0.5) / {s} + 0.0)"


def mt(expr: str) -> str:
    return f"(({expr})::DOUBLE / 1e6)"


def pct(num: str, den: str) -> str:
    """100 * num / den, NULL on a NULL or zero denominator."""
    return f"(100.0 * ({num})::DOUBLE / NULLIF(({den})::DOUBLE, 0))"


def ratio(num: str, den: str) -> str:
    return f"(({num})::DOUBLE / NULLIF(({den})::DOUBLE, 0))"


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n" + body
