"""Every report against its reference SQL, run by DuckDB over the same tables.

Rows are compared as multisets with exact decimals. For ordered reports the
sequence of sort keys must match too (rows that tie on every key may come in
any order). Run over the smallest scale factor and over the odd-rows tables
(NULLs, repeats, orphans, namesakes).
"""

from __future__ import annotations

import decimal
import math

import duckdb
import pytest

from shoplens.plans import estimates
from shoplens.schemas import TABLES


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    return v


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_estimates_within_bounds(spark, odd):
    """Approximate statistics against exact brute force over the same rows."""
    con = _duck(odd)
    exact = {b: (d, n) for b, d, n in con.sql(
        "SELECT branch_id, count(DISTINCT customer_id), count(*) FROM shop_transactions GROUP BY branch_id"
    ).fetchall()}
    got = estimates.distinct_customers_per_branch_job(spark, odd).collect()
    assert {r.branch_id for r in got} == set(exact)
    for r in got:
        d, n = exact[r.branch_id]
        assert r.sale_rows == n
        if d < 100:
            assert r.approx_customers == d
        else:
            assert abs(r.approx_customers - d) <= 0.05 * d
    amounts = {}
    for cat, amt in con.sql(
            "WITH p AS (SELECT product_id, category FROM (SELECT *, row_number() OVER (PARTITION BY product_id "
            "ORDER BY feed_date DESC, product_name DESC NULLS LAST, category DESC NULLS LAST, "
            "price DESC NULLS LAST) rn FROM shop_product_feed) WHERE rn = 1) "
            "SELECT p.category, s.total_amount FROM shop_transactions s JOIN p USING (product_id)").fetchall():
        amounts.setdefault(cat, [])
        if amt is not None:
            amounts[cat].append(amt)
    got = estimates.sale_amount_quantiles_job(spark, odd).collect()
    assert {r.category for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.category])
        n = len(values)
        assert r.n_amounts == n
        if n == 0:
            assert r.median_amount is None and r.p90_amount is None
            continue
        slack = max(1, int(0.01 * n))
        for value, q in ((r.median_amount, 0.5), (r.p90_amount, 0.9)):
            target = max(1, math.ceil(q * n))
            lo, hi = values[max(0, target - 1 - slack)], values[min(n - 1, target - 1 + slack)]
            assert lo <= value <= hi, (r.category, value, lo, hi)
