"""Every job with reference SQL matches it on the landed test tables."""

from __future__ import annotations

import os

import pytest

from tidepool.plans import sales
from tests.reference import assert_same, duckdb_over

# (job, reference SQL) pairs; the SQL states what the job returns.
CASES = {
    "sales_lines_validated": (sales.sales_lines_validated, sales.SALES_LINES_VALIDATED_SQL),
    "avg_profit_per_month": (sales.avg_profit_per_month, sales.AVG_PROFIT_PER_MONTH_SQL),
    "profit_every_fifth_line": (sales.profit_every_fifth_line, sales.PROFIT_EVERY_FIFTH_LINE_SQL),
    "arrival_order_fold": (sales.arrival_order_fold, sales.ARRIVAL_ORDER_FOLD_SQL),
    "profit_by_arrival_window": (sales.profit_by_arrival_window,
                                 sales.PROFIT_BY_ARRIVAL_WINDOW_SQL),
    "month_profit_summary": (sales.month_profit_summary, sales.MONTH_PROFIT_SUMMARY_SQL),
    "profit_per_day_category": (sales.profit_per_day_category, sales.PROFIT_PER_DAY_CATEGORY_SQL),
    "sales_month_mismatch": (sales.sales_month_mismatch, sales.SALES_MONTH_MISMATCH_SQL),
}


def _cases():
    from tidepool.plans import readings as r, operations as o, chat as c, tweets as t
    from tidepool.plans import orders as od, kafka as k, catalog as cg
    found = dict(CASES)
    from tidepool.plans import posts as ps, statuses as st, corrections as co, delivery as de
    for mod in (r, o, c, t, od, k, cg, ps, st, co, de):
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if hasattr(mod, query):
                    found[query] = (getattr(mod, query), getattr(mod, name))
    return found


ALL = _cases()


@pytest.fixture(scope="module")
def con_small(small_dir):
    return duckdb_over(small_dir)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    """Small tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="module")
def con_odd(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", sorted(ALL))
def test_matches_reference_small(spark, small_dir, con_small, name):
    job, sql = ALL[name]
    assert_same(job(spark, small_dir), con_small, sql)


@pytest.mark.parametrize("name", sorted(ALL))
def test_matches_reference_odd(spark, odd_dir, con_odd, name):
    job, sql = ALL[name]
    assert_same(job(spark, odd_dir), con_odd, sql)
