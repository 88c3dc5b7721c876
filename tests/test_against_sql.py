"""Every job with reference SQL returns what the SQL states, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import SQL_DIRS, assert_matches_sql, duck, reference_sql
from tillroll import jobs

NAMES = sorted(p.stem for d in SQL_DIRS if d.is_dir() for p in d.glob("*.sql"))
ORDERED = {"monthly_sales_analysis", "monthly_sales_counts", "yearly_sales_analysis",
           "revenue_period_comparison", "publish_feed_messages"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return data_dir / request.param


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, str(folder))
    assert_matches_sql(df, con, reference_sql(name), ordered=name in ORDERED)
