"""Plan shape: batch jobs stay in the JVM, push filters into the scan and never form Cartesian products."""

from __future__ import annotations

import os

import pytest

from eventlens.plans import  orders, pages, payments
from eventlens.sources import access_log
from eventlens.sources.tables import read_table

def requests(read):
    return access_log.parse_access_log(read("access_log"))


@pytest.fixture
def read(spark, data_dir):
    return lambda table: read_table(spark, os.path.join(data_dir, "sf0.001"), table)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_access_lines_are_parsed_once(spark, read):
    plan = _plan(pages.hot_pages_sql(spark, access_log.requests(read("access_log"))))
    assert plan.count("split(") == 1
