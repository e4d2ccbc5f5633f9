"""Jobs without an exact SQL statement, checked against brute force or against other jobs."""

import bisect
import json
import math
import os

import pytest
from siteledger.plans import queries as Q


@pytest.fixture(scope="module")
def base(root):
    return os.path.join(root, "sf0.01")


def test_yearly_status_moves_site_years_once(spark, base):
    plan = Q.yearly_status(spark, base)._jdf.queryExecution().executedPlan().toString()
    # Site-years are many times the sites: they are neither joined back to their ranks nor dealt by site again.
    assert "SortMergeJoin" not in plan and "hashpartitioning(installation_id" not in plan


@pytest.mark.parametrize("name", ["classify_sites"])
def test_results_do_not_depend_on_partition_count(spark, root, name):
    base = os.path.join(root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(getattr(Q, name)(spark, base).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(getattr(Q, name)(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many and few
