"""Physical-plan properties that the jobs rely on at scale."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from support import data_root
from rategraph.plans import graph as graph_jobs
from rategraph.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_filter_and_columns_reach_the_scan(spark):
    base, _ = graph_jobs.base_and_later_edges(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_of(base)
    assert "PushedFilters: [IsNotNull(batch), EqualTo(batch,0)]" in plan
    counted = read_table(spark, os.path.join(data_root(), "sf0.001"), "kv_requests").select(F.size("keys"))
    assert "ReadSchema: struct<keys:array<string>>" in plan_of(counted)


def test_size_bounds_from_raw_tables_are_upper_bounds(spark):
    from rategraph.plans.kv import position_bound
    from rategraph.sources.kv import accepted_requests, explode_accepted

    for scale in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root(), scale)
        requests = read_table(spark, data_dir, "kv_requests")
        assert position_bound(requests) >= explode_accepted(accepted_requests(requests)).count()
