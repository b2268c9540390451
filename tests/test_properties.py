"""Properties: results do not depend on partitioning, and relational plans
stay in the JVM (no Python workers)."""

from __future__ import annotations

import pytest

from shipwise.plans import modelling as md
from shipwise.plans import operations as ops

RELATIONAL = [
    ops.state_metrics,
    ops.seller_metrics,
    ops.category_focus,
    ops.seller_stats_summary,
    ops.delay_histogram,
    md.feature_overview,
    md.late_rate_by_state_pair,
]


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_same_result_with_other_partitioning(spark, sf01, job):
    def rows():
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in job(spark, sf01).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_relational_plans_have_no_python(spark, sf01, job):
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
