"""Physical plans: model tables are broadcast, no Python runs per row, scans are pruned."""

from __future__ import annotations

import pytest

from postpulse.plans import enrich, language, posts, trends


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [language.detect_language, enrich.enrich_posts])
def test_model_tables_are_broadcast(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("query", [trends.top_topics, posts.tag_cooccurrence, language.detect_language,
                                   enrich.enrich_posts, posts.author_activity])
def test_no_python_evaluation(spark, sf001, query):
    plan = plan_text(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(posts.geo_points(spark, sf001))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "geo" in read_schema and "text" not in read_schema and "author" not in read_schema


def test_top_k_partial_aggregation(spark, sf001):
    plan = plan_text(trends.top_topics(spark, sf001))
    assert "partial_count" in plan
