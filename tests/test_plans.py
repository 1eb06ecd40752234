"""Physical plan checks: pruning and pushdown reach the scan, no Python runs per
row, and the counting jobs shuffle only their partial aggregates."""

import re

import pytest

from postpulse.plans import feed, leaderboards


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [leaderboards.topic_sentiment_leaderboard, leaderboards.hashtag_leaderboard,
                                   leaderboards.keyword_leaderboard, feed.topic_sentiment_from_feed])
def test_no_python_in_job_plans(spark, medium, query):
    plan = plan_of(query(spark, medium))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan)


def test_topic_sentiment_scan_is_pruned_and_filtered(spark, medium):
    plan = plan_of(leaderboards.topic_sentiment_leaderboard(spark, medium))
    scans = re.findall(r"FileScan parquet [^\n]*", plan)
    assert len(scans) == 1
    assert "ReadSchema: struct<lang:string,text:string>" in scans[0]
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scans[0]).group(1)
    assert "IsNotNull(text)" in pushed and "lang" in pushed


def test_job_shuffles_only_partial_counts(spark, medium):
    plan = plan_of(leaderboards.topic_sentiment_leaderboard(spark, medium))
    hashed = re.findall(r"Exchange hashpartitioning", plan)
    assert len(hashed) == 1
    assert "partial_count" in plan
    assert "Join" not in plan
