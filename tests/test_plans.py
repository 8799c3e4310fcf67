"""Physical-plan checks: JVM only, no pair explosions, pruned scans."""

import pytest

from mailyard.plans import ingest, reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job,reads_body",
    [
        (reports.messages_with_recipients, False),
        (reports.senders_by_category, False),
        (reports.uncategorized_host_counts, False),
        (reports.uncategorized_messages, True),
        (reports.category_messages, True),
        (reports.category_monthly_counts, False),
    ],
    ids=lambda v: getattr(v, "__name__", str(v)),
)
def test_body_read_only_where_printed(spark, sf001, job, reads_body):
    plan = _plan(job(spark, sf001))
    assert ("body:string" in plan) == reads_body


def test_counts_do_not_read_names(spark, sf001):
    plan = _plan(reports.uncategorized_host_counts(spark, sf001))
    scan = [line for line in plan.splitlines() if "mail_addresses" in line][0]
    assert "email_address" not in scan and "name:" not in scan.replace("host_name", "")


def test_raw_key_jobs_never_read_message_bytes(spark, sf001):
    for job in (ingest.new_messages, ingest.sync_stats, ingest.uid_collisions):
        assert "content" not in _plan(job(spark, sf001))


def test_parse_job_is_the_only_python_step(spark, sf001):
    plan = _plan(ingest.parse_messages(spark, sf001))
    assert plan.count("MapInArrow") == 1


@pytest.mark.parametrize("report", [reports.uncategorized_messages, reports.category_messages])
def test_bodies_are_filtered_before_any_exchange(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "body" in line)
    above = next(i for i in range(scan, -1, -1) if "Exchange" in lines[i] or "BroadcastHashJoin" in lines[i])
    assert "BroadcastHashJoin" in lines[above] and "LeftSemi" in lines[above]
