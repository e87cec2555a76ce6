"""Physical plan checks: pushdown, pruning, no Python evaluation, bounded shuffles."""

from clickcredit.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_reach_the_scan(spark, data_root):
    plan = _plan(batch.clean_purchases(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(billingCost), GreaterThanOrEqual(billingCost,0.0)]" in plan
    plan = _plan(batch.clean_clickstream(spark, f"{data_root}/sf0.001"))
    assert "IsNotNull(eventType)" in plan and "GreaterThan(eventTime" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = _plan(batch.clean_clickstream(spark, folder))
    assert "ReadSchema: struct<userId:string,eventId:string,eventType:string,eventTime:timestamp,attributes:string>" in plan
    plan = _plan(batch.top_campaigns(spark, folder))
    assert "ReadSchema: struct<purchaseId:string,billingCost:double,isConfirmed:boolean>" in plan
    plan = _plan(batch.duplicate_purchase_ids(spark, folder))
    assert "ReadSchema: struct<purchaseId:string,billingCost:double,isConfirmed:boolean>" in plan


def test_no_python_evaluation_in_session_jobs(spark, data_root):
    for job in (batch.purchase_attribution, batch.purchase_attribution_strict, batch.top_channels):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_top_k_is_a_per_task_limit(spark, data_root):
    plan = _plan(batch.top_campaigns(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_session_windows_read_chunks_without_a_shuffle(spark, data_root):
    import re

    for job in (batch.session_labels, batch.sessionize_strict):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "Bucketed: true" in plan
        assert not re.search(r"Exchange hashpartitioning\((bucketKey|chunk)#\d+L?, userId", plan)
