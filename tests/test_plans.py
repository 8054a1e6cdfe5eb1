"""Physical-plan checks: no Python UDFs, pushed-down filters, no outer joins in the clean fact."""

from churnscope.plans import cohorts, reports, rfm, segments
from churnscope.plans.export import wide_export
from churnscope.plans.fact import clean_order_fact
from churnscope.sources.schemas import TABLE_SCHEMAS
from churnscope.sources.tables import Tables, load_fact_tables, load_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_fact_uses_inner_joins_and_pushed_filters(spark, small_dir):
    plan = _plan(clean_order_fact(load_fact_tables(spark, small_dir)))
    assert "Outer" not in plan and "FullOuter" not in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_jobs_stay_in_the_jvm(spark, small_dir):
    fact = clean_order_fact(load_fact_tables(spark, small_dir))
    for df in (
        rfm.churn_labels(fact),
        segments.xyz_classes(fact),
        cohorts.cohort_counts(fact),
        reports.review_drivers(fact),
        reports.repeat_rate_by_weekday(fact),
    ):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    fact = clean_order_fact(load_fact_tables(spark, small_dir))
    plan = _plan(reports.orders_by_hour(fact))
    # Cleaning needs every column, but the review comment texts are never read.
    assert "review_comment_message" not in plan


def test_wide_export_rows_are_not_shuffled(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(wide_export(Tables(**{name: load_table(spark, small_dir, name) for name in TABLE_SCHEMAS})))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above = plan.split("Exchange")[0]
    assert "SortMergeJoin [order_id" in above and "Aggregate" in above
