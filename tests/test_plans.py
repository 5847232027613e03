"""Plan checks: built-in table jobs stay on the JVM and never funnel rows into one partition."""

import pytest

from rollframe.plans import sales, trips, warehouse, words

JOBS = [
    sales.sales_running_avg_by_product, sales.sales_month_rolling_aggregates, sales.sales_month_summary_final,
    trips.cab_trip_running_stats, trips.trips_first_per_destination, words.word_count_running,
    words.word_count_totals, warehouse.lineitem_running_avg_by_part, warehouse.events_rolling_value_by_user,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
@pytest.mark.parametrize("rows_per_bucket", [None, 500])
def test_no_python_and_no_single_partition(spark, sf0001, job, rows_per_bucket):
    import inspect

    if rows_per_bucket and "rows_per_bucket" not in inspect.signature(job).parameters:
        pytest.skip("no bucketed form")
    df = job(spark, sf0001) if rows_per_bucket is None else job(spark, sf0001, rows_per_bucket=rows_per_bucket)
    plan = plan_of(df)
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(sales.sales_month_summary_final(spark, sf0001))
    assert "ReadSchema: struct<line_id:bigint,received_at:timestamp_ntz,line:string>" in plan or (
        "source" not in plan.split("ReadSchema")[1].split("\n")[0]
    )
