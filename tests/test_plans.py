"""Plan checks: the headline jobs run in the JVM, read only the columns they need
and push shard filters into the scan."""

from tracewright.plans import hygiene, machines, scheduling, usage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_headline_plans(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (scheduling.eviction_rate_evicted_only(spark, root),
               scheduling.kill_evict_event_rate_as_coded(spark, root),
               scheduling.task_class_distribution_as_coded(spark, root),
               usage.failed_task_resource_loss_as_coded(spark, root),
               machines.machine_cpu_distribution(spark, root)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_eviction_scan_reads_two_columns(spark, data_dir):
    plan = _plan(scheduling.kill_evict_event_rate_as_coded(spark, f"{data_dir}/sf0.001"))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert read.strip() == "ReadSchema: struct<event_type:int,scheduling_class:int>"


def test_shard_range_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(hygiene.task_event_pruned_read(spark, f"{data_dir}/sf0.001"))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "shard" in pushed
