"""Physical plans: no Python evaluation, pushed-down scans, one parse per message."""

from auditlens.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(job, spark, data_dir):
    """What a job computes, before it is appended to its table."""
    return job.__wrapped__(spark, data_dir)


def test_rules_run_without_python(spark, small_dir):
    for job in (jobs.hourly_login_failures, jobs.excessive_reads, jobs.departed_staff_login, jobs.large_read):
        plan = _plan(_rows(job, spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_archive_month_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(jobs.archive_month_scan(spark, small_dir, month="202610"))
    assert "StringStartsWith(row_key,202610)" in plan


def test_feed_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(_rows(jobs.large_read, spark, small_dir))
    assert "ReadSchema: struct<msg_id:bigint,arrival_time:timestamp,value:string>" in plan


def test_json_parsed_once_per_message(spark, small_dir):
    plan = _rows(jobs.off_hours_login, spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("json_tuple(origin_content") == 1


def test_counting_rules_parse_once(spark, small_dir):
    """The messages are parsed for the written rows; counting and the final join only read these."""
    for job in (jobs.daily_login_failures, jobs.hourly_login_failures, jobs.excessive_reads):
        assert "json_tuple" not in _rows(job, spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()


def test_busy_accounts_can_be_split(spark, small_dir):
    """Nothing after the join with the directory or watchlist needs the rows of a user together."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.departed_staff_login, jobs.key_object_authorization, jobs.system_account_change):
            after_join = _plan(_rows(job, spark, small_dir)).split("SortMergeJoin")[0]
            assert "Aggregate" not in after_join and "Window" not in after_join
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
