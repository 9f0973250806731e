"""Physical plans: pruning, no Python evaluation, expected exchanges."""

import os
import re

from logweave.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small_tables):
    df = queries.bytes_by_url(spark, small_tables)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<file_path:string,line_no:bigint,line:string>" in \
        df._jdf.queryExecution().explainString(
            df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    # Exchanges: the spread of a one-split scan, line de-duplication and the url sum.
    assert plan.count("Exchange hashpartitioning") == 2


def test_no_python_in_any_batch_plan(spark, small_tables):
    for name in ["read_proxy_log", "read_web_log", "read_flow_log", "client_bytes_join",
                 "bytes_by_url_with_headers", "client_sessions", "bad_line_report"]:
        plan = _plan(getattr(queries, name)(spark, small_tables))
        assert "EvalPython" not in plan, name


def test_header_layouts_do_not_shuffle_lines_by_file(spark, data_root):
    df = queries.bytes_by_url_with_headers(spark, os.path.join(data_root, "sf0.1"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The per-file layout ranges are small: AQE broadcasts them instead of
    # repartitioning every data line by file_path.
    assert "BroadcastHashJoin" in plan
    assert "LeftOuter" in plan


def test_delivery_report_shuffles_no_line_text(spark, small_tables):
    plan = _plan(queries.bad_line_report(spark, small_tables))
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)
    assert keys and not any(re.search(r"\bline#", k) for k in keys)


def test_sessions_never_window_over_a_whole_client(spark, small_tables):
    df = queries.client_sessions(spark, small_tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "MergingSessions" not in plan
    assert "hashpartitioning(client" in plan and "__bucket" in plan
