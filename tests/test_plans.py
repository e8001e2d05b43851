"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

from pricelake.operators.ordering import number_by_time
from pricelake.operators.series import diff_frame
from pricelake.plans import delivered


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def candles(spark):
    rows = [
        (code, dt.datetime(2025, 2, 3, h, m), 1.0 + m, 2.0, 0.5, 1.5 + h, 10.0, dt.date(2025, 2, 3))
        for code in ("A", "B", None) for h in (9, 10, 11) for m in (0, 30)
    ]
    return spark.createDataFrame(
        rows, "assetCode string, datetime timestamp_ntz, open double, high double, low double, "
              "close double, vol double, date date")


def test_diff_frame_has_no_join_and_no_unpartitioned_window(spark):
    plan = executed(diff_frame(candles(spark)))
    for forbidden in ("SortMergeJoin", "BroadcastHashJoin", "CartesianProduct", "BroadcastNestedLoopJoin",
                      "SinglePartition"):
        assert forbidden not in plan
    assert "Window" in plan


def test_positions_use_a_range_sort_and_a_small_broadcast(spark):
    df = spark.createDataFrame(
        [(f"A{i % 3}", dt.datetime(2025, 2, 3, 9, i % 60), float(i)) for i in range(200)],
        "assetCode string, datetime timestamp_ntz, price double")
    plan = executed(number_by_time(df))
    # the ranges were sorted and materialised once; positions only join the
    # one-row-per-range offsets onto them
    assert "ExistingRDD" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_parse_reads_only_the_cells_it_types(spark, test_data_dir):
    df = delivered.parsed_bulk_ticks(spark, str(test_data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "per" not in read_schema and "line_id" not in read_schema and "file_name" not in read_schema
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_line_audit_needs_no_shuffle(spark, test_data_dir):
    plan = executed(delivered.invalid_candle_lines(spark, str(test_data_dir / "sf0.001")))
    assert "Exchange" not in plan
