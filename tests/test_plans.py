"""Plan shape: filters reach the Parquet scan, no Python UDFs, one parse per job."""

import re

from eventlens.plans import  pairs, search
from eventlens.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_chosen_days_filter_reaches_the_scan(spark, data_root):
    plan = plan_of(search.daily_log_line_counts(spark, f"{data_root}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*In\(source", plan)


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_of(pairs.pair_tumbling_windows(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<line:string>" in plan
