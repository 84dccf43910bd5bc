"""The nightly store refresh over made-up landing files, and the records that publishing runs leave."""

from __future__ import annotations

import json

import pytest

from clickrank.plans.raw_reports import run_area_report, run_category_report
from clickrank.session import work_path
from clickrank.sinks import store
from clickrank.sinks.nightly import StoreRefresh
from clickrank.sources.event_lines import InvalidLineError

LINES = "file_name string, line_no long, line string"


def event(kind: str, category: str, area: str, product: str) -> str:
    return json.dumps({"event_type": kind, "category_id": category, "address_name": area, "product_id": product})


def cells(job: StoreRefresh, table: str) -> dict:
    return {(row["row_key"], row["qualifier"]): row["value"] for row in job.table(table).collect()}


def test_report_jobs_leave_records(spark):
    folder = work_path(spark, "records_test")
    good = spark.createDataFrame([("a", 1, event("view", "1", "East", "7"))], LINES)
    bad = good.union(spark.createDataFrame([("a", 2, "not json")], LINES))
    run_category_report(good, folder)
    with pytest.raises(InvalidLineError):
        run_category_report(bad, folder, strict=True)
    run_category_report(bad, folder)
    run_area_report(good, folder)
    runs = store.recorded_versions(spark, folder).orderBy("started_at").collect()
    assert [(row["table_name"], row["version"], row["cell_count"]) for row in runs] == [("top10", 1, 4), ("top10", None, 0), ("top10", 2, 4), ("top3", 1, 3)]
    assert "not_json" in runs[1]["error"] and runs[1]["committed_at"] is None
    assert all(row["started_at"] <= row["committed_at"] for row in runs if row["version"])
