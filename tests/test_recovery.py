"""Stops, restarts, moved clocks and repeated offers leave results whole."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from clickrank.plans import landed, raw_reports
from clickrank.sinks import store
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir):
    """The input tables, each as a folder of several part files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("behavior_log", "cell_puts", "store_cells"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


class StopHere(RuntimeError):
    """A stop made up for the test."""


def test_newer_publish_wins_with_the_clock_set_back(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="clock-")
    cells = [spark.createDataFrame([("k", "f", "q", value)], "row_key string, family string, qualifier string, value string")
             for value in ("old", "new")]
    store.publish_table(cells[0], base, "top10")
    now = time.time
    monkeypatch.setattr(time, "time", lambda: now() - 3600)
    store.publish_table(cells[1], base, "top10")
    assert store.read_table(spark, base, "top10").first()["value"] == "new"


def test_input_without_lines_loads_as_empty_table(spark):
    none = spark.createDataFrame([], "file_name string, line_no long, line string")
    assert raw_reports.run_load(none, os.path.join(tempfile.mkdtemp(prefix="none-"), "out")).count() == 0


def test_sample_does_not_depend_on_splits(spark, sf_dir):
    whole = spark_rows(landed.stratified_event_sample(spark, sf_dir))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark_rows(landed.stratified_event_sample(spark, sf_dir)) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
