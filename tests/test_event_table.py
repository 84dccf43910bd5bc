"""The clean event table and the bulk load of area views against plain versions, and what a failed run leaves."""

from __future__ import annotations

import os
import re
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickrank.plans.landed import behavior
from clickrank.plans.raw_reports import event_lines
from clickrank.session import work_path
from clickrank.sinks import store
from clickrank.sinks.bulk_load import bulk_load_area_views, read_lost_pairs, read_loaded_cells
from clickrank.sinks.event_table import EVENT_COLUMNS, read_events, read_unusable_lines, refresh_event_table
from tests.conftest import data_root
from tests.reference_json import NotObject, read_object

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LINES = "file_name string, line_no long, line string"


def typed_line(line: str) -> tuple | None:
    """The event in a line, or None if the line cannot be used."""
    try:
        fields = read_object(line)
        assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC", fields.get("event_time") or "", re.ASCII)
        at = datetime.strptime(fields["event_time"], "%Y-%m-%d %H:%M:%S UTC")
        assert re.fullmatch("[0-9]+", fields.get("user_id") or "") and int(fields["user_id"]) < 2**63
    except (NotObject, AssertionError, ValueError):
        return None
    number = re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", fields.get("price") or "")
    values = fields | {"event_time": at, "user_id": int(fields["user_id"]), "price": float(fields["price"]) if number else None}
    return tuple(values.get(name) for name in EVENT_COLUMNS)


def plain_events(log: list[tuple], lines: list[str]) -> tuple[set, int]:
    typed = [typed_line(line) for line in lines]
    kept = set()
    for row in [*log, *filter(None, typed)]:
        event = dict(zip(EVENT_COLUMNS, row))
        if event["event_type"] is not None:
            area = event["address_name"]
            kept.add(tuple((event | {"event_type": event["event_type"].strip(" ").translate(CAPITALS),
                                     "address_name": area and area.replace("\u00a0", "")}).values()))
    return kept, typed.count(None)


def plain_rows(frame) -> list[tuple]:
    micros = frame.withColumn("event_time", F.unix_micros("event_time")).select(*EVENT_COLUMNS).collect()
    return [(datetime.fromtimestamp(row[0] // 1_000_000, timezone.utc).replace(tzinfo=None, microsecond=row[0] % 1_000_000), *row[1:]) for row in micros]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_events(spark, scale):
    folder, base = os.path.join(data_root(), scale), work_path(spark, "clean_events_test")
    log, lines = behavior(spark, folder), event_lines(spark, folder)
    refresh_event_table(log, lines, base)
    want, unusable = plain_events(plain_rows(log), [row["line"] for row in lines.select("line").collect()])
    got = plain_rows(read_events(spark, base))
    assert len(got) == len(want) and set(got) == want
    assert read_unusable_lines(spark, base).where("file_name is not null and line_no is not null").count() == unusable > 0


def test_odd_lines_and_failed_refresh(spark):
    """Made-up lines: one event in both notations, and lines that lack a valid time, user or object."""
    base = work_path(spark, "clean_events_test")
    good = '{"event_time": "2026-10-03 12:01:33 UTC", "user_id": %s, "event_type": "%s", "price": %s, "category_id": 1.50}'
    texts = [good % ("7", " View ", "1.50"), good % ('"7"', "view", '"1.5"'), good % ("7", "view", "true"), good % ("7.0", "view", "1"), "",
             good.replace("10-03", "02-30") % ("7", "view", "1"), good % ("9223372036854775808", "view", "1"), '{"user_id": 7}']
    lines = spark.createDataFrame([("made-up.json", i, text) for i, text in enumerate(texts)], LINES)
    log = behavior(spark, os.path.join(data_root(), "sf0.001")).limit(0)
    refresh_event_table(log, lines, base)
    events = {(row["event_type"], row["price"], row["user_id"], row["category_id"], str(row["day"])) for row in read_events(spark, base).collect()}
    assert events == {("view", 1.5, 7, "1.50", "2026-10-03"), ("view", None, 7, "1.50", "2026-10-03")}
    assert sorted(row["line_no"] for row in read_unusable_lines(spark, base).collect()) == [3, 4, 5, 6, 7]
    with pytest.raises(Exception, match="the disk is gone"):
        refresh_event_table(log, lines.withColumn("line", F.expr("raise_error('the disk is gone')").cast("string")), base)
    assert read_events(spark, base).count() == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bulk_load(spark, scale):
    folder, target = os.path.join(data_root(), scale), work_path(spark, "bulk_load_test")
    bulk_load_area_views(behavior(spark, folder), target, keys_per_file=500)
    views = Counter((area.replace("\u00a0", ""), product) for area, product, kind in
                    behavior(spark, folder).select("address_name", "product_id", "event_type").collect()
                    if kind == "view" and area is not None and product is not None)
    stored = {}
    for area, product in sorted(views, key=lambda pair: len(pair[0])):
        stored[area + product] = (area, product, str(views[area, product]))
    want = [(key, "top3_area_count", name, value) for key in sorted(stored, key=str.encode)
            for name, value in zip(("area", "product_id", "viewCount"), stored[key])]
    got = sorted(read_loaded_cells(spark, target).collect(), key=lambda row: row["position"])
    assert [tuple(row)[2:] for row in got] == want
    assert [row["position"] for row in got] == list(range(1, len(want) + 1))
    assert [row["file_no"] for row in got] == [i // 1500 + 1 for i in range(len(want))]
    assert read_lost_pairs(spark, target).count() == len(views) - len(stored)


def test_bulk_files_are_whole_and_in_order(spark):
    """Made-up areas whose row keys coincide; each file holds its cells in order."""
    rows = [("view", "Dock 1", "23")] * 2 + [("view", "Dock 12", "3"), ("view", "\u6e2f", "1"), ("view", None, "1"), ("cart", "Dock 1", "5"), ("view", "A", "9")]
    target = work_path(spark, "bulk_load_test")
    version = bulk_load_area_views(spark.createDataFrame(rows, "event_type string, address_name string, product_id string"), target, keys_per_file=2)
    files = spark.read.parquet(f"{target}/{store.TOP3_TABLE}/{version}/cells").inputFiles()
    assert sorted(re.search(r"file_no=(\d+)", path)[1] for path in files) == ["1", "2"]
    positions = [pq.ParquetFile(path.removeprefix("file:").replace("//", "/")).read()["position"].to_pylist() for path in sorted(files, key=lambda p: p.split("file_no=")[1])]
    assert positions == [[1, 2, 3, 4, 5, 6], [7, 8, 9]]
    assert [tuple(row) for row in read_lost_pairs(spark, target).select("area", "product_id", "view_count").collect()] == [("Dock 1", "23", 2)]
    # Other readers of the store see the same cells.
    assert store.read_table(spark, target, store.TOP3_TABLE).where("row_key = 'Dock 123' and value = 'Dock 12'").count() == 1
