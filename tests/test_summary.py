"""One pass over raw lines gives the same ranking and quarantine as parsing them line by line."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from clickrank.operators.reports import area_top_n, category_top_n
from clickrank.plans.raw_reports import run_area_report, run_category_report
from clickrank.sources.event_lines import (
    INVALID_FOR_AREA, INVALID_FOR_CATEGORY, InvalidLineError, parse_event_lines, quarantine_lines, valid_for_area, valid_for_category,
)
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up events with broken lines, one of them landed twice under the same number."""
    rows = [{"event_type": kind, "category_id": category, "product_id": f"p{i % 3}", "address_name": area}
            for i, (kind, category, area) in enumerate([
                ("view", "a", "north"), ("view", "a", "north "), ("view", None, "south"), ("cart", "a", None),
                ("purchase", "b", "south"), ("view", "b", None), ("view", "b", " +east"), ("share", "b", "east"), (None, "b", "east")])]
    texts = [json.dumps(row) for row in rows] + ["", "{broken", None]
    landed = [("f", i + 1, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(landed + landed[-2:-1], "file_name string, line_no long, line string").repartition(3)


@pytest.mark.parametrize("report, plain, valid, reasons", [
    (run_category_report, category_top_n, valid_for_category, INVALID_FOR_CATEGORY),
    (run_area_report, area_top_n, valid_for_area, INVALID_FOR_AREA)])
def test_report_equals_line_by_line_parse(spark, lines, report, plain, valid, reasons):
    parsed = parse_event_lines(lines)
    for as_written in (False, True):
        aside = os.path.join(tempfile.mkdtemp(prefix="summary-"), "aside")
        got = report(lines, "", quarantine_dir=aside, as_written=as_written, publish=False)
        expected = spark_rows(plain(valid(parsed), as_written=as_written))
        assert spark_rows(got) == spark_rows(report(lines, "", as_written=as_written, publish=False)) == expected
        assert spark_rows(spark.read.parquet(aside)) == spark_rows(quarantine_lines(parsed, reasons))
    with pytest.raises(InvalidLineError):
        report(lines, "", strict=True, publish=False)
