"""The command-line report jobs over a landing folder of JSON-lines files."""

from __future__ import annotations

import os
import tempfile

import pytest

from clickrank.jobs import main
from clickrank.sinks import store
from tests.conftest import spark_rows


def test_query_command_writes_result(spark, small_dir):
    from clickrank.plans import landed

    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "result")
    assert main(["query", "landed_category_top10", "--tables", small_dir, "--out", out]) == 0
    assert spark_rows(spark.read.parquet(out)) == spark_rows(landed.landed_category_top10(spark, small_dir))
