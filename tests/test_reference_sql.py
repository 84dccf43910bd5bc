"""Each query that has reference SQL against DuckDB at the small scale."""

from __future__ import annotations

import os
import pathlib

import pytest

from clickrank.plans import audits, landed, sales, store_log
from clickrank.streaming import reports, windows
from tests.conftest import data_root, duck, duck_rows, spark_rows

SQL_FOLDERS = (pathlib.Path(landed.__file__).parent / "sql", pathlib.Path(reports.__file__).parent / "sql")
MODULES = (landed, audits, sales, store_log, reports, windows,)


def _query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


CASES = sorted((p.stem, p) for folder in SQL_FOLDERS for p in folder.glob("*.sql") if _query(p.stem) is not None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql_path", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql_path, scale):
    folder = os.path.join(data_root(), scale)
    df = _query(name)(spark, folder)
    got = spark_rows(df)
    want = duck_rows(duck(folder), sql_path.read_text(), df.columns)
    assert len(got) == len(want)
    assert got == want
