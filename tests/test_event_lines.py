"""Raw JSON-lines loading and the two reports, against a brute-force Python reader."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from clickrank.plans import landed, raw_reports
from clickrank.sources.event_lines import EVENT_COLUMNS, parse_event_lines
from tests.conftest import data_root, normalise, spark_rows
from tests.reference_json import NotObject, read_object

NBSP = "\u00a0"
TEXT_FIELDS = ("event_type", "product_id", "category_id", "category_code", "brand", "user_session", "address_name")


def reference_lines(folder: str) -> pd.DataFrame:
    """Every line with its fields read by the reference reader and its reason."""
    lines = pd.read_parquet(os.path.join(folder, "event_lines.parquet"))
    records = []
    for file_name, line_no, line in zip(lines["file_name"], lines["line_no"], lines["line"]):
        try:
            obj = read_object(line)
            reason = None if obj.get("event_type") is not None else "no_event_type"
            if reason is None and obj.get("address_name") is None:
                reason = "no_address"
        except NotObject:
            obj, reason = {}, "not_json"
        records.append({"file_name": file_name, "line_no": int(line_no), "line": line, "reason": reason,
                        **{f: obj.get(f) for f in TEXT_FIELDS}})
    return pd.DataFrame.from_records(records)


def _key(value):
    return (value is None, value or "")


def reference_category_top(ref: pd.DataFrame, n: int = 10) -> list:
    valid = ref[ref["reason"].isna() | (ref["reason"] == "no_address")]
    counts = {}
    for cat, et in zip(valid["category_id"], valid["event_type"]):
        c = counts.setdefault(cat, [0, 0, 0])
        if et in ("view", "cart", "purchase"):
            c[("view", "cart", "purchase").index(et)] += 1
    rows = [(cat, *c) for cat, c in counts.items() if c[0] > 0]
    rows.sort(key=lambda r: (-r[1], -r[2], -r[3], _key(r[0])))
    return [(*r, i + 1) for i, r in enumerate(rows[:n])]


def reference_area_top(ref: pd.DataFrame, n: int = 3, as_written: bool = False) -> list:
    valid = ref[ref["reason"].isna() & (ref["event_type"] == "view")]
    counts = {}
    for area, product in zip(valid["address_name"], valid["product_id"]):
        area = area.replace(NBSP + "+", "") if as_written else area.replace(NBSP, "")
        counts[(area, product)] = counts.get((area, product), 0) + 1
    by_area = {}
    for (area, product), c in counts.items():
        by_area.setdefault(area, []).append((product, c))
    out = []
    for area, items in by_area.items():
        items.sort(key=lambda x: (-x[1], _key(x[0])))
        out += [(area, p, c, i + 1) for i, (p, c) in enumerate(items[:n])]
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def ref(folder):
    return reference_lines(folder)


def test_category_top10(spark, folder, ref):
    got = spark_rows(raw_reports.category_top10(spark, folder))
    assert got == normalise(reference_category_top(ref))


def test_category_as_written(spark, folder, ref):
    views = reference_category_top(ref.assign(event_type=ref["event_type"].where(ref["event_type"] == "view")), 10)
    expected = [("view", r[1], 0, 0, r[4]) for r in views]
    assert spark_rows(raw_reports.category_ranking_as_written(spark, folder)) == normalise(expected)


def test_area_top3(spark, folder, ref):
    assert spark_rows(raw_reports.area_top3(spark, folder)) == normalise(reference_area_top(ref))


def test_area_as_written(spark, folder, ref):
    got = spark_rows(raw_reports.area_ranking_as_written(spark, folder))
    assert got == normalise(reference_area_top(ref, as_written=True))


def test_area_as_written_cells(spark, folder, ref):
    kept = {}
    for area, product, views, _ in reference_area_top(ref, as_written=True):
        if product is not None and len(area) >= len(kept.get(area + product, ("",))[0]):
            kept[area + product] = (area, product, str(views))
    expected = [(key, "top3_area_count", name, value) for key, row in kept.items() for name, value in zip(("area", "product_id", "viewCount"), row, strict=True)]
    assert spark_rows(raw_reports.area_ranking_as_written_cells(spark, folder)) == normalise(expected)


def test_load_event_lines(spark, folder, ref):
    valid = ref[ref["reason"].isna() | (ref["reason"] == "no_address")]
    expected = normalise(valid[list(EVENT_COLUMNS)].astype(object).where(valid[list(EVENT_COLUMNS)].notna(), None)
                         .itertuples(index=False))
    assert spark_rows(raw_reports.load_event_lines_table(spark, folder), list(EVENT_COLUMNS)) == expected


def test_quarantine(spark, folder, ref):
    bad = ref[ref["reason"].notna()][["file_name", "line_no", "line", "reason"]]
    assert spark_rows(raw_reports.quarantine_event_lines(spark, folder)) == normalise(bad.itertuples(index=False))


def test_incremental_funnel_counts_each_file_once(spark, folder, ref):
    valid = ref[ref["reason"].isna() | (ref["reason"] == "no_address")]
    expected = {}
    for cat, et in zip(valid["category_id"], valid["event_type"]):
        c = expected.setdefault(cat, [0, 0, 0])
        if et in ("view", "cart", "purchase"):
            c[("view", "cart", "purchase").index(et)] += 1
    got = spark_rows(raw_reports.incremental_category_funnel(spark, folder))
    assert got == normalise([(k, *v) for k, v in expected.items()])


def test_combined_sources_funnel(spark, folder, ref):
    valid = ref[ref["reason"].isna() | (ref["reason"] == "no_address")]
    landed_rows = pd.read_parquet(os.path.join(folder, "behavior_log.parquet"), columns=["category_id", "event_type"])
    both = pd.concat([valid[["category_id", "event_type"]], landed_rows])
    expected = {}
    for cat, et in zip(both["category_id"], both["event_type"]):
        cat = None if cat is None or (isinstance(cat, float) and pd.isna(cat)) else cat
        c = expected.setdefault(cat, [0, 0, 0])
        if et in ("view", "cart", "purchase"):
            c[("view", "cart", "purchase").index(et)] += 1
    got = spark_rows(landed.combined_sources_funnel(spark, folder))
    assert got == normalise([(k, *v) for k, v in expected.items()])


def test_text_lines_roundtrip(spark, folder):
    got = spark_rows(raw_reports.text_lines_roundtrip(spark, folder))
    lines = pd.read_parquet(os.path.join(folder, "event_lines.parquet"), columns=["file_name", "line"])
    assert got == normalise(lines.itertuples(index=False))


# Lines with the validity and id each must give; made up for the test.
FIXTURE_LINES = [
    ('{"event_type":"view","category_id":"c1","extra":1}', "c1"),
    ('{"event_type":"view","category_id":2053013555631882655}', "2053013555631882655"),
    ('{"event_type":"view","category_id":true}', "true"),
    ('{"event_type":"view","category_id":"a","category_id":"b"}', "b"),
    ("{'event_type':'view','category_id':'q'}", "q"),
    ('{"event_type":"view"}', None),
    (' \t{"event_type":"view","category_id":"pad"} ', "pad"),
    ('{"Event_Type":"view","category_id":"c"}', "no_event_type"),
    ('{"event_type":null,"category_id":"c"}', "no_event_type"),
    ('{"event_type":"view",', "not_json"),
    ('[{"event_type":"view","category_id":"x"}]', "not_json"),
    ("null", "not_json"),
    ("", "not_json"),
    ("   ", "not_json"),
    ("{event_type:'view'}", "not_json"),
    ('{"event_type":"view"} x', "not_json"),
    ('{"event_type":"view"}{"event_type":"view"}', "not_json"),
    ('{"event_type":"view"},{"event_type":"view"}', "not_json"),
    ('{"event_type":"view"}]', "not_json"),
    ('{"event_type":"view","category_id":1.50}', "1.50"),
    ('{"event_type":"view","n":[-0.10, 3],"category_id" : 1e3 }', "1e3"),
    ('{"category_id":-0.10,"event_type":"view","note":"it costs \\"9.90\\", {1.50}"}', "-0.10"),
    ("{'category_id':2.50,'event_type':'view','note':'it\\'s 01'}", "2.50"),
    ('{"event_type":"view","category_id":01.5}', "not_json"),
    ('{"event_type":"view","category_id":1.}', "not_json"),
    ('{"event_type":"view","category_id":1.5,"long":"' + "9.9 " * 60_000 + '"}', "1.5"),
    ('{"event_type":"view"},{"_end_of_line":"1"}]', "not_json"),
]


def test_fixture_lines(spark):
    rows = [("f", i + 1, line) for i, (line, _) in enumerate(FIXTURE_LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = {r["line_no"]: r for r in parse_event_lines(lines, ("event_type", "category_id")).collect()}
    for i, (line, expected) in enumerate(FIXTURE_LINES):
        row = parsed[i + 1]
        if expected in ("not_json", "no_event_type"):
            assert row["reason"] == expected, line
        else:
            assert row["reason"] is None, line
            assert row["category_id"] == expected, line


def test_category_cells(spark, folder, ref):
    expected = []
    for cat, v, c, p, rank in reference_category_top(ref):
        if cat is None:
            continue
        key = f"row_key_top{rank}"
        expected += [(key, "top10_category", "category_id", cat), (key, "top10_category", "viewCount", str(v)),
                     (key, "top10_category", "cartCount", str(c)), (key, "top10_category", "purchaseCount", str(p))]
    assert spark_rows(raw_reports.category_ranking_cells(spark, folder)) == normalise(expected)


def test_area_cells(spark, folder, ref):
    expected = []
    for area, product, views, _ in reference_area_top(ref):
        if product is None:
            continue
        key = area + product
        expected += [(key, "top3_area_count", "area", area), (key, "top3_area_count", "product_id", product),
                     (key, "top3_area_count", "viewCount", str(views))]
    assert len({(r[0], r[2]) for r in expected}) == len(expected)
    assert spark_rows(raw_reports.area_ranking_cells(spark, folder)) == normalise(expected)


def test_publish_diff(spark, folder, ref):
    from clickrank.plans import store_log

    new = {}
    for cat, v, c, p, rank in reference_category_top(ref):
        if cat is None:
            continue
        key = f"row_key_top{rank}"
        for q, value in (("category_id", cat), ("viewCount", str(v)), ("cartCount", str(c)), ("purchaseCount", str(p))):
            new[(key, "top10_category", q)] = value
    cells = pd.read_parquet(os.path.join(folder, "store_cells.parquet"))
    cells = cells[cells["table_name"] == "top10"]
    old = {(r.row_key, r.family, r.qualifier): r.value for r in cells.itertuples()}
    expected = []
    for key in set(old) | set(new):
        o, n = old.get(key), new.get(key)
        if o != n:
            change = "added" if o is None else "removed" if n is None else "changed"
            expected.append((*key, o, n, change))
    assert spark_rows(store_log.category_cells_publish_diff(spark, folder)) == normalise(expected)


def test_external_export_round_trip(spark, folder):
    from clickrank.plans import store_log

    exported = store_log.external_store_export(spark, folder)
    current = store_log.cell_upsert_latest(spark, folder).select(*exported.columns)
    assert spark_rows(exported) == spark_rows(current)


def test_quarantine_reason_summary(spark, folder, ref):
    bad = ref[ref["reason"].notna()]
    expected = [(f, r, len(g), int(g["line_no"].min())) for (f, r), g in bad.groupby(["file_name", "reason"])]
    assert spark_rows(raw_reports.quarantine_reason_summary(spark, folder)) == normalise(expected)
