"""Operator behaviour on small frames built here, with odd rows on purpose."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickrank.functions.areas import clean_area
from clickrank.operators.ranking import global_rank
from clickrank.operators.reports import area_top_n, category_top_n
from clickrank.session import work_path
from clickrank.sinks import store

NBSP = "\u00a0"

# Made-up category fixture: (category, views, carts, purchases, other events).
CATEGORY_COUNTS = [
    ("c01", 5, 1, 1, 0), ("c02", 5, 2, 0, 0), ("c03", 5, 2, 1, 0), ("c04", 4, 0, 0, 0),
    ("c05", 4, 0, 2, 0), ("c06", 3, 1, 1, 0), ("c07", 3, 1, 1, 0), ("c08", 2, 9, 9, 0),
    ("c09", 2, 0, 0, 7), ("c10", 1, 1, 0, 0), ("c11", 1, 0, 1, 0), ("c12", 1, 0, 0, 0),
    ("c13", 0, 9, 9, 0),
]
CATEGORY_ORDER = ["c03", "c02", "c01", "c05", "c04", "c06", "c07", "c08", "c09", "c10"]


@pytest.fixture(scope="module")
def category_events(spark):
    rows = []
    for cat, v, c, p, o in CATEGORY_COUNTS:
        rows += [(cat, "view")] * v + [(cat, "cart")] * c + [(cat, "purchase")] * p + [(cat, "remove_from_cart")] * o
    rows += [(None, "View"), ("c12", " view"), ("c12", None)]
    return spark.createDataFrame(rows, "category_id string, event_type string")


def test_category_ranking_order(category_events):
    rows = category_top_n(category_events, 10).orderBy("rank").collect()
    assert [r["category_id"] for r in rows] == CATEGORY_ORDER
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert rows[3].asDict() == {"category_id": "c05", "view_count": 4, "cart_count": 0, "purchase_count": 2, "rank": 4}


def test_category_without_view_absent_even_with_larger_n(category_events):
    ids = {r["category_id"] for r in category_top_n(category_events, 20).collect()}
    assert "c13" not in ids and len(ids) == 12


def test_category_as_written(category_events):
    rows = category_top_n(category_events, 10, as_written=True).orderBy("rank").collect()
    assert {r["category_id"] for r in rows} == {"view"}
    assert [r["view_count"] for r in rows] == [5, 5, 5, 4, 4, 3, 3, 2, 2, 1]
    assert {(r["cart_count"], r["purchase_count"]) for r in rows} == {(0, 0)}


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "category_id string, event_type string")
    assert category_top_n(empty, 10).count() == 0


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").cast("string").alias("id")).repartition(7)
    ranked = global_rank(df, [F.desc("k"), F.asc("id")]).collect()
    ranks = sorted(r["rank"] for r in ranked)
    assert ranks == list(range(1, 5001))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [(r["k"], r["id"]) for r in by_rank] == sorted(((r["k"], r["id"]) for r in ranked), key=lambda x: (-x[0], x[1]))


# Made-up area fixture: (area, product, event type, events).
AREA_EVENTS = [
    ("北京", "p1", "view", 4), ("北京", "p2", "view", 3), ("北京", "p10", "view", 2), ("北京", "p3", "view", 2),
    ("北京", "p3", "cart", 9), ("北京", "p3", "VIEW", 9), ("上海", None, "view", 2), ("上海", "p1", "view", 1),
    ("广州", "p9", "purchase", 3),
]


@pytest.fixture(scope="module")
def area_ranking(spark):
    rows = [(a, p, t) for a, p, t, n in AREA_EVENTS for _ in range(n)]
    events = spark.createDataFrame(rows, "address_name string, product_id string, event_type string")
    return area_top_n(events, 3)


def test_area_ranking(area_ranking):
    got = sorted((tuple(r) for r in area_ranking.collect()), key=lambda r: (r[0], r[3]))
    assert got == sorted([("北京", "p1", 4, 1), ("北京", "p2", 3, 2), ("北京", "p10", 2, 3),
                          ("上海", None, 2, 1), ("上海", "p1", 1, 2)], key=lambda r: (r[0], r[3]))


@pytest.mark.parametrize("raw,default,literal", [
    ("A", "A", "A"), ("A" + NBSP, "A", "A" + NBSP), ("A" + NBSP + "+", "A+", "A"),
    ("A" + NBSP * 2 + "B", "AB", "A" + NBSP * 2 + "B"), ("A B", "A B", "A B"), (None, None, None),
])
def test_area_cleaning(spark, raw, default, literal):
    df = spark.createDataFrame([(raw,)], "a string")
    row = df.select(clean_area("a").alias("d"), clean_area("a", as_written=True).alias("l")).first()
    assert (row["d"], row["l"]) == (default, literal)


def test_category_cells_layout(spark, category_events):
    cells = {(r["row_key"], r["qualifier"]): r["value"]
             for r in store.category_cells(category_top_n(category_events, 10)).collect()}
    assert len(cells) == 40
    assert cells[("row_key_top1", "category_id")] == "c03"
    assert (cells[("row_key_top1", "viewCount")], cells[("row_key_top1", "cartCount")],
            cells[("row_key_top1", "purchaseCount")]) == ("5", "2", "1")


def test_row_key_collision_raises_unless_separated(spark):
    ranking = spark.createDataFrame([("A1", "23", 5, 1), ("A12", "3", 4, 1)],
                                    "area string, product_id string, view_count long, rank long")
    target = work_path(spark, "store-test")
    with pytest.raises(store.RowKeyCollisionError):
        store.publish_areas(ranking, target)
    assert store.read_table(spark, target, store.TOP3_TABLE).count() == 0
    store.publish_areas(ranking, target, sep=":")
    keys = {r["row_key"] for r in store.read_table(spark, target, store.TOP3_TABLE).collect()}
    assert keys == {"A1:23", "A12:3"}


def test_full_refresh_and_failed_refresh(spark, category_events):
    target = work_path(spark, "store-test")
    store.publish_categories(category_top_n(category_events, 10), target)
    store.publish_categories(category_top_n(category_events, 2), target)
    assert store.read_table(spark, target, store.TOP10_TABLE).count() == 8
    broken = category_top_n(category_events, 10).withColumn(
        "category_id", F.when(F.col("rank") == 5, F.raise_error(F.lit("boom"))).otherwise(F.col("category_id")))
    with pytest.raises(Exception):
        store.publish_categories(broken, target)
    assert store.read_table(spark, target, store.TOP10_TABLE).count() == 8
    store.publish_categories(category_top_n(category_events, 0), target)
    assert store.read_table(spark, target, store.TOP10_TABLE).count() == 0


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_category_plan_has_one_exchange_and_top_k(spark, sf_dir, capsys):
    events = spark.read.parquet(f"{sf_dir}/behavior_log.parquet")
    plan = _plan(category_top_n(events, 10), capsys)
    assert plan.count("Exchange (") == 1 or plan.count("Exchange\n") == 1 or plan.count(": hashpartitioning") == 1
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [In(event_type" in plan


def test_area_plan_limits_groups_before_the_shuffle(spark, sf_dir, capsys):
    events = spark.read.parquet(f"{sf_dir}/behavior_log.parquet")
    plan = _plan(area_top_n(events, 3), capsys)
    assert plan.count("WindowGroupLimit") >= 2
    assert "PushedFilters: [IsNotNull(address_name), EqualTo(event_type,view)]" in plan or "EqualTo(event_type,view)" in plan


def test_read_back_keeps_keys_with_only_other_cells(spark):
    from clickrank.operators.cells import cells_to_rows

    # Made-up store cells: one key with only an unknown qualifier, one with a non-numeric count.
    cells = spark.createDataFrame([
        ("row_key_top1", "category_id", "c1"), ("row_key_top1", "viewCount", "12"),
        ("row_key_top1", "cartCount", "1 2"), ("row_key_top2", "note", "x"),
        ("row_key_top", "viewCount", "5"), ("row_key_top3", "viewCount", "-7"), ("row_key_top4", "viewCount", "9\n"),
    ], "row_key string, qualifier string, value string")
    rows = {r["row_key"]: r for r in cells_to_rows(
        cells, r"^row_key_top([0-9]+)\z", {"category_id": "category_id", "viewCount": "view_count", "cartCount": "cart_count"},
        integer_qualifiers=("viewCount", "cartCount")).collect()}
    assert set(rows) == {"row_key_top1", "row_key_top2", "row_key_top3", "row_key_top4"}
    assert (rows["row_key_top1"]["view_count"], rows["row_key_top1"]["cart_count"]) == (12, None)
    assert rows["row_key_top2"]["key_number"] == 2 and rows["row_key_top2"]["category_id"] is None
    assert rows["row_key_top3"]["view_count"] == -7
    assert rows["row_key_top4"]["view_count"] is None


PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("module_name", ["landed", "store_log"])
def test_landed_and_store_queries_stay_in_the_jvm(spark, sf_dir, capsys, module_name):
    import inspect

    from clickrank.plans import landed, store_log

    module = {"landed": landed, "store_log": store_log}[module_name]
    writers = {"dedup_behavior_log", "store_merge_puts", "external_store_export", "category_cells_publish_diff"}
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if fn.__module__ != module.__name__ or name.startswith("_") or name in writers or name in ("behavior", "merged_store"):
            continue
        plan = _plan(fn(spark, sf_dir), capsys)
        assert not any(node in plan for node in PYTHON_NODES), name


def test_keyed_upsert_later_put_wins(spark):
    from clickrank.operators.cells import keyed_upsert

    # Made-up puts to one cell and one other cell, in scrambled order.
    rows = spark.createDataFrame([("k", "q", 2, "b"), ("k", "q", 1, "a"), ("k", "r", 1, "x")],
                                 "row_key string, qualifier string, seq long, value string").repartition(3)
    got = sorted(map(tuple, keyed_upsert(rows, ["row_key", "qualifier"], "seq", ["value"]).collect()))
    assert got == [("k", "q", "b"), ("k", "r", "x")]
