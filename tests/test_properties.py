"""Property checks on random small inputs: brute-force equality and partition independence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickrank.operators.cells import latest_versions, live_cells, versions_from_puts
from clickrank.operators.reports import area_top_n, category_top_n

NBSP = "\u00a0"
SETTINGS = settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

# Made-up event values, including odd ones: other case, padding, nulls, NBSP in areas.
event_types = st.sampled_from(["view", "cart", "purchase", "remove_from_cart", "View", " view", None])
categories = st.sampled_from(["c1", "c2", "c3", "c10", "c2 ", None])
areas = st.sampled_from(["A", "A" + NBSP, "A" + NBSP + "+", "B", "B" + NBSP + NBSP, None])
products = st.sampled_from(["p1", "p2", "p10", "p3", None])
events = st.lists(st.tuples(event_types, categories, areas, products), max_size=60)


def _key(v):
    return (v is None, v or "")


def _category_reference(rows, n):
    counts = {}
    for et, cat, _, _ in rows:
        c = counts.setdefault(cat, [0, 0, 0])
        if et in ("view", "cart", "purchase"):
            c[("view", "cart", "purchase").index(et)] += 1
    ranked = sorted(((k, *v) for k, v in counts.items() if v[0] > 0), key=lambda r: (-r[1], -r[2], -r[3], _key(r[0])))
    return [(*r, i + 1) for i, r in enumerate(ranked[:n])]


def _area_reference(rows, n):
    counts = {}
    for et, _, area, product in rows:
        if et == "view" and area is not None:
            key = (area.replace(NBSP, ""), product)
            counts[key] = counts.get(key, 0) + 1
    out = []
    for area in {a for a, _ in counts}:
        items = sorted(((p, c) for (a, p), c in counts.items() if a == area), key=lambda x: (-x[1], _key(x[0])))
        out += [(area, p, c, i + 1) for i, (p, c) in enumerate(items[:n])]
    return sorted(out, key=lambda r: (r[0], r[3]))


def _frame(spark, rows, partitions):
    df = spark.createDataFrame(rows, "event_type string, category_id string, address_name string, product_id string")
    return df.repartition(partitions)


@SETTINGS
@given(rows=events, n=st.integers(min_value=1, max_value=4), partitions=st.integers(min_value=1, max_value=5))
def test_category_ranking_matches_brute_force(spark, rows, n, partitions):
    got = sorted(map(tuple, category_top_n(_frame(spark, rows, partitions), n).collect()), key=lambda r: r[4])
    assert got == _category_reference(rows, n)


@SETTINGS
@given(rows=events, n=st.integers(min_value=1, max_value=3), partitions=st.integers(min_value=1, max_value=5))
def test_area_ranking_matches_brute_force(spark, rows, n, partitions):
    got = sorted(map(tuple, area_top_n(_frame(spark, rows, partitions), n).collect()), key=lambda r: (r[0], r[3]))
    assert got == _area_reference(rows, n)


# Made-up mutation log entries: (row key, qualifier, op, value, minute, put id).
mutations = st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.sampled_from(["q1", "q2"]),
                               st.sampled_from(["put", "put", "delete"]), st.sampled_from(["a", "b", "c"]),
                               st.integers(min_value=0, max_value=3)), max_size=25)


@SETTINGS
@given(log=mutations, partitions=st.integers(min_value=1, max_value=4))
def test_last_write_wins_in_any_order(spark, log, partitions):
    base = dt.datetime(2026, 10, 1)
    rows = [("t", key, "f", q, op, None if op == "delete" else v, base + dt.timedelta(minutes=m), i + 1)
            for i, (key, q, op, v, m) in enumerate(log)]
    puts = spark.createDataFrame(rows, "table_name string, row_key string, family string, qualifier string, "
                                       "op string, value string, written_at timestamp, put_id long")
    got = sorted(map(tuple, live_cells(latest_versions(versions_from_puts(puts.repartition(partitions))))
                     .select("row_key", "qualifier", "value").collect()))
    expected = {}
    for _, key, _, q, op, v, t, pid in sorted(rows, key=lambda r: (r[6], r[7])):
        expected[(key, q)] = (op, v)
    assert got == sorted((k, q, v) for (k, q), (op, v) in expected.items() if op != "delete")


# Made-up baskets: session -> products.
basket_lists = st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3", "s4", "s5"]),
                                  st.sampled_from(["p1", "p2", "p3", "p4", "p5", "p6"])), max_size=40)


@SETTINGS
@given(rows=basket_lists)
def test_frequent_pairs_exact(spark, rows):
    from itertools import combinations

    from clickrank.operators.baskets import frequent_pairs

    baskets = {}
    for session, product in rows:
        baskets.setdefault(session, set()).add(product)
    support = {}
    for products in baskets.values():
        for pair in combinations(sorted(products), 2):
            support[pair] = support.get(pair, 0) + 1
    expected = sorted((a, b, n) for (a, b), n in support.items() if n >= 2)
    frame = spark.createDataFrame(sorted(set(rows)) or [], "basket string, product_id string")
    got = sorted(map(tuple, frequent_pairs(frame, 2).collect()))
    assert got == expected
