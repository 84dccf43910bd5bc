"""Sketches, graphs and models checked against exact or brute-force versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from clickrank.operators import graph
from clickrank.plans import landed
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def log(sf_dir):
    return pd.read_parquet(os.path.join(sf_dir, "behavior_log.parquet"))


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_pagerank_moves_links_once(spark, monkeypatch):
    """An iteration shuffles what flows into the nodes, not the links; ``d`` has no outgoing link."""
    plans, checkpoint = [], DataFrame.checkpoint

    def noted(frame, *args, **kwargs):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return checkpoint(frame, *args, **kwargs)

    monkeypatch.setattr(DataFrame, "checkpoint", noted)
    edges = spark.createDataFrame([("a", "b", 1.0), ("a", "c", 3.0), ("b", "a", 2.0), ("c", "a", 1.0), ("c", "d", 1.0)],
                                  "src string, dst string, weight double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the graph were large
    try:
        got = dict(map(tuple, graph.pagerank(edges).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    flow = np.array([[0, 1, .5, .25], [.25, 0, 0, .25], [.75, 0, 0, .25], [0, 0, .5, .25]])
    expected = np.linalg.solve(np.eye(4) - .85 * flow, np.full(4, .15 / 4))
    assert [got[node] for node in "abcd"] == pytest.approx(list(expected), abs=1e-10)
    assert plans[-1].count("Exchange hashpartitioning") == 1


def test_stratified_sample(spark, sf_dir, log):
    a = landed.stratified_event_sample(spark, sf_dir)
    b = landed.stratified_event_sample(spark, sf_dir)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.exceptAll(spark.read.parquet(os.path.join(sf_dir, "behavior_log.parquet"))).count() == 0
    fractions = {"view": 0.01, "cart": 0.05, "remove_from_cart": 0.05, "purchase": 0.2}
    sampled = a.groupBy("event_type").count().toPandas().set_index("event_type")["count"].to_dict()
    for event_type, n in log["event_type"].value_counts().items():
        f = fractions.get(event_type, 0.0)
        k = sampled.get(event_type, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
