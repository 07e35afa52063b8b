"""Collaboration graph and models against brute-force Python and held-out accuracy."""

from __future__ import annotations

import collections

import numpy as np
import pyarrow.parquet as pq
import pytest
from trackstats.operators.graph import _pass_to_larger, _walk


def _names(credit):
    return list(dict.fromkeys(p.strip(" ") for p in credit.split(",") if p.strip(" ") != ""))


def _songs(data_root):
    return pq.read_table(f"{data_root}/sf0.01/songs.parquet").to_pylist()


def test_pagerank_steps_keep_ranks_off_the_driver(spark):
    edges = spark.createDataFrame([("A", 1, 1.0, 2), ("B", 1, 1.0, 2)], "member string, group int, share double, size long")
    rank = spark.createDataFrame([("A", 0.9), ("B", 0.1)], "member string, pagerank double")
    step = _walk(rank, edges, 0.5, 2)
    assert {r["member"]: r["walked"] for r in step.collect()} == pytest.approx({"A": 0.5, "B": 0.5})
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()


def test_links_of_a_hot_node_are_split_over_tasks(spark):
    """Half of all links end at node 0; adaptive execution must be able to split them in the join of a round."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        links = spark.range(1, 40_001, 1, 8).selectExpr("id AS src", "IF(id % 2 = 0, 0, id - 1) AS dst")
        passed = _pass_to_larger(links)
        assert {tuple(r) for r in passed.collect()} == {(i, 0) for i in range(1, 40_001)}
        assert "skew=true" in passed._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
