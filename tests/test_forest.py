"""The random forest on made-up rows: one label rule, any split of the input, nodes of any size."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.operators.forest import PARTITION_ROWS, _reach, _reach_from_all, even_partitions, fit_forest
from deskpulse.operators.risk import fit_risk_forest, risk_features
from deskpulse.schemas import FACT_KPIS


@pytest.fixture(scope="module")
def rows(spark):
    """20,000 rows; the label is 1 where the first two columns are both low."""
    values = [(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 1000).alias(c) for i, c in enumerate(FACT_KPIS)]
    made = spark.range(20_000).select(F.col("id").alias("agent_id"), F.lit(20250101).alias("date_id"), *values)
    return made.withColumn("risk_label", F.when((F.col(FACT_KPIS[0]) < 0.3) & (F.col(FACT_KPIS[1]) < 0.4), 1).otherwise(0)).cache()


@pytest.mark.parametrize("task_rows", [100_000, 1_000])
def test_forest_finds_the_rule_in_one_task_or_over_many(spark, rows, task_rows):
    forest = fit_forest(rows, FACT_KPIS, "risk_label", ["agent_id"], rows.count(), trees=20, max_depth=30, task_rows=task_rows)
    scored = rows.withColumn("p", forest.probability(spark, FACT_KPIS))
    assert scored.where((F.col("p") >= 0.5) != (F.col("risk_label") == 1)).count() < 100
    assert set(np.argsort(forest.importances(10))[-2:]) == {0, 1} and forest.importances(10).sum() == pytest.approx(1)
    nodes = forest.nodes
    inner = np.flatnonzero(nodes["feature"] >= 0)
    below = nodes["rows"][nodes["left"][inner]] + nodes["rows"][nodes["left"][inner] + 1]
    assert (below == nodes["rows"][inner]).all()  # no row is lost on the way down


def test_forest_does_not_depend_on_how_rows_are_split(spark, rows):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    scores = []
    try:
        for parts in (3, 8):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            scored = fit_risk_forest(rows.repartition(parts), trees=5, max_depth=6).score(rows)
            scores.append([r.probability for r in scored.orderBy("agent_id").select("probability").collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == scores[1]


def test_depth_is_limited(rows):
    forest = fit_forest(rows, FACT_KPIS, "risk_label", ["agent_id"], rows.count(), trees=3, max_depth=1, task_rows=1_000)
    assert len(forest.table) <= 9


def test_scores_are_the_mean_share_of_the_leaves_that_a_row_reaches(spark, rows):
    forest = fit_forest(rows, FACT_KPIS, "risk_label", ["agent_id"], rows.count(), trees=5, max_depth=8)
    some = rows.where("agent_id < 300").withColumn("p", forest.probability(spark, FACT_KPIS)).toPandas()
    n, roots = forest.nodes, np.flatnonzero(np.diff(forest.nodes["tree"], prepend=-1))
    for values, p in zip(some[FACT_KPIS].to_numpy(), some["p"]):
        shares = []
        for i in roots:
            while n["feature"][i] >= 0:
                i = n["left"][i] + (values[n["feature"][i]] > n["threshold"][i])
            shares.append(n["share"][i])
        assert p == pytest.approx(np.mean(shares))


def test_every_core_gets_as_many_partitions():
    assert [even_partitions(n, 8) for n in (1, 8 * PARTITION_ROWS, 9_813_340)] == [8, 8, 16]


def test_rows_of_finished_nodes_are_not_copied():
    class Rows(np.ndarray):
        copied = 0

        def compress(self, *args, **kwargs):
            Rows.copied += 1
            return super().compress(*args, **kwargs)

    codes = np.array([[1, 3, 5, 7]], "u1")
    reached = list(_reach(codes, np.arange(4).view(Rows), 0, [0, -1, -1], [4, 0, 0], [1, 0, 0], [True, False, True]))
    assert [(i, rows.tolist()) for i, rows in reached] == [(2, [2, 3])] and Rows.copied == 1


def test_marked_and_listed_rows_reach_the_same_nodes():
    codes = np.random.default_rng(1).integers(0, 256, (2, 5_000)).astype("u1")
    feature, limit, left = [0, 1, 1, -1, -1, -1, 0, -1, -1], [9, 99, 199, 0, 0, 0, 101, 0, 0], [1, 3, 5, 0, 0, 0, 7, 0, 0]
    tree = (0, feature, limit, left, [i != 5 for i in range(9)])  # node 5 isn't wanted; few rows reach node 1
    marked = {i: rows.tolist() for i, rows in _reach_from_all(codes, *tree)}
    assert marked == {i: rows.tolist() for i, rows in _reach(codes, np.arange(5_000), *tree)} and set(marked) == {3, 4, 7, 8}


def test_kpis_are_converted_only_once(spark, rows):
    facts = rows.select("agent_id", "date_id", F.lit(1).alias("channel_id"), *[F.col(c).cast("decimal(5,2)").alias(c) for c in FACT_KPIS])
    plan = risk_features(facts)._jdf.queryExecution().optimizedPlan().toString()
    assert "as double" not in plan
