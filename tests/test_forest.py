"""The random forest: what it learns, and that neither storing it nor the spread of its rows changes it."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowcube.operators import forest
from flowcube.plans.models import training_partitions

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    x = np.random.default_rng(1).normal(size=(6000, 4)).round(3)
    table = pd.DataFrame(x, columns=FEATURES).assign(id=range(6000), y=((x[:, 0] > 0.3) ^ (x[:, 2] > 0)).astype(int))
    return spark.createDataFrame(table)


def grown(rows, depth=6):
    edges = forest.bin_edges(rows, FEATURES)
    blocks = forest.binned_blocks(rows, FEATURES, "y", "id", edges).localCheckpoint()
    return blocks, forest.ForestModel.fit(blocks, FEATURES, edges, trees=20, depth=depth, seed=3)


def test_forest_learns_what_no_single_feature_shows(spark, rows, tmp_path):
    _, model = grown(rows)
    scored = model.transform(rows, "p")
    assert scored.where("(p > 0.5) = (y = 1)").count() > 0.95 * 6000
    shares = dict(zip(FEATURES, model.importances()))
    assert sum(shares.values()) == pytest.approx(1) and min(shares["a"], shares["c"]) > 2 * max(shares["b"], shares["d"])
    model.save(str(tmp_path / "forest"))
    again = forest.ForestModel.load(spark, str(tmp_path / "forest")).transform(rows, "p")
    assert again.exceptAll(scored).count() == 0


def test_each_split_counts_every_drawn_row_once(rows):
    blocks, model = grown(rows)
    nodes = model.nodes.set_index(["tree", "node"])
    for (tree, node), at in nodes[nodes.left > nodes.index.get_level_values("node")].iterrows():
        sides = nodes.loc[[(tree, int(at.left)), (tree, int(at.left) + 1)]]
        assert sides.rows.min() > 0 and (sides.rows.sum(), sides.positives.sum()) == (at.rows, at.positives)
    roots = nodes.xs(0, level="node").rows
    assert roots.nunique() > 1 and roots.mean() == pytest.approx(6000, rel=0.02)
    spread = forest.grow_forest(blocks.repartition(5, F.col("number")), len(FEATURES), trees=20, depth=6, seed=3)
    pd.testing.assert_frame_equal(spread, model.nodes.reset_index(drop=True))


def test_rows_of_one_class_make_trees_of_one_leaf(rows):
    _, model = grown(rows.where("y = 1"))
    assert len(model.nodes) == 20 and model.importances() == [0.0] * 4
    assert model.transform(rows, "p").where("p <> 1").count() == 0


def test_every_core_counts_as_many_partitions():
    assert [training_partitions(n, 12) for n in (0, 10_500_000, 48_000_001, 63_000_000)] == [12, 12, 24, 24]
