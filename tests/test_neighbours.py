"""The neighbour search against brute force, and oversampling of awkward shapes."""

import numpy as np
import pytest

from cardsentry.operators import neighbours
from cardsentry.operators.neighbours import nearest_neighbours
from cardsentry.operators.oversampling import APPROXIMATE_SLACK, class_balance, smote

FEATURES = [f"x{i}" for i in range(15)]


def _points(rows, seed=0):
    """Rows like transactions: a few wide features, counts, flags, and some repeated rows."""
    r = np.random.default_rng(seed)
    wide = r.lognormal(3, 1, (rows, 3)) * [1, 5, 0.5]
    counts = r.integers(0, 400, (rows, 2))
    x = np.hstack([wide, counts, r.integers(0, 2, (rows, 5)), r.random((rows, 5))]).astype(float)
    x[:: 97] = x[0]
    return x


def _frame(spark, x):
    import pandas as pd

    return spark.createDataFrame(pd.DataFrame(x, columns=FEATURES[:x.shape[1]]).assign(txn_id=np.arange(len(x)) * 3))


def _order(x, i):
    square = np.zeros(len(x))
    for column in x.T:
        square += (column - column[i]) ** 2
    square[i] = np.inf
    return np.argsort(square, kind="stable"), np.sqrt(square)


def test_exact_neighbours_of_ten_thousand_rows(spark):
    x = _points(10_000)
    found = nearest_neighbours(_frame(spark, x), FEATURES).toPandas().sort_values(["x_txn_id", "nn_rank"])
    assert len(found) == 50_000 and (found.groupby("x_txn_id").size() == 5).all()
    mine = found["y_txn_id"].to_numpy().reshape(-1, 5) // 3
    for i in range(0, len(x), 7):
        assert mine[i].tolist() == _order(x, i)[0][:5].tolist()


def test_crowded_leaves_are_split_again(spark, monkeypatch):
    """With four leaves for 6,000 rows each task searches through a tree of its own, with the same result."""
    compared = []
    plain = neighbours._best
    monkeypatch.setattr(neighbours, "_best", lambda x, i, y, j, k: (compared.append(len(x) * len(y)), plain(x, i, y, j, k))[1])
    x, ids = _points(6_000, seed=3), np.arange(6_000) * 3
    found, _ = neighbours._nearest(x, ids, x, ids, 5)
    assert all(found[i].tolist() == (_order(x, i)[0][:5] * 3).tolist() for i in range(0, len(x), 11))
    assert sum(compared) < len(x) * 1_500
    monkeypatch.undo()
    monkeypatch.setattr(neighbours, "MAX_LEAVES", 4)
    pairs = nearest_neighbours(_frame(spark, x), FEATURES).toPandas().sort_values(["x_txn_id", "nn_rank"])
    assert (pairs["y_txn_id"].to_numpy().reshape(-1, 5) == found).all()


def test_approximate_neighbours_of_forty_thousand_rows(spark):
    x = _points(40_000, seed=1)
    found = nearest_neighbours(_frame(spark, x), FEATURES, slack=APPROXIMATE_SLACK).toPandas()
    found = found[found["x_txn_id"] % 501 == 0]
    exact = 0
    for key, group in found.groupby("x_txn_id"):
        order, distance = _order(x, key // 3)
        assert len(group) == 5 and group["dist"].max() <= distance[order[19]] + 1e-9
        exact += np.isin(group["y_txn_id"] // 3, order[:5]).sum()
    assert exact >= 0.9 * len(found)


@pytest.mark.parametrize("exact", [True, False])
def test_every_synthetic_row_is_made_when_frauds_lie_on_a_line(spark, exact):
    x = np.zeros((3300, 2))
    x[:300, 0] = np.random.default_rng(2).random(300) * 1000 / 3
    train = _frame(spark, x).selectExpr("txn_id", "if(txn_id < 900, 1, 0) as is_fraud", "x0", "x1")
    made = smote(train, ["x0", "x1"], exact=exact).filter("is_synthetic").count()
    assert made == class_balance(train).first()["synthetic_rows"] == 600
