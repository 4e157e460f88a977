"""Ranking metrics on scores with ties and bucket borders, against plain counting."""

from __future__ import annotations

import math
import random

import pytest

from clicklab.operators import metrics as M
from clicklab.plans import evaluation
from tests.sqlcheck import run_sql, same_rows


@pytest.fixture(scope="module")
def rows():
    """(row_id, model, p, y): close and equal scores; 'c' misses every third row, 'd' scores positives only."""
    rng = random.Random(5)
    out = []
    for i in range(400):
        y = int(rng.random() < 0.3)
        for model in "abcd":
            if (model == "c" and i % 3 == 0) or (model == "d" and not y):
                continue
            out.append((i, model, rng.choice([0.0, 0.25, 0.5, 1.0, rng.random(), 0.5 + rng.randrange(9) / 1e6]), y))
    return out


@pytest.fixture(scope="module")
def scored(spark, rows):
    return spark.createDataFrame(rows, "row_id long, model string, p double, y int")


def _curve(scores):
    """The points of one model as the definition has them."""
    groups = {}
    for p, y in scores:
        groups.setdefault(p, [0, 0])[1 - y] += 1
    steps = sorted(groups.items(), reverse=True)
    total = [sum(n[k] for n in groups.values()) for k in (0, 1)]
    if not all(total):
        return []
    points, tp, fp = [(0, None, 0.0, 0.0)], 0, 0
    for i, (p, (pos, neg)) in enumerate(steps):
        tp, fp = tp + pos, fp + neg
        if i in (0, len(steps) - 1) or [pos, neg] != steps[i + 1][1]:
            points.append((len(points), p, fp / total[1], tp / total[0]))
    return points


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_roc_points(scored, rows):
    got = M.roc_curve(scored, ["model"])
    for model in "abcd":
        points = sorted(tuple(r)[1:] for r in got.where(f"model = '{model}'").collect())
        assert points == _curve([(p, y) for _, m, p, y in rows if m == model])


def test_curve_counts_scores_in_one_pass(scored):
    assert _shuffles(M.roc_curve(scored, ["model"])) <= 6


def test_quality_counts_scores_once(scored):
    assert _shuffles(M.auc_logloss(scored, ["model"])) <= 3


def test_gains_over_the_rows_that_both_scored(scored, rows):
    of = {}
    for i, m, p, y in rows:
        of.setdefault(m, {})[i] = (p, y)
    above = lambda p, others: sum((p > q) + (p == q) / 2 for q in others) / len(others)
    got = {(r.model_a, r.model_b): r for r in M.auc_gains(scored).collect()}
    assert set(got) == {(a, b) for a in "abcd" for b in "abcd" if a < b}
    for (a, b), r in got.items():
        both = [(of[a][i], of[b][i]) for i in of[a].keys() & of[b].keys()]
        assert r.rows == len(both)
        pos, neg = ([x for x in both if x[0][1] == k] for k in (1, 0))
        if not neg:
            assert (r.auc_a, r.gain, r.std_error, r.z) == (None,) * 4
            continue
        u = [[above(x[k][0], [n[k][0] for n in neg]) for x in pos] for k in (0, 1)]
        v = [[1 - above(x[k][0], [n[k][0] for n in pos]) for x in neg] for k in (0, 1)]
        var = lambda x, y: sum((q - p - (sum(y) - sum(x)) / len(x)) ** 2 for p, q in zip(x, y)) / (len(x) - 1)
        error = math.sqrt(var(*u) / len(pos) + var(*v) / len(neg))
        assert (r.auc_a, r.auc_b, r.std_error) == pytest.approx((sum(u[0]) / len(pos), sum(u[1]) / len(pos), error))


def test_gains_move_rows_not_pairs(scored):
    plan = M.auc_gains(scored)._jdf.queryExecution().executedPlan().toString()
    assert not any("model_a" in line and "row_id" in line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


@pytest.mark.parametrize("frequent", [0, 3])
def test_frequent_values_are_judged_like_others(spark, small, frequent):
    got = evaluation.segment_report(spark, small, frequent).toPandas()
    same_rows(got, run_sql(small, evaluation.SEGMENT_REPORT_SQL), ["model", "field", "value"])


def test_rare_values_are_dealt_once(spark, small):
    plan = evaluation.segment_report(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert sum("REPARTITION_BY_NUM" in line for line in plan.splitlines()) == 1
