"""Cross-validation and curve jobs against the laws that tie them together."""

from __future__ import annotations

import statistics

import pytest

from tonefield.plans import ensembles, training


def test_cross_validated_band_follows_the_fold_points(spark, tiny_dir):
    areas = [r["auc"] for r in training.kfold_roc(spark, tiny_dir).collect()]
    band = training.mean_roc_band(spark, tiny_dir).collect()
    assert len(areas) == 5 and len(band) == 100
    assert all(0 <= r["lower"] <= r["mean_tpr"] <= r["upper"] <= 1 for r in band)
    curve = [r["mean_tpr"] for r in sorted(band, key=lambda r: r["grid_point"])]
    assert band[0]["mean_auc"] == pytest.approx((sum(curve[:-1]) + sum(curve[1:])) / 198)
    assert band[0]["std_auc"] == pytest.approx(statistics.pstdev(areas))


def test_learning_curves_of_all_members_hold_the_single_curve(spark, tiny_dir):
    single = {r["train_size"]: tuple(r)[1:] for r in ensembles.learning_curve(spark, tiny_dir).collect()}
    rows = ensembles.evaluate_learning_curves(spark, tiny_dir).collect()
    assert {r["train_size"]: tuple(r)[2:] for r in rows if r["member_name"] == "mnb"} == single
    assert len(rows) == 5 * len(single)
