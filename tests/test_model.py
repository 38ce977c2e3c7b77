"""The close-time model beats a constant guess on held-out newer requests."""

from __future__ import annotations

from civicflow.plans import model
from conftest import SF01


def test_model_beats_constant_on_held_out_rows(spark):
    rows = {r.predictor: r for r in model.close_time_model(spark, SF01).collect()}
    assert rows["model"].test_rows > 100
    assert rows["model"].mae_days < rows["overall_median"].mae_days
    assert rows["model"].rmse_days < rows["overall_median"].rmse_days
