"""Forecasts from saved models, and the transport plan built on them."""

from __future__ import annotations

import datetime as dt

import pytest
from cabwise.plans import models
from tests.conftest import rows


@pytest.fixture(scope="module")
def trained(spark, small, tmp_path_factory):
    """Output folders and forecasts of both forecast jobs, with few and small models."""
    folders = {d: str(tmp_path_factory.mktemp(d)) for d in ("login", "logout")}
    forecasts = {d: models.demand_forecast_job(spark, small, d, folder, n_splits=2, trees=2, rounds=2).collect() for d, folder in folders.items()}
    return folders, forecasts


def test_saved_models_give_the_forecast_of_their_jobs_without_fitting(spark, small, out_dir, trained, monkeypatch):
    folders, forecasts = trained
    monkeypatch.setattr("pyspark.ml.base.Estimator.fit", lambda *args: pytest.fail("a model was fitted"))
    found = models.saved_model_forecast(spark, small, folders, out_dir).collect()
    want = [(d, r["hub"], r[2], r["forecast_date"], r["predicted_demand"]) for d, some in forecasts.items() for r in some]
    assert rows(found) == rows(want) and len(want) > 10
    assert {r["direction"] for r in found} == {"login", "logout"}
    again = spark.read.option("header", True).csv(f"{out_dir}/csv")
    assert again.count() == len(want)


def test_transport_plan_covers_every_night_series(spark, small, out_dir, trained):
    folders, forecasts = trained
    plan = models.next_day_transport_plan(spark, small, folders, out_dir).collect()
    nights = {(r["hub"], r["transport_shift"]): r["predicted_demand"] for r in forecasts["logout"] if r["transport_shift"] != "NON_TRANSPORT"}
    assert {(r["hub"], r["transport_shift"]): r["riders"] for r in plan} == nights and len(plan) == len(nights)
    assert all(20 * r["n20"] + 14 * r["n14"] + 6 * r["n6"] >= r["riders"] for r in plan)


def test_boosting_reads_stored_rows_in_a_fixed_order(spark, small):
    lagged, target, keys = models._direction(spark, small, "logout")
    data, features = models._training_rows(lagged, target, keys)
    assert len(data.inputFiles()) == 1 and "attendance" not in data.inputFiles()[0]
    found = data.select("date", *keys, "label", *features).collect()
    assert [tuple(r[:3]) for r in found] == sorted(tuple(r[:3]) for r in lagged.select("date", *keys).collect())
