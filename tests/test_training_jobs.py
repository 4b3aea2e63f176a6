"""The jobs around the fitted models over the smallest tables (few trees, for speed)."""

import math
import statistics
from threading import Barrier

import pytest

from lotline.operators import models
from lotline.plans import evaluation, sales, training
from lotline.sources import versioned


def shared(spark, *parts):
    """A place of these tests' own, so that no other test finds their small models."""
    from lotline.session import run_path
    return run_path(spark, "few-trees", *parts)


def rmse(rows):
    return math.sqrt(sum((r.actual - r.predicted) ** 2 for r in rows) / len(rows))


def test_errors_against_the_mean_price(spark, small):
    got = {r.model: r for r in training.model_vs_mean_baseline(spark, small).collect()}
    for name, job in (("simple", training.train_simple_model), ("advanced", training.train_advanced_model)):
        rows = job(spark, small).collect()
        assert got[name].rows == len(rows) and got[name].rmse_model == pytest.approx(rmse(rows))
        assert got[name].beats_baseline == (got[name].rmse_model < got[name].rmse_baseline)


def test_the_refit_model_replaces_the_evaluated_one(spark, small):
    evaluated, refit = training.advanced(spark, small), training.refit(spark, small)
    assert evaluated.root == refit.root and evaluated.folder != refit.folder
    assert versioned.latest(spark, refit.root) == refit.folder
    scored = training.score_all_sales(spark, small).collect()
    assert len(scored) == sales.advanced_training_rows(spark, small).count()
    assert all(r.predicted >= 0 and r.residual == pytest.approx(r.actual - r.predicted) for r in scored)
    reloaded = training.save_and_reload_models(spark, small).collect()
    assert {r.model for r in reloaded} == {"simple", "advanced"} and all(r.before == r.after for r in reloaded)


def test_price_ranges_of_categories(spark, small):
    prices = {r.Id: r.SalePrice for r in sales.load_home_sales(spark, small).collect()}
    groups = {}
    for r in training.cluster_sales(spark, small).where("Cluster IS NOT NULL").collect():
        groups.setdefault(r.Cluster, []).append(prices[r.Id])
    got = training.cluster_price_ranges(spark, small).collect()
    assert {r.Cluster: (r.sales, r.min_price, r.max_price) for r in got} == {
        c: (len(p), min(p), max(p)) for c, p in groups.items()}
    assert all(r.mean_price == pytest.approx(sum(groups[r.Cluster]) / r.sales) for r in got)


def test_the_whole_training_job(spark, small):
    got = {r.model: r for r in training.train_valuation_models(spark, small).collect()}
    assert got["advanced"].rmse == pytest.approx(rmse(training.train_advanced_model(spark, small).collect()))
    assert got.keys() == {"simple", "advanced"} and all(r.rows > 0 and r.mae <= r.rmse for r in got.values())


def test_approximate_statistics_are_close(spark, small):
    exact = {r.feature: r.median for r in training.median_fill_values(spark, small).collect()}
    for r in training.approx_median_fill(spark, small).collect():
        assert r.median == pytest.approx(exact[r.feature], rel=0.02, abs=0.5)
    one, other = (job(spark, small).first() for job in (evaluation.regression_metrics, evaluation.approx_regression_metrics))
    assert other.median_abs_error == pytest.approx(one.median_abs_error, rel=0.02) and other.rmse == one.rmse
    profiles = {r.Cluster: r for r in sales.cluster_profiles(spark, small).collect()}
    for r in sales.approx_cluster_profiles(spark, small).collect():
        assert list(r) == pytest.approx(list(profiles[r.Cluster]), rel=1e-3)


def test_models_that_need_nothing_of_each_other_are_fitted_together(spark, small, monkeypatch):
    both, fit = Barrier(2, timeout=120), training._fit

    def fit_when_both_have_begun(pipeline, rows):
        both.wait()
        return fit(pipeline, rows)
    monkeypatch.setattr(training, "_fit", fit_when_both_have_begun)
    monkeypatch.setattr(training, "_FITTED", {})
    monkeypatch.setattr(training, "dataset_path", lambda spark, tables, *parts: shared(spark, "together", *parts))
    final = training.refit(spark, small)
    assert versioned.latest(spark, final.root) == final.folder != training.advanced(spark, small).folder
