"""Invariants of really fitted models on the smallest tables (fewer trees, for speed)."""

import math
import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from lotline.operators import cleaning, evaluation, models, preprocessing
from lotline.plans import common

TREES = 8


@pytest.fixture(scope="module")
def advanced_fit(spark, small):
    rows = cleaning.advanced_training_rows(common.clean_sales(spark, small))
    guards = preprocessing.learn_log_guards(rows, "SalePrice", models.ADVANCED_AREAS)
    split = evaluation.with_split(models.with_label(rows, guards))
    train, test = split.where(~F.col("held_out")), split.where(F.col("held_out"))
    model = models.advanced_pipeline(guards, trees=TREES).fit(train)
    return model, train, test, rows


@pytest.fixture(scope="module")
def simple_fit(spark, small):
    rows = evaluation.with_split(cleaning.simple_training_rows(common.banded_sales(spark, small)))
    train, test = rows.where(~F.col("held_out")), rows.where(F.col("held_out"))
    return models.simple_pipeline(trees=TREES).fit(train), train, test


def rmse(df, col):
    return df.agg(F.sqrt(F.avg(F.pow(F.col(col) - F.col("SalePrice"), 2)))).first()[0]


def test_advanced_beats_mean_and_is_non_negative(advanced_fit):
    model, train, test, _ = advanced_fit
    scored = models.score_advanced(model, test)
    mean = train.agg(F.avg("SalePrice")).first()[0]
    stats = scored.agg(F.min("predicted"), F.count("predicted"), F.count("*")).first()
    assert stats[0] >= 0 and stats[1] == stats[2]
    assert rmse(scored, "predicted") < rmse(scored.withColumn("m", F.lit(mean)), "m")


def test_simple_beats_mean_and_scores_unseen_segments(spark, simple_fit):
    model, train, test = simple_fit
    scored = models.score_simple(model, test)
    mean = train.agg(F.avg("SalePrice")).first()[0]
    assert rmse(scored, "predicted") < rmse(scored.withColumn("m", F.lit(mean)), "m")
    unseen = spark.createDataFrame([("Nowhere_9", 9000.0, 6), ("Nowhere_9", 9000.0, 6)],
                                   "Neighborhood_and_Category string, LotArea double, "
                                   "OverallQual int")
    got = [r["predicted"] for r in models.score_simple(model, unseen).collect()]
    assert got[0] == got[1] and math.isfinite(got[0]) and got[0] >= 0


def test_reloaded_models_predict_the_same(spark, advanced_fit, simple_fit):
    for model, test, score in [(advanced_fit[0], advanced_fit[2], models.score_advanced),
                               (simple_fit[0], simple_fit[2], models.score_simple)]:
        folder = tempfile.mkdtemp(prefix="lotline-model-")
        model.write().overwrite().save(folder)
        again = PipelineModel.load(folder)
        a = {r["Id"]: r["predicted"] for r in score(model, test).select("Id", "predicted").collect()}
        b = {r["Id"]: r["predicted"] for r in score(again, test).select("Id", "predicted").collect()}
        assert a == b


def test_saved_model_keeps_log_decisions_and_statistics(advanced_fit):
    model = advanced_fit[0]
    folder = tempfile.mkdtemp(prefix="lotline-model-")
    model.write().overwrite().save(folder)
    again = PipelineModel.load(folder)
    g0, g1 = models.guards_of(model), models.guards_of(again)
    assert g0.target_logged() == g1.target_logged() and g0.area_flags() == g1.area_flags()
    m0 = next(s for s in model.stages if isinstance(s, preprocessing.MedianImputerModel))
    m1 = next(s for s in again.stages if isinstance(s, preprocessing.MedianImputerModel))
    assert m0.medians() == m1.medians()


def test_refit_learns_from_all_rows(spark, advanced_fit):
    _, _, _, rows = advanced_fit
    guards = preprocessing.learn_log_guards(rows, "SalePrice", models.ADVANCED_AREAS)
    prep = Pipeline(stages=models.advanced_stages(guards)).fit(rows)
    imputer = next(s for s in prep.stages if isinstance(s, preprocessing.MedianImputerModel))
    logged = guards.transform(rows)
    want = logged.agg(F.median("GrLivArea")).first()[0]
    assert math.isclose(imputer.medians()["GrLivArea"], want)


def test_categories_are_price_ordered_and_nearest_to_own_mean(spark, small):
    clean = common.clean_sales(spark, small)
    cats = models.fit_categories(clean)
    assigned = cats.assign(clean)
    assert assigned.count() == clean.count()
    with_price = assigned.join(clean.select("Id", "SalePrice"), "Id")
    means = [r["m"] for r in with_price.where("Cluster IS NOT NULL").groupBy("Cluster")
             .agg(F.avg("SalePrice").alias("m")).orderBy("Cluster").collect()]
    assert len(means) == 5 and means == sorted(means)
    missing = clean.where("SalePrice IS NULL OR YrSold IS NULL OR MoSold IS NULL").select("Id")
    assert assigned.join(missing, "Id").where("Cluster IS NOT NULL").count() == 0
    import numpy as np
    feats, rows = models.cluster_feature_model(clean)
    data = models.features_array(feats.transform(rows)).select("Id", "features")
    pdf = data.join(assigned, "Id").toPandas()
    x = np.array(pdf["features"].tolist())
    labels = pdf["Cluster"].to_numpy()
    centers = np.array([x[labels == k].mean(axis=0) for k in range(5)])
    dist = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2) ** 0.5
    own = dist[np.arange(len(x)), labels]
    assert (own <= dist.min(axis=1) * (1 + 1e-3) + 1e-9).all()
