"""Training, evaluation and model-based valuation jobs.

Fitting is the expensive part, so each fitted model is kept for the rest of the session, keyed
by the table folder, and shared by the jobs that need it; every fitted model is also published
to the shared folder, from where the scoring jobs reload it. Training inputs are persisted
while a model fits, because each estimator makes its own pass over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.operators import (cleaning, comparables, evaluation, models, preprocessing,
                               profiles, quantiles, validation)
from lotline.plans import common, valuation
from lotline.plans import sales as _sales
from lotline.session import at_once, checkpoint_root, materialize
from lotline.sources import schemas, storage, tables, versioned
from lotline.sources.datasets import dataset_path, dataset_tag

SEGMENT = "Neighborhood_and_Category"
ROWS_PER_PARTITION = 500_000
_FITTED: dict[tuple, object] = {}


def _fitted(spark: SparkSession, tables_dir: str, kind: str, build):
    key = (spark.sparkContext.applicationId, dataset_tag(spark, tables_dir), kind)
    if key not in _FITTED:
        _FITTED[key] = build()
    return _FITTED[key]


def _fit(pipeline, rows: DataFrame):
    """Fit on rows laid out by their Ids alone: trees sample rows by partition to choose their
    split points, so another layout would give slightly different trees."""
    checkpoint_root(rows.sparkSession)
    if "Id" in rows.columns:
        parts = 8 + rows.count() // ROWS_PER_PARTITION
        rows = rows.repartition(parts, "Id").sortWithinPartitions("Id")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def save_model(spark: SparkSession, model: PipelineModel, root: str, label: str | None = None) -> str:
    """Publish a fitted pipeline as a new version under ``root``; returns its folder."""
    return versioned.publish(spark, root, lambda folder: model.write().save(folder), label)


def load_model(spark: SparkSession, root: str) -> PipelineModel:
    """The newest published pipeline under ``root``."""
    return PipelineModel.load(versioned.require_latest(spark, root))


@dataclass
class Fit:
    model: PipelineModel
    root: str    # where the newest version serves
    folder: str  # this version
    train: DataFrame
    test: DataFrame


# -- advanced model rows and preprocessing ----------------------------------------------------

def _advanced_rows(spark, tables_dir):
    return cleaning.advanced_training_rows(common.clean_sales(spark, tables_dir))


def _guards(spark, tables_dir) -> preprocessing.LogGuardModel:
    return _fitted(spark, tables_dir, "guards", lambda: preprocessing.learn_log_guards(
        _advanced_rows(spark, tables_dir), "SalePrice", models.ADVANCED_AREAS))


def _log_scaled(spark, tables_dir) -> DataFrame:
    guards = _guards(spark, tables_dir)
    rows = guards.transform(_advanced_rows(spark, tables_dir))
    return rows.withColumn("SalePrice", F.when(F.lit(guards.target_logged()),
                                               F.log1p("SalePrice")).otherwise(F.col("SalePrice")))


def log_guard_table(rows: DataFrame) -> DataFrame:
    """The four log decisions over ``rows`` as one row, computed by Spark."""
    def no_negative(c):
        return F.coalesce(F.min(c) >= 0, F.lit(True))
    return rows.agg(
        F.coalesce(F.bool_and(F.coalesce(F.col("SalePrice") > 0, F.lit(False))), F.lit(True))
        .alias("target_logged"),
        no_negative("LotArea").alias("lot_logged"),
        no_negative("GrLivArea").alias("liv_logged"),
        no_negative("TotalBsmtSF").alias("bsmt_logged"))


def log_transform_guards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the price and each area column of the advanced rows are log-transformed."""
    return log_guard_table(_advanced_rows(spark, tables_dir))


def log_scaled_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The advanced rows after the guarded log transforms: what the advanced model fits."""
    return _log_scaled(spark, tables_dir)


def _train_side(df: DataFrame) -> DataFrame:
    return evaluation.with_split(df).where(~F.col("held_out")).drop("h", "held_out")


def _median_rows(df: DataFrame, approximate: bool) -> DataFrame:
    cols = models.ADVANCED_NUMERIC
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    if approximate:
        aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, 10000).cast("double").alias(c)
                for c in cols]
        return df.agg(*aggs).selectExpr(f"stack({len(cols)}, {stacked}) AS (feature, median)")
    medians = quantiles.exact_medians(df.persist(StorageLevel.MEMORY_AND_DISK), cols)
    df.unpersist()
    return df.sparkSession.createDataFrame([(c, medians[c]) for c in cols],
                                           "feature string, median double")


def median_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-side medians that fill gaps in the advanced model's numeric features."""
    return _median_rows(_train_side(_log_scaled(spark, tables_dir)), approximate=False)


def approx_median_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same fill medians from ``percentile_approx``, for very large training sets."""
    return _median_rows(_train_side(_log_scaled(spark, tables_dir)), approximate=True)


def mode_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value of each categorical clustering input."""
    return preprocessing.mode_table(common.clean_sales(spark, tables_dir),
                                    models.CLUSTER_CATEGORIES)


def _advanced_preprocessing(spark, tables_dir) -> PipelineModel:
    def build():
        train = _train_side(_advanced_rows(spark, tables_dir))
        return _fit(Pipeline(stages=models.advanced_stages(_guards(spark, tables_dir))), train)
    return _fitted(spark, tables_dir, "advanced_preprocessing", build)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The advanced model's filled numeric features, centered and scaled on the training side."""
    prep = _advanced_preprocessing(spark, tables_dir)
    out = prep.transform(_advanced_rows(spark, tables_dir))
    return out.select("Id", *[F.col(f"_z_{c}").alias(c) for c in models.ADVANCED_NUMERIC])


def category_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot neighborhood over the training side's categories; unseen values give zeros."""
    prep = _advanced_preprocessing(spark, tables_dir)
    out = models.features_array(prep.transform(_advanced_rows(spark, tables_dir)), "_nbhd")
    return out.select("Id", F.col("_nbhd").alias("indicators"))


def assemble_advanced_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The advanced model's feature vector, label and side of every row."""
    prep = _advanced_preprocessing(spark, tables_dir)
    rows = models.with_label(_advanced_rows(spark, tables_dir), _guards(spark, tables_dir))
    out = models.features_array(evaluation.with_split(prep.transform(rows)))
    return out.select("Id", "features", "label", "held_out")


def assemble_cluster_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering feature vector of each sale with a sale year, month and price."""
    clean = materialize(common.clean_sales(spark, tables_dir))
    features, rows = models.cluster_feature_model(clean)
    return models.features_array(features.transform(rows)).select("Id", "features")


# -- market categories ------------------------------------------------------------------------

def _categories(spark, tables_dir) -> models.Categories:
    def build():
        clean = common.clean_sales(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return models.fit_categories(clean)
        finally:
            clean.unpersist()
    return _fitted(spark, tables_dir, "categories", build)


def learned_snapshot(spark: SparkSession, tables_dir: str) -> str:
    """Publish clean sales with learned categories and segment keys; returns the table root.

    A snapshot already published for the same tables and code is reused.
    """
    def build():
        root = dataset_path(spark, tables_dir, "tables", "sales_snapshot")
        if versioned.latest(spark, root) is None:
            clean = common.clean_sales(spark, tables_dir)
            assigned = _categories(spark, tables_dir).assign(clean)
            snap = cleaning.with_segment_key(clean.join(assigned, "Id"))
            storage.write_snapshot(snap, root)
        return root
    return _fitted(spark, tables_dir, "snapshot", build)


def fit_or_load(spark: SparkSession, root: str, pipeline, rows: DataFrame,
                label: str | None = None) -> tuple[PipelineModel, str]:
    """The model published under ``root`` with this label, or a new fit that is published; and its folder."""
    folder = versioned.latest(spark, root, label)
    if folder is not None:
        return PipelineModel.load(folder), folder
    model = _fit(pipeline, rows)
    return model, save_model(spark, model, root, label)


def cluster_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market category of every sale from k-means, numbered by ascending mean price."""
    snap = storage.read_snapshot(spark, learned_snapshot(spark, tables_dir))
    return snap.select("Id", "Cluster")


def cluster_price_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price range, mean price and size of each learned market category."""
    snap = storage.read_snapshot(spark, learned_snapshot(spark, tables_dir))
    return (snap.where(F.col("Cluster").isNotNull()).groupBy("Cluster")
            .agg(F.count(F.lit(1)).alias("sales"), F.min("SalePrice").alias("min_price"),
                 F.max("SalePrice").alias("max_price"), F.avg("SalePrice").alias("mean_price")))


# -- simple model -----------------------------------------------------------------------------

def _simple_fit(spark, tables_dir, kind: str, banded: DataFrame) -> Fit:
    def build():
        rows = evaluation.with_split(cleaning.simple_training_rows(banded))
        train = rows.where(~F.col("held_out"))
        test = rows.where(F.col("held_out"))
        root = dataset_path(spark, tables_dir, "models", kind)
        model, folder = fit_or_load(spark, root, models.simple_pipeline(), train)
        return Fit(model, root, folder, train, test)
    return _fitted(spark, tables_dir, kind, build)


def banded_simple(spark, tables_dir) -> Fit:
    return _simple_fit(spark, tables_dir, "simple_banded", common.banded_sales(spark, tables_dir))


def learned_simple(spark, tables_dir) -> Fit:
    snap = storage.read_snapshot(spark, learned_snapshot(spark, tables_dir))
    return _simple_fit(spark, tables_dir, "simple", snap)


def _held_out_scores(fit: Fit, score) -> DataFrame:
    return score(fit.model, fit.test).select("Id", F.col("SalePrice").alias("actual"),
                                             "predicted")


def train_simple_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the simple model fitted on the training side."""
    return _held_out_scores(banded_simple(spark, tables_dir), models.score_simple)


def score_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-negative price of each valid quote request from the saved simple model."""
    fit = banded_simple(spark, tables_dir)
    model = load_model(spark, fit.root)
    banded = common.banded_sales(spark, tables_dir)
    serving = cleaning.serving_rows(banded)
    valid = common.valid_quotes(spark, tables_dir)
    lots = comparables.resolve_lot_area(valid, profiles.segment_mean_lot(banded), serving)
    return simple_request_prices(model, valid, lots).withColumnRenamed("predicted",
                                                                       "predicted_price")


def simple_request_prices(model: PipelineModel, valid: DataFrame, lots: DataFrame) -> DataFrame:
    rows = (valid.join(lots, "request_id")
            .select("request_id", F.col("segment_key").alias(SEGMENT),
                    F.col("lot_area_used").alias("LotArea"),
                    F.col("quality").alias("OverallQual")))
    return models.score_simple(model, rows).select("request_id", "predicted")


# -- advanced model ---------------------------------------------------------------------------

def labelled_rows(spark, tables_dir) -> DataFrame:
    """The advanced rows with their label and side."""
    return evaluation.with_split(models.with_label(_advanced_rows(spark, tables_dir),
                                                   _guards(spark, tables_dir)))


def advanced(spark, tables_dir) -> Fit:
    """The advanced model fitted on the training side, for evaluation."""
    def build():
        rows = labelled_rows(spark, tables_dir)
        train = rows.where(~F.col("held_out"))
        test = rows.where(F.col("held_out"))
        root = dataset_path(spark, tables_dir, "models", "advanced")
        model, folder = fit_or_load(spark, root, advanced_pipeline(spark, tables_dir), train, "evaluated")
        return Fit(model, root, folder, train, test)
    return _fitted(spark, tables_dir, "advanced", build)


def advanced_pipeline(spark, tables_dir) -> Pipeline:
    """The unfitted advanced model, with the log decisions for these tables."""
    return models.advanced_pipeline(_guards(spark, tables_dir))


def refit(spark, tables_dir) -> Fit:
    """The advanced model fitted on every row; it takes the place of the evaluated one.

    Both are fitted at the same time. This one is published last, because the newest one serves.
    """
    def build():
        root = dataset_path(spark, tables_dir, "models", "advanced")
        pipeline = advanced_pipeline(spark, tables_dir)
        rows = models.with_label(_advanced_rows(spark, tables_dir), _guards(spark, tables_dir))
        folder = versioned.latest(spark, root, "refit")
        _, model = at_once(spark, lambda: advanced(spark, tables_dir),
                           lambda: PipelineModel.load(folder) if folder else _fit(pipeline, rows))
        return Fit(model, root, folder or save_model(spark, model, root, "refit"), rows, rows)
    return _fitted(spark, tables_dir, "refit", build)


def train_advanced_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions in dollars of the advanced model fitted on the training side."""
    return _held_out_scores(advanced(spark, tables_dir), models.score_advanced)


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted trees of the advanced model: weight, node count and depth of each tree."""
    gbt = advanced(spark, tables_dir).model.stages[-1]
    rows = [(i, float(w), t.numNodes, t.depth)
            for i, (w, t) in enumerate(zip(gbt.treeWeights, gbt.trees))]
    return spark.createDataFrame(rows, "tree int, weight double, nodes int, depth int")


def refit_on_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill medians, means and deviations the refit advanced model learned from all rows."""
    model = load_model(spark, refit(spark, tables_dir).root)
    imputer = next(s for s in model.stages if isinstance(s, preprocessing.MedianImputerModel))
    scaler = next(s for s in model.stages if isinstance(s, preprocessing.CenteredScalerModel))
    medians = imputer.medians()
    rows = [(c, medians[c], float(m), float(s))
            for c, m, s in zip(models.ADVANCED_NUMERIC, scaler.getOrDefault(scaler.means),
                               scaler.getOrDefault(scaler.sds))]
    return spark.createDataFrame(rows, "feature string, fill_median double, mean double, "
                                       "sd double")


def appraisal_prices(model: PipelineModel, validated: DataFrame) -> DataFrame:
    """``request_id, error, predicted_price`` for validated appraisal requests."""
    valid = validated.where(F.col("error").isNull())
    scored = models.score_advanced(model, valid).select("request_id", "predicted")
    return (validated.select("request_id", "error").join(scored, "request_id", "left")
            .select("request_id", "error", F.col("predicted").alias("predicted_price")))


def score_advanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price in dollars of each appraisal request from the saved advanced model."""
    model = load_model(spark, refit(spark, tables_dir).root)
    return appraisal_prices(model, common.validated_appraisals(spark, tables_dir))


def score_all_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with a finite price scored by the refit advanced model."""
    model = refit(spark, tables_dir).model
    out = models.score_advanced(model, _advanced_rows(spark, tables_dir))
    return out.select("Id", F.col("SalePrice").alias("actual"), "predicted",
                      (F.col("SalePrice") - F.col("predicted")).alias("residual"))


def both_models(spark: SparkSession, tables_dir: str) -> list[Fit]:
    """The simple and the advanced model for evaluation, fitted at the same time."""
    checkpoint_root(spark)
    return at_once(spark, lambda: banded_simple(spark, tables_dir), lambda: advanced(spark, tables_dir))


def save_and_reload_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models saved, reloaded in a new session, and their held-out predictions compared."""
    fresh = spark.newSession()
    parts = []
    simple, adv = both_models(spark, tables_dir)
    for name, fit, score in [("simple", simple, models.score_simple), ("advanced", adv, models.score_advanced)]:
        before = score(fit.model, fit.test).select("Id", F.col("predicted").alias("before"))
        reloaded = PipelineModel.read().session(fresh).load(fit.folder)
        after = score(reloaded, fit.test).select("Id", F.col("predicted").alias("after"))
        parts.append(before.join(after, "Id").select(F.lit(name).alias("model"), "Id",
                                                     "before", "after"))
    return parts[0].unionByName(parts[1])


def _rmse_vs_baseline(name: str, fit: Fit, score) -> DataFrame:
    mean_price = fit.train.agg(F.avg("SalePrice")).scalar()
    scored = score(fit.model, fit.test)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("SalePrice"), 2))).alias("rmse_model"),
        F.sqrt(F.avg(F.pow(mean_price - F.col("SalePrice"), 2))).alias("rmse_baseline"),
    ).select(F.lit(name).alias("model"), "rows", "rmse_model", "rmse_baseline",
             (F.col("rmse_model") < F.col("rmse_baseline")).alias("beats_baseline"))


def model_vs_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE of each model against always answering the training-side mean price."""
    simple, adv = both_models(spark, tables_dir)
    return (_rmse_vs_baseline("simple", simple, models.score_simple)
            .unionByName(_rmse_vs_baseline("advanced", adv, models.score_advanced)))


# -- the whole training job and model-based valuation -----------------------------------------

@dataclass
class Artifacts:
    snapshot: str
    segment_lots: str
    descriptions: str
    simple: str
    advanced: str
    metrics: str


def train_all(spark: SparkSession, tables_dir: str) -> Artifacts:
    """Clean and categorize sales, build lookups, train, evaluate and refit both models, and
    publish everything. A failed step raises and fails the job.

    The advanced model needs no market categories, so it is fitted while these and the simple one are.
    """
    def build():
        checkpoint_root(spark)
        simple, final = at_once(spark, lambda: learned_simple(spark, tables_dir), lambda: refit(spark, tables_dir))
        adv = advanced(spark, tables_dir)
        snap_root = learned_snapshot(spark, tables_dir)
        snap = storage.read_snapshot(spark, snap_root)
        lots_root = dataset_path(spark, tables_dir, "lookups", "segment_lot")
        desc_root = dataset_path(spark, tables_dir, "lookups", "cluster_description")
        if versioned.latest(spark, lots_root) is None:
            storage.write_lookup(profiles.segment_mean_lot(snap), lots_root, SEGMENT,
                                 "mean_lot_area")
        if versioned.latest(spark, desc_root) is None:
            storage.write_lookup(profiles.describe_clusters(profiles.cluster_profiles(snap)),
                                 desc_root, "Cluster", "description")

        def summary(name, fit, score):
            scored = score(fit.model, fit.test)
            m = evaluation.regression_metrics(scored.select(
                F.col("SalePrice").alias("actual"), "predicted"))
            return m.select(F.lit(name).alias("model"), "rows", "rmse", "mae", "r2")

        metrics = (summary("simple", simple, models.score_simple)
                   .unionByName(summary("advanced", adv, models.score_advanced)))
        metrics_root = dataset_path(spark, tables_dir, "tables", "model_metrics")
        if versioned.latest(spark, metrics_root) is None:
            storage.write_parquet_table(metrics, metrics_root)
        return Artifacts(snap_root, lots_root, desc_root, simple.root, final.root, metrics_root)
    return _fitted(spark, tables_dir, "artifacts", build)


METRICS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType())])


def train_valuation_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole training job; returns the held-out metrics it published."""
    art = train_all(spark, tables_dir)
    return storage.read_parquet_table(spark, art.metrics, METRICS_SCHEMA)


def simple_predictor(model: PipelineModel):
    """A function from resolved requests to ``request_id, predicted_price``."""
    def predict(resolved: DataFrame) -> DataFrame:
        rows = resolved.select("request_id", F.col("segment_key").alias(SEGMENT),
                               F.col("lot_area_used").alias("LotArea"),
                               F.col("quality").alias("OverallQual"))
        return (models.score_simple(model, rows)
                .select("request_id", F.col("predicted").alias("predicted_price")))
    return predict


def value_quotes(spark: SparkSession, quotes: DataFrame, art: Artifacts) -> DataFrame:
    """Nested answers of raw quote requests from the published training artifacts."""
    snap = storage.read_snapshot(spark, art.snapshot)
    serving = materialize(cleaning.serving_rows(cleaning.coerce_numeric(snap)))
    lots = (storage.read_lookup(spark, art.segment_lots, T.DoubleType())
            .select(F.col("key").alias(SEGMENT), F.col("value").alias("mean_lot_area")))
    predict = simple_predictor(load_model(spark, art.simple))
    validated = validation.validate_quote_requests(quotes)
    return valuation.build_report(validated, snap, serving, lots, predict=predict)


def value_quote_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every quote request with the trained simple model; publish one JSON document per
    request and return what was published."""
    art = train_all(spark, tables_dir)
    answers = value_quotes(spark, tables.read_quote_requests(spark, tables_dir), art)
    root = dataset_path(spark, tables_dir, "responses", "quote_valuations")
    storage.write_json_documents(answers, root)
    return storage.read_json_documents(spark, root, schemas.VALUATION_REPORT)


def value_appraisals(spark: SparkSession, appraisals: DataFrame, art: Artifacts) -> DataFrame:
    model = load_model(spark, art.advanced)
    return appraisal_prices(model, validation.validate_appraisal_requests(appraisals))


def value_appraisal_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every appraisal request with the refit advanced model; publish one JSON document
    per request, error records included, and return what was published."""
    art = train_all(spark, tables_dir)
    answers = value_appraisals(spark, tables.read_appraisal_requests(spark, tables_dir), art)
    root = dataset_path(spark, tables_dir, "responses", "appraisal_valuations")
    storage.write_json_documents(answers, root)
    return storage.read_json_documents(spark, root, schemas.APPRAISAL_RESPONSE)


def value_posted_requests(spark: SparkSession, quotes: str, appraisals: str, tables_dir: str) -> DataFrame:
    """Answer the requests in folders of JSON documents as clients post them.

    Publishes one response per request, error records included, and returns what was published:
    ``kind``, ``request_id``, ``error`` and ``predicted_price``. Models come from the sales in
    ``tables_dir``.
    """
    art = train_all(spark, tables_dir)
    answers = {"quote": value_quotes(spark, tables.read_requests_json(spark, quotes, "quote"), art),
               "appraisal": value_appraisals(spark, tables.read_requests_json(spark, appraisals, "appraisal"), art)}
    parts = [rows.select(F.lit(kind).alias("kind"), "request_id", "error", "predicted_price")
             for kind, rows in answers.items()]
    root = dataset_path(spark, tables_dir, "responses", "posted_requests")
    storage.write_json_documents(parts[0].unionByName(parts[1]), root)
    return storage.read_json_documents(spark, root, parts[0].schema)


# DuckDB statements of the exact preprocessing results.
_HASH = "('0x' || substr(md5('42:' || CAST(Id AS VARCHAR)), 1, 8))::BIGINT"
_NUMERIC = models.ADVANCED_NUMERIC

_LOG_ROWS_SQL = _sales.ADVANCED_ROWS_SQL + """,
guards AS (
  SELECT coalesce(bool_and(coalesce(SalePrice > 0, false)), true) AS target_logged,
         coalesce(min(LotArea) >= 0, true) AS lot_logged,
         coalesce(min(GrLivArea) >= 0, true) AS liv_logged,
         coalesce(min(TotalBsmtSF) >= 0, true) AS bsmt_logged
  FROM advanced_rows
),
log_rows AS (
  SELECT a.Id, a.Neighborhood,
    CASE WHEN g.lot_logged THEN ln(1 + a.LotArea) ELSE a.LotArea END AS LotArea,
    a.OverallQual,
    CASE WHEN g.liv_logged THEN ln(1 + a.GrLivArea) ELSE a.GrLivArea END AS GrLivArea,
    CASE WHEN g.bsmt_logged THEN ln(1 + a.TotalBsmtSF) ELSE a.TotalBsmtSF END AS TotalBsmtSF,
    a.TotalBath, a.AgeSold,
    CASE WHEN g.target_logged THEN ln(1 + a.SalePrice) ELSE a.SalePrice END AS SalePrice,
    """ + _HASH.replace("Id", "a.Id") + """ < 858993459.2 AS held_out
  FROM advanced_rows a, guards g
),
fill AS (
  SELECT """ + ", ".join(f"median({c}) AS m_{c}" for c in _NUMERIC) + """
  FROM log_rows WHERE NOT held_out
),
filled AS (
  SELECT l.*, """ + ", ".join(f"coalesce(CAST(l.{c} AS DOUBLE), f.m_{c}) AS f_{c}"
                              for c in _NUMERIC) + """
  FROM log_rows l, fill f
),
scale AS (
  SELECT """ + ", ".join(f"avg(f_{c}) AS mu_{c}, stddev_pop(f_{c}) AS sd_{c}"
                         for c in _NUMERIC) + """
  FROM filled WHERE NOT held_out
),
scaled AS (
  SELECT f.*, """ + ", ".join(
    f"(f.f_{c} - s.mu_{c}) / CASE WHEN s.sd_{c} = 0 THEN 1 ELSE s.sd_{c} END AS z_{c}"
    for c in _NUMERIC) + """
  FROM filled f, scale s
),
nb_mode AS (
  SELECT Neighborhood FROM log_rows WHERE NOT held_out AND Neighborhood IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, Neighborhood LIMIT 1
),
nb_cats AS (
  SELECT list(DISTINCT coalesce(l.Neighborhood, m.Neighborhood)
              ORDER BY coalesce(l.Neighborhood, m.Neighborhood)) AS cats
  FROM log_rows l LEFT JOIN nb_mode m ON true WHERE NOT l.held_out
),
encoded AS (
  SELECT s.*, list_transform(c.cats, lambda k: CASE WHEN k = coalesce(s.Neighborhood, m.Neighborhood)
                                               THEN 1.0 ELSE 0.0 END::DOUBLE) AS indicators
  FROM scaled s LEFT JOIN nb_mode m ON true, nb_cats c
)"""

LOG_TRANSFORM_GUARDS_SQL = "WITH " + _LOG_ROWS_SQL + "\nSELECT * FROM guards"
LOG_SCALED_TRAINING_ROWS_SQL = "WITH " + _LOG_ROWS_SQL + """
SELECT Id, Neighborhood, LotArea, OverallQual, GrLivArea, TotalBsmtSF, TotalBath, AgeSold,
       SalePrice FROM log_rows"""
MEDIAN_FILL_VALUES_SQL = "WITH " + _LOG_ROWS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST(m_{c} AS DOUBLE) AS median FROM fill" for c in _NUMERIC)
STANDARDIZE_FEATURES_SQL = "WITH " + _LOG_ROWS_SQL + "\nSELECT Id, " + ", ".join(
    f"z_{c} AS {c}" for c in _NUMERIC) + " FROM scaled"
CATEGORY_INDICATORS_SQL = "WITH " + _LOG_ROWS_SQL + "\nSELECT Id, indicators FROM encoded"
ASSEMBLE_ADVANCED_FEATURES_SQL = "WITH " + _LOG_ROWS_SQL + "\nSELECT Id, [" + ", ".join(
    f"z_{c}" for c in _NUMERIC) + """] || indicators AS features, SalePrice AS label, held_out
FROM encoded"""

MODE_FILL_VALUES_SQL = "WITH " + common.CLEAN_SALES_SQL + "\n" + "\nUNION ALL\n".join(
    f"(SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS mode, count(*) AS count FROM clean_sales "
    f"WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    for c in models.CLUSTER_CATEGORIES)

_CAT = models.CLUSTER_CATEGORIES
ASSEMBLE_CLUSTER_FEATURES_SQL = "WITH " + common.CLEAN_SALES_SQL + """,
area_fill AS (SELECT median(GrLivArea) AS m_liv, median(TotalBsmtSF) AS m_bsmt FROM clean_sales),
""" + ",\n".join(
    f"mode_{c} AS (SELECT {c} AS v FROM clean_sales WHERE {c} IS NOT NULL GROUP BY 1 "
    f"ORDER BY count(*) DESC, {c} LIMIT 1)" for c in _CAT) + """,
rows AS (
  SELECT s.Id, s.YrSold, s.MoSold, s.SalePrice,
         coalesce(s.GrLivArea, a.m_liv) AS f_liv, coalesce(s.TotalBsmtSF, a.m_bsmt) AS f_bsmt,
         """ + ", ".join(f"coalesce(s.{c}, (SELECT v FROM mode_{c})) AS f_{c}" for c in _CAT) + """
  FROM clean_sales s, area_fill a
  WHERE s.YrSold IS NOT NULL AND s.MoSold IS NOT NULL AND s.SalePrice IS NOT NULL
),
stats AS (
  SELECT avg(f_liv) AS mu_liv, stddev_pop(f_liv) AS sd_liv, avg(f_bsmt) AS mu_bsmt,
         stddev_pop(f_bsmt) AS sd_bsmt,
         """ + ", ".join(f"list(DISTINCT f_{c} ORDER BY f_{c}) FILTER (WHERE f_{c} IS NOT NULL) "
                         f"AS cats_{c}" for c in _CAT) + """
  FROM rows
)
SELECT r.Id,
  [(r.f_liv - s.mu_liv) / CASE WHEN s.sd_liv = 0 THEN 1 ELSE s.sd_liv END,
   (r.f_bsmt - s.mu_bsmt) / CASE WHEN s.sd_bsmt = 0 THEN 1 ELSE s.sd_bsmt END]
  || """ + "\n  || ".join(
    f"list_transform(s.cats_{c}, lambda k: CASE WHEN k = r.f_{c} THEN 1.0 ELSE 0.0 END::DOUBLE)"
    for c in _CAT) + """
  || [CAST(r.YrSold AS DOUBLE), CAST(r.MoSold AS DOUBLE), r.SalePrice] AS features
FROM rows r, stats s"""
