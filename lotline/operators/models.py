"""Price models and market categories with Spark ML.

* The **simple** model predicts price from the segment key (one-hot), lot area and grade.
* The **advanced** model predicts log price from seven features: guarded ``log1p`` of the three
  areas, fill medians, centering and scaling, and a one-hot neighborhood.
* **Market categories** come from k-means over scaled areas, one-hot categories and raw sale
  year, month and price, numbered by ascending mean price.

Both price models are squared-error gradient-boosted trees (:mod:`lotline.operators.boosting`). They
split on one category at a time, as on its indicator, but read the category's index: rows with one
number per category would not fit in memory with many sales and segments.

Every learned statistic (log decisions, medians, means, deviations, category orders) is a stage
of the fitted ``PipelineModel``, so saving the model saves all of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import features as feat
from lotline.operators import preprocessing as pre
from lotline.operators.boosting import BoostedTrees

TREES = 100
DEPTH = 5
RATE = 0.1
SEED = 42
# Measured at sf0.01: 32 bins fit faster than 64 or 128 with the same held-out error.
MAX_BINS = 32

SIMPLE_NUMERIC = ["LotArea", "OverallQual"]
SIMPLE_CATEGORY = "Neighborhood_and_Category"
ADVANCED_NUMERIC = ["LotArea", "OverallQual", "GrLivArea", "TotalBsmtSF", "TotalBath", "AgeSold"]
ADVANCED_AREAS = ["LotArea", "GrLivArea", "TotalBsmtSF"]
CLUSTER_AREAS = ["GrLivArea", "TotalBsmtSF"]
CLUSTER_CATEGORIES = ["Neighborhood", "BldgType", "KitchenQual", "Street", "OverallQual",
                      "YearBuilt"]
INTEGER_CATEGORIES = ["OverallQual", "YearBuilt"]
CLUSTER_PASSTHROUGH = ["YrSold", "MoSold", "SalePrice"]
CLUSTERS = 5


def boosted_trees(label: str, numbers: list[str], category: str, trees: int = TREES,
                  depth: int = DEPTH, rate: float = RATE) -> BoostedTrees:
    """Squared-error gradient-boosted regression trees with learning rate ``rate``."""
    return BoostedTrees(numberCols=numbers, categoryCol=category, labelCol=label, maxTrees=trees,
                        maxDepth=depth, rate=rate, maxBins=MAX_BINS)


def category_index(cols: list[str], outs: list[str]) -> StringIndexer:
    """Indexes the categories seen when fitting, sorted; unseen and null ones get one extra index."""
    return StringIndexer(inputCols=cols, outputCols=outs, handleInvalid="keep",
                         stringOrderType="alphabetAsc")


def one_hot(col: str, out: str) -> list:
    """Indicators over the categories seen when fitting, sorted; an unseen value gives zeros.

    The indexer maps unseen and null values to one extra index after the seen categories;
    dropping the encoder's last slot drops exactly that index, which leaves all zeros.
    """
    return one_hot_many([col], [out])


def one_hot_many(cols: list[str], outs: list[str]) -> list:
    """:func:`one_hot` of several columns, indexed together in one pass over the data."""
    idx = [f"_{o}_idx" for o in outs]
    return [category_index(cols, idx),
            OneHotEncoder(inputCols=idx, outputCols=outs, handleInvalid="error",
                          dropLast=True)]


# -- simple model -----------------------------------------------------------------------------

def simple_pipeline(trees: int = TREES) -> Pipeline:
    scaled = [f"_z_{c}" for c in SIMPLE_NUMERIC]
    return Pipeline(stages=[
        pre.CenteredScaler(inputCols=SIMPLE_NUMERIC, outputCols=scaled),
        category_index([SIMPLE_CATEGORY], ["_seg_idx"]),
        boosted_trees("SalePrice", scaled, "_seg_idx", trees=trees),
    ])


def score_simple(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` (dollars, floored at 0) to rows with segment key, lot area and grade."""
    out = model.transform(rows)
    p = F.col("prediction")
    return out.withColumn("predicted", F.when(p < 0, F.lit(0.0)).otherwise(p))


# -- advanced model ---------------------------------------------------------------------------

def _advanced_inputs(guards: pre.LogGuardModel) -> list:
    filled = [f"_f_{c}" for c in ADVANCED_NUMERIC]
    scaled = [f"_z_{c}" for c in ADVANCED_NUMERIC]
    return [
        guards,
        pre.MedianImputer(inputCols=ADVANCED_NUMERIC, outputCols=filled),
        pre.CenteredScaler(inputCols=filled, outputCols=scaled),
        pre.ModeImputer(inputCols=["Neighborhood"], outputCols=["_f_Neighborhood"]),
    ]


def advanced_stages(guards: pre.LogGuardModel) -> list:
    """The advanced model's preprocessing, with its inputs as one vector per row."""
    return [
        *_advanced_inputs(guards),
        *one_hot("_f_Neighborhood", "_nbhd"),
        VectorAssembler(inputCols=[*[f"_z_{c}" for c in ADVANCED_NUMERIC], "_nbhd"], outputCol="features"),
    ]


def with_label(rows: DataFrame, guards: pre.LogGuardModel) -> DataFrame:
    """Add ``label``: the price, logged when the saved decision says so."""
    return rows.withColumn("label", feat.log1p_if(F.col("SalePrice"), guards.target_logged()))


def advanced_pipeline(guards: pre.LogGuardModel, trees: int = TREES) -> Pipeline:
    return Pipeline(stages=[
        *_advanced_inputs(guards),
        category_index(["_f_Neighborhood"], ["_nbhd_idx"]),
        boosted_trees("label", [f"_z_{c}" for c in ADVANCED_NUMERIC], "_nbhd_idx", trees=trees),
    ])


def guards_of(model: PipelineModel) -> pre.LogGuardModel:
    return next(s for s in model.stages if isinstance(s, pre.LogGuardModel))


def score_advanced(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` in dollars (``exp(x) - 1`` if the target was logged), floored at 0."""
    out = model.transform(rows)
    return out.withColumn("predicted", feat.dollars_from_output(
        F.col("prediction"), guards_of(model).target_logged()))


# -- market categories ------------------------------------------------------------------------

def cluster_feature_model(clean: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the clustering features: fills learned on all clean sales, the rest on the rows
    that have a sale year, month and price. Returns the fitted model and those rows.

    ``clean`` is read several times; the caller may persist it."""
    area_fill = pre.MedianImputer(inputCols=CLUSTER_AREAS,
                                  outputCols=[f"_f_{c}" for c in CLUSTER_AREAS]).fit(clean)
    mode_fill = pre.ModeImputer(inputCols=CLUSTER_CATEGORIES,
                                outputCols=[f"_f_{c}" for c in CLUSTER_CATEGORIES]).fit(clean)
    rows = clean.dropna(subset=CLUSTER_PASSTHROUGH)
    key_stage = pre.SortKeys(inputCols=[f"_f_{c}" for c in INTEGER_CATEGORIES],
                             outputCols=[f"_k_{c}" for c in INTEGER_CATEGORIES])
    keyed = key_stage.transform(mode_fill.transform(area_fill.transform(rows)))
    sources = [f"_k_{c}" if c in INTEGER_CATEGORIES else f"_f_{c}"
               for c in CLUSTER_CATEGORIES]
    encoded = [f"_oh_{c}" for c in CLUSTER_CATEGORIES]
    scaled = [f"_z_{c}" for c in CLUSTER_AREAS]
    rest = Pipeline(stages=[
        pre.CenteredScaler(inputCols=[f"_f_{c}" for c in CLUSTER_AREAS], outputCols=scaled),
        *one_hot_many(sources, encoded),
        VectorAssembler(inputCols=[*scaled, *encoded, *CLUSTER_PASSTHROUGH],
                        outputCol="features"),
    ]).fit(keyed)
    model = PipelineModel(stages=[area_fill, mode_fill, key_stage, *rest.stages])
    return model, clean.dropna(subset=CLUSTER_PASSTHROUGH)


@dataclass
class Categories:
    """Fitted market categories: feature model, k-means model and the price-order renumbering."""

    features: PipelineModel
    kmeans: object
    order: dict[int, int]

    def assign(self, clean: DataFrame) -> DataFrame:
        """``Id, Cluster`` for every clean sale; null for sales without year, month or price."""
        rows = clean.dropna(subset=CLUSTER_PASSTHROUGH)
        scored = self.kmeans.transform(self.features.transform(rows))
        mapping = F.create_map(*[F.lit(x) for kv in self.order.items() for x in kv])
        labelled = scored.select("Id", mapping[F.col("cluster_raw")].cast("int").alias("Cluster"))
        return clean.select("Id").join(labelled, "Id", "left")


def fit_categories(clean: DataFrame, k: int = CLUSTERS, seed: int = SEED,
                   max_iter: int = 300) -> Categories:
    """k-means categories over the clustering features, numbered by ascending mean price."""
    features, rows = cluster_feature_model(clean)
    data = features.transform(rows).select("Id", "features", "SalePrice")
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features",
                    predictionCol="cluster_raw").fit(data)
    means = (kmeans.transform(data).groupBy("cluster_raw")
             .agg(F.avg("SalePrice").alias("m")).orderBy("m").collect())
    order = {int(r["cluster_raw"]): i for i, r in enumerate(means)}
    return Categories(features, kmeans, order)


def features_array(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(col, vector_to_array(F.col(col)))
