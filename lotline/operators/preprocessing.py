"""Preprocessing estimators whose learned statistics are saved with the pipeline.

Each estimator learns its statistics in one aggregate pass (only those few numbers reach the
driver) and returns a model that applies them with built-in column expressions. The models keep
the statistics in ``Param`` values, so a ``PipelineModel`` that contains them saves and reloads
them with the trees.

Spark ML's own ``Imputer`` and ``StandardScaler`` differ from what valuation needs: ``Imputer``'s
median is approximate and rejects text columns, and ``StandardScaler`` does not center by
default and divides by the sample deviation. These estimators use the exact median (or
``percentile_approx`` when asked), the most frequent value with the smallest value winning a
tie, and centering with the population deviation (dividing by 1 when it is 0).
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lotline.operators import quantiles


def _outputs(stage) -> list[str]:
    if stage.isSet(stage.outputCols) and stage.getOutputCols():
        return stage.getOutputCols()
    return stage.getInputCols()


class _Stats(Params):
    values = Param(Params._dummy(), "values", "learned value per input column",
                   typeConverter=TypeConverters.toListString)
    approximate = Param(Params._dummy(), "approximate", "use percentile_approx",
                        typeConverter=TypeConverters.toBoolean)
    accuracy = Param(Params._dummy(), "accuracy", "percentile_approx accuracy",
                     typeConverter=TypeConverters.toInt)


class MedianImputerModel(Model, HasInputCols, HasOutputCols, _Stats, DefaultParamsReadable,
                         DefaultParamsWritable):
    """Fills nulls with learned medians; outputs are doubles."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def medians(self) -> dict[str, float | None]:
        return {c: (None if v == "" else float(v))
                for c, v in zip(self.getInputCols(), self.getOrDefault(self.values))}

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = {}
        for (c, m), out in zip(self.medians().items(), _outputs(self)):
            value = F.col(c).cast("double")
            fills[out] = value if m is None else F.coalesce(value, F.lit(m))
        return df.withColumns(fills)


class MedianImputer(Estimator, HasInputCols, HasOutputCols, _Stats, DefaultParamsReadable,
                    DefaultParamsWritable):
    """Learns each column's median over non-null values (two middle values averaged).

    Exact medians come from :func:`lotline.operators.quantiles.exact_medians`, which never
    gathers a column with many distinct values in one task.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, approximate=False, accuracy=10000):
        super().__init__()
        self._setDefault(approximate=False, accuracy=10000)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        approx = self.getOrDefault(self.approximate)
        acc = self.getOrDefault(self.accuracy)
        if approx:
            row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, acc).alias(c)
                           for c in cols]).first()
            found = {c: row[c] for c in cols}
        else:
            found = quantiles.exact_medians(df, cols)
        values = ["" if found[c] is None else repr(float(found[c])) for c in cols]
        model = MedianImputerModel(inputCols=cols, values=values)
        if self.isSet(self.outputCols):
            model._set(outputCols=self.getOutputCols())
        return model


class ModeImputerModel(Model, HasInputCols, HasOutputCols, _Stats, DefaultParamsReadable,
                       DefaultParamsWritable):
    """Fills nulls with learned most frequent values, cast back to each column's type."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def modes(self) -> dict[str, str | None]:
        return {c: (None if v == "\x00" else v)
                for c, v in zip(self.getInputCols(), self.getOrDefault(self.values))}

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = {}
        for (c, m), out in zip(self.modes().items(), _outputs(self)):
            dtype = df.schema[c].dataType
            fills[out] = F.col(c) if m is None else F.coalesce(F.col(c), F.lit(m).cast(dtype))
        return df.withColumns(fills)


def mode_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent non-null value of each column as text, with its count.

    All columns are counted in one pass. Of values with equal counts the smallest wins, where
    numbers compare as numbers.
    """
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    cells = F.explode(F.array(*[F.struct(
        F.lit(c).alias("feature"), (F.col(c) if c in numeric else F.lit(None)).cast("double").alias("number"),
        F.col(c).cast("string").alias("mode")) for c in cols])).alias("_cell")
    counts = df.select(cells).select("_cell.*").groupBy("feature", "number", "mode").agg(
        F.count("mode").alias("n"))
    best = counts.groupBy("feature").agg(F.min(F.when(F.col("n") > 0, F.struct(
        (-F.col("n")).alias("k"), "number", "mode"))).alias("b"))
    return best.select("feature", F.col("b.mode").alias("mode"), (-F.col("b.k")).alias("count"))


class ModeImputer(Estimator, HasInputCols, HasOutputCols, _Stats, DefaultParamsReadable,
                  DefaultParamsWritable):
    """Learns each column's most frequent non-null value; the smallest value wins a tie."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        cols = self.getInputCols()
        found = dict.fromkeys(cols) | {r["feature"]: r["mode"] for r in mode_table(df, cols).collect()}
        values = ["\x00" if found.get(c) is None else found[c] for c in cols]
        model = ModeImputerModel(inputCols=cols, values=values)
        if self.isSet(self.outputCols):
            model._set(outputCols=self.getOutputCols())
        return model


class _ScaleStats(Params):
    means = Param(Params._dummy(), "means", "learned means",
                  typeConverter=TypeConverters.toListFloat)
    sds = Param(Params._dummy(), "sds", "learned population standard deviations",
                typeConverter=TypeConverters.toListFloat)


class CenteredScalerModel(Model, HasInputCols, HasOutputCols, _ScaleStats,
                          DefaultParamsReadable, DefaultParamsWritable):
    """``(x - mean) / sd``, dividing by 1 where the deviation was 0."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, means=None, sds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, o, m, s in zip(self.getInputCols(), _outputs(self),
                              self.getOrDefault(self.means), self.getOrDefault(self.sds)):
            out[o] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s if s != 0 else 1.0)
        return df.withColumns(out)


class CenteredScaler(Estimator, HasInputCols, HasOutputCols, _ScaleStats,
                     DefaultParamsReadable, DefaultParamsWritable):
    """Learns means and population standard deviations in one aggregate pass."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> CenteredScalerModel:
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
        sds = [float(row[f"s{i}"] or 0.0) for i in range(len(cols))]
        model = CenteredScalerModel(inputCols=cols, means=means, sds=sds)
        if self.isSet(self.outputCols):
            model._set(outputCols=self.getOutputCols())
        return model


class _GuardParams(Params):
    target = Param(Params._dummy(), "target", "target column",
                   typeConverter=TypeConverters.toString)
    areas = Param(Params._dummy(), "areas", "area columns",
                  typeConverter=TypeConverters.toListString)
    targetLogged = Param(Params._dummy(), "targetLogged", "target is log1p-transformed",
                         typeConverter=TypeConverters.toBoolean)
    areasLogged = Param(Params._dummy(), "areasLogged", "area columns log1p-transformed",
                        typeConverter=TypeConverters.toListString)


class LogGuardModel(Transformer, _GuardParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies the saved log decisions to the area columns (and the target when present)."""

    @keyword_only
    def __init__(self, target=None, areas=None, targetLogged=None, areasLogged=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def target_logged(self) -> bool:
        return self.getOrDefault(self.targetLogged)

    def area_flags(self) -> dict[str, bool]:
        return {c: f == "true" for c, f in zip(self.getOrDefault(self.areas),
                                               self.getOrDefault(self.areasLogged))}

    def transform_features(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.log1p(c) if flag else F.col(c)
                               for c, flag in self.area_flags().items()})

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.transform_features(df)


def learn_log_guards(df: DataFrame, target: str, areas: list[str]) -> LogGuardModel:
    """Decide, over all of ``df``, which columns are log-transformed.

    The target is logged only if every value is > 0 (a null fails); an area column is logged
    unless it has a value below 0 (nulls are ignored, and an empty column counts as logged).
    """
    aggs = [F.coalesce(F.bool_and(F.coalesce(F.col(target) > 0, F.lit(False))), F.lit(True))
            .alias("t")]
    aggs += [F.coalesce(F.min(F.col(c)) >= 0, F.lit(True)).alias(f"a{i}")
             for i, c in enumerate(areas)]
    row = df.agg(*aggs).first()
    return LogGuardModel(target=target, areas=list(areas), targetLogged=bool(row["t"]),
                         areasLogged=["true" if row[f"a{i}"] else "false"
                                      for i in range(len(areas))])


class SortKeys(Transformer, HasInputCols, HasOutputCols, DefaultParamsReadable,
               DefaultParamsWritable):
    """Text keys whose binary order is the numeric order of integer columns.

    String indexing sorts categories as text; indexing these keys instead orders integer
    categories numerically (2 before 10).
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            o: F.lpad((F.col(c).cast("bigint") + F.lit(2 ** 31)).cast("string"), 10, "0")
            for c, o in zip(self.getInputCols(), self.getOutputCols())})
