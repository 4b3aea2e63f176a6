"""Clean sales, market bands, serving rows and the row sets each model trains on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.functions import features, parsing
from lotline.sources import schemas

AREA_AND_PRICE = ("LotArea", "GrLivArea", "TotalBsmtSF", "SalePrice")
SALE_NAMES = [n for n, _ in schemas.SALE_COLUMNS]


def select_features(df: DataFrame, cols: list[str] | None = None, kind: str | None = None,
                    exclude: tuple[str, ...] = ()) -> DataFrame:
    """Project columns by name, or by kind (``"numeric"`` or ``"string"``) from the schema."""
    if cols is None:
        cols = [f.name for f in df.schema.fields
                if kind is None
                or (kind == "numeric" and isinstance(f.dataType, T.NumericType))
                or (kind == "string" and isinstance(f.dataType, T.StringType))]
    return df.select(*[c for c in cols if c not in exclude])


NUMERIC_SERVING = ("LotArea", "SalePrice", "OverallQual", "GrLivArea", "TotalBsmtSF", "Cluster")


def coerce_numeric(df: DataFrame, cols=NUMERIC_SERVING) -> DataFrame:
    """Make ``cols`` numbers: text that is not a finite number becomes null; columns that are
    absent are skipped. ``Cluster`` and ``OverallQual`` become integers (truncated)."""
    out = {}
    for c in cols:
        if c not in df.columns:
            continue
        value = parsing.finite_or_null(F.col(c).try_cast("double"))
        out[c] = value.cast("int") if c in ("Cluster", "OverallQual") else value
    return df.withColumns(out)


def nullify_non_finite(df: DataFrame, cols=AREA_AND_PRICE) -> DataFrame:
    """Turn NaN and +/-infinity into null in ``cols``; every other value is kept as stored."""
    return df.withColumns({c: parsing.finite_or_null(F.col(c)) for c in cols})


def clean_sales(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per sale Id, with non-finite numbers as null and no arrival time.

    Rows sharing an Id are copies of one sale, so a distinct over the sale columns leaves one
    row per Id. It runs as a hash aggregate that combines copies map-side before the shuffle.
    A job that needs only some columns passes them as ``columns`` (Id is always kept): the
    distinct then covers only those, and the scan reads only those.
    """
    cols = SALE_NAMES if columns is None else ["Id", *[c for c in columns if c != "Id"]]
    deduped = raw.select(*cols).distinct()
    return nullify_non_finite(deduped, [c for c in AREA_AND_PRICE if c in cols])


def band_sales(clean: DataFrame) -> DataFrame:
    """Add the fixed-band stand-in market category and the segment key."""
    return (clean
            .withColumn("Cluster", features.price_band(F.col("SalePrice")))
            .withColumn("Neighborhood_and_Category",
                        features.segment_key(F.col("Neighborhood"), F.col("Cluster"))))


def with_segment_key(df: DataFrame) -> DataFrame:
    """Add ``Neighborhood_and_Category`` from the rows' Neighborhood and Cluster."""
    return df.withColumn("Neighborhood_and_Category",
                         features.segment_key(F.col("Neighborhood"), F.col("Cluster")))


SERVING_REQUIRED = ("Neighborhood", "LotArea", "SalePrice", "OverallQual", "Cluster")
# Sale columns the serving rows and the segment lookups are derived from.
SERVING_SOURCE = ["Id", "Neighborhood", "OverallQual", "LotArea", "GrLivArea", "TotalBsmtSF",
                  "SalePrice"]
SERVING_COLUMNS = ("Id", "Neighborhood", "Cluster", "Neighborhood_and_Category", "OverallQual",
                   "LotArea", "GrLivArea", "TotalBsmtSF", "SalePrice")


def serving_rows(banded: DataFrame) -> DataFrame:
    """The sales valuation lookups may use: neighborhood, lot, price, grade and category present."""
    return banded.dropna(subset=list(SERVING_REQUIRED)).select(*SERVING_COLUMNS)


SIMPLE_COLUMNS = ("Id", "Neighborhood_and_Category", "LotArea", "OverallQual", "SalePrice")


def simple_training_rows(banded: DataFrame) -> DataFrame:
    """Rows and columns of the simple model: segment key, lot area, grade and price present."""
    return select_features(banded, list(SIMPLE_COLUMNS)).dropna()


def age_and_bath(clean: DataFrame) -> DataFrame:
    """Each sale's age at sale and weighted bathroom count."""
    return clean.select(
        "Id",
        features.age_sold(F.col("YrSold"), F.col("YearBuilt")).alias("AgeSold"),
        features.total_bath(F.col("BsmtFullBath"), F.col("BsmtHalfBath"),
                            F.col("FullBath"), F.col("HalfBath")).alias("TotalBath"))


ADVANCED_FEATURES = ("LotArea", "OverallQual", "GrLivArea", "TotalBsmtSF", "TotalBath", "AgeSold")
ADVANCED_COLUMNS = ("Id", "Neighborhood", "LotArea", "OverallQual", "GrLivArea", "TotalBsmtSF",
                    "TotalBath", "AgeSold", "SalePrice")


def advanced_training_rows(clean: DataFrame) -> DataFrame:
    """The advanced model's raw rows: seven features and price, for every finite price."""
    derived = clean.select(
        "*",
        features.age_sold(F.col("YrSold"), F.col("YearBuilt")).alias("AgeSold"),
        features.total_bath(F.col("BsmtFullBath"), F.col("BsmtHalfBath"),
                            F.col("FullBath"), F.col("HalfBath")).alias("TotalBath"))
    return derived.where(F.col("SalePrice").isNotNull()).select(*ADVANCED_COLUMNS)
