"""Hand-built cases of the valuation rules, on small made-up rows."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

import compare
from lotline.functions import features, parsing
from lotline.operators import (comparables, evaluation, preprocessing, profiles, quantiles,
                               validation)
from lotline.plans import sales
from lotline.sources import schemas


def one(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_number_text_and_finite(spark):
    df = spark.createDataFrame([("12",), ("x",), ("inf",), ("nan",), (" 30 ",), ("1e400",)], "t string")
    got = [r[0] for r in df.select(parsing.parse_number_text(F.col("t"))).collect()]
    assert got == [12.0, None, None, None, 30.0, None]
    nums = spark.createDataFrame([(1.5,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)],
                                 "x double")
    assert [r[0] for r in nums.select(parsing.finite_or_null(F.col("x"))).collect()] == \
        [1.5, None, None, None, None]


def test_integer_text(spark):
    df = spark.createDataFrame([("2",), ("2.5",), ("",), (" 3",), ("-1",), ("+4",), ("99999999999",)],
                               "t string")
    got = [r[0] for r in df.select(parsing.parse_integer_text(F.col("t"))).collect()]
    assert got == [2, None, None, 3, -1, 4, None]


def test_lot_text(spark):
    df = spark.createDataFrame([("8450.5",), ("",), ("0",), ("-40",), ("1e4",), (" 9000",),
                                ("12,500",), (None,), (".5",), ("8450\n",)], "t string")
    got = [r[0] for r in df.select(parsing.parse_lot_text(F.col("t"))).collect()]
    assert got == [8450.5, None, None, None, None, None, None, None, 0.5, None]


def quotes(spark, rows):
    return spark.createDataFrame(rows, schemas.QUOTE_REQUESTS)


def test_quote_validation_order(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    df = quotes(spark, [(1, "A", "2", "5", None, None, t), (2, "A", "2.5", "5", None, True, t),
                        (3, "A", None, "5", None, True, t), (4, None, "x", "5", None, True, t),
                        (5, "A", "7", "-1", "", False, t), (5, "A", "7", "-1", "", False, t)])
    got = {r["request_id"]: r for r in one(validation.validate_quote_requests(df))}
    assert got[1]["error"] is None and got[1]["cluster"] == 2 and got[1]["run_price_comparison"] is False
    assert got[2]["error"] == "invalid_integer" and got[2]["cluster"] is None
    assert got[3]["error"] == "missing_field"
    assert got[4]["error"] == "missing_field"
    assert got[5]["error"] is None and got[5]["cluster"] == 7 and got[5]["quality"] == -1
    assert len(got) == 5


def appraisal(spark, rows):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, *r, t) for i, r in enumerate(rows)],
                                 schemas.APPRAISAL_REQUESTS)


def test_appraisal_validation(spark):
    df = appraisal(spark, [
        ("A", "9000", "7.9", "1500", "0", "2.5", "-0.5"),
        ("A", "9000", "7", "1500", "0", "2.5", "-1"),
        ("A", "0", "7", "1500", "0", "2.5", "-1"),
        ("A", "9000", "7", "NaN", "0", "2.5", "3"),
        ("A", "9000", "7", "1500", "0", None, "3"),
        ("A", "9000", "7", "1500", "-1", "2.5", "3"),
        ("A", "9e3", "ten", "1500", "0", "2.5", "3"),
        ("A", " 30 ", "7", "1500", "0", "two", " 30 "),
    ])
    got = {r["request_id"]: r for r in one(validation.validate_appraisal_requests(df))}
    assert got[0]["error"] is None and got[0]["OverallQual"] == 7 and got[0]["AgeSold"] == 0
    assert got[1]["error"] == "invalid_AgeSold"
    assert got[2]["error"] == "invalid_LotArea"
    assert got[3]["error"] == "invalid_GrLivArea"
    assert got[4]["error"] == "missing_field"
    assert got[5]["error"] == "invalid_TotalBsmtSF"
    assert got[6]["error"] == "invalid_OverallQual"
    assert got[7]["error"] == "invalid_TotalBath"
    assert got[1]["LotArea"] is None


def serving(spark, rows):
    return spark.createDataFrame(rows, "Id bigint, Neighborhood string, Cluster int, "
                                       "OverallQual int, LotArea double, GrLivArea double, "
                                       "SalePrice double")


def test_nearest_tie_goes_to_lower_id(spark):
    s = serving(spark, [(2, "A", 1, 5, 900.0, 1.0, 10.0), (1, "A", 1, 5, 1100.0, 1.0, 20.0),
                        (3, "B", 1, 5, 1000.0, 1.0, 30.0)])
    req = spark.createDataFrame([(10, "A", 1, 1000.0), (11, "C", 1, 1000.0), (12, "A", 1, 950.0)],
                                "request_id bigint, Neighborhood string, cluster int, "
                                "lot_area_used double")
    got = {r["request_id"]: r for r in one(comparables.nearest_comparable(req, s))}
    assert got[10]["comp_id"] == 1 and got[10]["found"]
    assert not got[11]["found"] and got[11]["comp_id"] is None and got[11]["neighborhood"] is None
    assert got[12]["comp_id"] == 2


def test_lot_band_bounds_are_inclusive(spark):
    s = serving(spark, [(1, "B", 0, 5, 799.0, 1.0, 1.0), (2, "B", 0, 5, 800.0, 1.0, 2.0),
                        (3, "B", 1, 5, 1200.0, 1.0, 4.0), (4, "B", 0, 5, 1201.0, 1.0, 8.0),
                        (5, "A", 0, 5, 1000.0, 1.0, 16.0), (6, "b", 0, 5, 1000.0, 1.0, 32.0)])
    req = spark.createDataFrame([(10, "A", 1000.0)],
                                "request_id bigint, Neighborhood string, lot_area_used double")
    got = {r["neighborhood"]: r for r in one(comparables.lot_band_prices(req, s))}
    assert set(got) == {"B", "b"}
    assert got["B"]["sales"] == 2 and got["B"]["mean_price"] == 3.0


def test_lot_bands_with_huge_prices(spark):
    rows = [(1, "A", 1000.0, 9e18), (2, "A", 1000.0, 9e18), (3, "A", 2000.0, 100.25), (4, "A", 3000.0, 9e18),
            (5, "B", 2000.0, 7.5)]
    serving = spark.createDataFrame(rows, "Id long, Neighborhood string, LotArea double, SalePrice double")
    asked = spark.createDataFrame([(1, "C", 1000.0), (2, "C", 2000.0)],
                                  "request_id long, Neighborhood string, lot_area_used double")
    got = {(r.request_id, r.neighborhood): r.mean_price for r in comparables.lot_band_prices(asked, serving).collect()}
    assert got == {(1, "A"): 9e18, (2, "A"): 100.25, (2, "B"): 7.5}


def test_size_comparison_single_and_ties(spark):
    bands = spark.createDataFrame([(1, "B", 5.0, 1), (1, "A", 5.0, 2), (2, "C", 7.0, 1)],
                                  "request_id bigint, neighborhood string, mean_price double, "
                                  "sales bigint")
    req = spark.createDataFrame([(1, 100.0), (2, 200.0), (3, 300.0)],
                                "request_id bigint, lot_area_used double")
    got = {r["request_id"]: r for r in one(comparables.size_comparison(req, bands))}
    assert got[1]["highest_neighborhood"] == "A" and got[1]["lowest_neighborhood"] == "A"
    assert got[2]["highest_neighborhood"] == "C" == got[2]["lowest_neighborhood"]
    assert not got[3]["found"] and got[3]["highest_price"] is None
    assert got[3]["target_lot_area"] == 300.0


def test_price_band_drops_missing_living_area_before_count(spark):
    s = serving(spark, [(1, "B", 0, 5, 1.0, 10.0, 100.0), (2, "B", 0, 6, 1.0, 20.0, 100.0),
                        (3, "B", 0, 7, 1.0, None, 100.0), (4, "C", 0, 5, 1.0, 1.0, 100.0),
                        (5, "C", 0, 6, 1.0, 1.0, 105.0), (6, "C", 0, 7, 1.0, 1.0, 110.0)])
    req = spark.createDataFrame([(1, "A", True, 100.0), (2, "A", False, 100.0), (3, "A", True, 0.0)],
                                "request_id bigint, Neighborhood string, "
                                "run_price_comparison boolean, price double")
    got = one(comparables.price_band_profiles(req, s))
    assert [(r["request_id"], r["neighborhood"], r["sales"]) for r in got] == [(1, "C", 3)]
    assert got[0]["quality"] == 6.0


def test_price_comparison_keeps_first_five_by_name(spark):
    rows = [(1, n, 5.0, 1.0, 1.0, 3) for n in "FEDCBA"]
    prof = spark.createDataFrame(rows, "request_id bigint, neighborhood string, quality double, "
                                       "liv_area double, lot_area double, sales bigint")
    got = one(comparables.price_comparison(prof).orderBy("rank"))
    assert [r["neighborhood"] for r in got] == list("ABCDE")


def test_segment_mean_lot_falls_back_to_all_rows(spark):
    df = spark.createDataFrame([("A_1", None), ("B_1", 100.0), ("B_1", 300.0), (None, 500.0)],
                               "Neighborhood_and_Category string, LotArea double")
    got = {r[0]: r[1] for r in profiles.segment_mean_lot(df).collect()}
    assert got == {"A_1": 300.0, "B_1": 200.0}


def test_cluster_profile_fills_with_cluster_median(spark):
    df = spark.createDataFrame([(0, 1, 1.0, 1.0, 1.0), (0, 2, 2.0, 2.0, 2.0),
                                (0, 9, 9.0, 9.0, 9.0), (0, None, None, None, None)],
                               "Cluster int, OverallQual int, GrLivArea double, "
                               "TotalBsmtSF double, SalePrice double")
    r = one(profiles.cluster_profiles(df))[0]
    assert r["sales"] == 4 and math.isclose(r["mean_quality"], 3.5)
    assert math.isclose(r["mean_price"], 3.5)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 170.0)], "actual double, predicted double")
    r = one(evaluation.regression_metrics(df))[0]
    assert r["mse"] == 500 and r["mae"] == 20 and r["median_abs_error"] == 20
    assert math.isclose(r["mape"], 0.125) and math.isclose(r["r2"], 0.8)


def test_log_metrics_without_prices_above_one(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.1, 0.2)], "log_label double, log_pred double")
    assert one(evaluation.log_model_metrics(df))[0]["mape"] is None


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (30.0,)], "residual double")
    got = {r["bin"]: r for r in one(evaluation.residual_histogram(df))}
    assert len(got) == 30 and got[1]["count"] == 1 and got[30]["count"] == 1
    assert sum(r["count"] for r in got.values()) == 2 and got[30]["upper"] == 30.0
    flat = spark.createDataFrame([(5.0,), (5.0,)], "residual double")
    assert [(r["bin"], r["count"]) for r in one(evaluation.residual_histogram(flat))] == [(1, 2)]


def test_density_matches_direct_sum(spark):
    vals = [-3.0, -1.0, 0.0, 0.5, 2.0, 7.0]
    df = spark.createDataFrame([(v,) for v in vals], "residual double")
    got = sorted(one(evaluation.residual_density(df)), key=lambda r: r["point"])
    n = len(vals)
    mean = sum(vals) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = sd * n ** -0.2
    for r in got[::37]:
        x = min(vals) + r["point"] * (max(vals) - min(vals)) / 199
        want = sum(math.exp(-((x - v) / h) ** 2 / 2) / math.sqrt(2 * math.pi) for v in vals) / (n * h)
        assert math.isclose(r["density"], want, rel_tol=1e-9)
    flat = spark.createDataFrame([(1.0,), (1.0,)], "residual double")
    assert all(r["density"] is None for r in one(evaluation.residual_density(flat)))


def test_age_and_bath(spark):
    df = spark.createDataFrame([(2000, 2001, None, None, 2, 1), (2000, None, 1, 1, None, None)],
                               "YrSold int, YearBuilt int, BsmtFullBath int, BsmtHalfBath int, "
                               "FullBath int, HalfBath int")
    got = df.select(features.age_sold(F.col("YrSold"), F.col("YearBuilt")).alias("a"),
                    features.total_bath(F.col("BsmtFullBath"), F.col("BsmtHalfBath"),
                                        F.col("FullBath"), F.col("HalfBath")).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [(0, 2.5), (None, 1.5)]


def test_segment_key_keeps_null(spark):
    df = spark.createDataFrame([("A", 3), (None, 3), ("A", None)], "n string, c int")
    got = [r[0] for r in df.select(features.segment_key(F.col("n"), F.col("c"))).collect()]
    assert got == ["A_3", None, None]


def test_log_guards(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, -1.0), (5.0, 5.0, None, 5.0)],
                               "SalePrice double, LotArea double, GrLivArea double, TotalBsmtSF double")
    g = preprocessing.learn_log_guards(df, "SalePrice", ["LotArea", "GrLivArea", "TotalBsmtSF"])
    assert g.target_logged() is False
    assert g.area_flags() == {"LotArea": True, "GrLivArea": True, "TotalBsmtSF": False}
    out = g.transform(df).collect()
    assert out[1]["GrLivArea"] is None and math.isclose(out[1]["LotArea"], math.log1p(5.0))
    assert out[0]["TotalBsmtSF"] == -1.0


def test_median_mode_and_scaling(spark):
    df = spark.createDataFrame([(1.0, "b", 1.0), (2.0, "a", 3.0), (3.0, None, None),
                                (10.0, None, None), (None, None, None)],
                               "x double, s string, z double")
    med = preprocessing.MedianImputer(inputCols=["x"]).fit(df)
    assert med.medians() == {"x": 2.5}
    mode = preprocessing.ModeImputer(inputCols=["s"]).fit(df)
    assert mode.modes() == {"s": "a"}
    sc = preprocessing.CenteredScaler(inputCols=["z"], outputCols=["zz"]).fit(df.where("z IS NOT NULL"))
    assert [r["zz"] for r in sc.transform(df.where("z IS NOT NULL")).collect()] == [-1.0, 1.0]
    const = spark.createDataFrame([(4.0,), (4.0,)], "z double")
    sc2 = preprocessing.CenteredScaler(inputCols=["z"]).fit(const)
    assert [r["z"] for r in sc2.transform(const).collect()] == [0.0, 0.0]


def test_one_hot_unseen_is_zeros(spark):
    from pyspark.ml import Pipeline
    from lotline.operators import models
    fit = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    model = Pipeline(stages=models.one_hot("k", "v")).fit(fit)
    out = models.features_array(model.transform(spark.createDataFrame([("z",), ("b",)], "k string")), "v")
    assert [r["v"] for r in out.collect()] == [[0.0, 0.0, 0.0], [0.0, 1.0, 0.0]]


@pytest.fixture(params=["one range", "many ranges"])
def ranges(spark, request):
    """Without adaptive plans even few rows are sorted into several ranges."""
    spark.conf.set("spark.sql.adaptive.enabled", str(request.param == "one range").lower())
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_exact_medians(spark, ranges):
    rng = random.Random(7)
    cases = [[1.0, 2.0, 3.0, 10.0], [rng.gauss(0, 1) for _ in range(3001)],
             [float(rng.randint(0, 5)) for _ in range(2000)],
             [rng.random() * 1e6 for _ in range(1500)] + [1.7e308, -1.7e308]]
    for vals in cases:
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
        assert quantiles.exact_medians(df, ["x"]) == {"x": statistics.median(vals)}
    empty = spark.createDataFrame([(None,)], "x double")
    assert quantiles.exact_medians(empty, ["x"]) == {"x": None}
    assert quantiles.exact_medians(spark.createDataFrame([(1.7e308,)] * 2, "x double"), ["x"]) == {"x": 1.7e308}


def test_csv_sales_reader_maps_missing_tokens(spark, tmp_path):
    from lotline.sources import tables
    path = tmp_path / "sales.csv"
    # Made-up rows for the test, with the missing-value tokens spreadsheets write.
    path.write_text("Id,Neighborhood,LotArea,SalePrice\n1,NA,8450,208500\n2,Alpha,N/A,181500\n"
                    "3,NULL,9600,\n4,Beta,oops,1e5\n")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("Id", T.LongType()),
                           T.StructField("Neighborhood", T.StringType()),
                           T.StructField("LotArea", T.DoubleType()),
                           T.StructField("SalePrice", T.DoubleType())])
    got = {r["Id"]: r for r in one(tables.read_sales_csv(spark, str(path), schema))}
    assert got[1]["Neighborhood"] is None and got[1]["LotArea"] == 8450.0
    assert got[2]["LotArea"] is None and got[3]["SalePrice"] is None
    assert got[4]["LotArea"] is None and got[4]["SalePrice"] == 100000.0


def test_json_requests_read_numbers_as_text(spark, tmp_path):
    from lotline.sources import tables
    path = tmp_path / "q.json"
    # Made-up requests: numbers and text mixed, one field missing.
    path.write_text('{"request_id": 1, "Neighborhood": "A", "Cluster": 2, "OverallQual": 7.9}\n'
                    '{"request_id": 2, "Neighborhood": "B", "Cluster": "3", "OverallQual": "7"}\n')
    req = tables.read_requests_json(spark, str(path), "quote")
    got = {r["request_id"]: r for r in one(validation.validate_quote_requests(req))}
    assert got[1]["error"] is None and got[1]["cluster"] == 2 and got[1]["quality"] == 7
    assert got[2]["error"] is None and got[2]["cluster"] == 3 and got[2]["LotArea"] is None


def test_select_and_coerce(spark):
    from lotline.operators import cleaning
    df = spark.createDataFrame([("1", "x", 2.5, "inf"), ("7.9", "y", None, "12")],
                               "Cluster string, name string, LotArea double, SalePrice string")
    assert cleaning.select_features(df, kind="numeric").columns == ["LotArea"]
    assert cleaning.select_features(df, kind="string", exclude=("name",)).columns == \
        ["Cluster", "SalePrice"]
    got = cleaning.coerce_numeric(df).collect()
    assert [(r["Cluster"], r["SalePrice"]) for r in got] == [(1, None), (7, 12.0)]


def test_reader_rejects_a_file_with_other_columns_or_types(spark, tmp_path):
    from lotline.sources import tables
    wrong = tmp_path / "home_sales.parquet"
    spark.createDataFrame([(1, "x")], "Id string, Neighborhood string").write.parquet(str(wrong))
    with pytest.raises(tables.SchemaMismatch):
        tables.read_home_sales(spark, str(tmp_path))


def test_group_medians(spark, ranges):
    rng = random.Random(11)
    rows = [(g, round(rng.gauss(g, 2), 3), rng.randint(0, 3)) for g, n in [(0, 7), (1, 900), (2, 1501), (3, 60)]
            for _ in range(n)]
    rows += [(2, 1e300, 1), (2, -1e300, None), (1, None, 2), (None, 3.0, 3), (4, None, None)]
    df = spark.createDataFrame(rows, "g int, x double, y int")
    got = {r["g"]: (r["x"], r["y"]) for r in quantiles.group_medians(df, ["g"], ["x", "y"]).collect()}
    want = {g: tuple(statistics.median(r[i] for r in rows if r[0] == g and r[i] is not None) for i in (1, 2))
            for g in range(4)}
    assert got == want


def test_cluster_profiles_from_many_ranges_match_duckdb(spark, small, ranges):
    got = compare.spark_rows(sales.cluster_profiles(spark, small))
    want = compare.duck_rows(compare.duck(small), sales.CLUSTER_PROFILES_SQL)
    assert compare.mismatches(got, want, ["Cluster"]) == []
