import math

from pyspark.sql import functions as F

from trendmill.functions import keyed_uniform, lenient_date, lenient_double, null_if_na, poisson_cdf_table, split_tokens


def test_lenient_double(spark):
    # Made-up measure texts, deliberately malformed in the ways exports are.
    cases = [
        ("1000", 1000.0), ("1000.0", 1000.0), ("1e3", 1000.0), (" 12 ", 12.0), ("-3.5", -3.5), (".5", 0.5), ("5.", 5.0),
        ("+7", 7.0), ("1.234500e+07", 12345000.0), ("0", 0.0), ("NaN", None), ("inf", None), ("1,000", None), ("1d", None),
        ("2f", None), ("unknown", None), ("-", None), ("?", None), ("n.a.", None), ("", None), (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(lenient_double("t")).collect()]
    assert got == [v for _, v in cases]


def test_lenient_date(spark):
    # Made-up date texts, several deliberately invalid.
    cases = ["2019-02-28", "2019-02-30", "2019-04-31", "2019", "2019-3-7", "07/03/2019", "NaT", " 2019-01-01", "2020-02-29", None]
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = [None if r[0] is None else r[0].isoformat() for r in df.select(lenient_date("t")).collect()]
    assert got == ["2019-02-28", None, None, None, None, None, None, None, "2020-02-29", None]


def test_na_tokens_exact(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("na",), ("",), ("#N/A",), ("None",), ("x",)], "t string")
    got = [r[0] for r in df.select(null_if_na("t")).collect()]
    assert got == [None, " NA", "na", None, None, None, "x"]


def test_split_tokens_unicode_strip(spark):
    rows = [("\tAdventure\xa0, Drama, ,Drama",), (" Drama ,,Action, Drama",), ("",), (None,), ("Sci-Fi & Fantasy, drama",)]
    df = spark.createDataFrame(rows, "g string")
    got = [r[0] for r in df.select(split_tokens("g")).collect()]
    assert got == [["Adventure", "Drama", "Drama"], ["Drama", "Action", "Drama"], [], [], ["Sci-Fi & Fantasy", "drama"]]


def test_keyed_uniform_matches_md5(spark):
    import hashlib

    ids = [0, 1, 42, 1000000000347, -5]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = [r[0] for r in df.select(keyed_uniform("id", 42, "resample")).collect()]
    want = [int(hashlib.md5(f"42:resample:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in ids]
    assert got == want


def test_poisson_table_brute_force():
    for lam in (0.25, 1.0, 3.7):
        table = poisson_cdf_table(lam)
        total = 0.0
        for k, p in enumerate(table[:20]):
            total += math.exp(-lam) * lam**k / math.factorial(k)
            assert abs(p - total) < 1e-12
        assert table[-1] > 1 - 1e-12
    assert poisson_cdf_table(0.0) == [1.0]


def test_poisson_quantile_column(spark):
    from trendmill.functions import poisson_quantile

    lam = 1.5
    us = [0.0, 0.1, 0.22313, 0.5, 0.9, 0.999999]
    df = spark.createDataFrame([(u,) for u in us], "u double")
    got = [r[0] for r in df.select(poisson_quantile(F.col("u"), lam)).collect()]
    table = poisson_cdf_table(lam)
    want = [next(k for k, p in enumerate(table) if p >= u) for u in us]
    assert got == want
