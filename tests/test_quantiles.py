import random

from trendmill.operators.quantiles import approx_medians, exact_medians


def _brute(values, kind):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    n = len(v)
    if kind == "lower":
        return v[(n - 1) // 2]
    return (v[(n - 1) // 2] + v[n // 2]) / 2


def test_exact_medians_match_brute_force(spark):
    rnd = random.Random(7)
    # Many ties at zero and a hot value, plus nulls; an empty column.
    a = [0.0] * 600 + [rnd.uniform(-5, 5) for _ in range(401)] + [None] * 50
    b = [float(rnd.randint(0, 3)) for _ in range(1051)]
    rows = list(zip(a, b, [None] * len(a)))
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    for kind in ("interpolated", "lower"):
        got = exact_medians(df, ["a", "b", "c"], kind=kind)
        assert got["a"] == _brute(a, kind)
        assert got["b"] == _brute(b, kind)
        assert got["c"] is None
        assert exact_medians(df, ["a", "b", "c"], kind=kind, few=20) == got


def test_exact_medians_when_sketch_bracket_misses(spark):
    rnd = random.Random(3)
    a = [rnd.uniform(0, 1) for _ in range(3000)]
    df = spark.createDataFrame([(x,) for x in a], "a double")
    # A very coarse sketch makes a bracket too narrow to be trusted; the result stays exact.
    assert exact_medians(df, ["a"], accuracy=2, few=10)["a"] == _brute(a, "interpolated")
    assert exact_medians(df, ["a"], kind="lower", accuracy=3, few=10)["a"] == _brute(a, "lower")


def test_exact_medians_narrow_over_several_rounds(spark):
    df = spark.range(200_000).selectExpr("cast(hash(id) as double) as a")
    values = [r["a"] for r in df.collect()]
    assert exact_medians(df, ["a"], few=5)["a"] == _brute(values, "interpolated")


def test_even_count_interpolates(spark):
    df = spark.createDataFrame([(80.0,), (91.0,), (100.0,), (120.0,)], "x double")
    assert exact_medians(df, ["x"])["x"] == 95.5
    assert exact_medians(df, ["x"], kind="lower")["x"] == 91.0


def test_approx_median_within_rank_error(spark):
    rnd = random.Random(11)
    a = [0.0] * 3000 + [rnd.uniform(-100, 100) for _ in range(5000)]
    df = spark.createDataFrame([(x,) for x in a], "a double").repartition(4)
    m = approx_medians(df, ["a"], 0.01)["a"]
    n = len(a)
    below = sum(1 for x in a if x < m)
    at_or_below = sum(1 for x in a if x <= m)
    assert m in a
    assert below <= n / 2 + 0.01 * n and at_or_below >= n / 2 - 0.01 * n


def test_bracket_miss_is_detected(spark):
    import math

    from trendmill.operators.quantiles import _ranked_values

    df = spark.createDataFrame([(float(x),) for x in range(100)], "a double")
    # A bracket entirely above the middle ranks: the ranks land on the -inf sentinel.
    found = _ranked_values(df, ["a"], {"a": (49, 50)}, {"a": (70.0, 80.0)})
    assert math.isinf(found["a"][0]) and math.isinf(found["a"][1])
    assert _ranked_values(df, ["a"], {"a": (49, 50)}, {"a": (40.0, 60.0)})["a"] == (49.0, 50.0)
    assert _ranked_values(df, ["a"], {"a": (49, 50)}, None)["a"] == (49.0, 50.0)
