"""Exact quantiles against numpy, with values spread over many partitions."""

import math

import numpy as np

from connscrub.operators.profile import numeric_summary
from connscrub.operators.quantiles import exact_quantiles

INF = math.inf


def test_quantiles_equal_numpy(spark):
    r = np.random.default_rng(1)
    columns = {
        "unique": r.normal(size=5000), "hot": np.where(r.random(5000) < 0.6, 0.0, r.integers(-9, 9, 5000)),
        "gaps": np.where(r.random(5000) < 0.9, np.nan, r.random(5000)), "none": np.full(5000, np.nan), "same": np.full(5000, 7.5),
    }
    rows = [tuple(None if math.isnan(v) else float(v) for v in row) for row in zip(*columns.values(), strict=True)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(5)
    shares = (0.0, 0.1, 0.25, 0.5, 0.999, 1.0)
    got = {r.column_name: r.quantiles for r in exact_quantiles(df, list(columns), shares).collect()}
    assert set(got) == set(columns) - {"none"}
    for name, values in got.items():
        assert np.allclose(values, np.nanquantile(columns[name], shares), rtol=1e-12, atol=1e-12), name


def test_values_span_partitions_and_no_task_holds_a_column(spark):
    df = spark.range(20_000).selectExpr("cast(id AS double) AS a", "cast(id % 3 AS double) AS b")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keep small partitions apart
    try:
        got = {r.column_name: r.quantiles for r in exact_quantiles(df, ["a", "b"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert got == {"a": [4999.75, 9999.5, 14999.25], "b": [0.0, 1.0, 2.0]}


def test_summary_of_few_infinite_and_no_values(spark):
    df = spark.createDataFrame([(1.0, -INF, None), (4.0, INF, None), (None, INF, None)], "a double, b double, c double")
    got = {r.column_name: tuple(r)[1:] for r in numeric_summary(df, ["a", "b", "c", "absent"]).collect()}
    assert got["a"] == (2, 2.5, math.sqrt(4.5), 1.0, 1.75, 2.5, 3.25, 4.0)
    assert got["b"][4:] == (got["b"][4], INF, INF, INF) and got["b"][3] == -INF
    assert got["c"] == (0, *[None] * 7)
    assert {r.column_name: r.count for r in numeric_summary(df.filter("false"), ["a"]).collect()}.keys() == {"a"}
