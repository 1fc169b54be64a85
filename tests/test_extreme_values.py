"""Values at the edges of what the parser, the sums and the stored layers take."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tiered_etl.functions.numbers import exact_count, exact_sum, round_mean, round_sum
from tiered_etl.sources.reports import qualifying
from tiered_etl.sources.sinks import read_layer, replace_batches

LONG = 200_000


def test_large_amounts_are_summed(spark):
    df = spark.createDataFrame([(1e22,), (5.0,), (float("nan"),), (float("inf"),), (None,)], "v double")
    totals = df.agg(exact_sum("v").alias("s"), exact_count("v").alias("n"))
    assert tuple(totals.select(round_sum("s"), round_mean("s", "n"), "n").first()) == (1e22 + 5, 5e21 + 2.5, 2)
    with pytest.raises(Exception, match="too large"):
        spark.createDataFrame([(1e300,)], ["v"]).agg(exact_sum("v")).collect()


@pytest.mark.parametrize(("total", "count", "mean"), [
    ("10000000000030000", 7000, 1428571428575.71), ("-10000000000030000", 7000, -1428571428575.71),
    ("99999999999999999999999999999999.999999", 1, 1e32), ("2.010", 2, 1.01), ("0.015", 3, 0.01), ("7", 0, None),
])
def test_means_are_rounded_at_every_size(spark, total, count, mean):
    df = spark.createDataFrame([(total, count)], "s string, n long").withColumn("s", F.col("s").cast("decimal(38,6)"))
    assert df.select(round_mean("s", "n")).first()[0] == mean


def test_reports_hold_one_object(spark):
    bodies = ['{"a":1}', ' {"a":1}\n', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1},{"b":2}', "[1]", "", None]
    df = spark.createDataFrame([(f"/r/pipeline_metrics_{i}.json", b) for i, b in enumerate(bodies)], "report_path string, body string")
    assert sorted(r.report_path for r in qualifying(df).collect()) == ["/r/pipeline_metrics_0.json", "/r/pipeline_metrics_1.json"]


def test_empty_text_and_null_stay_apart_in_folders(spark, scratch):
    day = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(day, "", 1), (day, None, 2), (day, "A", 3), *[(day, "B", 4)] * 50], "batch date, vendor string, n int")
    for _ in range(2):
        assert replace_batches(spark, df, scratch, [day], "batch", ["vendor"]) == {day: 53}
    stored = read_layer(spark, scratch, df.drop("batch").schema, ["vendor"])
    assert sorted(map(tuple, stored.select("n", "vendor").distinct().collect())) == [(1, ""), (2, None), (3, "A"), (4, "B")]
