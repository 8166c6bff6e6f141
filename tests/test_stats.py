"""Timing statistics and the aligned report text."""

from roadmatch.operators.timing import header_line, series_stats, stats_report


def test_report_text(spark):
    rows = [(k, i, float(v)) for i, (k, v) in enumerate(
        [("key1", 1), ("key1", 2), ("key1", 3), ("longer_key2", 1), ("longer_key2", 2), ("longer_key2", 3)]
    )]
    samples = spark.createDataFrame(rows, "key string, ord long, value double")
    lines = sorted(r.line for r in stats_report(samples, "key", "ord", "value").collect())
    text = "\n" + "\n".join([header_line("prefixCsv")] + lines)
    expected = (
        "\nprefixCsv,action,   mean>2,    std>2,     mean,      std,      min,      max,    count"
        "\nkey1       ,    3.000,    0.000,    2.000,    0.816,    1.000,    3.000,    3.000"
        "\nlonger_key2,    3.000,    0.000,    2.000,    0.816,    1.000,    3.000,    3.000"
    )
    assert text == expected


def test_short_series_have_null_trimmed_stats(spark):
    samples = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 7.0), ("b", 3, 1.0)], "key string, ord long, value double")
    got = {r.key: r for r in series_stats(samples, ["key"], "ord", "value").collect()}
    assert got["a"].mean_gt2 is None and got["a"].std_gt2 is None and got["a"].n == 2
    assert got["a"].std == 1.0 and got["b"].std == 0.0


def test_trimming_follows_order_not_arrival(spark):
    rows = [("a", 5, 100.0), ("a", 1, 1.0), ("a", 2, 2.0), ("a", 3, 10.0)]
    s = series_stats(spark.createDataFrame(rows, "key string, ord long, value double").repartition(3), ["key"], "ord", "value")
    r = s.first()
    assert r.mean_gt2 == 55.0 and r.n == 4
