"""Column functions: tokens, lower-casing, record fields, strict integers, bands."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linemill.functions import age_band, format_report, lower_case, register_sql_function, register_sql_functions
from linemill.functions import split_fields, field, strict_int, tokens


def _one(spark, expr, value, schema="s STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    (" a\tb\fc ", ["a", "b", "c"]),
    ("c\x0bd e\xa0f", ["c\x0bd", "e\xa0f"]),
    ("A a a,", ["A", "a", "a,"]),
    ("x​y z\r\nw", ["x​y", "z", "w"]),
    ("", []),
    ("  ", []),
])
def test_tokens(spark, text, expected):
    assert _one(spark, tokens("s"), text) == expected


def test_tokens_of_null_explode_to_nothing(spark):
    df = spark.createDataFrame([(None,)], "s STRING")
    assert df.select(F.explode(tokens("s"))).count() == 0


@pytest.mark.parametrize("text,expected", [
    ("HIVE", "hive"),
    ("ÄÖÜ", "äöü"),
    ("ΟΔΟΣ", "οδος"),
    ("ΣΑΣ ΟΔΟΣ.", "σας οδος."),
    ("İ", "i̇"),
    ("Ǆ", "ǆ"),
    ("ﬁ", "ﬁ"),
    ("K", "k"),
    ("Ω", "ω"),
    ("", ""),
    (None, None),
])
def test_lower_case_is_unicode_full_mapping(spark, text, expected):
    assert _one(spark, lower_case("s"), text) == expected


def test_sql_function_registered(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT to_lower('ABC İ') AS a, to_lower(CAST(NULL AS STRING)) AS b").first()
    assert row["a"] == "abc i̇" and row["b"] is None


def test_sql_function_is_inlined(spark):
    register_sql_functions(spark)
    plan = spark.sql("SELECT to_lower('X') AS a")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


# Made-up integer spellings, valid and malformed.
@pytest.mark.parametrize("text,expected", [
    ("+5", 5), ("007", 7), ("-12", -12), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("2147483648", None), (" 5", None), ("5 ", None),
    ("1.5", None), ("", None), ("١٢", None), ("5\n", None), ("+", None), (None, None),
])
def test_strict_int(spark, text, expected):
    assert _one(spark, strict_int("s"), text) == expected


@pytest.mark.parametrize("line,n,fields", [
    ("a,b,,", 4, ["a", "b", "", ""]),
    ("", 1, ["", None, None, None]),
    ("a", 1, ["a", None, None, None]),
    ('"a,b",5', 3, ['"a', 'b"', "5", None]),
])
def test_split_fields(spark, line, n, fields):
    df = spark.createDataFrame([(line,)], "s STRING")
    f = split_fields("s")
    row = df.select(F.size(f).alias("n"), *[field(f, i).alias(f"f{i}") for i in range(1, 5)]).first()
    assert row["n"] == n and [row[f"f{i}"] for i in range(1, 5)] == fields
    joined = df.select(F.array_join(f, ",").alias("j")).first()["j"]
    assert joined == line


@pytest.mark.parametrize("age,band", [(-1, 0), (0, 0), (19, 0), (20, 1), (50, 1), (51, 2), (99, 2),
                                      (None, None)])
def test_age_band(spark, age, band):
    assert _one(spark, age_band("a"), age, "a INT") == band


def test_format_report(spark):
    df = spark.createDataFrame([("Ana b", 7, "f,x", -3)], "n STRING, a INT, s STRING, c INT")
    assert df.select(format_report("n", "a", "s", "c")).first()[0] == "Ana b,age-7,sex-f,x,score--3"


def test_format_report_rejects_null(spark):
    df = spark.createDataFrame([(None, 7, "f", 3)], "n STRING, a INT, s STRING, c INT")
    with pytest.raises(Exception):
        df.select(format_report("n", "a", "s", "c")).collect()


def test_hour_and_epoch_ignore_the_session_time_zone(spark):
    import datetime as dt

    from linemill.functions import epoch_millis, hour_start

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 2, 15, 7, 59, 1, 999999),)], "t TIMESTAMP_NTZ")
        row = df.select(hour_start("t").alias("h"), epoch_millis("t").alias("ms")).first()
        assert row["h"] == dt.datetime(2026, 2, 15, 7, 0)
        assert row["ms"] == 1771113600000 + (7 * 3600 + 59 * 60 + 1) * 1000 + 999
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_own_sql_function(spark):
    register_sql_function(spark, "initial", "s STRING", "STRING", "left(s, 1)")
    rows = spark.sql("SELECT initial(w) AS i FROM VALUES ('word'), (''), (NULL) AS t(w)").collect()
    assert [r.i for r in rows] == ["w", "", None]


def test_lower_case_ignores_a_turkish_default_locale(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    before = locale.getDefault()
    text = "TITLE İI É ΑΣ"
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        register_sql_functions(spark)
        df = spark.createDataFrame([(text,)], "s STRING")
        df.createOrReplaceTempView("shouted")
        got = [df.select(lower_case("s")).first()[0], spark.sql("SELECT to_lower(s) FROM shouted").first()[0]]
    finally:
        locale.setDefault(before)
    assert got == [text.lower()] * 2
