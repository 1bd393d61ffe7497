import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgestar.functions import (money_form, normalize_name, occupancy_flag, parse_date,
                                 parse_money, season, word_set)
from lodgestar.functions.dates import date_parts, valid_date_text
from lodgestar.functions.money import is_plain_money


def test_parse_money_strips_symbols_and_keeps_null(spark):
    df = spark.createDataFrame([("$1,250.00",), ("$95.50",), (None,), ("-3",)], "p string")
    got = [r[0] for r in df.select(parse_money(F.col("p"))).collect()]
    assert got == [1250.0, 95.5, None, -3.0]


@pytest.mark.parametrize("bad", ["abc", "$", "1d", "nan", "1e5", "Infinity"])
def test_parse_money_rejects_non_plain_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "p string")
    with pytest.raises(Exception, match="cannot parse price"):
        df.select(parse_money(F.col("p"))).collect()


def test_parse_date_is_strict(spark):
    ok = spark.createDataFrame([("2019-01-01",), (None,)], "d string").select(parse_date(F.col("d"))).collect()
    assert [r[0] for r in ok] == [dt.date(2019, 1, 1), None]
    for bad in ["2019-02-30", "2019-1-05", "2019-01-01 10:00"]:
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "d string").select(parse_date(F.col("d"))).collect()


def test_occupancy_flag_counts_everything_but_lower_t_as_occupied(spark):
    df = spark.createDataFrame([("t",), ("T",), ("f",), ("F",), (None,), ("x",)], "a string")
    assert [r[0] for r in df.select(occupancy_flag(F.col("a"))).collect()] == [0, 1, 1, 1, 1, 1]


def test_normalize_name_strips_unicode_whitespace(spark):
    df = spark.createDataFrame([("\tgullwick\xa0",), (" Old Tannery  ",), ("　X ",), ("\x1cA\x1f",),
                                (None,)], "s string")
    got = [r[0] for r in df.select(normalize_name(F.col("s"))).collect()]
    assert got == ["gullwick", "old tannery", "x", "a", None]


def test_date_parts_use_iso_week_and_calendar_year(spark):
    df = spark.createDataFrame([("2018-12-31",), ("2021-01-01",), ("2024-12-30",)], "d string")
    parts = date_parts(parse_date(F.col("d")))
    rows = df.select(parts["year"], parts["week"], parts["season"]).collect()
    assert [tuple(r) for r in rows] == [(2018, 1, "Winter"), (2021, 53, "Winter"), (2024, 1, "Winter")]


def test_season_of_null_month_is_fall(spark):
    df = spark.createDataFrame([(None,), (4,), (7,), (10,)], "m int")
    assert [r[0] for r in df.select(season(F.col("m"))).collect()] == ["Fall", "Spring", "Summer", "Fall"]


def test_money_form(spark):
    df = spark.createDataFrame([(None,), ("$1,234.00",), ("$12.00",), ("12,x",)], "p string")
    assert [r[0] for r in df.select(money_form(F.col("p"))).collect()] == ["null", "separators", "plain", "bad"]


def test_word_set_splits_on_non_letters(spark):
    df = spark.createDataFrame([("Bright, \"quiet\" flat—bright Café 2",)], "t string")
    assert sorted(df.select(word_set(F.col("t"))).first()[0]) == ["2", "bright", "café", "flat", "quiet"]


def test_text_with_a_trailing_newline_is_not_clean(spark):
    row = spark.createDataFrame([("2024-01-01\n", "$12.00\n")], "d string, m string").select(
        valid_date_text(F.col("d")).alias("d"), is_plain_money(F.col("m")).alias("m")).first()
    assert (row["d"], row["m"]) == (False, False)
