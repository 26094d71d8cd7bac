import datetime as dt
import re

from pyspark.sql import functions as F

from wardhouse.functions import (
    clean_text, clean_text_first_only, decode_gender, decode_marital, duration_minutes, full_name, row_hash,
    text, title_case, whole_days,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_clean_removes_every_disallowed_character(spark):
    got = one_col(spark, ["a-b/c", "  \tJosé  ", None, "ok, fine; (yes)!", "x\u000by", "Straße"], clean_text)
    assert got == ["abc", "Jos  ", None, "ok, fine; (yes)!", "xy", "Strae"]


def test_clean_first_only_removes_one_character(spark):
    got = one_col(spark, ["a-b/c", "-  x", "plain", None], clean_text_first_only)
    assert got == ["ab/c", "x", "plain", None]


def test_clean_is_idempotent_and_ascii(spark):
    values = ["Ünïcödé – dash", "tab\there", "€100 & co#1"]
    once = one_col(spark, values, clean_text)
    twice = one_col(spark, once, clean_text)
    assert once == twice
    assert all(v.isascii() for v in once)


def test_title_case_words(spark):
    # Names below are made up for the test.
    got = one_col(spark, ["mary-ann", "o'NEIL", "JOSÉ", "d'arcy", "1st street_x", None], title_case)
    assert got == ["Mary-Ann", "O'Neil", "José", "D'Arcy", "1st Street_x", None]


def test_full_name_space_and_null(spark):
    # Names below are made up for the test.
    df = spark.createDataFrame([("mary-ann", "o'NEIL"), (None, "x"), ("a", None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Mary-Ann O'Neil", None, None]
    assert df.select(full_name("f", "l", "")).first()[0] == "Mary-AnnO'Neil"


def test_decoders_are_exact(spark):
    assert one_col(spark, ["M", "S", "D", "W", "m", " S", None], decode_marital) == [
        "MARRIED", "SINGLE", "DIVORCE", "(unknown)", "(unknown)", "(unknown)", "(unknown)"]
    assert one_col(spark, ["F", "M", "f", None], decode_gender) == ["FEMALE", "MALE", "(unknown)", "(unknown)"]


def test_row_hash_null_equals_empty(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "x string, y string")
    h = [r[0] for r in df.select(row_hash(["x", "y"])).collect()]
    assert h[0] == h[1]
    assert h[0] == df.sparkSession.sql("select md5('a::')").first()[0]


def test_durations(spark):
    t = dt.datetime
    rows = [(t(2022, 1, 1, 23), t(2022, 1, 2, 1)), (t(2022, 1, 1), t(2022, 1, 3, 0, 0, 1)),
            (t(2022, 1, 1, 0, 0, 0), t(2022, 1, 1, 0, 1, 40)), (t(2022, 1, 1, 0, 0, 0), t(2022, 1, 1, 0, 2, 30)),
            (t(2022, 1, 1, 0, 0, 0), t(2022, 1, 1, 0, 3, 30)), (t(2022, 1, 3), t(2022, 1, 1, 23))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    out = df.select(whole_days("s", "e").alias("d"), duration_minutes("s", "e").alias("m")).collect()
    assert [r.d for r in out] == [0, 2, 0, 0, 0, -1]
    assert [r.m for r in out][2:5] == [2, 2, 4]


def test_kept_characters_are_listed_singly(spark):
    """Ranges in a class make Java try one after the other for every character."""
    assert not re.search(r"\w-\w", text.DISALLOWED_CHAR + text.FIRST_DISALLOWED)
    values = [f"x{chr(n)}y" for n in range(1, 0x250)]
    kept = "[^A-Za-z0-9 \t\r\n\f,.'\";:!?()_&%$#@]"
    assert one_col(spark, values, clean_text) == [re.sub(kept, "", v) for v in values]


def test_plain_words_are_capitalised_like_others(spark):
    values = ["mARY", "Z", "", "mary\n", "mary ann", "élan", "o'NEIL", None]
    assert one_col(spark, values, title_case) == ["Mary", "Z", "", "Mary\n", "Mary Ann", "Élan", "O'Neil", None]
