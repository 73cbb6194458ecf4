"""Band boundaries, name rules and strict field parsing."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerline.functions import bands, money, parsing, text
from ledgerline.operators.silver import drop_empty_rows, require_key


def _one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_value_segment_bounds_are_inclusive(spark):
    got = _one_col(spark, [499.99, 500.0, 999.99, 1000.0, None], "double", bands.value_segment)
    assert got == ["Valor base", "Valor medio", "Valor medio", "Alto valor", "Valor base"]


def test_activity_band(spark):
    got = _one_col(spark, [1, 2, 3, 40, None], "int", bands.activity_band)
    assert got == ["Baja", "Media", "Alta", "Alta", "Baja"]


def test_ticket_band(spark):
    got = _one_col(spark, [249.99, 250.0, 499.99, 500.0, None], "double", bands.ticket_band)
    assert got == ["Ticket bajo", "Ticket medio", "Ticket medio", "Ticket alto", "Ticket bajo"]


def test_balance_category_null_and_nan(spark):
    values = [-1.0, 499.99, 500.0, 1999.99, 2000.0, math.nan, None]
    got = _one_col(spark, values, "double", bands.balance_category)
    assert got == ["Bajo", "Bajo", "Medio", "Medio", "Alto", "Alto", None]


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame(
        [("Ana", "Ríos"), ("Ana", None), (None, "Ríos"), (" Ana", "Ríos ")], "a string, b string"
    )
    got = [r[0] for r in df.select(text.full_name("a", "b")).collect()]
    assert got == ["Ana Ríos", None, None, " Ana Ríos "]


def test_city_and_type_keys(spark):
    df = spark.createDataFrame([("  Ciénaga Roja ", " retiro")], "c string, t string")
    row = df.select(text.city_key("c"), text.type_key("t")).first()
    assert tuple(row) == ("ciénaga roja", "RETIRO")


def test_national_id_repair(spark):
    values = ["00959111", "0095-9111", "0095 9111", "0095911", "0095911A", None]
    df = spark.createDataFrame([(v,) for v in values], "n string")
    rows = df.select(text.national_id_is_valid("n"), text.repaired_national_id("n")).collect()
    assert [tuple(r) for r in rows] == [
        (True, "00959111"),
        (False, "00959111"),
        (False, "00959111"),
        (False, None),
        (False, None),
        (False, None),
    ]


def test_split_and_unquote(spark):
    long = '"' + '""' * 6000 + '"'
    lines = ['a,,"b,c","say ""hi""",', "x", "", '"open,quote', 'ab "c,d" e,"f"g', f"{long},z"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = [r[0] for r in df.select(parsing.parse_fields("line")).collect()]
    assert got[0] == ["a", None, "b,c", 'say "hi"', None]
    assert got[1] == ["x"]
    assert got[2] == [None]
    assert got[3] == ['"open,quote']
    assert got[4] == ['ab "c,d" e', '"f"g']
    assert got[5] == ['"' * 6000, "z"]
    opens = [r[0] for r in df.select(parsing.has_open_quote("line")).collect()]
    assert opens == [False, False, False, True, False, False]


def test_strict_integer(spark):
    values = ["42", "+5", "-7", " 5", "12x", "3000000000", "99999999999999999999", "1.0", None]
    got = _one_col(spark, values, "string", parsing.to_long_strict)
    assert got == [42, 5, -7, None, None, 3000000000, None, None, None]


def test_strict_date(spark):
    values = ["2024-02-29", "2023-02-29", "2024-02-30", "02/01/2024", "2024-2-01", "2024-01-01\r"]
    got = _one_col(spark, values, "string", parsing.to_date_strict)
    assert [str(v) if v else None for v in got] == ["2024-02-29", None, None, None, None, None]


def test_strict_decimal(spark):
    values = ["12.50", "-3", "+0.25", "1.234,50", "N/A", "1e5", ".5", "5.", "zz"]
    got = _one_col(spark, values, "string", parsing.to_double_strict)
    assert got == [12.5, -3.0, 0.25, None, None, None, None, None, None]


def test_drop_one_trailing_cr(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",), ("\r",)], "line string")
    got = [r[0] for r in df.select(parsing.drop_trailing_cr("line")).collect()]
    assert got == ["a", "a\r", "a", ""]


def test_drop_empty_rows_and_require_key(spark):
    df = spark.createDataFrame(
        [(1, 2.0), (None, None), (None, float("nan")), (None, 3.0)], "k bigint, v double"
    )
    assert drop_empty_rows(df).count() == 2
    assert [r.k for r in require_key(df, "k").collect()] == [1]


def test_amounts_finer_than_a_millionth_are_summed(spark):
    df = spark.createDataFrame([(0.0000004,)] * 10 + [(0.1,)] * 3, "x double")
    small, cents = (df.where(c).agg(money.exact_sum("x")).first()[0] for c in ("x < 0.01", "x > 0.01"))
    assert abs(small - 0.000004) < 1e-15 and cents == 0.3
