"""Column builders: normalisation, number parsing, rounding and safe division."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlens.functions.arith import exact_sum, round_half_even, sdiv
from ledgerlens.functions.text import normalise, parse_decimal, parse_integer, strip


def test_normalise_and_strip(spark):
    df = spark.createDataFrame(
        [("  Depreciação e Amortização ",), ("juros s/ capital",), (None,), ("\tÁÇÑ ü ",)], "s string"
    )
    got = [tuple(r) for r in df.select(normalise("s"), strip("s")).collect()]
    assert got[0] == ("DEPRECIACAO E AMORTIZACAO", "Depreciação e Amortização")
    assert got[1][0] == "JUROS S/ CAPITAL"
    assert got[2] == ("", None)
    assert got[3][0] == "ACN U"


def test_number_parsing(spark):
    values = ["790892.0000000000", "1200.00", "35", "-150.50", " 7 ", "NA", "1.234,56", "", "1e5", "NaN", ".5", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got == [790892.0, 1200.0, 35.0, -150.5, 7.0, None, None, None, None, None, 0.5, None]
    ints = [r[0] for r in df.select(parse_integer("s")).collect()]
    assert ints[2] == 35 and ints[4] == 7 and ints[0] is None and ints[-1] is None


def test_rounding_is_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (1.015,), (-0.0001,), (None,), (-2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 0).alias("a")).collect()]
    assert got[:2] == [2.0, 4.0]
    two = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert two[2] == 1.01
    assert two[3] == 0.0 and math.copysign(1.0, two[3]) == 1.0
    assert two[4] is None


def test_safe_division_and_exact_sum(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, -2.0), (1.0, None), (0.1, 4.0), (0.2, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(sdiv(F.col("a"), F.col("b"))).collect()]
    assert got[:3] == [None, -0.5, None]
    total = df.agg(exact_sum(F.col("a"))).first()[0]
    assert total == 3.3
