"""Column functions on small hand-built rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cellprint.functions.coords import e4_from_text, e4_text, grid_e4, half_up_mean_e4, truncated_text
from cellprint.functions.geo import great_circle_m
from cellprint.functions.labels import cause_name
from cellprint.functions.maps import map_from_lists_last_wins, merge_right_wins
from cellprint.functions.parse import strict_long, trim_space_cr
from cellprint.functions.scoring import UNEQUAL_LENGTH_DISTANCE, euclidean


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_truncated_text_pads_and_cuts_never_rounds(spark):
    got = one(spark, truncated_text(F.col("x"), 8), "x double",
              [(119.27589999,), (119.2,), (103.0,), (None,)])
    assert got == ["119.2758", "119.2000", "103.0000", None]


def test_e4_is_exact_and_truncates(spark):
    got = one(spark, e4_from_text(F.col("t")), "t string", [("119.2758",), ("25.12349",), ("-0.0005",)])
    assert got == [1192758, 251234, -5]


def test_grid_floors_to_multiples_of_five(spark):
    got = one(spark, grid_e4(F.col("e")), "e int", [(1192758,), (1192754,), (1192755,), (1192750,)])
    assert got == [1192755, 1192750, 1192755, 1192750]
    assert one(spark, e4_text(F.col("e")), "e long", [(1192755,), (260850,), (-5,)]) == [
        "119.2755", "26.0850", "-0.0005"]


def test_half_up_mean_is_exact(spark):
    # 119.2766 and 119.2769 average to 119.27675: exact half-up gives ...68.
    rows = [(1192766 + 1192769, 2), (5, 2), (-5, 2), (7, 3), (0, 0)]
    got = one(spark, half_up_mean_e4(F.col("s"), F.col("n")), "s long, n long", rows)
    assert got == [1192768, 3, -3, 2, None]


def test_great_circle_golden_and_laws(spark):
    rows = [(26.0851, 119.2758, 26.0857, 119.27675), (26.0857, 119.27675, 26.0851, 119.2758),
            (10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0), (None, 1.0, 2.0, 3.0)]
    got = one(spark, great_circle_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")),
              "a double, b double, c double, d double", rows)
    assert math.isclose(got[0], 115.984711, abs_tol=1e-5)
    assert math.isclose(got[0], got[1], rel_tol=1e-12)
    assert got[2] == 0.0
    assert math.isclose(got[3], math.pi * 6371000, rel_tol=1e-12)
    assert got[4] is None


def test_euclidean_golden_and_unequal_lengths(spark):
    rows = [([42.0, 30.0], [44.0, 10.0]), ([1.0], [1.0, 2.0])]
    got = one(spark, euclidean(F.col("x"), F.col("y")), "x array<double>, y array<double>", rows)
    assert math.isclose(got[0], 20.099751, abs_tol=1e-6)
    assert got[1] == UNEQUAL_LENGTH_DISTANCE


def test_map_last_position_wins_and_right_merge_wins(spark):
    rows = [(["a", "b", "a"], [1.0, 2.0, 3.0], {"a": 9.0, "c": 4.0})]
    df = spark.createDataFrame(rows, "ids array<string>, vals array<double>, r map<string,double>")
    m = df.select(map_from_lists_last_wins(F.col("ids"), F.col("vals")).alias("m"), "r")
    got = m.select("m", merge_right_wins(F.col("m"), F.col("r")).alias("x")).first()
    assert got["m"] == {"a": 3.0, "b": 2.0}
    assert got["x"] == {"a": 9.0, "b": 2.0, "c": 4.0}
    assert len(got["x"]) == len(got["m"]) + 2 - 1


def test_cause_names(spark):
    got = one(spark, cause_name(F.col("c")), "c int", [(1,), (2,), (6,), (0,), (7,), (None,)])
    assert got == ["weak coverage", "MOD3 interference", "high UE transmit power", "", "", ""]


def test_trim_and_strict_integers(spark):
    assert one(spark, trim_space_cr(F.col("t")), "t string", [(" Caldra\r",), ("\tX \n",)]) == ["Caldra", "X"]
    got = one(spark, strict_long(F.col("t")), "t string",
              [("806670470",), (" -12 ",), ("1.5",), ("abc",), ("99999999999999999999",)])
    assert got == [806670470, -12, None, None, None]
