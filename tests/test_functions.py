"""Line parsing, tokenising and hash draws on small rows that include the awkward cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from rivulet.functions.draws import hash52, uniform_draw
from rivulet.functions.parsing import indexed_line, line_tokens, number_line


def test_tokens_follow_single_space_splitting(spark):
    lines = [
        ("a b a", ["a", "b", "a"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("A a,", ["A", "a,"]),
        ("x\r", ["x\r"]),
        ("café café", ["café", "café"]),
        ("a b c", ["a b", "c"]),
        (None, None),
    ]
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], "i INT, line STRING")
    got = {r["i"]: r["t"] for r in df.select("i", line_tokens("line").alias("t")).collect()}
    for i, (_, expected) in enumerate(lines):
        assert got[i] == expected, lines[i]


def test_number_lines_accept_only_whole_32_bit_integers(spark):
    good = {"7": 7, "+7": 7, "-7": -7, "007": 7, "2147483647": 2147483647, "-2147483648": -2147483648}
    bad = [" 7", "7 ", "7\n", "7\r", "7.0", "", "x", "2147483648", "-2147483649", "1e3", "12,5", "0x1f",
           "NaN", "--4", "٣٤", None]
    rows = [(k,) for k in good] + [(b,) for b in bad]
    df = spark.createDataFrame(rows, "line STRING")
    valid, value = number_line("line")
    result = {r["line"]: (r["v"], r["x"]) for r in df.select("line", valid.alias("v"), value.alias("x")).collect()}
    for line, expected in good.items():
        assert result[line] == (True, expected)
    for line in bad:
        assert result[line] == (False, None), line


def test_generator_lines_are_classified(spark):
    cases = {
        "57 1": ("ok", 57, 1),
        "0 8": ("ok", 0, 8),
        "9 16 extra": ("ok", 9, 16),
        "57": ("bad", None, None),
        "57  2": ("bad", None, None),
        "x 3": ("bad", None, None),
        "7.0 2": ("bad", None, None),
        " 5 6": ("bad", None, None),
        "5 6\r": ("bad", None, None),
        "5 0": ("rejected", 5, 0),
        "5 -1": ("rejected", 5, -1),
        "99999999999999999999 1": ("bad", None, None),
        None: ("bad", None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "line STRING")
    status, value, idx = indexed_line("line")
    got = {r["line"]: (r["s"], r["v"], r["i"]) for r in df.select("line", status.alias("s"), value.alias("v"), idx.alias("i")).collect()}
    assert got == cases


def test_hash_draws_match_known_values(spark):
    row = spark.range(1, 2).select(
        hash52(42, "admit", F.col("id")).alias("h"), uniform_draw(42, "admit", F.col("id")).alias("u")
    ).first()
    assert row["h"] == 3928323357890959
    assert abs(row["u"] - 0.8723) < 1e-4
