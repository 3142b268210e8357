"""Property tests of the column helpers against plain Python versions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from talentlens.functions.columns import iso_date, round_half_away
from talentlens.functions.skills import split_skills


def _python_round(x: float, digits: int) -> float:
    # Exact decimal value of the double, then halves away from zero.
    q = Decimal(1).scaleb(-digits)
    return float(Decimal(x).quantize(q, rounding=ROUND_HALF_UP)) + 0.0


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(min_value=-10**7, max_value=10**7), min_size=50, max_size=200))
def test_round_half_away_on_halves_and_integers(spark, values):
    # Halves and quarters are exact in binary, so they test the tie rule itself.
    xs = [v / 4 for v in values] + [0.5, -0.5, 1.5, -2.5, 2.675, -0.04]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [(r.x, r.r0, r.r1) for r in df.select("x", round_half_away("x").alias("r0"), round_half_away("x", 1).alias("r1")).collect()]
    for x, r0, r1 in got:
        assert r0 == _python_round(x, 0), x
        if x * 4 == int(x * 4):
            assert r1 == _python_round(x, 1), x
    assert str(df.select(round_half_away(F.lit(-0.04), 1).alias("z")).first().z) == "0.0"


def _python_split(text):
    if text is None:
        return None
    out = []
    for token in text.split(";"):
        if token == "":
            continue
        token = token.strip(" ")
        if token not in out:
            out.append(token)
    return out


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab ;Aé", max_size=12)), min_size=30, max_size=80))
def test_split_skills_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.k for r in df.select("i", split_skills("s").alias("k")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_split(t), t


def test_iso_date_rejects_malformed_prefixes(spark):
    rows = [("2026-07-01",), ("2026-07-01T10:00:00Z",), ("2026-02-30",), ("26-07-01",), ("2026-7-1",), (None,), ("",)]
    got = [r.d for r in spark.createDataFrame(rows, "c string").select(iso_date("c").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2026-07-01", "2026-07-01", None, None, None, None, None]
