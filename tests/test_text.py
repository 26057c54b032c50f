"""Text rules: stripping like Python's str.strip, ids, dates."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.functions.text import parse_date, parse_id, strip

WHITE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0       　"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=WHITE + "ab#", max_size=8), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(strip("s").alias("t")).collect()]
    assert got == [v.strip() for v in values]


def test_parse_id_and_date(spark):
    vals = [" 030017 ", "12a", "-1", "1.0", "", "99999999999999999999", "2024-02-29", "2023-02-29", " 2024-01-05 "]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    rows = df.select(parse_id("s").alias("i"), parse_date("s").alias("d")).collect()
    assert [r.i for r in rows][:6] == [30017, None, None, None, None, None]
    assert [str(r.d) if r.d else None for r in rows][6:] == ["2024-02-29", None, "2024-01-05"]
