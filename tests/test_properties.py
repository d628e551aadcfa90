"""Column rules against plain-Python statements of the same rules, on generated values."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mailscope.functions.display import format_fixed, format_grouped
from mailscope.functions.files import file_number, is_extract_name
from mailscope.functions.zips import zip_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

zip_like = st.one_of(
    st.text(alphabet="0123456789", min_size=0, max_size=7),
    st.text(alphabet="0123456789 -Aa", min_size=0, max_size=10),
    st.none(),
)
names = st.one_of(
    st.builds(lambda pre, n, suf: f"{pre}{n}{suf}", st.sampled_from(["extract", "Extract", "extracts/extract", "x"]),
              st.one_of(st.integers(0, 10**6).map(str), st.just(""), st.just("_final_a")),
              st.sampled_from([".gz", ".GZ", ".gz.tmp", "_v2.gz", ".txt"])),
    st.text(max_size=12),
)


def _zip_key(v):
    if v is None:
        return None
    return v.zfill(5) if re.fullmatch(r"[0-9]{1,5}", v) else v


def _file_number(v):
    m = re.search(r"[0-9]+", v)
    return int(m.group(0)) if m else 0


def _is_extract(v):
    return "/" not in v and v.startswith("extract") and v.endswith(".gz")


@SETTINGS
@given(st.lists(zip_like, min_size=1, max_size=30))
def test_zip_key_pads_only_short_digit_strings(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "z string")
    got = [r.k for r in df.select(zip_key("z").alias("k")).collect()]
    assert got == [_zip_key(v) for v in values]


@SETTINGS
@given(st.lists(names, min_size=1, max_size=30))
def test_file_rules_match_plain_statements(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [(r.n, r.e) for r in df.select(file_number("p").alias("n"), is_extract_name("p").alias("e")).collect()]
    assert got == [(_file_number(v), _is_extract(v)) for v in values]


@SETTINGS
@given(st.lists(st.floats(min_value=-2000, max_value=2000, allow_nan=False), min_size=1, max_size=30),
       st.sampled_from([0, 1, 2]))
def test_display_rounding_matches_python_formatting(spark, values, decimals):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select(format_fixed("v", decimals).alias("f"), format_grouped("v", decimals).alias("g")).collect()
    assert [r.f for r in got] == [f"{v:.{decimals}f}" for v in values]
    assert [r.g for r in got] == [f"{v:,.{decimals}f}" for v in values]
