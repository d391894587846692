"""The typing rules, checked on generated text against a plain statement of the rule."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from indicator_lake.functions.values import parse_period, parse_value, value_outcome

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
INTEGER = re.compile(r"[+-]?\d+", re.ASCII)
SPACE = " \t\n\r\f\v"


def expected_value(v):
    if v is None:
        return "missing", 0.0
    t = v.strip(SPACE)
    if t == "":
        return "missing", 0.0
    if NUMBER.fullmatch(t):
        return "number", float(t)
    return "junk", None


def expected_period(v):
    if v is None:
        return None
    t = v.strip(SPACE)
    if INTEGER.fullmatch(t):
        n = int(t)
        return n if -2**31 <= n < 2**31 else None
    return None


ALPHABET = "0123456789+-.eE ,\t\n  aN/x"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12),
                  st.from_regex(r"\s*[+-]?\d{1,6}(\.\d{0,3})?([eE][+-]?\d{1,2})?\s*", fullmatch=True))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=200, max_size=200))
def test_value_and_period_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(value_outcome("v").alias("o"), parse_value("v").alias("x"), parse_period("v").alias("p")).collect()
    for v, r in zip(values, got):
        o, x = expected_value(v)
        assert r.o == o, (v, r)
        if x is None:
            assert r.x is None, (v, r)
        else:
            assert r.x is not None and (math.isclose(r.x, x, rel_tol=1e-15) or (math.isinf(x) and r.x == x)), (v, r)
        assert r.p == expected_period(v), (v, r)
