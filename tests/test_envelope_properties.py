"""Envelope status and flattening, checked on generated bodies against a plain statement of the rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from indicator_lake.functions.envelopes import envelope_status
from indicator_lake.operators import envelopes

FIELDS = ("DATABASE_ID", "REF_AREA", "OBS_VALUE", "DATA_SOURCE")

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.text(alphabet="abcé \"\\\n,", max_size=5))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["a", "b", "c"]), inner, max_size=3)), max_leaves=6)
elements = st.one_of(st.dictionaries(st.sampled_from(FIELDS), values, max_size=4), scalars)
bodies = st.one_of(
    st.builds(lambda v: json.dumps({"value": v}), st.lists(elements, max_size=4)),
    st.builds(lambda v: json.dumps({"value": v, "count": 1}), values),
    st.builds(json.dumps, values),
    st.builds(lambda v: json.dumps({"Value": v}), st.lists(elements, max_size=2)),
    st.builds(lambda s: s[:-1], st.builds(lambda v: json.dumps({"value": v}), st.lists(elements, min_size=1, max_size=2))),
    st.none())


def expected_status(body):
    if body is None:
        return "malformed"
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict) or "value" not in doc:
        return "missing_value"
    v = doc["value"]
    if not isinstance(v, list) or not v:
        return "empty_value"
    if any(not isinstance(e, dict) for e in v):
        return "non_object"
    return "ok"


def expected_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies, min_size=60, max_size=60))
def test_status_and_flatten_follow_the_rules(spark, batch):
    # Made-up answer bodies, many deliberately malformed.
    df = spark.createDataFrame([(i, "u", b) for i, b in enumerate(batch)], "fetch_id bigint, url string, body string")
    got = {r.fetch_id: r.s for r in df.select("fetch_id", envelope_status("body").alias("s")).collect()}
    for i, b in enumerate(batch):
        assert got[i] == expected_status(b), (b, got[i])
    ok = df.where(envelope_status("body") == "ok")
    rows = {(r.fetch_id, r.element_index): r for r in envelopes.flatten(ok, FIELDS).collect()}
    for i, b in enumerate(batch):
        if expected_status(b) != "ok":
            continue
        for j, el in enumerate(json.loads(b)["value"]):
            r = rows[(i, j)]
            for f in FIELDS:
                assert r[f] == expected_text(el.get(f)), (b, f, r[f])
