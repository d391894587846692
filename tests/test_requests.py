"""Requests that must be repeated, and requests that carry a body."""

import datetime
import json

import pytest

from indicator_lake.operators import envelopes
from indicator_lake.plans import ingest
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["retry_plan", "rest_post"])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_request_reports_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(ingest, name)(spark, folder), duck(folder, getattr(ingest, name.upper() + "_SQL")))


def test_failures_are_counted_since_the_last_usable_answer(spark):
    at = [datetime.datetime(2026, 3, 1, hour) for hour in range(4)]
    fetches = spark.createDataFrame(
        [("a", 1, at[0], 500, "malformed"), ("a", 2, at[1], 200, "ok"), ("a", 3, at[2], 500, "ok"), ("a", 4, at[2], 200, "empty_value"),
         ("b", 5, at[0], 404, "malformed"), ("c", 6, at[0], 500, "malformed"), ("c", 7, at[3], 200, "ok")],
        "url string, fetch_id long, fetched_at timestamp_ntz, http_status int, envelope_status string")
    plan = spark.createDataFrame([(9, "D", "a"), (8, "E", "a"), (1, "D", "b"), (2, "D", "c"), (3, "D", "d")],
                                 "request_id long, dataset string, url string")
    got = {r.url: tuple(r)[1:] for r in envelopes.unanswered(plan, fetches).collect()}
    assert got == {"a": (8, "E", "empty_value", 2, at[1]), "b": (1, "D", "http_error", 1, None), "d": (3, "D", "never_fetched", 0, None)}
