"""Choosing, saving and reusing models, and whole rounds, on landed tables and small made-up ones."""

import pytest
from pyspark.sql import functions as F
from indicator_lake.operators import envelopes
from indicator_lake.plans import  selection
from tests.conftest import assert_same_rows, duck

VALUES = "DATABASE_ID string, REF_AREA string, TIME_PERIOD int, OBS_VALUE double"


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_new_data_is_scored_by_saved_models(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(selection.new_data_scoring_job(spark, folder), duck(folder, selection.NEW_DATA_SCORING_SQL), rel=1e-6)


def test_repeated_keys_and_missing_statuses(spark):
    # A made-up body whose element repeats a key.
    pages = spark.createDataFrame([("d", 1, '{"value": [{"a": 1, "a": null, "b": 2}, {"a": 3}]}')], "dataset string, fetch_id long, body string")
    assert {tuple(r) for r in envelopes.key_profile(pages).collect()} == {("d", "a", 2, 1, 1), ("d", "b", 1, 0, 1)}
    plan = spark.createDataFrame([(1, "d", "u")], "request_id long, dataset string, url string")
    fetches = spark.createDataFrame([("u", 5, None, "ok")], "url string, fetch_id long, http_status int, envelope_status string").withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    assert [(r["reason"], r["n_failures"]) for r in envelopes.unanswered(plan, fetches).collect()] == [("http_error", 1)]
