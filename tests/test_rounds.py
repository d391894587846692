"""Behaviour of ingest rounds and page checks on answers made up for these tests."""

import json

from pyspark.sql import functions as F

from indicator_lake.functions.envelopes import inspect
from indicator_lake.operators import envelopes
from indicator_lake.plans import ingest

PLAN = ("request_id long, dataset string, method string, url string, path string, "
        "params array<struct<name:string,value:string>>")


def plan_of(spark, *requests):
    return spark.createDataFrame([(i, d, m, u, "data", []) for i, (d, m, u) in enumerate(requests)], PLAN)


def test_one_parser_for_status_and_elements(spark):
    large = json.dumps({"value": [{"OBS_VALUE": "x" * 150_000_000}]})
    assert inspect(large) == ("ok", 1)
    bodies = ['{"value": [{"A": 1}]} more', '{"a": 1, "a": 2, "value": [{"OBS_VALUE": 1.50}]}', '{"value": [{"OBS_VALUE": "\\ud800"}]}', "NaN", None]
    pages = spark.createDataFrame(list(enumerate(bodies)), "fetch_id long, body string").withColumn("url", F.lit("u"))
    seen = envelopes.validate(pages)
    assert [r.envelope_status for r in seen.orderBy("fetch_id").collect()] == ["malformed", "ok", "ok", "malformed", "malformed"]
    rows = envelopes.flatten(seen.where("envelope_status = 'ok'"), ["OBS_VALUE"]).orderBy("fetch_id").collect()
    assert [r.OBS_VALUE for r in rows] == ["1.50", "?"]


def test_bodies_stay_out_of_the_shuffle(spark, sf0001):
    plan = ingest.envelope_validate(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    exchange = [line for line in plan.splitlines() if "Aggregate" in line]
    assert exchange and not any("body" in line for line in exchange)


def test_plan_without_an_indicator_parameter(spark):
    assert envelopes.planned_pages(plan_of(spark, ("A", "GET", "http://a"))).first().indicator is None
