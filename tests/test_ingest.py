import os

import pytest
from pyspark.sql import functions as F

from indicator_lake.functions.envelopes import envelope_status, value_length
from indicator_lake.operators import envelopes
from indicator_lake.plans import ingest
from tests.conftest import assert_same_rows, duck

LAKE = {"rest_fetch", "payload_archive", "ingest_job", "api_to_refined_stats", "table_landing_job",
        "landed_clean_job"}


@pytest.mark.parametrize("name", ["request_dedup", "rest_fetch", "payload_archive", "envelope_validate",
                                  "envelope_flatten", "envelope_key_profile", "fetch_failure_report",
                                  "late_landing_report", "page_coverage", "iso_timestamps", "ingest_job",
                                  "api_to_refined_stats", "page_freshness", "landed_clean_job"])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_ingest_reports_match_sql(spark, request, which, name, tmp_path):
    d = request.getfixturevalue(which)
    kwargs = {"lake_root": str(tmp_path / "lake")} if name in LAKE else {}
    got = getattr(ingest, name)(spark, d, **kwargs)
    assert_same_rows(got, duck(d, getattr(ingest, name.upper() + "_SQL")), rel=1e-9)


def test_request_plan_gives_the_urls_of_a_finished_plan(spark, sf0001):
    finished = "SELECT DISTINCT dataset, 'GET' AS method, url, 10 AS timeout_s FROM fetch_requests"
    assert_same_rows(ingest.build_request_plan(spark, sf0001), duck(sf0001, finished))


def test_envelope_statuses(spark):
    # Made-up answer bodies, some deliberately broken.
    bodies = [('{"value":[{"a":1,"b":null},{"a":"2","c":{"z":1}}]}', "ok", 2), ("{}", "missing_value", None),
              ('{"value":[]}', "empty_value", 0), ('{"value":null}', "empty_value", None),
              ('{"value":{"a":1}}', "empty_value", None), ('{"value":[{"a":1},3]}', "non_object", 2),
              ('{"value":[{"a":1},null]}', "non_object", 2), ("{bad", "malformed", None), (None, "malformed", None),
              ("[1]", "missing_value", None), ('{"Value":[{"a":1}]}', "missing_value", None),
              (' { "value" : [ {"a" : 1} ] } ', "ok", 1)]
    df = spark.createDataFrame([(b,) for b, _, _ in bodies], "body string")
    got = [(r.s, r.n) for r in df.select(envelope_status("body").alias("s"), value_length("body").alias("n")).collect()]
    assert got == [(s, n) for _, s, n in bodies]


def test_flatten_keeps_number_text_and_json(spark):
    # A made-up answer body.
    body = '{"value":[{"OBS_VALUE":1.50,"SEX":true,"DATA_SOURCE":{"n":"é","v":[1, 2.0]},"REF_AREA":"X"},{"OBS_VALUE":1.234E+05}]}'
    pages = spark.createDataFrame([(1, "u", body)], "fetch_id bigint, url string, body string")
    rows = envelopes.flatten(pages, ("OBS_VALUE", "SEX", "DATA_SOURCE", "REF_AREA", "INDICATOR")).orderBy("element_index").collect()
    assert (rows[0].OBS_VALUE, rows[0].SEX, rows[0].DATA_SOURCE, rows[0].INDICATOR) == ("1.50", "true", '{"n":"é","v":[1,2.0]}', None)
    assert rows[1].OBS_VALUE == "1.234E+05"


def test_table_landing_skips_empty(spark, sf0001, tmp_path):
    from indicator_lake.lake import Lake

    lake = Lake(str(tmp_path / "lake"))
    actor = spark.read.parquet(f"{sf0001}/actor.parquet")
    rep = {r.table_name: r for r in ingest.land_tables(spark, {"actor": actor, "none": actor.limit(0)}, lake).collect()}
    assert rep["actor"].written and rep["actor"].n_rows == 200 and not rep["none"].written
    assert not os.path.exists(tmp_path / "lake" / "raw" / "tables" / "none")
    back = spark.read.option("header", "true").csv(str(tmp_path / "lake" / "raw" / "tables" / "actor"))
    assert back.count() == 200
    assert back.where(F.col("last_update").contains("T")).count() == 200


def test_api_to_refined_rerun_changes_nothing(spark, odd, tmp_path):
    root = str(tmp_path / "lake")
    a = ingest.api_to_refined_stats(spark, odd, lake_root=root).collect()
    b = ingest.api_to_refined_stats(spark, odd, lake_root=root).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
