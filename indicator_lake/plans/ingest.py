"""Ingest: fetch planned API pages, validate and flatten them, land relational tables.

In these jobs the landed ``api_pages`` table plays the API: the answer to a
url is its row with the greatest fetched_at (ties: greatest fetch_id),
served through :class:`~indicator_lake.sources.rest.ReplayTransport`. A live
round passes :class:`~indicator_lake.sources.rest.HttpTransport` instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.envelopes import OK
from ..functions.timestamps import iso_text, landing_text, ntz_micros
from ..functions.values import typed_observations
from ..lake import Lake
from ..operators import envelopes, stats
from ..sources import csv_io, rest, serving
from ..sources.landed import api_pages, fetch_requests, read_landed
from .clean import clean_landed
from .common import PARSED_PERIOD_SQL, PARSED_VALUE_SQL, lake_for

FIELDS = ("DATABASE_ID", "INDICATOR", "REF_AREA", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "SEX",
          "COMMENT_OBS", "DATA_SOURCE")
RELATIONAL_TABLES = ("actor", "film", "film_language", "rental_customer")


def _pages(spark, source_dir):
    return envelopes.distinct_fetches(api_pages(spark, source_dir))


def request_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ingest plan reduced to distinct requests."""
    return rest.dedup_requests(fetch_requests(spark, source_dir))


REQUEST_DEDUP_SQL = """
SELECT method, url, min(request_id) AS first_request_id, arg_min(dataset, request_id) AS dataset,
       arg_min(path, request_id) AS path, arg_min(params, request_id) AS params, count(*) AS n_listed
FROM fetch_requests GROUP BY method, url
"""


def build_request_plan(spark: SparkSession, source_dir: str, base_url: str = "https://indicators.example.test/") -> DataFrame:
    """Request plan made from dataset codes, paths and parameters; finished urls are not needed."""
    planned = rest.plan_requests(fetch_requests(spark, source_dir), base_url)
    return planned.select("dataset", "method", "url", "timeout_s").distinct()


def replay_transport_from_pages(spark: SparkSession, pages: DataFrame, scratch: str):
    """Record the current answer of every url from a page log; returns a transport factory."""
    path = f"{scratch}/recorded_answers"
    buckets = rest.record_answers(envelopes.current_answers(pages), path)
    return lambda: rest.ReplayTransport(path, buckets)


def run_fetch(spark: SparkSession, plan: DataFrame, transport_factory, lake: Lake, round_id: str | None = None) -> DataFrame:
    """Distinct requests of a plan, fetched once each; answers kept in the lake's ledger.

    Every call is a round of its own that fetches anew. To take up a round that
    broke off, pass the ``round_id`` it was started with.
    """
    reqs = rest.dedup_requests(plan)
    return rest.fetch(reqs, transport_factory, lake.raw("_fetch_ledger", round_id or uuid.uuid4().hex))


def rest_fetch(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Each distinct planned request sent once; status and body per request."""
    lake = lake_for(spark, lake_root)
    factory = replay_transport_from_pages(spark, api_pages(spark, source_dir), lake.raw("_replay"))
    ans = run_fetch(spark, fetch_requests(spark, source_dir), factory, lake)
    return ans.select("dataset", "method", "url", "fetch_id", "http_status", "body")


_CURRENT_SQL = """
current AS (
  SELECT url, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id, arg_max(http_status, (fetched_at, fetch_id)) AS http_status,
         arg_max(body, (fetched_at, fetch_id)) AS body, arg_max(dataset, (fetched_at, fetch_id)) AS dataset
  FROM api_pages GROUP BY url
)"""

REST_FETCH_SQL = f"""
WITH {_CURRENT_SQL},
plan AS (SELECT method, url, arg_min(dataset, request_id) AS dataset FROM fetch_requests GROUP BY method, url)
SELECT plan.dataset, plan.method, plan.url, current.fetch_id, current.http_status, current.body
FROM plan LEFT JOIN current ON plan.url = current.url
"""


def payload_archive(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Successful answers kept verbatim per dataset in the raw zone, read back."""
    lake = lake_for(spark, lake_root)
    factory = replay_transport_from_pages(spark, api_pages(spark, source_dir), lake.raw("_replay"))
    ans = run_fetch(spark, fetch_requests(spark, source_dir), factory, lake)
    rest.archive(ans, lake.raw("api_archive"))
    return rest.read_archive(spark, lake.raw("api_archive")).select("dataset", "url", "body")


PAYLOAD_ARCHIVE_SQL = REST_FETCH_SQL.replace(
    "SELECT plan.dataset, plan.method, plan.url, current.fetch_id, current.http_status, current.body",
    "SELECT plan.dataset, plan.url, current.body").replace(
    "FROM plan LEFT JOIN current ON plan.url = current.url",
    "FROM plan JOIN current ON plan.url = current.url WHERE current.http_status = 200 AND current.body IS NOT NULL")


def envelope_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelope status of every distinct fetch."""
    v = envelopes.fetch_statuses(api_pages(spark, source_dir))
    return v.select("fetch_id", "dataset", "url", "http_status", "envelope_status", "n_elements")


_STATUS_SQL = """
CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
     WHEN json_type(body) <> 'OBJECT' OR NOT list_contains(json_keys(body), 'value') THEN 'missing_value'
     WHEN json_type(body, '$.value') <> 'ARRAY' OR json_array_length(body, '$.value') = 0 THEN 'empty_value'
     WHEN len(list_filter(json_type(body, '$.value[*]'), lambda t: t <> 'OBJECT')) > 0 THEN 'non_object'
     ELSE 'ok' END"""
_LENGTH_SQL = "CASE WHEN json_valid(body) AND json_type(body, '$.value') = 'ARRAY' THEN CAST(json_array_length(body, '$.value') AS INTEGER) END"
_VALIDATED_SQL = f"""
validated AS (
  SELECT fetch_id, dataset, url, http_status, fetched_at, landed_at, body,
         {_STATUS_SQL} AS envelope_status, {_LENGTH_SQL} AS n_elements
  FROM (SELECT DISTINCT ON (fetch_id) * FROM api_pages)
)"""

ENVELOPE_VALIDATE_SQL = f"""
WITH {_VALIDATED_SQL}
SELECT fetch_id, dataset, url, http_status, envelope_status, n_elements FROM validated
"""


def envelope_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per element of every valid fetched envelope, fields as text."""
    v = envelopes.validate(_pages(spark, source_dir))
    ok = v.where((F.col("http_status") == 200) & (F.col("envelope_status") == OK))
    return envelopes.flatten(ok, FIELDS)


_FIELD_SQL = ", ".join(
    f"CASE WHEN json_type(e, '$.{f}') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(e, '$.{f}') AS VARCHAR) "
    f"ELSE json_extract_string(e, '$.{f}') END AS {f}" for f in FIELDS)

ENVELOPE_FLATTEN_SQL = f"""
WITH {_VALIDATED_SQL},
el AS (
  SELECT fetch_id, url, unnest(range(CAST(n_elements AS BIGINT))) AS i, body FROM validated
  WHERE http_status = 200 AND envelope_status = 'ok'
)
SELECT fetch_id, url, CAST(i AS INTEGER) AS element_index, {_FIELD_SQL}
FROM (SELECT fetch_id, url, i, json_extract(body, '$.value[' || i || ']') AS e FROM el)
"""


def envelope_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Element keys per dataset and how often they appear, to catch schema drift."""
    v = envelopes.validate(_pages(spark, source_dir))
    ok = v.where((F.col("http_status") == 200) & (F.col("envelope_status") == OK))
    return envelopes.key_profile(ok)


ENVELOPE_KEY_PROFILE_SQL = f"""
WITH {_VALIDATED_SQL},
el AS (
  SELECT dataset, fetch_id, json_extract(body, '$.value[' || i || ']') AS e
  FROM (SELECT dataset, fetch_id, body, unnest(range(CAST(n_elements AS BIGINT))) AS i FROM validated
        WHERE http_status = 200 AND envelope_status = 'ok')
),
k AS (SELECT dataset, fetch_id, e, unnest(json_keys(e)) AS key FROM el)
SELECT dataset, key, count(*) AS n_elements, count(*) FILTER (WHERE json_type(e, '$."' || key || '"') = 'NULL') AS n_null,
       count(DISTINCT fetch_id) AS n_fetches
FROM k GROUP BY dataset, key
"""


def fetch_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch outcomes per dataset by HTTP status and envelope status."""
    return envelopes.failure_report(envelopes.fetch_statuses(api_pages(spark, source_dir)))


FETCH_FAILURE_REPORT_SQL = f"""
WITH {_VALIDATED_SQL}
SELECT dataset, http_status, envelope_status, count(*) AS n_fetches, count(DISTINCT url) AS n_urls,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM validated GROUP BY dataset, http_status, envelope_status
"""


def late_landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing delay and out-of-order arrival of fetched pages per dataset."""
    return envelopes.landing_report(_pages(spark, source_dir))


LATE_LANDING_REPORT_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM api_pages),
o AS (
  SELECT f.*, EXISTS (SELECT 1 FROM f g WHERE g.url = f.url AND g.fetched_at > f.fetched_at AND g.landed_at < f.landed_at) AS ooo
  FROM f
)
SELECT dataset, count(*) AS n_fetches,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS n_late,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE ooo) AS n_out_of_order
FROM o GROUP BY dataset
"""


def page_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned pages per dataset and indicator with a usable current answer, and their elements."""
    answers = envelopes.current_answers(envelopes.validate(api_pages(spark, source_dir)),
                                        cols=("fetch_id", "http_status", "envelope_status", "n_elements"))
    return envelopes.coverage(fetch_requests(spark, source_dir), answers)


PAGE_COVERAGE_SQL = f"""
WITH {_CURRENT_SQL},
a AS (SELECT url, http_status, {_STATUS_SQL} AS envelope_status, {_LENGTH_SQL} AS n_elements FROM current),
p AS (SELECT DISTINCT dataset, list_filter(params, lambda x: x.name = 'INDICATOR')[1].value AS indicator, url FROM fetch_requests)
SELECT p.dataset, p.indicator, count(*) AS n_planned,
       count(*) FILTER (WHERE a.http_status = 200 AND a.envelope_status = 'ok') AS n_answered,
       coalesce(sum(a.n_elements) FILTER (WHERE a.http_status = 200 AND a.envelope_status = 'ok'), 0) AS n_elements,
       count(*) FILTER (WHERE a.url IS NULL) AS n_missing
FROM p LEFT JOIN a ON p.url = a.url
GROUP BY p.dataset, p.indicator
"""


def retry_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned requests that must be sent again: their newest answer is missing, failed or unusable."""
    return envelopes.unanswered(fetch_requests(spark, source_dir), envelopes.fetch_statuses(api_pages(spark, source_dir)))


RETRY_PLAN_SQL = f"""
WITH {_VALIDATED_SQL},
v AS (SELECT *, coalesce(http_status = 200 AND envelope_status = 'ok', false) AS good, (fetched_at, fetch_id) AS turn FROM validated),
last_good AS (SELECT url, max(turn) AS turn, max(fetched_at) AS fetched_at FROM v WHERE good GROUP BY url),
state AS (
  SELECT v.url, arg_max(CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' ELSE envelope_status END, v.turn) AS reason,
         count(*) FILTER (WHERE g.url IS NULL OR v.turn > g.turn) AS n_failures, max(g.fetched_at) AS last_good_at
  FROM v LEFT JOIN last_good g ON v.url = g.url GROUP BY v.url
),
p AS (SELECT url, min(request_id) AS request_id, arg_min(dataset, request_id) AS dataset FROM fetch_requests GROUP BY url)
SELECT p.url, p.request_id, p.dataset, coalesce(reason, 'never_fetched') AS reason, coalesce(n_failures, 0) AS n_failures, last_good_at
FROM p LEFT JOIN state ON p.url = state.url
WHERE reason IS NULL OR reason <> 'ok'
"""


def rest_post(spark: SparkSession, source_dir: str, lake_root: str | None = None, transport_factory=rest.EchoTransport) -> DataFrame:
    """Each distinct path and parameters sent by POST, once as JSON and once as form fields; the fields of the answers.

    By default the answers come from a stand-in that returns the fields it read from the body.
    """
    plan = fetch_requests(spark, source_dir).groupBy("path", "params").agg(F.min("request_id").alias("request_id"))
    sent = plan.select("request_id", F.col("path").alias("url"), "params", F.explode(F.array(*map(F.lit, rest.ENCODERS))).alias("encoding"))
    answers = rest.post(sent, transport_factory, lake_for(spark, lake_root).raw("_ledger", uuid.uuid4().hex))
    fields = F.from_json("body", "map<string,string>")
    return answers.where("http_status = 200").select("request_id", "encoding", F.explode(fields).alias("name", "value"))


REST_POST_SQL = """
WITH p AS (SELECT path, params, min(request_id) AS request_id FROM fetch_requests GROUP BY path, params),
e AS (SELECT request_id, unnest(params) AS f, generate_subscripts(params, 1) AS i FROM p),
f AS (SELECT request_id, f.name AS name, arg_max_null(f.value, i) AS value FROM e WHERE f.name IS NOT NULL GROUP BY ALL)
SELECT request_id, encoding, name, value
FROM f CROSS JOIN (VALUES ('json'), ('form')) AS v(encoding)
WHERE encoding = 'json' OR value IS NOT NULL
"""


# Relational tables --------------------------------------------------------

def iso_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relational timestamps rendered as ISO-8601 text, as the ingest lands them."""
    c = read_landed(spark, source_dir, "rental_customer", ["customer_id", "create_date", "last_update"])
    return c.select("customer_id", iso_text("create_date").alias("create_date_iso"),
                    iso_text("last_update").alias("last_update_iso"))


def _iso_sql(c):
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN strftime({c}, '%f') = '000000' THEN strftime({c}, '%Y-%m-%dT%H:%M:%S') "
            f"ELSE strftime({c}, '%Y-%m-%dT%H:%M:%S') || '.' || strftime({c}, '%f') END")


ISO_TIMESTAMPS_SQL = f"""
SELECT customer_id, {_iso_sql('create_date')} AS create_date_iso, {_iso_sql('last_update')} AS last_update_iso
FROM rental_customer
"""


def land_tables(spark: SparkSession, tables: dict, lake: Lake) -> DataFrame:
    """Land each table as headered UTF-8 CSV with ISO timestamps, skipping empty ones.

    One folder per table, replacing the previous one. Returns one report row
    per table: name, rows, columns, header and whether it was written.
    """
    report = []
    for name, df in tables.items():
        n = df.count()
        written = n > 0
        if written:
            csv_io.write_csv(landing_text(df), lake.raw("tables", name))
        report.append((name, n, len(df.columns), ",".join(df.columns), written))
    return spark.createDataFrame(report, "table_name string, n_rows bigint, n_columns int, header string, written boolean")


def table_landing_job(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the relational source tables in the raw zone and report each one."""
    lake = lake_for(spark, lake_root)
    tables = {t: read_landed(spark, source_dir, t) for t in RELATIONAL_TABLES}
    return land_tables(spark, tables, lake)


TABLE_LANDING_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS n_columns, "
    f"(SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns "
    f"WHERE table_name = '{t}') AS header, (SELECT count(*) > 0 FROM {t}) AS written"
    for t in RELATIONAL_TABLES)


# The ingest round ---------------------------------------------------------

INGEST_COLUMNS = ("DATABASE_ID", "INDICATOR", "REF_AREA", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS")


def run_ingest(spark: SparkSession, plan: DataFrame, transport_factory, lake: Lake, tables: dict,
               round_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """One ingest round; returns (flattened raw rows, failed requests with their reason).

    Fetches each distinct request once, archives every 200 body verbatim per
    dataset, flattens valid envelopes into raw rows written per dataset as
    headered CSV (columns sorted, header checked on read), lands the
    relational tables (skipped empty ones are reported in ``_landing_report``),
    and records failed requests in ``_ingest_failures``. A url planned twice,
    also with two methods, is fetched once. The rows returned are those of the
    pages that this round answered.
    """
    round_id = round_id or uuid.uuid4().hex
    columns = plan.columns
    plan = plan.groupBy("url").agg(F.min_by(F.struct(*columns), "request_id").alias("first")).select("first.*")
    ans = run_fetch(spark, plan, transport_factory, lake, round_id)
    rest.archive(ans, lake.raw("api_archive"))
    v = envelopes.validate(ans).persist()
    ok = (F.col("http_status") == 200) & (F.col("envelope_status") == OK)
    reason = (F.when(F.col("http_status").isNull(), F.coalesce(F.col("error"), F.lit("no answer")))
              .when(F.col("http_status") != 200, F.concat(F.lit("http "), F.col("http_status").cast("string")))
              .otherwise(F.col("envelope_status")))
    failed = v.where(~F.coalesce(ok, F.lit(False))).select("dataset", "method", "url", "http_status",
                                                           reason.alias("reason"))
    failed.write.mode("overwrite").parquet(lake.raw("_ingest_failures", round_id))
    flat = envelopes.flatten(v.where(ok), sorted(FIELDS), carry=("dataset", "url"))
    columns = ["url", "element_index", *sorted(FIELDS)]
    csv_io.write_csv(flat.select("dataset", *columns), lake.raw("observations"), partition_by=["dataset"],
                     dynamic=True)
    land_tables(spark, tables, lake).write.mode("overwrite").parquet(lake.raw("_landing_report", round_id))
    back = csv_io.read_csv(spark, lake.raw("observations"),
                           schema=csv_io.text_schema(["url", "element_index", *sorted(FIELDS), "dataset"]),
                           multiline=True)
    back = back.join(v.where(ok).select("url").distinct(), "url", "left_semi")
    out = back.select("dataset", "url", F.col("element_index").cast("int").alias("element_index"), *INGEST_COLUMNS)
    return out, spark.read.parquet(lake.raw("_ingest_failures", round_id))


def ingest_job(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """One ingest round over the landed plan, with the page log as the API."""
    lake = lake_for(spark, lake_root)
    factory = replay_transport_from_pages(spark, api_pages(spark, source_dir), lake.raw("_replay"))
    tables = {t: read_landed(spark, source_dir, t) for t in RELATIONAL_TABLES}
    out, _ = run_ingest(spark, fetch_requests(spark, source_dir), factory, lake, tables)
    return out


INGEST_JOB_SQL = f"""
WITH {_CURRENT_SQL},
plan AS (SELECT url, arg_min(dataset, request_id) AS dataset FROM fetch_requests GROUP BY url),
a AS (SELECT plan.dataset, plan.url, current.body FROM plan JOIN current USING (url)
      WHERE current.http_status = 200 AND ({_STATUS_SQL.replace('body', 'current.body')}) = 'ok'),
el AS (SELECT dataset, url, body, unnest(range(CAST(json_array_length(body, '$.value') AS BIGINT))) AS i FROM a)
SELECT dataset, url, CAST(i AS INTEGER) AS element_index,
       {", ".join(f"json_extract_string(json_extract(body, '$.value[' || i || ']'), '$.{f}') AS {f}" for f in INGEST_COLUMNS)}
FROM el
"""


def landed_clean_job(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """An ingest round, then its landed files cleaned into one trusted folder per dataset."""
    lake = lake_for(spark, lake_root)
    factory = replay_transport_from_pages(spark, api_pages(spark, source_dir), lake.raw("_replay"))
    run_ingest(spark, fetch_requests(spark, source_dir), factory, lake, {})
    return clean_landed(spark, lake)


LANDED_CLEAN_JOB_SQL = f"""
WITH landed AS ({INGEST_JOB_SQL})
SELECT dataset, DATABASE_ID, {PARSED_PERIOD_SQL} AS TIME_PERIOD, {PARSED_VALUE_SQL} AS OBS_VALUE, REF_AREA FROM landed
"""


def page_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How stale the stored pages of each planned indicator are.

    Per (dataset, indicator) of the plan: planned urls, urls with a usable
    snapshot (the newest http-200, valid page), the oldest and newest such
    snapshot, and the age in hours of the oldest one against the newest fetch
    of the whole page log.
    """
    pages = api_pages(spark, source_dir)
    snaps = current_snapshots(pages).select("url", "fetched_at")
    planned = envelopes.planned_pages(fetch_requests(spark, source_dir)).dropDuplicates(["dataset", "indicator", "url"])
    latest = pages.agg(F.max("fetched_at").alias("_latest"))
    per = planned.join(snaps, "url", "left").groupBy("dataset", "indicator").agg(
        F.count("*").alias("n_planned"), F.count("fetched_at").alias("n_with_snapshot"),
        F.min("fetched_at").alias("oldest_snapshot_at"), F.max("fetched_at").alias("newest_snapshot_at"))
    age = (ntz_micros("_latest") - ntz_micros("oldest_snapshot_at")) / F.lit(3_600_000_000.0)
    return per.crossJoin(F.broadcast(latest)).select(
        "dataset", "indicator", "n_planned", "n_with_snapshot", "oldest_snapshot_at", "newest_snapshot_at",
        age.alias("max_age_hours"))


PAGE_FRESHNESS_SQL = f"""
WITH {_VALIDATED_SQL},
snap AS (SELECT url, max(fetched_at) AS fetched_at FROM validated WHERE http_status = 200 AND envelope_status = 'ok'
         GROUP BY url),
p AS (SELECT DISTINCT dataset, list_filter(params, lambda x: x.name = 'INDICATOR')[1].value AS indicator, url
      FROM fetch_requests)
SELECT p.dataset, p.indicator, count(*) AS n_planned, count(snap.fetched_at) AS n_with_snapshot,
       min(snap.fetched_at) AS oldest_snapshot_at, max(snap.fetched_at) AS newest_snapshot_at,
       (epoch_us((SELECT max(fetched_at) FROM api_pages)) - epoch_us(min(snap.fetched_at))) / 3600000000.0 AS max_age_hours
FROM p LEFT JOIN snap ON p.url = snap.url
GROUP BY p.dataset, p.indicator
"""


# End to end ---------------------------------------------------------------

def current_snapshots(pages: DataFrame) -> DataFrame:
    """Per url, the newest usable page: http 200 with an ok envelope (ties: greatest fetch_id)."""
    snaps = envelopes.validate(pages).where((F.col("http_status") == 200) & (F.col("envelope_status") == OK))
    cur = envelopes.current_answers(snaps, cols=("fetch_id", "dataset", "fetched_at", "n_elements", "body"))
    return cur.select("dataset", "url", "fetch_id", "fetched_at", "n_elements", "body")


CURRENT_SNAPSHOTS_SQL = f"""
WITH {_VALIDATED_SQL}
SELECT url, arg_max(body, (fetched_at, fetch_id)) AS body FROM validated
WHERE http_status = 200 AND envelope_status = 'ok' GROUP BY url
"""


def api_to_refined_stats(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Current pages flattened, cleaned and summarised per area and dataset with the exact median."""
    from .clean import read_trusted, write_trusted

    lake = lake_for(spark, lake_root)
    cur = current_snapshots(api_pages(spark, source_dir))
    fields = ("DATABASE_ID", "REF_AREA", "TIME_PERIOD", "OBS_VALUE")
    flat = envelopes.flatten(cur, fields, carry=("dataset", "url"))
    raw_path = lake.raw("current_observations")
    csv_io.write_csv(flat, raw_path, partition_by=["dataset"])
    # Trusted rows come from the raw rows just written, so bodies are parsed once.
    raw = csv_io.read_csv(spark, raw_path, schema=csv_io.text_schema(["url", "element_index", *fields, "dataset"]),
                          multiline=True)
    write_trusted(typed_observations(raw), lake)
    refined = stats.stats_by_area_dataset(read_trusted(spark, lake), exact=True)
    path = lake.refined("stats_country_indicator_exact")
    serving.write_partitioned_stats(refined, path)
    return serving.read_partitioned_stats(spark, path)


def _api_to_refined_stats_sql() -> str:
    from .analyze import STATS_BY_AREA_DATASET_SQL

    fields = ", ".join(f"json_extract_string(e, '$.{f}') AS {f}" for f in ("DATABASE_ID", "REF_AREA", "TIME_PERIOD", "OBS_VALUE"))
    return f"""
WITH {_VALIDATED_SQL},
snap AS (SELECT url, arg_max(body, (fetched_at, fetch_id)) AS body FROM validated
         WHERE http_status = 200 AND envelope_status = 'ok' GROUP BY url),
el AS (SELECT json_extract(body, '$.value[' || i || ']') AS e
       FROM (SELECT body, unnest(range(CAST(json_array_length(body, '$.value') AS BIGINT))) AS i FROM snap)),
raw_observations AS (SELECT {fields} FROM el)
{STATS_BY_AREA_DATASET_SQL.strip()}
"""


API_TO_REFINED_STATS_SQL = _api_to_refined_stats_sql()
