"""Operators over landed API pages: validation, flattening and fetch reports.

``api_pages`` may hold a fetch more than once (identical copies); every
report first reduces to one row per fetch_id. Per-url windows hold at most
the few fetches of that url.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.envelopes import OK, elements, field_text, inspected
from ..functions.timestamps import ntz_micros
from ..runtime import ship_package, small_batches

# Flattened elements are handed back in groups of this many, so a worker never holds those of a whole batch of pages.
ELEMENTS_PER_FLUSH = 5000

OBSERVATION_FIELDS = ("DATABASE_ID", "INDICATOR", "REF_AREA", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "SEX",
                      "COMMENT_OBS", "DATA_SOURCE")


def distinct_fetches(pages: DataFrame) -> DataFrame:
    """One row per fetch_id; rows sharing a fetch_id are copies."""
    return pages.dropDuplicates(["fetch_id"])


def validate(pages: DataFrame, body: str = "body", on_error: str = "report") -> DataFrame:
    """Adds envelope_status and n_elements (length of ``value`` when it is an array).

    With ``on_error="raise"`` the first unusable body fails the job instead of
    being reported.
    """
    seen = pages.withColumn("_seen", inspected(body))
    status = F.col("_seen.status")
    if on_error == "raise":
        status = F.when(status == OK, status).otherwise(
            F.raise_error(F.concat(F.lit("unusable API answer: "), status)).cast("string"))
    return seen.withColumns({"envelope_status": status, "n_elements": F.col("_seen.n")}).drop("_seen")


def fetch_statuses(pages: DataFrame) -> DataFrame:
    """Every distinct fetch with its envelope status, without the body.

    Bodies are read during the scan; only narrow rows are shuffled to find copies.
    """
    return distinct_fetches(validate(pages).drop("body"))


def flatten(pages: DataFrame, fields=OBSERVATION_FIELDS, carry=("fetch_id", "url")) -> DataFrame:
    """One row per element of each ok envelope, with ``fields`` as text.

    ``pages`` must hold only ok envelopes (see :func:`validate`). Bodies are
    parsed in Arrow batches inside the tasks; each body is independent, so
    the work spreads over all partitions of the pages table.
    """
    fields, carry = list(fields), list(carry)
    in_schema = pages.select(*carry, "body").schema
    out_schema = T.StructType([*[in_schema[c] for c in carry],
                               T.StructField("element_index", T.IntegerType(), False),
                               *[T.StructField(f, T.StringType(), True) for f in fields]])

    def run(batches):
        for batch in batches:
            for rows, index, texts in element_texts(batch.column("body"), fields):
                carried = [batch.column(c).take(pa.array(rows, pa.int64())) for c in carry]
                yield pa.RecordBatch.from_arrays(
                    [*carried, pa.array(index, pa.int32()), *[pa.array(t, pa.string()) for t in texts]], names=out_schema.names)

    ship_package(pages.sparkSession)
    small_batches(pages.sparkSession)
    return pages.select(*carry, "body").mapInArrow(run, out_schema)


def element_texts(bodies: pa.Array, fields: list[str]) -> Iterator[tuple[list[int], list[int], list[list[str | None]]]]:
    """Elements of all bodies, at most ``ELEMENTS_PER_FLUSH`` at a time: body number, element number, and a list for each field."""
    rows, index, texts = [], [], [[] for _ in fields]
    for row, body in enumerate(bodies):
        for i, element in enumerate(elements(body.as_py())):
            rows.append(row)
            index.append(i)
            for text, field in zip(texts, fields):
                text.append(field_text(element.get(field)))
            if len(rows) == ELEMENTS_PER_FLUSH:
                yield rows, index, texts
                rows, index, texts = [], [], [[] for _ in fields]
    if rows:
        yield rows, index, texts


def element_keys(pages: DataFrame, carry=("dataset", "fetch_id")) -> DataFrame:
    """(carry..., key, is_null) for every top-level key of every element of ok envelopes."""
    parsed = pages.select(*carry, F.from_json("body", "struct<value: array<map<string,string>>>").alias("_j"))
    el = parsed.select(*carry, F.explode("_j.value").alias("_e"))
    # A key can be repeated within an element; it counts once, with its last value.
    keys = F.array_distinct(F.map_keys("_e"))
    last = F.transform(keys, lambda k: F.element_at(F.filter(F.map_entries("_e"), lambda e: e["key"] == k), -1)["value"])
    once = F.when(F.size(keys) < F.size("_e"), F.map_from_arrays(keys, last)).otherwise(F.col("_e"))
    return el.select(*carry, F.explode(once).alias("key", "_v")).select(*carry, "key", F.col("_v").isNull().alias("is_null"))


def key_profile(pages: DataFrame) -> DataFrame:
    """Per (dataset, key): elements holding it, how many hold JSON null, fetches with it."""
    keys = element_keys(pages)
    per_fetch = keys.groupBy("dataset", "key", "fetch_id").agg(
        F.count("*").alias("_n"), F.count(F.when(F.col("is_null"), 1)).alias("_z"))
    return per_fetch.groupBy("dataset", "key").agg(
        F.sum("_n").cast("long").alias("n_elements"), F.sum("_z").cast("long").alias("n_null"),
        F.count("*").alias("n_fetches"))


def current_answers(pages: DataFrame, cols=("fetch_id", "dataset", "http_status", "body", "fetched_at")) -> DataFrame:
    """Per url, the fetch with the greatest fetched_at (ties: greatest fetch_id).

    A grouped max over a struct, so a url fetched many times is reduced
    inside each task before the shuffle.
    """
    cols = [c for c in cols if c not in ("url",)]
    order = F.struct("fetched_at", "fetch_id")
    agg = pages.groupBy("url").agg(F.max_by(F.struct(*cols), order).alias("_a"))
    return agg.select("url", *[F.col(f"_a.{c}").alias(c) for c in cols])


def failure_report(validated: DataFrame) -> DataFrame:
    """Fetches, urls and time span per (dataset, http_status, envelope_status)."""
    return validated.groupBy("dataset", "http_status", "envelope_status").agg(
        F.count("*").alias("n_fetches"), F.countDistinct("url").alias("n_urls"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))


def landing_report(fetches: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per dataset: fetches, late landings, greatest delay and out-of-order arrivals.

    A fetch is out of order when another fetch of the same url was made later
    but landed strictly earlier.
    """
    delay = ntz_micros("landed_at") - ntz_micros("fetched_at")
    later = Window.partitionBy("url").orderBy(F.col("_neg_fetched")).rangeBetween(Window.unboundedPreceding, -1)
    marked = (fetches.select("dataset", "url", "fetched_at", "landed_at", delay.alias("_delay"),
                             (-ntz_micros("fetched_at")).alias("_neg_fetched"))
              .withColumn("_min_landed_later", F.min("landed_at").over(later)))
    ooo = F.col("_min_landed_later").isNotNull() & (F.col("_min_landed_later") < F.col("landed_at"))
    return marked.groupBy("dataset").agg(
        F.count("*").alias("n_fetches"),
        F.count(F.when(F.col("_delay") > late_after_s * 1_000_000, 1)).alias("n_late"),
        F.floor(F.max("_delay") / 1_000_000).cast("long").alias("max_delay_s"),
        F.count(F.when(ooo, 1)).alias("n_out_of_order"))


def planned_pages(plan: DataFrame) -> DataFrame:
    """(dataset, indicator, url) of every planned request; indicator from the INDICATOR parameter."""
    ind = F.filter("params", lambda p: p["name"] == "INDICATOR")
    return plan.select("dataset", F.try_element_at(ind, F.lit(1))["value"].alias("indicator"), "url")


def coverage(plan: DataFrame, answers: DataFrame) -> DataFrame:
    """Per (dataset, indicator): planned urls, usable current answers, their elements, urls never fetched."""
    planned = planned_pages(plan).dropDuplicates(["dataset", "indicator", "url"])
    a = answers.select("url", (F.col("http_status") == 200).alias("_ok200"), "envelope_status", "n_elements",
                       F.lit(True).alias("_fetched"))
    j = planned.join(a, "url", "left")
    usable = F.coalesce(F.col("_ok200"), F.lit(False)) & (F.col("envelope_status") == OK)
    return j.groupBy("dataset", "indicator").agg(
        F.count("*").alias("n_planned"),
        F.count(F.when(usable, 1)).alias("n_answered"),
        F.coalesce(F.sum(F.when(usable, F.col("n_elements"))), F.lit(0)).cast("long").alias("n_elements"),
        F.count(F.when(F.col("_fetched").isNull(), 1)).alias("n_missing"))


def unanswered(plan: DataFrame, fetches: DataFrame) -> DataFrame:
    """Planned urls whose newest answer is missing or unusable, with the reason and the failures since the last good one.

    ``fetches`` has one row per fetch (see :func:`fetch_statuses`). The window
    holds the few fetches of one url.
    """
    answered = F.col("http_status").eqNullSafe(200)
    usable = answered & (F.col("envelope_status") == OK)
    newest_first = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    seen = fetches.withColumn("_good", usable).withColumn("_since_good", ~F.max("_good").over(newest_first))
    reason = F.when(~answered, "http_error").otherwise(F.col("envelope_status"))
    state = seen.groupBy("url").agg(
        F.max_by(reason, F.struct("fetched_at", "fetch_id")).alias("reason"),
        F.count_if("_since_good").alias("n_failures"),
        F.max(F.when(F.col("_good"), F.col("fetched_at"))).alias("last_good_at"))
    urls = plan.groupBy("url").agg(F.min("request_id").alias("request_id"), F.min_by("dataset", "request_id").alias("dataset"))
    return urls.join(state, "url", "left").where(F.coalesce(F.col("reason") != OK, F.lit(True))).select(
        "url", "request_id", "dataset", F.coalesce("reason", F.lit("never_fetched")).alias("reason"),
        F.coalesce("n_failures", F.lit(0)).alias("n_failures"), "last_good_at")
