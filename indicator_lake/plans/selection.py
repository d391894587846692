"""Choosing, saving and reusing models.

A dataset's model is chosen by its error on later years, fitted again on all
years and saved. Later runs load it and score new observations without
training. Models are saved under a folder of their own for each run, and the
catalog gets its rows last, so a run that failed half-way leaves the earlier
models in use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.values import typed_observations
from ..lake import Lake, dataset_short_name
from ..operators import envelopes, models
from ..runtime import cut_lineage, join_aggregate
from ..sources import csv_io
from ..sources.landed import api_pages
from .common import PARSED_PERIOD_SQL, PARSED_VALUE_SQL, lake_for
from .ingest import CURRENT_SNAPSHOTS_SQL, current_snapshots
from .predict import LINEAR_MODEL_SQL, G, datasets_of, in_parallel, model_rows

CATALOG = "DATABASE_ID string, model string, path string, saved_at timestamp"
FIELDS = ("DATABASE_ID", "REF_AREA", "TIME_PERIOD", "OBS_VALUE")


def own_rows(rows: DataFrame, dataset: str | None) -> DataFrame:
    return rows.where(F.col("DATABASE_ID").eqNullSafe(F.lit(dataset)))


def save_models(spark: SparkSession, lake: Lake, fitted: dict) -> None:
    """Save one model per dataset (``{dataset: (kind, model)}``) and enter them in the catalog."""
    run, rows = uuid.uuid4().hex, []
    for dataset, (kind, model) in fitted.items():
        path = lake.saved_models(run, dataset_short_name(dataset))
        model.save(path)
        rows.append((dataset, kind, path))
    found = spark.createDataFrame(rows, "DATABASE_ID string, model string, path string")
    found.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(lake.saved_models("_catalog"))


def load_models(spark: SparkSession, lake: Lake) -> dict:
    """The newest saved model of each dataset."""
    catalog = spark.read.schema(CATALOG).parquet(lake.saved_models("_catalog"))
    newest = catalog.groupBy(*G).agg(F.max_by(F.struct("model", "path"), "saved_at").alias("_m")).select(*G, "_m.*").collect()
    return {r["DATABASE_ID"]: models.KINDS[r["model"]].load(spark, r["path"]) for r in newest}


def score_by_dataset(rows: DataFrame, fitted: dict) -> DataFrame:
    """All rows with the ``prediction`` of their dataset's model, null where there is none.

    Every area and period of a dataset is scored once and joined back.
    """
    places = rows.select(*G, models.AREA, models.T).where(F.col(models.AREA).isNotNull() & F.col(models.T).isNotNull()).distinct()
    found = None
    for dataset, model in fitted.items():
        own = model.predict(own_rows(places, dataset))
        found = own if found is None else found.unionByName(own)
    if found is None:
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    return join_aggregate(rows, found, on=[*G, models.AREA, models.T], how="left")


def compare_models(cells: DataFrame, cutoff: int, max_iter: int = 100) -> DataFrame:
    """Both kinds of model for every dataset, trained before ``cutoff`` and tested from then on, with the better one marked.

    ``cells`` come from :func:`~indicator_lake.operators.models.cells` by
    dataset. They are tested on areas that training has seen. The linear model
    wins a tie, and where there is nothing to test on.
    """
    early = F.col(models.T) < cutoff
    training = cells.where(early)

    def fit(task):
        dataset, kind = task
        own = own_rows(training, dataset)
        found = models.fit_kind(kind, own, max_iter).predict(own_rows(cells, dataset))
        return found.withColumn("model", F.lit(kind))

    scored = in_parallel(fit, [(dataset, kind) for dataset in datasets_of(training) for kind in models.KINDS])
    if not scored:
        nothing = "DATABASE_ID string, model string, n_train bigint, n_test bigint, r2_train double, rmse_test double, chosen boolean"
        return cells.sparkSession.createDataFrame([], nothing)
    found = scored[0]
    for more in scored[1:]:
        found = found.unionByName(more)
    errors = models.cell_errors(found, [*G, "model"], early)
    # Nulls come first; of equal errors the linear model's.
    best = F.row_number().over(Window.partitionBy(*G).orderBy(F.asc_nulls_first("rmse_test"), F.desc("model")))
    return errors.select(*G, "model", "n_train", "n_test", "r2_train", "rmse_test", (best == 1).alias("chosen"))


def model_selection_job(spark: SparkSession, source_dir: str, lake_root: str | None = None, cutoff: int = 2018, max_iter: int = 100) -> DataFrame:
    """Report of each dataset's models on later years; the better one, fitted on all years, is saved in the lake."""
    lake = lake_for(spark, lake_root)
    cells = cut_lineage(models.cells(model_rows(spark, source_dir), G))
    report = cut_lineage(compare_models(cells, cutoff, max_iter))
    chosen = {r["DATABASE_ID"]: r["model"] for r in report.where("chosen").collect()}
    fitted = in_parallel(lambda ds: models.fit_kind(chosen[ds], own_rows(cells, ds), max_iter), list(chosen))
    if chosen:
        save_models(spark, lake, {ds: (chosen[ds], model) for ds, model in zip(chosen, fitted)})
    return report


def train_linear(spark: SparkSession, rows: DataFrame, lake: Lake) -> None:
    """Fit the linear model of every dataset to its rows and save it."""
    cells = cut_lineage(models.cells(models.model_rows(rows), G))
    save_models(spark, lake, {ds: ("linear", models.LevelModel.fit(own_rows(cells, ds))) for ds in datasets_of(cells)})


def score_pages(spark: SparkSession, pages: DataFrame, lake: Lake) -> DataFrame:
    """Predictions of the saved models for every element of usable pages, also written to the refined zone.

    Elements keep their place (``url``, ``element_index``). One without a
    period, or whose area or dataset no model has seen, has a null prediction.
    """
    keep = ("url", "element_index")
    raw = envelopes.flatten(pages, FIELDS, carry=("url",))
    rows = cut_lineage(typed_observations(raw, keep=keep))
    scored = score_by_dataset(rows, load_models(spark, lake)).select(*keep, "DATABASE_ID", "REF_AREA", "TIME_PERIOD", "OBS_VALUE", "prediction")
    path = lake.refined("new_data_predictions")
    csv_io.write_csv(scored.withColumn("dataset", F.col("DATABASE_ID")), path, partition_by=["dataset"])
    schema = spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in [*scored.dtypes, ("dataset", "string")])).schema
    return csv_io.read_csv(spark, path, schema=schema, multiline=True).drop("dataset")


def new_data_scoring_job(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Linear models trained on the raw observations and saved, then loaded and applied to the current API pages."""
    lake = lake_for(spark, lake_root)
    train_linear(spark, model_rows(spark, source_dir), lake)
    return score_pages(spark, current_snapshots(api_pages(spark, source_dir)), lake)


NEW_DATA_SCORING_SQL = f"""
WITH levels AS ({LINEAR_MODEL_SQL}),
snap AS ({CURRENT_SNAPSHOTS_SQL}),
el AS (SELECT url, i, json_extract(body, '$.value[' || i || ']') AS e
       FROM (SELECT url, body, unnest(range(CAST(json_array_length(body, '$.value') AS BIGINT))) AS i FROM snap)),
f AS (SELECT url, CAST(i AS INTEGER) AS element_index, {", ".join(f"json_extract_string(e, '$.{c}') AS {c}" for c in FIELDS)} FROM el),
t AS (SELECT url, element_index, DATABASE_ID, REF_AREA, {PARSED_PERIOD_SQL} AS TIME_PERIOD, {PARSED_VALUE_SQL} AS OBS_VALUE FROM f)
SELECT t.*, mean_y + slope * (TIME_PERIOD - mean_t) AS prediction
FROM t LEFT JOIN levels l ON t.DATABASE_ID IS NOT DISTINCT FROM l.DATABASE_ID AND t.REF_AREA = l.REF_AREA
"""
