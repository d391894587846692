"""Zone layout of the lake and the declared schemas of its tables.

A lake is one root folder (any Hadoop file-system URI) with three zones:
``raw`` (as landed), ``trusted`` (typed observation rows) and ``refined``
(statistics, predictions and reports). Schemas are inferred only at the raw
boundary; from trusted onward they are declared here.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import types as T

# Dataset codes the ingest requests by default.
DATASETS = ("WB_WDI", "WB_ESG", "WB_SE4ALL")

# Columns of a raw observation row as the API names them, in landing order.
RAW_OBSERVATION_COLUMNS = (
    "DATABASE_ID", "INDICATOR", "REF_AREA", "SEX", "AGE", "URBANISATION",
    "COMP_BREAKDOWN_1", "UNIT_MEASURE", "FREQ", "TIME_PERIOD", "OBS_VALUE",
    "OBS_STATUS", "OBS_CONF", "UNIT_MULT", "COMMENT_OBS", "LATEST_DATA",
)
RAW_OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_OBSERVATION_COLUMNS]
)

# A series is one indicator in one area for one breakdown.
SERIES_KEYS = ("INDICATOR", "REF_AREA", "SEX", "AGE", "URBANISATION", "COMP_BREAKDOWN_1")
# Peers share indicator and breakdown, differing only by area.
PEER_KEYS = ("INDICATOR", "SEX", "AGE", "URBANISATION", "COMP_BREAKDOWN_1")
# A cell is one reported number: series plus period, within a dataset.
CELL_KEYS = ("DATABASE_ID", "INDICATOR", "REF_AREA", "SEX", "AGE", "URBANISATION",
             "COMP_BREAKDOWN_1", "TIME_PERIOD")

TRUSTED_SCHEMA = T.StructType([
    T.StructField("DATABASE_ID", T.StringType(), True),
    T.StructField("TIME_PERIOD", T.IntegerType(), True),
    T.StructField("OBS_VALUE", T.DoubleType(), True),
    T.StructField("REF_AREA", T.StringType(), True),
])
TRUSTED_COLUMNS = tuple(f.name for f in TRUSTED_SCHEMA.fields)

STATS_BY_AREA_DATASET_SCHEMA = T.StructType([
    T.StructField("REF_AREA", T.StringType(), True),
    T.StructField("DATABASE_ID", T.StringType(), True),
    T.StructField("avg_val", T.DoubleType(), True),
    T.StructField("median_val", T.DoubleType(), True),
    T.StructField("min_val", T.DoubleType(), True),
    T.StructField("max_val", T.DoubleType(), True),
    T.StructField("count_obs", T.LongType(), True),
])

STATS_BY_AREA_SCHEMA = T.StructType([
    T.StructField("REF_AREA", T.StringType(), True),
    T.StructField("n_obs", T.LongType(), True),
    T.StructField("mean_obs", T.DoubleType(), True),
    T.StructField("median_obs", T.DoubleType(), True),
    T.StructField("stddev_obs", T.DoubleType(), True),
    T.StructField("min_obs", T.DoubleType(), True),
    T.StructField("max_obs", T.DoubleType(), True),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("REF_AREA", T.StringType(), True),
    T.StructField("TIME_PERIOD", T.IntegerType(), True),
    T.StructField("OBS_VALUE", T.DoubleType(), True),
    T.StructField("prediction", T.DoubleType(), True),
])


@dataclass(frozen=True)
class Lake:
    """Paths of one lake. ``root`` may be any URI Spark can write to."""

    root: str
    trusted_format: str = "parquet"

    def _join(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def raw(self, *parts: str) -> str:
        return self._join("raw", *parts)

    def trusted(self, *parts: str) -> str:
        return self._join("trusted", *parts)

    def refined(self, *parts: str) -> str:
        return self._join("refined", *parts)

    # Named tables --------------------------------------------------------
    @property
    def trusted_observations(self) -> str:
        return self.trusted("observations")

    @property
    def quarantine(self) -> str:
        return self.trusted("quarantine")

    @property
    def stats_by_area_dataset(self) -> str:
        return self.refined("stats_country_indicator")

    @property
    def stats_by_area(self) -> str:
        return self.refined("stats_country_global")

    def predictions(self, dataset: str | None) -> str:
        return self.refined("ml_predictions", dataset_short_name(dataset), "predictions")

    def saved_models(self, *parts: str) -> str:
        return self.refined("models", *parts)

    @property
    def model_metrics(self) -> str:
        return self.refined("ml_predictions", "_metrics")


def dataset_short_name(dataset: str | None) -> str:
    """Folder name of a dataset's predictions: the code without its ``WB_`` prefix, odd characters escaped.

    Codes without the prefix get an ``@`` in front, which no escaped code
    holds, so ``ESG`` and ``WB_ESG`` have folders of their own. A null code has ``@@``.
    """
    if dataset is None:
        return "@@"
    short = quote(dataset[3:], safe="") if dataset.startswith("WB_") else ""
    return short if short and not short.startswith(("_", ".")) else "@" + quote(dataset, safe="")
