import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from indicator_lake.operators import envelopes
from indicator_lake.plans import changes
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_changes_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(changes.observation_changes_job(spark, folder), duck(folder, changes.OBSERVATION_CHANGES_SQL))


def test_only_real_changes_are_reported(spark):
    old, new, both = (True, False), (False, True), (True, True)
    rows = [("respelled", "12.50", *old), ("respelled", "12.5", *new), ("zero", "-0.0", *old), ("zero", "0", *new),
            ("kept", "1", *both), ("kept", "1", *both), ("revised", "1", *old), ("revised", "2", *new), ("revised", "2", *new),
            ("gone", "1", *old), ("fresh", "n/a", *new), ("turned to junk", "3", *old), ("turned to junk", "..", *new)]
    table = spark.createDataFrame([("D", name, "A", None, "2000", *rest) for name, *rest in rows],
                                  "DATABASE_ID string, INDICATOR string, REF_AREA string, SEX string, TIME_PERIOD string, "
                                  "OBS_VALUE string, in_old boolean, in_new boolean")
    got = {r.INDICATOR: (r.change, r.old_values, r.new_values) for r in changes.changed_cells(table).collect()}
    assert got == {"revised": ("revised", [1.0], [2.0]), "gone": ("removed", [1.0], None), "fresh": ("added", None, []),
                   "turned to junk": ("revised", [3.0], [])}


def test_long_pages_reach_python_in_small_batches(spark):
    # Made-up pages: 30 MB of bodies in one partition, each with 3000 elements.
    pages = spark.range(100, numPartitions=1).select(F.col("id").alias("fetch_id"), F.lit(json.dumps(
        {"value": [{"OBS_VALUE": i, "NOTE": "n" * 75} for i in range(3000)]})).alias("body"))
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    flat = envelopes.flatten(pages, ("OBS_VALUE",), carry=("fetch_id",))
    assert flat.groupBy("fetch_id").agg(F.count("*").alias("n"), F.sum("OBS_VALUE").alias("total")).distinct().count() == 100
    assert flat.where("OBS_VALUE = element_index").count() == 300_000

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    assert pages.mapInArrow(sizes, "bytes long").agg(F.max("bytes")).first()[0] < 16 << 20
