"""Cross-check SQL (DuckDB dialect) for the final state of the streaming jobs."""

from ..plans.ingest import ENVELOPE_FLATTEN_SQL, _VALIDATED_SQL
from ..plans.common import TRUSTED_ROWS_SQL

STREAMING_AREA_STATS_SQL = f"""
SELECT REF_AREA, DATABASE_ID, count(*) AS count_obs, count(OBS_VALUE) AS n_values, avg(OBS_VALUE) AS avg_val,
       min(OBS_VALUE) AS min_val, max(OBS_VALUE) AS max_val
FROM ({TRUSTED_ROWS_SQL}) t GROUP BY REF_AREA, DATABASE_ID
"""

STREAMING_FETCH_COUNTS_SQL = """
SELECT dataset, time_bucket(INTERVAL 30 MINUTE, fetched_at) AS window_start, count(*) AS n_fetches,
       count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS n_errors
FROM (SELECT DISTINCT ON (fetch_id) * FROM api_pages)
GROUP BY dataset, time_bucket(INTERVAL 30 MINUTE, fetched_at)
"""

STREAMING_OBSERVATION_LANDING_SQL = ENVELOPE_FLATTEN_SQL

SNAPSHOT_REFRESH_SQL = f"""
WITH {_VALIDATED_SQL}
SELECT arg_max(dataset, (fetched_at, fetch_id)) AS dataset, url, max_by(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
       max(fetched_at) AS fetched_at, arg_max(n_elements, (fetched_at, fetch_id)) AS n_elements,
       arg_max(body, (fetched_at, fetch_id)) AS body
FROM validated WHERE http_status = 200 AND envelope_status = 'ok'
GROUP BY url
"""
