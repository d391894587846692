import pyarrow.parquet as pq
import pytest

from indicator_lake.streaming import area_stats, fetch_counts, landing, refresh, sql
from tests.conftest import assert_same_rows, duck

JOBS = {
    "streaming_area_stats": area_stats.streaming_area_stats,
    "streaming_fetch_counts": fetch_counts.streaming_fetch_counts,
    "streaming_observation_landing": landing.streaming_observation_landing,
    "snapshot_refresh": refresh.snapshot_refresh,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_stream_final_state_matches_sql(spark, request, which, name, tmp_path):
    d = request.getfixturevalue(which)
    got = JOBS[name](spark, d, root=str(tmp_path / "s"))
    assert_same_rows(got, duck(d, getattr(sql, name.upper() + "_SQL")), rel=1e-9)


def _split(src, dst_dir, table, parts):
    """Copy a landed table into a folder, in ``parts`` files, to arrive one at a time."""
    t = pq.read_table(f"{src}/{table}.parquet")
    if "landed_at" in t.column_names:
        t = t.sort_by("landed_at")
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    (dst_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    return [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


@pytest.mark.parametrize("name,table,which", [("streaming_area_stats", "raw_observations", "odd"),
                                              ("streaming_fetch_counts", "api_pages", "sf0001"),
                                              ("streaming_observation_landing", "api_pages", "odd"),
                                              ("snapshot_refresh", "api_pages", "odd")])
def test_restart_counts_nothing_twice(spark, request, tmp_path, name, table, which):
    odd = request.getfixturevalue(which)
    src = tmp_path / "landed"
    chunks = _split(odd, src, table, 3)
    root = str(tmp_path / "s")
    got = None
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, str(src / f"{table}.parquet" / f"part-{i}.parquet"))
        got = JOBS[name](spark, str(src), root=root)
        got = JOBS[name](spark, str(src), root=root)  # a restart with nothing new changes nothing
    assert_same_rows(got, duck(odd, getattr(sql, name.upper() + "_SQL")), rel=1e-9)


def _pages_file(path, rows):
    """Write made-up api_pages rows (fetch_id, dataset, url, fetched_at, landed_at, http_status, body)."""
    import datetime as dt

    import pyarrow as pa

    ts = pa.timestamp("us")
    cols = list(zip(*rows))
    table = pa.table({
        "fetch_id": pa.array(cols[0], pa.int64()), "dataset": pa.array(cols[1]), "url": pa.array(cols[2]),
        "fetched_at": pa.array([dt.datetime.fromisoformat(x) for x in cols[3]], ts),
        "landed_at": pa.array([dt.datetime.fromisoformat(x) for x in cols[4]], ts),
        "http_status": pa.array(cols[5], pa.int32()), "body": pa.array(cols[6])})
    pq.write_table(table, str(path))


def test_late_older_snapshot_never_replaces_newer(spark, tmp_path):
    folder = tmp_path / "landed" / "api_pages.parquet"
    folder.mkdir(parents=True)
    ok = '{"value":[{"a":1}]}'
    _pages_file(folder / "part-0.parquet", [(2, "D", "u1", "2026-03-02 10:00:00", "2026-03-02 10:00:05", 200, ok)])
    root = str(tmp_path / "s")
    refresh.snapshot_refresh(spark, str(tmp_path / "landed"), root=root)
    _pages_file(folder / "part-1.parquet", [
        (1, "D", "u1", "2026-03-01 10:00:00", "2026-03-03 10:00:00", 200, '{"value":[{"a":1},{"a":2}]}'),
        (3, "D", "u1", "2026-03-04 10:00:00", "2026-03-04 10:00:01", 500, None),
        (4, "D", "u2", "2026-03-04 10:00:00", "2026-03-04 10:00:01", 200, "{bad"),
        (2, "D", "u1", "2026-03-02 10:00:00", "2026-03-02 10:00:05", 200, ok)])
    got = refresh.snapshot_refresh(spark, str(tmp_path / "landed"), root=root).collect()
    assert [(r.url, r.fetch_id, r.n_elements) for r in got] == [("u1", 2, 1)]


def test_small_batches_write_only_their_snapshots(spark, tmp_path):
    # Made-up pages: 40 urls at first, then one of them again in every batch.
    folder, state = tmp_path / "landed" / "api_pages.parquet", tmp_path / "state"
    folder.mkdir(parents=True)

    def page(fetch_id, url, day):
        at = f"2026-03-{day:02d} 10:00:00"
        return fetch_id, "D", url, at, at, 200, '{"value":[{"a":%d}]}' % fetch_id

    def land(i, rows):
        _pages_file(folder / f"part-{i}.parquet", rows)
        refresh.run_refresh(spark, str(tmp_path / "landed"), str(state), str(tmp_path / "checkpoint"), merge_every=3).awaitTermination()
        return {r.url: r.fetch_id for r in refresh.snapshots(spark, str(state)).collect()}

    def files():
        return {f: f.stat().st_mtime_ns for f in state.rglob("*.parquet")}

    expected = {f"u{i}": i for i in range(40)}
    assert land(0, [page(i, f"u{i}", 1) for i in range(40)]) == expected
    assert land(1, [page(101, "u1", 2)]) == expected | {"u1": 101}
    assert not files()
    assert land(2, [page(102, "u1", 3)]) == expected | {"u1": 102}
    merged = files()
    assert merged and spark.read.parquet(str(state)).count() == 40
    assert spark.read.parquet(f"{state}-recent").count() == 0
    assert land(3, [page(103, "u1", 2), page(104, "u2", 5)]) == expected | {"u1": 102, "u2": 104}
    assert files() == merged
    assert spark.read.parquet(f"{state}-recent").count() == 2
    land(4, [page(105, "new", 5)])
    assert land(5, [page(102, "u1", 3)]) == expected | {"u1": 102, "u2": 104, "new": 105}
    assert len(merged.items() & files().items()) >= len(merged) - 3  # buckets without new snapshots stay


def test_fetch_counts_accept_late_rows_within_a_week(spark, tmp_path):
    folder = tmp_path / "landed" / "api_pages.parquet"
    folder.mkdir(parents=True)
    _pages_file(folder / "part-0.parquet", [(1, "D", "u1", "2026-03-10 10:05:00", "2026-03-10 10:05:01", 200, "{}")])
    root = str(tmp_path / "s")
    fetch_counts.streaming_fetch_counts(spark, str(tmp_path / "landed"), root=root)
    _pages_file(folder / "part-1.parquet", [
        (2, "D", "u2", "2026-03-05 10:10:00", "2026-03-10 11:00:00", 404, None),
        (1, "D", "u1", "2026-03-10 10:05:00", "2026-03-10 12:00:00", 200, "{}")])
    got = {(str(r.window_start), r.n_fetches, r.n_errors)
           for r in fetch_counts.streaming_fetch_counts(spark, str(tmp_path / "landed"), root=root).collect()}
    assert got == {("2026-03-10 10:00:00", 1, 0), ("2026-03-05 10:00:00", 1, 1)}
