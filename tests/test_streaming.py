"""Streaming jobs: batching- and restart-independence, checked against the
reference SQL over the whole table."""

import duckdb
import pytest

from marketscope.plans import reference_sql
from marketscope.streaming import purchases, sessions
from tests.oracle import assert_matches


def split_landing(source_dir, table, time_col, parts, folder):
    """Write ``table`` as ``parts`` files split by ``time_col`` into ``folder``."""
    folder.mkdir(exist_ok=True)
    con = duckdb.connect()
    src = f"{source_dir}/{table}.parquet"
    con.execute(f"CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY {time_col}) AS _part "
                f"FROM read_parquet('{src}')")
    files = []
    for i in range(1, parts + 1):
        path = folder / f"{table}-{i}.parquet"
        con.execute(f"COPY (SELECT * EXCLUDE (_part) FROM t WHERE _part = {i}) TO '{path}' (FORMAT parquet)")
        files.append(path)
    return files


STREAMS = [(sessions.curate_app_sessions_stream, "app_sessions", "loaded_at"),
           (sessions.session_counts_stream, "app_sessions", "loaded_at"),
           (purchases.purchase_revenue_stream, "game_purchases", "received_at")]


@pytest.mark.parametrize("job,table,time_col", STREAMS, ids=[s[0].__name__ for s in STREAMS])
def test_whole_table_in_one_run(spark, odd, tmp_path, job, table, time_col):
    assert_matches(job(spark, odd, str(tmp_path / "out")), odd, reference_sql(job.__name__))


@pytest.mark.parametrize("job,table,time_col", STREAMS, ids=[s[0].__name__ for s in STREAMS])
def test_batches_and_restart(spark, odd, tmp_path, job, table, time_col):
    landing = tmp_path / "landing"
    files = split_landing(odd, table, time_col, 3, landing)
    held = [f.with_suffix(".held") for f in files[2:]]
    for f, h in zip(files[2:], held):
        f.rename(h)
    out = str(tmp_path / "out")
    job(spark, str(landing), out, max_files_per_trigger=1)
    for f, h in zip(files[2:], held):
        h.rename(f)
    result = job(spark, str(landing), out, max_files_per_trigger=1)
    again = job(spark, str(landing), out, max_files_per_trigger=1)
    assert_matches(result, odd, reference_sql(job.__name__))
    assert_matches(again, odd, reference_sql(job.__name__))


@pytest.mark.parametrize("job,table,time_col", STREAMS, ids=[s[0].__name__ for s in STREAMS])
def test_compacted_log_gives_same_result(spark, odd, tmp_path, monkeypatch, job, table, time_col):
    from marketscope.streaming import upsert
    monkeypatch.setattr(upsert, "COMPACT_EVERY", 2)
    landing = tmp_path / "landing"
    files = split_landing(odd, table, time_col, 5, landing)
    held = [f.with_suffix(".held") for f in files[3:]]
    for f, h in zip(files[3:], held):
        f.rename(h)
    out = str(tmp_path / "out")
    job(spark, str(landing), out, max_files_per_trigger=1)
    for f, h in zip(files[3:], held):
        h.rename(f)
    result = job(spark, str(landing), out, max_files_per_trigger=1)
    assert any(p.name.startswith("snapshot-") for p in (tmp_path / "out").rglob("snapshot-*"))
    assert_matches(result, odd, reference_sql(job.__name__))


def test_empty_stream_gives_empty_tables(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    con = duckdb.connect()
    con.execute(f"COPY (SELECT * FROM read_parquet('{odd}/app_sessions.parquet') LIMIT 0) "
                f"TO '{landing}/app_sessions-1.parquet' (FORMAT parquet)")
    assert sessions.session_counts_stream(spark, str(landing), str(tmp_path / "a")).count() == 0
    assert sessions.curate_app_sessions_stream(spark, str(landing), str(tmp_path / "b")).count() == 0
