"""Streaming jobs: final tables equal the batch results, across stops and restarts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from starmart.plans.staging import CURRENT_ARRIVALS_TABLE_SQL, STAGED_ARRIVALS_SQL, with_staging
from starmart.session import run_dir
from starmart.sources.raw import raw_schema, read_raw
from starmart.streaming import ingest
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    """The dirty arrivals split into six extract files, the last three landing later."""
    source = os.path.join(data_dir, "odd")
    root = run_dir(spark, "test-landing")
    raw = read_raw(spark, source, "arrivals")
    parts = raw.randomSplit([1.0] * 6, seed=7)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{root}/stage/arrivals_{i:02d}.parquet")
    return source, root, parts


def _land(spark, root, first, last):
    import glob
    import shutil
    for i in range(first, last):
        (src,) = glob.glob(f"{root}/stage/arrivals_{i:02d}.parquet/part-*.parquet")
        os.makedirs(f"{root}/landing", exist_ok=True)
        shutil.copy(src, f"{root}/landing/arrivals_{i:02d}.parquet")
    return f"{root}/landing/arrivals*.parquet"


def test_stream_jobs_resume_after_stop(spark, landing):
    source, root, _ = landing
    out = run_dir(spark, "test-stream-out")
    path = _land(spark, root, 0, 3)
    ingest.stream_arrivals_ingest(spark, path, out, files_per_batch=2)
    ingest.stream_port_daily_counts(spark, path, out, files_per_batch=1)
    ingest.stream_current_arrivals(spark, path, out, files_per_batch=2)
    path = _land(spark, root, 3, 6)
    staged = ingest.stream_arrivals_ingest(spark, path, out, files_per_batch=2)
    counts = ingest.stream_port_daily_counts(spark, path, out, files_per_batch=1)
    current = ingest.stream_current_arrivals(spark, path, out, files_per_batch=2)
    assert_matches_sql(staged, source, with_staging("SELECT * FROM staged_arrivals"))
    assert_matches_sql(counts, source, ingest.STREAM_PORT_DAILY_COUNTS_SQL)
    assert_matches_sql(current, source, CURRENT_ARRIVALS_TABLE_SQL)
    assert STAGED_ARRIVALS_SQL


def test_small_files_are_read_together(spark, landing):
    source, root, parts = landing
    path = _land(spark, root, 0, 6)
    out = run_dir(spark, "test-stream-batches")
    counts = ingest.stream_port_daily_counts(spark, path, out)
    assert_matches_sql(counts, source, ingest.STREAM_PORT_DAILY_COUNTS_SQL)
    assert [name for name in os.listdir(f"{out}/_checkpoint/port_daily_counts/commits")
            if not name.startswith(".")] == ["0"]


def test_state_keys_are_not_counted(spark):
    """Counting them would read the state once more for each key written."""
    setting = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    spark.conf.unset(setting)
    ingest._use_disk_state(spark)
    assert spark.conf.get(setting) == "false"
    spark.conf.set(setting, "true")
    ingest._use_disk_state(spark)
    assert spark.conf.get(setting) == "true"
    spark.conf.unset(setting)


def _raw_file(spark, name, rows):
    """A raw extract with only the given columns filled."""
    root = run_dir(spark, name)
    given = spark.createDataFrame(rows, "cicid bigint, fltno string, airline string, gender string")
    given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in raw_schema("arrivals")]).coalesce(1).write.parquet(f"{root}/raw")
    return root


def test_rows_that_differ_only_in_where_a_null_is_are_kept(spark):
    rows = [(1, "A", None, None), (1, None, "A", None), (1, None, None, "A"), (1, "A", "", None),
            (None, "A", None, None), (None, "A", None, None), (1, "A", None, None)]
    root = _raw_file(spark, "test-stream-nulls", rows)
    kept = ingest.stream_arrivals_ingest(spark, f"{root}/raw", root)
    found = [tuple(row) for row in kept.select("cicid", "fltno", "airline", "gender").collect()]
    assert sorted(found, key=str) == sorted(set(rows), key=str)


def test_state_of_seen_rows_is_smaller_than_the_rows(spark):
    """Long texts, made up for the test, are not kept in the state."""
    texts = [random.Random(number).randbytes(50_000).hex() for number in range(100)]
    root = _raw_file(spark, "test-stream-state", [(n, text, None, None) for n, text in enumerate(texts)])
    assert ingest.stream_arrivals_ingest(spark, f"{root}/raw", root).count() == 100
    sizes = [os.path.getsize(os.path.join(folder, name))
             for folder, _, names in os.walk(f"{root}/_checkpoint/ingest/state") for name in names]
    assert sum(sizes) < 1_000_000
