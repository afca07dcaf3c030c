"""Tables that jobs save between their steps."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa

from heapwatch.sources.workspace import BATCH_BYTES, SHUFFLE_CLEANUP, discard, saved


def test_saved_tables_stay_until_they_are_discarded(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    rows = spark.range(100).selectExpr("id % 7 as k").groupBy("k").count()
    first, second = saved(rows, "test"), saved(rows, "test")
    folders = [os.path.dirname(t.inputFiles()[0].removeprefix("file://")) for t in (first, second)]
    assert first.count() == second.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
    discard(first, rows)
    assert [os.path.exists(f) for f in folders] == [False, True]
    assert second.count() == rows.count() == 7
    discard(first)


def test_saved_bounds_the_texts_that_python_gets_at_a_time(spark):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([batch.num_rows])], ["bytes", "n"])

    before = spark.conf.get(BATCH_BYTES)
    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('word ', 200) as text")
    found = saved(texts.mapInArrow(sizes, "bytes long, n long"), "test", batch_bytes=1 << 18).collect()
    assert sum(r.n for r in found) == 4000
    assert max(r.bytes for r in found) < 1 << 19
    assert spark.conf.get(BATCH_BYTES) == before
