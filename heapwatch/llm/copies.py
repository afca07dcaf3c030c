"""Exact deduplication with a Grace hash table.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space. Digests only decide where a text goes; whether two
texts are equal is decided by comparing them byte by byte.

1. Each task removes the copies within a batch of rows, so a group of copies,
   however large, leaves one text a batch for the shuffle.
2. Spark partitions the remaining texts by digest. A task puts its texts in an
   open-addressing table. If they outgrow the memory it may use, it deals the
   table and the rest of its input to sixteen spill files by the next digits of
   the digest, and treats each file in the same way.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heapwatch.llm.shared_files import open_store
from heapwatch.sources.workspace import run_dir, saved

FAN_OUT_BITS = 4


def one_spaced(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space as one space."""
    words = text.split()
    if not words:
        return text[:1] and b" "
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


class TextTable:
    """Distinct texts in an open-addressing hash table with linear probing.

    Each entry keeps the ids that were put in with its text, and how many rows
    they stand for.
    """

    def __init__(self) -> None:
        self.slots = np.full(64, -1, np.int64)
        self.hashes: list[int] = []
        self.texts: list[bytes] = []
        self.ids: list[list] = []
        self.rows: list[int] = []
        self.bytes = 0

    def put(self, code: int, text: bytes, ids: list, rows: int) -> int:
        """Add rows of a text and return the number of its entry."""
        if 3 * len(self.texts) >= 2 * len(self.slots):
            self._grow()
        at = self._find(code, text)
        entry = int(self.slots[at])
        if entry < 0:
            entry = self.slots[at] = len(self.texts)
            self.hashes.append(code)
            self.texts.append(text)
            self.ids.append([])
            self.rows.append(0)
            self.bytes += len(text) + 200
        self.ids[entry] += ids
        self.rows[entry] += rows
        self.bytes += 40 * len(ids)
        return int(entry)

    def _find(self, code: int, text: bytes | None) -> int:
        last = len(self.slots) - 1
        at = code & last
        while (entry := self.slots[at]) >= 0 and (self.hashes[entry] != code or self.texts[entry] != text):
            at = at + 1 & last
        return at

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, np.int64)
        last = len(self.slots) - 1
        for entry, code in enumerate(self.hashes):
            at = code & last
            while self.slots[at] >= 0:
                at = at + 1 & last
            self.slots[at] = entry


def _within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the first id of its text in the batch; the text only on one row."""
    for batch in batches:
        ids, texts = batch.columns
        ids = ids.to_pylist()
        table, entries, digests, shown = TextTable(), [], [], {}
        for row, text in enumerate(texts):
            text = one_spaced((text.as_py() or "").encode())
            digest = hashlib.sha256(text).digest()
            entry = table.put(int.from_bytes(digest[:8], "big") >> 1, text, [ids[row]], 1)
            entries.append(entry)
            digests.append(digest)
            shown.setdefault(entry, row)
        first = [min(x) for x in table.ids]
        holds = [shown[e] == row for row, e in enumerate(entries)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([first[e] for e in entries], batch.column(0).type),
                pa.array(digests, pa.binary()),
                pa.array([table.hashes[e] for e in entries], pa.int64()),
                pa.array([table.rows[e] if h else None for e, h in zip(entries, holds)], pa.int64()),
                pa.array([table.texts[e] if h else None for e, h in zip(entries, holds)], pa.binary()),
            ],
            ["id", "local_id", "sha256", "code", "rows", "text"],
        )


def _resolve(records: Iterator[tuple], limit: int, folder: str, level: int = 0) -> Iterator[tuple]:
    """For each id: the hash, smallest id and number of rows of its text."""
    table, spill = TextTable(), None
    try:
        for record in records:
            if spill is None:
                table.put(*record)
                if table.bytes > limit and FAN_OUT_BITS * (level + 1) < 60:
                    spill = _Spill(folder, level)
                    for entry in zip(table.hashes, table.texts, table.ids, table.rows):
                        spill.put(entry)
                    table = TextTable()
            else:
                spill.put(record)
        for code, ids, rows in zip(table.hashes, table.ids, table.rows):
            keep = min(ids)
            yield from ((code, i, keep, rows) for i in ids)
        if spill is not None:
            for bucket in spill.read():
                yield from _resolve(bucket, limit, folder, level + 1)
    finally:
        if spill is not None:
            spill.remove()


class _Spill:
    """Records dealt to files by the next digits of their hash; the files are
    this object's own and go with it."""

    FLUSH = 4 << 20

    def __init__(self, folder: str, level: int) -> None:
        self.store, folder = open_store(folder)
        self.folder = f"{folder}/{uuid.uuid4().hex}"
        self.store.create_dir(self.folder)
        self.shift = 63 - FAN_OUT_BITS * (level + 1)
        self.files: dict[int, tuple] = {}
        self.waiting: dict[int, list] = {}
        self.size: dict[int, int] = {}

    def put(self, record: tuple) -> None:
        bucket = record[0] >> self.shift & (1 << FAN_OUT_BITS) - 1
        self.waiting.setdefault(bucket, []).append(record)
        self.size[bucket] = self.size.get(bucket, 0) + len(record[1])
        if self.size[bucket] > self.FLUSH:
            self._flush(bucket)

    def _flush(self, bucket: int) -> None:
        codes, texts, ids, rows = zip(*self.waiting.pop(bucket))
        self.size[bucket] = 0
        batch = pa.record_batch([pa.array(codes, pa.int64()), pa.array(texts, pa.large_binary()), pa.array(ids), pa.array(rows, pa.int64())], list("ctir"))
        if bucket not in self.files:
            out = self.store.open_output_stream(f"{self.folder}/{bucket}")
            self.files[bucket] = out, pa.ipc.new_stream(out, batch.schema)
        self.files[bucket][1].write_batch(batch)

    def read(self) -> Iterator[Iterator[tuple]]:
        for bucket in list(self.waiting):
            self._flush(bucket)
        for out, writer in self.files.values():
            writer.close()
            out.close()
        for bucket in self.files:
            with self.store.open_input_stream(f"{self.folder}/{bucket}") as source:
                yield (tuple(r.values()) for batch in pa.ipc.open_stream(source) for r in batch.to_pylist())

    def remove(self) -> None:
        self.store.delete_dir(self.folder)


def _between_tasks(limit: int, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def records() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.column(1).type
                for code, i, rows, text in zip(*(c for c in batch.columns)):
                    yield code.as_py(), text.as_py(), [i.as_py()], rows.as_py()

        found: list[tuple] = []
        for group in _resolve(records(), limit, folder):
            found.append(group)
            if len(found) == 10_000:
                yield _groups(found, kind)
                found = []
        if found:
            yield _groups(found, kind)

    return run


def _groups(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    codes, ids, keep, rows = zip(*found)
    return pa.record_batch(
        [pa.array(codes, pa.int64()), pa.array(ids, kind), pa.array(keep, kind), pa.array(rows, pa.int64())],
        ["code", "local_id", "keep_id", "group_size"],
    )


def find_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", memory_bytes: int = 128 << 20) -> DataFrame:
    """Tell for each document which of its exact copies stays.

    Returns one row for each row of ``docs``: ``id``, ``keep_id`` (the smallest
    id with an equal text), ``group_size`` (rows with that text), ``kept`` and
    ``sha256`` (of the text with single spaces).

    A null text counts as empty, so all of those are copies of each other. Rows
    without an id are left out; a row that repeats an id stays or goes with it.
    Other columns are ignored. ``memory_bytes`` is what a task's table may hold
    before it spills.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    rows = saved(
        texts.mapInArrow(_within_batches, f"id {kind}, local_id {kind}, sha256 binary, code long, rows long, text binary"), "copies"
    )
    groups = (
        rows.filter("text is not null")
        .select("code", "local_id", "rows", "text")
        .repartition("code")
        .mapInArrow(_between_tasks(memory_bytes, run_dir(docs.sparkSession, "copies-spill")), f"code long, local_id {kind}, keep_id {kind}, group_size long")
        .dropDuplicates(["code", "local_id"])
    )
    return rows.join(groups, ["code", "local_id"]).select("id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "sha256")
