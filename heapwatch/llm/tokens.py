"""Write a corpus as token ids in flat binary files, and read it back.

A corpus is a folder with, for each partition of the documents, three flat files of
little-endian integers without a header:

* ``NAME.tokens``: the ids of all its documents' tokens, one after another, in the
  narrowest of 8, 16, 32 bits that the vocabulary fits (unsigned);
* ``NAME.offsets``: where each document begins in it, and where the last ends
  (unsigned 64-bit);
* ``NAME.documents``: the documents' own ids (signed 64-bit).

Documents are in ascending order of their ids or, for a corpus that is mixed or shuffled
already, as they lie in the Parquet files they are read from. Where a partition
begins in the whole corpus follows from the token counts of the partitions before it. ``index.parquet`` holds these bases, with one row for each
partition. Readers map the files into memory.

A task writes files with names of its own and reports them when they are whole. A
task that is run again writes new files, and those of the lost one are in no index.
"""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from struct import pack

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heapwatch.llm.shared_files import open_store

#: Some 200 bytes each.
KNOWN_WORDS = 2_000_000
#: ``file`` and ``block`` tell where the documents were read from, if that decides their order.
FILES = "name string, file string, block long, first_id long, bits int, n_documents long, n_tokens long"


class WordEncoder:
    """Encodes texts word by word, remembering the words it has met.

    For tokenizers that drop white space and never join words, so that a text's
    tokens are those of its words. Most words of a text are known ones, the more so
    if the tokenizer takes no notice of case.
    """

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype) -> None:
        self.tokenizer, self.kind, self.known = tokenizer, kind, {}
        lower, upper = (tokenizer.encode(" ".join(x), add_special_tokens=False).ids for x in (string.ascii_lowercase, string.ascii_uppercase))
        self.folds = lower == upper
        #: Special tokens are looked for before case is dropped.
        self.special = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        split = [self._fold(text).split() for text in texts]
        new = list(set().union(*split).difference(self.known))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        known = self.known
        code = {1: "B", 2: "H", 4: "I"}[self.kind.itemsize]
        for word, encoding in zip(new, found):
            ids = encoding.ids
            known[word] = pack(f"<{len(ids)}{code}", *ids)
        return [b"".join([known[word] for word in words]) for words in split]

    def _fold(self, text: bytes) -> bytes:
        lower = text.lower() if self.folds else text
        return text if any(token.lower() in lower for token in self.special) else lower


class TextEncoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype) -> None:
        self.tokenizer, self.kind = tokenizer, kind

    def encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in found]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, end_id: int, by_word: bool) -> WordEncoder | TextEncoder:
    """Kept from task to task by a Python worker, with the words it knows."""
    # Spark runs a task on each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    kind = np.min_scalar_type(max(tokenizer.get_vocab_size() - 1, end_id)).newbyteorder("<")
    return (WordEncoder if by_word else TextEncoder)(tokenizer, kind)


def _chunks(batch: pa.RecordBatch, limit: int = 1 << 20) -> Iterator[tuple[list[int], list[bytes]]]:
    ids, texts, size = [], [], 0
    for i, text in zip(*batch.columns):
        text = (text.as_py() or "").encode()
        ids.append(i.as_py())
        texts.append(text)
        size += len(text)
        if size > limit:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


class Partition:
    """The three files of one partition, which are whole once it is closed."""

    def __init__(self, store: fs.FileSystem, path: str, source: tuple[str, int], kind: np.dtype) -> None:
        self.store, self.path, self.source, self.kind = store, path, source, kind
        self.name, self.ids, self.lengths = uuid.uuid4().hex, [], [0]
        self.tokens = store.open_output_stream(f"{path}/{self.name}.tokens")

    def add(self, ids: list[int], encoded: list[bytes]) -> None:
        self.ids += ids
        for tokens in encoded:
            self.tokens.write(tokens)
            self.lengths.append(len(tokens) // self.kind.itemsize)

    def close(self) -> dict:
        """Write what is left, and describe the partition by a row of the index."""
        self.tokens.close()
        offsets = np.cumsum(self.lengths, dtype="<u8")
        for suffix, values in (("offsets", offsets), ("documents", np.array(self.ids, "<i8"))):
            with self.store.open_output_stream(f"{self.path}/{self.name}.{suffix}") as out:
                out.write(values.tobytes())
        return {
            "name": self.name, "file": self.source[0], "block": self.source[1], "first_id": self.ids[0],
            "bits": 8 * self.kind.itemsize, "n_documents": len(self.ids), "n_tokens": int(offsets[-1]),
        }


def _by_source(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Ids and texts, cut where the next part of a source file begins."""
    for batch in batches:
        start = 0
        for source, rows in groupby(zip(*(batch.column(c).to_pylist() for c in ("file", "block")))):
            n = sum(1 for _ in rows)
            yield source, batch.select(["id", "text"]).slice(start, n)
            start += n


def _write(folder: str, vocabulary: str, end_id: int, by_word: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary, end_id, by_word)
        end = np.array([end_id], encoder.kind).tobytes()
        store, path = open_store(folder)
        part, done = None, []
        for source, rows in _by_source(batches):
            if part is None or part.source != source:
                done += [part.close()] if part else []
                part = Partition(store, path, source, encoder.kind)
            for ids, texts in _chunks(rows):
                part.add(ids, [tokens + end for tokens in encoder.encode(texts)])
        if part:
            kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
            yield pa.RecordBatch.from_pylist([*done, part.close()], pa.schema([(name, kinds[kind]) for name, kind in map(str.split, FILES.split(", "))]))

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int, by_word: bool = False, as_stored: bool = False, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to ``folder``, which every worker must reach.

    Each document's ids are followed by ``end_id``. ``by_word`` is faster, and right
    for tokenizers that drop white space and never join words.

    Documents are sorted by id. With ``as_stored`` they keep the order in which they lie
    in the Parquet files that ``docs`` was read from, by file name, and are not shuffled.

    A null or empty text is the end id alone. Ids are integers; rows without one are
    left out, and rows that repeat one are all written. Without rows, the index is
    empty. Other columns are ignored.
    """
    store, path = open_store(folder)
    store.create_dir(path)
    with open(tokenizer_file, encoding="utf-8") as described:
        vocabulary = described.read()
    source = (F.col("_metadata.file_name"), F.col("_metadata.file_block_start")) if as_stored else (F.lit(""), F.lit(0))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), source[0].alias("file"), source[1].cast("long").alias("block")).filter("id is not null")
    if not as_stored:
        rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = rows.mapInArrow(_write(folder, vocabulary, end_id, by_word), FILES)
    files.write.parquet(f"{folder}/files.parquet")
    before = Window.orderBy("file", "block", "first_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    files = docs.sparkSession.read.schema(files.schema).parquet(f"{folder}/files.parquet")
    files.withColumns({c: F.coalesce(F.sum(n).over(before), F.lit(0)) for c, n in (("first_token", "n_tokens"), ("first_document", "n_documents"))}).write.parquet(f"{folder}/index.parquet")


def _read(folder: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        if isinstance(store, fs.LocalFileSystem):
            store = fs.LocalFileSystem(use_mmap=True)

        def values(name: str, kind: str) -> np.ndarray:
            with store.open_input_file(f"{path}/{name}") as source:
                return np.frombuffer(source.read_buffer(), kind)

        for batch in batches:
            for f in batch.to_pylist():
                tokens = values(f"{f['name']}.tokens", f"<u{f['bits'] // 8}")
                offsets = values(f"{f['name']}.offsets", "<u8").astype(np.int64)
                ids = values(f"{f['name']}.documents", "<i8")
                first = 0
                while first < len(ids):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
                    ends = offsets[first : last + 1]
                    data = tokens[ends[0] : ends[-1]].astype("<u4")
                    bounds = pa.array(4 * (ends - ends[0]), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[first:last]),
                            pa.array(ends[:-1] + f["first_token"]),
                            pa.array(np.diff(ends)),
                            pa.Array.from_buffers(pa.binary(), last - first, [None, bounds.buffers()[1], pa.py_buffer(data)]),
                        ],
                        ["id", "start", "n_tokens", "ids"],
                    )
                    first = last

    return run


def read_tokens(spark: SparkSession, folder: str, *, batch_tokens: int = 1 << 20) -> DataFrame:
    """The documents of a token corpus: ``id``, ``start`` (tokens before it in the
    whole corpus), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    index = spark.read.parquet(f"{folder}/index.parquet")
    # One file to a task: each is as large as a partition of the corpus.
    files = index.count()
    return index.repartition(max(1, files), "first_id").mapInArrow(_read(folder, batch_tokens), "id long, start long, n_tokens long, ids binary")
