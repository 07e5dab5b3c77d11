"""Token ids as Arrow files that training jobs read without copying.

Every file holds sequences of equal length: ``ids`` and ``mask`` are fixed-size lists,
so sequence ``i`` of a record batch is a slice of the mapped file (masks take a bit a token).  ``documents`` lists
the documents that begin in a sequence and where.  Documents follow each other
in ascending order of their ids, within a file and from file to file; only the last
sequence of a file is filled up, with a false mask.

Tasks write the files.  A file counts once its task has ended well and is listed in the
manifest, so files left over from lost executors are never read.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.packing import load_encoding
from marquee.session import parallelism

#: Tokens in one record batch, about.
BATCH_TOKENS = 1 << 20

MANIFEST = "manifest"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


class TokenFile:
    """Random access to the sequences of one file.  Local files are mapped, not read."""

    def __init__(self, path: str):
        system, path = _file_system(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size
        self.each = self.reader.get_batch(0).num_rows if self.reader.num_record_batches else 0

    def __len__(self) -> int:
        last = self.reader.num_record_batches - 1
        return last * self.each + self.reader.get_batch(last).num_rows if self.each else 0

    def __getitem__(self, at: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of sequence ``at``, both views of the file."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        batch, row = self.reader.get_batch(at // self.each), at % self.each
        ids, mask = (batch.column(name).values.slice(row * self.length, self.length) for name in ("ids", "mask"))
        return ids.to_numpy(), mask


class _Writer:
    """Cuts a stream of documents into sequences and writes them in batches."""

    def __init__(self, sink, length: int, id_type: pa.DataType, token_type: pa.DataType):
        begins = pa.list_(pa.struct([("id", id_type), ("offset", pa.int32())]))
        self.schema = pa.schema([("ids", pa.list_(token_type, length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("documents", begins)])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.length, self.sequences = length, max(1, BATCH_TOKENS // length)
        self.tokens: list[np.ndarray] = []
        self.held = self.total = 0
        self.begins: list[tuple[object, int]] = []  # ids and places of documents that begin in the held tokens

    def add(self, document_id, ids: np.ndarray) -> None:
        self.begins.append((document_id, self.held))
        self.tokens.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= self.sequences * self.length:
            self._write(self.held // (self.sequences * self.length) * self.sequences)

    def _write(self, sequences: int) -> None:
        """Write that many sequences of the held tokens, filled up where those do not suffice."""
        ids, size = np.concatenate(self.tokens), sequences * self.length
        filled = min(size, len(ids))
        data = np.zeros(size, ids.dtype)
        data[:filled] = ids[:filled]
        mask = np.arange(size) < filled
        now = [(name, place) for name, place in self.begins if place < size]
        place = np.array([place for _, place in now], np.int64)
        ends = np.searchsorted(place, np.arange(sequences + 1) * self.length).astype(np.int32)
        fields = self.schema.field("documents").type.value_type
        starts = pa.StructArray.from_arrays([pa.array([name for name, _ in now], fields.field(0).type),
                                             pa.array((place % self.length).astype(np.int32))], fields=list(fields))
        whole = pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(data), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
             pa.ListArray.from_arrays(pa.array(ends), starts)], schema=self.schema)
        for row in range(0, sequences, self.sequences):
            self.file.write_batch(whole.slice(row, self.sequences))
        self.begins = [(name, place - size) for name, place in self.begins[len(now):]]
        self.tokens, self.held = [ids[filled:].copy()], len(ids) - filled

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.file.close()


def _write_files(folder: str, tokenizer_path: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(tokenizer_path, encoding="utf-8") as file:
            largest = max(json.load(file)["model"]["vocab"].values())
        kind = np.uint16 if max(largest, end_id) < 1 << 16 else np.uint32
        encoding = load_encoding(tokenizer_path)
        system, path = _file_system(folder)
        name, writer, documents = f"tokens-{uuid.uuid4().hex}.arrow", None, 0
        for batch in batches:
            for document_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    sink = system.open_output_stream(f"{path}/{name}")
                    writer = _Writer(sink, length, batch.column(0).type, pa.from_numpy_dtype(kind))
                ids = encoding.encode(text.as_py() or "", allowed_special="all")
                ids.append(end_id)
                writer.add(document_id, np.array(ids, kind))
                documents += 1
        if writer:
            writer.close()
            sink.close()
            row = {"part": TaskContext.get().partitionId(), "file": name, "n_documents": documents, "n_tokens": writer.total}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("file", pa.string()),
                                                              ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))
    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, *, id_col: str = "doc_id",
                      text_col: str = "text", length: int = 1024, end_id: int = 2) -> None:
    """Encode every document, followed by ``end_id``, into files of sequences in ``folder``.

    ``folder`` must be new and shared by all executors.  Null texts are empty.  Rows without
    an id come first; rows that repeat an id follow each other.  Ids take 16 bits where the
    vocabulary allows.  An empty table gives a manifest without files.
    """
    spark = docs.sparkSession
    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)
    # The text's hash parts a very common id over several tasks.
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).orderBy("id", F.xxhash64("text"))
    files = ordered.mapInArrow(_write_files(folder, tokenizer_path, length, end_id),
                               "part int, file string, n_documents long, n_tokens long")
    id_type = docs.schema[id_col].dataType.simpleString()
    files.withColumn("id_type", F.lit(id_type)).write.parquet(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each file: its name, ``n_documents``, ``n_tokens`` and ``first_token``,
    the tokens in all files before it."""
    files = spark.read.parquet(f"{folder}/{MANIFEST}")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file, not document
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_documents(folder: str, id_type: pa.DataType | None = None):
    def rows(name: str, first: int) -> Iterator[tuple]:
        reader = TokenFile(f"{folder}/{name}").reader
        open_id, start, crc, at = None, -1, 0, first
        for number in range(reader.num_record_batches):
            batch = reader.get_batch(number)
            length = batch.schema.field("ids").type.list_size
            used = batch.column("mask").values.true_count
            ids = batch.column("ids").values.to_numpy()[:used].astype("<u4")
            begins = batch.column("documents")
            sequence = np.repeat(np.arange(len(begins)), np.diff(begins.offsets.to_numpy()))
            starts = begins.flatten()
            places = sequence * length + starts.field("offset").to_numpy()
            crc = zlib.crc32(ids[:places[0] if len(places) else used], crc)
            for document_id, place, end in zip(starts.field("id").to_pylist(), places, np.append(places[1:], used)):
                if start >= 0:
                    yield open_id, start, at + int(place) - start, crc
                open_id, start, crc = document_id, at + int(place), zlib.crc32(ids[place:end])
            at += used
        if start >= 0:
            yield open_id, start, at - start, crc

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = TokenFile(f"{folder}/{name}").reader.schema.field("documents").type.value_type.field(0).type
                types = [ids, pa.int64(), pa.int64(), pa.int64()]
                found = list(rows(name, first))
                columns = zip(*found) if found else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                                 ["id", "start", "n_tokens", "ids_crc32"])
    return run


def read_token_documents(spark: SparkSession, folder: str, *, id_col: str = "doc_id") -> DataFrame:
    """Every document in the files of ``folder``: ``id_col``, ``start`` (tokens of all documents
    before it), ``n_tokens`` (with its end id) and ``ids_crc32`` (of its ids as little-endian
    32-bit numbers)."""
    files = read_manifest(spark, folder)
    some = files.select("id_type").first()
    schema = f"id {some.id_type if some else 'long'}, start long, n_tokens long, ids_crc32 long"
    return (files.select("file", "first_token").repartition(4 * parallelism(spark))
            .mapInArrow(_read_documents(folder), schema).withColumnRenamed("id", id_col))
