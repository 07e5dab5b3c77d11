"""Best-fit packing of tokenized documents into sequences of a fixed length.

Only the number of documents of each length matters for a good packing, so it is
planned from a histogram: one count for each possible length, whatever the size of
the corpus.  The plan gives runs of equal places to ranks within a length, and
each document takes the place of its rank.
"""

from __future__ import annotations

import bisect
import json
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.bpe import SPLIT_PATTERN, byte_characters
from marquee.plans.workspace import cut_lineage

PIECE_SCHEMA = "id {id_type}, piece int, start long, length long, ids_crc32 long"


class Run(NamedTuple):
    """Places for documents of one length from rank ``first`` on: ``each`` of them go
    side by side into every sequence from ``sequence`` on, starting at ``offset``."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[Run]:
    """Place all documents, longest first, each into the fullest sequence that has room.

    Sequences with equal room are handled together, so the time and the size of the plan
    depend on the number of lengths, not of documents.
    """
    runs: list[Run] = []
    rooms: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, how many)
    free: list[int] = []  # keys of rooms, in order
    opened = 0

    def add(room: int, sequence: int, number: int) -> None:
        if room and number:
            if room not in rooms:
                bisect.insort(free, room)
            rooms.setdefault(room, []).append((sequence, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(free, length)
            if at < len(free):
                room = free[at]
                sequence, number = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], free[at]
            else:
                each = capacity // length
                room, sequence, number = capacity, opened, -(-left // each)
                opened += number
            each = min(room // length, left)
            full = min(number, left // each)
            runs.append(Run(length, rank, sequence, each, capacity - room))
            add(room - each * length, sequence, full)
            add(room, sequence + full, number - full)
            rank, left = rank + each * full, left - each * full
    return runs


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file as a tiktoken encoding, which gives the
    same ids in a fraction of the time.  Ids must follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    special = {token["content"]: token["id"] for token in saved["added_tokens"]}
    to_byte = {character: byte for byte, character in enumerate(byte_characters())}
    ranks = {bytes(to_byte[c] for c in token): at for token, at in saved["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _pieces(tokenizer_path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path)
        for batch in batches:
            found: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(np.array(encoding.encode(text.as_py() or "", allowed_special="all"), np.uint32),
                                np.uint32(end_id)).astype("<u4")
                cut = len(ids) % capacity or min(capacity, len(ids))
                for piece, end in enumerate(range(cut, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    found.append((row, piece, start, end - start, zlib.crc32(ids[start:end])))
            row, piece, start, length, crc = np.array(found or np.zeros((0, 5)), np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(crc)], ["id", "piece", "start", "length", "ids_crc32"])
    return run


def _place(runs: list[Run]):
    """Look up the place of each (length, rank) in the plan."""
    runs = sorted(runs)
    length, first, sequence, each, offset = np.array(runs or np.zeros((0, 5)), np.int64).T
    keys = (length << 44) + first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (size << 44) + rank, side="right") - 1
            past = rank - first[at]
            places = [pa.array(sequence[at] + past // each[at]), pa.array(offset[at] + past % each[at] * size)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *places],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row for each piece of a document: ``id_col``, ``piece``, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset`` (its place there).  Only documents longer than a
    sequence are cut, and all their pieces but the first fill one.  Null texts are empty.
    Rows that repeat an id, or have none, are packed like others.  ``tokenizer_path`` is
    read by every task.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = PIECE_SCHEMA.format(id_type=source.schema["id"].dataType.simpleString())
    pieces = cut_lineage(source.mapInArrow(_pieces(tokenizer_path, capacity, end_id), schema))
    counts = {length: n for length, n in pieces.groupBy("length").agg(F.count("*")).collect()}

    # Ranks are counted in shares of each length, so a very common length is no hot key.
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(shares)))
    before = (dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
              .select("length", "share", F.coalesce(F.sum("n").over(
                  Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)).alias("before")))
    own = F.row_number().over(Window.partitionBy("length", "share").orderBy("id", "piece", "ids_crc32"))
    ranked = (dealt.withColumn("own", own).join(before, ["length", "share"])
              .select("id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own") - 1).alias("rank")))
    return (ranked.mapInArrow(_place(plan_best_fit(counts, capacity)), f"{schema}, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
