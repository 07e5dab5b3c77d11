"""Exact search for the largest inner products.

Vectors are stored in blocks by descending length.  A first look at the longest block
gives each query a score that its results must reach.  Lengths then rule out whole
blocks and the ends of others.  For the rest, vectors and queries are rotated so that
the first half of their components holds most of their length (by the singular vectors
of a sample).  The product over that half plus the product of the remaining lengths
bounds the score (Cauchy-Schwarz), and only pairs that can still qualify are scored.

Blocks of vectors and of queries meet in a grid with about one cell for each shuffle partition.
A vector is copied once for each column of the grid and a query once for each row, so the bytes
shuffled grow with the number of vectors, not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.workspace import cut_lineage

#: Vectors in a block, and vectors from which the rotation is computed.
BLOCK = 2048
ROTATION_SAMPLE = 4096

_BLOCKS = "longest double, ids binary, vectors binary, width int"
_NOTHING = np.iinfo(np.int64).min


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``vector`` (floor of ``scale`` times each component, as long) and ``norm``
    of every row whose vector has only finite components."""
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(sound)
            .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).withColumn("norm", norm))


def _packed(matrix: np.ndarray) -> bytes:
    """Integers in the fewest bytes each that hold them all; :func:`_unpack` tells the width by the length."""
    largest = int(max(matrix.max(initial=0), -(matrix.min(initial=0) + 1)))
    return matrix.astype(next(kind for kind in (np.int8, np.int16, np.int32, np.int64) if largest <= np.iinfo(kind).max)).tobytes()


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (id, vector, norm) as blocks; shorter vectors are filled with zeros."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            part = batch.slice(begin, BLOCK)
            rows = part.column(1).to_pylist()
            width = max(map(len, rows))
            matrix = np.array([row + [0] * (width - len(row)) for row in rows], np.int64).reshape(len(rows), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column(2)[0].as_py()]), pa.array([part.column(0).to_numpy().tobytes()]),
                 pa.array([_packed(matrix)]), pa.array([width], pa.int32())], ["longest", "ids", "vectors", "width"])


def blocks_of(vectors: DataFrame) -> DataFrame:
    """``vectors`` in blocks, by descending length."""
    order = [F.desc("norm"), F.asc("id")]
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_to_blocks, _BLOCKS)


def _unpack(ids: bytes, vectors: bytes, width: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    matrix = np.zeros((len(numbers), dimensions), np.int64)
    if len(vectors):
        matrix[:, :width] = np.frombuffer(vectors, f"i{len(vectors) // (len(numbers) * width)}").reshape(len(numbers), width)
    return numbers, matrix


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products; in floating point where every sum is exact there."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, reach: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of the ``k`` best vectors of a block for each query,
    without those below the score that the query has to ``reach``."""
    half = max(1, rotation.shape[0] // 2)
    one, two = queries @ rotation, vectors @ rotation
    rest_one, rest_two = (np.sqrt((x[:, half:] ** 2).sum(axis=1)) for x in (one, two))
    bound = one[:, :half] @ two[:, :half].T + rest_one[:, None] * rest_two
    slack = 1e-6 * (1 + np.abs(bound).max(initial=0))
    hopeful = (bound + slack >= reach[:, None]) & (query_ids[:, None] != ids)
    query, vector = np.nonzero(hopeful)
    if len(query) * 8 > hopeful.size:
        score = exact_products(queries, vectors)[query, vector]
    else:
        score = np.concatenate([np.einsum("ij,ij->i", queries[query[i:i + 65536]], vectors[vector[i:i + 65536]])
                                for i in range(0, len(query), 65536)] or [np.zeros(0, np.int64)])
    good = score >= reach[query]
    query, vector, score = query[good], vector[good], score[good]
    order = np.lexsort((ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query_ids[query[place < k]], ids[vector[place < k]], score[place < k]


def _with_reach(head: tuple, dimensions: int, k: int):
    """Add to each query block the score that each query has to reach: its k-th best in the longest block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = _unpack(*head, dimensions)
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, queries = _unpack(row["ids"], row["vectors"], row["width"], dimensions)
                reach = np.full(len(queries), _NOTHING)
                scores = exact_products(queries, vectors)
                scores[query_ids[:, None] == ids] = _NOTHING
                if len(ids) >= k:
                    reach = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
                norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
                needed = np.where(reach > 0, reach / np.maximum(norms, 1e-9), 0).min(initial=np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["ids"]]), pa.array([row["vectors"]]), pa.array([row["width"]], pa.int32()),
                     pa.array([reach.tobytes()]), pa.array([float(needed)])],
                    ["query_ids", "queries", "query_width", "reach", "needed"])
    return run


def _search(dimensions: int, rotation: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = best_of_block(*_unpack(row["query_ids"], row["queries"], row["query_width"], dimensions),
                                      np.frombuffer(row["reach"], np.int64),
                                      *_unpack(row["ids"], row["vectors"], row["width"], dimensions), rotation, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])
    return run


def grid_shape(blocks: int, query_blocks: int, cells: int) -> tuple[int, int]:
    """Rows and columns of a grid of at most ``cells`` cells (and one at least) that copies the fewest blocks
    when vectors are dealt over its rows and queries over its columns."""
    across = min(max(round(math.sqrt(cells * query_blocks / max(blocks, 1))), 1), max(query_blocks, 1), cells)
    return max(min(cells // across, blocks), 1), across


def top_inner_products(vectors: DataFrame, is_query: str, *, id_col: str = "vec_id", vector_col: str = "embedding",
                       scale: int = 64, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, itself left out:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.

    ``is_query`` is a condition on ``id``.  Components are rounded down to multiples of
    1/``scale`` first, and scores are exact integers (within 64 bits).  Vectors that are null, or
    hold a null or a number that is not finite, take no part; shorter ones count as filled with
    zeros.  Rows that repeat an id are candidates each, but not for queries of that id.
    """
    sound = cut_lineage(scaled_vectors(vectors, id_col, vector_col, scale))
    sample = sound.orderBy(F.xxhash64("id"), "id").limit(ROTATION_SAMPLE).select("vector").collect()
    dimensions = sound.agg(F.max(F.size("vector"))).first()[0] or 1
    matrix = np.zeros((max(len(sample), 1), dimensions))
    for at, (vector,) in enumerate(sample):
        matrix[at, :len(vector)] = vector
    rotation = np.linalg.eigh(matrix.T @ matrix)[1][:, ::-1]

    blocks = cut_lineage(blocks_of(sound))
    head = blocks.orderBy(F.desc("longest")).limit(1).select("ids", "vectors", "width").collect()
    head = tuple(head[0]) if head else (b"", b"", dimensions)
    queries = cut_lineage(blocks_of(sound.where(is_query)).mapInArrow(
        _with_reach(head, dimensions, k),
        "query_ids binary, queries binary, query_width int, reach binary, needed double"))
    down, across = grid_shape(blocks.count(), queries.count(), int(sound.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Blocks too short for every query are not shuffled; the others meet the queries whose scores they can reach.
    long_enough = F.col("needed") <= F.col("longest") * (1 + 1e-9)
    placed = (blocks.withColumn("needed", queries.agg(F.min("needed")).scalar()).where(long_enough).drop("needed")
              .withColumn("down", F.pmod(F.xxhash64("ids"), F.lit(down)))
              .withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))
    asked = (queries.withColumn("across", F.pmod(F.xxhash64("query_ids"), F.lit(across)).cast("int"))
             .withColumn("down", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(down - 1).cast("long")))))
    # Spark's size estimate does not count the copies, so the sides are merged rather than broadcast.
    met = placed.join(asked.hint("merge"), ["down", "across"]).where(long_enough)
    found = met.drop("down", "across", "needed", "longest").mapInArrow(
        _search(dimensions, rotation, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
