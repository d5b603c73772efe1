"""Nearest neighbours by randomly rotated one-bit codes.

Each vector, less the mean of all, is rotated at random and kept as one sign bit per dimension with its norm and
the inner product of the vector and its own code. From these the inner product with a query is estimated together
with an error bound. Only vectors whose distance may, within that bound, be among the nearest are measured
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.storage import Workspace

#: Width of the error bound in standard deviations of the estimate.
CONFIDENCE = 4.0
QUERY_BLOCK = 2048
CODES = "vec_id bigint, vector array<double>, code binary, norm double, fit double"


def rotation(size: int) -> np.ndarray:
    """A random orthonormal matrix, the same in every process."""
    return np.linalg.qr(np.random.Generator(np.random.PCG64(11)).normal(size=(size, size)))[0]


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can be measured: no null, non-finite or all-zero vector."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def encode(vectors: DataFrame, centre: np.ndarray) -> DataFrame:
    """Add to each (vec_id, vector) its packed sign bits, its distance from the centre, and how well the bits fit it."""
    turn = rotation(len(centre))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            moved = (matrix(batch.column("vector")) - centre) @ turn
            norm = np.linalg.norm(moved, axis=1)
            fit = np.abs(moved).sum(axis=1) / np.maximum(norm, 1e-300) / np.sqrt(len(centre))
            bits = np.packbits(moved > 0, axis=1)
            columns = [pa.array([row.tobytes() for row in bits], pa.binary()), pa.array(norm), pa.array(np.where(norm > 0, fit, 1.0))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), *columns], ["vec_id", "vector", "code", "norm", "fit"])

    return vectors.mapInArrow(run, CODES)


def search_block(codes: DataFrame, ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, k: int) -> DataFrame:
    """For a block of queries, the k nearest within each task's vectors, measured exactly."""
    moved = (queries - centre) @ rotation(len(centre))
    block = codes.sparkSession.sparkContext.broadcast((ids, queries, moved, np.linalg.norm(moved, axis=1)))
    size = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, moved, from_centre = block.value
        best = np.full((len(ids), k), np.inf)
        near = np.full((len(ids), k), np.iinfo(np.int64).max)
        for whole in batches:
            for start in range(0, len(whole), 2048):
                batch = whole.slice(start, 2048)
                vectors, at = matrix(batch.column("vector")), batch.column("vec_id").to_numpy()
                norm, fit = batch.column("norm").to_numpy(), batch.column("fit").to_numpy()
                packed = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(len(at), -1)
                signs = np.unpackbits(packed, axis=1, count=size).astype(np.float64) * 2 - 1
                cosine = (moved @ signs.T) / np.sqrt(size) / fit
                error = CONFIDENCE * np.sqrt(np.maximum(1 - fit**2, 0) / max(size - 1, 1)) / fit * from_centre[:, None]
                known = norm**2 + from_centre[:, None] ** 2
                middle = known - 2 * norm * cosine
                for q in range(len(ids)):
                    least = middle[q] - 2 * norm * error[q]
                    limit = best[q, -1] ** 2
                    if limit == np.inf and len(at) > k:  # the k likeliest give a first limit
                        chosen = np.argpartition(middle[q], k)[: k + 1]
                        chosen = chosen[at[chosen] != ids[q]][:k]
                        gaps = np.sort(((vectors[chosen] - queries[q]) ** 2).sum(axis=1))
                        limit = gaps[k - 1] if len(gaps) >= k else np.inf
                    maybe = np.flatnonzero((least <= limit * (1 + 1e-9) + 1e-12) & (at != ids[q]))
                    if len(maybe):
                        exact = np.sqrt(((vectors[maybe] - queries[q]) ** 2).sum(axis=1))
                        distance, who = np.concatenate([best[q], exact]), np.concatenate([near[q], at[maybe]])
                        order = np.lexsort((who, distance))[:k]
                        best[q], near[q] = distance[order], who[order]
        found = np.isfinite(best)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, found.sum(axis=1))), pa.array(near[found]), pa.array(best[found])], ["query_id", "vec_id", "score"])

    return codes.mapInArrow(run, "query_id bigint, vec_id bigint, score double")


def nearest(vectors: DataFrame, k: int = 10, every: int = 100, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of each row whose ID is divisible by `every`.

    The score is the Euclidean distance in double precision; ties go to the smaller ID. Null, all-zero and
    non-finite vectors take no part, nor do vectors of another length than most. With fewer than k other rows,
    all are returned; an empty table gives an empty result. Queries are sent to the vectors in blocks of bounded
    size, so neither side is ever held whole.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    rows = usable(vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if sizes is None:
        return rows.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score")
    rows = rows.filter(F.size("vector") == sizes.size)
    centre = np.array(rows.select(*(F.avg(F.col("vector")[i]) for i in range(sizes.size))).head(), dtype=np.float64)
    codes = work.save(encode(rows, centre))

    asked = codes.filter(F.col("vec_id") % every == 0).select("vec_id", "vector")
    blocks = -(-asked.count() // QUERY_BLOCK)
    found = None
    for number in range(blocks):
        block = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toPandas()
        if len(block):
            part = search_block(codes, block["vec_id"].to_numpy(), np.stack(block["vector"]).astype(np.float64), centre, k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.limit(0).selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
