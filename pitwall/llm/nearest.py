"""Find nearest neighbours with one-bit codes of randomly rotated vectors.

Vectors are centred, scaled to length one and rotated at random; the sign of each
component is kept as a bit, with two numbers to correct by.  From these, a query's
inner product with every vector is estimated, along with a bound on the error.
Vectors whose bound allows them to be among the nearest are compared exactly.

Every vector is indexed and every index row meets every query.  Queries go out in
blocks of bounded size, each of which is answered and written before the next, so
that the driver holds one block at most.  Each task returns its nearest few for each query.

Vectors take no part if they are null or zero, hold a null, infinite or undefined
component, or don't have the usual number of components.  A repeated id counts as
the same vector's: such rows are no neighbours of each other, and as a query it is answered once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import staged
from pitwall.session import new_run_folder

#: Queries that are sent to all tasks at once.
BLOCK = 2048

#: Rows of the index whose distances to a block of queries are estimated at once.
ROWS = 2048

#: Standard deviations of the estimate that its error bound covers.
SURE = 3.0


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that take part."""
    values = F.col("embedding").cast("array<double>")
    fine = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    kept = vectors.select("vec_id", values.alias("embedding")).where(F.col("vec_id").isNotNull() & fine)
    sizes = kept.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return kept.where(F.size("embedding") == (sizes[0]["size"] if sizes else 0))


def rotation(size: int, seed: int = 1) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def build_index(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The written index and the vectors' mean: per vector its ``code``, its distance ``norm`` from the mean and ``fit``.

    ``fit`` is the inner product of the scaled vector with its code.
    """
    vectors = usable(vectors)
    mean = vectors.select(F.posexplode("embedding").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("x")).toPandas()
    centre = mean.sort_values("at")["x"].to_numpy(dtype=float)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = rotation(len(centre))
        for batch in batches:
            if len(batch):
                away = np.stack(batch["embedding"].to_numpy()) - centre
                norm = np.linalg.norm(away, axis=1)
                turned = away @ turn.T / np.maximum(norm, 1e-300)[:, None]
                codes = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
                yield batch.assign(code=codes, norm=norm, fit=np.abs(turned).sum(axis=1) / np.sqrt(len(centre)))

    index = vectors.mapInPandas(encode, "vec_id long, embedding array<double>, code binary, norm double, fit double")
    return staged(index, "vector-index"), centre


class Search:
    """The nearest few of one task's vectors to a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, count: int) -> None:
        self.ids, self.queries, self.count = ids, queries, count
        away = queries - centre
        self.norms = np.linalg.norm(away, axis=1)
        self.turned = (away @ rotation(len(centre)).T / np.maximum(self.norms, 1e-300)[:, None]).astype(np.float32)
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ids]
        self.reach = np.full(len(ids), np.inf)

    def add(self, batch: pd.DataFrame) -> None:
        vectors, ids = np.stack(batch["embedding"].to_numpy()), batch["vec_id"].to_numpy()
        norm, fit, size = batch["norm"].to_numpy(), np.maximum(batch["fit"].to_numpy(), 1e-9), vectors.shape[1]
        bits = np.unpackbits(np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(len(batch), -1), axis=1, count=size)
        signs = (bits.astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
        inner = (self.turned @ signs.T) / fit
        error = SURE * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(1, size - 1))
        base = self.norms[:, None] ** 2 + norm**2
        scale = 2 * self.norms[:, None] * norm
        likely = base - scale * inner
        least = base - scale * np.minimum(inner + error, 1)
        for k, query in enumerate(self.queries):
            reach = self.reach[k]
            if not np.isfinite(reach) and len(ids) > self.count:
                # The likeliest few set a first reach, exactly measured; one more, for the query itself.
                first = np.argpartition(likely[k], self.count)[: self.count + 1]
                first = first[ids[first] != self.ids[k]][: self.count]
                if len(first) == self.count:
                    reach = np.sqrt(((vectors[first] - query) ** 2).sum(axis=1)).max()
            near = np.flatnonzero((least[k] <= reach**2 * (1 + 1e-6) + 1e-9) & (ids != self.ids[k]))
            if not len(near):
                continue
            distance = np.concatenate([self.found[k][0], np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))])
            owner = np.concatenate([self.found[k][1], ids[near]])
            order = np.lexsort((owner, distance))[: self.count]
            self.found[k] = (distance[order], owner[order])
            if len(order) == self.count:
                self.reach[k] = distance[order[-1]]

    def result(self) -> pd.DataFrame:
        return pd.DataFrame({
            "query_id": np.repeat(self.ids, [len(d) for d, _ in self.found]),
            "vec_id": np.concatenate([i for _, i in self.found]),
            "score": np.concatenate([d for d, _ in self.found]),
        })


def search(index: DataFrame, centre: np.ndarray, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` nearest to each of ``queries`` (rows of the index): ``query_id``, ``rank``, ``vec_id``, ``score``."""
    spark, queries = index.sparkSession, queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, -(-queries.count() // BLOCK))
    path, schema = new_run_folder(spark, "nearest"), "query_id long, rank int, vec_id long, score double"
    spark.createDataFrame([], schema).write.parquet(path)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas().sort_values("vec_id")
        if part.empty:
            continue
        sent = spark.sparkContext.broadcast((part["vec_id"].to_numpy(), np.stack(part["embedding"].to_numpy())))

        def nearest(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            task = Search(*sent.value, centre, count)
            for batch in batches:
                for begin in range(0, len(batch), ROWS):
                    task.add(batch.iloc[begin : begin + ROWS])
            yield task.result()

        near = index.mapInPandas(nearest, "query_id long, vec_id long, score double").withColumn("rank", rank)
        near.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
        sent.destroy()
    return spark.read.schema(schema).parquet(path)
