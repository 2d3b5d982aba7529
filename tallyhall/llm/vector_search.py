"""Nearest neighbours of many query vectors through forests of hash prefixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one forest, and queries that meet it at once.
FOREST_VECTORS, QUERY_BLOCK = 16_384, 4_096

_BITS = 63


class PrefixForest:
    """Trees of long hash strings over some vectors, each kept as one sorted array.

    Every tree writes a vector as the signs of its products with random directions. The
    vectors that share a prefix of that string are one stretch of the sorted array.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 7):
        self.vectors, self.centre = vectors, vectors.mean(axis=0)
        directions = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], _BITS))
        self.directions = directions
        strings = [self._strings(vectors, t) for t in range(trees)]
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.order, strict=True)]

    def _strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        signs = (vectors - self.centre) @ self.directions[tree] > 0
        return signs @ (1 << np.arange(_BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """For each query, the vectors that share its longest prefixes, ``least`` of them or more.

        All trees start from the longest prefix that any vector shares with the query, and
        go up one sign at a time together until their stretches hold enough vectors.
        """
        found = [np.zeros((len(queries), _BITS + 1, 2), dtype=np.int64) for _ in self.sorted]
        for t, ends in enumerate(found):
            strings = self._strings(queries, t)
            for length in range(_BITS + 1):
                low = (strings >> (_BITS - length)) << (_BITS - length)
                ends[:, length, 0] = np.searchsorted(self.sorted[t], low)
                ends[:, length, 1] = np.searchsorted(self.sorted[t], low + ((1 << (_BITS - length)) - 1), side="right")
        out = []
        for q in range(len(queries)):
            sizes = sum(ends[q, :, 1] - ends[q, :, 0] for ends in found)
            length = int(np.flatnonzero(sizes >= min(least, len(self.vectors))).max(initial=0))
            while True:
                seen = np.zeros(len(self.vectors), dtype=bool)
                for ends, order in zip(found, self.order, strict=True):
                    seen[order[ends[q, length, 0] : ends[q, length, 1]]] = True
                near = np.flatnonzero(seen)
                if len(near) >= min(least, len(self.vectors)) or not length:
                    break
                length -= 1
            out.append(near)
        return out


def nearest_vectors(
    vectors: DataFrame,
    is_query: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    trees: int = 24,
    searched: float = 0.75,
) -> DataFrame:
    """The ``k`` nearest of all other vectors found for each query, by Euclidean distance.

    Queries are the rows for which the SQL condition ``is_query`` holds. Returns ``(query_id,
    rank, id, score)``, nearest first and ties to the smaller id; the score is the distance
    between the vectors as given, in double precision. Rows whose id or vector is NULL,
    whose vector is empty, all zeros, or holds a NULL or an infinite or undefined number
    take no part. Vectors meet only vectors of their own length. Rows repeated under one id
    count as one vector, a row of their own id being no neighbour. Other columns are ignored.

    The vectors are dealt out by a hash to forests of about ``FOREST_VECTORS``, and each
    block of queries visits every forest. There at least the share ``searched`` of the
    distinct vectors, and ``50 * k`` of them, is compared: those that share the longest hash prefixes with the
    query in any of the ``trees``. Copies of one vector are a single entry of the forest,
    so that they cannot crowd out others. Vectors without any structure need a large
    share; for clustered ones a small one will do.
    """
    usable = vectors.withColumn("is_query", F.coalesce(F.expr(is_query), F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), "is_query"
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector"))
    counts = usable.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    forests, blocks = (max(1, -(-n // size)) for n, size in zip(counts, (FOREST_VECTORS, QUERY_BLOCK), strict=True))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        return rows.select("id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own), every)

    keys = ["length", "forest", "block"]
    stored = dealt(usable, "forest", forests, "block", blocks).groupBy(*keys)
    asked = dealt(usable.where("is_query"), "block", blocks, "forest", forests).groupBy(*keys)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, x = _matrix(left)
        query_ids, y = _matrix(right)
        x, entry = np.unique(x, axis=0, return_inverse=True)
        members = np.lexsort((ids, entry.ravel()))
        first = np.searchsorted(entry.ravel()[members], np.arange(len(x) + 1))
        near = PrefixForest(x, trees).candidates(y, max(50 * k, int(searched * len(x))))
        out = []
        for query_id, vector, some in zip(query_ids, y, near, strict=True):
            distance = np.sqrt(((x[some] - vector) ** 2).sum(axis=1))
            best = some[distance <= np.partition(distance, min(k, len(some) - 1))[min(k, len(some) - 1)]]
            found = np.concatenate([members[first[e] : min(first[e + 1], first[e] + k + 1)] for e in best])
            score = np.sqrt(((x[entry.ravel()[found]] - vector) ** 2).sum(axis=1))
            found, score = found[ids[found] != query_id], score[ids[found] != query_id]
            top = np.lexsort((ids[found], score))[:k]
            out.append((np.full(len(top), query_id), ids[found][top], score[top]))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    found = stored.cogroup(asked).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a group, one row for each id."""
    ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
    values = table.column("vector").combine_chunks().flatten().to_numpy()
    return ids, values.reshape(table.num_rows, -1)[first]
