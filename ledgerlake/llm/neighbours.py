"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Each tree splits a bounded sample by hyperplanes halfway between two random vectors
until leaves are small.  Every vector is then indexed in one leaf of each tree.  A
query walks all trees at once through one priority queue, ordered by how far it is on
the wrong side of the planes passed (the sum of the squared distances), and visits the
leaves that come first.  Its neighbours are found by exact cosines within those leaves.

Equal vectors are indexed once with their smallest ids, which are the ones that ties
prefer, and leaves with many vectors are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shipping import shared
from ledgerlake.llm.storage import stored

TREES, LEAF, VISITS = 12, 64, 200
SAMPLE = 16_384  # vectors that the trees are fitted on
BLOCK = 4_096  # vectors of a leaf that one task compares


class Forest:
    def __init__(self, sample: np.ndarray, trees: int, leaf: int) -> None:
        """``sample``: unit vectors.  Nodes: a plane's row, its offset and two children;
        a leaf is the complement of its number."""
        rng = np.random.default_rng(5)
        self.planes, self.offsets, self.children, self.roots, self.leaves = [], [], [], [], 0

        def grow(rows: np.ndarray) -> int:
            if len(rows) > leaf:
                for _ in range(5):
                    one, two = sample[rng.choice(rows, 2, replace=False)]
                    plane = one - two
                    side = sample[rows] @ plane
                    cut = float(np.median(side))
                    right = side > cut
                    if 0.2 < right.mean() < 0.8:
                        node = len(self.planes)
                        self.planes.append(plane / np.linalg.norm(plane))
                        self.offsets.append(cut / np.linalg.norm(plane))
                        self.children.append(None)
                        self.children[node] = grow(rows[~right]), grow(rows[right])
                        return node
            self.leaves += 1
            return -self.leaves

        for _ in range(trees):
            self.roots.append(grow(np.arange(len(sample))))
        self.planes = np.array(self.planes, np.float32).reshape(-1, sample.shape[1])

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        found = np.empty((len(vectors), len(self.roots)), np.int64)

        def descend(node: int, rows: np.ndarray, tree: int) -> None:
            if node < 0:
                found[rows, tree] = -node
            elif len(rows):
                right = vectors[rows] @ self.planes[node] > self.offsets[node]
                descend(self.children[node][0], rows[~right], tree)
                descend(self.children[node][1], rows[right], tree)

        for tree, root in enumerate(self.roots):
            descend(root, np.arange(len(vectors)), tree)
        return found

    def visit(self, vector: np.ndarray, visits: int) -> list[int]:
        """Leaves in the order of the shared queue."""
        sides = self.planes @ vector - self.offsets if len(self.planes) else []
        queue, found = [], []
        for root in self.roots:
            heappush(queue, (0.0, root))
        while queue and len(found) < visits:
            far, node = heappop(queue)
            if node < 0:
                found.append(-node)
                continue
            near, side = int(sides[node] > 0), float(sides[node])
            heappush(queue, (far, self.children[node][near]))
            heappush(queue, (far + side * side, self.children[node][1 - near]))
        return found


def _unit(column: pa.Array) -> np.ndarray:
    x = np.array(column.flatten(), np.float64).reshape(len(column), -1)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def nearest(vectors: DataFrame, queries: str, k: int = 5, sample: int = SAMPLE, visits: int = VISITS) -> DataFrame:
    """The ``k`` nearest vectors found for each query.

    ``vectors`` needs ``vec_id`` and ``embedding`` (arrays of one length); ``queries``
    is a condition on ``vec_id``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (cosine in double precision), ties to the smaller id, a query's own id left
    out.  Vectors without an id, null, zero, or with null or non-finite components take
    no part.  A repeated vec_id with one vector counts once.
    """
    spark = vectors.sparkSession
    doubles = F.expr("cast(embedding as array<double>)")
    usable = vectors.where("vec_id is not null and embedding is not null").select("vec_id", doubles.alias("embedding")).where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    ids = usable.select("vec_id", F.xxhash64("embedding").alias("same"), "embedding")
    # The k + 1 smallest ids of equal vectors: enough when one of them is the query.
    smallest = ids.select("same", "vec_id").distinct().groupBy("same", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part")).agg(
        F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids")).groupBy("same").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"))
    firsts = smallest.select("same", "ids", F.col("ids")[0].alias("vec_id"))
    distinct = stored(ids.join(firsts, ["same", "vec_id"]).dropDuplicates(["same"]).select("same", "ids", "embedding"), "vectors")

    chosen = distinct.orderBy(F.xxhash64("same"), "same").limit(sample).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(chosen):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = shared(spark, Forest(_unit(chosen), TREES, LEAF))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaf = forest().place(_unit(b.column("embedding")))
            rows = b.take(pa.array(np.repeat(np.arange(len(leaf)), leaf.shape[1])))
            yield pa.RecordBatch.from_arrays([pa.array(leaf.ravel()), rows["ids"], rows["embedding"]], ["leaf", "ids", "embedding"])

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [forest().visit(v, visits) for v in _unit(b.column("embedding"))]
            rows = b.take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found) if found else [], pa.int64()), rows["vec_id"], rows["embedding"]], ["leaf", "vec_id", "embedding"])

    indexed = distinct.mapInArrow(index, "leaf long, ids array<long>, embedding array<double>")
    probes = usable.where(queries).dropDuplicates(["vec_id"]).mapInArrow(probe, "leaf long, vec_id long, embedding array<double>")
    sizes = indexed.groupBy("leaf").count().where(F.col("count") > BLOCK).collect()  # leaves are as many as the sample allows
    parts = F.lit(1)
    for r in sizes:
        parts = F.when(F.col("leaf") == r.leaf, -(-r["count"] // BLOCK)).otherwise(parts)
    indexed = indexed.withColumn("part", F.pmod(F.xxhash64("ids"), parts))
    probes = probes.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn("part", F.col("part").cast("long"))

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, q = np.stack(rows["embedding"].to_numpy()), np.stack(asked["embedding"].to_numpy())
        scores = (q @ x.T) / np.linalg.norm(q, axis=1)[:, None] / np.linalg.norm(x, axis=1)
        ids, out = rows["ids"].to_numpy(), []
        for query, line in zip(asked["vec_id"].to_numpy(), scores):
            least = np.partition(line, -min(k + 1, len(line)))[-min(k + 1, len(line))]
            found = [(-line[j], i) for j in np.flatnonzero(line >= least) for i in ids[j] if i != query]
            out += [(query, i, -s) for s, i in sorted(found)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = indexed.groupBy("leaf", "part").cogroup(probes.groupBy("leaf", "part")).applyInPandas(
        compare, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "one.vec_id", (-F.col("one.far")).alias("score"))
