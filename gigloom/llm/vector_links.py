"""Near-duplicate vectors by product quantisation.

A coarse quantiser deals vectors into inverted lists; what is left of each is
coded by subspace.  A vector visits its own list and every list so near that a
partner may lie there.  In a list, distances are added up from small tables by
code; the known coding error bounds them, so no partner in a visited list is lost,
and the remaining pairs are compared exactly in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.llm.components import connected_components
from gigloom.llm.linking import spanning_links
from gigloom.llm.storage import written

SAMPLE_VECTORS = 20_000
LIST_VECTORS = 256
MAX_LISTS = 4096
SUBSPACES = 8
CODES = 64
# Lists are visited as far as a partner's offset may reach, in standard deviations along the line between two centres.
REACH = 3.0
CHUNK = 1024
_INDEX = "node long, n long, vector binary, list int, visits array<int>, codes binary, error double"
_LINKS = "node long, label long, found long"


def _lloyd(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    draw = np.random.default_rng(5)
    centres = points[draw.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        own = _squared(points, centres).argmin(axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(own, minlength=len(centres))
        np.add.at(sums, own, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T)


@dataclass
class Quantiser:
    """Centres of the inverted lists and, for each subspace, the codes of what is left."""

    centres: np.ndarray
    # The centres, with each direction scaled by its share in how vectors of one list differ.
    scaled: np.ndarray
    parts: list[np.ndarray]
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, total: int) -> Quantiser:
        centres = _lloyd(sample, int(np.clip(total // LIST_VECTORS, 1, MAX_LISTS)))
        rest = sample - centres[_squared(sample, centres).argmin(axis=1)]
        parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        scatter = rest.T @ rest
        values, axes = np.linalg.eigh(scatter / max(np.trace(scatter), 1e-300))
        scaled = centres @ (axes * np.sqrt(np.maximum(values, 0)))
        return cls(centres, scaled, parts, [_lloyd(rest[:, p], CODES) for p in parts])

    def index(self, x: np.ndarray, distance: float):
        """List, lists to visit, codes and coding error of each vector."""
        squared = _squared(x, self.centres)
        own = squared.argmin(axis=1)
        gap = squared - squared[np.arange(len(x)), own][:, None]
        # Partners differ as the vectors of a list do, or in any direction: the wider spread counts.
        spread = np.sqrt(np.maximum(_squared(self.scaled[own], self.scaled),
                                    _squared(self.centres[own], self.centres) / x.shape[1]))
        visits = gap <= REACH * 2 * distance * spread
        visits[np.arange(len(x)), own] = True
        rest = x - self.centres[own]
        codes = np.stack([_squared(rest[:, p], b).argmin(axis=1) for p, b in zip(self.parts, self.books)], axis=1)
        error = sum(((rest[:, p] - b[codes[:, k]]) ** 2).sum(axis=1) for k, (p, b) in enumerate(zip(self.parts, self.books)))
        return own, visits, codes.astype(np.uint8), np.sqrt(error)

    def distances(self, queries: np.ndarray, which: int, codes: np.ndarray) -> np.ndarray:
        """From each query to each coded vector of one list, by table lookup."""
        rest = queries - self.centres[which]
        return np.sqrt(sum(_squared(rest[:, p], b)[:, codes[:, k]] for k, (p, b) in enumerate(zip(self.parts, self.books))))


def _links_of_length(classes: DataFrame, size: int, total: int, cosine: float) -> DataFrame:
    """``node``, ``label`` (a node linked with it) and ``found`` (rows it links with) among ``total`` vectors of ``size`` numbers."""
    spark = classes.sparkSession
    sample = classes.orderBy("node").limit(SAMPLE_VECTORS).select("vector").toArrow().column(0).combine_chunks()

    def unit(column) -> np.ndarray:
        x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        x = x / np.abs(x).max(axis=1)[:, None]
        return x / np.sqrt((x * x).sum(axis=1))[:, None]

    quantiser = spark.sparkContext.broadcast(Quantiser.fit(unit(sample), total))
    distance = float(np.sqrt(2 - 2 * cosine))

    def index(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                part = batch.slice(k, 2000)
                x = unit(part.column("vector"))
                own, visits, codes, error = quantiser.value.index(x, distance)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("n"), pa.array([v.tobytes() for v in x], pa.binary()),
                     pa.array(own.astype(np.int32)), pa.array([np.flatnonzero(v).astype(np.int32) for v in visits], pa.list_(pa.int32())),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    names=["node", "n", "vector", "list", "visits", "codes", "error"])

    coded = written(classes.select("node", "n", "vector").mapInArrow(index, _INDEX), "coded-vectors")
    # Members and visitors of a crowded list are split; every part of one meets every part of the other.
    members = coded.groupBy("list").count().select("list", F.ceil(F.col("count") / CHUNK).cast("int").alias("member_parts"))
    visitors = coded.select(F.explode("visits").alias("list")).groupBy("list").count().select(
        "list", F.ceil(F.col("count") / CHUNK).cast("int").alias("visitor_parts"))
    parts = members.join(visitors, "list")
    part = lambda n: F.pmod(F.xxhash64("node", F.lit(3)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    inside = coded.join(parts, "list").select("*", part("member_parts").alias("i"), every("visitor_parts").alias("j"))
    outside = coded.withColumnRenamed("list", "home").withColumn("list", F.explode("visits")).join(parts, "list").select(
        "*", part("visitor_parts").alias("j"), every("member_parts").alias("i"))
    # Fresh names keep Spark from taking both sides for one table.
    outside = outside.select(*(F.col(c).alias(c) for c in ("list", "i", "j", "home", "node", "n", "vector")))

    def compare(key, members: pa.Table, visitors: pa.Table) -> pa.Table:
        which = key[0].as_py()
        get = lambda table, name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(table.num_rows, -1)
        x, v = get(members, "vector", np.float64), get(visitors, "vector", np.float64)
        nodes, guests = members.column("node").to_numpy(), visitors.column("node").to_numpy()
        near = quantiser.value.distances(v, which, get(members, "codes", np.uint8)) - members.column("error").to_numpy()
        left, right = np.nonzero(near <= distance + 1e-6)
        exact = np.concatenate([np.zeros(0), *(
            (v[left[k:k + 50_000]] * x[right[k:k + 50_000]]).sum(axis=1) for k in range(0, len(left), 50_000))])
        linked = (exact >= cosine) & (guests[left] != nodes[right])
        left, right = left[linked], right[linked]
        count = np.bincount(left, members.column("n").to_numpy()[right], len(guests))
        # A member that does not visit its guest's list counts the pair here.
        homes = visitors.column("home").to_numpy()
        visits = [set(s) for s in members.column("visits").to_pylist()]
        missed = np.array([homes[a] not in visits[b] for a, b in zip(left, right)], bool)
        back = np.bincount(right[missed], visitors.column("n").to_numpy()[left[missed]], len(nodes))
        both = np.r_[guests, nodes]
        label = both[spanning_links(len(both), left, right + len(guests))]
        found = np.r_[count, back].astype(np.int64)
        useful = (found > 0) | (label != both)
        return pa.table({"node": both[useful], "label": label[useful], "found": found[useful]})

    keys = ["list", "i", "j"]
    return written(inside.groupBy(*keys).cogroup(outside.groupBy(*keys)).applyInArrow(
        lambda key, a, b: compare(key, a, b) if a.num_rows and b.num_rows else
        pa.table({k: pa.array([], pa.int64()) for k in ("node", "label", "found")}),
        _LINKS), "vector-links")


def link_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Per row: ``id``, ``n_links`` (other rows with at least this cosine) and ``component_id``, the smallest id reachable.

    Equal vectors are compared once, and only vectors of one length with each other.
    Vectors that are null, zero, or hold null or non-finite numbers link with nothing.
    A null id counts as the largest integer.
    """
    largest = F.lit((1 << 63) - 1)
    # Adding zero turns a negative zero into a positive one.
    plain = F.transform(F.col(vector_column).cast("array<double>"), lambda v: v + F.lit(0.0))
    rows = vectors.select(F.coalesce(F.col(id_column).cast("long"), largest).alias("id"), plain.alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.withColumn("node", F.when(finite & F.exists("vector", lambda v: v != 0), F.xxhash64("vector")))
    classes = written(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("n"), F.min("id").alias("least")), "distinct-vectors")
    sizes = classes.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("total")).orderBy("size").collect()
    if not sizes:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    # A vector without others of its length has nothing to be compared with.
    links = vectors.sparkSession.createDataFrame([], _LINKS)
    for size, total in sizes:
        if total > 1:
            links = links.unionByName(_links_of_length(classes.where(F.size("vector") == size), size, total, cosine))
    counts = links.groupBy("node").agg(F.sum("found").alias("found"))
    groups = connected_components(links.select("node", "label")).join(classes.select("node", "least"), "node")
    firsts = groups.groupBy("component").agg(F.min("least").alias("first"))
    known = classes.select("node", "n", "least").join(counts, "node", "left").join(
        groups.select("node", "component").join(firsts, "component"), "node", "left").select(
        "node", (F.coalesce("found", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("first", "least").alias("first"))
    return rows.select("id", "node").join(known, "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("first", "id").alias("component_id"))


def linked_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector, and whether it is the one to keep."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
