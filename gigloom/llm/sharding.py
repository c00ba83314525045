"""A uniform shuffle of a table into shards of exact sizes.

How many rows go from each input partition to each shard is drawn first, from the
multivariate hypergeometric distribution: the counts that a perfect shuffle would
give.  Each partition permutes its rows and deals them out by those counts; each
shard permutes what it got.  Nothing is sampled, and no shard is larger than
another by more than one row.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gigloom.llm.storage import new_folder, written

BLOCK_ROWS = 100_000


def _hypergeometric(draw: np.random.Generator, wanted: int, others: int, n: int) -> int:
    """How many of ``n`` rows drawn without replacement are among the ``wanted`` ones.

    Inverts the distribution function, built up from the ratios of neighbouring
    probabilities.  Counts over 12 standard deviations and 50 rows from the mode are
    left out: no double-precision random number could reach them.
    """
    least, most = max(0, n - others), min(wanted, n)
    if least == most:
        return least
    share = wanted / (wanted + others)
    reach = int(12 * (n * share * (1 - share)) ** 0.5) + 50
    mode = (n + 1) * (wanted + 1) // (wanted + others + 2)
    first, last = max(least, mode - reach), min(most, mode + reach)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log(wanted - k) + np.log(n - k) - np.log(k + 1) - np.log(others - n + k + 1)
    heights = np.r_[0.0, np.cumsum(steps)]
    below = np.cumsum(np.exp(heights - heights.max()))
    return first + int(np.searchsorted(below, draw.random() * below[-1], side="right"))


def communication_matrix(rows: list[int], n_shards: int, seed: int) -> list[list[int]]:
    """Rows sent from each partition to each shard, for shard sizes at most one apart."""
    draw = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]
    matrix = []
    for n in rows:
        sent, others = [], sum(room)
        for space in room:
            others -= space
            sent.append(_hypergeometric(draw, space, others, n - sum(sent)))
        room = [space - taken for space, taken in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 7) -> DataFrame:
    """``row`` (all columns of ``docs`` in a struct), ``shard`` and ``slot``, its gapless place there.

    Every row is dealt on its own, so repeated rows, null values and frequent texts
    make no shard or task larger.  The permuted partitions are written first: a
    task that runs again deals the same rows to the same shards.
    """
    spark = docs.sparkSession
    place_bits = F.lit((1 << 33) - 1)
    permuted = (docs.select(F.struct("*").alias("row"))
                .withColumn("mixed", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
                .sortWithinPartitions("mixed")
                .select("row", F.spark_partition_id().alias("part"),
                        F.monotonically_increasing_id().bitwiseAND(place_bits).alias("place")))
    permuted = written(permuted, "permuted")
    counts = sorted(permuted.groupBy("part").count().collect())
    total = sum(n for _, n in counts)
    matrix = communication_matrix([n for _, n in counts], n_shards, seed)
    # One entry per partition and shard: where each shard's rows end in the partition's order.
    ends = [{"part": part, "ends": np.cumsum(sent).tolist()} for (part, _), sent in zip(counts, matrix)]
    dealt = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(ends)), "array<struct<part:int,ends:array<long>>>")))
    n_blocks = max(1, -(-total // (n_shards * BLOCK_ROWS)), -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // n_shards))
    mixed = F.xxhash64(F.lit(seed + 1), "part", "place")
    sent = permuted.join(dealt, "part").select(
        "row", F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"), mixed.alias("mixed"),
        F.pmod(mixed, F.lit(n_blocks)).alias("block"))
    firsts = sent.groupBy("shard", "block").count().select(
        "shard", "block", (F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count")).alias("first"))
    order = Window.partitionBy("shard", "block").orderBy(F.xxhash64(F.lit(seed + 2), "mixed"), "mixed")
    return sent.withColumn("number", F.row_number().over(order)).join(firsts, ["shard", "block"]).select(
        "row", "shard", (F.col("first") + F.col("number") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 7) -> DataFrame:
    """Write whole rows into one folder per shard (``shard=0`` and so on) and return them as read back.

    Each file holds a gapless run of slots in order.  The columns of ``docs`` lie in
    the struct ``row``, so their names can't clash with ``shard`` and ``slot``.
    """
    shards = shuffle_into_shards(docs, n_shards, seed).select("row", "slot", "shard")
    shards.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(shards.schema).parquet(path)


def sharded_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into eight shards of equal row counts and describe each as read back from its shard."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return write_shards(docs, new_folder(spark, "shards"), 8).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
