"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor kept and writes Parquet: toxic documents go,
one document of each near-duplicate group stays, byte strings that earlier documents
hold go, documents with benchmark passages go, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.llm import decontamination, ngram_join, packing, substring_dedup, toxicity
from gigloom.llm.storage import written
from gigloom.llm.tokens import vocabulary_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def _spread(docs: DataFrame, found: DataFrame) -> tuple[DataFrame, list]:
    """Documents joined with what was found on their texts, and the expressions of their own columns.

    Columns that a stage doesn't read travel in one struct, so their names can't clash with those of ``found``.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(True).alias("packed"), *(F.col(c).alias(f"c{k}") for k, c in enumerate(others))).alias("others"))
    own = [F.col(c) if c in ("doc_id", "text") else F.col("others")[f"c{others.index(c)}"].alias(c) for c in docs.columns]
    return substring_dedup.spread_to_documents(packed, found), own


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; texts without words all stay.

    Of rows of the group that repeat this id, one stays.
    """
    groups = ngram_join.near_duplicate_groups(docs).withColumnsRenamed(
        {"group_id": "_group", "group_key": "_key", "n_shingles": "_shingles"})
    first = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)) == F.col("_group")
    rows, own = _spread(docs, groups)
    alone = rows.where("_group IS NULL").select(own)
    # Null and repeated ids do not tell groups apart, their keys do.
    return alone.unionByName(rows.where(first).dropDuplicates(["_key"]).select(own))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the strings of 50 bytes or more that earlier ones hold."""
    remains = substring_dedup.remaining_texts(docs, 50, whole_characters=True).select(
        "digest", "first_id", F.size("removed").alias("_runs"), F.col("kept").cast("string").alias("_kept"))
    rows, own = _spread(docs, remains)
    whole = F.col("later_copy") & (F.octet_length("text") >= 50)
    text = F.when(whole, F.lit("")).when(F.col("_runs") > 0, F.col("_kept")).otherwise(F.col("text"))
    return rows.withColumn("text", text).select(own).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where("n_hit = 0").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.json"), 1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
