"""Near-duplicate texts: an exact join on the Jaccard similarity of five-word shingles.

Only texts that share three quarters of their shingles with others can have a
partner; one exchange of packed shingle keys finds them.  Any two partners also
share one of their rarest shared shingles, which divides these texts into groups.
Within a group, partners are found by T-occurrence search: the short inverted lists
of a text's shingles are merged, and only texts whose count can still reach the
needed overlap are probed in the long lists, which are kept as bit maps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.llm.blocks import (
    BLOCK_BYTES, KEY_SCHEMA, Block, answered_bits, answers, count_blocks, distinct_keys, key_rows, per_answered_block,
    per_block, text_blocks, with_digest,
)
from gigloom.llm.components import connected_components
from gigloom.llm.hashing import LOWER_CODES, owners, run_steps, running_hash, slabs, span_hashes, word_spans
from gigloom.llm.storage import written
from gigloom.llm.substring_dedup import spread_to_documents

SHINGLE_WORDS = 5
# Texts compared in one task; larger groups are split, and every part meets every other.
GROUP_TEXTS = 1000
BUCKET_KEYS = 1 << 21
_IS_WORD = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_TEXTS = "digest binary, first_id long, n_shingles long, shared array<long>, n_first int"


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, by text and hash; a text of fewer words is one shingle."""
    docs, keys = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
    for a, b in slabs(block.offsets):
        data = block.data[block.offsets[a]:block.offsets[b]]
        starts, ends, firsts = word_spans(data, block.offsets[a:b + 1] - block.offsets[a], _IS_WORD)
        words = span_hashes(running_hash(data, LOWER_CODES), starts, ends)
        owner, counts = owners(firsts).astype(np.int32), np.diff(firsts)
        for length, hashes in run_steps(words, range(1, SHINGLE_WORDS + 1)):
            inside = owner[:len(hashes)] == owner[length - 1:]
            if length < SHINGLE_WORDS:
                inside &= counts[owner[:len(hashes)]] == length
            own, found = owner[:len(hashes)][inside], hashes[inside]
            order = np.lexsort((found, own))
            own, found = own[order], found[order]
            new = np.r_[True, (own[1:] != own[:-1]) | (found[1:] != found[:-1])][:len(own)]
            docs.append(own[new] + np.int32(a))
            keys.append(found[new])
    docs, keys = np.concatenate(docs), np.concatenate(keys)
    order = np.argsort(docs, kind="stable")
    return docs[order], keys[order]


def needed(size, percent: int):
    """The least overlap with any partner of a set of this size."""
    return -(-size * percent // 100)


def partner_groups(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest place connected with it by pairs of sufficient similarity.

    ``sizes`` are those of the whole sets; ``sets`` hold the sorted keys that other sets may share.
    """
    n, lengths = len(sets), np.array([len(s) for s in sets])
    texts = np.repeat(np.arange(n), lengths)
    _, tokens = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_inverse=True)
    order = np.argsort(tokens, kind="stable")
    postings, frequency = texts[order], np.bincount(tokens)
    ends = np.cumsum(frequency)
    is_long = frequency > max(32, n // 16)
    column = np.cumsum(is_long) - 1
    member = is_long[tokens]
    bits = np.zeros((n, -(-int(is_long.sum()) // 64) * 64), bool)
    bits[texts[member], column[tokens[member]]] = True
    maps = np.packbits(bits, axis=1).view(np.uint64) if bits.shape[1] else np.zeros((n, 0), np.uint64)
    long_counts = np.bincount(texts[member], minlength=n)
    firsts = np.cumsum(lengths) - lengths
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    label = np.arange(n)
    for k in range(n):
        own = tokens[firsts[k]:firsts[k] + lengths[k]]
        short = own[~is_long[own]]
        spans = frequency[short]
        ahead = np.repeat(ends[short] - np.cumsum(spans), spans) + np.arange(spans.sum())
        count = np.bincount(postings[ahead], minlength=n)
        # overlap / (size + size' - overlap) >= percent / 100
        most = count + min(long_counts[k], lengths[k])
        able = (100 + percent) * most >= percent * (sizes + sizes[k])
        able[:k + 1] = False
        found = np.flatnonzero(able)
        if long_counts[k] and len(found):
            count = count[found] + np.bitwise_count(maps[found] & maps[k]).sum(axis=1)
            found = found[(100 + percent) * count.astype(np.int64) >= percent * (sizes[found] + sizes[k])]
        if len(found):
            joined = np.unique(np.r_[label[k], label[found]])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return label


def near_duplicate_groups(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per distinct text: ``digest``, ``first_id`` (its smallest id), ``n_shingles``, ``group_id`` and ``group_key``.

    ``group_id`` is the smallest id reachable by links between texts with a
    similarity of ``percent`` or more; it is null for texts without words, which
    link with nothing.  Words are split at white space, A-Z count as lower case.
    Null texts count as empty, null ids as the largest integer.  Groups whose
    smallest ids are null or repeated share a ``group_id``; ``group_key`` tells
    them apart.
    """
    n_blocks = count_blocks(docs, text_column)
    bits = max(0, int(np.ceil(np.log2(n_blocks * BLOCK_BYTES / 6 / BUCKET_KEYS))))
    cut = np.uint64(32 - bits)
    pieces = text_blocks(with_digest(docs, id_column, text_column), n_blocks)

    def send(number: int, block: Block) -> pa.Table:
        texts, keys = shingle_sets(block)
        return key_rows(number, distinct_keys(keys >> cut, texts)[0], bits, 4)

    def select(number: int, block: Block, got: pa.Table) -> pa.Table:
        texts, keys = shingle_sets(block)
        distinct, least, most = distinct_keys(keys >> cut, texts)
        repeated = distinct[answered_bits(got, 0) | (least != most)]
        shared = np.zeros(len(keys), bool)
        if len(repeated):
            shared = repeated[np.minimum(np.searchsorted(repeated, keys >> cut), len(repeated) - 1)] == keys >> cut
        sizes = np.bincount(texts, minlength=len(block))
        common = np.bincount(texts[shared], minlength=len(block))
        ends = np.cumsum(sizes)
        rows = []
        for k in range(len(block)):
            row = {"digest": block.digests[k].tobytes(), "first_id": int(block.ids[k]), "n_shingles": int(sizes[k]),
                   "shared": None, "n_first": None}
            least_overlap = needed(int(sizes[k]), percent)
            if sizes[k] and common[k] >= least_overlap:
                own = slice(ends[k] - sizes[k], ends[k])
                kept = keys[own][shared[own]]
                row |= {"shared": kept.view(np.int64), "n_first": int(common[k]) - least_overlap + 1}
            rows.append(row)
        return pa.Table.from_pylist(rows, pa.schema([
            ("digest", pa.binary()), ("first_id", pa.int64()), ("n_shingles", pa.int64()), ("shared", pa.list_(pa.int64())),
            ("n_first", pa.int32())]))

    replies = answers(per_block(pieces, send, KEY_SCHEMA), 4, 0)
    texts = written(per_answered_block(pieces, replies, select, _TEXTS).withColumn("node", F.xxhash64("digest")), "shingled-texts")

    able = texts.where("shared IS NOT NULL")
    # Rare shingles first: a passage that many texts share should not tie their groups together.
    tokens = able.select("node", "n_first", F.explode("shared").alias("token"))
    lists = tokens.join(tokens.groupBy("token").agg(F.count("*").alias("n")), "token").groupBy("node", "n_first").agg(
        F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens"))
    lists = lists.select("node", F.explode(F.slice("tokens", F.lit(1), F.col("n_first"))["token"]).alias("token"))
    heads = lists.groupBy("token").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    coarse = connected_components(lists.join(heads, "token").where("node != head").select("node", "head").distinct())
    coarse = written(coarse, "coarse-groups")
    sizes = coarse.groupBy("component").agg(F.count("*").alias("n"))
    small = F.col("n") <= GROUP_TEXTS
    total = coarse.count()
    # Small groups share tasks; a large one is split into parts that meet in pairs.
    parts = F.ceil(F.col("n") / GROUP_TEXTS)
    part = F.pmod(F.xxhash64("node", F.lit(5)), parts)
    placed = coarse.join(sizes, "component").select(
        "node", F.when(small, F.pmod(F.xxhash64("component"), F.lit(total // GROUP_TEXTS + 1))).otherwise(F.col("component")).alias("bin"),
        small.alias("small"), part.alias("part"),
        F.explode(F.when(small, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), parts - 1))).alias("other"))
    placed = placed.where("small OR part != other").select(
        "node", "bin", "small", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def link(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        shared = table.column("shared").combine_chunks()
        ends = np.cumsum(pc.list_value_length(shared).to_numpy(zero_copy_only=False))
        sets = np.split(shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64), ends[:-1])
        label = nodes[partner_groups(table.column("n_shingles").to_numpy(), sets, percent)]
        return pa.table({"node": nodes[label != nodes], "label": label[label != nodes]})

    links = placed.join(able.select("node", "n_shingles", "shared"), "node").groupBy("bin", "small", "i", "j").applyInArrow(
        link, "node long, label long")
    groups = connected_components(links)
    ids = written(groups.join(texts.select("node", "first_id"), "node"), "near-duplicates")
    firsts = ids.groupBy("component").agg(F.min("first_id").alias("least"))
    found = ids.join(firsts, "component").select("node", "component", "least")
    return texts.select("digest", "first_id", "n_shingles", "node").join(found, "node", "left").select(
        "digest", "first_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("least", "first_id")).alias("group_id"),
        F.coalesce("component", "node").alias("group_key"))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return spread_to_documents(docs, near_duplicate_groups(docs)).select(
        "doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"))
