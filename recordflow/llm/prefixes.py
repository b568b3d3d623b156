"""Prefix trie of conversations: which opening turns they share, and what storing each opening once would save.

A turn is known by a digest of its role and text.  The digests of a
conversation's first ``BLOCK`` turns stand in columns by position, so one SQL
``ROLLUP`` over these columns meets every shared prefix: each of its groups is
a node of the trie.  Longer conversations go on in further blocks of columns,
keyed by the node at which the block before ended.

Sums over subtrees need no walk through the trie.  Each node belongs to its
smallest conversation, which then owns all nodes from some depth down to its
own end.  What a conversation owns lies below every prefix it shares with
others, so a second ``ROLLUP`` adds up the owned parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.common import stored, text_of

BLOCK = 8
"""Turns whose prefixes one ROLLUP covers."""
ENDS_BITS = 16
"""Ids that differ only in so many lower bits are listed together."""

_TURNS = ", ".join(f"t{i}" for i in range(BLOCK))

NODES_SQL = f"""
    SELECT prior, {_TURNS}, {BLOCK} - bit_count(grouping_id()) AS level, min(block) AS block,
           min(conv_id) AS conv_id, count(*) AS n_convs,
           count_if(size(sizes) = {BLOCK} - bit_count(grouping_id()) AND is_last) AS n_ends,
           max(get(sizes, {BLOCK - 1} - bit_count(grouping_id()))) AS bytes
    FROM {{blocks}}
    GROUP BY prior, ROLLUP ({_TURNS})
    HAVING CASE WHEN level = 0 THEN prior = X'' ELSE get(array({_TURNS}), level - 1) IS NOT NULL END"""

SHARED_SUMS_SQL = f"""
    SELECT prior, {_TURNS}, {BLOCK} - bit_count(grouping_id()) AS level, min(block) AS block,
           min(conv_id) AS conv_id, sum(owned_leaves) AS leaves, sum(owned_saved) AS saved
    FROM {{blocks}}
    GROUP BY prior, ROLLUP ({_TURNS})
    HAVING CASE WHEN level = 0 THEN prior = X'' ELSE get(array({_TURNS}), level - 1) IS NOT NULL END"""


def _path(prior: Column, turns: list[Column]) -> Column:
    """Digest of a prefix: the node where the block before ended and the turns since."""
    return F.unhex(F.md5(F.concat(prior, *(F.coalesce(t, F.lit(b"")) for t in turns))))


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for every ``BLOCK`` turns of a conversation, at least one for each conversation."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = text_of(turns)
    digest = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text)))
    turn = F.struct(F.col("turn"), role.alias("role"), digest.alias("id"), F.octet_length(text).cast("long").alias("bytes"))
    whole = (turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), turn.alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
        whole = ids.join(whole, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.array()))

    def next_block(done: Column, k: Column) -> Column:
        part = F.slice("turns", k * BLOCK + 1, BLOCK)
        prior = F.coalesce(F.get(done, k - 1)["path"], F.lit(b""))
        path = F.when(F.size(part) == 0, prior).otherwise(_path(prior, [F.get(part, F.lit(i))["id"] for i in range(BLOCK)]))
        return F.array_append(done, F.struct(
            k.alias("block"), prior.alias("prior"), path.alias("path"), part["id"].alias("ids"), part["bytes"].alias("sizes")))

    last = F.greatest(F.ceil(F.size("turns") / BLOCK).cast("int") - 1, F.lit(0))
    none = F.array().cast("array<struct<block:int,prior:binary,path:binary,ids:array<binary>,sizes:array<bigint>>>")
    blocks = whole.select("conv_id", last.alias("last"), F.inline(F.aggregate(F.sequence(F.lit(0), last), none, next_block)))
    return blocks.select("conv_id", "block", "prior", "path", "sizes", (F.col("block") == F.col("last")).alias("is_last"),
                         *(F.get("ids", F.lit(i)).alias(f"t{i}") for i in range(BLOCK)))


def _owned(nodes: DataFrame) -> DataFrame:
    """Nodes with what their conversation owns from there on (``below``) and in all (``owned``)."""
    ids = [F.col(f"t{i}") for i in range(BLOCK)]
    above = [F.when(F.col("level") - 1 > i, t) for i, t in enumerate(ids)]
    nodes = nodes.select(
        "conv_id", (F.col("block") * BLOCK + F.col("level")).cast("long").alias("depth"), "n_convs", "n_ends",
        F.when(F.col("level") == 0, F.col("prior")).otherwise(_path(F.col("prior"), ids)).alias("path"),
        F.when(F.col("level") <= 1, F.col("prior")).otherwise(_path(F.col("prior"), above)).alias("parent_path"),
        (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.coalesce("bytes", F.lit(0))).alias("saves"))
    mine = Window.partitionBy("conv_id")
    from_here = mine.orderBy(F.desc("depth"))
    return nodes.select(
        "conv_id", "depth", "n_convs", "n_ends", "path",
        F.when(F.lead("depth").over(from_here).isNull(), F.col("parent_path")).alias("foreign_parent"),
        F.lag("depth").over(from_here).isNotNull().cast("long").alias("next"),
        *(F.sum(c).over(w).alias(f"{name}_{c}") for c in ("leaf", "saves") for w, name in ((from_here, "below"), (mine, "owned"))))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each path, joined by commas.

    Lists of neighbouring ids are made in parallel; one task then reads a
    path's lists in order, one at a time.
    """
    lists = (ends.groupBy("path", F.shiftright("conv_id", ENDS_BITS).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
             .repartition("path").sortWithinPartitions("path", "part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digest = None, None
        for batch in batches:
            done = []
            for p, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
                if p == path:
                    digest.update(b"," + ids.encode())
                    continue
                if path is not None:
                    done.append((path, digest.hexdigest()))
                path, digest = p, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.binary()),
                                              pa.array([d for _, d in done], pa.string())], ["path", "ends_sha256"])
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])],
                                             ["path", "ends_sha256"])

    return lists.select("path", "ids").mapInArrow(run, "path binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different prefix of conversations, the empty one included.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; a
    conversation is its turns in ascending order (null first; equal numbers by
    role, then by a digest of the text).  Null roles and texts are empty, rows
    without an id are left out, repeated rows are turns of their own, further
    columns are ignored.  ``conversations`` may name further ids, whose
    conversations have no turns.  Without any conversation there is no row.

    Returns, all but the last as long: ``conv_id``, the smallest conversation
    that starts with the prefix; ``depth``, its turns; ``parent_conv_id``, the
    same of the prefix without its last turn (null for the empty one);
    ``n_convs``, conversations that start with it; ``n_children``, different
    next turns; ``n_leaves``, prefixes from here on that nothing continues;
    ``saved_tokens``, bytes of text saved by storing every prefix from here on
    once; and ``ends_sha256``, the SHA-256 of the ascending ids, joined by
    commas, of the conversations that end here.
    """
    spark = turns.sparkSession
    blocks = stored(_blocks(turns, conversations), "conversation-blocks")
    nodes = stored(_owned(spark.sql(NODES_SQL, blocks=blocks)), "prefix-nodes")
    heads = nodes.where(F.col("foreign_parent").isNotNull())
    owned = heads.select("conv_id", F.col("owned_leaf").alias("owned_leaves"), F.col("owned_saves").alias("owned_saved"))
    sums = spark.sql(SHARED_SUMS_SQL, blocks=blocks.join(owned, "conv_id")).select(
        "conv_id", (F.col("block") * BLOCK + F.col("level")).cast("long").alias("depth"), "leaves", "saved")
    # Many conversations may follow one prefix; Spark splits such a parent's rows, which stand on the left.
    parents = stored(heads.where(F.col("depth") > 0).select("conv_id", "depth", F.col("foreign_parent").alias("path"))
                     .join(nodes.select("path", F.col("conv_id").alias("parent_conv_id")), "path")
                     .select("conv_id", "depth", "parent_conv_id"), "prefix-parents")
    children = (parents.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("others")))
    ends = (nodes.where(F.col("n_ends") > 0).select("path", "conv_id", "depth")
            .join(_digests(blocks.where("is_last").select("path", "conv_id")), "path").drop("path"))
    at = ["conv_id", "depth"]
    return (nodes.join(sums, at).join(parents, at, "left").join(children, at, "left").join(ends, at, "left").select(
        *at, F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"), "n_convs",
        (F.col("next") + F.coalesce("others", F.lit(0))).alias("n_children"),
        (F.col("leaves") - F.col("owned_leaf") + F.col("below_leaf")).alias("n_leaves"),
        (F.col("saved") - F.col("owned_saves") + F.col("below_saves")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
