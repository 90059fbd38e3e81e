"""Cut a collection into shards of nearly equal bytes without parting equal texts.

Texts are put in the order of a hash, and neighbours form atomic groups, a fixed
number in all.  The smallest shard capacity that still fits is found by binary
search over the ordered group sizes, each time filling shards greedily.  No shard exceeds
it, and within it each cut comes as near to a fair share as it can.  The driver only
sees one number for each group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.common import stored
from creditlens.sources.tables import read_table

SHARDS = 24
#: Atomic groups in all.  Sums of that many are what the driver gets.
GROUPS = 16384
#: Copies of one text are numbered in so many parts, so that no task gets them all.
PARTS = 16


def _shards_filled(sums: np.ndarray, capacity: int) -> int:
    """Number of shards if each is filled up to ``capacity``, from running sums that start at 0."""
    at, filled = 0, 0
    while at < len(sums) - 1:
        at = int(np.searchsorted(sums, sums[at] + capacity, side="right")) - 1
        filled += 1
    return filled


def _fair_share(sizes: np.ndarray, shards: int) -> float:
    """Even share of all sizes but those that exceed it, which fill a shard each."""
    large = 0
    while True:
        share = sizes[sizes.argsort()[:len(sizes) - large]].sum() / (shards - large)
        more = int((sizes > share).sum())
        if more <= large or more >= shards:
            return share
        large = more


def minimax_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Cut ordered ``sizes`` into at most ``shards`` runs whose largest sum is as small as can be.

    One large size doesn't make other runs large too: they share the rest evenly.
    Returns the index at which each run starts.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    if not len(sizes):
        return []
    sums = np.concatenate(([0], np.cumsum(sizes)))
    low, high = int(max(sizes.max(), -(-sums[-1] // shards))), int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        if _shards_filled(sums, middle) > shards:
            low = middle + 1
        else:
            high = middle
    # For each start, how far one shard reaches, and how many shards the rest needs.
    reach = np.searchsorted(sums, sums[:-1] + low, side="right") - 1
    needed = np.zeros(len(sums), int)
    for i in range(len(sizes) - 1, -1, -1):
        needed[i] = needed[reach[i]] + 1
    starts, at = [], 0
    while at < len(sizes):
        starts.append(at)
        left = shards - len(starts)
        nearest = int(np.abs(sums - sums[at] - _fair_share(sizes[at:], left + 1)).argmin())
        at = min(max(nearest, at + 1, int((needed <= left).argmax())), int(reach[at]))
    return starts


def written_order(docs: DataFrame) -> tuple[Column, Column]:
    """Order in which Spark wrote the rows of a table that is read from its files.

    Returns the number of the task that wrote a row, and what orders that task's rows.
    """
    file = docs.metadataColumn("_metadata")
    name = file["file_name"]
    task = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("int")
    return F.coalesce(task, F.lit(-1)), F.struct(F.length(name), name, file["row_index"])


def shard(docs: DataFrame, keep: Sequence[str] | None = None, shards: int = SHARDS,
          groups: int = GROUPS, order: tuple[Column, Column] | None = None) -> DataFrame:
    """Give each document a shard and a place in it.

    Returns a row per row of ``docs``: ``row`` (the input columns named in
    ``keep``, or all), ``size`` (bytes of the text and 8 more), ``shard`` from 0
    and ``slot``, its place in the shard from 0 without gaps.

    Equal texts share a shard; null texts count as equal to each other.  If one
    text's copies outweigh a fair share, their shard is that much larger, and the
    others share the rest evenly.  Few texts may leave trailing shards empty.  Repeated rows get slots of their own.  An
    empty table gives an empty result.

    ``order`` may give the order of slots within each shard: an integer that parts the
    rows into stretches, and what orders the rows of a stretch.  Without it, equal
    texts stand together.
    """
    part, place = order or (F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"), F.col("doc_id"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    placed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
        size.alias("size"), F.pmod(F.xxhash64("text"), F.lit(groups)).cast("int").alias("group"),
        part.alias("part"), place.alias("order"))
    # At most groups * PARTS rows, whatever the number of documents, or groups * stretches.
    parts = stored(placed.groupBy("group", "part").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")), "shard-parts")
    sizes = parts.groupBy("group").agg(F.sum("bytes").alias("bytes")).orderBy("group").collect()
    starts = [sizes[i]["group"] for i in minimax_cuts([r["bytes"] for r in sizes], shards)]

    def shard_of(group: Column) -> Column:
        return sum((F.when(group >= at, 1).otherwise(0) for at in starts[1:]), F.lit(0)).cast("int")

    if order:
        line = Window.partitionBy("shard").orderBy("part")
        offsets = (parts.groupBy(shard_of(F.col("group")).alias("shard"), "part").agg(F.sum("rows").alias("rows"))
                   .select("shard", "part", (F.sum("rows").over(line) - F.col("rows")).alias("before")))
        within = Window.partitionBy("shard", "part").orderBy("order")
        return (placed.withColumn("shard", shard_of(F.col("group")))
                .withColumn("number", F.row_number().over(within) - 1)
                .join(offsets, ["shard", "part"])
                .select("row", "size", "shard", (F.col("before") + F.col("number")).alias("slot")))

    line = Window.partitionBy("shard").orderBy("group", "part")
    offsets = (parts.withColumn("shard", shard_of(F.col("group")))
               .select("group", "part", "shard",
                       (F.sum("rows").over(line) - F.col("rows")).alias("before")))
    within = Window.partitionBy("group", "part").orderBy("order", "size")
    return (placed.withColumn("number", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["group", "part"])
            .select("row", "size", "shard", (F.col("before") + F.col("number")).alias("slot")))


def sharded_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with two more columns at the end, ``shard`` and ``slot``.

    Columns that ``docs`` has under these names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return shard(docs, keep=kept, **options).select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, by nearly equal bytes.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``law`` (always ``bytes``),
    ``shard``, ``slot`` and ``grown_shard`` (always null: under this law a
    further shard moves documents everywhere).
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard(docs, keep=["doc_id", "text_crc32"]).select(
        "row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
