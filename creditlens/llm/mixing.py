"""Mix document sources to target weights along a curriculum.

Each source gets a share of the token budget by weight, at most a fixed number
of times its own size.  Within a source the documents stand in a fixed random
order on a line as long as the source; the source's demand over training time
is the integral of its weight schedule.  Inverting that demand turns a place on
the line into a training position between 0 and 1, and the mixed documents are
range-sorted by it.  Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.common import stored
from creditlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: For each weight, its relative height in equally long phases of training: heavy
#: sources lead at the end, light ones at the start.  Only the shape matters.
SCHEDULES = {5.0: (0.6, 1.0, 1.4), 2.0: (1.0, 1.0, 1.0), 1.0: (1.4, 1.0, 0.6)}
MAX_REPEATS = 3
#: Each source's line is laid out in this many stretches, so that running sums
#: are taken within many small groups however large one source is.
STRETCHES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``weight`` and ``target`` to a table of (source_key, source_size), one row a source.

    Sources take ``weights`` in turn, in the order of their keys, and share the
    total size by weight.  A target stops at ``max_repeats`` times its source's
    size, and the excess is shared again among the others.  That has a closed
    form: with sources ordered by how soon they fill up, those before some place
    are full and the rest share what is left.  The windows run over one row a
    source.
    """
    by_limit = Window.orderBy("full_at", "source_key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * float(max_repeats)
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    weighed = (sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[
                   place % len(weights)])
               .withColumn("full_at", limit / F.col("weight"))
               .withColumn("left", F.sum("source_size").over(everything)
                           - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
               .withColumn("level", F.col("left") / F.sum("weight").over(onwards)))
    # The first source that its share doesn't fill sets the level of all after it.
    unfilled = F.when(F.col("level") <= F.col("full_at"),
                      F.struct("full_at", "source_key", "level"))
    level = F.min(unfilled).over(everything)["level"]
    return weighed.select("source_key", "source_size", "weight", F.coalesce(
        F.least(limit, level * F.col("weight")), limit).alias("target"))


def _position(demand: Column, schedule: Sequence[float]) -> Column:
    """Training time at which a source's cumulative demand reaches the share ``demand``."""
    total, done, result = sum(schedule), 0.0, F.lit(1.0)
    steps = []
    for phase, height in enumerate(schedule):
        if height > 0:
            steps.append((done, F.lit(phase / len(schedule))
                          + (demand - done) * (total / height / len(schedule))))
        done += height / total
    for start, time in steps:
        result = time if start == 0.0 else F.when(demand >= start, time).otherwise(result)
    return F.least(F.greatest(result, F.lit(0.0)), F.lit(1.0))


def mix(docs: DataFrame, keep: Sequence[str] | None = None, weights: Sequence[float] = WEIGHTS,
        max_repeats: int = MAX_REPEATS,
        schedules: Mapping[float, Sequence[float]] = SCHEDULES, seed: int = 0) -> DataFrame:
    """Decide how much of each document the mix takes, and when.

    Returns a row per row of ``docs``: ``row`` (the input columns named in
    ``keep``, or all), ``size`` in words, ``source_size``, ``target``, ``taken``
    (words taken, repeats counted) and ``positions`` (the training time of each
    time it is taken).  The document at a source's target is taken up to the
    target, so each source gives its target exactly, rounded.

    Null texts and texts without words have size 0 and are never taken; a null
    source is a source of its own, after all others.  Repeated rows count as
    documents of their own.  An empty table gives an empty result.
    """
    # "=" keeps the code point order of names and puts the null source ("~") last.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~"))
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
        key.alias("source_key"), word_count(F.col("text")).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(STRETCHES)).cast("int").alias("stretch"),
        F.xxhash64(F.lit(seed + 1), "doc_id").alias("place"))
    # At most STRETCHES rows a source, whatever the number of documents.
    stretches = stored(sized.groupBy("source_key", "stretch").agg(F.sum("size").alias("words")),
                       "mix-stretches")
    targets = source_targets(
        stretches.groupBy("source_key").agg(F.sum("words").alias("source_size")),
        weights, max_repeats)
    line = Window.partitionBy("source_key").orderBy("stretch")
    plan = stored(stretches.withColumn("start", F.sum("words").over(line) - F.col("words"))
                  .drop("words").join(targets, "source_key"), "mix-plan")
    within = (Window.partitionBy("source_key", "stretch").orderBy("place", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (sized.withColumn("end", F.sum("size").over(within))
              .join(plan, ["source_key", "stretch"]))
    begin = F.col("start") + F.col("end") - F.col("size")
    goal = F.round("target").cast("long")
    rounds = [begin + F.lit(k) * F.col("source_size") for k in range(max_repeats)]
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), goal - at)) for at in rounds),
                F.lit(0)).cast("long")

    def time(at: Column) -> Column:
        demand = at / F.nullif(F.col("target"), F.lit(0.0))
        result = _position(demand, (1.0,))
        for weight, schedule in schedules.items():
            result = F.when(F.col("weight") == weight, _position(demand, schedule)).otherwise(result)
        return result

    positions = F.filter(F.array(*[F.when((at < goal) & (F.col("size") > 0), time(at))
                                   for at in rounds]), lambda x: x.isNotNull())
    return placed.select("row", "size", "source_size", "target", taken.alias("taken"),
                         positions.alias("positions"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed collection: each document as often as the mix takes it, in training order.

    Returns the columns of ``docs``, range-sorted by training position.  A
    document that the mix takes in part stays whole.
    """
    return (mix(docs, **options).select("row", F.explode("positions").alias("position"))
            .orderBy("position").select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes, in training order.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and
    ``first_position`` (null if the mix leaves the document out).
    """
    return (mix(read_table(spark, data_dir, "documents"), keep=["doc_id"])
            .select("row.doc_id", "size", "source_size", "target", "taken",
                    F.array_min("positions").alias("first_position"))
            # The id parts the many documents without a position among tasks.
            .orderBy(F.col("first_position").asc_nulls_last(), "doc_id"))
