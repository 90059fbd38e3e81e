"""Fingerprints that stay alike when a text is edited.

A walk reads a text character by character and at each step either stays or moves
on, by a random choice that depends on the step and the character only.  All texts
share the choices, so two texts mostly walk in step again soon after an insertion or
a deletion: edits become differences between what the walks see at the same steps.
A fingerprint keeps what the walk sees at sampled steps, as a hex digit each.
Near duplicates are found by bands of digits from the whole walk and verified by likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.common import stored
from creditlens.operators.scan import OrderKey, ordered_scan
from creditlens.sources.tables import read_table

#: Sampled steps: all of the first so many, then as many of each next doubling of steps.
SAMPLES = 32
DOUBLINGS = 32
#: Steps after which the random choices repeat.
PERIOD = 1 << 14
#: Kinds of characters that the walk tells apart, and one for the end of a text.
KINDS = 64
#: Characters that are walked at once.
BLOCK = 8 << 20
NONE = 255
#: Bands of so many digits find candidates; from this likeness on they count as near.  A pair
#: at that likeness escapes all bands with a probability below 2e-5.
BANDS, BAND_DIGITS, NEAR = 96, 10, 0.8
#: Fingerprints of a group that one task compares with as many others.
BAND_BLOCK = 4096

_rng = np.random.default_rng(20)
_MOVES = np.zeros((PERIOD, KINDS + 1), np.uint8)
_MOVES[:, :KINDS] = _rng.integers(0, 2, (PERIOD, KINDS))
_STEPS = np.concatenate([np.arange(SAMPLES), *(
    np.sort(_rng.choice(SAMPLES << k, SAMPLES, replace=False)) + (SAMPLES << k)
    for k in range(DOUBLINGS))])
#: Steps that each sample stands for.
_WEIGHTS = np.concatenate([np.ones(SAMPLES), *(np.full(SAMPLES, 2.0**k) for k in range(DOUBLINGS))])
_BAND_RNG = np.random.default_rng(21)


def _shortest_waits() -> np.ndarray:
    """For each length of a fingerprint, the samples that its bands take.

    Samples wait for a random time, shorter by their weight, and the shortest wait is
    taken.  So two fingerprints take the same sample and see the same there with a chance
    equal to their likeness, also if their lengths differ.
    """
    waits = _BAND_RNG.exponential(size=(len(_WEIGHTS), BANDS * BAND_DIGITS)) / _WEIGHTS[:, None]
    shortest = waits == np.minimum.accumulate(waits)
    return np.maximum.accumulate(np.where(shortest, np.arange(len(waits))[:, None], 0)).astype(np.int16)


_TAKEN = _shortest_waits()
_BAND_FACTORS = _BAND_RNG.integers(0, 1 << 63, BANDS * BAND_DIGITS, np.uint64) | np.uint64(1)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _kinds(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Kinds of all characters, with an end after each text, and where each text starts."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths + 1) - lengths - 1
    kinds = np.full(lengths.sum() + len(texts), KINDS, np.uint8)
    # Text by text, so that only one is held with four bytes a character.
    for text, start in zip(texts, starts.tolist(), strict=True):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds[start:start + len(points)] = (points * np.uint32(2654435761)) >> np.uint32(26)
    return kinds, starts


def fingerprints(texts: Sequence[str]) -> np.ndarray:
    """A row of sampled digits for each text; ``NONE`` where its walk had ended."""
    kinds, at = _kinds(texts)
    columns = []
    row = np.arange(len(texts))
    sampled = step = 0
    while len(row):
        live = kinds[at] != KINDS
        if not live.all():
            row, at = row[live], at[live]
        # Texts that end meanwhile stay at their end.
        for step in range(step, step + 64):
            seen = kinds.take(at)
            if step == _STEPS[sampled]:
                digits = np.full(len(texts), NONE, np.uint8)
                digits[row] = np.where(seen == KINDS, NONE, seen & 15)
                columns.append(digits)
                sampled += 1
            at += _MOVES[step % PERIOD].take(seen)
        step += 1
    return np.stack(columns, axis=1) if columns else np.zeros((len(texts), 0), np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of steps at which two fingerprints agree, row by row; 1 for two empty texts."""
    weights = _WEIGHTS[:a.shape[1]]
    either = ((a != NONE) | (b != NONE)) @ weights
    same = ((a == b) & (a != NONE)) @ weights
    return np.where(either > 0, same / np.maximum(either, 1), 1.0)


def as_text(digits: np.ndarray) -> str:
    """Fingerprint as hex digits."""
    return _HEX[digits[digits != NONE]].tobytes().decode()


def from_text(texts: Sequence[str]) -> np.ndarray:
    """Fingerprints from their hex digits."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    out = np.full((len(texts), lengths.max(initial=0)), NONE, np.uint8)
    letters = np.frombuffer("".join(texts).encode(), np.uint8)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.where(letters < 97, letters - 48, letters - 87)
    return out


def bands(digits: np.ndarray) -> np.ndarray:
    """A row of band numbers for each fingerprint, none of which may be empty."""
    taken = _TAKEN[(digits != NONE).sum(axis=1) - 1].astype(np.int64)
    seen = (taken * 16 + np.take_along_axis(digits, taken, axis=1)).astype(np.uint64) * _BAND_FACTORS
    return (seen.reshape(len(digits), BANDS, BAND_DIGITS).sum(axis=2, dtype=np.uint64)
            + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document of a range beside the text of the next one."""
    waiting, known = None, (None, None)
    for batch in batches:
        rows = []
        columns = (batch[c].astype("Int64").astype(object) for c in ("doc_id", "near_id"))
        for doc_id, near_id, text, after in zip(*columns, batch["text"], batch["after"], strict=True):
            if text is None:
                known = doc_id, near_id
                continue
            if waiting is not None:
                rows.append((*waiting, text))
            waiting = None if after else (
                doc_id, None if doc_id is pd.NA or doc_id != known[0] else known[1], text)
        yield (pd.DataFrame(rows, columns=["doc_id", "near_id", "text", "next_text"])
               .astype({"doc_id": "Int64", "near_id": "Int64"})[["doc_id", "text", "next_text", "near_id"]])


def _in_ranges(docs: DataFrame, near: DataFrame | None = None) -> DataFrame:
    """Documents dealt out once, by ranges of ids, in the order in which ``_paired`` reads them.

    The first document of a range goes to the range before it as well.  ``near`` may have
    a ``near_id`` for some ids; its rows travel with the texts, which need no other join.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"),
                       F.lit(None).cast("long").alias("near_id"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(ranges)]
    # The ends of quantiles are ids that occur, so each is the first of its range.
    starts = np.unique(docs.select(F.percentile_approx("place", shares, 10 * ranges)).first()[0]
                       or [0]).astype(np.int64)

    @F.pandas_udf("array<struct<range:int,after:int>>")
    def dealt(places: pd.Series) -> pd.Series:
        own = np.maximum(np.searchsorted(starts, places, side="right") - 1, 0)
        first = starts[own] == places
        return pd.Series([[(r, 0), ((r - 1) % len(starts), 1)] if f else [(r, 0)]
                          for r, f in zip(own.tolist(), first.tolist(), strict=True)], dtype=object)

    if near is not None:
        docs = docs.union(near.select("doc_id", F.lit(None).cast("string"),
                                      F.col("doc_id").cast("long"), F.col("near_id").cast("long")))
    # A null text sorts first, so an id's near duplicate is known before its documents come.
    return (docs.select("*", F.explode(dealt("place")).alias("to")).select("*", "to.*").drop("to")
            .repartitionById(len(starts), "range")
            .sortWithinPartitions("after", "place", "text").select("doc_id", "near_id", "text", "after"))


def with_next(docs: DataFrame) -> DataFrame:
    """Each document beside the text of the next one, by ascending id; the first follows the last.

    Returns ``doc_id``, ``text`` and ``next_text``, null texts as empty.  Documents
    without an id come first, and documents of one id follow in the order of their
    texts.
    """
    return (_in_ranges(docs).mapInPandas(_paired, "doc_id long, text string, next_text string, near_id long")
            .drop("near_id"))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters from ``following``."""
    changed = len(text) // 4
    return text[:len(text) - changed] + following[:changed]


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = batch["text"].str.len().to_numpy()
        for _, part in batch.groupby(np.cumsum(sizes) // BLOCK, sort=False):
            texts, after = part["text"].tolist(), part["next_text"].tolist()
            changed = [edited(t, n) for t, n in zip(texts, after, strict=True)]
            # The next text is mostly the next row's text.
            others = [n for n, t in zip(after, [*texts[1:], None], strict=True) if n is not t and n != t]
            found = fingerprints([*texts, *changed, *others])
            n, extra = len(texts), 2 * len(texts)
            following = np.empty_like(found[:n])
            for at, (text, upcoming) in enumerate(zip(after, [*texts[1:], None], strict=True)):
                if text == upcoming:
                    following[at] = found[at + 1]
                else:
                    following[at] = found[extra]
                    extra += 1
            yield pd.DataFrame({
                "doc_id": part["doc_id"].astype("Int64"), "n_chars": list(map(len, texts)),
                "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest()
                                  for t in changed],
                "fingerprint": list(map(as_text, found[:n])),
                "edited_fingerprint": list(map(as_text, found[n:2 * n])),
                "near_edited": likeness(found[:n], found[n:2 * n]),
                "near_next": likeness(found[:n], following),
                "near_id": part["near_id"].astype("Int64")})


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each document; null and empty texts have an empty one."""
    @F.pandas_udf("string")
    def found(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("")
        return pd.Series([as_text(row) for _, part in texts.groupby(texts.str.len().cumsum() // BLOCK)
                          for row in fingerprints(part.tolist())], dtype=object)

    return docs.select("doc_id", found("text").alias("fingerprint"))


def _smallest_near(rows: list[tuple], near: float) -> Iterator[tuple[int, int, float]]:
    """For each open fingerprint, the smallest id before its own of one that is near.

    ``rows`` has whether a fingerprint is asked about (open), whether others may be near it
    (leading), its node, id and text.  Returns the node, the id found and their likeness.
    """
    rows = sorted(rows, key=lambda r: r[3])
    asked, leading = (np.array([r[i] for r in rows], bool) for i in (0, 1))
    ids, digits = np.array([r[3] for r in rows], np.int64), from_text([r[4] for r in rows])
    open_ = np.flatnonzero(asked)
    for at in np.flatnonzero(leading):
        open_ = open_[ids[open_] > ids[at]]
        if not len(open_):
            return
        alike = likeness(np.broadcast_to(digits[at], (len(open_), digits.shape[1])), digits[open_])
        for other, value in zip(open_[alike >= near], alike[alike >= near], strict=True):
            yield rows[other][2], int(ids[at]), float(value)
        open_ = open_[alike < near]


def _gathered(nodes: DataFrame) -> DataFrame:
    """Fingerprints that share a band, gathered at the first one of the band.

    Near copies share most of their bands, whose first ones are few, so a fingerprint has a
    handful of rows and not one for each band.  ``seq`` numbers those gathered at one
    ``hub`` by id; the ordered scan does so without sending a large group to one task.
    """
    @F.pandas_udf("array<long>")
    def banded(texts: pd.Series) -> pd.Series:
        return pd.Series([row for at in range(0, len(texts), 256)
                          for row in bands(from_text(texts.iloc[at:at + 256].tolist()))], dtype=object)

    band = Window.partitionBy("band")
    placed = nodes.select("node", "first", F.explode(banded("fingerprint")).alias("band"))
    members = (placed.select("node", "first", F.min(F.struct("first", "node")).over(band)["node"].alias("hub"),
                             F.count(F.lit(1)).over(band).alias("size"))
               .where("size > 1").select("hub", "node", "first").distinct())
    return ordered_scan(members, ["hub"], [OrderKey("first"), OrderKey("node")])


def near_duplicates(prints: DataFrame, near: float = NEAR) -> DataFrame:
    """For each document that has one, the smallest near duplicate with a smaller id.

    ``prints`` has ``doc_id`` and ``fingerprint``.  All distinct fingerprints that share
    a band are compared, so a document is found by any near duplicate before it and not
    only by the first of a group.  Rows that repeat an id count as one document; rows
    without an id and empty texts have no near duplicates.  An empty table gives an empty result.
    Returns ``doc_id``, ``near_id`` and ``likeness``.

    Large groups are compared in rounds.  In each, the next ``BAND_BLOCK`` fingerprints by id lead:
    they go to the tasks that hold the others, again so many each.  What is found needs no
    further round, so a group of near copies mostly takes one and moves twice at most.
    """
    named = stored(prints.where("doc_id is not null and fingerprint != ''")
                   .select(F.col("doc_id").cast("long"), "fingerprint"), "edit-prints")
    # Equal fingerprints are one node, named by a hash.
    nodes = stored(named.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                   .withColumn("node", F.xxhash64("fingerprint")), "edit-nodes")
    texts = nodes.select("node", "fingerprint")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, rows = None, []

        def found() -> pd.DataFrame:
            return pd.DataFrame([(group[0], *link) for link in _smallest_near(rows, near)],
                                columns=["hub", "node", "near_id", "likeness"])

        for batch in batches:
            for hub, task, *row in zip(*(batch[c] for c in ["hub", "task", "open", "leading", "node", "first", "fingerprint"]),
                                       strict=True):
                if (hub, task) != group:
                    if rows:
                        yield found()
                    group, rows = (hub, task), []
                rows.append(row)
        if rows:
            yield found()

    members = stored(_gathered(nodes).select("hub", "node", "first", F.floor((F.col("seq") - 1) / BAND_BLOCK).cast("int").alias("block"),
                                             F.lit(True).alias("open")), "edit-members")
    links, number = None, 0
    while links is None or not members.where("open").isEmpty():
        last = members.where("open").groupBy("hub").agg(F.max("block").alias("last"))
        leading = F.col("block") == number
        tasks = F.when(leading, F.sequence(F.lit(number), "last")).otherwise(F.array("block"))
        dealt = (members.join(last, "hub").where(leading | F.col("open"))
                 .select("hub", "node", "first", "block", "open", leading.alias("leading"), F.explode(tasks).alias("task"))
                 .withColumn("open", F.col("open") & (F.col("block") == F.col("task"))).join(texts, "node"))
        found = stored(dealt.repartition("hub", "task").sortWithinPartitions("hub", "task")
                       .mapInPandas(compared, "hub long, node long, near_id long, likeness double"), "edit-links")
        links = found if links is None else links.union(found)
        # Those found still lead in their own round, since others may be near them only.
        known = found.select("hub", "node", F.lit(True).alias("known"))
        members = stored(members.where(F.col("block") > number).join(known, ["hub", "node"], "left")
                         .select("hub", "node", "first", "block", (F.col("open") & F.col("known").isNull()).alias("open")),
                         "edit-members")
        number += 1

    best = F.min(F.struct("near_id", "likeness")).alias("best")
    same = F.struct(F.col("first").alias("near_id"), F.lit(1.0).alias("likeness"))
    known = (nodes.join(links.groupBy("node").agg(best), "node", "left").where("n > 1 or best is not null")
             .select("fingerprint", F.coalesce("best", same).alias("best")))
    return (named.join(known, "fingerprint").select("doc_id", "best.*").where("near_id < doc_id")
            .groupBy("doc_id").agg(best).select("doc_id", "best.*"))


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark free the shuffle files of each query within as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def edit_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to its own edited text's and to the next document's.

    ``near_id`` is the smallest near duplicate with a smaller id, or null.
    """
    docs = read_table(spark, data_dir, "documents")
    with _shuffles_freed(spark):
        near = stored(near_duplicates(fingerprinted(docs)), "edit-near")
    # Paired and compared in one process, so that texts are held once.
    return _in_ranges(docs, near).mapInPandas(
        lambda batches: _compared(_paired(batches)), "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double, near_id long")
