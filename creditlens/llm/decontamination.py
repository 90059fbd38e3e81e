"""Remove benchmark passages from training documents.

A benchmark item is known by its windows of consecutive words.  The set of all
windows is broadcast, in parts if it is large; each document's words are scanned for
them in Python tasks, while its other columns stay in the JVM.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import NORMAL, stored, words
from creditlens.sources.tables import read_table

#: Consecutive words of a window; a shorter item is one window.
WINDOW = 13
#: A document is contaminated if at least one word in so many is part of a window.
ONE_IN = 20
#: Characters of benchmark items that are broadcast at once.
MAX_CHARS = 50_000_000


@dataclass(frozen=True)
class Windows:
    """All windows of a benchmark: by length, from word numbers to the items that hold them."""

    vocabulary: dict[bytes, int]
    by_length: dict[int, dict[bytes, tuple[str, ...]]]

    @staticmethod
    def of(items: Sequence[tuple[str, str | None]], window: int = WINDOW) -> Windows:
        vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words(text)], np.int32)
            length = min(window, len(ids))
            for at in range(len(ids) - length + 1 if length else 0):
                found[length][ids[at:at + length].tobytes()].add(item)
        return Windows(vocabulary, {n: {k: tuple(sorted(v)) for k, v in windows.items()}
                                    for n, windows in found.items()})

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, which of them lie in a window, and the items whose windows occur.

        Only runs of words that all occur in the benchmark can hold a window.
        """
        number = self.vocabulary.get
        ids = np.array([number(w, -1) for w in words(text)], np.int32)
        hit, items = np.zeros(len(ids), bool), set()
        if not len(ids) or not self.by_length:
            return len(ids), hit, items
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False]))))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= min(self.by_length)
        for start, end in zip(starts[long_enough], ends[long_enough], strict=True):
            for length, windows in self.by_length.items():
                for at in range(start, end - length + 1):
                    if held := windows.get(ids[at:at + length].tobytes()):
                        hit[at:at + length] = True
                        items.update(held)
        return len(ids), hit, items


def window_parts(benchmark: DataFrame, window: int = WINDOW, max_chars: int = MAX_CHARS) -> Iterator[Windows]:
    """Collect the windows of a benchmark with ``item_id`` and ``text``, one part of its items after another.

    Each part has at most ``max_chars`` characters, or is a single group of items that has more.
    Items without an id share the empty id; null texts have no windows.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 if total <= max_chars else 64 * -(-total // max_chars)
    group = F.pmod(F.xxhash64("item", "text"), F.lit(groups))
    sizes = items.groupBy(group.alias("group")).agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars"))
    parts, chars = [[]], 0
    for row in sizes.orderBy("group").collect():
        if chars + row["chars"] > max_chars and parts[-1]:
            parts.append([])
            chars = 0
        parts[-1].append(row["group"])
        chars += row["chars"]
    for part in parts:
        yield Windows.of([tuple(r) for r in items.where(group.isin(part)).collect()], window)


def marked(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] | None = None,
           max_chars: int = MAX_CHARS) -> DataFrame:
    """What each text shares with a benchmark.

    Returns ``row`` (the columns named in ``keep``, or all), ``text`` and ``shared``: ``n_words``, ``n_hit``
    (words inside a window), ``hit`` (a bit for each word) and ``items`` (ids of the items whose
    windows occur, in order).  A benchmark that is too large to broadcast is scanned for part by part,
    and the marks add up.
    """
    spark = docs.sparkSession

    def scanned(windows: Broadcast[Windows]) -> Callable[..., Column]:
        @F.pandas_udf("n_words long, n_hit long, hit binary, items array<string>")
        def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            known = windows.value
            for texts, hits, earlier in batches:
                rows = []
                for text, before, held in zip(texts, hits, earlier, strict=True):
                    count, hit, items = known.scan(text)
                    if before is not None:
                        hit |= np.unpackbits(np.frombuffer(before, np.uint8), count=count).astype(bool)
                        items.update(held)
                    rows.append((count, int(hit.sum()), np.packbits(hit).tobytes(), sorted(items)))
                yield pd.DataFrame(rows, columns=["n_words", "n_hit", "hit", "items"])

        return scan

    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), "text")
    hit, items = F.lit(None).cast("binary"), F.lit(None).cast("array<string>")
    for number, windows in enumerate(window_parts(benchmark, max_chars=max_chars)):
        if number:
            found = stored(found, "benchmark-marks")
            hit, items = F.col("shared.hit"), F.col("shared.items")
        scan = scanned(spark.sparkContext.broadcast(windows))
        found = found.select("row", "text", scan("text", hit, items).alias("shared"))
    return found


def is_contaminated(shared: Column) -> Column:
    """Whether so much of a text is benchmark text that it should go."""
    return (shared["n_hit"] > 0) & (shared["n_hit"] * ONE_IN >= shared["n_words"])


def _cut(text: str | None, marks: bytes) -> str | None:
    """The text without its marked words; what parts a removed word from the next one goes with it."""
    if not any(marks):
        return text
    raw = text.encode("utf-8", "surrogatepass")
    inside = np.frombuffer(raw.translate(NORMAL), np.uint8) != 0x20
    starts = np.flatnonzero(np.diff(np.concatenate(([False], inside)).astype(np.int8)) == 1)
    ends = np.append(starts[1:], len(raw))
    hit = np.unpackbits(np.frombuffer(marks, np.uint8), count=len(starts))
    return (raw[:starts[0]] + b"".join(raw[a:b] for a, b, gone in zip(starts, ends, hit, strict=True)
                                       if not gone)).decode("utf-8", "surrogatepass")


def decontaminated(docs: DataFrame, benchmark: DataFrame, remove: str = "documents",
                   max_chars: int = MAX_CHARS) -> DataFrame:
    """``docs`` without benchmark text, with the same columns.

    ``remove="documents"`` drops contaminated documents and leaves all others as
    they are; ``remove="spans"`` keeps every document and cuts the shared words.
    Null and empty texts share nothing.  Repeated rows are judged alike.  Without documents the
    result is empty, without benchmark items it is ``docs``.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    found = marked(docs, benchmark, max_chars=max_chars)
    if remove == "documents":
        return found.where(~is_contaminated(F.col("shared"))).select("row.*")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.Series:
        return pd.Series([_cut(text, hit) for text, hit in zip(texts, marks, strict=True)], dtype=object)

    return found.select("row.*", cut("text", "shared.hit").alias("__cut")).select(
        *[F.col("__cut").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark, and whether it is contaminated.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (a digest of the ids of the items whose
    windows occur) and ``contaminated``.
    """
    found = marked(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    items = F.col("shared.items")
    return found.select("row.doc_id", "shared.n_words", "shared.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("shared")).alias("contaminated"))
