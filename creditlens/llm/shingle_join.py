"""Link documents whose sets of word shingles are nearly equal.

Texts with equal sets are one node.  Bands of minimum hashes gather nodes that may
be similar; at the least similarity asked for, a pair escapes all bands with a
probability below 1e-7.  Each gathered group is joined exactly with signature
trees: a tree node holds the combined token bitmap and the size range of the sets
below it, and two trees are walked together, leaving out pairs of nodes whose
largest possible overlap is too small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import may_be_among, stored
from creditlens.llm.connected import components
from creditlens.sources.tables import read_table

#: Minimum hashes of a set, and the chance at which a similar pair may escape their bands.
HASHES, ESCAPE = 256, 1e-7
#: Characters that are hashed at once.
BLOCK = 2 << 20
#: Characters of a gathered group beyond which it is joined in parts.
GROUP_CHARS = 32 << 20
LEAF, BRANCHES = 16, 8

_rng = np.random.default_rng(30)
_BYTE = _rng.integers(1, 1 << 63, 256, np.uint64)
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
_FACTORS = _rng.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, HASHES, np.uint32)
_BAND_FACTORS = _rng.integers(0, 1 << 63, HASHES, np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words.

    Words are parted by ASCII white space, with A-Z in lower case.  A text of fewer
    words is one shingle; a null text or one without words has none.
    """
    raws = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    raw = np.frombuffer(b"\n".join([b"", *raws, b""]), np.uint8)
    inside = ~_SPACE[raw]
    edges = np.diff(inside.view(np.int8))
    starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    letters = _BYTE[raw[inside]] * _POWERS[places % len(_POWERS)]
    hashes = _mixed(np.add.reduceat(letters, firsts) + lengths.astype(np.uint64))
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs = _mixed(runs + hashes[k:k + len(runs)] + np.uint64(k + 1))
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(r) + 1 for r in raws)]))
    found = []
    for at, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - at >= width:
            found.append(np.unique(runs[at:end - width + 1]))
        else:
            whole = np.uint64(end - at)
            for word in hashes[at:end]:
                whole = _mixed(np.array([whole]) * _MIX[2] + word)[0]
            found.append(np.array([whole][:end - at], np.uint64))
    return found


def band_rows(percent: int) -> int:
    """Most minimum hashes a band can join so that pairs of this similarity don't escape."""
    return max(rows for rows in range(1, HASHES + 1)
               if rows == 1 or (1 - (percent / 100) ** rows) ** (HASHES // rows) <= ESCAPE)


def _sketch(tokens: np.ndarray, rows: int) -> tuple[int, bytes, list[int]]:
    """Size, identity and bands of a set."""
    if not len(tokens):
        return 0, b"", []
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (short[at:at + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    count = HASHES // rows
    bands = _mixed((least * _BAND_FACTORS)[:count * rows].reshape(count, rows).sum(axis=1, dtype=np.uint64)
                   + np.arange(count, dtype=np.uint64))
    identity = np.array([tokens.sum(dtype=np.uint64), _mixed(tokens ^ _MIX[2]).sum(dtype=np.uint64)])
    return len(tokens), identity.tobytes(), bands.view(np.int64).tolist()


def sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``identity`` and ``bands`` of each text's shingle set."""
    rows = band_rows(percent)

    @F.pandas_udf("n_shingles long, identity binary, bands array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        sizes = texts.str.len().fillna(0).cumsum()
        return pd.DataFrame([_sketch(tokens, rows) for _, part in texts.groupby(sizes // BLOCK)
                             for tokens in shingle_sets(part.tolist(), width)],
                            columns=["n_shingles", "identity", "bands"])

    return docs.select("doc_id", sketched("text").alias("sketch")).select("doc_id", "sketch.*")


@dataclass
class _Node:
    """Sets ``start`` to ``end`` of a list that is ordered by size."""

    start: int
    end: int
    bits: np.ndarray
    excess: int
    children: list[_Node]


class SignatureTree:
    """Tree over sets ordered by size, with combined bitmaps."""

    def __init__(self, sets: Sequence[np.ndarray], labels: Sequence[int], width: int):
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.sets = [sets[i] for i in order]
        self.labels = np.array([labels[i] for i in order])
        self.sizes = np.array([len(s) for s in self.sets])
        self.bits = np.zeros((len(sets), width // 64), np.uint64)
        for row, tokens in zip(self.bits, self.sets, strict=True):
            flags = np.zeros(width, np.uint8)
            flags[tokens & np.uint64(width - 1)] = 1
            row[:] = np.packbits(flags).view(np.uint64)
        #: Tokens that share a bit with another of their set.
        self.excess = self.sizes - np.bitwise_count(self.bits).sum(axis=1)
        level = [_Node(i, min(i + LEAF, len(sets)), np.bitwise_or.reduce(self.bits[i:i + LEAF]),
                       int(self.excess[i:i + LEAF].max()), []) for i in range(0, len(sets), LEAF)]
        while len(level) > 1:
            level = [_Node(part[0].start, part[-1].end, np.bitwise_or.reduce([n.bits for n in part]),
                           max(n.excess for n in part), part)
                     for part in (level[i:i + BRANCHES] for i in range(0, len(level), BRANCHES))]
        self.root = level[0]


def similar_links(left: SignatureTree, right: SignatureTree, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all labels of two trees (or of one, given twice) that similar sets join.

    Sets are similar if they share at least ``percent`` of their union.  Pairs that
    earlier links already connect are left out.
    """
    parent: dict[int, int] = {}

    def root(label: int) -> int:
        while (up := parent.get(label, label)) != label:
            parent[label] = parent.get(up, up)
            label = up
        return label

    share = percent / (100 + percent)
    stack = [(left.root, right.root)]
    while stack:
        u, v = stack.pop()
        same = left is right and u is v
        small, large = ((left.sizes, u), (right.sizes, v))
        if (100 * small[0][u.end - 1] < percent * large[0][v.start]
                or 100 * large[0][v.end - 1] < percent * small[0][u.start]):
            continue
        most = int(np.bitwise_count(u.bits & v.bits).sum()) + min(u.excess, v.excess)
        if most < math.floor(share * (left.sizes[u.start] + right.sizes[v.start])):
            continue
        if u.children or v.children:
            if same:
                stack.extend((a, b) for i, a in enumerate(u.children) for b in u.children[i:])
            elif u.children and (not v.children or u.end - u.start >= v.end - v.start):
                stack.extend((a, v) for a in u.children)
            else:
                stack.extend((u, b) for b in v.children)
            continue
        shared = np.bitwise_count(left.bits[u.start:u.end, None] & right.bits[None, v.start:v.end]).sum(axis=2)
        most = shared + np.minimum(left.excess[u.start:u.end, None], right.excess[None, v.start:v.end])
        least = np.floor(share * (left.sizes[u.start:u.end, None] + right.sizes[None, v.start:v.end]))
        for i, j in np.argwhere(most >= least):
            i, j = int(i) + u.start, int(j) + v.start
            if same and i >= j:
                continue
            a, b = root(int(left.labels[i])), root(int(right.labels[j]))
            if a == b:
                continue
            x, y = left.sets[i], right.sets[j]
            both = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * both >= percent * (len(x) + len(y) - both):
                parent[max(a, b)] = min(a, b)
                yield int(left.labels[i]), int(right.labels[j])


def _joined(nodes: list[tuple[int, bool, np.ndarray]], percent: int) -> Iterator[tuple[int, int]]:
    """Links within a gathered group, or between its two parts if it has two."""
    parts = [[n for n in nodes if n[1] == second] for second in (False, True)]
    parts = [p for p in parts if p]
    if sum(map(len, parts)) < 2:
        return
    typical = max(64, int(np.median([len(n[2]) for n in nodes])))
    width = min(1 << 16, 1 << (4 * typical - 1).bit_length())
    trees = [SignatureTree([n[2] for n in p], [n[0] for n in p], width) for p in parts]
    yield from similar_links(trees[0], trees[-1], percent)


def _links(placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the texts of each ``component`` and ``task``, as ``a`` and ``b``.

    If some of them are ``second``, only links between those and the others are looked for.
    """
    key = ["component", "task"]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, nodes, links = None, [], []
        for batch in batches:
            sizes = batch["text"].str.len().cumsum()
            for _, part in batch.groupby(sizes // BLOCK):
                sets = shingle_sets(part["text"].tolist(), width)
                for *name, second, node, tokens in zip(*(part[k] for k in key), part["second"],
                                                       part["node"], sets, strict=True):
                    if name != group:
                        links.extend(_joined(nodes, percent))
                        group, nodes = name, []
                    nodes.append((node, second, tokens))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
            links = []
        yield pd.DataFrame(list(_joined(nodes, percent)), columns=["a", "b"], dtype="int64")

    return (placed.select(*key, "second", "node", "text").repartition(*key).sortWithinPartitions(*key)
            .mapInPandas(join, "a long, b long"))


def verified_links(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect all texts of each group that similar ones join.

    ``texts`` has ``node``, ``text`` and ``component``, the gathered group.  Groups of more than
    ``GROUP_CHARS`` characters are cut into parts.  At first every part meets the first one.
    In a group of near copies that already connects almost all texts.  What could still be
    missing are links of the few outside the largest class that was found, so only they
    meet every part.  No task holds more than two parts, and near copies move a few times
    however many there are.
    """
    def parts_of(chars: str) -> Column:
        return F.ceil((F.col(chars) + 1) / GROUP_CHARS).cast("int")

    sizes = stored(texts.groupBy("component").agg(F.sum(F.length("text")).alias("chars"))
                   .select("component", parts_of("chars").alias("parts")), "shingle-groups")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    placed = texts.join(sizes, "component").withColumn("own", own)
    tasks = F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))
    links = stored(_links(placed.withColumns({"task": F.explode(tasks), "second": F.lit(False)}), width, percent),
                   "shingle-links")
    if sizes.where("parts > 1").isEmpty():
        return links

    classes = components(links).withColumnRenamed("component", "class")
    large = stored(placed.where("parts > 1").select("component", "node", F.length("text").alias("chars"))
                   .join(classes, "node", "left").withColumn("class", F.coalesce("class", "node")), "shingle-large")
    by_class = large.groupBy("component", "class").agg(F.sum("chars").alias("chars"))
    main = stored(by_class.groupBy("component").agg(
        F.max_by("class", F.struct("chars", "class")).alias("main"), (F.sum("chars") - F.max("chars")).alias("chars"))
        .where("chars > 0").select("component", "main", parts_of("chars").alias("left_parts")), "shingle-main")
    left = large.join(main, "component").where(F.col("class") != F.col("main")).select(
        "node", F.pmod(F.xxhash64("node", F.lit(1)), F.col("left_parts")).cast("int").alias("left_part"))
    rest = placed.join(main, "component")
    everyone = rest.select("component", "node", "text", F.lit(False).alias("second"), F.explode(F.transform(
        F.sequence(F.lit(0), F.col("left_parts") - 1), lambda i: i * F.col("parts") + F.col("own"))).alias("task"))
    others = rest.join(left, "node").select("component", "node", "text", F.lit(True).alias("second"), F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.col("left_part") * F.col("parts") + j)).alias("task"))
    return links.union(_links(everyone.union(others), width, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links between similar shingle sets connect.

    Two documents link if their sets of ``width``-word shingles share at least
    ``percent`` of their union.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that can be reached by links.

    Null texts and texts without words have no shingles and are a component each.
    Rows that repeat an id count as one document.  Rows without an id link with
    nothing and have a null component.  An empty table gives an empty result.
    """
    found = stored(sketches(docs, width, percent), "shingle-sketches")
    # Equal sets are one node, named by its smallest document.
    named = found.where("doc_id is not null and n_shingles > 0")
    nodes = stored(named.groupBy("identity").agg(F.min("doc_id").alias("node"),
                                                 F.first("bands").alias("bands")), "shingle-nodes")
    placed = nodes.select("node", F.explode("bands").alias("band"))
    hubs = stored(placed.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").drop("n"), "shingle-bands")
    gathered = components(placed.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    # Few documents are gathered, so only their texts are moved.
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("node"), "text")
                   .where(F.col("text").isNotNull() & may_be_among("node", gathered.select("node")))
                   .join(gathered, "node"), "shingle-texts")
    linked = components(verified_links(texts, width, percent))
    classes = stored(nodes.select("identity", "node").join(linked, "node", "left")
                     .select("identity", F.coalesce("component", "node").alias("component")),
                     "shingle-classes")
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return (found.drop("bands").join(classes, "identity", "left")
            .select("doc_id", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near duplicates, with the same columns.

    The smallest id of a group stays, with all rows that have it; so do rows without
    an id.
    """
    gone = stored(near_duplicates(docs, **options).where("component_id < doc_id")
                  .select("doc_id").distinct(), "near-duplicates")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, "doc_id", may_be_among("doc_id", gone).alias("suspect"))
    return (rows.where("not suspect").select("row.*")
            .union(rows.where("suspect").join(gone, "doc_id", "left_anti").select("row.*")))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicate groups of all documents: three-word shingles, nine tenths of the union shared."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90)
