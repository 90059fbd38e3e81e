"""Group spelling variants: rare words that are one letter away from a much more frequent word.

Near words are found with a bit-sliced index.  For each position and letter it has a
bitset over the words that hold this letter there.  A word is looked up by going through
its letters once: one set follows the words that agree so far, three more those with one
letter replaced, added or missing, for which the bitsets of the same, the next and the
previous position count.  Each step serves 64 words at once.

A large vocabulary is indexed in groups of words that share all letters outside a segment;
two near words always share the group whose segment holds their difference.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import stored

#: A run of Latin letters.
RUN = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters of a group beyond which its segment is halved, and of small groups that are indexed together.
GROUP_LETTERS, BLOCK_LETTERS = 1 << 16, 1 << 12
#: What the words of a group have in common: the length of the shorter ones, and all letters outside a segment.
GROUP = ["length", "start", "end", "left", "right"]


def lower_ascii(text: str | Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, CAPITALS, SMALL)


def vocabulary(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Words of all texts with at least so many letters and occurrences: ``word`` and ``n``.

    Words are runs of Latin letters, with A-Z in lower case.
    """
    runs = (docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
            .where(F.length("run") >= least_letters).groupBy("run").agg(F.count(F.lit(1)).alias("n")))
    return runs.groupBy(lower_ascii("run").alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_pairs(words: Sequence[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of words of one group that differ by one letter, each pair both ways round.

    ``groups`` has a number from 0 for each word.  Returns places in ``words``.
    """
    count, sizes = len(words), np.fromiter(map(len, words), np.int64, len(words))
    longest = int(sizes.max(initial=0))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters, codes = np.unique(points, return_inverse=True)
    owners = np.repeat(np.arange(count), sizes)
    places = np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spelled = np.zeros((count, longest), np.int64)
    spelled[owners, places] = codes

    def bitsets(shape: tuple[int, ...], *at: np.ndarray) -> np.ndarray:
        flags = np.zeros((*shape, -(-count // 64) * 64), bool)
        flags[at] = True
        return np.packbits(flags, axis=-1, bitorder="little").view(np.uint64)

    # Empty bitsets stand before the first position and after the last.
    held = bitsets((longest + 2, len(letters)), places + 1, codes, owners)
    sized = bitsets((longest + 3,), sizes + 1, np.arange(count))
    members = bitsets((int(groups.max(initial=0)) + 1,), groups, np.arange(count))
    found = []
    for size in np.unique(sizes):
        asked = np.flatnonzero(sizes == size)
        equal = members[groups[asked]]
        replaced = added = missing = np.zeros_like(equal)
        for place in range(size):
            letter = spelled[asked, place]
            before, here, after = (held[place + shift, letter] for shift in range(3))
            replaced = (replaced & here) | (equal & ~here)
            added = (added | equal) & after
            missing = (missing & before) | equal
            equal = equal & here
        near = (replaced & sized[size + 1]) | ((added | equal) & sized[size + 2]) | (missing & sized[size])
        rows, words64 = np.nonzero(near)
        hits, bits = np.nonzero(np.unpackbits(near[rows, words64].view(np.uint8).reshape(-1, 8), axis=1,
                                              bitorder="little"))
        found.append((asked[rows[hits]], words64[hits] * 64 + bits))
    left, right = zip(*found, strict=True) if found else ((np.zeros(0, int),), (np.zeros(0, int),))
    return np.concatenate(left), np.concatenate(right)


def _segments(words: DataFrame) -> DataFrame:
    """``words`` with their groups, each small enough for one index.

    A word belongs to the groups of its own length and to those of words one letter
    shorter.  At first a group takes all words of a length, with the whole word as its
    segment.  While a group is large it is cut in two, each with half of the segment, down
    to a single letter, where groups are small by nature.
    """
    def keyed(rows: DataFrame) -> DataFrame:
        kept = F.col("length") - F.col("end")
        return rows.select("word", "n", "length", "start", "end", F.left("word", "start").alias("left"),
                           F.right("word", kept).alias("right"))

    own = F.length("word")
    groups = stored(keyed(words.select("word", "n", F.explode(F.array(own - 1, own)).alias("length"), F.lit(0).alias("start"))
                          .withColumn("end", F.col("length"))), "spelling-groups")
    while True:
        letters = F.sum(F.length("word") - F.length("left") - F.length("right"))
        large = stored(groups.where(F.col("end") - F.col("start") > 1).groupBy(*GROUP).agg(letters.alias("letters"))
                       .where(F.col("letters") > GROUP_LETTERS), "spelling-large")
        if large.isEmpty():
            return groups
        middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
        halves = F.array(F.struct(F.col("start"), middle.alias("end")), F.struct(middle.alias("start"), F.col("end")))
        whole = F.array(F.struct("start", "end"))
        cut = (groups.join(large, GROUP, "left")
               .select("word", "n", "length", F.explode(F.when(F.col("letters").isNull(), whole).otherwise(halves)).alias("part"))
               .select("word", "n", "length", "part.*"))
        groups = stored(keyed(cut), "spelling-groups")


def near_words(words: DataFrame) -> DataFrame:
    """For each word of a vocabulary all others that differ by one letter.

    ``words`` has each ``word`` once, with its ``n``.  A letter may be replaced, added or
    missing.  Returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    columns = ["word", "n", "near", "near_n"]

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, length, number, size, held = None, None, -1, 0, []

        def pairs() -> pd.DataFrame:
            left, right = near_pairs([h[0] for h in held], np.array([h[1] for h in held], np.int64))
            return pd.DataFrame([(*held[i][2:], *held[j][2:]) for i, j in zip(left, right, strict=True)], columns=columns)

        for batch in batches:
            for word, n, *key in zip(*(batch[c] for c in ["word", "n", *GROUP]), strict=True):
                if key != group:
                    if held and (size > BLOCK_LETTERS or key[0] != length):
                        yield pairs()
                        number, size, held = -1, 0, []
                    group, length, number = key, key[0], number + 1
                segment = word[len(key[3]):len(word) - len(key[4])]
                held.append((segment, number, word, n))
                size += len(segment)
        if held:
            yield pairs()

    return (_segments(words).repartition(*GROUP).sortWithinPartitions(*GROUP)
            .mapInPandas(looked_up, "word string, n long, near string, near_n long").distinct())


def followed(links: DataFrame) -> DataFrame:
    """Follow links from ``word`` to ``root`` to their ends, without cycles; each round doubles the steps."""
    while True:
        links = stored(links, "spelling-links")
        following = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(following, "root", "left_semi").isEmpty():
            return links
        links = links.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Each word of ``docs`` (``text``) with the word that it is probably a variant of.

    A word's ``form`` is the most frequent of its near words (the smallest if there are
    several), provided that it is at least ``times`` (2 or more) as frequent as the word; else it
    is null.  ``root`` is the last form that can be reached, or the word itself.  ``n`` and
    ``form_n`` count occurrences, ``n_near`` counts near words.

    Null and empty texts have no words; a table without words gives an empty result.
    """
    words = stored(vocabulary(docs, least_letters, least_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    known = words.join(near, "word", "left")
    is_form = F.col("best.near_n") >= times * F.col("n")
    judged = stored(known.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n",
                                 F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(is_form, F.col("best.near_n")).alias("form_n")), "spelling-forms")
    roots = followed(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
