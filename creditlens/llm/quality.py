"""Score documents for quality with a kernel ridge classifier.

Each text is reduced to a few statistics.  Random Fourier features of these
approximate a Gaussian kernel; every partition sums its part of the normal
equations, and their solution gives ridge scores.  Isotonic regression turns
scores of rows the model has not seen into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import fold, labelled_sample, stored
from creditlens.sources.tables import read_table

#: Labelled documents the classifier is fitted on at most.
MAX_LABELLED = 50_000
FEATURES = 256
RIDGE = 1e-3
#: A document counts as good from this score on.
GOOD = 0.3
STATISTICS = 14
#: Partitions that sum normal equations.
SUMS = 8

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_SMALL = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_SPACE = np.isin(_BYTES, list(b" \t\n\r\x0b\x0c"))
_SIGN = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_CAPITAL & ~_SMALL & ~_DIGIT


def statistics(text: str | None) -> np.ndarray:
    """Numbers that describe a text; all zero for a null text or one without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    tokens = raw.split()
    if not tokens:
        return np.zeros(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, n = len(raw), len(tokens)
    signs = counts[_SIGN]
    letters = max(1, counts[_CAPITAL].sum() + counts[_SMALL].sum())
    return np.array([
        np.log1p(n), (size - counts[_SPACE].sum()) / n, counts[_CAPITAL].sum() / letters,
        counts[_DIGIT].sum() / size, signs.sum() / size, signs.max() / size,
        (signs > 0).sum() / 32, counts[0x0A] / n, counts[0x80:].sum() / size,
        sum(map(bytes.__eq__, tokens, tokens[1:])) / n,
        len(set(tokens)) / n, len(set(tokens)) / n * np.log1p(n),
        sum(len(t) == 1 for t in tokens) / n, (counts[0x2E] + counts[0x2C]) / n])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of each document's whole text."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return docs.select("doc_id", measured("text").alias("stats"))


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, random features, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -5, 5)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, *self.curve)


def isotonic(scores: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising curve of the share of positives over ordered scores, as the points of its steps."""
    blocks: list[list[float]] = []
    for score, positive, total in zip(scores, positives, totals, strict=True):
        blocks.append([score * total, positive, total])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks)
    # One positive and one negative more keep small blocks away from 0 and 1.
    return sums[:, 0] / sums[:, 2], np.maximum.accumulate((sums[:, 1] + 0.5) / (sums[:, 2] + 1))


def fit(measured: DataFrame, seed: int = 0) -> QualityModel:
    """Fit a model on rows with ``stats``, ``quality`` (0 or 1) and ``half`` (0 or 1).

    Without rows of both labels the score is the share of good rows (one half if
    there are none).
    """
    rng = np.random.default_rng(seed)
    moments = measured.select(F.posexplode("stats").alias("at", "value")).groupBy("at").agg(
        F.avg("value"), F.stddev_pop("value")).orderBy("at").collect()
    mean = np.array([r[1] for r in moments] or [0.0] * STATISTICS)
    scale = np.maximum([r[2] for r in moments] or [1.0] * STATISTICS, 1e-6)
    model = QualityModel(mean, scale, rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS),
                         rng.uniform(0, 2 * np.pi, FEATURES))
    width = FEATURES + 1

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, width, width + 1))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["stats"]))
                y, half = batch["quality"].to_numpy(float), batch["half"].to_numpy()
                for part in (0, 1):
                    own = half == part
                    sums[part] += z[own].T @ np.column_stack([z[own], y[own]])
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    # One matrix for each of a few partitions, whatever the number of rows.
    sums = sum((np.frombuffer(r[0]).reshape(2, width, width + 1)
                for r in measured.mapInPandas(summed, "sums binary").collect()),
               np.zeros((2, width, width + 1)))

    def solved(part: np.ndarray) -> np.ndarray:
        rows = part[-1, -2]  # the constant feature counts them
        return np.linalg.solve(part[:, :-1] + (RIDGE * rows + 1e-6) * np.eye(width), part[:, -1])

    # Each half is scored by the model of the other.
    halves = [QualityModel(mean, scale, model.directions, model.phases, solved(sums[1 - part]))
              for part in (0, 1)]

    def unseen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                stats = np.stack(batch["stats"])
                scores = np.where(batch["half"] == 0, *(m.features(stats) @ m.weights for m in halves))
                yield pd.DataFrame({"score": scores.round(3), "quality": batch["quality"]})

    points = (measured.mapInPandas(unseen, "score double, quality double").groupBy("score")
              .agg(F.sum("quality"), F.count(F.lit(1))).orderBy("score").collect())
    curve = isotonic(*np.array([tuple(map(float, p)) for p in points] or [(0.0, 0.0, 0.0)]).T) if points \
        else (np.array([0.0]), np.array([0.5]))
    return QualityModel(mean, scale, model.directions, model.phases, solved(sums.sum(axis=0)), curve)


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column,
                  max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Quality of every row of ``docs``: ``doc_id`` and ``score`` from 0 to 1.

    Fits on at most ``max_labelled`` labelled documents for which ``usable``, a
    condition on ``doc_id``, holds.  Only the text is scored; null and empty texts
    get the score of a text without words.
    """
    measured = stored(with_statistics(docs), "quality-statistics")
    sample = stored(
        labelled_sample(measured, labels, "quality", usable, max_labelled, ("stats", "doc_id"))
        .select("stats", "quality", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"))
        .repartition(SUMS), "quality-sample")
    model = fit(sample)

    @F.pandas_udf("double")
    def scored(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats)) if len(stats) else [], dtype=float)

    return measured.select("doc_id", scored("stats").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from fitting."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scores = score_quality(read_table(spark, data_dir, "documents"),
                           read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted"))
