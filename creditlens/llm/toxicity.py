"""Score documents for toxicity with weak supervision.

Voters look for words of a lexicon or for a pattern.  Some lexicons are given,
others are gathered from labelled documents.  A generative model of the votes
estimates how often each voter fires in toxic and in other texts, and how voters
depend on each other; a linear classifier is then trained on its posterior labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import fold, labelled_sample, stored, words
from creditlens.sources.tables import read_table

#: Labelled documents the classifier is fitted on at most.
MAX_LABELLED = 20_000
#: Terms gathered from labelled documents at most.
MAX_TERMS = 500
#: Toxic documents with a term, times the log of how much likelier they have it, from which
#: the term is gathered: three documents do if no other has it.
EVIDENCE = 11.0
#: Terms that a task counts before it hands the sums on.
HELD_TERMS = 300_000
#: A document counts as toxic from this score on.
TOXIC = 0.3
#: Gathered terms are dealt to so many voters for each kind of term.
VOTERS_A_KIND = 4
#: Common insults in the languages of the collection.
INSULTS = tuple(w.encode() for w in (
    "idiot idiots moron morons imbecile stupid dumb dumbass fool jerk loser losers scum trash garbage "
    "pathetic worthless disgusting clown clowns bastard bitch asshole scumbag retard freak pig vermin "
    "idioten arschloch dummkopf trottel abschaum schlampe hurensohn versager "
    "connard connasse salope abruti crétin ordure minable "
    "idiota idiotas imbécil estúpido estúpida gilipollas cabrón basura escoria").split())
START_LENGTHS = (4, 5)


def terms(text: str | None) -> set[bytes]:
    """Distinct words of a text, and the starts of longer ones, marked by a star."""
    found = set(words(text))
    return found.union(*({w[:n] + b"*" for w in found if len(w) > n} for n in START_LENGTHS))


def _patterns(text: str | None) -> list[float]:
    """Votes by pattern: mostly capitals, many exclamation marks, stretched letters."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [float(2 * capitals > len(raw)), float(20 * raw.count(b"!") > len(raw)),
            float(b"!!!" in raw or b"???" in raw)]


def gathered_terms(sample: DataFrame, most: int = MAX_TERMS) -> list[bytes]:
    """Terms that stand out in the toxic documents of a bounded sample."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clean, toxic = Counter(), Counter()

        def sums() -> pd.DataFrame:
            return pd.DataFrame([(t, toxic[t], clean[t]) for t in toxic.keys() | clean.keys()],
                                columns=["term", "toxic", "clean"])

        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                (toxic if label else clean).update(terms(text))
                if len(toxic) + len(clean) > HELD_TERMS:
                    yield sums()
                    clean, toxic = Counter(), Counter()
        yield sums()

    sizes = sample.groupBy("toxic").count().collect()
    n = {r[0]: r[1] for r in sizes}
    toxic_docs, clean_docs = n.get(1.0, 0), n.get(0.0, 0)
    if not toxic_docs:
        return []
    odds = F.log((F.col("toxic") / toxic_docs) / ((F.col("clean") + 0.5) / (clean_docs + 1)))
    found = (sample.mapInPandas(counted, "term binary, toxic long, clean long").groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .withColumn("evidence", odds * F.col("toxic")).where(F.col("evidence") > EVIDENCE)
             .orderBy(F.col("evidence").desc(), "term").limit(most).collect())
    return [bytes(r["term"]) for r in found]


@dataclass(frozen=True)
class Voters:
    """Gathered terms, dealt to voters, beside the given lexicon and the patterns."""

    terms: tuple[bytes, ...]

    @property
    def lexicons(self) -> list[frozenset[bytes]]:
        kinds = [[t for t in self.terms if (len(t) - 1 if t.endswith(b"*") else 0) == n]
                 for n in (0, *START_LENGTHS)]
        return [frozenset(INSULTS), frozenset(self.terms), *(frozenset(kind[at::VOTERS_A_KIND]) for kind in kinds
                                      for at in range(VOTERS_A_KIND))]

    def votes(self, text: str | None, found: set[bytes]) -> list[float]:
        return [float(not found.isdisjoint(x)) for x in self.lexicons] + _patterns(text)


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 10) -> tuple[np.ndarray, float]:
    """Weights and offset that turn votes into the log odds of being toxic.

    ``votes`` holds each distinct combination once, with its number of documents.
    The last vote is a person's label, which may be wrong too; the estimate starts
    from it.  Each round estimates from the current posteriors how often voters
    fire in either class and their covariance within classes, so that voters who
    repeat each other count once.
    """
    posterior = np.clip(votes[:, -1], 0.01, 0.99)
    weights, offset = np.zeros(votes.shape[1]), 0.0
    for _ in range(rounds):
        shares = np.stack([counts * (1 - posterior), counts * posterior])
        totals = shares.sum(axis=1) + 1
        means = shares @ votes / totals[:, None]
        spread = sum((votes - mean).T @ ((votes - mean) * share[:, None])
                     for mean, share in zip(means, shares, strict=True)) / totals.sum()
        weights = np.linalg.solve(spread + 0.01 * np.eye(len(spread)), means[1] - means[0])
        offset = math.log(totals[1] / totals[0]) - weights @ means.sum(axis=0) / 2
        posterior = 1 / (1 + np.exp(-np.clip(votes @ weights + offset, -30, 30)))
    return weights, float(offset)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier over votes and gathered terms."""

    voters: Voters
    vote_weights: np.ndarray
    term_weights: dict[bytes, float]
    offset: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        lexicons, weight = self.voters.lexicons, self.term_weights.get
        known = frozenset().union(*lexicons)
        votes, sums = np.zeros((len(texts), len(self.vote_weights))), np.zeros(len(texts))
        for at, text in enumerate(texts):
            held = terms(text) & known
            votes[at] = [float(not held.isdisjoint(x)) for x in lexicons] + _patterns(text)
            sums[at] = sum(weight(t, 0.0) for t in held)
        return 1 / (1 + np.exp(-np.clip(votes @ self.vote_weights + sums + self.offset, -30, 30)))


def fit(sample: DataFrame) -> ToxicityModel:
    """Fit voters, label model and classifier on rows with ``text`` and ``toxic`` (0.0 or 1.0)."""
    voters = Voters(tuple(gathered_terms(sample)))

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A row holds a number for each term: few rows at once keep a task small.
            for start in range(0, len(batch), 200):
                part, rows = batch.iloc[start:start + 200], []
                for text, label in zip(part["text"], part["toxic"], strict=True):
                    found = terms(text)
                    held = np.fromiter((t in found for t in voters.terms), float, len(voters.terms))
                    rows.append((voters.votes(text, found), held, label))
                yield pd.DataFrame(rows, columns=["votes", "held", "toxic"])

    seen = stored(sample.mapInPandas(looked_up, "votes array<double>, held array<double>, toxic double"),
                  "toxicity-votes")
    labelled = F.concat("votes", F.array("toxic"))
    distinct = seen.groupBy(labelled.alias("votes")).count().orderBy("votes").collect()
    size = len(voters.lexicons) + len(_patterns(None))
    if not distinct:
        return ToxicityModel(voters, np.zeros(size), {}, -5.0)
    weights, offset = label_model(np.array([r[0] for r in distinct]),
                                  np.array([r[1] for r in distinct], float))
    odds = F.aggregate(F.zip_with(labelled, F.array(*[F.lit(float(w)) for w in weights]),
                                  lambda v, w: v * w), F.lit(offset), lambda a, b: a + b)
    posterior = 1 / (1 + F.exp(-odds))
    # A soft label is a row of each class, weighted by its probability.
    rows = seen.select(array_to_vector(F.concat("votes", "held")).alias("features"), F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), posterior.alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - posterior).alias("weight")))).alias("soft"))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=100, standardization=False).fit(
        rows.select("features", "soft.label", "soft.weight"))
    found = fitted.coefficients.toArray()
    return ToxicityModel(voters, found[:size], dict(zip(voters.terms, map(float, found[size:]), strict=True)),
                         float(fitted.intercept))


def toxicity(docs: DataFrame, labels: DataFrame, usable: Column,
             max_labelled: int = MAX_LABELLED) -> Column:
    """Toxicity of ``text`` from 0 to 1, as a column for ``docs``.

    Fits on at most ``max_labelled`` labelled documents for which ``usable``, a
    condition on ``doc_id``, holds.  Only the text is scored; null and empty texts
    are as good as never toxic.
    """
    model = fit(stored(labelled_sample(docs, labels, "toxic", usable, max_labelled), "toxicity-sample"))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()), dtype=float)

    return scored(F.col("text"))


def without_toxic(docs: DataFrame, labels: DataFrame, usable: Column, **options) -> DataFrame:
    """``docs`` without those that score as toxic, with the same columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return (docs.select(row, toxicity(docs, labels, usable, **options).alias("score"))
            .where(F.col("score") < TOXIC).select("row.*"))


def usable_for_fitting(doc_id: Column) -> Column:
    """Three quarters of all ids; the rest is held out."""
    return fold(doc_id, 4) != 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    usable = usable_for_fitting(F.col("doc_id"))
    score = toxicity(docs, read_table(spark, data_dir, "labels"), usable)
    return docs.select("doc_id", (~usable).alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= TOXIC, 1).otherwise(0))
