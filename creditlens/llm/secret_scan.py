"""Find credentials in documents with the help of a trigram index.

Each rule's regular expression is turned into the trigrams that any match must
contain, as a choice of conjunctions.  An inverted index lists the documents
that hold each of these trigrams; intersecting its postings gives the candidates
of each rule, and only those are searched.  A rule without mandatory trigrams,
such as a run of hex digits, searches every document.  Everything is built from
DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import stored
from creditlens.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Matches are taken from left to right without overlap; those that are too
    short are dropped afterwards.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)""", group=2, least=12),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]+", least=16),
    # Public formats of keys and tokens.
    SecretRule("pem", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
)
BASE_KINDS = ("assign", "access", "hex")
#: Characters in a set, or strings of a choice, beyond which a part counts as unknown text.
MOST_CHOICES = 16


def _literals(parsed) -> list[frozenset[str] | None]:
    """What a parsed expression must contain in turn: a choice of strings, or None for any text."""
    parts: list[frozenset[str] | None] = []
    for operation, value in parsed:
        name = str(operation)
        if name == "LITERAL":
            parts.append(frozenset([chr(value).lower()]))
        elif name == "SUBPATTERN":
            parts.extend(_literals(value[3]))
        elif name == "BRANCH":
            options = [_joined(_literals(branch)) for branch in value[1]]
            whole = all(len(option) == 1 and option[0] for option in options)
            parts.append(frozenset().union(*[o[0] for o in options]) if whole else None)
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            parts.append(frozenset(chr(code).lower() for _, code in value))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = _joined(_literals(value[2]))
            parts.append(inner[0] | {""} if len(inner) == 1 and inner[0] else None)
        else:
            parts.append(None)
    return parts


def _joined(parts: list[frozenset[str] | None]) -> list[frozenset[str] | None]:
    """Join neighbouring choices into choices of longer strings while they stay few."""
    out: list[frozenset[str] | None] = []
    for part in parts:
        if out and out[-1] and part and len(out[-1]) * len(part) <= MOST_CHOICES:
            out[-1] = frozenset(a + b for a, b in product(out[-1], part))
        else:
            out.append(part)
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Trigrams of the lower-cased text that a match of ``pattern`` needs.

    Any match contains all trigrams of at least one of the returned sets.  An
    empty list means that nothing is certain, so every text must be searched.
    """
    parsed = re._parser.parse(pattern)
    best: list[frozenset[str]] = []
    for choice in _joined(_literals(parsed)):
        if choice and min(map(len, choice)) >= 3:
            sets = sorted({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in choice}, key=sorted)
            if not best or min(map(len, sets)) > min(map(len, best)):
                best = sets
    return best


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (``trigram``, ``doc_id``) of the given trigrams over lower-cased texts."""
    text = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[
        F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in sorted(trigrams)]))
    return text.select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Documents that hold all trigrams one of a rule's sets asks for: ``doc_id``, ``kinds``."""
    asked = [(rule.kind, number, trigram, len(needed)) for rule in rules
             for number, needed in enumerate(trigram_query(rule.pattern)) for trigram in needed]
    wanted = index.sparkSession.createDataFrame(
        asked, "kind string, choice int, trigram string, needed int")
    return (index.join(F.broadcast(wanted), "trigram")
            .groupBy("doc_id", "kind", "choice", "needed")
            .agg(F.count_distinct("trigram").alias("held")).where("held = needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Array of (start, order, kind, end) of a rule's matches, in code points, end exclusive."""
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    kind = "array<struct<start:int,order:int,kind:string,end:int>>"
    none = F.array().cast(kind)

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["between"])
        end = begin + F.length(match["whole"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"),
                        F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(match["judged"]) >= rule.least,
                      F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    def moved(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), span["order"].alias("order"), span["kind"].alias("kind"),
                        (span["end"] + by).alias("end"))

    def joined(state: Column, part: Column) -> Column:
        spans = F.transform(part["spans"], lambda span: moved(span, state["at"]))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["spans"], F.array(spans)).alias("spans"))

    def located(found: Column) -> Column:
        # Each step copies the spans before it, so a fold over all matches would take quadratic
        # time.  Slices are folded apart, and as many slices as each has matches are joined.
        size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(found))).cast("int"))
        last = F.greatest(F.lit(0), F.floor((F.size(found) - 1) / size).cast("int"))
        empty = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        parts = F.transform(F.sequence(F.lit(0), last),
                            lambda i: F.aggregate(F.slice(found, i * size + 1, size), empty, step))
        nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("spans"))
        return F.aggregate(parts, nothing, joined, lambda state: F.flatten(state["spans"]))

    # The text after the last match has no match beside it.
    matches = F.filter(F.arrays_zip(between.alias("between"), whole.alias("whole"),
                                    judged.alias("judged")), lambda m: m["whole"].isNotNull())
    # Within a function of an array's entry, the matches are found once and not at each use.
    return F.transform(F.array(matches), located)[0]


def scan(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``found`` to ``doc_id`` and ``text``: all secrets as (start, order, kind, end).

    Spans are ordered by start, then by the order of ``rules``.  A null text
    counts as empty.  Repeated rows keep their row each; a document without an id
    can't be in the index and is searched for every rule.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    trigrams = {t for r in indexed for needed in trigram_query(r.pattern) for t in needed}
    hits = stored(candidates(trigram_index(docs, trigrams), indexed), "secret-candidates")
    joined = docs.join(hits, "doc_id", "left")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    found = []
    for order, rule in enumerate(rules):
        search = F.rlike("text", F.lit(_probe(rule)))
        if rule in indexed:
            search = (F.col("doc_id").isNull() | F.array_contains("kinds", rule.kind)) & search
        found.append(F.when(search, _spans(F.col("text"), rule, order)).otherwise(none))
    return joined.select("doc_id", "text", F.array_sort(F.concat(*found)).alias("found"))


def _probe(rule: SecretRule) -> str:
    """An expression that matches wherever the rule finds a long enough match, and seldom else."""
    head, last_set = re.fullmatch(r"(\w*)(\[[^]]+\])\+", rule.pattern).groups() if (
        not rule.group and rule.least > 1) else (rule.pattern, "")
    return f"{head}{last_set}{{{rule.least - len(head)},}}" if last_set else head


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, as spans in code points.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (a digest of the spans of these three kinds) and ``spans``
    (all spans, as ``kind:start:end`` joined by commas).
    """
    found = scan(read_table(spark, data_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))
