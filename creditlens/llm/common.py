"""Helpers the text operators share."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.sources.tables import job_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage, survives lost executors, and tells Spark how large
    the table is: a later join broadcasts it only if it is small, and can
    split hot keys if it is not.
    """
    path = job_output_dir(df.sparkSession, f"text/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the map that ``may_be_among`` broadcasts: 4 MB.
SIEVE_BITS = 1 << 25


def may_be_among(column: str, keys: DataFrame) -> Column:
    """Whether a long column may hold one of ``keys`` (one column of the same name).

    True for every key, and for other values about as often as keys fill a bitmap of
    fixed size, which is all that is broadcast.  A join after this filter is exact
    and need not move the rows that it would drop.  Null is never among the keys.
    """
    def place(key: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast("long")), F.lit(SIEVE_BITS)) + 1

    at = place(F.col(column))
    maps = (keys.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(at))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at))).collect())
    bits = np.zeros((SIEVE_BITS >> 15, 1 << 12), np.uint8)
    for number, held in maps:
        bits[number - 1] = np.frombuffer(held, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def held_at(places: pd.Series) -> pd.Series:
        places = places.to_numpy() - 1
        return pd.Series(shared.value[places >> 3] >> (places & 7) & 1 == 1)

    return F.col(column).isNotNull() & held_at(place(F.col(column)))


#: Letters A-Z in lower case, digits and everything beyond ASCII stand; the rest parts words.
NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else
               b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
               for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, without ASCII capitals and punctuation; a null text has none."""
    return text.encode("utf-8", "surrogatepass").translate(NORMAL).split() if text else []


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from its id alone: crc32 of the id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    max_rows: int, columns: Sequence[str] = ("text",)) -> DataFrame:
    """At most ``max_rows`` labelled documents to fit a classifier on.

    ``usable`` is a condition on ``doc_id``.  Documents are taken in the order
    of a hash of their id, so the same ones come back every time.  Ids with
    contradicting labels count as 1.  Returns ``columns`` and ``label`` (0.0 or
    1.0).  Only the bounded list of ids is broadcast; texts are not shuffled.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & usable)
              .groupBy("doc_id").agg(F.max(F.col(label)).cast("double").alias("__label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.select("doc_id", *columns).join(F.broadcast(chosen), "doc_id")
            .select(*columns, F.col("__label").alias(label)))
