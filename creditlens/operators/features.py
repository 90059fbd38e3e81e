"""Model features: category indexing by frequency, one-hot vectors, the
39-value feature vector and the reproducible hash split.

Category encoders are Spark ML estimators fitted once over all five columns
(one pass, labels on the driver: category columns are low-cardinality).
Indexes are fed to the models as plain numbers: their ML attributes are
dropped so the trees treat them as ordered values, as the original
pipeline's refill did, instead of as categories limited by ``maxBins``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.schema import CATEGORY_COLUMNS, LABEL, MODEL_INPUTS, NON_FEATURE_COLUMNS


def index_col(c: str) -> str:
    return f"{c}_class"


def filled_categories(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Category columns with NULL read as ``'-1'``."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("-1")) for c in cols})


def category_levels(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``column_name, value, count, index`` for every category value present.

    The index orders a column's values by count descending, then value
    ascending in code-point order, from 0 — the order a frequency-ordered
    string indexer assigns.  The window runs over one row per distinct value.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.coalesce(F.col(c), F.lit("-1")).alias("value"))
                                for c in cols]))
    counts = (df.select(pairs.alias("p")).select("p.*")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("double"))


def fit_indexer(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS,
                handle_invalid: str = "keep") -> StringIndexerModel:
    """One frequency-ordered ``StringIndexer`` over all category columns.

    ``handle_invalid='keep'`` gives a value unseen in ``df`` one extra index.
    """
    cols = list(cols)
    indexer = StringIndexer(inputCols=cols, outputCols=[index_col(c) for c in cols],
                            stringOrderType="frequencyDesc", handleInvalid=handle_invalid)
    return indexer.fit(filled_categories(df, cols))


def index_categories(df: DataFrame, model: StringIndexerModel,
                     cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Add ``<col>_class`` indexes as plain doubles (encoder metadata dropped)."""
    out = model.transform(filled_categories(df, cols))
    return out.withColumns({index_col(c): F.col(index_col(c)).cast("double") for c in cols})


def one_hot_arrays(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``loan_id`` and a full-width one-hot array per category column (no level dropped)."""
    cols = list(cols)
    indexed = fit_indexer(df, cols, handle_invalid="error").transform(filled_categories(df, cols))
    enc = OneHotEncoder(inputCols=[index_col(c) for c in cols],
                        outputCols=[f"{c}_onehot" for c in cols], dropLast=False)
    encoded = enc.fit(indexed).transform(indexed)
    return encoded.select("loan_id", *[vector_to_array(f"{c}_onehot").alias(f"{c}_onehot")
                                       for c in cols])


FEATURE_COLUMNS: list[str] = [*MODEL_INPUTS, *[index_col(c) for c in CATEGORY_COLUMNS]]


def feature_array(cols: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """The model inputs as one ``array<double>`` in model order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def assembler(cols: Sequence[str] = FEATURE_COLUMNS, out: str = "features") -> VectorAssembler:
    """Packs the 39 model columns into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep")


def split_u(key: Column, seed: int = 42) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned 32-bit integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_train(key: Column, train_fraction: float = 0.8, seed: int = 42) -> Column:
    """Training rows: ``u / 2^32 < train_fraction``; depends on the key alone."""
    return (split_u(key, seed) / F.lit(4294967296.0)) < F.lit(train_fraction)


def feature_columns(df: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS,
                    label: str = LABEL) -> list[str]:
    """Model input columns of ``df``: everything except identifiers, raw categories,
    one-hot vectors and the label, in table order."""
    dropped = set(exclude) | {label}
    return [c for c in df.columns if c not in dropped and not c.endswith("_onehot")]


def split(df: DataFrame, key: str = "loan_id", train_fraction: float = 0.8,
          seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, test) by a hash of ``key``: unchanged by partitioning, order or other rows."""
    flag = is_train(F.col(key), train_fraction, seed)
    return df.where(flag), df.where(~flag)
