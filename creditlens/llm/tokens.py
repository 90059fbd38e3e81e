"""Encode texts as ids of a byte-level BPE vocabulary, and decode ids to the exact bytes.

The tiktoken library does the encoding, with ranks from a local file.  Long texts are
cut where no match of the split pattern can reach across, so their ids are those of the
whole text while only a piece is encoded at once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources.tables import read_table

#: What the vocabulary's texts were split by; each match is encoded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match of ``SPLIT`` has white space at its start or throughout, so none holds this place.
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
#: Characters after which a long text is cut at the next boundary.
PIECE = 1 << 18


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """Encoding of a rank file's content: lines of a token in base 64 and its id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Parts of a text that can be encoded apart; those without a boundary stay whole."""
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def rank_bytes(rank_file: str | None = None) -> bytes:
    """Content of a rank file, which travels to the executors with the functions below.

    Without a path this is ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_ids(text: str | Column, ranks: bytes) -> Column:
    """Token ids of a text, as ``array<int>``; null and empty texts have none.

    Special tokens are ordinary text.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        known = encoding(ranks)
        found = [np.fromiter(chain.from_iterable(map(known.encode_ordinary, pieces(t.as_py() or ""))), np.int32)
                 for t in texts]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32),
                                        np.concatenate(found) if found else np.zeros(0, np.int32))

    # Or else Spark encodes anew for each use of the column.
    return encoded.asNondeterministic()(text)


def _each(ids: str | Column, made: Callable[[np.ndarray], bytes]) -> Column:
    """Bytes made from each list of ids; null counts as an empty list."""
    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        numbers, ends = lists.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))
        return pa.array([made(numbers[start:end]) for start, end in zip([0, *ends[:-1]], ends, strict=True)],
                        pa.binary())

    return bytes_of(ids)


def token_bytes(ids: str | Column, ranks: bytes) -> Column:
    """Exact bytes that token ids stand for."""
    return _each(ids, lambda numbers: encoding(ranks).decode_bytes(numbers.tolist()))


def packed(ids: str | Column) -> Column:
    """Token ids as little-endian 32-bit numbers, the form in which training jobs map them into memory."""
    return _each(ids, lambda numbers: numbers.astype("<u4").tobytes())


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its packed ids and of the bytes they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, one row per row of
    ``documents``; the last is the digest of the text itself.  Null texts count as
    empty; an empty table gives an empty result.
    """
    ranks = rank_bytes(rank_file)
    encoded = read_table(spark, data_dir, "documents").select("doc_id", token_ids("text", ranks).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(packed("ids"), 256).alias("ids_sha256"),
                          F.sha2(token_bytes("ids", ranks), 256).alias("decoded_sha256"))
