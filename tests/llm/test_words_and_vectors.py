"""Spelling variants, whitening and token encoding against plain computations on made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm import spelling, tokens, whitening


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_bit_sliced_index_finds_all_near_words():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(0, 6))) for _ in range(400)})
    groups = np.array([rng.randint(0, 2) for _ in words])
    found = set(zip(*map(np.ndarray.tolist, spelling.near_pairs(words, groups)), strict=True))
    assert found == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words)
                     if groups[i] == groups[j] and one_letter_apart(a, b)}
    assert not len(spelling.near_pairs([], np.zeros(0, int))[0])


@pytest.mark.parametrize("group_letters", [1 << 16, 40])
def test_variants_follow_their_forms(spark, monkeypatch, group_letters):
    # Misspelt words made up for the test.
    monkeypatch.setattr(spelling, "GROUP_LETTERS", group_letters)
    counts = {"banana": 150, "bananas": 30, "banxnas": 6, "banána": 5, "orange": 7, "orangé": 7, "ornge": 90,
              "Orange": 3, "banan": 40, "cherry": 4, "aaaaaaa": 5, "aaaaaaaa": 25, "tomato": 5, "potato": 5}
    texts = [(f"{w}, 1{w}\n", "x") for w, n in counts.items() for _ in range(n // 2)]
    texts += [(w, "x") for w, n in counts.items() if n % 2] + [(None, None), ("", "x"), ("÷×÷ 12", "x")]
    docs = spark.createDataFrame(texts, "text string, word string").repartition(3)
    rows = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    # form, root, n, n_near, form_n
    assert rows == {
        "banana": (None, "banana", 150, 2, None), "bananas": ("banana", "banana", 30, 2, 150),
        "banxnas": ("bananas", "banana", 6, 1, 30), "banána": ("banana", "banana", 5, 1, 150),
        "orange": (None, "orange", 10, 1, None), "orangé": (None, "orangé", 7, 1, None),
        "aaaaaaa": ("aaaaaaaa", "aaaaaaaa", 5, 1, 25), "aaaaaaaa": (None, "aaaaaaaa", 25, 1, None),
        "tomato": (None, "tomato", 5, 0, None), "potato": (None, "potato", 5, 0, None)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_rank_one_updates_give_the_spectrum_of_the_sum():
    rng = np.random.default_rng(2)
    for _ in range(20):
        values, vectors, total = np.zeros(8), np.eye(8), np.zeros((8, 8))
        added = rng.normal(size=(20, 8)) * 10.0 ** rng.integers(-6, 3, (20, 1))
        for row in [*added, added[0], np.eye(8)[3], np.zeros(8), np.eye(8)[3]]:
            values, vectors = whitening.rank_one_update(values, vectors, row)
            total += np.outer(row, row)
        scale = np.abs(total).max()
        assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-12
        assert np.abs(vectors * values @ vectors.T - total).max() < 1e-12 * scale
        assert (np.diff(values) >= 0).all()


def test_whitened_vectors_match_a_direct_solution(spark):
    rng = np.random.default_rng(3)
    # One direction has no variance, and all entries lie far from zero.
    exact = np.floor(rng.normal(size=(500, 5)) @ np.diag([90, 60, 40, 20, 0])).astype(int) + 10**9
    rows = [(i, v.tolist()) for i, v in enumerate(exact)] + [(0, exact[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>").repartition(7)
    fitted = whitening.fit(vectors, most=3)
    assert fitted.n == 501 and len(fitted.variances) == 3 and whitening.fit(vectors).components.shape == (5, 4)
    centred = np.array([r[1] for r in rows]) - 10**9
    centred = centred - centred.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 501)
    want = (centred @ directions / np.sqrt(np.maximum(values, 1e-9)))[:, :-4:-1]
    found = dict(vectors.select("vec_id", whitening.whitened("embedding", fitted)).collect())
    found = np.array([found[r[0]] for r in rows])
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert fitted.variances == pytest.approx(values[:-4:-1], rel=1e-12)
    assert fitted.total_variance == pytest.approx(values.sum(), rel=1e-12)
    assert whitening.identity_error(vectors, fitted) < 1e-12


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, [1.0, 2.0]), (6, [1.0, 2.0])]
    vectors = whitening.complete(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert [r["vec_id"] for r in vectors.collect()] == [6, 6]
    for table in (vectors, vectors.limit(0)):
        fitted = whitening.fit(table)
        assert len(fitted.variances) == 0 and whitening.identity_error(table, fitted) == 0
        assert all(r[0] == [] for r in table.select(whitening.whitened("embedding", fitted)).collect())
    with pytest.raises(ValueError):
        whitening.fit(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>"))


ODD = [None, "", " \t\n", "it's  12 o'clock x", "<|endoftext|>", "Éa ß \u0000 \U0001F600 \r\n\r\n ", "a" * 70000,
       "no one's  here \x1c 7, " * 9000, "\n" * 5000]


def test_token_ids_are_those_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(tokens, "PIECE", 50)
    ranks = tokens.rank_bytes(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tokens.encoding(ranks)
    for text in filter(None, ODD):
        parts = list(tokens.pieces(text))
        assert "".join(parts) == text
        assert [i for p in parts for i in plain.encode_ordinary(p)] == plain.encode_ordinary(text)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD)], "doc_id long, text string, ids int")
    rows = (docs.select("doc_id", tokens.token_ids("text", ranks).alias("t"))
            .select("doc_id", "t", tokens.token_bytes("t", ranks).alias("b"), tokens.packed("t").alias("p")).collect())
    assert len(rows) == len(ODD)
    for r in rows:
        text = ODD[r["doc_id"]] or ""
        assert r["t"] == plain.encode_ordinary(text) and bytes(r["b"]) == text.encode()
        assert np.frombuffer(bytes(r["p"]), "<u4").tolist() == r["t"]
    unknown = docs.select(F.lit(None).cast("array<int>").alias("t")).select(tokens.token_bytes("t", ranks))
    assert {bytes(r[0]) for r in unknown.collect()} == {b""}


def test_documents_round_trip_through_tokens(spark, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = tokens.document_tokens(spark, str(tmp_path))
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    assert sorted(rows.select("doc_id", "decoded_sha256").collect()) == sorted(digests.collect())
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert tokens.document_tokens(spark, f"{tmp_path}/none").count() == 0
