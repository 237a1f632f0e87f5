"""Vector search, text search and token alignment against plain restatements."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bucketry.llm import alignment, text_search, vector_search
from bucketry.llm.ranking import NO_LIMIT, Leaders

VECTORS = "vec_id bigint, embedding array<float>, rank string, score string"


def _best_partners(vectors: dict, k: int) -> list[tuple]:
    points = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    found = []
    for i in sorted(points):
        if i % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(points[i], p)), j) for j, p in points.items() if j != i)
            found += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_nearest_vectors(spark, shard_rows):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=6).tolist() for i in range(300)}
    vectors |= {i: [1.5, 0.0, -2.25, 0.5, 1.0, 1.0] for i in range(300, 420)}  # equal vectors: ties
    vectors |= {420: [900_000.0] * 6, 425: [-900_000.5] * 6}  # scores near 2^54, beyond exact doubles
    rows = [(i, v, "x", "y") for i, v in vectors.items()]
    rows += rows[:7] + [(500, None, "x", "y"), (505, [1.0, None], "x", "y"), (510, [float("nan")] * 6, "x", "y"),
                        (515, [float("inf")] * 6, "x", "y"), (520, [2.0**30] * 6, "x", "y"), (None, [1.0] * 6, "x", "y")]
    table = spark.createDataFrame(rows, VECTORS)
    got = vector_search.nearest(table, F.col("vec_id") % 5 == 0, k=7, shard_rows=shard_rows)
    assert sorted(map(tuple, got.collect())) == _best_partners(vectors, 7)


def test_few_or_no_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, VECTORS)
    every = F.col("vec_id") % 1 == 0
    assert vector_search.nearest(table([]), every).collect() == []
    assert vector_search.nearest(table([(0, [1.0], "", "")]), every).collect() == []
    got = vector_search.nearest(table([(0, [1.0], "", ""), (1, [2.0, 9.0], "", ""), (2, [], "", "")]), every)
    assert sorted(map(tuple, got.collect())) == [
        (0, 1, 1, 64 * 128), (0, 2, 2, 0), (1, 1, 0, 64 * 128), (1, 2, 2, 0), (2, 1, 0, 0), (2, 2, 1, 0)]


def test_leaders_keep_the_smaller_id_at_equal_scores():
    leaders = Leaders(2, *[np.array([x]) for x in NO_LIMIT])
    leaders.offer(np.array([0]), np.array([[5, 5, 4]]), np.array([9, 3, 1]))
    leaders.offer(np.array([0]), np.array([[5, 4]]), np.array([7, 0]))
    assert [x.tolist() for x in leaders.found()] == [[0, 0], [3, 7], [5, 5]]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _ranked(docs, items, k):
    counted = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    found = []
    for item, terms in sorted(items.items()):
        scores = []
        for i, counts in counted:
            size, score = sum(counts.values()), 0
            for t in terms:
                holding = sum(t in c for _, c in counted)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 20 * (50 + 50 * size * n_docs // total)))
            scores += [(-score, i)] if score else []
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_text_search(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = ["The", "the", "CAFÉ", "café", "Éa", "x1", "1", "naïve", "zebra", "İ", "a_b", "one-two", "\x00q", "日本"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 30)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "--- !!"), (203, "zebra " * 50_000), docs[3], docs[3]]
    items = [(1, "Zebra the THE"), (2, "café, x1; naïve"), (3, None), (4, "..."), (5, "absent"), (6, "a b q 日本"),
             (2, "one"), (None, "zebra")]
    # Small tiles and blocks, so that several of each are needed.
    for name, value in {"WIDTH": 3, "DOCS": 16, "TERMS": 6}.items():
        monkeypatch.setattr(text_search, name, value)
    got = text_search.search(spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, rank int"),
                             spark.createDataFrame([(*i, 0) for i in items], "item_id bigint, text string, n int"), k=9)
    wanted = {i: {t for j, text in items if j == i for t in _terms(text)} for i in (1, 2, 3, 4, 5, 6)}
    assert sorted(map(tuple, got.collect())) == _ranked(docs, wanted, 9)


def test_text_search_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert text_search.search(docs, items).collect() == []
    assert text_search.search(items.toDF("doc_id", "text"), items.where("item_id = 0")).collect() == []


@pytest.mark.parametrize("step", [1, 2, 3, 7, 1000])
def test_merge_pieces_find_every_shared_end(step):
    rng = np.random.default_rng(step)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in "ab")
        in_a, in_b = alignment.shared_ends(a, b, step)
        both = sorted(set(a.tolist()) & set(b.tolist()))
        assert a[in_a].tolist() == both and b[in_b].tolist() == both
        i, j = alignment.cuts(a, b, step)
        assert (np.diff(i + j) <= step + 1).all()  # pieces of equal work, but for one moved end


PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _aligned(docs) -> list[tuple]:
    """Token by token, with the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    rows, linked = [], Counter()
    for doc_id, text in docs:
        a, b = (first.encode(" " + text, add_special_tokens=False), second.encode(text)) if text else (None, [])
        pieces = [second.id_to_piece(i) for i in b]
        whole = b"".join(bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in zip(b, pieces))
        if not text or whole != (" " + text).encode():
            rows.append((doc_id, [], [], [], []))
            continue
        ends = {0: [], 1: []}
        for kind, lengths in enumerate([[len(first.id_to_token(i)) for i in a.ids],  # one character per byte
                                        [1 if second.is_byte(i) else len(p.replace("▁", " ").encode())
                                         for i, p in zip(b, pieces)]]):
            ends[kind] = np.cumsum(lengths).tolist()
        groups, links, x, y = [], [], 0, 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a.ids[x:i])) + "|" + ",".join(map(str, b[y:j])))
            links.append((a.ids[i - 1], b[j - 1]))
            x, y = i, j
        linked.update(links)
        rows.append((doc_id, a.ids, b, groups, links))
    top = {b: max(n for (_, other), n in linked.items() if other == b) for _, b in linked}
    return sorted((doc_id, len(a), len(b), len(groups), len(links), sum(linked[x] == top[x[1]] for x in links),
                   sum(linked[x] for x in links),
                   hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                  for doc_id, a, b, groups, links in rows)


@pytest.mark.parametrize("frequent", [3, 1 << 18])
def test_aligned_tokens(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)  # with 3, most pairs count as rare
    texts = [None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "  two  spaces \n\n\ttabs ",
             "Überraschung naïve 日本語 🙂 \x00\x07", "a▁b", "<s> <|endoftext|> </s> <unk>", "ﬁ ① don't 12345",
             "x" * 3000, "never ending words " * 400]
    docs = list(enumerate(texts)) + [(4, texts[4])]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, row int, pairs int")
    got = alignment.align_tokenizers(table, *PATHS)
    assert sorted(map(tuple, got.collect())) == _aligned(docs)
    assert alignment.align_tokenizers(table.where("doc_id < 0"), *PATHS).collect() == []
