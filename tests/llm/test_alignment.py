"""Token alignment against brute force over whole texts."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starling.llm import alignment
from starling.session import read_table

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(parts):
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends[:-1]], ends, strict=True))


@pytest.fixture(scope="module")
def both():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=FILES[1])
    signs = alignment._byte_signs()
    names = {i: bytes(signs.get(c, 0) for c in t) for t, i in a.get_vocab().items()}

    def encode(text):
        """(ids, byte spans) of both, or None."""
        ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        pieces = [b.id_to_piece(i) for i in ids[1]]
        parts = [names[i] for i in ids[0]], [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            return None
        return [(i, spans(p)) for i, p in zip(ids, parts, strict=True)]

    return encode


def brute_force(encode, docs):
    found, held = {}, collections.Counter()
    for doc_id, text in docs:
        both = encode(text or "")
        if both is None:
            found[doc_id] = None
            continue
        (ids_a, at_a), (ids_b, at_b) = both
        links, j = [], 0
        for i, (start, end) in zip(ids_a, at_a, strict=True):
            while at_b[j][1] <= start:
                j += 1
            k = j
            while k < len(at_b) and at_b[k][0] < end:
                links.append((i, ids_b[k]))
                k += 1
        ends = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = ["|".join(",".join(str(i) for i, (_, e) in zip(ids, at, strict=True) if first < e <= last) for ids, at in both)
                  for first, last in zip([0, *ends], ends, strict=False)] if len(ids_a) < 3000 else None
        found[doc_id] = len(ids_a), len(ids_b), len(ends), links, groups
        held.update(set(links))
    best = collections.Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return {
        d: (0, 0, 0, 0, 0, 0, "") if r is None else (
            *r[:3], len(r[3]), sum(held[x] == best[x[0]] for x in r[3]), sum(held[x] for x in r[3]),
            r[4] and hashlib.sha256(";".join(r[4]).encode()).hexdigest())
        for d, r in found.items()
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_brute_force(spark, both, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = {r[0]: tuple(r)[1:8] for r in alignment.alignment_query(spark, tables).collect()}
    plain = brute_force(both, [(r.doc_id, r.text) for r in read_table(spark, tables, "documents").collect()])
    assert {d: r[:6] for d, r in found.items()} == {d: r[:6] for d, r in plain.items()}
    assert all(r[6] in (None, found[d][6]) for d, r in plain.items())


def test_white_space_signs_and_special_strings(spark, both):
    texts = [
        "a  b", " a", "a ", "a \n b\n\n  c\t d", "x  y", "x  y", "<|endoftext|> <s> </s> <0x41>", "▁a b", "a\x00b c", "日本語 テスト", "🙂 🙂🙂",
        "don't  stop", "é ﬁ", "\x1c a \x1f b", "", None,
    ]
    docs = list(enumerate(texts))
    aligned = alignment.aligned_documents(spark.createDataFrame(docs, "doc_id long, text string"), *FILES)
    aligned = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) for r in aligned.collect()}
    for doc_id, text in docs:
        known = both(text or "")
        if known is None:
            assert aligned[doc_id] == (0, 0, 0, 0, ""), text
            continue
        ids = [[int(i) for g in aligned[doc_id][4].split(";") for i in g.split("|")[side].split(",")] for side in (0, 1)]
        assert ids == [known[0][0], known[1][0]], text
    assert aligned[7] == aligned[14] == aligned[15] == (0, 0, 0, 0, "")


def test_odd_rows(spark, odd, empty):
    found = {r.doc_id: r for r in alignment.link_strengths(alignment.aligned_documents(odd, *FILES)).collect()}
    assert len(found) == 9
    assert found[1].n_links == found[2].n_links == found[1].count_sum == 0
    assert found[4].n_best == found[4].n_links == 1
    assert found[5].n_groups >= 200_000
    assert alignment.link_strengths(alignment.aligned_documents(empty, *FILES)).count() == 0


def test_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    for height, inner, width in ((5, 7, 4), (1, 1, 1), (6, 3, 9), (4, 5, 0)):
        dense = [(rng.random(shape) < 0.4).astype(np.int64) for shape in ((height, inner), (width, inner))]
        a, b = (alignment.incidence(*np.nonzero(d), *d.shape) for d in dense)
        product = a.times(b.transposed())
        full = np.zeros((height, width), np.int64)
        full[product.rows(), product.columns] = product.values
        assert (full == dense[0] @ dense[1].T).all()
