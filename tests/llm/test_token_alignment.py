"""Token alignment against a plain version that walks over the tokens one by one."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from fleetscope.llm.token_alignment import align_tokenizers, common_ends, merge_path_cuts

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def files():
    if not FOLDER:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return [open(os.path.join(FOLDER, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_tokens(files):
    """Functions from a text to its tokens (id, bytes), by the vocabularies' own libraries."""
    a = Tokenizer.from_str(files[0].decode())
    a.encode_special_tokens = True
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in kept)}
    assert set(letters) == set(pre_tokenizers.ByteLevel.alphabet())
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])

    def of_a(text):
        return [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]

    def of_b(text):
        return [(i, bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]

    return of_a, of_b


def plain_alignment(texts, files):
    of_a, of_b = plain_tokens(files)
    found = {}
    for doc, text in texts:
        data = b" " + (text or "").encode()
        sides = [of(text) if text else [] for of in (of_a, of_b)]
        if any(b"".join(t for _, t in side) != data for side in sides):
            sides = [[], []]
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in sides]
        links = [(i, j) for i, e in enumerate(ends[0]) for j in [ends[1].index(e) if e in ends[1] else None] if j is not None]
        groups, i0, j0 = [], 0, 0
        for i, j in links:
            groups.append(",".join(str(t) for t, _ in sides[0][i0 : i + 1]) + "|" + ",".join(str(t) for t, _ in sides[1][j0 : j + 1]))
            i0, j0 = i + 1, j + 1
        found[doc] = sides, [(sides[0][i][0], sides[1][j][0]) for i, j in links], ";".join(groups)
    counts = Counter(pair for _, links, _ in found.values() for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {
        doc: (len(a), len(b), len(links), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), text and hashlib.sha256(text.encode()).hexdigest())
        for doc, ((a, b), links, text) in found.items()
    }


TEXTS = [
    (1, "The quick brown fox, and the other fox."),
    (2, "The quick brown fox, and the other fox."),
    (3, None),
    (4, ""),
    (5, " "),
    (6, "naïve Straße 東京 \U0001f642 don't  stop\n\n\tnow 12345"),
    (7, "special <|endoftext|> and </s> <0x41> tokens"),
    (8, "a lower block ▁ that one side turns into a blank"),
    (9, "word " * 20_000 + "end"),  # longer than one piece of the merge
    (10, "a\x00b"),
]


def test_same_as_plain_walk(spark, files):
    docs = spark.createDataFrame([(d, t, 0) for d, t in TEXTS], "doc_id long, text string, n_a int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, *files).collect()}
    short = [x for x in TEXTS if x[0] != 9]
    long_text = dict(TEXTS)[9]
    of_a, of_b = plain_tokens(files)
    assert got[9][:2] == (len(of_a(long_text)), len(of_b(long_text)))
    assert align_tokenizers(docs.where("doc_id = 9"), *files).first().groups_sha256 == got[9][-1]
    alone = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs.where("doc_id <> 9"), *files).collect()}
    assert alone == plain_alignment(short, files)
    assert got[8] == got[3] == (0, 0, 0, 0, 0, 0, "")


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, *files).collect() == []


@pytest.mark.parametrize("steps", [1, 2, 7, 1000])
def test_pieces_find_all_common_ends(steps):
    rng = np.random.default_rng(steps)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        in_a, in_b = common_ends(a, b, steps)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a) & set(b))
        i, j = merge_path_cuts(a, b, steps)
        assert (np.diff(i) + np.diff(j) <= steps).all() and (i[-1], j[-1]) == (len(a), len(b))
