import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodgestar.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


def padding(length, window):
    return 0 if length & (length - 1) == 0 else window - length


@pytest.mark.parametrize("window, most_padding", [(2048, .015), (100, .08)])
def test_every_id_is_packed_once_and_little_is_padded(spark, monkeypatch, window, most_padding):
    monkeypatch.setattr(packing, "BUFFER_TOKENS", 5000)
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgéü中 ") for _ in range(rng.randint(1, 9)))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(1, 40))) + rng.choice([". ", "! ", "?\n", " "])
    texts = ["".join(sentence() for _ in range(rng.randint(1, 30))) for _ in range(300)]
    texts += [None, "", " ", "<|endoftext|>", " " * 30000 + "x", "\n" * 5000, "a" * 40000, "x y " * 40000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    rows = packing.pack_documents(docs.repartition(3), FOLDER, window=window).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert sorted(by_document) == list(range(len(texts)))
    for i, text in enumerate(texts):
        pieces = sorted(by_document[i], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces[:-1]]).tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    padded = total = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces[:-1]]).tolist()
        length = sum(r.length for r in pieces)
        assert length <= window
        padded, total = padded + padding(length, window), total + length
    assert padded < most_padding * total


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(0)
    for _ in range(200):
        window, n = 12, int(rng.integers(1, 60))
        penalty = rng.choice([-1, 0, 4, 32], n, p=[.3, .2, .3, .2])
        penalty[::6], penalty[-1] = 32, 0
        best = [0] + [10 ** 9] * n
        free = np.where((penalty < 0) & (np.arange(n) >= n - window), 32, penalty)
        for end in range(1, n + 1):
            if free[end - 1] >= 0:
                best[end] = min(best[begin] + padding(end - begin, window) for begin in range(max(0, end - window), end)) \
                    + free[end - 1] + packing.WINDOW_PENALTY
        cuts = packing.choose_cuts(penalty.copy(), window, last=True)
        cost = sum(padding(b - a, window) + free[b - 1] + packing.WINDOW_PENALTY for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == n and cost == best[n]


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id string, text string"), FOLDER).count() == 0
