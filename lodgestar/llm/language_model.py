"""Score texts with a word n-gram model learned from the whole corpus.

Documents are dealt to blocks. Each block lists its distinct words and word
pairs with their counts in training documents; shards by hash add the counts of
all blocks and send each block the totals of what it asked for. A block then
holds every count its texts need, builds a trie of smoothed probabilities from
them and scores its documents. No task ever needs the whole model.

A text is its lower-cased words and one end mark. The probability of a word w
after v is PAIR_SHARE * c(vw) / c(v) + (1 - PAIR_SHARE) * p(w), p(w) being its
share of all training words with one added to every count; after a word never
seen it is p(w). The first word follows an end mark.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm import bytetext
from lodgestar.llm.ngram_trie import Trie

BLOCK_BYTES = 16 << 20
PAIR_SHARE = 0.1  # small, so that a text of new word pairs loses little against single words
END = np.uint64(0x5851F42D4C957F2D)
PAIR_BYTES = 5  # of a pair's hash; inside a shard that tells pairs apart


@dataclass
class Block:
    """The tokens of some texts as numbers of distinct words and distinct pairs, each sorted by hash."""

    text: np.ndarray
    word: np.ndarray
    words: np.ndarray
    pair: np.ndarray
    pairs: np.ndarray
    context_of: np.ndarray  # for each pair, its two words
    follower_of: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Block:
        numbers, hashes = [], []
        for first, _, part in bytetext.Texts.of(texts).slices():
            words = part.words(bytetext.SPACE_DELIMITED)
            ends = np.arange(len(part))
            order = np.argsort(np.concatenate([words.text, ends]), kind="stable")  # the end follows a text's words
            numbers.append(first + np.concatenate([words.text, ends])[order])
            hashes.append(np.concatenate([words.hashes(lower=True), np.full(len(part), END)])[order])
        text, hashes = np.concatenate(numbers), np.concatenate(hashes)
        before = np.append(END, hashes[:-1])  # the token before a text's first is the end mark of the text before
        words, word = np.unique(hashes, return_inverse=True)
        pairs, at, pair = np.unique(bytetext.mix(before * np.uint64(0x9E3779B97F4A7C15) + hashes),
                                    return_index=True, return_inverse=True)
        return cls(text, word, words, pair, pairs, np.append(word[np.searchsorted(words, END)], word[:-1])[at], word[at])


def _cuts(hashes: np.ndarray, shards: int) -> np.ndarray:
    limits = np.array([s * (1 << 64) // shards for s in range(shards)], np.uint64)
    return np.append(np.searchsorted(hashes, limits), len(hashes))


def _pack(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.astype(np.int64).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.int64)


def _ask(shards: int):
    """What a block holds, for each shard: distinct words and pairs, and their counts in training texts."""
    def run(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("_row", kind="stable")
        block = Block.of(docs["text"].tolist())
        learn = docs["train"].to_numpy()[block.text]
        word_counts = np.bincount(block.word[learn], minlength=len(block.words))
        pair_counts = np.bincount(block.pair[learn], minlength=len(block.pairs))
        short = block.pairs.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES]
        rows = []
        for shard, (a, b, c, d) in enumerate(zip(*(x for cuts in (_cuts(block.words, shards), _cuts(block.pairs, shards))
                                                   for x in (cuts[:-1].tolist(), cuts[1:].tolist())))):
            if a < b or c < d:
                rows.append((docs["block"].iloc[0], shard, block.words[a:b].tobytes(), _pack(word_counts[a:b]),
                             short[c:d].tobytes(), _pack(pair_counts[c:d])))
        return pd.DataFrame(rows, columns=["block", "shard", "words", "word_counts", "pairs", "pair_counts"])
    return run


ASKED = "block bigint, shard bigint, words binary, word_counts binary, pairs binary, pair_counts binary"
ANSWERED = "block bigint, shard bigint, vocabulary bigint, word_counts binary, pair_counts binary"


def _totals(keys: list[np.ndarray], counts: list[bytes]) -> tuple[int, list[bytes]]:
    """Distinct keys that were counted at all, and each list's counts added up over all lists."""
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(known), np.int64)
    np.add.at(total, place, np.concatenate([_unpack(x) for x in counts]))
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return int((total > 0).sum()), [_pack(total[x]) for x in np.split(place, cuts)]


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Corpus-wide counts in the order of each block's lists."""
    vocabulary, words = _totals([np.frombuffer(x, np.uint64) for x in asked["words"]], asked["word_counts"])
    pairs = []
    for x in asked["pairs"]:
        full = np.zeros((len(x) // PAIR_BYTES, 8), np.uint8)
        full[:, :PAIR_BYTES] = np.frombuffer(x, np.uint8).reshape(-1, PAIR_BYTES)
        pairs.append(full.view("<u8").ravel())
    _, pairs = _totals(pairs, asked["pair_counts"])
    return pd.DataFrame({"block": asked["block"], "shard": asked["shard"], "vocabulary": vocabulary,
                         "word_counts": words, "pair_counts": pairs})


def _score(docs: pd.DataFrame, answers: pd.DataFrame, train_tokens: int) -> pd.DataFrame:
    docs = docs.sort_values("_row", kind="stable")
    answers = answers.sort_values("shard")
    block = Block.of(docs["text"].tolist())
    words = np.concatenate([_unpack(x) for x in answers["word_counts"]])
    pairs = np.concatenate([_unpack(x) for x in answers["pair_counts"]])
    single = (words + 1) / (train_tokens + int(answers["all_words"].iloc[0]) + 1)
    context, follower = block.context_of, block.follower_of
    known = np.flatnonzero(pairs)
    smoothed = np.log10(PAIR_SHARE * pairs[known] / words[context[known]]
                        + (1 - PAIR_SHARE) * single[follower[known]])
    trie = Trie(len(words), context[known], follower[known], smoothed)
    of_pair = trie.log_probability(context, follower)
    of_pair = np.where(np.isnan(of_pair), np.log10(np.where(words[context] > 0, 1 - PAIR_SHARE, 1) * single[follower]),
                       of_pair)
    n = len(docs)
    return pd.DataFrame({
        "doc_id": docs["doc_id"], "held_out": ~docs["train"], "n_tokens": np.bincount(block.text, minlength=n),
        "n_known": np.bincount(block.text[words[block.word] > 0], minlength=n), "train_tokens": train_tokens,
        "base_score": np.bincount(block.text, weights=np.log10(single)[block.word], minlength=n),
        "score": np.bincount(block.text, weights=of_pair[block.pair], minlength=n)})


def score_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: held_out, n_tokens, n_known, train_tokens, base_score (single words) and score (after a word).

    ``docs`` has doc_id, text and train (learn from this row). Scores are log10 probabilities of the whole text. A
    null text is an end mark alone. Repeated rows are scored and counted each.
    """
    docs = docs.select("doc_id", "text", "train", F.xxhash64("doc_id", "text").alias("_row"))
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1
    size, train_tokens = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))),
                                  F.sum(F.when(F.col("train"), tokens))).first()
    train_tokens = train_tokens or 0
    blocks = math.ceil((size or 0) / block_bytes) or 1
    docs = docs.withColumn("block", F.pmod("_row", F.lit(blocks)))
    answers = docs.groupBy("block").applyInPandas(_ask(blocks), ASKED).groupBy("shard").applyInPandas(_answer, ANSWERED)
    all_words = answers.groupBy("shard").agg(F.max("vocabulary").alias("n")).agg(F.sum("n").alias("all_words"))
    answers = answers.crossJoin(F.broadcast(all_words))  # one row
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.groupBy("block").cogroup(answers.groupBy(F.col("block").alias("block"))).applyInPandas(
        lambda left, right: _score(left, right, train_tokens),
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double")
