"""Pack documents into training sequences of a fixed length with little padding, keeping their order.

Each task turns its documents into one stream of tokens and cuts it into windows.
Where to cut is chosen for many windows at once by dynamic programming: a window
costs its padding, and a penalty for what its end cuts through (nothing at the end
of a document, little at the end of a sentence, more inside one). A queue with
rising costs keeps the best begin for each end at hand, so the time grows with
the number of places to cut at, whatever the length of a window.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WINDOW_PENALTY, SENTENCE_PENALTY, INSIDE_PENALTY = 64, 4, 32  # in tokens of padding
STRIDE = 64  # between places to cut at inside a sentence
BUFFER_TOKENS = 1 << 18
PIECE_ROWS = 5000

# How the byte-level vocabulary splits text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{2000}")


class Encoder:
    """Token ids of whole texts, and which ids end a sentence or begin after a blank.

    The same vocabulary is read by two libraries, whose ids are equal: the faster one can't take very long runs of
    blanks, which go to the other.
    """

    def __init__(self, ranks: bytes, model: bytes):
        tokens = dict(line.split() for line in ranks.splitlines())
        tokens = {base64.b64decode(token): int(rank) for token, rank in tokens.items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.patient = Tokenizer.from_str(model.decode())
        self.patient.encode_special_tokens = True  # in a text they are ordinary text
        size = max(tokens.values()) + 2
        self.ends, self.begins = np.zeros(size, bool), np.zeros(size, bool)
        for token, rank in tokens.items():
            self.ends[rank] = token[-1:] in b".!?\n"
            self.begins[rank] = token[:1] in b" \n"

    def ids(self, text: str) -> np.ndarray:
        if LONG_BLANK.search(text):
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)


@cache
def _encoder(ranks: bytes, model: bytes) -> Encoder:
    return Encoder(ranks, model)


def cut_penalties(encoder: Encoder, ids: np.ndarray) -> np.ndarray:
    """What a cut after each token of a document costs; -1 where there is no place to cut at."""
    penalty = np.full(len(ids), -1, np.int64)
    penalty[STRIDE - 1::STRIDE] = INSIDE_PENALTY
    penalty[:-1][encoder.ends[ids[:-1]] & encoder.begins[ids[1:]]] = SENTENCE_PENALTY
    penalty[-1] = 0
    return penalty


def choose_cuts(penalty: np.ndarray, window: int, last: bool) -> list[int]:
    """Ends of the cheapest windows over a stream of tokens, given what a cut after each token costs.

    A window of n tokens is padded by window - n tokens, or not at all if n is a power of two. Unless the stream is at
    its end, up to a window of tokens may be left over. There must be a place to cut at within each window.
    """
    total = len(penalty)
    if last:  # what remains at the end may be cut anywhere, into windows without padding
        tail = penalty[-window:]
        tail[tail < 0] = INSIDE_PENALTY
    places = np.concatenate([[0], np.flatnonzero(penalty >= 0) + 1])
    at = np.full(total + 1, -1)
    at[places] = np.arange(len(places))
    ends, begins = [], []
    for power in range(window.bit_length()):
        if 1 << power < window:
            before = places - (1 << power)
            known = np.flatnonzero((before >= 0) & (at[np.maximum(before, 0)] >= 0))
            ends.append(known)
            begins.append(at[before[known]])
    ends, begins = np.concatenate(ends), np.concatenate(begins)
    order = np.argsort(ends, kind="stable")
    unpadded = np.searchsorted(ends[order], np.arange(len(places) + 1)).tolist()
    begins = begins[order].tolist()

    price = (np.concatenate([[0], penalty[places[1:] - 1]]) + WINDOW_PENALTY).tolist()
    places = places.tolist()
    cost, back = [0], [0]
    queue = deque([(0, 0, 0)])  # cost plus place, rising; place; number of the place
    for j in range(1, len(places)):
        place = places[j]
        while queue[0][1] < place - window:
            queue.popleft()
        best, _, begin = queue[0]
        best += window - place
        for i in begins[unpadded[j]:unpadded[j + 1]]:
            if cost[i] < best:
                best, begin = cost[i], i
        best += price[j]
        cost.append(best)
        back.append(begin)
        key = best + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, j))
    j = len(places) - 1
    if not last:
        j = min((k for k in range(1, len(places)) if places[k] > total - window), key=cost.__getitem__)
    cuts = []
    while j:
        cuts.append(places[j])
        j = back[j]
    return cuts[::-1]


class _Stream:
    """Tokens of consecutive documents that are not yet in a sequence."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.ids, self.penalties, self.documents, self.size = [], [], deque(), 0

    def add(self, doc_id, ids: np.ndarray, penalty: np.ndarray) -> None:
        self.ids.append(ids)
        self.penalties.append(penalty)
        self.documents.append((doc_id, 0, len(ids)))  # id, tokens already in a sequence, all tokens
        self.size += len(ids)

    def pieces(self, last: bool) -> Iterator[tuple]:
        """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) of the windows that are settled."""
        if not self.size:
            return
        ids, penalty = np.concatenate(self.ids), np.concatenate(self.penalties)
        begin = 0
        for end in choose_cuts(penalty, self.window, last):
            at = begin
            while at < end:
                doc_id, start, tokens = self.documents.popleft()
                length = min(end - at, tokens - start)
                yield doc_id, start, length, ids[at:at + length].astype("<u4").tobytes(), tokens, self.sequence, at - begin
                if start + length < tokens:
                    self.documents.appendleft((doc_id, start + length, tokens))
                at += length
            begin = end
            self.sequence += 1
        self.ids, self.penalties, self.size = [ids[begin:]], [penalty[begin:]], len(ids) - begin


PIECES = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_documents(docs: DataFrame, tokenizers: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """The pieces of all sequences: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``docs`` has doc_id and text; other columns are ignored. A document is the ids of its text and ``end_id``; a null
    or empty text is ``end_id`` alone. Every id lies in exactly one piece, and pieces follow the order of the rows in
    each partition, so repeated rows are packed each. ``ids`` holds 32-bit little-endian numbers, ``start`` is the
    piece's place in its document, ``offset`` that in its sequence. A sequence has at most ``window`` tokens; pad it to
    that length unless its length is a power of two. Sequences of a partition are numbered on from its number times
    2^33. An empty table gives no pieces.

    ``tokenizers`` is a folder on the driver with byte_bpe_50k.tiktoken and byte_bpe_50k.json.
    """
    if window < STRIDE:
        raise ValueError(f"window must be at least {STRIDE} tokens")
    files = []
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"):
        with open(os.path.join(tokenizers, name), "rb") as file:
            files.append(file.read())
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(files))  # a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*vocabulary.value)
        stream = _Stream(window, TaskContext.get().partitionId() << 33)
        schema = None
        for batch in batches:
            schema = schema or PIECES.insert(0, batch.schema.field("doc_id"))
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(end_id))
                stream.add(doc_id, ids, cut_penalties(encoder, ids))
                if stream.size >= BUFFER_TOKENS:
                    yield from _batches(stream.pieces(last=False), schema)
        if schema is not None:
            yield from _batches(stream.pieces(last=True), schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
             "offset bigint")


def _batches(pieces: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    pieces = list(pieces)
    for first in range(0, len(pieces), PIECE_ROWS):
        columns = zip(*pieces[first:first + PIECE_ROWS])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
