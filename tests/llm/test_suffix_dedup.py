import hashlib
import random
from collections import Counter

import pytest

from lodgestar.llm import suffix_dedup


def brute_force(texts, length):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = set()
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone.update(range(i, i + length))
        kept = bytes(x for i, x in enumerate(b) if i not in gone)
        out.append((len(b), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def texts_with_repeats():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(12)) for _ in range(4)]
    texts = [" ".join(rng.choice(passages) if rng.random() < 0.2 else word() for _ in range(rng.randint(0, 40)))
             for _ in range(80)]
    return [*texts, texts[0], texts[1][:60] + "x" + texts[1][60:], "ab" * 90, "a" * 200, "", None, "short"]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_matches_brute_force(spark, shard_bytes):
    texts = texts_with_repeats()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = suffix_dedup.remove_repeated_strings(docs, length=24, seed_bytes=8, shard_bytes=shard_bytes)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in got.collect()}
    assert got == dict(enumerate(brute_force(texts, 24)))


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id bigint, text string"
    assert suffix_dedup.remove_repeated_strings(spark.createDataFrame([], schema)).count() == 0
    text = "x" * 10 + "".join(map(str, range(300)))
    rows = suffix_dedup.remove_repeated_strings(spark.createDataFrame([(None, text), (None, text)], schema)).collect()
    assert [r["n_removed"] for r in rows] == [len(text)] * len(rows)
