import random

from lodgestar.llm import bytetext, chunk_dedup


def _prose(rng, words):
    return " ".join("".join(rng.choice("abcdefghié") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_chunks_rebuild_the_texts():
    rng = random.Random(1)
    texts = [_prose(rng, n) for n in (0, 1, 5, 300, 40)] + [None, "é" * 500]
    arrays = bytetext.Texts.of(texts)
    text, start, end, _ = chunk_dedup.chunks_of(arrays)
    for i, body in enumerate(texts):
        body = (body or "").encode()
        assert b"".join(body[a:b] for t, a, b in zip(text, start, end) if t == i) == body


def test_repeated_passage_is_cut_once(spark):
    rng = random.Random(2)
    passage = _prose(rng, 80)
    texts = [f"{_prose(rng, 30)} {passage} {_prose(rng, 30)}" for _ in range(3)] + [_prose(rng, 200), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in chunk_dedup.remove_repeated_passages(docs).collect()}
    assert bytes(rows[0]["kept"]).decode() == texts[0]
    for i in (1, 2):
        assert len(passage.encode()) - 200 < rows[i]["n_removed"] <= len(passage.encode()) + 2
        assert rows[i]["n_spans"] == 1
    assert [rows[i]["n_removed"] for i in (3, 4, 5)] == [0, 0, 0]


def test_passages_of_little_more_than_fifty_words_are_cut_whole(spark):
    rng = random.Random(3)
    passages = [_prose(rng, 51 + i % 10) for i in range(60)]
    around = [[_prose(rng, 20) for _ in range(2)] for _ in range(120)]
    texts = [f"{a} {passages[i % 60]} {b}" for i, (a, b) in enumerate(around)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in chunk_dedup.remove_repeated_passages(docs).collect()}
    for i, (a, b) in enumerate(around):
        assert kept[i] == (texts[i] if i < 60 else f"{a} {b}")


def test_copies_inside_one_text(spark):
    rng = random.Random(4)
    passage = _prose(rng, 60)
    texts = [f"{passage} {passage} {passage}", "ha " * 500, "é" * 500, passage[:150]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in chunk_dedup.remove_repeated_passages(docs).collect()}
    assert kept[0].strip() == passage
    assert 128 <= len(kept[1]) < 200 and set(kept[1].split()) == {"ha"}
    assert 64 <= len(kept[2]) < 120
    assert kept[3] == ""


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert chunk_dedup.remove_repeated_passages(docs).count() == 0
