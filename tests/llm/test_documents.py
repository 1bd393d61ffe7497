"""Small corpora, with nulls, empty and repeated rows, through each job that needs no corpus of its own."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgestar.llm import (bytetext, decontamination, language_id, language_model, mixing, quality_rules, sharding,
                           toxicity)
from lodgestar.llm.ngram_trie import EliasFano

DOCS = "doc_id bigint, text string, lang string, source string, n_words string"


def _docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    sounds = {"xx": ["ka", "ro", "mi"], "yy": ["sch", "ung", "tz"]}
    rows = []
    for i in range(300):
        lang = rng.choice(["xx", "yy"])
        text = " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(1, 60)))
        rows.append((i, text, lang, rng.choice(["a", "b", None]), "clash"))
    return rows + [(900, None, None, None, None), (901, "", "xx", "a", ""), (902, " \n ", "yy", "b", ""), rows[0],
                   (None, "karomi", "xx", "a", "")]


def test_quality_counts(spark):
    line = "one two three four five six seven eight nine"
    texts = [f"{line}\n{line}\n\nA* $b", None, "", "é é é"]
    counts = quality_rules.text_counts(bytetext.Texts.of(texts))
    assert counts["n_words"].tolist() == [20, 0, 0, 3]
    assert counts["word_chars"].tolist() == [2 * len(line.replace(" ", "")) + 4, 0, 0, 3]
    assert counts["n_symbols"].tolist() == [2, 0, 0, 0]
    assert counts["n_dup_lines"].tolist() == [1, 0, 0, 0]
    assert counts["n_repeat_words"].tolist() == [18, 0, 0, 0]


def test_cutoffs_reject_junk_and_respect_the_bound(spark, corpus):
    rng = random.Random(1)
    good = [(i, "plain words " * 3 + str(i), "xx", None, None) for i in range(1500)]
    junk = [(5000 + i, "w*** x$$$ " * rng.randint(2, 5), "xx", None, None) for i in range(300)]
    labels = spark.createDataFrame([(r[0], 1) for r in good] + [(r[0], 0) for r in junk] + [(1, None)],
                                   "doc_id bigint, quality int")
    ruled = quality_rules.apply_rules(_docs(spark, good + junk + corpus), labels)
    failed = {r["doc_id"]: r["failed_rules"] for r in ruled.collect()}
    assert all(not failed[r[0]] for r in good)
    assert all("symbols" in failed[r[0]] for r in junk)
    assert quality_rules.safe_cutoff(np.zeros(100), 100, 0.01, 0.01) == 1.0  # too few labels prove nothing


def test_benchmark_windows(spark):
    item = "The quick brown fox jumps over the lazy dog again and again until night falls"
    docs = [(1, f"before {item.upper()}! after", None, None, None), (2, "short item", None, None, None),
            (3, None, None, None, None), (4, "nothing of it", None, None, None)]
    benchmark = spark.createDataFrame([("b", item), ("a", "Short, item"), ("c", None), ("d", "?"), (None, "of")],
                                      "item_id string, text string")
    for size in (1 << 20, 20):
        rows = {r["doc_id"]: r for r in
                decontamination.find_benchmark_passages(_docs(spark, docs), benchmark, size).collect()}
        assert [(rows[i]["n_words"], rows[i]["n_hit"], rows[i]["benchmark_items"]) for i in (1, 2, 3, 4)] == \
            [(17, 15, ["b"]), (2, 2, ["a"]), (0, 0, []), (3, 1, [])]


def test_draws_from_large_populations_follow_the_exact_law():
    rng = np.random.default_rng(6)
    drawn = np.array([sharding._draw(rng, 10 ** 9, 39 * 10 ** 9, 10) for _ in range(20000)])
    assert abs((drawn == 0).mean() - (39 / 40) ** 10) < 0.015
    assert abs((drawn == 1).mean() - 10 / 40 * (39 / 40) ** 9) < 0.015
    matrix = sharding.communication_matrix([10 ** 9, 0, 3, 2 * 10 ** 9 + 1], 7, 1)
    assert matrix.sum(axis=1).tolist() == [10 ** 9, 0, 3, 2 * 10 ** 9 + 1]
    assert np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


def test_shards_are_even_and_repeatable(spark, corpus):
    rows = _docs(spark, corpus)
    one, two = (sorted(map(str, sharding.shuffle_to_shards(rows, ["doc_id", "text"], 7, blocks=5, cells=3).collect()))
                for _ in range(2))
    assert one == two and len(one) == len(corpus)
    placed = sharding.shuffle_to_shards(rows, ["doc_id", "text"], 7, blocks=5, cells=3).toPandas()
    sizes = placed.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert sharding.shuffle_to_shards(rows.limit(0), ["doc_id"], 7).count() == 0


def test_mix_hits_its_targets(spark, corpus):
    sized = _docs(spark, corpus).withColumn("size", F.length("text")).select("doc_id", "source", "size")
    mixed = mixing.choose_copies(sized, ["doc_id"], block_rows=30).toPandas()
    assert len(mixed) == len(corpus) and mixed["copies"].between(0, 3).all()
    for _, own in mixed.groupby("source", dropna=False):
        assert abs((own["size"] * own["copies"]).sum() - own["target"].iloc[0]) <= 1.5 * own["size"].max()
    assert mixing.choose_copies(sized.limit(0), ["doc_id"]).count() == 0


def test_mix_makes_up_for_a_large_document(spark):
    rng = random.Random(8)
    sizes = {"a": [20000] + [rng.randint(5, 60) for _ in range(2500)], "b": [rng.randint(5, 60) for _ in range(2000)],
             None: [7000, 9000, 8000] + [rng.randint(100, 300) for _ in range(60)], "d": [500], "e": [0, None]}
    rows = [(f"{source}{i}", source, size) for source, own in sizes.items() for i, size in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, size bigint")
    for seed in range(3):
        mixed, again = (mixing.choose_copies(given, ["doc_id"], seed=seed, block_rows=500).toPandas()
                        .sort_values("doc_id", ignore_index=True) for given in (docs, docs.repartition(5)))
        assert len(mixed) == len(rows) and mixed["copies"].between(0, 3).all()
        assert mixed["copies"].equals(again["copies"])
        miss = {source: abs((own["size"] * own["copies"]).sum() - own["target"].iloc[0])
                for source, own in mixed.groupby(mixed["source"].fillna("none"))}
        assert miss["a"] <= 60 and miss["b"] <= 60 and miss["none"] <= 300


def test_language_of_held_out_texts(spark, corpus):
    docs = _docs(spark, corpus)
    found = language_id.identify(docs, language_id.train(docs.where("doc_id % 2 = 0"))).toPandas()
    lettered = found[found["text"].fillna("").str.strip() != ""]
    assert (lettered["lang"] == lettered["lang_pred"]).mean() > 0.98
    assert set(found.drop(lettered.index)["lang_pred"]) == {"und"}
    nothing = language_id.identify(docs, language_id.train(docs.limit(0)))
    assert nothing.where("lang_pred != 'und'").count() == 0


def test_toxicity_finds_unseen_forms():
    rng = random.Random(2)
    word = lambda: "".join(rng.choices(["ba", "lo", "ne", "ri"], k=rng.randint(1, 4)))
    # Made-up insults stand for toxic words here.
    texts = [[word() for _ in range(rng.randint(10, 80))] for _ in range(800)]
    toxic = [i % 4 == 0 for i in range(800)]
    for text, bad in zip(texts, toxic):
        for _ in range(3 * bad):
            text.insert(rng.randrange(len(text)), "grumzack" + rng.choice(["", "s", "er", "ing", "o"]))
    model = toxicity.fit([" ".join(t) for t in texts], toxic)
    new = ["lone bari grumzackly neri balo rine", "lone bari balo neri", "", None]
    score = model.score(bytetext.Texts.of(new))
    assert score[0] > 0.5 > 0.3 > score[1] and score[2] == score[3] == 0


def test_single_word_scores(spark, corpus):
    docs = _docs(spark, corpus).withColumn("train", F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True)))
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["</end>"]
    counts = Counter(w for r in docs.collect() if r["train"] for w in tokens(r["text"]))
    n, v = sum(counts.values()), len(counts)
    text = {r[0]: r[1] for r in corpus}
    for row in language_model.score_documents(docs, block_bytes=2000).collect():
        own = tokens(text[row["doc_id"]])
        assert (row["n_tokens"], row["train_tokens"]) == (len(own), n)
        assert row["n_known"] == sum(counts[w] > 0 for w in own)
        assert row["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert row["score"] < 0


def test_elias_fano_finds_every_value():
    rng = np.random.default_rng(1)
    for universe, n in ((10, 4), (1 << 40, 5000), (6000, 5999), (5, 0)):
        values = np.sort(rng.choice(universe, n, replace=False)) if universe < 1 << 20 else \
            np.unique(rng.integers(0, universe, n))
        coded = EliasFano(values, universe)
        assert (coded.find(values) == np.arange(len(values))).all()
        others = np.setdiff1d(rng.integers(0, universe, 1000), values)
        assert (coded.find(others) == -1).all()
