import random

import corpus_pipeline


def test_near_copies_keep_every_different_text(spark):
    rng = random.Random(5)
    one, two, three, four = (" ".join("w%d" % rng.randint(0, 9999) for _ in range(40)) for _ in range(4))
    rows = [(1, one), (1, two), (2, two), (None, three), (None, four), (3, four), (4, four + " more"), (1, one)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (1, two), (None, three), (3, four)], key=str)
