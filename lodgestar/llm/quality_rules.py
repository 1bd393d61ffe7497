"""Quality rules whose cutoffs are chosen on labelled documents with a bounded risk.

Each rule rejects documents in which one measure (say, the share of symbols)
exceeds a cutoff. A cutoff is used only where labelled good documents prove
that it rejects few of them: for every stratum (language) and rule the cutoffs
are tested from the mildest to the strictest with an exact binomial test of
"more than max_false_rejection of good documents are rejected", and the last
cutoff before the first failed test is taken. Testing in a fixed order needs no
correction within a rule; across strata and rules the error level is divided by
their number. With probability 1 - error, no rule in any stratum rejects more
good documents than allowed. Where labels are too few, a rule stays off.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.llm import bytetext
from lodgestar.session import checkpoint_dir

SYMBOLS = bytetext.byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
UPPER = bytetext.byte_set((0x41, 0x5A))
LETTER = bytetext.byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
EXCLAIM = bytetext.byte_set((0x21, 0x21), (0x3F, 0x3F))
WINDOW = 8
STEPS = 100

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_letters", "n_exclaim", "n_same_next"]

# Shares between 0 and 1; a document fails a rule when its share is above the rule's cutoff.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "upper_case": ("n_upper", "n_letters"),
    "exclamations": ("n_exclaim", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "stuttered_words": ("n_same_next", "n_words"),
}


def text_counts(texts: bytetext.Texts) -> dict[str, np.ndarray]:
    """The measured counts of each text."""
    data = texts.data
    words = texts.words(bytetext.SPACE_DELIMITED)
    hashes = words.hashes()
    n = len(texts)

    first, window = words.windows(hashes, WINDOW)
    own = np.uint64(0xD1342543DE82EF95) * words.text[first].astype(np.uint64)  # tells texts apart
    twice = words.covered(first[bytetext.repeated(window + own)], WINDOW)

    start, end = texts.lines()
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(texts.offsets, start, "right") - 1
    lines = texts.hash().of(start, end) + np.uint64(0xD1342543DE82EF95) * text.astype(np.uint64)
    _, distinct = np.unique(lines, return_index=True)
    n_lines = np.bincount(text, minlength=n)

    same = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    in_words = bytetext.SPACE_DELIMITED[data] & ((data & 0xC0) != 0x80)
    return {
        "n_words": words.count, "word_chars": texts.per_text(in_words),
        "n_symbols": texts.per_text(SYMBOLS[data]),
        "n_dup_lines": n_lines - np.bincount(text[distinct], minlength=n),
        "n_repeat_words": np.bincount(words.text[twice], minlength=n), "n_lines": n_lines,
        "n_upper": texts.per_text(UPPER[data]),
        "n_letters": texts.per_text(LETTER[data] & ((data & 0xC0) != 0x80)),
        "n_exclaim": texts.per_text(EXCLAIM[data]),
        "n_same_next": np.bincount(words.text[1:][same], minlength=n),
    }


def measure(docs: DataFrame, keys: list[str]) -> DataFrame:
    """The keys and the counts of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.text_batches(batches):
            counts = text_counts(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in keys] + [pa.array(counts[c].astype(np.int64)) for c in COUNTS],
                names=keys + COUNTS)

    fields = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema}
    schema = ", ".join([fields[k] for k in keys] + [f"{c} bigint" for c in COUNTS])
    return docs.select(*keys, "text").mapInArrow(run, schema)


def share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)))


def binomial_tail(k: int, n: int, p: float) -> float:
    """Chance of at most k hits in n draws of probability p, summed exactly."""
    i = np.arange(k + 1)
    choose = np.array([lgamma(n + 1) - lgamma(j + 1) - lgamma(n - j + 1) for j in i])
    return float(min(1.0, np.exp(choose + i * np.log(p) + (n - i) * np.log1p(-p)).sum()))


def safe_cutoff(rejected: np.ndarray, good: int, max_false_rejection: float, error: float) -> float:
    """The strictest cutoff that passes, testing from 1 down; rejected[i]: good documents above i / STEPS.

    Returns 1 (reject nothing) when not even the mildest cutoff passes.
    """
    cutoff = 1.0
    for step in range(STEPS - 1, -1, -1):
        k = int(rejected[step])
        if k > max_false_rejection * good or binomial_tail(k, good, max_false_rejection) > error:
            break
        cutoff = step / STEPS
    return cutoff


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01,
                error: float = 0.05) -> pd.DataFrame:
    """One row per stratum and rule: its cutoff (1: off), and the good documents it was tested on.

    ``labels`` has doc_id and quality (1: good). A document with several labels counts as good only
    if all say so; null labels are left out. Of the cutoffs that pass, the mildest is taken that still
    rejects nearly all the bad documents that the strictest rejects, so good documents are not given
    up for nothing. Only counts per stratum, rule and step reach the driver.
    """
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality IS NOT NULL")
    steps = F.explode(F.array(*(
        F.struct(F.lit(r).alias("rule"), F.ceil(share(r) * STEPS).cast("int").alias("step"))
        for r in RULES))).alias("r")
    counts = (measured.join(quality, "doc_id").select("stratum", "quality", steps)
              .groupBy("stratum", "quality", "r.rule", "r.step").count().toPandas())
    rows = []
    tests = max(1, counts["stratum"].nunique() * len(RULES))
    for (stratum, rule), group in counts.groupby(["stratum", "rule"]):
        good, bad = (_above(group[(group["quality"] == 1) == is_good]) for is_good in (True, False))
        strictest = safe_cutoff(good[1:], int(good[0]), max_false_rejection, error / tests)
        cutoff = 1.0
        if strictest < 1 and bad[round(strictest * STEPS) + 1]:
            enough = 0.98 * bad[round(strictest * STEPS) + 1]
            cutoff = max(step for step in range(STEPS) if bad[step + 1] >= enough) / STEPS
        rows.append((stratum, rule, cutoff, int(good[0])))
    return pd.DataFrame(rows, columns=["stratum", "rule", "cutoff", "good_documents"])


def _above(counts: pd.DataFrame) -> np.ndarray:
    """At i: how many documents have a share over (i - 1) / STEPS; at 0: all."""
    at = np.bincount(counts["step"], weights=counts["count"], minlength=STEPS + 1)
    return at[::-1].cumsum()[::-1]


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, stratum, the counts, and failed_rules: names of the rules each document fails.

    Keeps every row, repeated ones too. Null and empty texts have zero counts and fail no rule;
    a null stratum is a stratum of its own; one without labels rejects nothing.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    keyed = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    measured = measure(keyed, ["doc_id", "stratum"]).checkpoint()
    cutoffs = fit_cutoffs(measured, labels)
    failed = []
    for rule in RULES:
        own = cutoffs[(cutoffs["rule"] == rule) & (cutoffs["cutoff"] < 1)]
        limit = F.lit(None).cast("double")
        for row in own.itertuples():
            limit = F.when(F.col("stratum") == row.stratum, F.lit(row.cutoff)).otherwise(limit)
        failed.append(F.when(share(rule) > limit, F.lit(rule)))
    return measured.withColumn("failed_rules", F.array_compact(F.array(*failed)))
