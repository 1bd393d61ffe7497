"""Link documents whose word n-gram sets are nearly equal, exactly, and find the groups they form.

Documents with equal sets are one class. Of each class's set only the rarest
shingles matter at first: two sets with Jaccard similarity t or more share at
least OVERLAP of their (1 - t) n + OVERLAP rarest ones (prefix filtering), for
any fixed order of shingles.

A token-group matrix keeps the rest small. Similar classes form groups; the
matrix holds the union of each group's rare shingles. A class is compared with
the members of a group only when it shares at least OVERLAP shingles with that
union. First, each class is compared with the most similar of a few leading
classes, which joins most copies; after that, only groups of other components are
opened. Whole families of near copies are thus linked without comparing all their
pairs.

Before any text moves, sketches rule pairs out: one bit for each of about as many
places as the set has shingles, turned over by every shingle that falls there.
Bits that differ are shingles that only one of two sets has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.llm import bytetext
from lodgestar.llm.spans import row_key
from lodgestar.operators.components import connected_components
from lodgestar.session import ScratchTables, checkpoint_dir, shuffles_removed

OVERLAP = 3
LEADERS = 8
SPREAD = 4
GROUP_MEMBERS = 100
QUERIES_A_TASK = 500
FREQUENCY_BITS = 18
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_sets(texts: bytetext.Texts, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of n lower-cased words; a shorter text is one run."""
    words = texts.words(bytetext.SPACE_DELIMITED)
    hashes = words.hashes(lower=True)
    first, keys = words.windows(hashes, n)
    cuts = np.searchsorted(first, words.first)
    whole = bytetext.StretchHash(hashes).of(words.first[:-1], words.first[1:])
    for text, count in enumerate(words.count):
        yield np.unique(keys[cuts[text]:cuts[text + 1]] if count >= n else whole[text:text + min(1, count)])


def _least_shared(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def sketch(keys: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each place; places are a power of two, at least the shingles."""
    places = max(64, 1 << (len(keys) - 1).bit_length()) if len(keys) else 64
    odd = np.bincount((keys & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def shingle_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """Occurrences of shingles by the upper FREQUENCY_BITS bits of their hash; a fixed megabyte of counts."""
    part = 1 << 12

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for _, texts in bytetext.text_batches(batches):
            words = texts.words(bytetext.SPACE_DELIMITED)
            keys = words.windows(words.hashes(lower=True), n)[1]
            total += np.bincount((keys >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(total) // part)),
                                          "counts": pa.array([x.tobytes() for x in total.reshape(-1, part)])})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in parts["counts"])
        return pd.DataFrame({"part": parts["part"].iloc[:1], "counts": [total.tobytes()]})

    schema = "part bigint, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInPandas(add, schema).collect()
    total = np.zeros((1 << FREQUENCY_BITS) // part * part, np.int64).reshape(-1, part)
    for row in rows:
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(total.ravel(), np.iinfo(np.int32).max).astype(np.int32)


def summarise(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, _row, n_shingles, two digests and a sketch of the set, and its rarest shingles.

    A set that only an equal one can link with has no rarest shingles.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, n))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in bytetext.text_batches(batches):
            rows = []
            for keys in shingle_sets(texts, n):
                need = _least_shared(len(keys), percent)
                rare = []
                if 100 * len(keys) >= percent * (len(keys) + 1):  # else only an equal set is similar enough
                    how_often = frequency.value[(keys >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
                    rare = keys[np.lexsort((keys, how_often))[:len(keys) - need + OVERLAP]].view(np.int64)
                rows.append((len(keys), int(keys.sum().view(np.int64)),
                             int(bytetext.mix(keys ^ _SECOND).sum().view(np.int64)), rare, sketch(keys)))
            size, one, two, rare, sketches = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_row"), pa.array(size, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(rare, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "_row", "n_shingles", "one", "two", "rare", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, _row bigint, n_shingles bigint, one bigint, two bigint, "
                                "rare array<bigint>, sketch binary")


def _open_groups(queries: DataFrame, members: DataFrame, about: DataFrame, load: Callable, gather: Callable,
                 compare: Callable, schema: str) -> DataFrame:
    """Compare each query with the members of the groups it opens.

    ``queries`` and ``members`` have group and doc; ``about`` has doc and what to compare. ``load`` turns a record
    batch into one value a row, ``gather`` the (doc, value) of all members of a group into what ``compare`` takes
    with the doc and value of a query. A task reads a group's members first and then streams its queries; a group
    with many queries is opened in several tasks.
    """
    sized = queries.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / QUERIES_A_TASK).alias("tasks"))
    asked = queries.join(sized, "group").select(
        "group", F.pmod(F.xxhash64("doc"), F.col("tasks")).alias("task"), F.lit(True).alias("query"), "doc")
    opened = members.join(sized, "group").select(
        "group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tasks") - 1)).alias("task"),
        F.lit(False).alias("query"), "doc")
    rows = (asked.unionByName(opened).join(about, "doc").repartition("group", "task")
            .sortWithinPartitions("group", "task", "query"))
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, ready = None, [], None
        for batch, values in load(batches):
            found = []
            keys = (batch.column(c).to_pylist() for c in ("group", "task", "query", "doc"))
            for group, task, query, doc, value in zip(*keys, values):
                if (group, task) != now:
                    now, held, ready = (group, task), [], None
                if not query:
                    held.append((doc, value))
                elif held:
                    ready = ready or gather(held)
                    found += compare(ready, doc, value)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)

    return rows.mapInArrow(run, schema)


def possible_pairs(queries: DataFrame, members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Queries (a) and members (b) of opened groups that may link, and how many shingles they differ in at least.

    ``sketches`` has doc, size and sketch.
    """
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
        for batch in batches:
            bits = (np.frombuffer(x, np.uint8) for x in batch.column("sketch").to_pylist())
            yield batch, list(zip(batch.column("size").to_pylist(), bits))

    def gather(held: list) -> dict:
        by_length: dict[int, list] = {}
        for doc, (size, bits) in held:
            by_length.setdefault(len(bits), []).append((doc, size, bits))
        return {length: (np.array(docs), np.array(sizes), np.stack(bits))
                for length, (docs, sizes, bits) in ((k, zip(*v)) for k, v in by_length.items())}

    def compare(members: dict, doc: int, value: tuple[int, np.ndarray]) -> list[tuple]:
        size, own = value
        pairs = []
        for length in (len(own) // 2, len(own), len(own) * 2):  # other sizes are too different to link
            if length in members:
                docs, sizes, bits = members[length]
                if length < len(own):
                    apart = bits ^ own[:length] ^ own[length:]
                elif length > len(own):
                    apart = bits[:, :len(own)] ^ bits[:, len(own):] ^ own
                else:
                    apart = bits ^ own
                apart = np.bitwise_count(apart).sum(axis=1, dtype=np.int64)
                shared = (size + sizes - apart) // 2
                may = (100 * shared >= percent * (size + sizes - shared)) & (docs != doc)
                pairs += zip([doc] * int(may.sum()), docs[may].tolist(), apart[may].tolist())
        return pairs

    return _open_groups(queries, members, sketches, load, gather, compare, "a bigint, b bigint, apart bigint")


def linked_pairs(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough; ``texts`` has doc and text."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
        for batch, part in bytetext.text_batches(batches):
            yield batch, shingle_sets(part, n)

    def compare(members: list, doc: int, keys: np.ndarray) -> list[tuple]:
        links = []
        for other, others in members:
            shared = len(np.intersect1d(keys, others, assume_unique=True))
            if 100 * shared >= percent * (len(keys) + len(others) - shared):
                links.append((doc, other))
        return links

    queries = pairs.select(F.col("b").alias("group"), F.col("a").alias("doc")).distinct()
    members = pairs.select(F.col("b").alias("group"), F.col("b").alias("doc")).distinct()
    return _open_groups(queries, members, texts, load, list, compare, "a bigint, b bigint")


def _similar_sizes(one: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough to link."""
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def _with_components(tokens: DataFrame, links: DataFrame) -> DataFrame:
    """Shared shingles with a label for each class and how many classes have it.

    Classes with one label are in one component; a component may still have several labels. Labels start as the
    classes themselves, and the smallest spreads over SPREAD links, which reaches nearly all of a dense family.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.unionByName(both.select("a", F.col("a").alias("b")).distinct()).checkpoint()
    labels = both.groupBy(F.col("a").alias("doc")).agg(F.min("b").alias("component"))
    for _ in range(SPREAD - 1):
        labels = (both.join(labels.withColumnRenamed("doc", "b"), "b")
                  .groupBy(F.col("a").alias("doc")).agg(F.min("component").alias("component")))
    labels = labels.checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return (tokens.join(labels.join(sizes, "component"), "doc", "left")
            .withColumns({"component": F.coalesce("component", "doc"), "members": F.coalesce("members", F.lit(1))}))


def _leaders(tokens: DataFrame, percent: int) -> DataFrame:
    """group and doc: up to LEADERS leading classes a rare shingle for each class that shares enough with them.

    ``comparable`` is false where the sizes of the two sets rule out a link.
    """
    leaders = (tokens.withColumn("seat", F.pmod(F.xxhash64("doc"), F.lit(LEADERS)))
               .groupBy("token", "seat").agg(F.min("doc").alias("group"), F.min_by("size", "doc").alias("group_size")))
    return (tokens.join(leaders, "token").where("doc != group").groupBy("group", "doc")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.max(_similar_sizes("size", "group_size", percent)).alias("comparable"))
            .where(F.col("count") >= OVERLAP).select("group", "doc", "comparable"))


def _remaining_pairs(tokens: DataFrame, leaders: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Possible pairs of each class with the groups whose union of rare shingles shares enough with it.

    A group holds members of one component, or lone classes that have a leader in common. Of two components, the
    classes of the smaller one ask; so a group is opened only by classes that rank below one of its members.
    """
    led = leaders.groupBy("doc").agg(F.min("group").alias("leader"))
    family = F.when(F.col("members") > 1, F.col("component")).otherwise(F.coalesce("leader", "doc"))
    docs = tokens.select("doc", "component", "members").distinct().join(led, "doc", "left") \
        .withColumn("family", family)
    parts = docs.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / GROUP_MEMBERS).alias("parts"))
    docs = (docs.join(parts, "family")
            .select("doc", F.xxhash64("family", F.pmod(F.xxhash64("doc"), "parts")).alias("group"),
                    F.struct("members", "component").alias("rank")).checkpoint())
    ranked = tokens.select("token", "doc", "size").join(docs, "doc")
    matrix = ranked.groupBy("token", "group").agg(
        F.max("rank").alias("highest"), F.min("size").alias("least"), F.max("size").alias("most"))
    fits = (100 * F.col("size") >= percent * F.col("least")) & (100 * F.col("most") >= percent * F.col("size"))
    asked = (ranked.select("token", "doc", "rank", "size").join(matrix, "token").where("rank < highest").where(fits)
             .groupBy("group", "doc").count().where(F.col("count") >= OVERLAP).select("group", "doc").checkpoint())
    members = docs.select("group", "doc").join(asked.select("group").distinct(), "group")
    return possible_pairs(asked, members, sketches, percent)


def near_copies(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) of every document.

    Two documents link when their sets of distinct runs of ``n`` words (blank-delimited, A-Z in lower case) have a
    Jaccard similarity of at least ``percent`` / 100. A text of fewer words is one run; without words it links with
    nothing. ``docs`` has doc_id (not null) and text; equal rows are equal sets.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be between 75 and 100: smaller sets may share fewer shingles than OVERLAP")
    spark = docs.sparkSession
    checkpoint_dir(spark)
    tables = ScratchTables(spark, "near-copies")
    keys = ["n_shingles", "one", "two"]
    docs = docs.select("doc_id", "text").withColumn("_row", row_key())
    with shuffles_removed(spark):
        summary = tables.store("summary", summarise(docs, n, percent))
        sets = summary.where("n_shingles > 0").groupBy(*keys)
        classes = tables.store("classes", sets.agg(F.min("_row").alias("doc"), F.first("sketch").alias("sketch")))
        near = Window.partitionBy("token").orderBy("doc")
        tokens = tables.store("tokens", (
            sets.agg(F.min("_row").alias("doc"), F.first("rare").alias("rare"))
            .select("doc", F.col("n_shingles").alias("size"), F.explode("rare").alias("token"))
            .withColumn("shared", F.lag("doc").over(near).isNotNull() | F.lead("doc").over(near).isNotNull())
            .where("shared").drop("shared")))
        involved = tokens.groupBy("doc").count().where(F.col("count") >= OVERLAP).select("doc")
        sketches = tables.store("sketches", classes.join(involved, "doc").select(
            "doc", F.col("n_shingles").alias("size"), "sketch"))
        texts = tables.store("texts", docs.select(F.col("_row").alias("doc"), "text").join(involved, "doc")
                             .dropDuplicates(["doc"]))

        leaders = tables.store("leaders", _leaders(tokens, percent))
        asked = leaders.where("comparable").select("group", "doc")
        members = asked.select("group").distinct().withColumn("doc", F.col("group"))
        nearest = (possible_pairs(asked, members, sketches, percent).groupBy("a")
                   .agg(F.min(F.struct("apart", "b")).alias("nearest")).select("a", "nearest.b"))
        links = tables.store("links", linked_pairs(nearest, texts, n, percent))
        pairs = tables.store("pairs", _remaining_pairs(_with_components(tokens, links), leaders, sketches, percent))
        more = tables.store("more-links", linked_pairs(pairs, texts, n, percent))
        found = tables.store("components", connected_components(links.unionByName(more)))
        tables.remove("tokens", "sketches", "texts", "leaders", "links", "pairs", "more-links")
    found = found.withColumnsRenamed({"node": "doc"})
    members = classes.join(found, "doc", "left").select(*keys, F.coalesce("component", "doc").alias("component"))
    least = (summary.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("doc_id"))
             .join(members, keys).groupBy("component").agg(F.min("doc_id").alias("component_id")))
    named = members.join(least, "component").select(*keys, "component_id")
    return (summary.join(named, keys, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
