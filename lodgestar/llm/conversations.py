"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Its conversation's rows come to one task, sorted by
turn, and are read once as a stream. After each row a small table holds, for
each of the four places in that pattern, what the cheapest way there costs; the
table is all that is carried on, also across batches. One byte a row and place
says where the cheapest way came from. These bytes and the rows wait in buffers
that spill to a private file of the task once they are large, until the end of
the conversation decides which way was the cheapest.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
IN_MEMORY_BYTES = 8 << 20
BATCH_ROWS = 5000

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn is free
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")  # that continues the pattern after each place
AFTER_NEXT = (USER, USER, ASSISTANT, USER)
OPERATIONS = "DKR"
NO_WAY = 255
# Whatever a dearer place can still become, the cheapest one becomes for less than this more.
HOPELESS = 9

# For each place: (cost above the cheapest, rank among the edits so far in alphabetical order), or None.
Table = tuple[tuple[int, int] | None, ...]
FIRST: Table = ((0, 0), None, None, None)


def _keep(place: int, initial: str) -> int | None:
    """The place after keeping a turn, None where its role breaks the pattern."""
    if initial == "s":
        return SYSTEM if place == START else None
    return AFTER_NEXT[place] if initial == NEXT_ROLE[place][0] else None


@cache
def step(table: Table, initial: str, fault: str | None) -> tuple[Table, int, bytes]:
    """The table after one more row, what was added to all costs, and for each place the way to it.

    Ways to different places never begin alike, apart from insertions at the end, so ranks settle which of two
    equally cheap ones comes first in the alphabet.
    """
    best: list = [None] * 4
    for place, entry in enumerate(table):
        if entry is None:
            continue
        cost, rank = entry
        at = place
        for inserted in range(3):
            options = [("D", at, DELETE)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                options += [("K", _keep(at, initial), extra), ("R", AFTER_NEXT[at], REROLE + extra)]
            for operation, to, price in options:
                if to is not None:
                    way = (cost + inserted * INSERT + price, rank, "I" * inserted + operation,
                           place * 12 + inserted * 4 + OPERATIONS.index(operation))
                    best[to] = way if best[to] is None else min(best[to], way)
            at = AFTER_NEXT[at]
    least = min(way[0] for way in best if way)
    best = [way if way and way[0] - least <= HOPELESS else None for way in best]
    ranks = {way[1:3]: i for i, way in enumerate(sorted((w for w in best if w), key=lambda w: w[1:3]))}
    return (tuple(way and (way[0] - least, ranks[way[1:3]]) for way in best), least,
            bytes(NO_WAY if way is None else way[3] for way in best))


def finish(table: Table) -> tuple[int, int, int]:
    """Cost above the cheapest place, place and insertions with which a conversation ends best."""
    needed = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
    cost, _, place = min((entry[0] + needed[place] * INSERT, entry[1], place)
                         for place, entry in enumerate(table) if entry)
    return cost, place, needed[place]


class _Conversation:
    """Rows of one conversation and the ways to them, in two buffers that spill."""

    def __init__(self, conv_id):
        self.conv_id, self.table, self.cost, self.n = conv_id, FIRST, 0, 0
        self.rows = tempfile.SpooledTemporaryFile(IN_MEMORY_BYTES)
        self.ways = tempfile.SpooledTemporaryFile(IN_MEMORY_BYTES)
        self.before = None

    def add(self, turn, role: str, text: str, repeated: bool) -> None:
        seen = text.rstrip(BLANKS)
        fault = ("blank" if not seen else "duplicate" if repeated else
                 "truncated" if seen[-1] not in ".!?" else None)
        self.table, added, ways = step(self.table, role[:1] if role[:1] in ("s", "u", "a") else "", fault)
        self.cost += added
        self.ways.write(ways)
        pickle.dump((turn, role, text, fault), self.rows)
        self.n += 1

    def edits(self) -> Iterator[tuple]:
        """(conv_id, step, edit, fault, turn, old_role, role, text) in order."""
        _, place, inserted_last = finish(self.table)
        taken = bytearray(self.n)
        block = 1 << 16
        for first in reversed(range(0, self.n, block)):
            self.ways.seek(first * 4)
            ways = self.ways.read(block * 4)
            for i in reversed(range(len(ways) // 4)):
                place, taken[first + i] = divmod(ways[i * 4 + place], 12)
        self.rows.seek(0)
        place, at = START, 0
        for i in range(self.n + 1):
            inserted, operation = divmod(taken[i], 4) if i < self.n else (inserted_last, None)
            for _ in range(inserted):
                yield self.conv_id, at, "I", None, None, None, NEXT_ROLE[place], ""
                place, at = AFTER_NEXT[place], at + 1
            if operation is None:
                break
            turn, role, text, fault = pickle.load(self.rows)
            edit = OPERATIONS[operation]
            if edit == "D":
                yield self.conv_id, at, edit, fault, turn, role, None, None
            else:
                yield self.conv_id, at, edit, fault, turn, role, role if edit == "K" else NEXT_ROLE[place], text
                place = _keep(place, role[:1]) if edit == "K" else AFTER_NEXT[place]
            at += 1
        self.rows.close()
        self.ways.close()


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    now = None
    for batch in batches:
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    yield from now.edits()
                now = _Conversation(conv_id)
            now.add(*row)
    if now is not None:
        yield from now.edits()


def _report(edits: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation from its edits."""
    def close():
        return (conv_id, 0 if least is None else most - least + 1 - turns, faults["blank"], faults["duplicate"],
                faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest())

    conv_id, audit = None, []
    for own, at, edit, fault, turn, old_role, role, text in edits:
        if at == 0:
            if audit:
                yield close()
            conv_id, audit, digest, separator = own, [], hashlib.sha256(), b""
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            least = most = before = None
            turns = illegal = cost = 0
        audit.append(edit)
        cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit]
        if edit != "D":
            cost += TRUNCATED * (fault == "truncated")
            digest.update(separator + f"{role}:{text}".encode())
            separator = b"\n"
        if edit != "I":
            if fault:
                faults[fault] += 1
            if turn is not None and turn != most:
                least, most, turns = turn if least is None else least, turn, turns + 1
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
    if audit:
        yield close()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == BATCH_ROWS or size > IN_MEMORY_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's rows in one partition, by turn, and whether role and text were there before."""
    said = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    filled = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    return (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *filled).repartition("conv_id")
            .withColumn("repeated", F.row_number().over(said) > 1)  # needs no shuffle of its own
            .sortWithinPartitions("conv_id", "turn", "role", "text", "repeated"))


EDITS = ("step bigint, edit string, fault string, turn bigint, old_role string, role string, text string", pa.schema(
    [("step", pa.int64()), *((c, pa.string()) for c in ("edit", "fault")), ("turn", pa.int64()),
     *((c, pa.string()) for c in ("old_role", "role", "text"))]))
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = (", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, repaired_sha256 string", pa.schema(
    [*((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]))


def _stream(turns: DataFrame, work, columns: tuple[str, pa.Schema]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = columns[1].insert(0, pa.field("conv_id", first.schema.field(0).type))
            yield from _batches(work(_edits(_chain(first, batches))), schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(turns).mapInArrow(run, f"conv_id {kind}, {columns[0]}")


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair: conv_id, step (from 0), edit, fault, turn, old_role, role and text.

    ``turns`` has conv_id, turn, role and text. Edits are K (keep, free), R (give the turn the role the pattern
    needs, 2), D (delete, 3) and I (insert an empty turn, 2); a truncated turn that stays adds 1. Faults are blank,
    duplicate (role and text stood earlier in the conversation; like blank, must go) and truncated (does not end in
    ``.``, ``!`` or ``?``). Of equally cheap repairs the first in the alphabet is taken. The repaired conversation is
    what has a role, in the order of steps.

    Null turns come first; rows of one turn follow by role and text. A null role or text counts as one blank, a null
    conv_id as a conversation of its own. An empty table gives an empty result. Other columns are ignored.
    """
    return _stream(turns, lambda edits: edits, EDITS)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (see ``repair_turns``): its faults and what the repair does.

    gaps counts turn numbers missing between the lowest and the highest; illegal counts neighbours whose roles may not
    follow each other; audit lists the edits; repaired_sha256 is the digest of the repaired ``role:text`` lines.
    """
    return _stream(turns, _report, REPORT)
