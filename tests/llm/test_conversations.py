"""All turns in these tests are made up."""

import hashlib
import random
from functools import cache

from lodgestar.llm import conversations

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def by_hand(rows):
    """Faults and the cheapest edits of one conversation, over all edits of what is left from each turn on."""
    rows = sorted((t is not None, t or 0, *(" " if x is None else x for x in said)) for t, *said in rows)
    seen, faults = set(), []
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else
                      "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserted=0):
        new = FOLLOWS[last][-1]
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 3:
            ways.append(then(2, "I", (("user:" if new == "u" else "assistant:"),), best(i, new, inserted + 1)))
        if i < len(rows):
            _, _, role, text = rows[i]
            ways.append(then(3, "D", (), best(i + 1, last)))
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                ways.append(then(2 + more, "R", (("user:" if new == "u" else "assistant:") + text,), best(i + 1, new)))
                if role[:1] in FOLLOWS[last] and role[:1]:
                    ways.append(then(more, "K", (f"{role}:{text}",), best(i + 1, role[:1])))
        return min(ways, default=(10 ** 9, "", ()))

    def then(cost, edit, lines, rest):
        return cost + rest[0], edit + rest[1], lines + rest[2]

    cost, audit, lines = best(0, "")
    turns = {t for known, t, _, _ in rows if known}
    initials = [role[:1] for _, _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in
            ("blank", "duplicate", "truncated")), sum(a + b not in ("su", "ua", "au") for a, b in
            zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(n, longest=9):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Go on. ", "é"]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", None, ""]
    return {c: [(rng.choice([i, i, i, i // 2, i + 3, None]), rng.choice(roles), rng.choice(texts) if rng.random() < .5
                 else f"{rng.random()}.") for i in range(rng.randint(1, longest))] for c in range(n)}


def test_report_matches_all_edits(spark):
    talks = made_up(600)
    talks[None] = talks[3]
    rows = [(c, *row) for c, talk in talks.items() for row in talk]
    random.Random(2).shuffle(rows)
    got = conversations.repair_report(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {c: by_hand(talk) for c, talk in talks.items()}
    assert len(got) == len(talks)


def test_long_conversation_spills_and_crosses_batches(spark, monkeypatch):
    talk = [(i, ("user", "assistant")[i % 7 % 2], f"Line {i}.") for i in range(150)]
    rows = [(1 << 60, *row) for row in talk]
    monkeypatch.setattr(conversations, "IN_MEMORY_BYTES", 100)
    batches = [conversations.pa.RecordBatch.from_pylist(
        [dict(zip("crtxf", (*row, False))) for row in rows[i:i + 11]]) for i in range(0, 150, 11)]
    (got,) = conversations._report(conversations._edits(iter(batches)))
    assert got == (1 << 60, *by_hand(talk))


def test_repaired_turns(spark):
    rows = [(7, 2, "assistant", "Fine."), (7, 0, "user", "How are you?"), (7, 1, "user", "How are you?"),
            (7, 3, "assistant", "And you"), (8, 0, "system", "Be brief.")]
    extra = spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS + ", edit string, step int")
    got = sorted((r.conv_id, r.step, r.edit, r.fault, r.turn, r.role, r.text)
                 for r in conversations.repair_turns(extra).collect())
    assert got == [(7, 0, "K", None, 0, "user", "How are you?"), (7, 1, "D", "duplicate", 1, None, None),
                   (7, 2, "K", None, 2, "assistant", "Fine."), (7, 3, "D", "truncated", 3, None, None),
                   (8, 0, "D", None, 0, None, None)]


def test_empty_table(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert conversations.repair_report(nothing).count() == conversations.repair_turns(nothing).count() == 0


def test_rows_are_shuffled_once(spark):
    plan = conversations.repair_report(spark.createDataFrame([(1, 0, "user", "Hi.")], COLUMNS))
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
