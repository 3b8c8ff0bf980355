"""Conversation repair against an exhaustive search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from paylane.llm.conversations import repair_conversations, repair_report

WHITE = " \t\n\x0b\x0c\r"
STEPS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
SCHEMA = "conv_id long, turn long, role string, text string, note string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        end = text.strip(WHITE)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest_repair(rows):
    """(cost, edits, repaired lines), by comparing whole repairs from every row and state on."""
    def better(options):
        return min((o for o in options if o), key=lambda o: o[:2], default=None)

    def with_inserts(best):
        for _ in range(4):
            best = [better([best[s], *((best[to][0] + 2, "I" + best[to][1], [{"u": "user:", "a": "assistant:"}[r], *best[to][2]])
                                       for r, to in STEPS[s].items() if r != "s" and best[to])]) for s in range(4)]
        return best

    best = with_inserts([(0, "", []), None, None, (0, "", [])])
    for (_, role, text), fault in zip(rows[::-1], faults(rows)[::-1]):
        options = [[(best[s][0] + 3, "D" + best[s][1], best[s][2])] for s in range(4)]
        late = fault == "truncated"
        for s in range(4):
            for r, to in STEPS[s].items() if fault in ("", "truncated") else ():
                cost, edits, lines = best[to]
                if role[:1] == r:
                    options[s].append((cost + late, "K" + edits, [f"{role}:{text}", *lines]))
                if r != "s":
                    options[s].append((cost + 2 + late, "R" + edits, [f"{dict(u='user', a='assistant')[r]}:{text}", *lines]))
        best = with_inserts([better(o) for o in options])
    return best[0]


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    turns, roles, found = [t for t, _, _ in rows if t is not None], [r[:1] for _, r, _ in rows], faults(rows)
    cost, edits, lines = cheapest_repair(rows)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(conversations: int, longest: int, seed: int):
    draw = random.Random(seed)
    return [(c, draw.choice([None, *range(-2, 9)]) if longest < 20 else t, draw.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]),
             draw.choice(["Yes.", "No!", "Why?", "cut off", " \n", "", None, "Fine. \t", f"{draw.random()}."]), "x")
            for c in range(conversations) for t in range(draw.randint(1, longest))]


def check(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    by_id = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_id[conv].append((turn, role, text))
    found = {r[0]: tuple(r)[1:] for r in repair_report(spark, table, table).collect()}
    assert found == {conv: expected(turns) for conv, turns in by_id.items()}


def test_matches_exhaustive_search(spark):
    check(spark, made_up(150, 9, seed=1))


def test_a_conversation_that_spans_partitions(spark):
    # Nearly all rows belong to two conversations, so each is cut at several partition borders.
    check(spark, made_up(2, 600, seed=2) + [(9, 0, "user", "Hello.", "x"), (9, 1, "assistant", "Hi.", "x")])


def test_repaired_rows(spark):
    rows = [(1, 0, "user", "Hi.", "x"), (1, 1, "user", "Still there?", "x"), (1, 1, "user", "Still there?", "x"), (1, 2, "assistant", "Yes", "x")]
    repair = repair_conversations(spark, spark.createDataFrame(rows, SCHEMA).coalesce(1))
    assert [tuple(r) for r in repair.rows.collect()] == [
        (1, "user", "Hi."), (1, "assistant", ""), (1, "user", "Still there?"), (1, "assistant", "Yes")]
    assert [tuple(r) for r in repair.report.collect()] == [(1, 0, 0, 1, 1, 2, 6, "KIKDK")]


def test_empty_tables_and_missing_ids(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_report(spark, nothing, nothing).count() == 0
    rows = spark.createDataFrame([(None, 0, "user", "Hi.", "x")], SCHEMA)
    listed = spark.createDataFrame([(5,), (None,)], "conv_id long")
    assert [tuple(r) for r in repair_report(spark, rows, listed).collect()] == [
        (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]


@pytest.mark.parametrize("column", ["part", "row", "kind", "edits"])
def test_other_columns_may_have_any_name(spark, column):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes.", "x")], SCHEMA).withColumnRenamed("note", column)
    assert repair_conversations(spark, rows).report.first()["audit"] == "KK"
