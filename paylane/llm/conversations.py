"""Repair of damaged conversations by the cheapest edits, found by path ranking over doubled pointers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.session import Staging, checkpoint_dir

WHITE = " \t\n\x0b\x0c\r"
#: Edits in ASCII order: delete, insert, keep, rerole; and what each costs.
EDITS, COSTS = b"DIKR", np.array([3, 2, 0, 2])
DELETE, INSERT, KEEP, REROLE = range(4)
#: First faults of a row.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: A repaired conversation is empty, or an optional system row and pairs of user and assistant rows.
#: Its states: nothing yet, after the system row, after a user row, after an assistant row.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {2: "user", 3: "assistant"}
FINAL = (0, 4, 2, 0)  # what completing the conversation costs in each state once its rows are used up
INITIALS = "sua?"
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


class Repair(NamedTuple):
    """``rows``: the repaired conversations; ``report``: one row per conversation."""

    rows: DataFrame
    report: DataFrame


def repair_conversations(spark: SparkSession, turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> Repair:
    """Edit each conversation at least cost until its roles read: system or not, then user and assistant in turn.

    A conversation's rows count in the order of ``turn``, nulls first, equal turns as they stand in
    the table. Each row has at most one fault: blank (no text but white space), duplicate (an earlier
    row has its role and text) or truncated (it doesn't end in ``.``, ``!`` or ``?``). Blank rows and
    duplicates must go. Deleting costs 3, giving a row the role user or assistant 2, inserting an
    empty one 2, and leaving a truncated row in place 1. Of equally cheap repairs, the one whose edits
    (``D``, ``I``, ``K`` for kept, ``R`` for the role) read least in ASCII order is taken. Null roles and
    texts are empty; an empty or unknown role can't be kept. Rows without a conversation id take no
    part. Other columns are not read.

    ``rows`` has the conversation's id, ``role`` and ``text``; a conversation's rows stand in order in
    one partition, and stream through it. ``report`` has, per id: ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (adjacent roles out of order), ``cost`` and ``audit``.

    Rows are sorted over all partitions, so a conversation of any length is cut where partitions end.
    A cost table for each cut, one row per partition, tells every part what lies behind it. Within a
    part, costs are summed from the end; nodes of cheapest edits are then ranked by their first 1, 2,
    4 ... edits, with pointers that skip as many, and the path is read off these pointers.
    """
    checkpoint_dir(spark)
    staging = Staging(spark, "conversations")
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    given = staging.table("given", turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumn(
        "row", F.monotonically_increasing_id()))

    trimmed = F.rtrim("text", F.lit(WHITE))
    said = [F.xxhash64("role", "text").alias("said_1"), F.xxhash64(F.lit("said"), "role", "text").alias("said_2")]
    place = F.struct("turn", "row")
    initial = F.when(F.startswith("role", F.lit("s")), 0).when(F.startswith("role", F.lit("u")), 1).when(F.startswith("role", F.lit("a")), 2).otherwise(3)
    marked = given.select("conv", "turn", "row", initial.alias("initial"), (trimmed == "").alias("empty"),
                          (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut"), *said)
    # Only what is said twice; staged, a short list is broadcast, and one row stands for any number of copies.
    repeated = staging.table("repeated", marked.groupBy("conv", "said_1", "said_2").agg(
        F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    fault = F.when(F.col("empty"), BLANK).when(~F.col("first").eqNullSafe(place) & F.col("first").isNotNull(), DUPLICATE).when(
        F.col("cut"), TRUNCATED).otherwise(SOUND)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = marked.join(repeated, ["conv", "said_1", "said_2"], "left").select(
        "conv", "turn", "row", (F.col("initial") * 4 + fault).cast("int").alias("kind")).repartitionByRange(
        parts, "conv", "turn", "row").sortWithinPartitions("conv", "turn", "row").withColumn("part", F.spark_partition_id()).checkpoint()

    cuts = _cuts(lines)
    fields = "conv {0}, turn long, row long, part int, edits string, fault int, audit string, cost long, illegal long".format(
        lines.schema["conv"].dataType.simpleString())
    edited = staging.table("edited", lines.mapInArrow(lambda batches: _edit(batches, cuts), fields))

    pieces = F.sort_array(F.collect_list(F.when(F.col("audit").isNotNull(), F.struct("part", "audit"))))
    counts = edited.groupBy("conv").agg(
        *(F.count_if(F.col("fault") == code).alias(name) for code, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))),
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(F.transform(pieces, lambda p: p["audit"]), "").alias("audit"))
    numbers = given.where("turn is not null").groupBy("conv", "turn").agg(F.lit(1).alias("n")).groupBy("conv").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    report = counts.join(numbers, "conv", "left").select(
        F.col("conv").alias(conv_col), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    # A row's edits sort right before the row, so one shuffle brings both together in order.
    nothing = F.lit(None).cast("string")
    both = edited.select("conv", "turn", "row", F.lit(0).alias("kind"), nothing.alias("role"), nothing.alias("text"), "edits").union(
        given.select("conv", "turn", "row", F.lit(1), "role", "text", nothing)).repartition("conv").sortWithinPartitions(
        "conv", "turn", "row", "kind")
    rows = both.select("conv", "role", "text", "edits").mapInArrow(_replay, f"conv {lines.schema['conv'].dataType.simpleString()}, role string, text string")
    return Repair(rows.withColumnRenamed("conv", conv_col), report)


@lru_cache(None)
def cheapest(kind: int, after: tuple) -> tuple[tuple, int, tuple]:
    """What the rest of a conversation costs before a row, given the costs after it, for each state.

    Returns these costs less their minimum, the minimum, and the cheapest edits as (state, edit, next
    state, whether the row is used up). As differences of costs are few, so are the cases.
    """
    initial, fault = INITIALS[kind // 4], kind % 4
    late = int(fault == TRUNCATED)
    moves = [(s, DELETE, s, 3) for s in range(4)]
    if fault not in (BLANK, DUPLICATE):
        moves += [(s, KEEP, step[initial], late) for s, step in enumerate(STEPS) if initial in step]
        moves += [(s, REROLE, to, 2 + late) for s, step in enumerate(STEPS) for to in step.values() if to in ROLES]
    inserts = [(s, to) for s, step in enumerate(STEPS) for to in step.values() if to in ROLES]
    costs = [min(c + after[to] for s, _, to, c in moves if s == state) for state in range(4)]
    for _ in range(2):  # more than two insertions in a row never pay
        for s, to in inserts:
            costs[s] = min(costs[s], 2 + costs[to])
    best = [(s, edit, to, True) for s, edit, to, c in moves if c + after[to] == costs[s] < np.inf]
    best += [(s, INSERT, to, False) for s, to in inserts if 2 + costs[to] == costs[s] < np.inf]
    least = min(costs)
    return tuple(c - least for c in costs), least, tuple(best)


class Part:
    """The rows of one partition, with the borders of its conversations."""

    def __init__(self, batches: Iterator[pa.RecordBatch]) -> None:
        self.table = pa.Table.from_batches(list(batches))
        self.kinds = self.table["kind"].to_numpy()
        conv = self.table["conv"].to_numpy()
        self.starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]])) if len(conv) else np.empty(0, int)
        self.number = self.table["part"][0].as_py() if len(conv) else -1

    def conversation(self, i: int) -> np.ndarray:
        """The kinds of a conversation's rows in this part."""
        return self.kinds[self.starts[i]:(*self.starts[1:], len(self.kinds))[i]]

    def id(self, i: int):
        return self.table["conv"][int(self.starts[i])].as_py()


def _cuts(lines: DataFrame) -> dict[int, tuple]:
    """Per part: the first conversation's state and last role before it, and the last one's costs behind it.

    A few numbers per partition pass through the driver; their count doesn't depend on the rows.
    """
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = Part(batches)
        if len(part.starts):
            edge = part.conversation(0)
            # Costs of the first conversation from each state at its start to each state at its end.
            table = [costs_before(edge, tuple(0 if s == end else np.inf for s in range(4))) for end in range(4)]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part.number], pa.int32()), "first": part.table["conv"].slice(0, 1).combine_chunks(),
                "last": part.table["conv"].slice(len(part.kinds) - 1, 1).combine_chunks(), "single": [len(part.starts) == 1],
                "role": pa.array([part.kinds[-1] // 4], pa.int32()), "costs": [[float(c) for row in table for c in row]]})

    conv = lines.schema["conv"].dataType.simpleString()
    found = sorted(lines.mapInArrow(ends, f"part int, first {conv}, last {conv}, single boolean, role int, costs array<double>").collect(), key=lambda r: r.part)
    behind: dict[int, tuple | None] = {}
    for this, after in zip(found[::-1], [None, *found[:0:-1]]):
        behind[this.part] = None
        if after is not None and after.first == this.last:
            rest = behind[after.part] if after.single and behind[after.part] else FINAL
            costs = [min(after.costs[4 * end + s] + rest[end] for end in range(4)) for s in range(4)]
            behind[this.part] = tuple(int(c - min(costs)) for c in costs)

    going_on = {part: costs for part, costs in behind.items() if costs}

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = Part(batches)
        if part.number in going_on:
            paths = Paths([part.conversation(len(part.starts) - 1)], going_on[part.number])
            yield pa.RecordBatch.from_pydict({"part": pa.array([part.number], pa.int32()), "ends": pa.array([paths.ends()], pa.list_(pa.int32()))})

    ends_of = {r.part: r.ends for r in lines.mapInArrow(states, "part int, ends array<int>").collect()} if going_on else {}
    result, state, role = {}, 0, None
    for this in found:
        result[this.part] = (state, role, behind[this.part])
        if behind[this.part]:
            state, role = ends_of[this.part][state if this.single else 0], this.role
        else:
            state, role = 0, None
    return result


def costs_before(kinds: np.ndarray, after: tuple) -> list[float]:
    """What rows and all behind them cost, for each state before the first of them."""
    total = 0
    for kind in kinds[::-1].tolist():
        after, least, _ = cheapest(kind, after)
        total += least
    return [total + c for c in after]


class Paths:
    """Least cheapest repairs of conversations, as a graph whose nodes are places between rows in a state."""

    def __init__(self, conversations: list[np.ndarray], behind: tuple | None) -> None:
        """``behind`` are the costs behind the last conversation if it goes on elsewhere."""
        sizes = np.array([len(c) for c in conversations])
        self.first = np.concatenate([[0], np.cumsum(sizes + 1)])  # first place of each conversation
        cases: dict[tuple, list[int]] = {}
        for i, kinds in enumerate(conversations):
            after = behind if behind and i == len(conversations) - 1 else FINAL
            for place, kind in zip(range(self.first[i] + len(kinds) - 1, self.first[i] - 1, -1), kinds[::-1].tolist()):
                cases.setdefault((kind, after), []).append(place)
                after = cheapest(kind, after)[0]
        done = self.first[1:] - 1 if not behind else self.first[1:-1] - 1
        found = [(4 * done + s, INSERT, 4 * done + s + 1) for s in (1, 2)]
        for (kind, after), at in cases.items():
            nodes = 4 * np.array(at)
            found += [(nodes + s, edit, nodes + 4 * used + to) for s, edit, to, used in cheapest(kind, after)[2]]
        source = np.concatenate([f[0] for f in found])
        edit = np.concatenate([np.full(len(f[0]), f[1]) for f in found])
        target = np.concatenate([f[2] for f in found])

        # Nodes without an edit are ends: they rank first and point to themselves.
        count = 4 * int(self.first[-1])
        rank, jump = np.zeros(count, np.int64), np.arange(count)
        order = np.lexsort((edit, source))[::-1]
        rank[source[order]], jump[source[order]] = edit[order] + 1, target[order]
        self.jumps, length = [jump], 1
        while length < 3 * sizes.max() + 2:
            jump = self.jumps[-1]
            rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
            self.jumps.append(jump[jump])
            length *= 2
        # Each node's edit is the one whose audit, its own letter and the target's rank, is the least.
        order = np.lexsort((rank[target], edit, source))[::-1]
        self.edit, self.next = np.full(count, -1), np.arange(count)
        self.edit[source[order]], self.next[source[order]] = edit[order], target[order]

    def ends(self) -> list[int]:
        """The state in which the only conversation leaves, for each state in which it enters."""
        return (self.jumps[-1][:4] % 4).tolist()

    def read(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edits of all conversations in order, from the given states on, and the place of each."""
        nodes, at = 4 * self.first[:-1] + states, np.zeros(len(states), np.int64)
        owner = np.arange(len(states))
        for level in range(len(self.jumps) - 1, -1, -1):
            ahead = self.jumps[level][nodes]
            fresh = self.edit[ahead] >= 0
            nodes, at, owner = (np.concatenate([x, y[fresh]]) for x, y in ((nodes, ahead), (at, at + 2**level), (owner, owner)))
        order = np.lexsort((at, owner))
        nodes = nodes[order]
        nodes = nodes[self.edit[nodes] >= 0]
        return self.edit[nodes], nodes // 4


def _edit(batches: Iterator[pa.RecordBatch], cuts: dict[int, tuple]) -> Iterator[pa.RecordBatch]:
    """Every row with its edits; a conversation's last row in a part also has the part's audit, cost and illegal pairs."""
    part = Part(batches)
    if not len(part.starts):
        return
    state, role, behind = cuts[part.number]
    starts, n = part.starts, len(part.kinds)
    paths = Paths([part.conversation(i) for i in range(len(starts))], behind)
    states = np.zeros(len(starts), int)
    states[0] = state
    edits, places = paths.read(states)
    owner = np.searchsorted(paths.first, places, "right") - 1
    last = np.concatenate([starts[1:], [n]]) - 1
    rows = np.minimum(places - owner, last[owner])  # what is inserted at the end goes with the last row

    letters = np.frombuffer(EDITS, np.uint8)[edits].tobytes()
    cost = COSTS[edits] + ((part.kinds[rows] % 4 == TRUNCATED) & (edits >= KEEP))
    initials = part.kinds // 4
    before = np.concatenate([[-1 if role is None else role], initials[:-1]])
    before[starts[1:]] = -1
    legal = np.isin(before * 4 + initials, [INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in LEGAL])
    illegal = (before >= 0) & ~legal

    def strings(sizes: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(letters)).cast(pa.string())

    at_end = np.full(n, -1)
    at_end[last] = np.arange(len(last))
    picked = pa.array(at_end, mask=at_end < 0)
    sums = [pa.array(np.bincount(owners, values, len(starts)).astype(np.int64)) for owners, values in (
        (owner, cost), (np.searchsorted(starts, np.arange(n), "right") - 1, illegal))]
    columns = [*(part.table[c].combine_chunks() for c in ("conv", "turn", "row", "part")), strings(np.bincount(rows, minlength=n)),
               pa.array((part.kinds % 4).astype(np.int32)), strings(np.bincount(owner, minlength=len(starts))).take(picked), *(s.take(picked) for s in sums)]
    whole = pa.RecordBatch.from_arrays(columns, ["conv", "turn", "row", "part", "edits", "fault", "audit", "cost", "illegal"])
    yield from (whole.slice(i, 10_000) for i in range(0, n, 10_000))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits, each of which comes right before its row, to rows in order."""
    conv, state, edits = None, 0, ""
    for batch in batches:
        source, roles, texts = [], [], []
        for i, (this, role, text, new) in enumerate(zip(*(batch[c].to_pylist() for c in ("conv", "role", "text", "edits")))):
            if this != conv:
                conv, state = this, 0
            if new is not None:
                edits = new
                continue
            for edit in edits:
                if edit == "D":
                    continue
                state = STEPS[state][role[0]] if edit == "K" else next(to for to in STEPS[state].values() if to in ROLES)
                source.append(i)
                roles.append(role if edit == "K" else ROLES[state])
                texts.append("" if edit == "I" else text)
        yield pa.RecordBatch.from_arrays([batch["conv"].take(pa.array(source, pa.int64())), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                                         ["conv", "role", "text"])


def transcript_digests(rows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 per conversation over ``role:text`` lines, from rows that stand in order in one partition each.

    Texts stream through the hash, so a conversation of any length takes no memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        conv, state = None, None
        for batch in batches:
            done = []
            for this, role, text in zip(*(batch[c].to_pylist() for c in (conv_col, "role", "text"))):
                if state is None or this != conv:
                    if state is not None:
                        done.append((conv, state.hexdigest()))
                    conv, state = this, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield out(done)
        if state is not None:
            yield out([(conv, state.hexdigest())])

    kind = rows.schema[conv_col].dataType

    def out(done: list[tuple]) -> pa.RecordBatch:
        from pyspark.sql.pandas.types import to_arrow_type
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], to_arrow_type(kind)), pa.array([d[1] for d in done], pa.string())],
                                          [conv_col, "sha256"])

    return rows.mapInArrow(digest, f"{conv_col} {kind.simpleString()}, sha256 string")


def repair_report(spark: SparkSession, turns: DataFrame, listed: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The repair of ``turns`` in figures, with one row for each conversation id of ``listed``.

    A conversation without rows has no gaps, faults or edits, and the digest of an empty text.
    """
    repair = repair_conversations(spark, turns, conv_col)
    found = listed.select(conv_col).where(F.col(conv_col).isNotNull()).distinct().join(repair.report, conv_col, "left").join(
        transcript_digests(repair.rows, conv_col), conv_col, "left")
    return found.select(conv_col, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
