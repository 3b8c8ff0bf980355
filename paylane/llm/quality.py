"""Quality rules as a short-circuit cascade, ordered by rejections per second of work."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\r\x0b\x0c"
_SYMBOLS = "#*$%&|<>"
#: Documents sampled to estimate each rule's cost and selectivity. They decide the order, never a verdict.
SAMPLE_DOCS = 2_000


class TextCounts:
    """Counts of one text, each made when first asked for. Words are runs of anything but ``_SPACES``."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def lines(self) -> list[str]:
        """Lines that have a word."""
        return [line for line in self.text.split("\n") if line.strip(_SPACES)]

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, _SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of three that occur at least twice, the first time included."""
        n = self.n_words
        if n < 4:
            return 0
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in self.words), np.int64, n)
        pairs = ids[:-1] * len(number) + ids[1:]
        if len(number) ** 3 >= 2**63:
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        again = times[window] > 1
        inside = np.zeros(n, bool)
        for i in range(3):
            inside[i:n - 2 + i] |= again
        return int(inside.sum())


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[TextCounts], bool]


#: The first two reject texts without substance; the rest, texts that hardly any writer produces.
RULES = (
    QualityRule("too_few_words", lambda t: t.n_words < 50),
    QualityRule("repeated_phrases", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
    QualityRule("many_symbols", lambda t: 10 * t.n_symbols > 3 * t.n_words),
    QualityRule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    QualityRule("odd_word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
)


def judge_quality(docs: DataFrame, rules: tuple[QualityRule, ...] = RULES, measures: tuple[str, ...] = (),
                  text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``rejected_by``, the first rule that rejects its text, or null.

    A sample tells each rule's seconds and rejections; rules run by rejections per second, and a
    text's later rules are skipped once one rejects it. The order changes which of several failing
    rules is named, never whether a text is rejected. A null text is empty. ``measures`` names counts
    of ``TextCounts`` to return for every row, rejected or not. All other columns stay, except those
    that have a returned column's name.
    """
    order = rule_order(docs.select(F.col(text_col).alias("text")), rules)
    ranked = [rules[i] for i in order]
    kept = [c for c in docs.columns if c not in (*measures, "rejected_by")]
    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).schema
    for m in measures:
        schema = schema.add(m, "long")
    schema = schema.add("rejected_by", "string")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values: list[list] = [[] for _ in (*measures, "rejected_by")]
            for text in batch[text_col]:
                counts = TextCounts(text.as_py())
                for column, m in zip(values, measures):
                    column.append(getattr(counts, m))
                values[-1].append(next((r.name for r in ranked if r.rejects(counts)), None))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array(v, pa.int64()) for v in values[:-1]), pa.array(values[-1], pa.string())],
                schema.names)

    return docs.mapInArrow(judge, schema)


def rule_order(texts: DataFrame, rules: tuple[QualityRule, ...]) -> list[int]:
    """Indexes of the rules by rejections per second on a sample, the best first."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                for i, rule in enumerate(rules):
                    counts = TextCounts(text)
                    start = time.perf_counter()
                    rejected[i] += rule.rejects(counts)
                    seconds[i] += time.perf_counter() - start
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(seconds), pa.array(rejected)],
                                         ["rule", "seconds", "rejected"])

    share = min(1.0, SAMPLE_DOCS / max(texts.count(), 1))
    totals = texts.sample(share, seed=1).mapInArrow(measure, "rule int, seconds double, rejected long").groupBy("rule").agg(
        F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()
    value = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in totals}
    return sorted(range(len(rules)), key=lambda i: (-value.get(i, 0.0), i))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, all counts, ``base_failed`` (the first two rules), ``kept`` and ``rejected_by``."""
    judged = judge_quality(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), RULES, MEASURES)
    return judged.select(F.col("id").alias(id_col), *MEASURES,
                         F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words").alias("base_failed"),
                         F.col("rejected_by").isNull().alias("kept"), "rejected_by")
