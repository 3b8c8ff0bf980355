"""Made-up documents with the odd rows that every text operator must survive."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id string, kept string, tokens string, place string, findings string, blob string")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgiklmnoprstu", k=draw.randint(2, 8))) for _ in range(words))


def rows() -> list[tuple]:
    long_text = prose(1, 60_000)
    texts = [None, "", " \t\n", "one", "One two\nthree", "one two three", prose(2, 120), prose(2, 120), prose(2, 119) + " end",
             long_text, long_text + " tail", "Ünïcödé 漢字 😀 " * 30, prose(3, 80) + "\r\n\r\n" + prose(4, 80), "x" * 50_000,
             "\n".join([prose(5, 12)] * 9)]
    out = [(i, t, "en" if i % 3 else None, f"site{i % 4}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    out += [out[6], out[6]]  # the same row three times
    out.append((None, prose(6, 70), None, None, None))
    return [(*r, "a", "b", "c", "d", "e", "f") for r in out]
