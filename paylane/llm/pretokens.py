"""Splitting texts into the pieces that public tokenizers encode one by one.

The patterns here are written for texts of common Latin characters only, where a plain character
class says exactly what a letter, number or space is. ``PLAIN`` recognises such texts. Any other
text, and any that spells a special token, goes whole through the tokenizer library.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

_LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017e"
#: Characters whose class is the same in every version of Unicode tables. Digits above 127,
#: dotted capital I (whose lower case is two characters) and control characters are left out.
PLAIN = re.compile(r"[\t\n\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u012f\u0131-\u017e\u2010-\u2027\u20ac]*")
#: Pieces of the byte-level vocabulary: a word, number or signs with the space before it, or spaces.
SPACED = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+")
#: Pieces of the vocabulary with word ends: lower-case words, single digits or signs; spaces are dropped.
BARE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+")
#: Entries that a worker's cache of pieces may hold.
CACHE = 500_000


def is_plain(text: str, special: tuple[str, ...]) -> bool:
    return PLAIN.fullmatch(text) is not None and not any(s in text for s in special)


def tokenizer_file(spark: SparkSession, path: str):
    """The tokenizer's definition (a few megabytes, whatever the data), sent to every executor once."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def special_tokens(definition: str) -> tuple[str, ...]:
    return tuple(t["content"] for t in json.loads(definition)["added_tokens"])
