"""Counts and shares that describe a text, as one struct column.

A word is a run of characters other than space and U+0009 to U+000D.  A null
text has no words; all its counts and shares are 0.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = (
    "mean_word_chars",  # code points a word
    "symbol_share",  # symbols per code point in words
    "upper_share",  # ASCII capitals per code point in words
    "digit_share",  # ASCII digits per code point in words
    "stop_share",  # full stops, question and exclamation marks per word
    "distinct_share",  # different words per word
    "same_as_last_share",  # words equal to the word before, per word
    "repeat_share",  # n_repeat_words per word
    "dup_line_share",  # n_dup_lines per line with a word
)
TYPE = "struct<" + ",".join([f"{c}:bigint" for c in COUNTS] + [f"{c}:double" for c in SHARES]) + ">"

_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))


def repeated_words(words: list, width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words occurring at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def describe(text: str | None) -> tuple:
    """The values of ``COUNTS`` and ``SHARES`` for one text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # splits at exactly the six characters of SPACES
    n = len(words)
    if not n:
        return (0,) * len(COUNTS) + (0.0,) * len(SHARES)
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    return (
        n, chars, symbols, dup_lines, repeats,
        chars / n,
        symbols / chars,
        (len(raw) - len(raw.translate(None, _CAPITALS))) / chars,
        (len(raw) - len(raw.translate(None, _DIGITS))) / chars,
        sum(map(text.count, ".?!")) / n,
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        repeats / n,
        dup_lines / len(lines),
    )


def text_stats(text: Column) -> Column:
    """Struct of the statistics of ``text``, computed once per row.

    The function is marked nondeterministic so that Spark does not run it
    again for each expression that reads one of the fields.
    """

    def run(texts: pa.Array) -> pa.Array:
        columns = zip(*(describe(t.as_py()) for t in texts)) if len(texts) else ((),) * len(COUNTS + SHARES)
        kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(SHARES)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], list(COUNTS + SHARES))

    return F.arrow_udf(run, TYPE).asNondeterministic()(text)
