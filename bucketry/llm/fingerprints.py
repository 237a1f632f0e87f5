"""Fingerprints of texts that tell how much two versions differ.

A text is cut into paragraphs, and long ones into pieces of about ``PIECE``
bytes.  The digests of the pieces go into an invertible Bloom lookup table:
three rows of cells that hold a count, a sum of digests and a check sum.  Two
tables subtract cell by cell, which leaves only the digests of pieces that
differ; cells with a single digest are then peeled off until nothing is left.
Tables fold to half their size by adding their halves, so a comparison starts
small and is repeated with larger tables as long as peeling fails.  Stored
tables have room for the changes of an edit; where texts differ more, larger
tables are made from their digests.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = 48
_PIECES = re.compile(rb"[^\n]{1,%d}[^\n ]{0,256}\n*|\n+" % PIECE)
_CELL = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ROWS = np.arange(3)[:, None]
_SHIFTS = np.array([[0], [21], [42]], np.uint64)
STORED_WIDTH, MOST_WIDTH = 1 << 21, 1 << 26


def piece_digests(text: str | None) -> np.ndarray:
    """A 64-bit digest for each piece; a repeated piece gets another one each time."""
    seen: dict[bytes, int] = {}
    digests = []
    for piece in _PIECES.findall((text or "").encode()):
        times = seen.get(piece, 0)
        seen[piece] = times + 1
        digests.append(xxhash.xxh3_64_intdigest(piece, times))
    return np.array(digests, np.uint64)


def _checks(digests: np.ndarray) -> np.ndarray:
    mixed = digests * _MIX
    return ((mixed ^ (mixed >> np.uint64(29))) * _MIX >> np.uint64(32)).astype(np.uint32)


def _places(digests: np.ndarray, width: int) -> np.ndarray:
    bits = digests >> _SHIFTS
    if width > STORED_WIDTH:  # the last row has no more bits of its own and goes on with the first ones
        bits |= digests << (np.uint64(64) - _SHIFTS) % np.uint64(64)
    return (bits & np.uint64(width - 1)).astype(np.int64)


def sketch(digests: np.ndarray, width: int | None = None) -> np.ndarray:
    """The table of some digests: 3 rows, their width a power of two that grows with the number."""
    if width is None:
        width = 4
        while width < min(0.35 * len(digests), STORED_WIDTH):
            width *= 2
    cells = np.zeros(3 * width, _CELL)
    at = (_places(digests, width) + _ROWS * width).ravel()
    cells["count"] = np.bincount(at, minlength=3 * width)
    for name, values in (("digests", digests), ("checks", _checks(digests))):
        sums = np.zeros(3 * width, values.dtype)
        np.add.at(sums, at, np.tile(values, 3))
        cells[name] = sums
    return cells.reshape(3, width)


def to_text(cells: np.ndarray) -> str:
    return base64.b64encode(cells.tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), _CELL).reshape(3, -1)


def _fold(column: np.ndarray, width: int) -> np.ndarray:
    return column.reshape(3, -1, width).sum(axis=1, dtype=column.dtype)


def peel(a: np.ndarray, b: np.ndarray, width: int) -> tuple[list[int], list[int]] | None:
    """The digests only in ``a`` and only in ``b``, or None when too many differ for this width."""
    count, digests, checks = ((_fold(a[n], width) - _fold(b[n], width)).ravel().tolist()
                              for n in ("count", "digests", "checks"))
    only_a, only_b = [], []
    # Plain numbers, since most tables are too small for array operations to pay off.
    mix, low, places = int(_MIX), (1 << 64) - 1, width - 1
    single = [cell for cell, n in enumerate(count) if n == 1 or n == -1]
    while single:
        cell = single.pop()
        sign = count[cell]
        if sign != 1 and sign != -1:
            continue
        digest = sign * digests[cell] & low
        mixed = digest * mix & low
        check = ((mixed ^ mixed >> 29) * mix & low) >> 32
        bits = digest | digest << 64
        cells = (bits & places, width + (bits >> 21 & places), 2 * width + (bits >> 42 & places))
        if check != sign * checks[cell] & 0xFFFFFFFF or cell not in cells:
            continue
        (only_a if sign == 1 else only_b).append(digest)
        for cell in cells:
            count[cell] -= sign
            digests[cell] = digests[cell] - sign * digest & low
            checks[cell] = checks[cell] - sign * check & 0xFFFFFFFF
            if count[cell] == 1 or count[cell] == -1:
                single.append(cell)
    return None if any(count) or any(digests) or any(checks) else (only_a, only_b)


def likeness(a: np.ndarray, b: np.ndarray, digests: tuple[np.ndarray, np.ndarray] | None = None) -> float:
    """Shared pieces as a part of all pieces of two texts, from their tables.

    With the ``digests`` of both texts, tables are made anew at double width
    until the difference can be peeled, so the result is exact.  From stored
    tables alone, a difference that they cannot hold is estimated from the
    spread of the counts; so is one with equal digests of unequal pieces, which
    no width can tell apart.
    """
    sizes = int(a["count"][0].sum()), int(b["count"][0].sum())
    if a.shape == b.shape and a.tobytes() == b.tobytes():
        return 1.0
    most = min(a.shape[1], b.shape[1])
    count = (_fold(a["count"], most) - _fold(b["count"], most)).astype(float)
    surplus = sizes[0] - sizes[1]
    spread = ((count**2).sum() - 3 * surplus**2 / most) / 3 / (1 - 1 / most)
    differing = min(max(spread, abs(surplus)), sum(sizes))
    # Peeling needs about 1.25 cells for each digest that differs.
    width = 4
    while 3 * width < 1.25 * differing:
        width *= 2
    if digests is None:
        width = min(width, most)
    # At 64 cells a digest, only equal digests still keep each other from being peeled.
    last = most if digests is None else min(MOST_WIDTH, max(1 << 16, 64 * sum(sizes)))
    while width <= last:
        if width > most:
            a, b = (sketch(d, width) for d in digests)
        if found := peel(a, b, width):
            differing = len(found[0]) + len(found[1])
            break
        width *= 2
    return (sum(sizes) - differing) / (sum(sizes) + differing)


FOUND = "struct<fingerprint:string,edited_fingerprint:string,near_edited:double,near_next:double>"


def compare_versions(text: Column, edited: Column, following: Column) -> Column:
    """Fingerprints of a text and its edited version, and the text's likeness to that and to another text.

    See ``FOUND``.  Null texts count as empty, and two empty texts have likeness 1.
    """
    kind = pa.struct([("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                      ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def run(texts: pa.Array, edits: pa.Array, others: pa.Array) -> pa.Array:
        rows = []
        for versions in zip(texts, edits, others):
            digests = [piece_digests(v.as_py()) for v in versions]
            own, changed, other = map(sketch, digests)
            rows.append({"fingerprint": to_text(own), "edited_fingerprint": to_text(changed),
                         "near_edited": likeness(own, changed, (digests[0], digests[1])),
                         "near_next": likeness(own, other, (digests[0], digests[2]))})
        return pa.array(rows, kind)

    return F.arrow_udf(run, FOUND).asNondeterministic()(text, edited, following)
