"""Find credentials in texts and link the parts that belong together.

Three kinds are reported wherever they occur: assignments to a secret name
(``assign``), access identifiers (``access``) and long hexadecimal keys
(``hex``).  Weaker candidates (``user`` names, ``key`` strings of mixed
characters and ``endpoint`` addresses) are reported only when the parts that
complete them lie in the same scope: within ``SCOPE`` code points and with no
blank line between.  An address that names its own user and password is
complete by itself.  The parts of a text are joined by their intervals: sorted
by place, each candidate looks up its nearest partners on both sides.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = ("assign", "access", "hex")
WEAK = ("user", "key", "endpoint")
SCOPE = 200
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Runs are taken whole, so a least length in the pattern drops just the short ones.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_USER = re.compile(r"""\b(?ai:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""")
_KEY = re.compile(r"(?<![A-Za-z0-9/+])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])(?=[A-Za-z/+]*[0-9])"
                  r"[A-Za-z0-9/+]{32,}={0,2}(?![A-Za-z0-9/+=])")
_ENDPOINT = re.compile(r"""\b[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+""")
_OWN_LOGIN = re.compile(r"[^/]+://[^/:@]+:[^/@]+@")

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """The spans that are reported without a partner."""
    lowered = text.lower()
    found: list[Span] = []
    if any(name in lowered for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _weak_spans(text: str, base: list[Span]) -> list[Span]:
    """Candidates that overlap no base span and no earlier candidate."""
    found = [("user", *m.span()) for m in _USER.finditer(text)]
    found += [("key", *m.span()) for m in _KEY.finditer(text)]
    if "://" in text:
        found += [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    taken: list[list[int]] = []  # apart and in order
    for start, end in sorted((s, e) for _, s, e in base):
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(end, taken[-1][1])
        else:
            taken.append([start, end])
    free = []
    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2])):
        at = bisect_left(taken, [end])
        if not at or taken[at - 1][1] <= start:
            taken.insert(at, [start, end])
            free.append((kind, start, end))
    return free


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """The weak candidates whose complementary parts are in scope."""
    weak = _weak_spans(text, base)
    if not weak:
        return []
    parts: dict[str, list[tuple[int, int]]] = {}
    for kind, start, end in base + weak:
        role = {"access": "name", "user": "name", "endpoint": "place"}.get(kind, "secret")
        parts.setdefault(role, []).append((start, end))
        if kind in BASE:
            parts.setdefault(f"sure {role}", []).append((start, end))
    for places in parts.values():
        places.sort()

    def near(role: str, start: int, end: int) -> bool:
        places = parts.get(role, [])
        at = bisect_left(places, (start, end))
        for s, e in places[max(0, at - 1):at + 2]:
            gap = (e, start) if e <= start else (end, s)
            if (s, e) != (start, end) and gap[1] - gap[0] <= SCOPE and "\n\n" not in text[gap[0]:gap[1]]:
                return True
        return False

    kept = []
    for kind, start, end in weak:
        name, secret, place = (near(r, start, end) for r in ("name", "secret", "place"))
        if kind == "endpoint":
            complete = name and secret or _OWN_LOGIN.match(text, start, end)
        elif kind == "user":
            complete = near("sure secret", start, end) or secret and place
        else:
            complete = near("sure name", start, end) or name and place
        if complete:
            kept.append((kind, start, end))
    return kept


def find_credentials(text: str | None) -> list[Span]:
    """All spans of a text by start, then kind as in ``BASE`` and ``WEAK``."""
    if not text:
        return []
    base = base_spans(text)
    # A candidate counts only beside another part, so most texts end here.
    if not base and "://" not in text:
        return []
    order = BASE + WEAK
    return sorted(base + linked_spans(text, base), key=lambda s: (s[1], order.index(s[0])))


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with each stretch of credentials replaced by ``mark``."""
    spans = find_credentials(text)
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def credential_spans(text: Column) -> Column:
    """Array of (kind, start, end) in code points, end exclusive; empty for null."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in find_credentials(t.as_py())]
                         for t in texts], kind)

    return F.arrow_udf(run, SPANS).asNondeterministic()(text)


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text).

    Null and empty texts have no spans; repeated rows are scanned one by one;
    other columns are not read.
    """
    return docs.select("doc_id", credential_spans(F.col("text")).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with credentials blanked out in ``text``; ``n_chars``, if there, follows.

    Null and empty texts stay as they are; repeated rows are cleaned one by one.
    """

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())

    clean = docs.withColumn("text", F.arrow_udf(run, "string").asNondeterministic()(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean
