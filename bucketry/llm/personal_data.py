"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the usual written forms.  A character tagger (see
``tagger``), trained on those spans and on other spellings of them, reads every
text in overlapping windows and adds spans that the patterns miss.  Windows are
decoded on their own; their spans are then reconciled over the whole text, and
an added span has to pass the checks of its kind (a card's check digit, an
address's number range) and may not touch a span that is there already.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketry.llm import tagger

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
WINDOW, OVERLAP = 128, 24
REACH = 8 * WINDOW  # code points kept on both sides of a training example

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
# Every text with a span matches this.
_MAY_HOLD = "@|[+][0-9]|[0-9][.][0-9]|[0-9]([ -]?[0-9]){15}"

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    parts = _DIGITS.findall(found)
    digits = "".join(parts)
    if kind == "ip":
        return len(parts) == 4 and all(len(n := p.lstrip("0")) <= 3 and int(n or "0") <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by kind, then start; leftmost and apart within a kind."""
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:  # from each @ outwards, since trying every start would be quadratic
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(("email", start, domain.end()))
        # A local part begins after the last match, and never before the last @.
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return spans


# Symbols of the tagger: letters and digits by class, other ASCII signs by themselves.
_SIGNS = " \n.@+-()_%:/,"
SYMBOLS = np.full(128, 4, np.uint8)
SYMBOLS[[ord(c) for c in "0123456789"]] = 1
SYMBOLS[65:91], SYMBOLS[97:123] = 2, 3
SYMBOLS[[ord(c) for c in _SIGNS]] = np.arange(5, 5 + len(_SIGNS))
N_SYMBOLS = 5 + len(_SIGNS)


def symbols(text: str) -> np.ndarray:
    """A symbol for each code point; 0 fills windows up, letters beyond ASCII count as small ones."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(points < 128, SYMBOLS[np.minimum(points, 127)], 3).astype(np.uint8)


def _respell(kind: str, value: str, rng: np.random.Generator) -> str:
    """Another way in which people write the same thing, for training."""
    if kind == "card":
        digits, sign = re.sub("[^0-9]", "", value), [".", " - ", "  ", "/"][rng.integers(4)]
        return sign.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == "ip":
        return value.replace(".", [" . ", " .", ". "][rng.integers(3)])
    if kind == "phone":
        return value.replace("+", ["00", "(+", "+ "][rng.integers(3)], 1)
    return value.replace("@", [" @ ", "@ ", " @"][rng.integers(3)])


def training_windows(texts: list[str], seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and tags [step, window] around labelled spans, and of as many places without any."""
    rng, codes, tags = np.random.default_rng(seed), [], []

    def add(text: str, spans: list[Span], middle: int) -> None:
        start = max(0, middle - int(rng.integers(10, WINDOW - 10)))
        cut, tag = np.zeros(WINDOW, np.uint8), np.zeros(WINDOW, np.int64)
        part = symbols(text[start:start + WINDOW])
        cut[:len(part)] = part
        for kind, s, e in spans:
            tag[max(0, s - start):max(0, e - start)] = KINDS.index(kind) + 1
        codes.append(cut)
        tags.append(tag)

    for text in texts:
        spans = base_spans(text)
        for kind, start, end in spans:
            add(text, spans, start)
            other = _respell(kind, text[start:end], rng)
            near = text[max(0, start - WINDOW):start]
            changed = near + other + text[end:end + WINDOW]
            kept = [(k, s - start + len(near), min(e, start) - start + len(near)) for k, s, e in spans
                    if e <= start and s >= start - len(near)]
            kept += [(k, s - end + len(near) + len(other), e - end + len(near) + len(other)) for k, s, e in spans
                     if s >= end]
            add(changed, [*kept, (kind, len(near), len(near) + len(other))], len(near))
        for _ in range(2):
            add(text, spans, int(rng.integers(0, len(text) + 1)))
    return np.array(codes).T, np.array(tags).T


def train(texts: list[str], seed: int = 7, **options) -> tagger.Weights | None:
    """A tagger for ``KINDS``; None when the texts hold no labelled span."""
    if not any(base_spans(t) for t in texts):
        return None
    codes, tags = training_windows(texts, seed)
    return tagger.train(codes, tags, N_SYMBOLS, len(KINDS) + 1, seed=seed, **options)


def tagged_spans(texts: list[str], weights: tagger.Weights, most: int = 2048) -> list[list[Span]]:
    """The tagger's spans in each text: windows decoded ``most`` at a time, then reconciled.

    Spans of one kind that meet or overlap across windows are one span.
    """
    found: list[list[Span]] = [[] for _ in texts]
    places: list[tuple[int, int]] = []
    windows = np.zeros((most, WINDOW), np.uint8)

    def flush() -> None:
        tags = tagger.decode(windows[:len(places)].T, weights).T
        for row in np.flatnonzero(tags.any(axis=1)):
            tag, (text, first) = tags[row], places[row]
            edges = np.flatnonzero(np.diff(tag, prepend=0, append=0))
            for start, end in zip(edges, edges[1:]):
                if tag[start]:
                    found[text].append((KINDS[tag[start] - 1], first + int(start), first + int(end)))
        places.clear()

    for number, text in enumerate(texts):
        codes = symbols(text)
        for first in range(0, max(1, len(codes) - OVERLAP), WINDOW - OVERLAP):
            part = codes[first:first + WINDOW]
            windows[len(places), :len(part)] = part
            windows[len(places), len(part):] = 0
            places.append((number, first))
            if len(places) == most:
                flush()
    if places:
        flush()
    for number, spans in enumerate(found):
        whole: list[Span] = []
        for kind, start, end in sorted(spans, key=lambda s: (s[0], s[1])):
            if whole and whole[-1][0] == kind and start <= whole[-1][2]:
                whole[-1] = (kind, whole[-1][1], max(end, whole[-1][2]))
            else:
                whole.append((kind, start, end))
        found[number] = whole
    return found


def _added(text: str, base: list[Span], tagged: list[Span]) -> Iterator[Span]:
    """Tagged spans, without spaces at their edges, that are apart from all others and valid."""
    taken = [(s, e) for _, s, e in base]
    for kind, start, end in tagged:
        value = text[start:end]
        start, end = start + len(value) - len(value.lstrip()), end - len(value) + len(value.rstrip())
        value = text[start:end]
        if kind == "email" and not re.fullmatch(r"[\w.%+-]+ ?@ ?[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", value):
            continue
        # Without a plus sign, a phone number has to start with 00 and be set apart.
        if kind == "phone" and not re.match(r"\(?\+|00[1-9]", value):
            continue
        edges = text[max(0, start - 1):start] + text[end:end + 1]
        if value and _valid(kind, value) and not re.search(r"[0-9A-Za-z]", edges) \
                and all(end <= s or e <= start for s, e in taken):
            taken.append((start, end))
            yield kind, start, end


def find_personal_data(texts: list[str], weights: tagger.Weights | None) -> list[list[tuple]]:
    """For each text its spans (kind, start, end, base) by kind, then start."""
    tagged = tagged_spans(texts, weights) if weights else [[] for _ in texts]
    rows = []
    for text, more in zip(texts, tagged):
        base = base_spans(text)
        spans = [(*s, True) for s in base] + [(*s, False) for s in _added(text, base, more)]
        rows.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return rows


def labelled_texts(docs: DataFrame, most: int) -> list[str]:
    """Texts to train on: for each kind, up to ``most`` documents in which the fixed patterns find it.

    All documents are searched, so that a rare kind has its examples too; they
    are chosen by a hash of their id.  Of a long text, the part around its first
    span of the kind is taken.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("text", pa.string())]))

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            first: dict[str, int] = {}
            for name, start, _ in base_spans(text):
                first.setdefault(name, start)
            rows.append([{"kind": k, "text": text[max(0, at - REACH):at + REACH]} for k, at in first.items()])
        return pa.array(rows, kind)

    found = F.arrow_udf(run, "array<struct<kind:string,text:string>>")("text")
    examples = docs.where(F.col("text").rlike(_MAY_HOLD)).select(
        F.xxhash64("doc_id").alias("order"), F.explode(found).alias("example")).select("order", "example.*")
    # Spark applies the limit in each task before rows of a kind meet.
    place = F.row_number().over(Window.partitionBy("kind").orderBy("order", "text"))
    chosen = examples.withColumn("place", place).where(F.col("place") <= most).collect()
    return list(dict.fromkeys(r["text"] for r in sorted(chosen, key=lambda r: (r["order"], r["kind"], r["text"]))))


def scan(docs: DataFrame, max_texts: int = 400) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text); see ``SPANS``.

    The tagger is trained on the spans in at most ``max_texts`` documents, an
    equal number for each kind; all texts are then read whole.  Null and empty
    texts have no spans; repeated rows are scanned one by one; other columns are
    not read.  Places are code points, end exclusive.
    """
    weights = train(labelled_texts(docs, max_texts // len(KINDS)))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("base", pa.bool_())]))

    def run(texts: pa.Array) -> pa.Array:
        rows = find_personal_data([t or "" for t in texts.to_pylist()], weights)
        return pa.array([[dict(zip(("kind", "start", "end", "base"), s)) for s in spans] for spans in rows], kind)

    return docs.select("doc_id", F.arrow_udf(run, SPANS).asNondeterministic()("text").alias("spans"))
