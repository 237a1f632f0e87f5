"""Find documents with nearly the same word sequences, exactly.

A document's set holds its distinct runs of ``WIDTH`` words.  Two documents
link when the Jaccard similarity of their sets is at least ``LEAST`` percent.

1. Documents with equal sets form a class, and one of them stands for it.
2. Similar sets must share one of their first members in any fixed order, as
   many as a set may lack.  Rare members come first, by a table of counts of
   fixed size over the whole corpus, so common passages bring few documents
   together.
3. Each document is compared with the first document that it shares most such
   members with; this joins groups of copies without comparing all their pairs.
4. Where documents that share a member are still apart, an R-tree over their
   group counts (see ``count_tree``) tells which may be similar to another one.
   Only these bring their sets along, and the task that compares them returns
   just the links that join two groups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketry.llm.count_tree import CountTree
from bucketry.llm.graph import components
from bucketry.llm.storage import free_name, stash

WIDTH = 4
LEAST = 85  # percent
GROUPS = 64
SLICE = 1 << 14
HOT = 20_000
BLOCK = 2048
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPACE = re.compile(rb"[ \t-\r]")


_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, *range(9, 14)]] = False
# A random number for each byte, the same for A to Z as for a to z.
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_POWERS = np.cumprod(np.full(1 << 12, _FACTOR, np.uint64))


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * _FACTOR
    return codes ^ (codes >> np.uint64(29))


def _word_codes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: its bytes' numbers times powers of an odd factor, added up."""
    data = np.frombuffer(text, np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    starts = np.cumsum(lengths) - lengths
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else np.cumprod(np.full(longest, _FACTOR, np.uint64))
    places = np.arange(starts[-1] + lengths[-1]) - np.repeat(starts, lengths)
    return _mixed(np.add.reduceat(_BYTES[data[inside]] * powers[places], starts))


def shingles(text: bytes | None, width: int = WIDTH, part: int = 1 << 22) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words, A to Z in lower case.

    A shorter text is one run; a text without words has none.
    """
    text = text or b""
    if len(text) <= part:
        codes = _word_codes(text)
    else:  # in parts that end at white space
        found, at = [], 0
        while at < len(text):
            end = _SPACE.search(text, at + part)
            end = end.end() if end else len(text)
            found.append(_word_codes(text[at:end]))
            at = end
        codes = np.concatenate(found)
    if not len(codes):
        return codes
    width = min(width, len(codes))
    runs = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mixed(runs + codes[i:len(codes) - width + 1 + i])
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


def group_counts(found: np.ndarray) -> bytes:
    """How many members fall into each of ``GROUPS`` groups, or of 2, 4, ... times as many for larger sets.

    About four members a group tell unlike sets apart; a count takes one byte.
    """
    groups = GROUPS
    while True:
        counts = np.bincount((found >> np.uint64(24)).astype(np.int64) & (groups - 1), minlength=groups)
        if 4 * groups >= len(found) and counts.max() < 256:
            return counts.astype("u1").tobytes()
        groups = max(2 * groups, 1 << (len(found) // 4).bit_length())


def folded(counts: list[bytes], groups: int) -> np.ndarray:
    """The counts of several sets for ``groups`` groups, which no set has fewer of."""
    return np.stack([np.frombuffer(c, "u1").reshape(-1, groups).sum(axis=0, dtype=np.int64) for c in counts])


def _counters(docs: DataFrame) -> int:
    """The size of the table of member counts: a million, or more than there are documents up to 16 million."""
    return 1 << min(24, max(20, docs.count().bit_length()))


def _signatures(docs: DataFrame, width: int, counters: int) -> DataFrame:
    """Per document its set's digest, size and group counts; per task its part of the member counts."""
    schema = "doc_id bigint, digest string, n_shingles bigint, counts binary, slice int, part binary"
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, places, waiting = np.zeros(counters, np.int64), [], 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py(), width)
                places.append((found % np.uint64(counters)).astype(np.int64))
                waiting += len(found)
                if waiting > counters:
                    members += np.bincount(np.concatenate(places), minlength=counters)
                    places, waiting = [], 0
                rows.append((doc_id, xxhash.xxh3_128_hexdigest(found.tobytes()), len(found), group_counts(found),
                             None, None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if places:
            members += np.bincount(np.concatenate(places), minlength=counters)
        rows = [(None, None, None, None, i, members[at:at + SLICE].astype("<i8").tobytes())
                for i, at in enumerate(range(0, counters, SLICE))]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def _member_counts(parts: DataFrame, counters: int) -> np.ndarray:
    """The tasks' counts added up: ``counters`` numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[number] = totals.get(number, 0) + np.frombuffer(part.as_py(), "<i8")
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                          pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["slice", "part"])

    counts = np.zeros(counters, np.int64)
    spread = parts.repartition(counters // SLICE, "slice").select("slice", "part")
    for row in spread.mapInArrow(run, "slice int, part binary").collect():
        counts[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["part"], "<i8")
    return counts


def _first_members(docs: DataFrame, counts: np.ndarray, width: int, least: int) -> DataFrame:
    """(member, common, salt, doc_id): the rarest members of each set, as many as it may lack and one more.

    The documents of a very common member are dealt over salts by their sets.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 2**31 - 1).astype(np.int32))
    hot = HOT + 2 * int(counts.mean())  # members that share a counter add to each other's counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = frequent.value
        for batch in batches:
            members, common, salts, owners = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py(), width)
                seen = times[(found % np.uint64(len(times))).astype(np.int64)]
                n = len(found) - -(-least * len(found) // 100) + 1 if len(found) else 0
                # By count, then by hash: ``found`` is sorted, and equal keys keep their order.
                first = np.argsort(seen, kind="stable")[:n]
                members.append(found[first].view(np.int64))
                common.append(seen[first] >= hot)
                salts.append(int(found.sum() >> np.uint64(33)) % (seen[first] // hot + 1))
                owners.append(np.full(n, doc_id, np.int64))
            if members:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(members)), pa.array(np.concatenate(common)),
                     pa.array(np.concatenate(salts).astype(np.int32)), pa.array(np.concatenate(owners))],
                    ["member", "common", "salt", "doc_id"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "member bigint, common boolean, salt int, doc_id bigint")


def _split(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` of every doc_id in ``ids`` and, by chance, of a few others; and all other rows.

    The rows are not moved: a bitmap of hashed ids, 16 to 32 bits for each up to
    32 MB, is sent to them.
    """
    ids = stash(ids.select("doc_id").distinct(), "near-ids")
    slots = 1 << min(28, max(15, 4 + ids.count().bit_length()))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)) + 1
    bucket, bits = free_name(rows, "bucket"), free_name(rows, "bits")
    table = stash(ids.groupBy(F.bitmap_bucket_number(slot).alias(bucket)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias(bits)), "near-bits")
    place = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    marked = rows.withColumn(bucket, F.bitmap_bucket_number(slot)).join(F.broadcast(table), bucket, "left")
    return marked.where(listed).select(*rows.columns), marked.where(~listed).select(*rows.columns)


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(doc_id, members) for the documents in ``wanted`` (doc_id), and perhaps some others."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py(), width).view(np.int64) for t in texts], pa.list_(pa.int64()))

    members = F.arrow_udf(run, "array<bigint>").asNondeterministic()(F.col("text").cast("binary"))
    return _split(docs.select("doc_id", "text"), wanted)[0].select("doc_id", members.alias("members"))


def _may_match(least: int, x: str, y: str) -> Column:
    """Whether the group counts ``x`` and ``y`` allow the similarity."""
    def run(xs: pa.Array, ys: pa.Array) -> pa.Array:
        found = []
        for pair in zip(xs.to_pylist(), ys.to_pylist()):
            a, b = folded(pair, min(map(len, pair)))
            found.append(bool((100 + least) * np.minimum(a, b).sum() >= least * (a.sum() + b.sum())))
        return pa.array(found, pa.bool_())

    return F.arrow_udf(run, "boolean")(x, y)


def _similar(pairs: DataFrame, docs: DataFrame, width: int, least: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""
    pairs = stash(pairs, "near-pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    sets = stash(_sets(docs, ids, width), "near-sets").dropDuplicates(["doc_id"])
    x, y = sets.toDF("a", "x"), sets.toDF("b", "y")
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(x, "a").join(y, "b").where(
        100 * shared >= least * (F.size("x") + F.size("y") - shared)).select("a", "b")


def candidates(counts: list[bytes], parts: np.ndarray, blocks: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of two sets in different ``parts`` whose group counts allow the similarity.

    Where the sets come from two blocks, only pairs across them count: those
    inside a block are searched elsewhere.
    """
    none = np.zeros(0, np.int64)
    if (parts == parts[0]).all():
        return none, none
    a, b = CountTree(folded(counts, GROUPS)).pairs(least, 100)
    apart = parts[a] != parts[b]
    if blocks.min() < blocks.max():
        apart &= blocks[a] != blocks[b]
    a, b = a[apart], b[apart]
    groups = np.array([len(c) for c in counts])
    both = np.minimum(groups[a], groups[b])
    kept = both == GROUPS
    for size in np.unique(both[~kept]):
        pairs = np.flatnonzero(both == size)
        used, places = np.unique(np.stack([a[pairs], b[pairs]]), return_inverse=True)
        points = folded([counts[i] for i in used], size)
        total = points.sum(axis=1)
        for at in range(0, len(pairs), 4096):
            x, y = places.reshape(2, -1)[:, at:at + 4096]
            kept[pairs[at:at + 4096]] = (100 + least) * np.minimum(points[x], points[y]).sum(axis=1) >= least * (
                total[x] + total[y])
    return a[kept], b[kept]


def joining_links(sets: list[np.ndarray], parts: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that join two ``parts``, as few as connect all that similar sets connect."""
    root = {p: p for p in parts.tolist()}

    def find(part: int) -> int:
        while root[part] != part:
            root[part] = part = root[root[part]]
        return part

    links = []
    for a, b in zip(*(x.tolist() for x in candidates([group_counts(s) for s in sets], parts, parts * 0, least))):
        x, y = find(int(parts[a])), find(int(parts[b]))
        if x != y:
            place = np.searchsorted(sets[b], sets[a])
            shared = int((sets[b][np.minimum(place, len(sets[b]) - 1)] == sets[a]).sum())
            if 100 * shared >= least * (len(sets[a]) + len(sets[b]) - shared):
                root[y] = x
                links.append((a, b))
    return links


def _groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[list[tuple]]:
    """Runs of two or more rows that are equal in the first ``n_keys`` columns, without these."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_numpy(zero_copy_only=False) if pa.types.is_list(c.type) else c.to_pylist()
                         for c in batch.columns)):
            if row[:n_keys] != key:
                if len(rows) > 1:
                    yield rows
                key, rows = row[:n_keys], []
            rows.append(row[n_keys:])
    if len(rows) > 1:
        yield rows


def _promising(rows: DataFrame, least: int) -> DataFrame:
    """(meeting, doc_id, component): documents that may be similar to one of another component in the same meeting.

    ``rows`` has member, doc_id, component and counts.  A member's documents are
    dealt into blocks, and each pair of blocks (i, j) is searched on its own.
    What is found in one search is a meeting, known by its documents, since
    those that share one member mostly share many.
    """
    blocks = rows.groupBy("member").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    rows = rows.join(blocks, "member").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("member", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block",
                       "doc_id", "component", "counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _groups(batches, 3):
            block, ids, parts, counts = zip(*found)
            some = np.unique(np.concatenate(candidates(list(counts), np.array(parts), np.array(block), least)))
            if len(some):
                ids, parts = np.array(ids)[some], np.array(parts)[some]
                meeting = xxhash.xxh3_64_intdigest(np.sort(ids).tobytes()) >> 1
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), meeting, np.int64)), pa.array(ids),
                                                  pa.array(parts)], ["meeting", "doc_id", "component"])

    keys = ["member", "i", "j"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        run, "meeting bigint, doc_id bigint, component bigint").distinct()


def _links(rows: DataFrame, docs: DataFrame, width: int, least: int) -> DataFrame:
    """(a, b): links between documents of ``rows`` that join components; a meeting gives fewer than it has documents."""
    rows = stash(_promising(rows, least), "near-promising")
    sets = _sets(docs, rows, width).dropDuplicates(["doc_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _groups(batches, 1):
            ids, parts, members = zip(*found)
            links = joining_links([m.view(np.uint64) for m in members], np.array(parts), least)
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[k] for k in end], pa.int64()) for end in zip(*links)], ["a", "b"])

    return rows.join(sets, "doc_id").select("meeting", "doc_id", "component", "members").repartition(
        "meeting").sortWithinPartitions("meeting").mapInArrow(run, "a bigint, b bigint")


def _still_apart(met: DataFrame, joined: DataFrame, nodes: DataFrame) -> DataFrame:
    """The documents of members that lie in several components.

    Members with the same documents, as those of a shared passage, lead to the
    same pairs; one of them stands for all.
    """
    grouped = met.select("member", "doc_id").join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "member", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    same_docs = [F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("ids"),
                 F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("more_ids")]
    members = grouped.groupBy("member").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), *same_docs).where("x < y").groupBy(
        "n", "ids", "more_ids").agg(F.min("member").alias("member"))
    return grouped.join(members.select("member"), "member").join(
        nodes, F.col("doc_id") == F.col("node")).select("member", "doc_id", "component", "counts")


def group_near_copies(docs: DataFrame, width: int = WIDTH, least: int = LEAST) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Null and wordless texts have no members and link
    with nothing.  Repeated rows of an id fall together; other columns are not
    read.
    """
    counters = _counters(docs)
    signed = stash(_signatures(docs, width, counters), "near-signatures")
    counts = _member_counts(signed.where(F.col("slice").isNotNull()), counters)
    signed = signed.where(F.col("slice").isNull()).drop("slice", "part")
    classes = stash(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("counts").alias("counts")), "near-classes")
    nodes = classes.select("node", "counts").dropDuplicates(["node"])

    # Copies of a set have its members too, so the class's node can stand for them.
    same = Window.partitionBy("member", "salt")
    met = _first_members(docs, counts, width, least).withColumn("hub", F.min("doc_id").over(same)).withColumn(
        "last", F.max("doc_id").over(same)).where("common or hub < last")
    met = stash(met.join(nodes, F.col("doc_id") == F.col("node"), "left_semi").select(
        "member", "common", "doc_id", "hub"), "near-meetings")

    # First round: each document with the hub that it meets most often, and
    # the hubs of one common member with the first of them.
    times = met.where("hub < doc_id").groupBy("doc_id", "hub").count()
    best = times.groupBy("doc_id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("b"))
    hubs = met.where("common").select("member", "hub").distinct()
    tops = hubs.join(hubs.groupBy("member").agg(F.min("hub").alias("b")), "member").where("b < hub")
    pairs = best.toDF("a", "b").union(tops.select(F.col("hub").alias("a"), "b")).distinct()
    pairs = pairs.join(nodes.toDF("a", "x"), "a").join(nodes.toDF("b", "y"), "b").where(_may_match(least, "x", "y"))
    joined = stash(components(_similar(pairs.select("a", "b"), docs, width, least)), "near-groups")

    # Second round: members whose documents are still apart.
    more = _links(_still_apart(met, joined, nodes), docs, width, least)
    joined = components(more.union(joined.select("node", "component")))
    classes = stash(classes.join(joined, "node", "left").select(
        "digest", "copies", F.coalesce("component", "node").alias("component_id")), "near-groups")

    # Fewer than 65,536 sets can have more than that share of all documents
    # each: these are sent to the documents, which other sets meet in a shuffle.
    alone, rest = signed.where("n_shingles = 0"), signed.where("n_shingles > 0")
    often = F.col("copies") * (1 << 16) > signed.count()
    frequent, others = F.broadcast(classes.where(often)), classes.where(~often)
    found = rest.join(frequent, "digest").union(
        rest.join(frequent.select("digest"), "digest", "left_anti").join(others, "digest").select(
            *rest.join(frequent, "digest").columns))
    return found.select("doc_id", "n_shingles", "component_id").union(
        alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row for each group of near copies, all columns kept.

    The row with the group's smallest doc_id stays; of several rows with one
    doc_id, any one.  Null and wordless texts are no copies of others and stay.
    """
    groups = group_near_copies(docs, **options)
    later = groups.where("doc_id <> component_id").select("doc_id")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    listed, others = _split(docs, later.union(repeated))
    later = stash(later.distinct(), "near-dropped")
    return others.union(listed.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(*docs.columns))
