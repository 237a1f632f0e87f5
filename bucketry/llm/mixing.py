"""Mix sources to target weights, block by block.

The words of each source form one long stream (its documents in a pseudorandom
order) that is cut into blocks of fixed length.  Every source gets as many
slots as its target needs.  A slot takes the block that a pseudorandom
permutation of the source's block numbers gives it, a new permutation for each
pass over the source, and lands in an output shard by hash, so that the counts
of a source over the shards are a multinomial draw with a fixed total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketry.llm.storage import free_name, stash

CHUNKS = 4096
# Primes above any number of blocks that a source may have, so that they share
# no factor with it: multipliers of the permutations of successive passes.
PRIMES = tuple(2**61 - k for k in (1, 31, 45, 229))


def permuted(number: Column, prime: Column, turn: Column, n: Column) -> Column:
    """``number * prime + turn`` modulo ``n``: another order of the numbers below ``n``, which is below 2^47.

    The factor is applied 16 bits at a time, so that no product passes 64 bits.
    """
    factor, found = F.pmod(prime, n), F.lit(0).cast("long")
    for shift in (32, 16, 0):
        digit = F.shiftright(factor, shift).bitwiseAND(F.lit(0xFFFF))
        found = F.pmod(F.pmod(found * 65536, n) + F.pmod(number * digit, n), n)
    return F.pmod(found + turn, n)


def word_count(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) for each source of ``sized`` (source, size).

    Sources in code point order, null last, have the ``weights`` in turn and
    share ``share`` times all words.  No target exceeds ``most`` times its
    source; what is above goes to the others by weight.  That is the level at
    which min(level * weight, most * size) adds up to the total: sources reach
    their limit in the order of limit / weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    rows = (sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
            .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
            .withColumn("full_at", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rows = rows.withColumn("level", level)
    # The filling ends at the first source whose limit is above the level; later levels are lower.
    final = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return rows.select("source", "source_size",
                       F.least(F.col("limit"), F.coalesce(final, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        block: int = 128, shards: int = 1024, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (doc_id, text, source) as (documents, slots).

    ``documents`` has a row per input row: doc_id, source, size, source_size,
    target and ``taken``, the words that the mix takes from it with repeats.
    ``slots`` has a row per piece of a document in the mix: shard, slot,
    doc_id, first_word (from 0) and n_words.  A null or wordless text has size
    0 and is never taken; a null source is a source of its own; repeated rows
    count separately.  ``most`` may be at most 4.  Equal inputs and seeds give
    equal mixes.
    """
    if most > len(PRIMES):
        raise ValueError(f"a source can be repeated at most {len(PRIMES)} times")
    sized = stash(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = stash(source_targets(sized, weights, share, most), "mix-targets")
    key = F.xxhash64("doc_id", "size", F.lit(seed))
    rows = sized.withColumn("key", key).withColumn("chunk", F.pmod("key", F.lit(CHUNKS)))
    # A document's place in its source's stream: the words of earlier chunks and
    # of earlier documents in its own chunk.
    inside = Window.partitionBy("source", "chunk").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "chunk").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("chunk").alias("c"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("chunk_start"))
    placed = rows.withColumn("row", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c"))) \
        .withColumn("start", F.col("row") + F.col("chunk_start")).drop("s", "c", "row", "chunk_start", "chunk", "key")
    placed = placed.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    placed = stash(placed, "mix-places")

    n_blocks = F.ceil(F.col("source_size") / F.lit(block)).cast("long")
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))))
    first = F.greatest(F.col("start"), F.col("block") * block)
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block)
    pieces = pieces.select("source", "block", "doc_id", (first - F.col("start")).alias("first_word"),
                           (first - F.col("block") * block).alias("at"), (last - first).alias("n_words"),
                           F.col("start").alias("doc_start"))

    # Each block is listed once, by the document that holds its first word.
    blocks = placed.where("size > 0").withColumn("from", F.ceil(F.col("start") / block)).withColumn(
        "to", F.floor((F.col("start") + F.col("size") - 1) / block)).where(F.col("from") <= F.col("to"))
    blocks = blocks.select("source", "source_size", "target", n_blocks.alias("n_blocks"),
                           F.explode(F.sequence("from", "to")).alias("block"))
    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1, F.lit(0)))
    draws = blocks.withColumn("pass", F.explode(passes))
    prime = F.element_at(F.array(*[F.lit(p).cast("long") for p in PRIMES]), F.col("pass") + 1)
    turn = F.pmod(F.xxhash64("source", "pass", F.lit(seed)), F.col("n_blocks"))

    def position(number: Column) -> Column:
        return permuted(number, prime, turn, F.col("n_blocks"))

    # The last block may be short, so later slots of its pass start earlier.
    short = F.col("n_blocks") * block - F.col("source_size")
    slot = position(F.col("block"))
    begins = slot * block - F.when(slot > position(F.col("n_blocks") - 1), short).otherwise(F.lit(0))
    wanted = F.round("target").cast("long") - F.col("pass") * F.col("source_size") - begins
    draws = draws.select("source", "block", (F.col("pass") * F.col("n_blocks") + slot).alias("slot"),
                         F.least(wanted, F.lit(block)).alias("take")).where("take > 0")
    draws = draws.withColumn("shard", F.pmod(F.xxhash64("source", "slot", F.lit(seed + 1)), F.lit(shards)))

    d, p = draws.alias("d"), pieces.alias("p")
    slots = p.join(d, F.col("p.source").eqNullSafe(F.col("d.source")) & (F.col("p.block") == F.col("d.block"))).select(
        "shard", "slot", "p.source", "doc_id", "doc_start", "first_word",
        F.least(F.col("n_words"), F.col("take") - F.col("at")).alias("n_words")).where("n_words > 0")
    taken = slots.groupBy("source", "doc_id", "doc_start").agg(F.sum("n_words").alias("taken"))
    a, t = placed.alias("a"), taken.alias("t")
    documents = a.join(t, (F.col("a.doc_id") == F.col("t.doc_id")) & (F.col("a.start") == F.col("t.doc_start"))
                       & F.col("a.source").eqNullSafe(F.col("t.source")) & (F.col("a.size") > 0), "left").select(
        "a.doc_id", "a.source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return documents, slots.drop("source", "doc_start")


def mixed_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """``docs`` as the mix uses them: dropped, kept once or repeated, with all columns.

    A document appears taken / size times, rounded up or down by a hash of its
    id so that sources keep their targets.  Wordless documents are not taken.
    Repeated ``doc_id`` values share one count, their mean.  One shuffle brings
    the texts to their counts; then each task sorts its documents by the shard
    and slot that the mix gives each copy, which parts copies and sources.
    """
    documents, slots = mix(docs, seed=seed, **options)
    copies, places, key = (free_name(docs, n) for n in ("copies", "places", "mixed_id"))
    chance = F.pmod(F.xxhash64(key, F.lit(seed + 2)), F.lit(1 << 20)) / float(1 << 20)
    counts = documents.where("taken > 0").groupBy(F.col("doc_id").alias(key)).agg(
        (F.sum("taken") / F.sum("size")).alias("times"))
    # A document starts at most once in each pass over its source.
    starts = slots.where("first_word = 0").groupBy(F.col("doc_id").alias(key)).agg(
        F.sort_array(F.collect_set(F.struct("shard", "slot"))).alias(places))
    counts = stash(counts.select(key, F.floor(F.col("times") + chance).cast("int").alias(copies)).where(
        F.col(copies) > 0).join(starts, key, "left"), "mix-copies")
    joined = docs.repartition("doc_id").join(counts.hint("shuffle_hash"), docs["doc_id"] == counts[key])
    joined = joined.withColumn(copies, F.explode(F.sequence(F.lit(0), F.col(copies) - 1)))
    # A copy whose start the mix leaves out has a place by hash.
    other = F.struct(F.pmod(F.xxhash64(key, copies), F.lit(1024)).alias("shard"), F.xxhash64(copies, key).alias("slot"))
    return joined.withColumn(places, F.coalesce(F.get(places, F.col(copies)), other)).sortWithinPartitions(
        places).select(*docs.columns)
