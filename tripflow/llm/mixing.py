"""Mix sources to target weights by drawing fixed-length blocks of packed words.

Each source's texts, in order of ``doc_id``, form one stream of words that is cut
into blocks of equal length.  The mix is a number of slots per source; each slot
falls into a random output shard and takes the block that a pseudorandom
permutation of the source's block numbers gives it.  A slot and its block meet by
an equi-join on (source, block), so a source with a third of all words is as many
small keys as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.text import n_words, words
from tripflow.operators.joins import bounded_broadcast
from tripflow.plans.store import ensure_checkpoint_dir

#: Words in a block.
BLOCK_WORDS = 256
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Most times a source may be repeated in the mix.
MAX_REPEATS = 3
#: Rows that one prefix sum handles at a time, on average.
ROWS_PER_BUCKET = 10_000
#: Primes that step through the blocks of a source; one that does not divide their number visits each once.
STEPS = (786_433, 611_953, 514_229, 433_471, 371_087, 262_147)
SEED = 20_011


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``sid`` (its rank), ``source_size`` and ``target`` words of every source.

    Sources share the words of all by weight; a target stops at ``max_repeats``
    times its source's size and the excess goes to the others by weight.  Ordered
    by size per weight, the sources that stop come first, so one running sum over
    the table of sources finds where the sharing level settles.
    """
    by_rank = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "sid")
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("sid") - 1) % len(weights)).cast("double")
    table = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("*", F.row_number().over(by_rank).alias("sid"))
        .select("*", weight.alias("weight"), (F.lit(max_repeats) * F.col("source_size")).cast("double").alias("cap"))
        .select(
            "*",
            (
                (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                / F.sum("weight").over(rest)
            ).alias("level"),
        )
    )
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "sid", "level")))
    return table.select("*", open_level.over(everything)["level"].alias("share")).select(
        "source", "sid", "source_size", F.least("cap", F.col("share") * F.col("weight")).alias("target")
    )


def _streams(sizes: DataFrame, n_rows: int) -> DataFrame:
    """Each text's first word number in its source's stream, by a two-level prefix sum."""
    n_buckets = max(1, -(-n_rows // ROWS_PER_BUCKET))
    low, high = sizes.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // n_buckets))
    rows = sizes.withColumn("bucket", F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / width), F.lit(-1)))
    earlier = Window.partitionBy("sid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("sid", "bucket").agg(F.sum("size").alias("words"))
    bases = sums.select("sid", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("sid", "bucket").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(bases, ["sid", "bucket"])
        .select("sid", "row", "doc_id", "size", (F.col("base") + F.col("inside")).alias("start"))
    )


def _slots(targets: DataFrame, block_words: int, n_shards: int, seed: int) -> DataFrame:
    """One row per drawn block: ``shard``, ``sid``, ``pass``, ``block`` and how many of its ``words`` to take.

    A source gives as many words as its target says.  Every slot picks an output
    shard at random, so each shard's source counts are a multinomial draw, given
    the sources' totals.  The last block of a stream, which may be short, comes
    last in a pass; the others are visited in a pseudorandom order that differs
    from pass to pass.
    """
    size, full, slot = F.col("source_size"), F.col("full_blocks"), F.col("slot")
    per_pass = F.ceil(size / block_words)
    step: Column = F.lit(1)
    for prime in STEPS:
        step = F.when(full % prime != 0, F.lit(prime)).otherwise(step)
    hashed = lambda *c: F.pmod(F.xxhash64(F.lit(seed), "sid", *c), F.lit(1 << 31))
    passes = targets.where(size > 0).select(
        "*",
        F.floor(size / block_words).alias("full_blocks"),
        F.explode(F.sequence(F.lit(0), F.floor(F.col("target") / size))).alias("pass"),
    )
    left = F.least(size, F.floor("target") - F.col("pass") * size)
    chunks = passes.select("*", left.alias("left"), per_pass.alias("per_pass")).where("left > 0")
    # Two explodes keep the arrays short for sources with very many blocks.
    chunks = chunks.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.ceil(F.col("left") / block_words) - 1) / 4096))).alias("chunk")
    )
    chunks = chunks.repartition("sid", "pass", "chunk")
    last = F.least(F.col("chunk") * 4096 + 4095, F.ceil(F.col("left") / block_words) - 1)
    slots = chunks.select("*", F.explode(F.sequence(F.col("chunk") * 4096, last)).alias("slot"))
    block = F.when(slot < full, F.pmod(slot * step + hashed("pass") % full, full)).otherwise(full)
    words = F.least(F.lit(block_words), F.col("left") - slot * block_words)
    return slots.select(
        F.pmod(F.xxhash64(F.lit(seed + 1), "sid", "pass", "slot"), F.lit(n_shards)).alias("shard"),
        "sid",
        "pass",
        block.alias("block"),
        words.alias("words"),
    )


def mix_sources(
    docs: DataFrame, block_words: int = BLOCK_WORDS, n_shards: int = 64, seed: int = SEED, row_col: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Draw the mix; returns (documents, pieces).

    ``documents`` has a row per input row: ``row`` (from ``row_col``, if that column numbers the rows), ``doc_id``, ``size`` in words,
    its ``source_size`` and ``target``.  ``pieces`` lists what the mix takes:
    ``row``, ``shard``, ``pass``, and the words ``first`` to ``last`` (end
    exclusive) of the text.  A source's pieces add up to its target, rounded down,
    and no text is taken more than three times.  Null and empty texts have size 0
    and no pieces; a null source is a source of its own; repeated rows count each;
    an empty table gives two empty ones.  The same input and seed give the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # The checkpoint fixes the row numbers, by which pieces and documents meet again.
    row = docs[row_col] if row_col else F.monotonically_increasing_id()
    sizes = docs.select(row.alias("row"), docs["doc_id"], docs["source"], n_words(docs["text"]).alias("size")).checkpoint()
    targets = source_targets(sizes).checkpoint()
    known = bounded_broadcast(targets.select(F.col("source").alias("s"), "sid", "source_size", "target"), 100_000)
    documents = sizes.join(known, sizes["source"].eqNullSafe(F.col("s"))).drop("s")
    streams = _streams(documents.where("size > 0"), sizes.count())
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    parts = streams.select("*", F.explode(F.sequence(first, last)).alias("block"))
    lo = F.greatest(F.col("block") * block_words, "start")
    hi = F.least(F.col("block") * block_words + F.col("words"), F.col("start") + F.col("size"))
    # Slots unfold from a tiny table, which Spark would take for small enough to broadcast.
    slots = _slots(targets, block_words, n_shards, seed).hint("merge")
    pieces = (
        parts.join(slots, ["sid", "block"])
        .select("doc_id", "row", "shard", "pass", (lo - F.col("start")).alias("first"), (hi - F.col("start")).alias("last"))
        .where("first < last")
    )
    return documents, pieces


def words_taken(docs: DataFrame) -> DataFrame:
    """Per input row: ``doc_id``, ``size``, ``source_size``, ``target`` and the words ``taken``, repeats counted."""
    documents, pieces = mix_sources(docs)
    taken = pieces.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, row_col: str | None = None) -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row per document and pass.

    A text that a pass takes whole is unchanged; of another, the taken words are
    kept, in order and one space apart.  ``n_chars`` is that of the new text.  Null and
    empty texts are never taken; repeated rows count each.  ``row_col`` names a column
    that numbers the rows; without one, a numbered copy is written first.
    """
    # The table's own columns travel in one, so that their names don't matter here.
    number = docs[row_col] if row_col else F.monotonically_increasing_id()
    numbered = docs.select(number.alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    if not row_col:
        ensure_checkpoint_dir(docs.sparkSession)
        numbered = numbered.checkpoint()
    documents, pieces = mix_sources(numbered.select("row", "doc.doc_id", "doc.source", "doc.text"), row_col="row")
    taken = pieces.groupBy("row", "pass").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("parts"))
    whole = taken.join(documents.select("row", "size"), "row")
    text, tokens = F.col("doc.text"), F.col("tokens")
    n_taken = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"])
    cut = F.flatten(F.transform("parts", lambda p: F.slice(tokens, (p["first"] + 1).cast("int"), (p["last"] - p["first"]).cast("int"))))
    rows = numbered.join(whole, "row").select("doc", "parts", F.when(n_taken < F.col("size"), words(text)).alias("tokens"))
    rows = rows.select("doc", F.when(tokens.isNull(), text).otherwise(F.array_join(cut, " ")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
