"""Order MinHash fingerprints: likeness that follows edit distance, in built-in functions only.

A text's three-word windows are numbered by occurrence and hashed onto a ring.
Each sketch starts at its own point of the ring, takes the next few windows, puts
them back in text order and hashes the tuple.  Equal sketches thus need the same
windows in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.text import id_and_text, words

WINDOW_WORDS = 3
#: Sketches in a fingerprint, and hexadecimal digits for each.
SKETCHES, DIGITS = 32, 4
#: Texts that one ordered run of neighbours holds on average.
ROWS_PER_RUN = 1_000

#: A window is one long: hash bits above its position in the text.
_AT_BITS = 28
_AT_MASK = (1 << _AT_BITS) - 1


def with_fingerprint(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """``rows`` with the fingerprint of ``text_col`` as ``name``; equal texts have equal ones.

    Each step is a column of its own, so nothing is worked out twice.  A text under
    three words has one window; an empty one has the window of no words.
    """
    keep = rows.columns
    tokens, packed, repeats, ring, heads = (F.col(f"_{x}") for x in ("tokens", "packed", "repeats", "ring", "heads"))
    pack = lambda hashed, at: hashed.bitwiseAND(F.lit(~_AT_MASK)) + at
    bits = lambda x: F.shiftrightunsigned(x, _AT_BITS)
    # Longs are signed, so the ring runs from the lowest one up.
    sector = lambda x: F.shiftright(x, 64 - (SKETCHES - 1).bit_length()) + SKETCHES // 2
    rows = rows.select("*", words(F.col(text_col)).alias("_tokens"))
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(tokens) - WINDOW_WORDS, F.lit(0))),
        lambda i: pack(F.xxhash64(*(F.get(tokens, i + k) for k in range(WINDOW_WORDS))), i.cast("long")),
    )
    rows = rows.select(*keep, F.sort_array(windows).alias("_packed"))
    # Equal windows are neighbours in order of hash; all but the first of each get their number hashed in.
    is_repeat = lambda k: bits(F.get(packed, k)) == bits(F.get(packed, k - 1))
    rows = rows.select(
        "*",
        F.when(F.size(packed) > 1, F.filter(F.sequence(F.lit(1), F.size(packed) - 1), is_repeat))
        .otherwise(F.array().cast("array<int>"))
        .alias("_repeats"),
    )
    starts = F.filter(
        F.transform(repeats, lambda k, j: F.when((j == 0) | (F.get(repeats, j - 1) != k - 1), j)), lambda j: j.isNotNull()
    )
    rows = rows.select("*", starts.alias("_starts"))
    numbered = F.flatten(
        F.transform(
            F.col("_starts"),
            lambda s, r: F.transform(
                F.sequence(s, F.coalesce(F.get(F.col("_starts"), r + 1), F.size(repeats)) - 1),
                lambda j: pack(
                    F.xxhash64(bits(F.get(packed, F.get(repeats, j))), j - s),
                    F.get(packed, F.get(repeats, j)).bitwiseAND(F.lit(_AT_MASK)),
                ),
            ),
        )
    )
    firsts = F.filter(packed, lambda x, k: (k == 0) | (bits(x) != bits(F.get(packed, k - 1))))
    rows = rows.select(
        *keep, F.when(F.size(repeats) == 0, packed).otherwise(F.sort_array(F.concat(firsts, numbered))).alias("_ring")
    )
    # Where each sector of the ring begins; an empty sector leads to the next one, the last to the first.
    heads_of = F.filter(
        F.sequence(F.lit(0), F.size(ring) - 1), lambda k: (k == 0) | (sector(F.get(ring, k)) != sector(F.get(ring, k - 1)))
    )
    rows = rows.select("*", F.transform(heads_of, lambda k: F.struct(k.alias("k"), sector(F.get(ring, k)).alias("s"))).alias("_heads"))
    first = lambda s: F.coalesce(F.get(F.filter(heads, lambda h: h["s"] >= s), F.lit(0))["k"], F.get(heads, F.lit(0))["k"])
    rows = rows.select(*keep, "_ring", F.transform(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), first).alias("_picks"))

    def sketch(k: Column) -> Column:
        a, b = F.get(ring, k), F.get(ring, (k + 1) % F.size(ring))
        ahead = a.bitwiseAND(F.lit(_AT_MASK)) <= b.bitwiseAND(F.lit(_AT_MASK))
        pair = F.when(ahead, F.xxhash64(bits(a), bits(b))).otherwise(F.xxhash64(bits(b), bits(a)))
        return F.right(F.concat(F.lit("0" * DIGITS), F.hex(pair)), F.lit(DIGITS))

    return rows.select(*keep, F.array_join(F.transform("_picks", sketch), "").alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal sketches of two fingerprints, 0 to 1."""
    part = lambda x, j: F.substring(x, j * DIGITS + 1, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda j: part(a, j) == part(b, j))
    return F.size(same) / F.lit(float(SKETCHES))


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` from the row that follows by descending ``doc_id``; the last is followed by the first.

    Ids are cut into runs of about a thousand rows, and the highest row of each run
    is also sent, as a guest, to the run above it.  So the order is never put
    through one task, and texts are shuffled once.
    """
    n, low, high = rows.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) * ROWS_PER_RUN // max(n, 1)))
    run = F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / width), F.lit(-1))
    tops = rows.select("doc_id", run.alias("own")).groupBy("own").agg(F.max("doc_id").alias("top"))
    up, every = Window.orderBy("own"), Window.partitionBy()
    tops = tops.select("top", F.coalesce(F.lead("own").over(up), F.min("own").over(every)).alias("host"))
    tops = F.broadcast(tops) if n <= 1_000_000 * ROWS_PER_RUN else tops
    hosted = rows.withColumn("own", run).join(tops, F.col("doc_id").eqNullSafe(F.col("top")), "left")
    places = F.filter(
        F.array(F.struct(F.lit(False).alias("guest"), F.col("own").alias("run")), F.struct(F.lit(True).alias("guest"), F.col("host").alias("run"))),
        lambda p: p["run"].isNotNull(),
    )
    placed = hosted.select(*rows.columns, F.explode_outer(places).alias("place")).select(*rows.columns, "place.*")
    order = Window.partitionBy("run").orderBy("guest", F.col("doc_id").desc_nulls_last(), columns[0])
    return placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where(~F.col("guest")).drop("guest", "run")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare.

    The edited text has its last third replaced by as much of the next text's
    beginning, by descending ``doc_id``.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``.  Null texts count as empty; rows of one id follow each other by
    text; a single row is followed by itself; an empty table gives an empty
    result; other columns are ignored.
    """
    texts = with_fingerprint(id_and_text(docs, id_col, text_col), "text", "fingerprint")
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    pairs = with_next(texts, ["text", "fingerprint"]).select(
        "doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited")
    )
    return with_fingerprint(pairs, "edited", "edited_fingerprint").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
