"""Near-duplicate classes by weighted Jaccard similarity of five-word shingles.

Signatures nominate, exact multiset overlap decides.  Small bit maps of the shingles
prove most dissimilar pairs apart before their texts are read.  Equal texts are one node from
the start.  Each text is first compared with the best connected text that it shares
a bucket with, so a group of n copies costs n comparisons.

Buckets that still span several classes are mostly full of texts that share a passage,
or are copies of one text with too many edits.  Comparing all of them would take the
square of their number.  But two similar texts differ in few shingles, so they must have
one in common among the first few of each, in any order that both follow.  With the
rarest shingles first, only texts that share a rare one are compared, and none that are
similar are missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.bag_minhash import bag_minhash, band_keys, mixed
from tripflow.llm.text import id_and_text, words
from tripflow.operators.graph import connected_components
from tripflow.plans.store import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
#: Shingles that are signed at a time, unless one text has more.
SIGNED_SHINGLES = 200_000
#: Places of the bit map by which most rows that are not wanted are left out before a shuffle (4 MB, however many ids there are).
PICKED_PLACES = 1 << 25


def _shingles(tokens: Column) -> Column:
    """Hashes of all five-word shingles, in order; a shorter text is one shingle, an empty one none."""
    n = SHINGLE_WORDS
    return F.when(
        F.size(tokens) >= n,
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(tokens) - n), lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(n))))
        ),
    ).when(F.size(tokens) > 0, F.array(F.xxhash64(tokens))).otherwise(F.array().cast("array<long>"))


def _with_tokens(docs: DataFrame) -> DataFrame:
    tokens = docs.select("doc_id", words(F.col("text")).alias("tokens"))
    return tokens.select("doc_id", _shingles(F.col("tokens")).alias("shingles"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As many texts at a time as hold a bounded number of shingles together, one at least."""
    for whole in batches:
        bounds = whole.column("shingles").offsets.to_numpy()
        at = 0
        while at < whole.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SIGNED_SHINGLES, "right")) - 1)
            yield whole.slice(at, end - at)
            at = end


def _runs(shingles: pa.ListArray) -> tuple[np.ndarray, ...]:
    """The shingles of some texts one after the other, their number in each text, the text of each, and where runs of equal ones start."""
    values, counts = shingles.flatten().to_numpy(zero_copy_only=False), shingles.value_lengths().to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values, counts, owner, np.flatnonzero(new)


def _elements(values: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Hashes of shingles and how often each came before in its text, so that repeats count as different ones."""
    first = np.repeat(heads, np.diff(np.append(heads, len(values))))
    number = (np.arange(len(values)) - first).astype(np.uint64)
    return mixed(values.view(np.uint64) + number * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _parities(elements: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Per text a bit map that holds, for each of its places, whether an odd number of elements fall there.

    A map has two to four places for each element, a power of two in all and 64 at least.
    """
    places = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(1, 2 * counts))).astype(np.int64))
    start = np.cumsum(places) - places
    place = start[owner] + (elements & (places[owner] - 1))
    odd = (np.bincount(place, minlength=int(places.sum())) & 1).astype(np.uint8)
    maps = np.packbits(odd, bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(places // 64)), pa.int32()), pa.array(maps))


def _may_overlap(left: Column, right: Column, total: Column, threshold: float) -> Column:
    """False only if the bit maps prove that two texts of ``total`` shingles together overlap by less than ``threshold``.

    Every place in which the maps differ holds a shingle that only one of the texts has.
    The longer map is folded to the length of the other one.
    """
    n = F.least(F.size(left), F.size(right))
    xor = lambda x, y: x.bitwiseXOR(y)
    folded = lambda x: F.when(F.size(x) == n, x).otherwise(F.zip_with(F.slice(x, 1, n), F.slice(x, n + 1, n), xor))
    differing = F.aggregate(F.zip_with(folded(left), folded(right), xor), F.lit(0), lambda sum_, x: sum_ + F.bit_count(x))
    comparable = F.greatest(F.size(left), F.size(right)) <= 2 * n
    return ~comparable | (differing * (1 + threshold) <= total * (1 - threshold) + 1e-6)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (equal for equal shingle lists), their number ``length``, the band keys and the bit map of every text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values, counts, owner, heads = _runs(batch.column("shingles"))
            weight = np.diff(np.append(heads, len(values)))
            keys = band_keys(bag_minhash(owner[heads], values[heads], weight, len(counts), BANDS * ROWS), ROWS)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
            parities = _parities(_elements(values, heads), owner, counts)
            columns = [batch.column("doc_id"), batch.column("content"), pa.array(counts, pa.int32()), bands, parities]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "content", "length", "bands", "parities"])

    rows = _with_tokens(docs).select("doc_id", F.md5(F.array_join("shingles", " ")).alias("content"), "shingles")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {kind}, content string, length int, bands array<long>, parities array<long>")


@F.pandas_udf(T.DoubleType())
def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two sorted multisets."""

    def one(a: np.ndarray, b: np.ndarray) -> float:
        both = np.sort(np.concatenate([np.unique(a), np.unique(b)]))
        common = both[1:][both[1:] == both[:-1]]
        count = lambda x: np.searchsorted(x, common, "right") - np.searchsorted(x, common, "left")
        shared = int(np.minimum(count(a), count(b)).sum())
        return shared / max(1, len(a) + len(b) - shared)

    return pd.Series([one(a, b) for a, b in zip(left, right, strict=True)], dtype=float)


def _picked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among the distinct ``ids``.

    Only a bit map of the ids' hashes is broadcast, so its size does not grow with them.
    Few other rows get past it, and the join by key leaves these out.
    """
    ids = ids.toDF(key)
    place = F.pmod(F.xxhash64(key), F.lit(PICKED_PLACES))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("map"))
    byte = F.conv(F.hex(F.substring("map", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    maybe = rows.withColumn("part", part).join(F.broadcast(maps), "part").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    # A semi join would be moved before the bit map.
    return maybe.select(*rows.columns).join(ids, key)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b"))).distinct()


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Those of the distinct pairs (a, b) that share a bucket and whose texts overlap enough.

    Only texts whose bit maps leave that open are read again.
    """
    maps = _picked(nodes.select("node", "bands", "parities", "length"), _ends(pairs), "node")
    both = pairs.join(maps.toDF("b", "right_bands", "right", "m"), "b").join(maps.toDF("a", "left_bands", "left", "n"), "a")
    both = both.where(F.arrays_overlap("left_bands", "right_bands"))
    pairs = both.where(_may_overlap(F.col("left"), F.col("right"), F.col("m") + F.col("n"), threshold)).select("a", "b").checkpoint()
    texts = _with_tokens(_picked(docs, _ends(pairs), "doc_id")).dropDuplicates(["doc_id"])
    left, right = texts.toDF("a", "left"), texts.toDF("b", "right")
    both = pairs.join(right, "b").join(left, "a")
    return both.where(overlap("left", "right") >= threshold).select("a", "b").checkpoint()


def _components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to."""
    edges = links.toDF("src", "dst")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(nodes, edges).select(F.col("id").alias("node"), "component")


def _best_centres(shared: DataFrame) -> DataFrame:
    """For each text the one pair with the best connected text that it shares a bucket (of ``n`` texts) with."""
    degree = shared.groupBy("node").agg(F.sum("n").alias("degree"))
    ranked = shared.join(degree, "node").select("key", "node", F.struct((-F.col("degree")).alias("d"), "node").alias("rank"))
    centres = ranked.groupBy("key").agg(F.min("rank").alias("centre"))
    best = ranked.join(centres, "key").groupBy("node").agg(F.min("centre")["node"].alias("centre")).where("node != centre")
    return best.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))


def _unsettled(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts in buckets that span several classes: ``node``, ``length``, ``component``, and ``outside`` the largest class of such a bucket.

    Of two texts that share a bucket but no class, one at least is outside.
    """
    placed = buckets.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("size"))
    spans = parts.groupBy("key").agg(F.count("*").alias("parts"), F.max(F.struct("size", "component"))["component"].alias("largest"))
    placed = placed.join(spans.where("parts > 1"), "key")
    return placed.groupBy("node", "length", "component").agg(F.max(F.col("component") != F.col("largest")).alias("outside"))


def _rare_first(unsettled: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The elements that a text must share one of with any similar text, and the place of each in the text's order, rarest first.

    Elements of one text alone take the first places, but no row.
    """

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values, _, owner, heads = _runs(batch.column("shingles"))
            columns = [batch.column("doc_id").take(pa.array(owner)), pa.array(_elements(values, heads))]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "element"])

    texts = _with_tokens(_picked(docs, unsettled.select("node"), "doc_id")).dropDuplicates(["doc_id"])
    rows = texts.mapInArrow(elements, f"node {texts.schema['doc_id'].dataType.simpleString()}, element long").checkpoint()
    shared = rows.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    ordered = rows.join(shared, "element").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("elements"))
    ordered = ordered.join(unsettled, "node").withColumn("alone", F.col("length") - F.size("elements"))
    needed = F.floor(F.col("length") * (1 - threshold) + 1e-6).cast("int") + 1 - F.col("alone")
    first = ordered.withColumn("elements", F.slice("elements", 1, F.greatest(F.lit(0), needed)))
    first = first.select("node", "length", "component", "outside", "alone", F.posexplode("elements").alias("place", "shared"))
    return first.select("node", "length", "component", "outside", (F.col("alone") + F.col("place")).alias("place"), F.col("shared.element").alias("element"))


def _rare_pairs(unsettled: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a, b) of texts of different classes, among them all that are similar and share a bucket."""
    columns = ("node", "length", "component", "outside", "place")
    rare = _rare_first(unsettled, docs, threshold).checkpoint()
    left = rare.where("outside").select("element", *(F.col(c).alias(f"left_{c}") for c in columns))
    both = left.join(rare, "element").where("left_component != component AND (NOT outside OR left_node < node)")
    # Similar texts have this many elements in common, none of them before the first that they share.
    common = (F.col("left_length") + F.col("length")) * (threshold / (1 + threshold)) - 1e-6
    both = both.where((F.col("left_length") - F.col("left_place") >= common) & (F.col("length") - F.col("place") >= common))
    return both.select(F.least("left_node", "node").alias("a"), F.greatest("left_node", "node").alias("b")).distinct()


def near_duplicate_classes(
    docs: DataFrame, threshold: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id`` and ``class_id``, the smallest id of its class.

    A class holds texts connected by similarities of ``threshold`` or more, and all
    texts with equal shingles.  Null and empty texts are one class, as they are
    equal; a text under five words is near only to its equals; ids must be unique
    (of repeated ids one text is compared); an empty table gives an empty result;
    other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col)
    signed = signatures(texts).checkpoint()
    whole = (F.first(c).alias(c) for c in ("length", "bands", "parities"))
    nodes = signed.groupBy("content").agg(F.min("doc_id").alias("node"), *whole).checkpoint()
    members = signed.select("doc_id", "content").join(nodes.select("content", "node"), "content").select("doc_id", "node")
    buckets = nodes.where("length > 0 AND node IS NOT NULL").select(F.explode("bands").alias("key"), "node", "length")
    # Most buckets hold one text and play no part.
    shared = buckets.join(buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key").checkpoint()
    links = _verified(_best_centres(shared).distinct().checkpoint(), nodes, texts, threshold)
    classes = _components(links)
    unsettled = _unsettled(shared, classes).checkpoint()
    more = _verified(_rare_pairs(unsettled, texts, threshold).checkpoint(), nodes, texts, threshold)
    if not more.isEmpty():
        classes = _components(links.unionByName(more))
    return members.join(classes, "node", "left").select("doc_id", F.coalesce("component", "node").alias("class_id"))
