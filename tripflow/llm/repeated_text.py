"""Remove passages that an earlier document already holds, found by sorting suffixes.

Every 50-byte window is sent to its anchor, the 16-byte string in it that comes first
in a fixed pseudorandom order, so equal windows always meet.  Anchors are compared
first, without text; only windows whose anchor another document has as well are sent.
Neighbouring windows with one anchor travel together as one piece.  Where pieces meet, a suffix array puts
equal windows side by side, and the smallest document id among them owns the passage.
Pieces that meet within one batch of documents are settled before the shuffle, so a
large group of copies sends on no more than a few of them.

Strings that many documents share come last in the order.  A piece then either lies
within common text, where copies are settled early, or has an anchor of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.suffix_order import suffix_array

WINDOW, ANCHOR = 50, 16
#: Anchors that a window can have; also its length in symbols once the anchor is written as one.
PLACES = WINDOW - ANCHOR + 1
#: Documents that are looked at for common strings, and the share of them that makes a string common.
#: They only set the order of anchors; results are the same whatever they hold.
SAMPLE_DOCS, COMMON_SHARE = 2_000, 0.01
#: Bytes of text that are cut at a time, searched for anchors at a time (fits the processor's cache), and sorted at a time.
SLAB_BYTES, BLOCK_BYTES, SORTED_BYTES = 1 << 21, 1 << 16, 1 << 18
#: Documents without an id come after all others.
LAST_ID = (1 << 63) - 1

_BASE = 0x9E3779B97F4A7C15
_PIECES = "doc long, version int, starts array<int>, at int, anchor long, piece binary"


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 16-byte string at every position."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4, 8):
        hashes = hashes[:-step] * np.uint64(pow(_BASE, step, 1 << 64)) + hashes[step:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _anchor_places(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Position of the anchor of the window at every position; of equal strings the leftmost."""
    rank = hashes >> np.uint64(1)
    if len(common):
        seen = np.zeros(1 << 16, bool)
        seen[(common & np.uint64(0xFFFF)).astype(np.int64)] = True
        maybe = np.flatnonzero(seen[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        rank[maybe[np.isin(hashes[maybe], common)]] |= np.uint64(1 << 63)
    place, width = np.arange(len(rank), dtype=np.int32), 1
    while width < PLACES:
        step = min(width, PLACES - width)
        right = rank[step:] < rank[:-step]
        rank, place = np.where(right, rank[step:], rank[:-step]), np.where(right, place[step:], place[:-step])
        width += step
    return place


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    shift = starts - np.concatenate([[0], np.cumsum(lengths)[:-1]])
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and the offsets of its values in them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def _slabs(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    low, high = int(bounds[0]), int(bounds[-1])
    for at in range(low, high - WINDOW + 1, SLAB_BYTES):
        yield at, min(high, at + SLAB_BYTES + WINDOW - 1)


def _runs(data: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Neighbouring windows with one anchor: document row, first and last window, place of the anchor, its hash."""
    for low, high in _slabs(bounds):
        places, anchors = [], []
        for block in range(low, high - WINDOW + 1, BLOCK_BYTES):
            hashes = _string_hashes(data[block : min(high, block + BLOCK_BYTES + WINDOW - 1)])
            place = _anchor_places(hashes, common)
            edges = np.flatnonzero(np.diff(place, prepend=-1))
            # Places are counted from the slab's start, so 32 bits hold them.
            places.append(place + np.int32(block - low))
            anchors.append((place[edges] + np.int64(block - low), hashes[place[edges]]))
        place, at = np.concatenate(places), np.concatenate([a[0] for a in anchors])
        inner = np.diff(np.clip(bounds, low, low + len(place)))
        row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), inner)
        last_start = np.repeat(np.clip(bounds[1:] - low - WINDOW, -1, len(place)).astype(np.int32), inner)
        whole = np.flatnonzero(np.arange(len(place), dtype=np.int32) <= last_start)
        del places, last_start
        if len(whole):
            edges = np.flatnonzero(np.diff(place[whole], prepend=-1))
            first, last = whole[edges], whole[np.append(edges[1:], len(whole)) - 1]
            # Anchors never move back, so their hashes are found in order of place.
            anchor = np.concatenate([a[1] for a in anchors])[np.searchsorted(at, place[first])]
            yield row[first], first + low, last + low, place[first] + np.int64(low), anchor.view(np.int64)


def _cut(batch: pa.RecordBatch, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The pieces of a batch of documents whose anchors are listed in ``anchors``."""
    wanted = np.unique(batch.column("anchors").flatten().to_numpy())
    data, bounds = _bytes_of(batch.column("text"))
    doc, version = (batch.column(c).to_numpy() for c in ("doc", "version"))
    for run in _runs(data, bounds, common):
        row, first, last, place, anchor = (x[np.isin(run[4], wanted)] for x in run)
        if not len(row):
            continue
        lengths = last - first + WINDOW
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        pieces = pa.py_buffer(data[_ranges(first, lengths)])
        yield pa.RecordBatch.from_pydict(
            {
                "doc": doc[row],
                "version": version[row],
                "start": (first - bounds[row]).astype(np.int32),
                "at": (place - first).astype(np.int32),
                "anchor": anchor,
                "piece": pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pieces]),
            }
        )


def _anchors(batch: pa.RecordBatch, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Who has which anchor: (``anchor``, ``settled``, ``doc``).

    Where several documents of the batch have one, each gets a settled row, and only
    the smallest stands for them elsewhere.
    """
    doc = batch.column("doc").to_numpy()
    for row, *_, anchor in _runs(*_bytes_of(batch.column("text")), common):
        order = np.lexsort((doc[row], anchor))
        held = pd.DataFrame({"anchor": anchor[order], "doc": doc[row][order]})
        held = held[(held != held.shift()).any(axis=1)]
        again = held["anchor"] == held["anchor"].shift()
        settled, rest = held[again | again.shift(-1, fill_value=False)], held[~again]
        yield pa.RecordBatch.from_pydict(
            {
                "anchor": np.concatenate([rest["anchor"], settled["anchor"]]),
                "settled": pa.concat_arrays([pa.nulls(len(rest), pa.int64()), pa.array(settled["doc"].to_numpy())]),
                "doc": np.concatenate([rest["doc"], settled["doc"]]),
            }
        )


def _least(keys: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    least = np.full(n, LAST_ID)
    np.minimum.at(least, keys, values)
    return least


def _settle_copies(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pieces that a smaller document of the batch has as well become removals: rows without a piece, dealt out by document.

    A piece that one document repeats stays one row, with all its starts.
    """
    code = pc.dictionary_encode(batch.column("piece")).indices.to_numpy()
    doc = batch.column("doc").to_numpy()
    copy = doc > _least(code, doc, int(code.max()) + 1)[code]
    data, bounds = _bytes_of(batch.column("piece"))
    # Removals that touch become one; pieces follow each other in the order of the text.
    start, end = batch.column("start").to_numpy(), batch.column("start").to_numpy() + np.diff(bounds)
    removed = _join_runs(*(batch.column(c).to_numpy()[copy] for c in ("doc", "version")), start[copy], end[copy])
    version = batch.column("version").to_numpy()
    order = np.lexsort((version, doc, code))
    order = order[~copy[order]]
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (code, doc, version)], axis=0)
    heads = np.flatnonzero(new)
    kept = batch.take(pa.array(order[heads]))
    lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
    doc_key = removed["doc"].to_numpy() * 0x9E3779B97F4A7C1 + removed["start"].to_numpy()
    columns = {
        "doc": [kept["doc"], removed["doc"]],
        "version": [kept["version"], removed["version"]],
        "starts": [lists(np.append(heads, len(order)), start[order]), lists(np.arange(len(removed) + 1), removed["start"])],
        "at": [kept["at"], removed["end"].astype(np.int32)],
        "anchor": [kept["anchor"], doc_key],
        "piece": [kept["piece"], pa.nulls(len(removed), pa.binary())],
    }
    return pa.RecordBatch.from_pydict({name: pa.concat_arrays([pa.array(x) if not isinstance(x, pa.Array) else x for x in both]) for name, both in columns.items()})


def _join_runs(doc: np.ndarray, version: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Runs in order of document and start, those that touch the one before joined to it."""
    if not len(doc):
        return pd.DataFrame({"doc": doc, "version": version, "start": start, "end": end})
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (start[1:] > end[:-1]) | (start[1:] < start[:-1])
    heads = np.flatnonzero(new)
    return pd.DataFrame({"doc": doc[heads], "version": version[heads], "start": start[heads], "end": np.maximum.reduceat(end, heads)})


def _may_share(data: np.ndarray, heads: np.ndarray, lengths: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the pieces can have a window in common with another one.

    A window reaches half its free length beyond the anchor on one side at least, so
    the anchor and that half must occur in both pieces.
    """
    half = (WINDOW - ANCHOR) // 2
    anchor = heads + at
    shared = np.zeros(len(heads), bool)
    for begin, fits in ((anchor - half, at >= half), (anchor, lengths - at >= ANCHOR + half)):
        rows = np.flatnonzero(fits)
        key = np.zeros(len(rows), np.uint64)
        for k in range(ANCHOR + half):
            key = key * np.uint64(_BASE) + data[begin[rows] + k]
        _, group, met = np.unique(key, return_inverse=True, return_counts=True)
        shared[rows] |= met[group] > 1
    return shared


def _owners(piece: pa.Array, anchor: np.ndarray, at: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For every window of the given different pieces, one after the other, the smallest document that holds it."""
    data, bounds = _bytes_of(piece)
    lengths = np.diff(bounds)
    # All windows of a piece hold its anchor, so that is written as one symbol.
    text = data[bounds[0] : bounds[-1]].astype(np.int64)
    heads = bounds[:-1] - bounds[0]
    text[heads + at] = 256 + np.unique(anchor, return_inverse=True)[1]
    inside = np.ones(len(text), bool)
    inside[_ranges(heads + at + 1, np.full(len(at), ANCHOR - 1))] = False
    text = text[inside]
    windows = lengths - WINDOW + 1
    starts = _ranges(heads - np.arange(len(heads)) * (ANCHOR - 1), windows)
    number = np.full(len(text), -1)
    number[starts] = np.arange(len(starts))
    order = number[suffix_array(text)]
    order = order[order >= 0]
    same = np.ones(len(order) - 1, bool)
    for k in range(PLACES):
        symbol = text[starts[order] + k]
        same &= symbol[1:] == symbol[:-1]
    groups = np.flatnonzero(np.concatenate([[True], ~same]))
    owner = np.repeat(least, windows)
    found = np.empty_like(owner)
    found[order] = np.repeat(np.minimum.reduceat(owner[order], groups), np.diff(groups, append=len(order)))
    return found


def _removals(batch: pa.Table) -> pd.DataFrame:
    """The bytes to remove from the documents of pieces that have all met, as runs."""
    batch = batch.combine_chunks()
    piece = batch.column("piece").combine_chunks()
    code = pc.dictionary_encode(piece).indices.to_numpy()
    doc, version, at, anchor = (batch.column(c).to_numpy() for c in ("doc", "version", "at", "anchor"))
    first = np.unique(code, return_index=True)[1]
    least = _least(code, doc, len(first))
    windows = np.diff(_bytes_of(piece.take(pa.array(first)))[1]) - WINDOW + 1
    owner = np.repeat(least, windows)
    _, group, met = np.unique(anchor[first], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(met[group] > 1)
    data, bounds = _bytes_of(piece.take(pa.array(first[shared])))
    shared = shared[_may_share(data, bounds[:-1], np.diff(bounds), at[first[shared]])]
    if len(shared):
        rows = first[shared]
        offsets = np.cumsum(windows) - windows
        owner[_ranges(offsets[shared], windows[shared])] = _owners(piece.take(pa.array(rows)), anchor[rows], at[rows], least[shared])
    starts = batch.column("starts").combine_chunks()
    each = np.repeat(np.arange(len(doc)), starts.value_lengths().to_numpy())
    start, doc, version, code = starts.flatten().to_numpy(), doc[each], version[each], code[each]
    offsets = np.cumsum(windows) - windows
    counts = windows[code]
    removed = np.flatnonzero(owner[_ranges(offsets[code], counts)] < np.repeat(doc, counts))
    row = np.repeat(np.arange(len(doc)), counts)[removed]
    begin = start[row] + removed - (np.cumsum(counts) - counts)[row]
    return _join_runs(doc[row], version[row], begin, begin + WINDOW)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches in order of anchor, cut so that no anchor is in two of them."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("piece").nbytes
        if size >= SORTED_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            anchor = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            size = sum(b.column("piece").nbytes for b in held) if cut else 0
    if held:
        yield pa.Table.from_batches(held)


def _common_strings(rows: DataFrame) -> np.ndarray:
    """Hashes of the 16-byte strings that many documents of a small sample hold."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                data = np.frombuffer(text.as_py(), np.uint8)
                if len(data) >= ANCHOR:
                    yield pa.RecordBatch.from_pydict({"hash": np.unique(_string_hashes(data)).view(np.int64)})

    sample = rows.select("text").sample(min(1.0, SAMPLE_DOCS / max(1, rows.count())), seed=1)
    counts = sample.mapInArrow(hashes, "hash long").groupBy("hash").count()
    common = counts.where(F.col("count") >= max(2, int(SAMPLE_DOCS * COMMON_SHARE))).select("hash").toPandas()
    return np.sort(common["hash"].to_numpy(np.int64).view(np.uint64))


def _without_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, version, text, runs in zip(*(batch[c] for c in ("doc_id", "version", "text", "runs"))):
            text, kept, end, spans = bytes(text), [], 0, 0
            for run in sorted((r["start"], r["end"]) for r in (runs if runs is not None else ()) if r["version"] == version):
                if run[0] > end or not spans:
                    kept.append(text[end : run[0]])
                    spans += 1
                    end = run[1]
                end = max(end, run[1])
            rest = b"".join([*kept, text[end:]])
            rows.append((doc_id, len(text), len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest))
        out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        yield out.astype({"doc_id": "Int64"})


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Returns a row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept_sha256`` and ``kept`` (the remaining bytes).  Null texts
    count as empty.  Rows with one id don't remove each other's text; rows without
    an id come after all others.  Texts under 50 bytes stay whole.  An empty table gives
    an empty result; other columns are ignored.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    doc_id = docs[id_col].cast("long")
    rows = docs.select(
        doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(LAST_ID)).alias("doc"), F.hash(text).alias("version"), text.cast("binary").alias("text")
    )
    common = _common_strings(rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_settle_copies, _cut(batch, common))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: Callable[[pa.Table], pd.DataFrame] = lambda t: _removals(t).astype({"start": "int32", "end": "int32"})
        for table in _whole_groups(batches):
            settled = pc.is_null(table.column("piece"))
            early = table.filter(settled).combine_chunks()
            start = pc.list_flatten(early.column("starts"))
            early = early.select(["doc", "version", "at"]).add_column(2, "start", start).rename_columns(["doc", "version", "start", "end"])
            yield from early.combine_chunks().to_batches()
            open_pieces = table.filter(pc.invert(settled))
            if len(open_pieces):
                yield pa.RecordBatch.from_pandas(runs(open_pieces), preserve_index=False)

    # Both joins deal the texts out by document, which Spark does once.
    holders = rows.mapInArrow(lambda batches: (a for b in batches for a in _anchors(b, common)), "anchor long, settled long, doc long")
    same = Window.partitionBy("anchor", "settled")
    holders = holders.select("*", F.min("doc").over(same).alias("low"), F.max("doc").over(same).alias("high"))
    shared = holders.where("settled IS NOT NULL OR low < high").groupBy("doc").agg(F.collect_list("anchor").alias("anchors"))
    met = rows.join(shared, "doc").mapInArrow(cut, _PIECES).repartition("anchor").sortWithinPartitions("anchor")
    runs = met.mapInArrow(settle, "doc long, version int, start int, end int")
    runs = runs.groupBy("doc").agg(F.collect_list(F.struct("version", "start", "end")).alias("runs"))
    return rows.join(runs, "doc", "left").select("doc_id", "version", "text", "runs").mapInPandas(
        _without_runs, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
