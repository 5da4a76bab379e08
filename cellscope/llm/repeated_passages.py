"""Removal of byte passages that an earlier document already has, by merging Burrows-Wheeler
transforms.

Every window of ``length`` bytes has an anchor, the smallest hashed run of bytes in it, so equal
windows have equal anchors wherever they occur. Stretches of text around anchors that several
documents share meet in buckets. There each shard's stretches have a Burrows-Wheeler
transform of their own, over symbols of 16 bytes; the transforms are merged by refining
their interleaving one symbol at a time. Once the symbols cover the window's length, each
interval of equal prefixes is a repeated string, and every document but the smallest in it
loses those bytes."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellscope.llm.shards import in_shards, text_bytes
from cellscope.llm.words import BLOCK_BYTES, mix, range_hashes, text_blocks
from cellscope.session import checkpoint_dir

ANCHOR_BYTES = 24
SYMBOL = 16
#: Text of about this size is in a bucket.
BUCKET_BYTES = 2 << 20
#: Text of about this size is searched or merged at a time, so little that it stays in the processor's cache.
PIECE_BYTES = 1 << 16
ANCHORS = "bucket int, shard int, anchors binary, several binary"
SHARED = "bucket int, shard int, shared binary"
STRETCHES = "bucket int, shard int, anchors binary, numbers binary, docs binary, sizes binary, bytes binary"
REPEATED = "shard int, numbers binary, windows binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


@dataclass
class Stretches:
    """The stretches of one block of texts: windows that follow each other with one anchor."""
    first: np.ndarray    # first window
    windows: np.ndarray  # number of windows
    text: np.ndarray     # text they are in
    anchor: np.ndarray   # hash of the anchor
    content: np.ndarray  # hash of all their bytes


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Stretches:
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return Stretches(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    number = len(data) - ANCHOR_BYTES + 1
    runs = range_hashes(data, slice(number), slice(ANCHOR_BYTES, None))
    low = np.uint64((1 << max(20, int(len(data)).bit_length())) - 1)
    least, have, want = (runs & ~low) | np.arange(number, dtype=np.uint64), 1, length - ANCHOR_BYTES + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:len(least) - step], least[step:])
        have += step
    at = (least & low).astype(np.int64)
    inside = np.arange(length, len(data) + 1) <= np.repeat(offsets[1:], np.diff(offsets))[:len(at)]
    start = inside.copy()
    start[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    first = np.flatnonzero(start)
    number = np.diff(np.r_[np.cumsum(inside)[first] - 1, inside.sum()])
    # The smallest of many hashes is a small one; mixed again, anchors spread evenly over buckets.
    return Stretches(first, number, np.searchsorted(offsets, first, "right") - 1, mix(runs[at[first]]), range_hashes(data, first, first + number + length - 1))


def _bucket(anchor: np.ndarray, buckets: int) -> np.ndarray:
    return ((anchor >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _by_bucket(anchor: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that sorted anchors fall into, and the bounds of each."""
    own = _bucket(anchor, buckets)
    starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else np.zeros(0, np.int64)
    return own[starts], np.r_[starts, len(own)]


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def _contents(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of each string in ``data``, a bounded part of them at a time."""
    cuts = np.r_[np.flatnonzero(_changes(start // BLOCK_BYTES)), len(start)]
    return np.concatenate([range_hashes(data[start[a]:start[b - 1] + size[b - 1]], start[a:b] - start[a], start[a:b] - start[a] + size[a:b])
                           for a, b in zip(cuts[:-1], cuts[1:])])


def _anchors_of(docs: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A shard's distinct anchors, sorted, and whether several of its documents have each."""
    ids, anchors, texts = docs.column("doc_id").to_numpy(), [], []
    for rows, data, offsets in text_blocks(docs, limit=PIECE_BYTES):
        own = stretches(data, offsets, length)
        anchors.append(own.anchor)
        texts.append(ids[rows][own.text])
    anchors, texts = np.concatenate([*anchors, np.zeros(0, np.uint64)]), np.concatenate([*texts, np.zeros(0, np.int64)])
    order = np.argsort(anchors, kind="stable")
    anchors, texts = anchors[order], texts[order]
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(anchors) else np.zeros(0, np.int64)
    if not len(starts):
        return anchors, np.zeros(0, bool)
    return anchors[starts], np.minimum.reduceat(texts, starts) != np.maximum.reduceat(texts, starts)


def _stable(keys: np.ndarray) -> np.ndarray:
    """Stable order of keys from 0 on; packed with their places where both fit, which sorts faster."""
    wide = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + wide > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64) << np.uint64(wide) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << wide) - 1)).view(np.int64)


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before; the first does."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def _symbols(data: np.ndarray, n: int, size: int) -> np.ndarray:
    """Numbers from 1 on, in byte order, of the ``size`` bytes from each of the first ``n`` places;
    long symbols are numbered as pairs of overlapping halves."""
    if size <= 4:
        value = np.zeros(n, np.int64)
        for i in range(size):
            value = value << 8 | data[i:i + n]
    else:
        half = (size + 1) // 2
        part = _symbols(data, n + size - half, half)
        value = part[:n] * (int(part.max()) + 1) + part[size - half:]
    if size <= 2:
        return value + 1
    order = _stable(value)
    out = np.empty(n, np.int64)
    out[order] = np.cumsum(_changes(value[order]))
    return out


def repeated_windows(data: np.ndarray, sizes: np.ndarray, shard: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Among strings with ``sizes`` bytes each, one after the other in ``data`` and sorted by
    ``shard``: the (string, offset) of every window that a string of a smaller document has too."""
    wide = sizes + SYMBOL
    start = np.cumsum(wide) - wide
    string = np.repeat(np.arange(len(sizes)), wide)
    offset = np.arange(len(string)) - start[string]
    padded = np.zeros(len(string) + SYMBOL, np.uint8)
    real, inner = offset < sizes[string], offset >= SYMBOL
    padded[:len(string)][real] = data
    ends = np.flatnonzero(~real)  # symbol 0
    code = _symbols(padded, len(string), SYMBOL) * real
    lead = _symbols(padded, len(string), length % SYMBOL or SYMBOL) * real
    owner = np.unique(shard, return_inverse=True)[1][string]
    own_code = owner * (int(code.max()) + 1) + code
    # Each shard's transform: sort its suffixes, symbol by symbol from the end of the strings.
    order = ends
    for _ in range(-(-int(wide.max()) // SYMBOL)):
        items = np.r_[ends, order[inner[order]] - SYMBOL]
        order = items[_stable(own_code[items])]
    before = np.where(inner[order], code[order - SYMBOL], 0)
    # Merge them: only the interleaving of shards and the symbols before each suffix are used.
    # Suffixes so many bytes into a whole window take part; each step goes back by one symbol.
    into, windows = offset[order], (sizes - length + 1)[string[order]]
    steps = range((length - 1) // SYMBOL * SYMBOL, -1, -SYMBOL)
    rows = [np.flatnonzero((into >= step) & (into < step + windows)) for step in steps]
    first = order[rows[0]]
    merged = _stable(lead[first])
    from_shard, group = owner[first][merged], np.cumsum(_changes(lead[first][merged]))
    for own in rows[:-1]:
        symbols = np.empty_like(own)
        symbols[_stable(from_shard)] = before[own]
        merged = _stable(symbols)
        from_shard, group = from_shard[merged], np.cumsum(_changes(symbols[merged], group[merged]))
    suffix = np.empty_like(from_shard)
    suffix[_stable(from_shard)] = order[rows[-1]]
    owner_doc = docs[string[suffix]]
    starts = np.flatnonzero(_changes(group))
    smallest = np.repeat(np.minimum.reduceat(owner_doc, starts), np.diff(np.r_[starts, len(group)]))
    found = suffix[smallest < owner_doc]
    return string[found], offset[found]


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, one row per input row.

    Removes each byte of the UTF-8 text that lies in a string of ``length`` bytes (32 to 54)
    which also starts in a document with a smaller id; overlaps count, and strings are judged
    on the input. ``n_spans`` counts maximal removed runs and ``kept_sha256`` is the digest of
    the remaining bytes. A null text is empty. Rows with the same id do not remove from each
    other, and a null id is larger than any other. Other columns are ignored, and an empty table
    gives no rows."""
    checkpoint_dir(documents.sparkSession)
    total = text_bytes(documents)
    shards, buckets = in_shards(documents, total), total // BUCKET_BYTES + 1

    def with_ids(docs: pa.Table) -> pa.Table:
        return docs.set_column(docs.schema.get_field_index("doc_id"), "doc_id", docs.column("doc_id").fill_null(2 ** 63 - 1))

    def in_order(docs: pa.Table) -> pa.Table:
        # Stretches are numbered in two reads of a shard, and Spark may give its rows in another order each time.
        return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])

    def anchors(docs: pa.Table) -> pa.Table:
        found, several = _anchors_of(with_ids(docs), length)
        own, bounds = _by_bucket(found, buckets)
        return pa.table([pa.array(own), pa.array(np.full(len(own), docs.column("shard")[0].as_py(), np.int32)),
                         _cut((found & np.uint64(0xFFFFFFFF)).astype(np.uint32), bounds), _cut(several, bounds)], ["bucket", "shard", "anchors", "several"])

    def share(asked: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint32) for x in asked.column("anchors").to_pylist()]
        several = np.concatenate([np.frombuffer(x, bool) for x in asked.column("several").to_pylist()])
        _, which, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = (count > 1)[which] | several
        cut = np.r_[0, np.cumsum([len(x) for x in parts])]
        return pa.table([asked.column("bucket"), asked.column("shard"), pa.array([np.packbits(shared[a:b]).tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())],
                        ["bucket", "shard", "shared"])

    def send(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = with_ids(in_order(docs))
        ids = docs.column("doc_id").to_numpy()
        known, _ = _anchors_of(docs, length)
        _, bounds = _by_bucket(known, buckets)
        bits = answers.sort_by("bucket").column("shared").to_pylist()
        shared = known[np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=b - a).astype(bool)
                                       for x, a, b in zip(bits, bounds[:-1], bounds[1:])] or [np.zeros(0, bool)])]
        found, number = [], 0
        for rows, data, offsets in text_blocks(docs, limit=PIECE_BYTES):
            own = stretches(data, offsets, length)
            at = np.minimum(np.searchsorted(shared, own.anchor), len(shared) - 1)
            keep = np.flatnonzero(shared[at] == own.anchor) if len(shared) else np.zeros(0, np.int64)
            size = own.windows[keep] + length - 1
            byte = np.repeat(own.first[keep] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            found.append((own.anchor[keep], own.content[keep], keep + number, ids[rows][own.text[keep]], size, data[byte]))
            number += len(own.first)
        if not found or not sum(len(x[0]) for x in found):
            return pa.table({n: pa.array([], t) for n, t in zip(("bucket", "shard", "anchors", "numbers", "docs", "sizes", "bytes"), [pa.int32()] * 2 + [pa.binary()] * 5)})
        anchor, content, numbers, docs_of, size, data = (np.concatenate(x) for x in zip(*found))
        start = np.cumsum(size) - size
        # Of equal stretches in the shard, the first of the smallest document goes out.
        order = np.lexsort((numbers, docs_of, content, anchor))
        order = order[np.r_[True, (np.diff(content[order]) != 0) | (np.diff(anchor[order]) != 0)]]
        size = size[order]
        text = data[np.repeat(start[order] - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        own, bounds = _by_bucket(anchor[order], buckets)
        return pa.table([pa.array(own), pa.array(np.full(len(own), answers.column("shard")[0].as_py(), np.int32)),
                         _cut((anchor[order] & np.uint64(0xFFFFFFFF)).astype(np.uint32), bounds), _cut(numbers[order].astype(np.uint32), bounds),
                         _cut(docs_of[order], bounds), _cut(size.astype(np.uint16), bounds), _cut(text, np.r_[0, np.cumsum(size)][bounds])],
                        ["bucket", "shard", "anchors", "numbers", "docs", "sizes", "bytes"])

    def merge(sent: pa.Table) -> pa.Table:
        part = lambda name, kind: [np.frombuffer(x, kind) for x in sent.column(name).to_pylist()]
        anchor, numbers, docs, size = part("anchors", np.uint32), part("numbers", np.uint32), part("docs", np.int64), part("sizes", np.uint16)
        shard = np.repeat(np.arange(len(anchor)), [len(x) for x in anchor])
        anchor, numbers, docs, size = np.concatenate(anchor), np.concatenate(numbers), np.concatenate(docs), np.concatenate(size).astype(np.int64)
        data = np.concatenate(part("bytes", np.uint8))
        start = np.cumsum(size) - size
        # Shards send equal stretches; that of the smallest document takes part for all of them.
        content = _contents(data, start, size)
        order = np.lexsort((docs, content))
        new = _changes(content[order])
        first = order[new]
        stands_for = np.empty_like(order)
        stands_for[order] = first[np.cumsum(new) - 1]
        order = first[np.argsort(anchor[first], kind="stable")]
        # Whole anchors at a time, up to a bounded size of text.
        piece = (np.cumsum(size[order]) - size[order]) // PIECE_BYTES
        first = np.flatnonzero(np.r_[True, np.diff(anchor[order]) != 0])
        piece = np.repeat(piece[first], np.diff(np.r_[first, len(order)]))
        windows = np.zeros(len(size), np.uint32)
        for own in np.split(order, np.flatnonzero(np.diff(piece)) + 1):
            own = np.sort(own)  # by shard again
            byte = np.repeat(start[own] - (np.cumsum(size[own]) - size[own]), size[own]) + np.arange(size[own].sum())
            string, offset = repeated_windows(data[byte], size[own], shard[own], docs[own], length)
            np.bitwise_or.at(windows, own[string], np.uint32(1) << offset.astype(np.uint32))
        windows = np.where(docs > docs[stands_for], np.uint32(0xFFFFFFFF), windows[stands_for])
        kept = np.flatnonzero(windows)
        cut = np.searchsorted(shard[kept], np.arange(sent.num_rows + 1))
        return pa.table([sent.column("shard"), _cut(numbers[kept], cut), _cut(windows[kept], cut)], ["shard", "numbers", "windows"])

    def cut_out(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        docs = in_order(docs)
        ids = with_ids(docs).column("doc_id").to_numpy()
        numbers = np.concatenate([np.frombuffer(x, np.uint32) for x in repeats.column("numbers").to_pylist()] or [np.zeros(0, np.uint32)])
        windows = np.concatenate([np.frombuffer(x, np.uint32) for x in repeats.column("windows").to_pylist()] or [np.zeros(0, np.uint32)])
        blocks = [(rows, data, offsets, stretches(data, offsets, length)) for rows, data, offsets in text_blocks(docs, limit=PIECE_BYTES)]
        key = np.concatenate([mix(x[3].anchor) ^ x[3].content for x in blocks] or [np.zeros(0, np.uint64)])
        doc = np.concatenate([ids[x[0]][x[3].text] for x in blocks] or [np.zeros(0, np.int64)])
        _, same = np.unique(key, return_inverse=True)
        smallest, repeated = np.full(same.max(initial=-1) + 1, 2 ** 63 - 1), np.zeros(same.max(initial=-1) + 1, np.uint32)
        np.minimum.at(smallest, same, doc)
        repeated[same[numbers]] = windows
        mask = np.where(doc > smallest[same], np.uint32(0xFFFFFFFF), repeated[same])
        out, number = [], 0
        for rows, data, offsets, own in blocks:
            own_mask = mask[number:number + len(own.first)]
            number += len(own.first)
            some = np.flatnonzero(own_mask)
            first, count = own.first[some], own.windows[some]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            removed = np.repeat(own_mask[some], count) >> nth.astype(np.uint32) & 1 > 0
            hit = (np.repeat(first, count) + nth)[removed]
            edge = np.zeros(len(data) + length + 1, np.int32)
            edge[hit] += 1
            edge[hit + length] -= 1
            gone = np.cumsum(edge)[:len(data)] > 0
            for a, b in zip(offsets[:-1], offsets[1:]):
                lost = gone[a:b]
                spans = int(np.count_nonzero(lost[1:] & ~lost[:-1])) + int(b > a and lost[0])
                out.append((b - a, int(np.count_nonzero(lost)), spans, hashlib.sha256(data[a:b][~lost].tobytes()).hexdigest()))
        size, removed, spans, digest = zip(*out)
        return pa.table([docs.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digest)],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    by_shard = shards.groupBy("shard")
    shared = by_shard.applyInArrow(anchors, ANCHORS).groupBy("bucket").applyInArrow(share, SHARED)
    sent = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(send, STRETCHES)
    repeats = sent.groupBy("bucket").applyInArrow(merge, REPEATED)
    return by_shard.cogroup(repeats.groupBy("shard")).applyInArrow(cut_out, RESULT)
