"""Texts of Arrow batches as numpy arrays: bounded blocks of bytes, their words and hashes.

A word is a maximal run of bytes other than blank and the control characters 9 to 13,
after lower-casing A to Z. Words are hashed to 64 bits without a Python loop over words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SOLID = np.ones(256, bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[str, np.ndarray] = {}
#: One odd factor for each place of a word in a run of words.
PLACES = np.array([(_BASE * (2 * i + 3) ** 5 | 1) % (1 << 64) for i in range(64)], np.uint64)


def text_blocks(batch: pa.RecordBatch, column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive rows of a batch with about ``limit`` bytes of text: (rows, bytes, offsets
    of each text in them, with the end). A longer text gets a block of its own; null is empty."""
    texts = batch.column(column)
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks != 1 else texts.chunk(0)
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one function)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (x >> np.uint64(32))


def _powers(kind: str, n: int) -> np.ndarray:
    have = _POWERS.get(kind)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= BLOCK_BYTES + 1:
            _POWERS[kind] = have
    return have


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, from one running sum over the block."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers("up", len(data))[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers("down", len(data) + 1)[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (with the
    end), so that text i has the words bounds[i]:bounds[i + 1]."""
    solid = SOLID[data]
    filled = offsets[:-1] < offsets[1:]
    start, stop = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    stop[:-1] &= ~solid[1:]
    firsts, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
    start[firsts], stop[lasts] = solid[firsts], solid[lasts]
    starts, ends = np.flatnonzero(start), np.flatnonzero(stop) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the bounds of each text's words."""
    low = LOWER[data]
    starts, ends, bounds = word_spans(low, offsets)
    return range_hashes(low, starts, ends), bounds


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of ``size`` words of each text, sorted within the text, and
    their bounds. A text with fewer words has its whole sequence as its one run; a text
    without words has none."""
    count = np.diff(bounds)
    whole = np.zeros(len(words), np.uint64)
    n = max(0, len(words) - size + 1)
    for i in range(size):
        whole[:n] += words[i:i + n] * PLACES[i]
    text = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(words)) + size <= bounds[1:][text]
    short = np.flatnonzero((count > 0) & (count < size))
    for i in short:
        own = words[bounds[i]:bounds[i + 1]]
        whole[bounds[i]] = (own * PLACES[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    inside[bounds[:-1][short]] = True
    values, text = mix(whole[inside]), text[inside]
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values, text = values[fresh], text[fresh]
    return values, np.searchsorted(text, np.arange(len(count) + 1))
