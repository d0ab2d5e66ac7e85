"""Words and word windows of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes of one class in the UTF-8 text.  Both word
rules used here separate words at ASCII characters only, so the bytes of a
longer character never split a word and no text has to be decoded.

Hashes are polynomial over random byte and position values, modulo 2**64.
Equal words or windows always have equal hashes; callers that need certainty
compare the texts of the few matches.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256, dtype=np.uint8)
# ASCII letters and digits, and every character beyond ASCII.
ALNUM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
ALNUM_RE = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Everything but ASCII white space.
NON_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])

_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_WINDOW_STEP = np.uint64(0xD6E8FEB86659FD93 | 1)
# Bytes hashed at a time, so that scratch arrays stay small whatever a text's length.
PIECE = 1 << 20


def _powers(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_STEP, PIECE + 1)
_DOWN = _powers(np.uint64(pow(int(_STEP), -1, 2**64)), PIECE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts in them; a null has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words, as byte positions; no word crosses two texts."""
    inside = in_word[data]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    fresh = fresh[:-1]
    starts = np.flatnonzero(inside & (~before | fresh))
    after = np.flatnonzero(before & (~inside | fresh))
    if len(inside) and inside[-1]:
        after = np.append(after, len(data))
    return starts, after


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = False) -> np.ndarray:
    """A hash of each word with A-Z as a-z, or of the word as it is."""
    values = _VALUES if exact else _LOWER_VALUES
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, side="right")))
        base, end = starts[i], ends[j - 1]
        if end - base > PIECE:  # one word longer than a piece
            total = np.uint64(0)
            for k, at in enumerate(range(base, end, PIECE)):
                part = values[data[at : min(end, at + PIECE)]]
                total = total * np.uint64(31) + (part * _UP[: len(part)]).sum(dtype=np.uint64) + np.uint64(k)
            out[i] = total
        else:
            sums = np.concatenate(([np.uint64(0)], np.cumsum(values[data[base:end]] * _UP[: end - base], dtype=np.uint64)))
            a, b = starts[i:j] - base, ends[i:j] - base
            out[i:j] = (sums[b] - sums[a]) * _DOWN[a]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for k in range(1, width):
        out *= _WINDOW_STEP
        out += words[k : k + n]
    return mix(out)


def words_by_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the index of its first word, and the number of words at the end."""
    return np.searchsorted(starts, offsets)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20):
    """Cut a batch into slices of at most ``limit`` text bytes, or of one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    i = 0
    while i < len(ends):
        done = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(i, j - i)
        i = j
