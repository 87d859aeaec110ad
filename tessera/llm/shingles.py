"""Word shingles of text batches as 64-bit hashes, computed on whole Arrow buffers with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
RADIX = np.uint64(0xD1342543DE82EF95)
WORDS_AT_ONCE = 200_000

_letters = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_letters[65:91] = _letters[97:123]  # A-Z count as a-z
LETTERS = _letters


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[ends[0]:ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of other bytes than white space; no run crosses a row's end."""
    inside = ~WHITE_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = ~inside[1:] | ~inside[:-1]
    edge[offsets] = True
    return np.flatnonzero(inside & edge[:-1]), np.flatnonzero(inside & edge[1:]) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word, blind to the case of A-Z."""
    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), WORDS_AT_ONCE):
        s, lengths = starts[a:a + WORDS_AT_ONCE], (ends - starts)[a:a + WORDS_AT_ONCE]
        firsts = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), RADIX))
        letters = LETTERS[data[place + np.repeat(s, lengths)]]
        out[a:a + WORDS_AT_ONCE] = np.add.reduceat(letters * powers[place], firsts) + lengths.astype(np.uint64)
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each text, sorted, and the offsets of the texts in them.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    data, offsets = text_buffer(texts)
    starts, ends = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * RADIX + words[k:k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, n in zip(first[:-1].tolist(), counts.tolist(), strict=True):
        if n >= size:
            sets.append(np.unique(rolled[a:a + n - size + 1]))
        elif n:
            whole = np.array([n], np.uint64)
            for w in words[a:a + n]:
                whole = mix(whole * GOLDEN ^ w)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), ends
