"""Word shingle sets of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]  # A-Z count as a-z, other letters as they are
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
BYTES_AT_ONCE = 1 << 17  # several 64-bit arrays of this length are alive at once


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def text_pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a few texts at a time, and where each text starts, the end appended.

    NULL counts as empty. A piece is larger than a few megabytes only if a single text is.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    size = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + size + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    done = 0
    while done < size:
        end = int(np.searchsorted(offsets, offsets[done] + 4 * BYTES_AT_ONCE)) - 1
        end = min(max(end, done + 1), size)
        yield everything[offsets[done] : offsets[end]], offsets[done : end + 1] - offsets[done]
        done = end


def word_hashes(
    data: np.ndarray, starts: np.ndarray, in_word: np.ndarray = _IN_WORD
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each word of UTF-8 bytes that hold several texts, as ``text_pieces`` gives them.

    ``in_word`` says for each of the 256 bytes whether it belongs to words. Returns the hashes; for each text the index of its first word, with the
    number of words appended; and the byte at which each word begins.
    """
    inside = in_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = starts[:-1][starts[:-1] < len(data)]
    first[cuts] = inside[cuts]
    begin = np.flatnonzero(first)
    bounds = np.searchsorted(begin, starts)
    if not len(begin):
        return np.empty(0, np.uint64), bounds, begin
    # A word ends before the next one begins, apart from the blanks between them.
    letters = np.add.reduceat(inside, begin, dtype=np.int64)
    powers = _powers(_PLACE, int(letters.max()))
    hashes = np.empty(len(begin), np.uint64)
    done = 0
    while done < len(begin):
        end = max(done + 1, int(np.searchsorted(begin, begin[done] + BYTES_AT_ONCE)))
        count = letters[done:end]
        at = np.cumsum(count) - count
        place = np.arange(int(count.sum())) - np.repeat(at, count)
        chars = data[place + np.repeat(begin[done:end], count)]
        hashes[done:end] = np.add.reduceat(_BYTE[chars] * powers[place], at)
        done = end
    return mixed(hashes), bounds, begin


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words gives its whole sequence as one shingle, and a NULL
    text or one without words gives none.
    """
    for data, starts in text_pieces(texts):
        hashes, bounds, _ = word_hashes(data, starts)
        for low, high in zip(bounds[:-1], bounds[1:]):
            own = hashes[low:high]
            runs = max(len(own) - words + 1, min(len(own), 1))
            total = np.zeros(runs, np.uint64)
            for part in range(min(words, len(own))):
                total = total * _STEP + own[part : part + runs]
            yield np.unique(mixed(total))
