"""Vectorized tokenization into word offsets and hashes, and sliding-window (n-gram) hashing."""

from collections.abc import Callable, Sequence

import numpy as np

WHITESPACE_CODE_POINTS = [ord(character) for character in " \t\n\x0b\x0c\r"]
WORD_BATCH_SIZE = 2**13

# Maps code points to the normalized codes used to compare words. Separators map to 0.
CharEncoder = Callable[[np.ndarray], np.ndarray]


def verbatim(code_points: np.ndarray) -> np.ndarray:
    """Encode characters so that words are split on ASCII whitespace, without normalization."""
    return np.where(np.isin(code_points, WHITESPACE_CODE_POINTS), 0, code_points + 1)


def alphanumeric(code_points: np.ndarray) -> np.ndarray:
    """Encode characters so that words are lowercased runs of letters and digits."""
    return _lower_case(code_points) * np.strings.isalnum(code_points.view("U1"))


def letters(code_points: np.ndarray) -> np.ndarray:
    """Encode characters so that words are lowercased runs of letters."""
    return _lower_case(code_points) * np.strings.isalpha(code_points.view("U1"))


def _lower_case(code_points: np.ndarray) -> np.ndarray:
    characters = code_points.view("U1").copy()
    is_upper = np.strings.isupper(characters)
    characters[is_upper] = np.strings.lower(characters[is_upper])
    return characters.view(np.uint32)


def encode_texts(
    texts: Sequence[str], encoder: CharEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated codes, with a separator after each text, and the boundary offsets."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    lookup_table = encoder(np.arange(code_points.max(initial=0) + 1, dtype=np.uint32))
    return lookup_table.take(code_points), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )


class TokenizedTexts:
    """The words of a batch of texts, in order. Every array except ``bounds`` has one entry per word.

    ``row`` is the index of the word's text, ``position`` is the word's index in that text, and
    ``left`` is the number of words remaining in it, including this one. ``start`` and ``end`` are
    code point offsets within the text. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[str], encoder: CharEncoder):
        codes, offsets = encode_texts(texts, encoder)
        start, end = np.flatnonzero(np.diff(codes != 0, prepend=False)).reshape(-1, 2).T
        self.bounds = np.searchsorted(start, offsets)
        word_counts = np.diff(self.bounds)
        self.row = np.repeat(np.arange(len(texts)), word_counts)
        self.position = concat_ranges(word_counts)
        self.left = word_counts[self.row] - self.position
        self.start, self.end = start - offsets[self.row], end - offsets[self.row]
        self.hashes = np.empty(len(start), np.uint64)
        for batch_start in range(0, len(start), WORD_BATCH_SIZE):
            batch = slice(batch_start, batch_start + WORD_BATCH_SIZE)
            batch_codes = codes[start[batch_start] : end[batch][-1]]
            lengths = end[batch] - start[batch]
            positional_codes = (
                concat_ranges(lengths) << 21 | batch_codes[batch_codes != 0]
            )
            word_offsets = np.cumsum(lengths) - lengths
            self.hashes[batch] = np.add.reduceat(
                splitmix64(positional_codes.view(np.uint64)), word_offsets
            )


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into order-sensitive hashes."""
    return splitmix64(first * 0x9E3779B97F4A7C15 + second)


def lead_values(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift values left by ``offset`` positions, padding the end with zeros."""
    return np.concatenate(
        [values[offset:], np.zeros(min(offset, len(values)), values.dtype)]
    )


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce the window starting at each position, in O(log ``window_size``) passes.

    Windows cross text boundaries, so callers must filter them using ``TokenizedTexts.left``.
    """
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values, lead_values(values, step))
        current_size += step
    return values
