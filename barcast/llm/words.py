"""Convert texts word by word, caching the result for each distinct word on each worker."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession

from barcast.llm.arrays import (
    binary_array,
    flatten_binary,
    flatten_lists,
    release_memory,
)

# When the cache exceeds either limit, it evicts the newest quarter of its entries, which holds the rarer words.
MEMO_WORDS = 800_000
MEMO_BYTES = 48 << 20
WIDE_SPACES = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
]
ENDS_WIDE_SPACE = np.isin(
    np.arange(2**16), [int.from_bytes(space[-2:]) for space in WIDE_SPACES]
)
PLAIN_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def cache_per_worker[T](factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per worker process and reuses the value across a stage's tasks.

    The value is cached in an initially empty broadcast variable, which the worker releases as soon as it
    runs a task that does not use it.
    """
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            release_memory()
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def split_casefolded_words(text: str) -> list[str]:
    """Case-fold the text and return its runs of letters and digits."""
    return PLAIN_WORD.findall(text.casefold())


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the unsorted byte offsets at which UTF-8 text can be split without breaking a word or token.

    A boundary is a space or line feed that follows a non-whitespace character, or a full stop or
    comma that follows a letter from a to z.
    """
    before, after = data[:-1], data[1:]
    space_offsets = (
        np.flatnonzero(
            ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
        )
        + 1
    )
    prev_byte_pairs = (
        data[space_offsets - 2].astype(np.uint16) << 8 | data[space_offsets - 1]
    )
    punct_mask = (
        ((after == ord(".")) | (after == ord(",")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    return np.concatenate(
        (
            space_offsets[~ENDS_WIDE_SPACE[prev_byte_pairs]],
            np.flatnonzero(punct_mask) + 1,
        )
    )


class CachedWordMapper:
    """Map texts to numeric sequences, caching the result for each word.

    Mapping a text must be equivalent to mapping each of its words and concatenating the results.
    Texts are split with ``find_word_boundaries``, so each word includes its leading whitespace.
    ``convert`` receives the uncached words and returns a list of numbers for each.
    """

    def __init__(
        self, convert: Callable[[list[str]], Iterable], value_type: pa.DataType
    ) -> None:
        self.convert = convert
        self.words = pa.array([], pa.binary())
        self.numbers = pa.array([], pa.list_(value_type))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values for all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_word_boundaries(data)] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        cache_indices = self._learn(binary_array(data, word_offsets))
        values, value_offsets = flatten_lists(self.numbers.take(cache_indices))
        return values, value_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _learn(self, words: pa.Array) -> pa.Array:
        while (
            len(self.words) > MEMO_WORDS
            or self.words.nbytes + self.numbers.nbytes > MEMO_BYTES
        ):
            new_size = len(self.words) * 3 // 4
            self.words, self.numbers = self.words[:new_size], self.numbers[:new_size]
        num_cached = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        if new_words := [
            word.decode(errors="replace")
            for word in encoded.dictionary[num_cached:].to_pylist()
        ]:
            self.numbers = pa.concat_arrays(
                [self.numbers, pa.array(self.convert(new_words), self.numbers.type)]
            )
            self.words = encoded.dictionary
        return encoded.indices[num_cached:]
