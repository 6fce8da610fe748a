"""Working on Arrow arrays of texts inside a task, with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.frames import expand_struct
from smeltery.runtime import ship_library

SLICE_BYTES = 1 << 20

# The first bytes of all of Unicode's white space characters in UTF-8.
_MAY_START_WHITE_SPACE = np.isin(
    np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]
)


def text_or_empty(column: Column | str) -> Column:
    """A text, with the empty one in place of null."""
    return F.coalesce(column, F.lit(""))


def map_slices(
    rows: DataFrame,
    values: Column,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterator[dict]],
) -> DataFrame:
    """Add the columns of ``schema``, computed from non-null texts or arrays without a shuffle.

    ``compute`` is called once per partition. It takes the values in :func:`slices` and yields, for
    each, the new columns by name.
    """

    def per_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(
            batch[part] for batch in batches for part in iter_slices(batch)
        ):
            yield pa.record_batch(columns).to_struct_array()

    ship_library(rows.sparkSession)
    return expand_struct(rows, F.arrow_udf(per_partition, schema)(values))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Cut non-null texts, or lists of 32-bit numbers, into runs of about ``SLICE_BYTES``.

    Afterwards Arrow's freed memory is handed back, as a Python worker outlives its task and would keep it.
    """
    is_list = isinstance(values, (pa.ListArray, pa.LargeListArray))
    sizes = (
        pc.list_value_length(values).to_numpy() * np.int64(4)
        if is_list
        else pc.binary_length(values).to_numpy()
    )
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    ).tolist()
    yield from map(slice, starts, [*starts[1:], len(values)])
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers in each run; runs may be empty."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, without a copy, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of ``data`` as an array of byte strings, without a copy."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_segments(
    data: np.ndarray, offsets: np.ndarray, cut_before: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Cut runs further where a mask says so. Gives the parts, and each run's offset among them."""
    is_bound = np.append(cut_before, True)
    is_bound[offsets] = True
    bounds = np.flatnonzero(is_bound)
    return to_binary_array(data, bounds), np.searchsorted(bounds, offsets)


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before spaces that lead a word. Gives the parts, and each text's offset among them.

    The usual pre-tokenizers start a new pre-token at such a space, so the parts can be tokenized
    one by one, and each distinct one only once.
    """
    data, offsets = to_byte_buffer(texts)
    leads_word = data == ord(" ")
    leads_word[:-1] &= ~_MAY_START_WHITE_SPACE[data[1:]]
    leads_word[offsets[offsets > 0] - 1] = False
    return split_segments(data, offsets, leads_word)


class MemoizedFunction:
    """A function of byte strings that works out each distinct one once.

    It starts afresh when it holds more than ``max_bytes``, which costs time but changes no result.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 16 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        encoded = strings.dictionary_encode()
        # The known strings are looked up among the few at hand, so that no hash table grows with the memo.
        at_hand = pc.index_in(self._keys, encoded.dictionary)
        places = np.full(len(encoded.dictionary), -1)
        places[at_hand.drop_null().to_numpy()] = pc.indices_nonzero(
            at_hand.is_valid()
        ).to_numpy()
        new = np.flatnonzero(places < 0)
        places[new] = len(self._keys) + np.arange(len(new))
        unknown = encoded.dictionary.take(new)
        self._keys = pa.concat_arrays([self._keys, unknown])
        self._values = pa.concat_arrays([self._values, self._compute(unknown)])
        return self._values.take(places).take(encoded.indices)

    def _forget(self) -> None:
        self._keys = pa.array([], pa.large_binary())
        self._values = self._compute(self._keys)
