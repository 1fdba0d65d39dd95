"""Whole texts as Arrow and NumPy arrays inside tasks, a few megabytes at a time."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType

from launchboard.llm.columns import named

TARGET_BATCH_SIZE = 4 << 20


class EncodedWords(NamedTuple):
    """The words of some texts in reading order: the row of each, and its place in ``distinct``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.BinaryArray


def with_arrow_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    added: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns to ``keep``, by default all, and the ``added`` ones that ``compute`` returns.

    ``compute`` gets values of ``source``, a text or list column without nulls. It never gets more
    than ``SLICE_SIZE`` bytes or elements and one further row, which bounds the memory of a task.
    """
    new = StructType.fromDDL(added)
    carried = (rows if keep is None else rows.select(*map(named, keep))).drop(
        *new.names
    )
    fields = [*carried.schema, *new]
    # Columns go by number meanwhile, as ``mapInArrow`` takes a dot in a name for a nested field.
    numbers = [f"_{number}" for number in range(len(fields))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            *others, values = batch.columns
            yield pa.record_batch([*others, *compute(values)], names=numbers)

    given = rows.select(*map(named, carried.columns), source)
    result = StructType(
        list(map(StructField, numbers, (field.dataType for field in fields)))
    )
    computed = given.toDF(*numbers[: len(given.columns)]).mapInArrow(run, result)
    return computed.toDF(*(field.name for field in fields))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose last column, of texts or lists, is about ``SLICE_SIZE``."""
    for batch in batches:
        values = batch.columns[-1]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_of_row = (
            lengths_to_offsets(measure(values).to_numpy())[:-1] // TARGET_BATCH_SIZE
        )
        starts = np.flatnonzero(np.diff(slice_of_row, prepend=-1)).tolist()
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch[start:stop]
            # Arrow would keep what the slice needed, on top of what NumPy and Python keep.
            pa.default_memory_pool().release_unused()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which each starts and the last ends."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The stretches of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when they are laid end to end, and the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each start and length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def tokenize_words(texts: pa.Array) -> EncodedWords:
    """The runs of letters and combining marks, in lower case."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    in_word = (data >= ord("a")) & (data <= ord("z"))
    is_wide = data >= 0x80
    in_word[is_wide] = _letter_byte_mask(data[is_wide])

    continues = np.concatenate([[False], in_word])
    continues[offsets] = False
    starts_word = in_word & ~continues[:-1]
    letters = data[in_word]
    words = to_binary_array(
        letters, np.append(np.flatnonzero(starts_word[in_word]), len(letters))
    )
    per_text = np.diff(np.searchsorted(np.flatnonzero(starts_word), offsets))
    coded = words.dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), per_text)
    return EncodedWords(rows, coded.indices.to_numpy(), coded.dictionary)


def _letter_byte_mask(wide: np.ndarray) -> np.ndarray:
    """For each byte of some characters beyond ASCII, whether its character is a letter or mark."""
    points = np.frombuffer(wide.tobytes().decode().encode("utf-32-le"), np.uint32)
    alphabet, places = np.unique(points, return_inverse=True)
    is_letter = np.array(
        [unicodedata.category(chr(point))[0] in "LM" for point in alphabet], bool
    )
    return is_letter[places][np.cumsum(wide >= 0xC0) - 1]
