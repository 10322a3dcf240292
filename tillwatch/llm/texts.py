"""Text and word utilities: Spark column expressions and helpers for bounded-size batches within tasks."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.operators.columns import named

WORD = r"[^\x20\x09-\x0D]+"
_SPACE = re.compile(rb"\s")


def text_or_empty(col_name: str) -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(named(col_name).cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate the text after ``num_words`` words, preserving its whitespace."""
    remainder = F.element_at(
        F.split(text, F.lit(WORD), (num_words + 1).cast("int")), -1
    )
    return F.left(text, F.length(text) - F.length(remainder))


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based offsets and a zero-copy view of the bytes of a string array, which must have no nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def from_raw_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow string array from offsets and a byte buffer."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return the non-empty strings with their parent list indices."""
    items = lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(items), 0)
    return (
        items.filter(is_non_empty),
        pc.list_parent_indices(lists).filter(is_non_empty).to_numpy(),
    )


def word_batches(
    texts: pa.Array, batch_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield all words with the indices of their source texts, in batches of about ``batch_bytes``."""
    offsets, data = to_raw_bytes(texts)
    start = 0
    while start < len(data):
        target_stop = min(start + batch_bytes, len(data))
        end_of_text = offsets[np.searchsorted(offsets, target_stop)]
        stop = (
            match.start()
            if (match := _SPACE.search(data, target_stop, end_of_text))
            else end_of_text
        )
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        chunks = from_raw_bytes(offsets[first : last + 1].clip(start, stop), data)
        words, parent_idx = flatten_non_empty(pc.ascii_split_whitespace(chunks))
        yield words, first + parent_idx
        start = stop


def text_blocks(text: bytes, block_bytes: int) -> Iterator[bytes]:
    """Split a text at word boundaries into consecutive blocks of about ``block_bytes``."""
    start = 0
    while start < len(text):
        stop = (
            match.start()
            if (match := _SPACE.search(text, start + block_bytes))
            else len(text)
        )
        yield text[start:stop]
        start = stop


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate lazily over the texts as UTF-8 bytes."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))
