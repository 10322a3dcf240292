"""Token counting with a public tokenizer. The Python worker returns only counts.

Texts are split at boundaries that no token spans, so the counts of the pieces sum to the count of the text.
Pieces are encoded in batches of equal byte size, regardless of text length. Counts for short pieces are
cached, since they recur throughout most of a corpus.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwatch.batches import slice_by_size
from tillwatch.llm.frames import with_struct_fields
from tillwatch.llm.texts import text_or_empty
from tillwatch.runtime import share

MAX_FILE_BYTES = 128 << 20
CHUNK_CHARS = 1 << 19
REMEMBERED_PIECES, REMEMBERED_CHARS = 600_000, 32
# The character that represents a space in byte-level vocabularies.
BYTE_LEVEL_SPACE = "Ġ"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    batch_bytes: int = 1 << 16,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, computed over each full text.

    A ``.json`` file is loaded with tokenizers and a ``.model`` file with sentencepiece. No special tokens, padding
    or truncation are applied. Special-token strings within a text follow the library's default handling.

    A null text is treated as empty. A span with no safe split boundary is encoded in one piece, as is every text
    if the tokenizer has no known boundary. Duplicate rows are preserved, existing columns with the same names
    are overwritten, and empty input returns an empty result.
    """
    counter_classes = {".json": _TokenizersCounter, ".model": _SentencePieceCounter}
    if Path(tokenizer_path).suffix not in counter_classes:
        raise ValueError(f"{tokenizer_path} is neither a .json nor a .model tokenizer")
    counter = counter_classes[Path(tokenizer_path).suffix](
        read_tokenizer(tokenizer_path), batch_bytes
    )
    broadcast_counter = share(docs.sparkSession, counter)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_counter.value.count(texts))

    text = text_or_empty(text_col)
    size_cols = F.octet_length(text).cast("long").alias("n_bytes"), token_count(
        text
    ).alias("n_tokens")
    return with_struct_fields(docs, F.struct(*size_cols))


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, which must be small enough to broadcast to every executor."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


class _TokenCounter:
    """Counts tokens within a task. Subclasses implement ``boundary`` (a regex or None) and ``lengths``."""

    def __init__(self, content: bytes, batch_bytes: int):
        self.content = content
        self.batch_bytes = batch_bytes
        self.remembered: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        for batch in self._portions(texts):
            lengths = self._piece_lengths(
                set(chain.from_iterable(pieces for _, pieces in batch))
            )
            for row_idx, pieces in batch:
                totals[row_idx] += sum(map(lengths.__getitem__, pieces))
        return totals

    def _portions(self, texts: pa.Array) -> Iterator[list[tuple[int, list[str]]]]:
        """Yield bounded-size batches of (row index, pieces). A long text spans multiple batches."""
        batch, size = [], 0
        for row_idx, text in enumerate(texts):
            for chunk in self._parts(text.as_py()):
                batch.append(
                    (row_idx, self.boundary.split(chunk) if self.boundary else [chunk])
                )
                size += len(chunk)
                if size >= CHUNK_CHARS:
                    yield batch
                    batch, size = [], 0
        yield batch

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while self.boundary and (
            match := self.boundary.search(text, start + CHUNK_CHARS)
        ):
            yield text[start : match.start()]
            start = match.end()
        yield text[start:]

    def _piece_lengths(self, pieces: set[str]) -> dict[str, int]:
        lengths = dict(zip(pieces, map(self.remembered.get, pieces)))
        uncached = [piece for piece, length in lengths.items() if length is None]
        sizes = np.fromiter(map(len, map(str.encode, uncached)), np.int64)
        for batch in slice_by_size(sizes, self.batch_bytes):
            lengths.update(zip(uncached[batch], self.lengths(uncached[batch])))
        if len(self.remembered) < REMEMBERED_PIECES:
            self.remembered.update(
                (piece, lengths[piece])
                for piece in uncached
                if len(piece) <= REMEMBERED_CHARS
            )
        return lengths


class _TokenizersCounter(_TokenCounter):
    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def boundary(self) -> re.Pattern | None:
        """Safe split pattern, if any. Plain byte-level tokenizers never merge a character with trailing whitespace."""
        config = json.loads(self.content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        is_plain = (
            is_byte_level
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
        )
        spans_boundary = any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
        return (
            re.compile(r"(?=[ \n])(?<=\S)") if is_plain and not spans_boundary else None
        )

    @cached_property
    def bare_word(self) -> re.Pattern:
        """Pattern for pieces that reach the tokenizer's model unsplit, with only the leading space remapped."""
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        use_fast_path = self.boundary and not any(
            token.content.isalpha() for token in added_tokens
        )
        return re.compile(r" [A-Za-z]+" if use_fast_path else r"(?!)")

    def lengths(self, pieces: list[str]) -> list[int]:
        tokenize = self.tokenizer.model.tokenize
        bare_words = filter(self.bare_word.fullmatch, pieces)
        lengths = {
            word: len(tokenize(BYTE_LEVEL_SPACE + word[1:])) for word in bare_words
        }
        remaining = [piece for piece in pieces if piece not in lengths]
        lengths.update(
            zip(
                remaining,
                map(
                    len,
                    self.tokenizer.encode_batch_fast(
                        remaining, add_special_tokens=False
                    ),
                ),
            )
        )
        return [lengths[piece] for piece in pieces]


class _SentencePieceCounter(_TokenCounter):
    @cached_property
    def model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def boundary(self) -> re.Pattern | None:
        """Safe split pattern, if any.

        The space between two words can be dropped if no token spans it and the model restores it as a prefix.
        """
        spans_boundary = any(
            "▁" in self.model.id_to_piece(i).lstrip("▁")
            for i in range(self.model.vocab_size())
        )
        restores_space = self.model.normalize("a b") == self.model.normalize(
            "a"
        ) + self.model.normalize("b")
        return (
            re.compile(r"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
            if restores_space and not spans_boundary
            else None
        )

    def lengths(self, pieces: list[str]) -> list[int]:
        return list(map(len, self.model.encode(pieces, num_threads=1)))
