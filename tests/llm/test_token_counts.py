"""Tests that chunked, batched token counts match the tokenizer libraries' counts for the full texts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tillwatch.llm.token_counts import count_tokens, resolve_tokenizer_path

FRAGMENTS = [
    *"   \n\n\t\r'.,é漢🙂▁  　\x1c\x85",
    "'s",
    "'ll",
    "the",
    "A",
    "42",
    "<|endoftext|>",
    "</s>",
]
RNG = random.Random(0)
TRICKY = [
    (n, "".join(RNG.choices(FRAGMENTS, k=RNG.randrange(40)))) for n in range(3_000)
]


def make_reference_counter(path: str):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_full_text_tokenization(spark, name):
    rows = EDGE_CASE_ROWS + TRICKY
    reference_counter = make_reference_counter(resolve_tokenizer_path(name))
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(name),
        batch_bytes=500,
    )
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(no_docs):
    assert (
        count_tokens(no_docs, resolve_tokenizer_path("byte_bpe_50k.json")).collect()
        == []
    )
    with pytest.raises(ValueError, match="neither"):
        count_tokens(no_docs, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
