"""License detection using conditional compression.

The words around each keyword match form a candidate block, which is compressed without a dictionary and then
with each template as a zstandard raw dictionary. A template that appears in the block improves compression.
Templates are ranked by bytes saved, and the top candidates are verified with a word-level diff.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property, lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.frames import with_struct_fields
from tillwatch.llm.license_templates import KEYWORD_PATTERN, TEMPLATES, LicenseTemplate
from tillwatch.llm.texts import text_or_empty
from tillwatch.runtime import share

MAX_TEMPLATE_CHARS = 32 << 20
CONTEXT_CHARS_PER_WORD = 24
# A template is a candidate if it saves at least this fraction of the bytes it saves on its own text.
MIN_REDUCTION = 0.4
# Templates that reach this fraction of the top match's byte savings are compared by word alignment only.
RUNNER_UP_RATIO = 0.7
NEGATIONS = frozenset({"no", "non", "not", "never"})
# Negative levels store unmatched bytes uncompressed. Entropy coding would distort the savings on short blocks.
COMPRESSION_LEVEL = -1

_WORD = re.compile(r"[^\W_]+")
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int64(),
            "similarity": pa.float64(),
            "differences": pa.list_(pa.string()),
        }
    )
)


class _Finding(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = KEYWORD_PATTERN,
    min_similarity: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Scan each full text and add ``findings`` (in text order) and ``licenses`` (sorted distinct identifiers).

    A finding contains its character span (zero-based, end-exclusive), the bytes saved, the word-level
    similarity to the template, and ``differences`` formatted as ``-missing words`` and ``+added words``. Case,
    punctuation and line breaks are ignored. A template is rejected if a required phrase, such as a version,
    differs or a negation is added or removed. ``cues`` is a keyword regex that must match in every template.

    Null and empty texts have no findings. Ties are broken by template order. Duplicate rows are preserved,
    output columns overwrite existing columns of the same name, and empty input returns an empty DataFrame.
    """
    if (
        not templates
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"give templates of at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    if unmatched := [
        template.license
        for template in templates
        if not re.search(cues, template.text, re.IGNORECASE)
    ]:
        raise ValueError(f"no cue occurs in the templates of {unmatched}")
    scanner = share(docs.sparkSession, _Scanner(templates, cues, min_similarity))

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_licenses(texts: pa.Array) -> pa.Array:
        mask = pc.match_substring_regex(texts, cues, ignore_case=True).to_pylist()
        results = [
            list(scanner.value.scan(texts[i].as_py())) if has_keyword else []
            for i, has_keyword in enumerate(mask)
        ]
        return pa.array(results, _FINDINGS_TYPE)

    findings = find_licenses(text_or_empty(text_col))
    licenses = F.sort_array(F.array_distinct(findings["license"]))
    return with_struct_fields(
        docs, F.struct(licenses.alias("licenses"), findings.alias("findings"))
    )


def _tokenize(text: str) -> tuple[str, ...]:
    return tuple(
        word.lower().replace("licence", "license") for word in _WORD.findall(text)
    )


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _make_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    dict_data = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dict_data, write_content_size=False, write_dict_id=False
    )


class _CompiledTemplate:
    """A tokenized template and a compressor that uses it as a dictionary."""

    def __init__(self, template: LicenseTemplate):
        self.license = template.license
        self.words = _tokenize(template.text)
        self.essentials = [
            _encode_words(_tokenize(phrase)) for phrase in template.essentials
        ]
        encoded = _encode_words(self.words)
        self.compressor = _make_compressor(encoded)
        self.own_saving = len(_make_compressor().compress(encoded)) - len(
            self.compressor.compress(encoded)
        )
        # Search radius around a keyword, in words. Covers the whole template plus a few insertions.
        self.reach = len(self.words) * 5 // 4

    def confirm(
        self,
        block: Sequence[str],
        keyword_idx: int,
        saved_bytes: int,
        min_similarity: float,
    ) -> _Finding | None:
        """Return the best alignment anchored at the keyword, or None if no valid one reaches ``min_similarity``."""
        anchors = [i for i, word in enumerate(self.words) if word == block[keyword_idx]]
        alignments = (
            self._align(block, keyword_idx, anchor, saved_bytes) for anchor in anchors
        )
        matches = (
            match
            for match in alignments
            if match and match.similarity >= min_similarity
        )
        return max(matches, key=lambda match: match.similarity, default=None)

    def _align(
        self, block: Sequence[str], keyword_idx: int, anchor: int, saved_bytes: int
    ) -> _Finding | None:
        start = keyword_idx - _best_prefix_length(
            self.words[:anchor][::-1], block[:keyword_idx][::-1]
        )
        end = keyword_idx + _best_prefix_length(
            self.words[anchor:], block[keyword_idx:]
        )
        matched_words = block[start:end]
        edits = 0
        differences = []
        preceding_words = block[max(min(start, keyword_idx - anchor) - 1, 0) : start]
        if "not" in preceding_words or not all(
            phrase in _encode_words(matched_words) for phrase in self.essentials
        ):
            return None
        for tag, *bounds in SequenceMatcher(
            None, self.words, matched_words, autojunk=False
        ).get_opcodes():
            if tag != "equal":
                missing, added = (
                    self.words[slice(*bounds[:2])],
                    matched_words[slice(*bounds[2:])],
                )
                if not NEGATIONS.isdisjoint([*missing, *added]):
                    return None
                edits += max(len(missing), len(added))
                differences += [
                    sign + " ".join(words)
                    for sign, words in (("-", missing), ("+", added))
                    if words
                ]
        return _Finding(
            self.license,
            start,
            end,
            saved_bytes,
            (len(self.words) - edits) / len(self.words),
            differences,
        )


def _best_prefix_length(expected: Sequence[str], words: Sequence[str]) -> int:
    """Return the length of the prefix of ``words`` with the smallest edit distance to ``expected``."""
    if words[: len(expected)] == expected:
        return len(expected)
    costs = list(range(len(words) + 1))
    for expected_word in expected:
        prev_costs, costs = costs, [costs[0] + 1]
        for word, diagonal, upper in zip(words, prev_costs, prev_costs[1:]):
            costs.append(
                min(diagonal + (word != expected_word), upper + 1, costs[-1] + 1)
            )
    return costs.index(min(costs))


class _Scanner:
    """Executor-side license scanner. Compressors cannot be pickled, so each worker creates them lazily."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: str, min_similarity: float
    ):
        self.templates = templates
        self.cues = re.compile(cues, re.IGNORECASE)
        self.min_similarity = min_similarity

    @cached_property
    def wordings(self) -> list[_CompiledTemplate]:
        return [_CompiledTemplate(template) for template in self.templates]

    @cached_property
    def plain(self) -> zstandard.ZstdCompressor:
        return _make_compressor()

    def scan(self, text: str) -> Iterator[_Finding]:
        context_chars = CONTEXT_CHARS_PER_WORD * max(
            template.reach for template in self.wordings
        )
        last_match_end = 0
        for keyword in self.cues.finditer(text):
            if keyword.start() < last_match_end:
                continue
            start, stop = (
                max(keyword.start() - context_chars, last_match_end),
                keyword.end() + context_chars,
            )
            spans = [word.span() for word in _WORD.finditer(text, start, stop)]
            keyword_idx = sum(end <= keyword.start() for _, end in spans)
            if keyword_idx < len(spans) and (
                match := self._winner(_tokenize(text[start:stop]), keyword_idx)
            ):
                last_match_end = spans[match.end - 1][1]
                yield match._replace(start=spans[match.start][0], end=last_match_end)

    def _winner(self, words: tuple[str, ...], keyword_idx: int) -> _Finding | None:
        matches: list[tuple[float, _Finding]] = []
        for saved_bytes, template in self._ranking(words, keyword_idx):
            if matches and saved_bytes < RUNNER_UP_RATIO * matches[0][1].saved_bytes:
                break
            offset = max(keyword_idx - template.reach, 0)
            if match := template.confirm(
                words[offset : keyword_idx + template.reach],
                keyword_idx - offset,
                saved_bytes,
                self.min_similarity,
            ):
                score = len(template.words) * (2 * match.similarity - 1)
                matches.append(
                    (
                        score,
                        match._replace(
                            start=offset + match.start, end=offset + match.end
                        ),
                    )
                )
        return max(matches, key=lambda entry: entry[0])[1] if matches else None

    def _ranking(
        self, words: tuple[str, ...], keyword_idx: int
    ) -> list[tuple[int, _CompiledTemplate]]:
        """Return candidate ``(saved_bytes, template)`` pairs in descending order of bytes saved."""

        @lru_cache
        def get_block_and_baseline(radius: int) -> tuple[bytes, int]:
            block = _encode_words(
                words[max(keyword_idx - radius, 0) : keyword_idx + radius]
            )
            return block, len(self.plain.compress(block))

        candidates = []
        for template in self.wordings:
            block, baseline_size = get_block_and_baseline(template.reach)
            if (
                saved_bytes := baseline_size - len(template.compressor.compress(block))
            ) >= MIN_REDUCTION * template.own_saving:
                candidates.append((saved_bytes, template))
        return sorted(candidates, key=lambda entry: -entry[0])
