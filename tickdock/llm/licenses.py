"""Detect licenses in documents by compressing the text against license templates.

Text containing a license compresses much better with that license as a dictionary. Each block of
text around a cue word is therefore compressed with every template as a raw Zstandard dictionary,
and the templates are ranked by bytes saved. Compression cannot distinguish "version 2" from
"version 3", so candidates are then verified with a word-level diff. The corpus is read once, with
no shuffle.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import cached_property
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickdock.llm.support.arrays import make_text_udf
from tickdock.llm.support.columns import with_struct_fields

CUE_PATTERN = (
    r"licen[sc]|copyright|rights\W+reserved|permission|warrant|redistribut|liab[il]"
    r"|public\W+domain|creative\W+commons|\bcc\W+by\b|\bcc0\b"
)
# Words that change a license's terms or identity, in addition to those in license identifiers.
DECISIVE_WORDS = frozenset("""no not never neither nor only later lesser affero
    sharealike noderivatives noncommercial""".split())
NEGATIONS = frozenset({"not", "never"})

_COMMON_WORDS = frozenset({"all", "by", "or", "rights"})
_CUE_WINDOW_CHARS = 400
# Leave literals uncompressed: noise from Huffman tables would outweigh the savings on a notice.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 7,
}
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
# The Lesser GPL was originally named the Library GPL. Other uses of "library" are left unchanged.
_LIBRARY_GPL = re.compile(r"\blibrary(?=\W+general\b)", re.IGNORECASE)
_STRING_LIST_TYPE = pa.list_(pa.string())
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "license": pa.string(),
        "saved_bytes": pa.int32(),
        "similarity": pa.float64(),
        "missing": _STRING_LIST_TYPE,
        "added": _STRING_LIST_TYPE,
    }
)
_FINDINGS_TYPE = pa.struct(
    {"licenses": _STRING_LIST_TYPE, "license_matches": pa.list_(_MATCH_TYPE)}
)


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(_LIBRARY_GPL.sub("lesser", text))]


class Template(NamedTuple):
    """Reference text for a license: its body, title, standard header or a notice naming it."""

    license: str
    text: str


def standard_templates() -> tuple[Template, ...]:
    """Return templates for common open-source and Creative Commons licenses."""
    config = tomllib.loads(
        (files(__package__) / "license_templates.toml").read_text("utf-8")
    )
    notices = [
        Template(identifier, f"licensed under {name}")
        for identifier, names in config.pop("names").items()
        for name in names
    ]
    license_texts = [
        Template(*entry) for section in config.values() for entry in section.items()
    ]
    identifiers = dict.fromkeys(
        template.license for template in (*notices, *license_texts)
    )
    spdx_tags = [
        Template(identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in identifiers
        if not identifier.startswith("LicenseRef-")
    ]
    return (*spdx_tags, *notices, *license_texts)


class _Match(NamedTuple):
    start: int
    end: int
    license: str
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]

    def strength(self) -> tuple:
        """Return a sort key: matching words minus differing words, then bytes saved."""
        return (
            self.end - self.start - 2 * len(self.added) - len(self.missing),
            self.saved_bytes,
        )


class _CompiledTemplate:
    """A tokenized template and a compressor that uses it as a dictionary."""

    def __init__(self, template: Template):
        self.license = template.license
        self.words = _tokenize(template.text)
        content = f" {' '.join(self.words)} ".encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=14, **_COMPRESSION_PARAMS
        )
        self.size = len(content)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    def compressed_size(self, content: bytes) -> int:
        """Return the size in bytes of ``content`` compressed with this template's dictionary."""
        return len(self._compressor.compress(content))

    def compare(self, words: list[str], saved_bytes: int) -> _Match:
        """Diff the template against ``words``, aligned on their longest matching block."""
        template_words = self.words
        margin = len(self.words) // 5 + 1
        anchor = SequenceMatcher(
            None, template_words, words, autojunk=False
        ).find_longest_match()
        window_start = max(0, anchor.b - anchor.a - margin)
        window = words[
            window_start : anchor.b - anchor.a + len(template_words) + margin
        ]
        runs = SequenceMatcher(
            None, template_words, window, autojunk=False
        ).get_matching_blocks()[:-1]
        matched_in_template = {
            run.a + offset for run in runs for offset in range(run.size)
        }
        matched_in_text = {
            window_start + run.b + offset for run in runs for offset in range(run.size)
        }
        start = min(matched_in_text, default=0)
        end = max(matched_in_text, default=-1) + 1
        missing = [
            word
            for index, word in enumerate(template_words)
            if index not in matched_in_template
        ]
        added = [
            words[index] for index in range(start, end) if index not in matched_in_text
        ]
        similarity = len(matched_in_template) / max(len(template_words), end - start)
        return _Match(start, end, self.license, saved_bytes, similarity, missing, added)


@dataclass(frozen=True)
class LicenseScanner:
    """Detects licenses in text.

    Attributes:
        templates: Templates to search for. Each needs a ``cues`` match every 400 characters.
        least_saving: Minimum bytes saved, as a fraction of template size, to become a candidate.
        least_similarity: Minimum fraction of matching words to accept a candidate. It is still
            rejected if a version number is missing, a decisive word differs or a negation
            precedes it.
    """

    templates: Sequence[Template] = field(default_factory=standard_templates)
    cues: str = CUE_PATTERN
    least_saving: float = 0.12
    least_similarity: float = 0.8

    @cached_property
    def _dictionaries(self) -> list[_CompiledTemplate]:
        return [_CompiledTemplate(template) for template in self.templates]

    @cached_property
    def _no_license(self) -> _CompiledTemplate:
        """Dummy baseline template, since using any dictionary changes the compression settings."""
        return _CompiledTemplate(Template("", "0" * 16))

    @cached_property
    def _decisive(self) -> frozenset[str]:
        identifier_words = {
            word for template in self.templates for word in _tokenize(template.license)
        }
        return (
            DECISIVE_WORDS
            | {word for word in identifier_words if word[0].isalpha()} - _COMMON_WORDS
        )

    def _confirms(self, match: _Match, words: list[str]) -> bool:
        return (
            match.similarity >= self.least_similarity
            and not any(word[0].isdigit() for word in match.missing)
            and self._decisive.isdisjoint([*match.missing, *match.added])
            and NEGATIONS.isdisjoint(words[max(0, match.start - 2) : match.start])
        )

    def _best_match(self, words: list[str]) -> _Match | None:
        """Rank templates by bytes saved on a block and return the best verified match, if any."""
        content = f" {' '.join(words)} ".encode()
        baseline_size = self._no_license.compressed_size(content)
        savings = (
            (baseline_size - template.compressed_size(content), template)
            for template in self._dictionaries
        )
        best = None
        for saved_bytes, template in sorted(savings, key=lambda entry: -entry[0]):
            can_improve = best is None or len(template.words) > best.strength()[0]
            if can_improve and saved_bytes >= self.least_saving * template.size:
                match = template.compare(words, saved_bytes)
                if self._confirms(match, words):
                    best = max(filter(None, [best, match]), key=_Match.strength)
        return best

    def _matches_among(self, words: list[str]) -> Iterator[_Match]:
        """Search overlapping blocks, then the remaining words on either side of each match.

        The overlap exceeds the longest template, so matches are not lost at block boundaries.
        """
        stride = 2 * max(len(template.words) for template in self._dictionaries)
        blocks = [
            (offset, min(offset + 2 * stride, len(words)))
            for offset in range(0, len(words), stride)
        ]
        blocks = blocks[:-1] or blocks
        while blocks:
            start, stop = blocks.pop()
            if start < stop and (match := self._best_match(words[start:stop])):
                yield match._replace(start=start + match.start, end=start + match.end)
                blocks += [(start, start + match.start), (start + match.end, stop)]

    def _regions(self, text: str) -> list[list[int]]:
        """Return the character ranges around cue matches, merging any that overlap."""
        regions: list[list[int]] = []
        for cue in re.finditer(self.cues, text, re.IGNORECASE):
            if regions and cue.start() - _CUE_WINDOW_CHARS <= regions[-1][1]:
                regions[-1][1] = cue.end() + _CUE_WINDOW_CHARS
            else:
                regions.append(
                    [
                        max(0, cue.start() - _CUE_WINDOW_CHARS),
                        cue.end() + _CUE_WINDOW_CHARS,
                    ]
                )
        return regions

    def _matches_in(self, text: str) -> Iterator[_Match]:
        """Yield non-overlapping matches with code point offsets, preferring stronger matches."""
        for start, end in self._regions(text):
            word_spans = list(_WORD.finditer(text, start, end))
            covered = bytearray(len(word_spans))
            matches = self._matches_among(_tokenize(text[start:end]))
            for match in sorted(matches, key=_Match.strength, reverse=True):
                if not any(covered[match.start : match.end]):
                    covered[match.start : match.end] = b"\1" * (match.end - match.start)
                    yield match._replace(
                        start=word_spans[match.start].start(),
                        end=word_spans[match.end - 1].end(),
                    )

    def _findings(self, texts: pa.Array) -> pa.Array:
        cue_mask = pc.match_substring_regex(
            texts, self.cues, ignore_case=True
        ).to_pylist()
        rows = []
        for index, has_cue in enumerate(cue_mask):
            matches = sorted(self._matches_in(texts[index].as_py())) if has_cue else []
            rows.append((sorted({match.license for match in matches}), matches))
        return pa.array(rows, _FINDINGS_TYPE)

    def scan(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``licenses`` (sorted license identifiers) and ``license_matches`` to each document.

        Each match has ``start`` and ``end`` offsets in code points, ``saved_bytes``,
        ``similarity``, and the words ``missing`` or ``added`` relative to the template. Ties go to
        the first template. Rows are scanned independently, so duplicate rows get the same result
        and empty input gives empty output. A null or empty text has no licenses. Existing columns
        with the same names are replaced.
        """
        return with_struct_fields(
            docs_df, make_text_udf(self._findings, _FINDINGS_TYPE)(col(text_col))
        )
