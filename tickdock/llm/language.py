"""Identify the languages in a document and estimate their proportions.

Each language is a distribution over hashed character n-grams, counted from labelled documents. A
document is a mixture in which each short phrase comes from one language. Expectation-maximisation
estimates the proportions, and a language is added only if it raises the likelihood by more than a
penalty (based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents", 2014).

A uniform background component absorbs phrases that no trained language explains better than
chance, such as those in another script, so they are not attributed to any trained language.

Fitting shuffles only counts, at most one per language and bucket. Prediction reads each text once
and needs no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickdock.llm.mixtures import PhraseLikelihoods, select_mixtures
from tickdock.llm.support.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    expand_ranges,
    build_list_array,
    build_struct_array,
    make_text_udf,
    slice_texts,
)
from tickdock.llm.support.columns import sanitize_utf8, with_struct_fields
from tickdock.llm.support.sharing import share

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 3, 5)
PHRASE_WORDS = 5
MAX_MODEL_BYTES = 256 * 2**20

# Interpolation weight of the pooled distribution, so unseen n-grams never have zero probability.
_SMOOTHING = 0.02
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(_SHARE_TYPE),
    }
)


class _CodePointStream:
    """A batch of texts as one stream of lower-case code points, with a 0 after each word."""

    def __init__(self, texts: list[str]):
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        lowercase_table = np.zeros(code_points.max() + 1, np.uint32)
        is_letter = np.zeros(len(lowercase_table), bool)
        for code_point in np.flatnonzero(np.bincount(code_points)):
            category = unicodedata.category(chr(code_point))[0]
            is_letter[code_point] = category == "L"
            lowercase_table[code_point] = (
                ord(chr(code_point).lower()[0]) if category in "LM" else 0
            )

        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self.has_letter = np.logical_or.reduceat(
            is_letter.take(code_points), text_offsets[:-1]
        )
        letters = lowercase_table.take(code_points)
        in_word = letters > 0
        is_word_end = np.append(False, in_word[:-1]) & ~in_word
        self.word_bounds = np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
        self.stream = letters[in_word | is_word_end]

    def buckets(self, bucket_bits: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket of the n-gram ending at each position.

        N-grams are truncated at the start of their word.
        """
        in_word = self.stream[:-1] > 0
        char_hashes = (self.stream + np.uint32(1)) * _HASH_MULTIPLIER
        hashes = np.zeros_like(char_hashes)
        for length in range(1, max(NGRAM_LENGTHS) + 1):
            hashes[1:] = (hashes[:-1] ^ (hashes[:-1] >> 15)) * in_word
            hashes[:1] = 0
            hashes = (hashes + char_hashes + np.uint32(length)) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                yield (hashes >> (32 - bucket_bits)).astype(np.intp)

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase count per text and each phrase's start offset in the stream."""
        phrase_counts = -(-np.diff(self.word_bounds) // PHRASE_WORDS)
        text_indices, phrase_indices = expand_ranges(
            np.zeros_like(phrase_counts), phrase_counts
        )
        word_starts = np.append(0, np.flatnonzero(self.stream == 0) + 1)
        return (
            phrase_counts,
            word_starts[self.word_bounds[text_indices] + phrase_indices * PHRASE_WORDS],
        )


def _stretches(texts: pa.Array) -> Iterator[_CodePointStream]:
    """Yield code point streams for a slice; a very long text is alone in its slice and chunked."""
    strings = texts.to_pylist()
    for start in range(0, max(1, *map(len, strings)), SLICE_BYTES):
        yield _CodePointStream([text[start : start + SLICE_BYTES] for text in strings])


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in one partition by language and hash bucket."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            bucket_counts = counts.setdefault(
                language, np.zeros(2**bucket_bits, np.int64)
            )
            for stream in (
                chunk
                for text_slice in slice_texts(texts)
                for chunk in _stretches(texts[text_slice])
            ):
                for buckets in stream.buckets(bucket_bits):
                    bucket_counts += np.bincount(buckets, minlength=len(bucket_counts))
    for language, bucket_counts in counts.items():
        bucket_ids = np.flatnonzero(bucket_counts)
        columns = [
            pa.repeat(language, len(bucket_ids)),
            bucket_ids.astype(np.int32),
            bucket_counts[bucket_ids],
        ]
        yield pa.record_batch(columns, names=["lang", "bucket", "count"])


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """An n-gram model holding the sorted ``languages`` and their per-bucket log-probabilities."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        bucket_bits: int = 17,
    ) -> LanguageModel:
        """Fit the model on n-gram counts from full texts, skipping rows with a null text or label.

        The model is sent to every executor, so its size is validated before counting.
        """
        training_df = labelled_df.select(
            sanitize_utf8(text_col).alias("text"), col(lang_col).alias("lang")
        ).dropna()
        max_languages = MAX_MODEL_BYTES // (8 * 2**bucket_bits)
        languages = sorted(
            row.lang
            for row in training_df.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"More than {max_languages} languages need fewer bucket bits."
            )
        count_table = (
            training_df.mapInArrow(
                lambda batches: _count_ngrams(batches, bucket_bits),
                "lang string, bucket int, count bigint",
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((len(languages), 2**bucket_bits), np.float32)
        lang_indices = pc.index_in(
            count_table["lang"], pa.array(languages, pa.string())
        )
        counts[lang_indices.to_numpy(), count_table["bucket"].to_numpy()] = count_table[
            "count"
        ].to_numpy()

        has_ngrams = counts.any(axis=1)
        frequencies = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
        pooled = (frequencies.sum(axis=0) + 2.0**-bucket_bits) / (len(frequencies) + 1)
        smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * pooled
        return cls(
            tuple(
                name for name, is_trained in zip(languages, has_ngrams) if is_trained
            ),
            np.log(smoothed),
        )

    def _scored(
        self, chunk: _CodePointStream
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return phrase log-likelihoods, phrase counts per text, and a mask of texts with letters.

        The likelihoods have one row per language and a final row for the uniform background.
        """
        phrase_counts, phrase_starts = chunk.phrases()
        bucket_count = self.log_probabilities.shape[1]
        ngram_counts = np.diff(phrase_starts, append=len(chunk.stream)) * len(
            NGRAM_LENGTHS
        )
        scores = np.zeros((len(self.languages) + 1, len(phrase_starts)))
        scores[-1] = -ngram_counts * np.log(bucket_count)
        for buckets in chunk.buckets(bucket_count.bit_length() - 1):
            for lang_index, log_probs in enumerate(self.log_probabilities):
                scores[lang_index] += np.add.reduceat(
                    log_probs.take(buckets), phrase_starts
                )
        # Each character appears in sum(NGRAM_LENGTHS) n-grams, so rescale to avoid overcounting.
        return scores / sum(NGRAM_LENGTHS), phrase_counts, chunk.has_letter

    def _predict(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        scores, phrase_counts, has_letter = zip(*map(self._scored, _stretches(texts)))
        is_scorable = np.any(has_letter, axis=0) & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(labels)))
        main_language = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if is_scorable.any():
            evidence = PhraseLikelihoods.from_logarithms(
                np.hstack(scores), sum(phrase_counts)
            )
            mixtures = select_mixtures(
                evidence.of(is_scorable), penalty, len(self.languages)
            )
            (
                shares.T[:, is_scorable],
                main_language[is_scorable],
                confidence[is_scorable],
            ) = mixtures

        ranking = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, ranking, axis=1)
        is_present = sorted_shares > 0
        language_shares = build_struct_array(
            lang=labels.take(ranking[is_present]), share=sorted_shares[is_present]
        )
        return build_struct_array(
            lang_pred=labels.take(main_language),
            score=np.clip(
                shares[np.arange(len(texts)), main_language] * confidence, 0, 1
            ),
            languages=build_list_array(
                np.nonzero(is_present)[0], language_shares, len(texts)
            ),
        )

    def prediction(
        self, spark: SparkSession, text: Column, penalty: float = 4.0
    ) -> Column:
        """Return a struct column with the fields that :meth:`identify` adds."""
        shared_model = share(spark, self)
        return make_text_udf(
            lambda texts: shared_model.value._predict(texts, penalty), _PREDICTION_TYPE
        )(text)

    def identify(
        self, docs_df: DataFrame, text_col: str = "text", penalty: float = 4.0
    ) -> DataFrame:
        """Add ``lang_pred``, its ``score`` and all ``languages`` with their shares, largest first.

        The score, from 0 to 1, is the main language's share times the confidence that its phrases
        belong to that language. Ties go to the first language in sorted order. For ``penalty``, see
        :func:`select_mixtures`. Text in an unknown language counts towards the ``und`` share. A
        text that is entirely unknown still gets a trained ``lang_pred``, with a score near 0.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Predictions depend only on the text, so duplicate rows get the same
        result. Empty input gives empty output. Existing columns with the same names are replaced.
        """
        return with_struct_fields(
            docs_df, self.prediction(docs_df.sparkSession, col(text_col), penalty)
        )
