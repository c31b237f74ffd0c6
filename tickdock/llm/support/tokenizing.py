"""Encode text as token ids using a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex for byte-level BPE; merges apply only within a match. The group lets the
# regex engine match all the alternatives that have no lookahead in one step.
_BYTE_LEVEL_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

Encoder = Callable[[str], np.ndarray]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file, defaulting to the byte-level one in ``TOKENIZER_DIR``.

    The broadcast size depends on the vocabulary, not on the corpus.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer only splits on the byte-level pattern and merges in id order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config.get("normalizer"),
        *(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            token[key]
            for token in added_tokens
            for key in ("lstrip", "rstrip", "single_word")
        ),
        len({token["normalized"] for token in added_tokens}) > 1,
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


def _build_tiktoken_encoding(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    to_latin1 = dict(enumerate(non_printable_bytes, start=0x100))
    ranks = {
        token.translate(to_latin1).encode("latin-1"): n
        for token, n in vocabulary.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def load_encoder(tokenizer_json: str, special_as_text: bool = False) -> Encoder:
    """Return an encoder matching ``tokenizers``, with no truncation, padding or inserted tokens.

    With ``special_as_text``, special tokens that appear in the input are encoded as ordinary text.

    For a plain byte-level vocabulary, ``tiktoken`` produces the same ids five times as fast and
    with far less memory. It is therefore used for the text between added tokens, with a fallback to
    ``tokenizers`` when its regex engine cannot handle the input.
    """

    @cache
    def get_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text
        return tokenizer

    def encode(text: str) -> np.ndarray:
        return np.array(
            get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    config = json.loads(tokenizer_json)
    if not _is_plain_byte_level(config):
        return encode
    added_tokens = {token["content"]: token for token in config["added_tokens"]}
    added_token_regex = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )
    encoding = _build_tiktoken_encoding(
        {t: n for t, n in config["model"]["vocab"].items() if t not in added_tokens}
    )

    def encode_with_tiktoken(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The regex engine overflows its stack on a run of about a million whitespace characters.
            return encode(text)

    def encode_segments(text: str) -> Iterator[np.ndarray]:
        offset = 0
        for match in added_token_regex.finditer(text):
            token = added_tokens[match[0]]
            if not (special_as_text and token["special"]):
                yield encode_with_tiktoken(text[offset : match.start()])
                yield np.array([token["id"]], np.uint32)
                offset = match.end()
        yield encode_with_tiktoken(text[offset:])

    return lambda text: np.concatenate(list(encode_segments(text)))
