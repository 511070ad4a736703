"""Encode text with a ``tokenizers`` file and serialise the token ids as little-endian uint32."""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections.abc import Callable
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The byte-level pre-tokenizer pattern. The rule that attaches the last character of a whitespace
# run to the next word is applied beforehand, so the pattern itself never has to backtrack.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
_SPACE_BEFORE_LAST = re.compile(r"[^\S\x1c-\x1f](?=[^\S\x1c-\x1f][\S\x1c-\x1f])")
# A byte-level vocabulary maps space and non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = dict(
    enumerate(
        (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()), 256
    )
)


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer's JSON file, defaulting to the byte-level one in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return file.read_text(encoding="utf-8")


def serialize_token_ids(ids: list[int]) -> bytes:
    """Serialise token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _get_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map tokens to ranks for plain byte-level BPE with ids in merge order; else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer["use_regex"]
    )
    if model["type"] != "BPE" or not is_byte_level:
        return None
    if (
        config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or model["end_of_word_suffix"]
    ):
        return None
    merge_ids = [model["vocab"].get("".join(pair)) for pair in model["merges"]]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    return {
        token.translate(_NON_PRINTABLE_BYTES).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merge_ids)
    }


@functools.lru_cache(maxsize=1)
def encoder(
    vocabulary: str, special_as_text: bool = False
) -> Callable[[str], list[int]]:
    """Return a function that encodes a full text to token ids, cached per worker process.

    No special tokens are added. Those in the text map to their ids unless ``special_as_text``.
    Plain byte-level BPE runs in ``tiktoken``, which gives the same ids several times faster.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    ranks = _get_merge_ranks(json.loads(tokenizer.to_str()))
    fast_encoder = ranks and tiktoken.Encoding(
        "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        if not fast_encoder or any(token in text for token in added_tokens):
            return tokenizer.encode(text, add_special_tokens=False).ids
        ids, start = [], 0
        for end in [
            *(match.end() for match in _SPACE_BEFORE_LAST.finditer(text)),
            len(text),
        ]:
            ids += fast_encoder.encode_ordinary(text[start:end])
            start = end
        return ids

    return encode
