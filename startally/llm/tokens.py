"""Encode text as token ids using a ``tokenizers`` definition file."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Regex used by the byte-level pre-tokenizer to split text before BPE merges are applied.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# The pattern backtracks over whitespace, so a very long run would overflow tiktoken's stack.
_MAX_WHITESPACE_RUN = 50_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN}}}")


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map code points from U+0100 onward to the unprintable bytes they represent in byte-level vocabularies."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {0x100 + index: byte for index, byte in enumerate(unprintable)}


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks for a plain byte-level BPE with ids in merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        == ("BPE", "ByteLevel", True)
        and not (definition["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe:
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != list(range(256, 256 + len(merged_ids))):
        return None
    byte_map = _build_unicode_to_byte_map()
    n_ranks = 256 + len(merged_ids)
    return {
        token.translate(byte_map).encode("latin-1"): id_
        for token, id_ in model["vocab"].items()
        if id_ < n_ranks
    }


class Tokenizer:
    """A broadcastable tokenizer that is read on the driver and lazily initialized once per worker process.

    Plain byte-level BPE uses tiktoken, which produces the same ids from the same file about six times as fast.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._ranks = _extract_merge_ranks(definition)
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "file",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text, without adding special tokens."""
        if (
            self._ranks is None
            or len(text) >= _MAX_WHITESPACE_RUN
            and _LONG_WHITESPACE_PATTERN.search(text)
        ):
            return np.array(
                self._general.encode(text, add_special_tokens=False).ids,
                dtype=np.uint32,
            )
        return self._fast.encode_to_numpy(text, allowed_special="all")
