"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for byte-level BPE.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# tiktoken backtracks over runs of whitespace, so longer texts could overflow its stack.
_MAX_FAST_CHARS = 500_000


def load_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Return a function that encodes text as uint32 token ids without adding special tokens.

    The ids match those from ``tokenizers``. Plain byte-level BPE vocabularies use ``tiktoken``,
    which produces the same ids in a quarter of the time.
    """
    tokenizer = None

    def encode_fallback(text: str) -> np.ndarray:
        nonlocal tokenizer
        if tokenizer is None:
            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    fast_encoding = _to_tiktoken_encoding(json.loads(tokenizer_json))

    def encode(text: str) -> np.ndarray:
        if fast_encoding is None or len(text) > _MAX_FAST_CHARS:
            return encode_fallback(text)
        return fast_encoding.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )

    return encode


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert plain byte-level BPE with ids in merge order to ``tiktoken``; else return ``None``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        return None

    # Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(unprintable, 256))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "corpus",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
