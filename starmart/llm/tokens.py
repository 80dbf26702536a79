"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from starmart.llm.columns import text_or_empty
from starmart.llm.rows import apply_row_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization pattern, and the bytes its vocabulary maps to themselves.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_SECTION_LENGTH = 2**15
# A safe split point: no token spans a non-whitespace character and the whitespace after it.
_SECTION_END = re.compile(r"\S(?=[ \n])")
_PIECES = "array<struct<piece int, start bigint, length bigint, ids binary>>"


def tokenize_into_pieces(
    documents: DataFrame,
    max_length: int,
    eos_id: int,
    tokenizer_file: str | os.PathLike | None = None,
) -> DataFrame:
    """Return `doc_id`, the zero-based `piece`, its `start` in the document, `length` and `ids`.

    Each document is encoded as the token ids of its full text followed by `eos_id`, stored as
    little-endian uint32. Only documents longer than `max_length` are split: the first piece holds
    the remainder and the rest are full. `tokenizer_file` is a `tokenizers` file, by default the
    byte-level BPE in `TOKENIZER_DIR`. It is read on the driver and sent to the executors.

    A null or empty text yields only `eos_id`. Every input row produces its own pieces, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    encoder = Encoder(tokenizer_path.read_text(encoding="utf-8"))

    def encode_pieces(text: str) -> list[tuple]:
        ids = np.append(encoder.encode(text), eos_id).astype(ID_TYPE)
        bounds = [0, *reversed(range(len(ids), 0, -max_length))]
        return [
            (index, start, end - start, ids[start:end].tobytes())
            for index, (start, end) in enumerate(pairwise(bounds))
        ]

    return documents.select(
        "doc_id", inline(apply_row_udf(encode_pieces, _PIECES, text_or_empty("text")))
    )


class Encoder:
    """Encode text to the same ids as the `tokenizers` library, given a JSON tokenizer definition.

    Plain byte-level BPE uses `tiktoken`, which is four times as fast, and encodes long texts in
    sections. Falls back to `tokenizers` for any other tokenizer, and for sections that contain an
    added token or are too long because they have no safe split point.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._ranks = _ranks(config) if _is_plain_byte_bpe(config) else None

    def encode(self, text: str) -> np.ndarray:
        sections = _split_sections(text) if self._ranks else [text]
        return np.concatenate([self._encode_section(section) for section in sections])

    def _encode_section(self, text: str) -> np.ndarray:
        has_no_added_tokens = not any(token in text for token in self._added_tokens)
        if self._ranks and has_no_added_tokens and len(text) <= 2 * _SECTION_LENGTH:
            return self._merger.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _split_sections(text: str) -> list[str]:
    bounds = [0]
    while match := _SECTION_END.search(text, bounds[-1] + _SECTION_LENGTH):
        bounds.append(match.end())
    return [text[start:end] for start, end in pairwise([*bounds, len(text)])]


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for byte-level BPE with no normalization, standard splitting and ids in merge order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
    ):
        return False
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"]["".join(pair)] for pair in pairs]
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
        and merged_ids == list(range(256, 256 + len(merged_ids)))
    )


def _ranks(config: dict) -> dict[bytes, int]:
    """Map the raw bytes of each single-byte and merged token to its token id."""
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    codepoint_to_byte = {
        256 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    model = config["model"]
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id < 256 + len(model["merges"])
    }
