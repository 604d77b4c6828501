"""Encode words into token ids that match the tokenizer library's output."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketbars.llm.kernels import merging

_WORDS_PER_TEXT = 256
# Cannot occur inside a word, because texts are split at any space before a visible character.
_WORD_SEPARATOR = "\0 !"
# Latin, Greek and Cyrillic letters that are classified the same in all Unicode versions.
_SINGLE_PRE_TOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώЀ-џ]{1,32}$"


class WordEncoder:
    """Encodes words into token ids using a JSON tokenizer definition.

    The library spends most of its time on pre-tokenization, which short alphabetic words do not
    need. These go straight to the BPE merge table, unless a tokenizer step could modify them.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens([_WORD_SEPARATOR])
        config = json.loads(tokenizer_json)
        use_fast_path = (
            not config["normalizer"] and config["pre_tokenizer"]["type"] == "ByteLevel"
        )
        self._table = merging.MergeTable(config["model"]) if use_fast_path else None

    def __call__(self, words: pa.Array) -> pa.Array:
        if not self._table:
            return self._by_library(words)
        is_simple = pc.match_substring_regex(words, _SINGLE_PRE_TOKEN_PATTERN).to_numpy(
            zero_copy_only=False
        )
        parts = [
            self._by_library(words.filter(~is_simple)),
            self._table.encode(words.filter(is_simple)),
        ]
        indices = (
            np.where(
                is_simple, len(parts[0]) + np.cumsum(is_simple), np.cumsum(~is_simple)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _by_library(self, words: pa.Array) -> pa.Array:
        """Encode with the library, joining words first because a few long texts are much faster."""
        texts = [
            _WORD_SEPARATOR.join(
                [*words[start : start + _WORDS_PER_TEXT].to_pylist(), ""]
            )
            for start in range(0, len(words), _WORDS_PER_TEXT)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        separator_idx = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_WORD_SEPARATOR)
        )
        offsets = np.append(0, separator_idx - np.arange(len(separator_idx))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_idx))
