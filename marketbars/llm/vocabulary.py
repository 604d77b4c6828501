"""Load tokenizer files once and broadcast them, so executors do not need a local copy."""

from __future__ import annotations

import json
import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from marketbars.errors import SettingError
from marketbars.llm.kernels.words import ADDED_TOKEN_STARTS, WORD_ENDS
from marketbars.sources.folders import Folder

_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Preprocessing steps that treat a word and its leading space the same at any position in the text.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(_TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise SettingError(
            f"set {_TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return f"{directory.rstrip('/')}/{filename}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the JSON definition of the byte-level BPE tokenizer at a local or Hadoop `path`.

    Text is tokenized word by word, so this raises `SettingError` for any tokenizer where
    that could give a different result than tokenizing the full text.
    """
    uri = f"file:{os.path.abspath(path)}" if os.path.isfile(path) else path
    directory, _, filename = uri.rpartition("/")
    tokenizer_json = Folder(spark, directory or ".").read_text(filename)
    if not _supports_wordwise_tokenization(json.loads(tokenizer_json)):
        raise SettingError(
            f"{path} is not a byte-level BPE tokenizer that splits at spaces"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


def _supports_wordwise_tokenization(config: dict) -> bool:
    model = config["model"]
    *split_steps, last_step = _get_pipeline_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    return (
        model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            s in _WORDWISE_NORMALIZERS
            for s in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps
        == ([] if last_step.get("use_regex", True) else [_WORDWISE_SPLIT])
        and not any(
            set(token["content"]) & set(f" {WORD_ENDS}")
            or token["content"][:1] not in ADDED_TOKEN_STARTS
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or (token["normalized"] and config["normalizer"])
            for token in config["added_tokens"]
        )
    )


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
