"""Exact token counts using vectorized BPE merges over ragged arrays.

Each task stores a batch's distinct pre-tokens as one ragged array of symbols. In each round, all
pre-tokens apply their own lowest-ranked merge simultaneously. The remaining symbols are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.frames import apply_kernel
from marketbars.llm.kernels import merging
from marketbars.llm.vocabulary import broadcast_tokenizer


def with_token_counts(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each document's full `text`, without a shuffle.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token.
    Both counts are zero for null or empty text. Rows are counted independently, including
    duplicates, and empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)
    n_tokens = apply_kernel(
        F.make_valid_utf8("text"),
        lambda batches: merging.count_tokens_in_batches(
            batches, tokenizer_broadcast.value
        ),
        "bigint",
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return documents_df.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
