"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Each document first fills as many full sequences as possible. The remainder goes into a per-task
buffer of a few thousand pieces. Each subsequent sequence takes the longest buffered piece, then a
bitset subset-sum selects the multiset of lengths that best fills the remaining space.

No tokens are shuffled. The trade-off is that one sequence per partition may be underfilled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.llm.kernels import bin_slack
from marketbars.llm.vocabulary import broadcast_tokenizer


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_slack: int = 4,
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most `capacity` tokens.

    Each document is encoded as the token ids of its full `text` followed by `eos_id`, for a total
    of `doc_tokens`. Each output row is a piece of `length` tokens beginning at `start`, stored in
    `ids` as little-endian 32-bit integers and placed at `offset` in sequence `sequence_id`.
    Sequence ids are unique but not consecutive.

    If the best combination of whole pieces leaves more than `max_slack` tokens unused, another
    piece is split to fit. With `max_slack=capacity`, only documents longer than a sequence are
    split.

    A null or empty text is encoded as just `eos_id`. Every row is packed, even with a null or
    duplicate `doc_id`. Other columns are ignored, and empty input gives an empty result. Rows are
    sorted within each partition so that task retries produce the same sequences.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("the capacity must be positive and the slack not negative")
    tokenizer_definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    rows = documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "make_valid_utf8(text) AS text",
        "shiftleft(CAST(spark_partition_id() AS bigint), 32) AS first_sequence",
    )
    return rows.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: bin_slack.pack_partition(
            batches, tokenizer_definition.value, capacity, eos_id, max_slack
        ),
        from_arrow_schema(bin_slack.PIECE_SCHEMA),
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, piece `offsets` and padded `ids`.

    Sequences whose length is a power of two are left unpadded; all others are padded to `capacity`.
    """
    sorted_pieces = F.expr("array_sort(collect_list(struct(offset, ids))) AS pieces")
    ids_sql = "aggregate(pieces.ids, X'', (before, more) -> concat(before, more))"
    padded_sql = (
        f"rpad({ids_sql}, {4 * capacity}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.offset AS offsets",
            f"if(bit_count(n_tokens) = 1, {ids_sql}, {padded_sql}) AS ids",
        )
    )
