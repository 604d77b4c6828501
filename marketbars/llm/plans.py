"""Plans that run each corpus operator with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import (
    chat,
    decontamination,
    html_text,
    language,
    line_dedup,
    packing,
    search,
    sharding,
    simhash,
    token_counts,
)
from marketbars.llm.tables import read, read_documents
from marketbars.llm.vocabulary import tokenizer_path
from marketbars.operators.balance import repartition_if_small
from marketbars.sources.scratch import create_scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest `doc_id` in its near-duplicate cluster."""
    documents = read_documents(spark, data_dir)
    return simhash.near_duplicate_groups(
        documents, shingle_words=3, radius=2
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing page-level and host-level boilerplate."""
    extracted = html_text.with_main_text(
        repartition_if_small(read(spark, data_dir, "pages"))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS bigint) AS n_chars"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    documents = read_documents(spark, data_dir)
    pieces = packing.pack_documents(
        documents, tokenizer_path(PACKING_TOKENIZER), capacity=1024
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = "crc32(ids) AS ids_crc32"
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 64 shards and read back each document's shard, size and checksum."""
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    written = sharding.write_shards(
        read(spark, data_dir, "documents"), path, shards=range(64)
    )
    return written.selectExpr(
        "doc_id",
        "shard",
        "CAST(octet_length(coalesce(text, '')) AS bigint) AS n_bytes",
        "crc32(coalesce(text, '')) AS text_crc32",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return each document's line counts and hash."""
    deduplicated = line_dedup.drop_common_lines(
        read_documents(spark, data_dir), min_documents=10
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = F.expr("coalesce(crc32(CAST(doc_id AS string)) % 4 = 2, false)")
    model = language.train(read(spark, data_dir, "documents").filter(~is_held_out))
    return language.with_language(read_documents(spark, data_dir), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product."""
    vectors = search.quantize(read(spark, data_dir, "embeddings"), scale=256)
    return search.search_top_k(
        search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and matched benchmark items using 10-grams."""
    overlaps = decontamination.with_overlaps(
        read_documents(spark, data_dir),
        read(spark, data_dir, "benchmark"),
        window_words=10,
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a 2048-token context."""
    documents = read_documents(spark, data_dir)
    with_counts = token_counts.with_token_counts(
        documents, tokenizer_path(COUNTING_TOKENIZER)
    )
    return with_counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", "n_tokens > 2048 AS over_limit"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation and compute digests of its re-parsed turns and its loss text."""
    segments = F.col("segments")
    formatted = chat.join_parts(chat.format_conversations(turns)).select(
        "conv_id",
        chat.formatted_text(segments).alias("formatted"),
        chat.loss_text(segments).alias("learned"),
        "in_order",
        "valid",
    )
    lines_sql = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return formatted.withColumn(
        "turns", chat.parse_turns(F.col("formatted"))
    ).selectExpr(
        "conv_id",
        "CAST(size(turns) AS bigint) AS n_turns",
        f"sha2(array_join({lines_sql}, ''), 256) AS turns_sha256",
        "CAST(length(learned) AS bigint) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "CAST(length(formatted) AS bigint) AS formatted_chars",
        "in_order",
        "valid",
    )
