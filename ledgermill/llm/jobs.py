"""Jobs that run each operator with production settings on a full table in a data directory.

Jobs return compact reports, with digests in place of the operators' ids, texts and spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm import bpe
from ledgermill.llm.archive import Archive
from ledgermill.llm.chat import format_chats, summarise_formatted_chats
from ledgermill.llm.documents import read_table
from ledgermill.llm.embedding_dedup import group_similar_vectors
from ledgermill.llm.packing import SEQUENCE_TOKENS, pack_documents
from ledgermill.llm.quality import MAX_DISTANCE, evaluate_quality
from ledgermill.llm.secret_scan import RANKS_FILE, find_secrets
from ledgermill.llm.sharding import shuffle_into_shards
from ledgermill.llm.simhash import MAX_BITS, group_near_duplicates
from ledgermill.llm.token_counts import count_tokens
from ledgermill.llm.tokenizer import BYTE_BPE, WORD_BPE
from ledgermill.llm.warc import list_pages
from ledgermill.storage.versions import resolve_output_path


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, max_bits: int = MAX_BITS
) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), max_bits=max_bits
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_secrets(
    spark: SparkSession, data_dir: str, ranks_file: str = RANKS_FILE
) -> DataFrame:
    """Return each document's credential spans, as kind:start:end, and a count per kind."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.kind != "random")
    return docs.select(
        "doc_id", find_secrets("text", ranks_file).alias("spans")
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str = WORD_BPE
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select(
        "doc_id", bpe.encode_and_decode("text", tokenizer_file).alias("trip")
    )
    return encoded.select("doc_id", "trip.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(
    spark: SparkSession, data_dir: str, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Return each document's quality metrics, outlier distance and whether it passes the filter."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"), max_distance
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation, and summarise its parsed turns and the text under the loss mask."""
    return summarise_formatted_chats(
        format_chats(read_table(spark, data_dir, "conversations"))
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Shuffle documents uniformly into equal-sized shards, and return each one's shard and slot.

    ``size`` is the text's byte length plus one for a separator. Shards are balanced by row count
    rather than assigned by key, so ``grown_shard`` (the assignment after adding a shard) is null.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), shards, seed
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Count each embedding's near duplicates with the same label, and choose the one to keep."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"), min_cosine)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all pages as WARC records in a content-addressed archive, and list its contents."""
    archive = Archive(spark, resolve_output_path(spark, output_dir, "page_archive"))
    archive.store_pages(read_table(spark, data_dir, "pages"))
    return list_pages(archive.records())


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = BYTE_BPE,
    limit: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the sequence length limit."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = BYTE_BPE,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack documents into training sequences, keeping similar ones adjacent, and list the pieces."""
    docs = read_table(spark, data_dir, "documents")
    return list_pieces(pack_documents(docs, tokenizer_file, sequence_tokens))


def list_pieces(pieces: DataFrame) -> DataFrame:
    """Return packed pieces with their token ids replaced by a CRC32 checksum."""
    with_checksums = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return with_checksums.drop("curve_key")


CATALOG = {
    job.__name__: job
    for job in (
        document_quality,
        near_duplicate_documents,
        near_duplicate_embeddings,
        document_secrets,
        encoded_documents,
        document_token_counts,
        packed_documents,
        sharded_documents,
        formatted_conversations,
        archived_pages,
    )
}
