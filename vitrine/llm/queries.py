"""Reports that run the operators on a corpus directory with production settings.

Reports contain counts and digests instead of text, so runs can be compared without storing their full output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from vitrine.llm.byte_dedup import remove_repeated_bytes
from vitrine.llm.chat import format_conversations, parse_turns, extract_loss_text
from vitrine.llm.corpus import read_corpus_table
from vitrine.llm.decontamination import find_benchmark_matches
from vitrine.llm.expressions import null_to_empty, split_words
from vitrine.llm.packing import pack_pieces
from vitrine.llm.passage_dedup import remove_repeated_passages
from vitrine.llm.quality import evaluate_quality, with_text_statistics
from vitrine.llm.sharding import assign_shards, text_group, text_size
from vitrine.llm.simhash import near_duplicate_groups
from vitrine.llm.tokens import TokenizerConfig, tokenize_and_chunk
from vitrine.llm.url_reputation import UrlRule, classify_urls, label_pages
from vitrine.operators.reuse import with_pushdown_barrier

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
SHARDS = 8
SEQUENCE_TOKENS = 4096


def word_vocabulary(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the tokenizer config for sequence packing. The directory defaults to the ``TOKENIZER_DIR`` env var."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return TokenizerConfig(os.path.join(folder, "word_bpe_49k.json"), end_id=1)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation learned from labelled documents."""
    pages, documents, labels = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    return classify_urls(
        pages.select("page_id", "url"), label_pages(pages, documents, labels), URL_RULES
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, matched benchmark items and longest exact match."""
    matches = find_benchmark_matches(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    longest_match = get(
        F.filter("matches", lambda match: match["length"] == col("longest_match")), 0
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(item_ids).alias("n_items"),
        sha2(concat_ws(",", item_ids), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        longest_match["start"].alias("longest_match_start"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, co-locating identical texts."""
    text_stats = _texts(spark, data_dir).select(
        "doc_id",
        text_size().alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        text_group().alias("group"),
    )
    sharded = assign_shards(text_stats, SHARDS, col("size"), col("group"))
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base rules and language/source outlier check."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    evaluated = evaluate_quality(with_text_statistics(documents).drop("text"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 4).alias("distance")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and report each document's removed word count and a digest of the remainder."""
    cleaned = remove_repeated_passages(_texts(spark, data_dir))
    n_words_before = when(size("removed_spans") > 0, _count(split_words("text")))
    tokenized = with_pushdown_barrier(
        cleaned.select(
            "doc_id",
            n_words_before.alias("before"),
            split_words("kept_text").alias("kept"),
        )
    )
    n_words = coalesce("before", _count("kept"))
    return tokenized.select(
        "doc_id",
        n_words.alias("n_words"),
        (n_words - _count("kept")).alias("n_removed"),
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document chunk's position in the packed 4096-token sequences, with a checksum of its token IDs."""
    chunks = tokenize_and_chunk(
        _texts(spark, data_dir), word_vocabulary(tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Report digests of each conversation's turns and loss text, parsed back from its formatted text."""
    formatted = col("formatted")
    parsed = format_conversations(turns).select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        extract_loss_text(formatted, col("loss_spans")).alias("trained"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return with_pushdown_barrier(parsed).select(
        "conv_id",
        _count("turns").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report each document's removed bytes and a digest of the remainder."""
    cleaned = remove_repeated_bytes(_texts(spark, data_dir))
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        _count("removed_spans").alias("n_spans"),
        sha2(coalesce("kept_bytes", lit(b"")), 256).alias("kept_sha256"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _count(array: Column | str) -> Column:
    return size(array).cast("long")
