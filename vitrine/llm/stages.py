"""Pipeline stages from raw documents to packed training sequences, each a function of ``(spark, docs, data_dir)``.

Every stage except the last preserves its input columns. All stages accept null and duplicate values in any
column, texts of any length and empty tables; see the underlying operators for how each case is handled.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, size, when

from vitrine.llm.corpus import (
    read_corpus_table,
    pack_original_columns,
    unpack_with_results,
)
from vitrine.llm.decontamination import drop_contaminated
from vitrine.llm.expressions import WORD_PATTERN
from vitrine.llm.packing import pack_documents
from vitrine.llm.passage_dedup import remove_repeated_passages
from vitrine.llm.progress import StageCheckpoints
from vitrine.llm.quality import drop_low_quality
from vitrine.llm.queries import SEQUENCE_TOKENS, word_vocabulary
from vitrine.llm.simhash import drop_near_duplicates
from vitrine.llm.workspace import store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null and empty texts) or are outliers within their source."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming radius 2), keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and drop documents that lose all their words.

    ``n_chars``, if present, is updated to match the new text. Documents with no removed passages are unchanged.
    """
    # Blank the text inside the packed row so that it is not shuffled twice.
    packed_df = pack_original_columns(docs, "doc_id", "text").withColumn(
        "row", col("row").withField("text", lit(""))
    )
    text = col("kept_text")
    is_modified = size("removed_spans") > 0
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(col("row.n_chars"))
        )
    return unpack_with_results(
        remove_repeated_passages(packed_df)
        .filter(~is_modified | text.rlike(WORD_PATTERN))
        .select(row.alias("row"))
    )


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 4096-token sequence, its ``ids`` and their checksum."""
    packed_df = pack_documents(docs, word_vocabulary(), SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    checkpoints: StageCheckpoints | None = None,
) -> DataFrame:
    """Run the named stages on ``documents``, writing each result as Parquet and reading it back for the next stage.

    Results last until the application exits. With ``checkpoints``, they are saved there and completed stages are skipped.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    sc = spark.sparkContext
    original_description = sc.getLocalProperty("spark.job.description")
    stage_names = []
    try:
        for name, stage in stages:
            sc.setJobDescription(name)
            stage_names.append(name)
            run_stage = partial(stage, spark, docs, data_dir)
            docs = (
                checkpoints.result(data_dir, stage_names, run_stage)
                if checkpoints
                else store(run_stage())
            )
    finally:
        sc.setJobDescription(original_description)
    return docs
