"""Job definitions that run each operator on a directory of Parquet tables with production parameters.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``,
``embedding``). Classifier jobs exclude a deterministic holdout set from training and flag it in the output, so
accuracy can be evaluated from the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    octet_length,
    sha2,
    size,
    to_json,
)

from clickloom.llm.decontamination import decontaminate
from clickloom.llm.html_text import extract_text
from clickloom.llm.language import fit_languages, identify_languages
from clickloom.llm.line_dedup import remove_repeated_units
from clickloom.llm.near_dedup import near_duplicate_classes
from clickloom.llm.neighbours import nearest_neighbours
from clickloom.llm.packing import pack_documents
from clickloom.llm.quality import fit_quality, score_quality
from clickloom.llm.suffix_dedup import remove_repeated_substrings
from clickloom.llm.toxicity import fit_toxicity, score_toxicity

# Minimum scores for classifying a document as high quality or toxic, respectively.
GOOD_FROM, TOXIC_FROM = 0.3, 0.5


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def training_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col``, aliased to ``label``, for the 80% training split."""
    labels_df = read_corpus_table(spark, source, "labels")
    return labels_df.filter(~_is_held_out()).select(
        "doc_id", col(label_col).alias("label")
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching benchmark items."""
    contamination_df = decontaminate(
        read_corpus_table(spark, source, "documents"),
        read_corpus_table(spark, source, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity based on the insults and threats in its clauses."""
    docs = read_corpus_table(spark, source, "documents")
    return _select_predictions(
        score_toxicity(
            docs, fit_toxicity(docs, training_labels(spark, source, "toxic"))
        ),
        TOXIC_FROM,
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = read_corpus_table(spark, source, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 20 == 0), k=20
    )


def repeated_line_removal(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate lines and sentences, returning each document's remaining text and removed spans."""
    deduped_df = remove_repeated_units(read_corpus_table(spark, source, "documents"))
    span_cols = size("spans").cast("bigint").alias("n_spans"), to_json("spans").alias(
        "spans"
    )
    return deduped_df.select("doc_id", "n_removed", *span_cols, "kept_text")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained on text statistics."""
    docs = read_corpus_table(spark, source, "documents")
    return _select_predictions(
        score_quality(
            docs, fit_quality(docs, training_labels(spark, source, "quality"))
        ),
        GOOD_FROM,
    )


def repeated_substring_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and return per-document counts and checksums."""
    return remove_repeated_substrings(
        read_corpus_table(spark, source, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's primary language and language proportions, training on two thirds of the corpus."""
    docs = read_corpus_table(spark, source, "documents")
    is_held_out = _in_fold(1, 3)
    predictions_df = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    languages_json = to_json("languages").alias("languages")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", languages_json
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the title and visible text of each web page, preserving the rendered layout."""
    return extract_text(read_corpus_table(spark, source, "pages"), keep=["url"])


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster exact and near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(read_corpus_table(spark, source, "documents"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return with_checksums(
        pack_documents(read_corpus_table(spark, source, "documents"))
    ).drop("ids")


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        document_languages,
        quality_scores,
        toxicity_scores,
        near_duplicates,
        repeated_line_removal,
        repeated_substring_removal,
        benchmark_contamination,
        embedding_neighbours,
        packed_sequences,
    )
}


def with_checksums(packed_df: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _is_held_out() -> Column:
    return _in_fold(0, 5)


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )
