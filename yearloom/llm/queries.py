"""Queries that run each corpus operator on a data directory with production settings.

Reports contain counts and digests instead of text and token ids, so runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from yearloom.llm import bpe, mixing
from yearloom.llm.corpus import text_or_empty, with_row_numbers, split_into_words
from yearloom.llm.language_id import fit_language_model, identify_languages
from yearloom.llm.line_dedup import drop_repeated_lines
from yearloom.llm.quality_model import document_statistics, fit_quality_model
from yearloom.llm.quality_rules import assess_quality
from yearloom.llm.simhash import near_duplicate_classes
from yearloom.llm.substring_dedup import remove_repeated_passages
from yearloom.llm.threshold_search import quantize, top_inner_products
from yearloom.llm.token_files import read_token_files, write_token_files
from yearloom.llm.toxicity import fit_toxicity_model, score_toxicity
from yearloom.sources.layouts import BucketedLayout
from yearloom.sources.scratch import new_folder, store
from yearloom.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)
EPOCHS = 1.5
MAX_COPIES = 2


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = new_folder(spark, "token-files")
    tokenizer_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read(spark, data_dir), output_dir, tokenizer_path, end_id=1, by_word=True
    )
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, and report counts and digests."""
    deduplicated = drop_repeated_lines(
        read(spark, data_dir), min_chars=40, min_documents=5
    )
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, by quantised inner product."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), scale=64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and the smallest id among its near duplicates."""
    clusters = near_duplicate_classes(
        read(spark, data_dir), shingle_words=3, max_distance=3
    )
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return clusters.select("doc_id", hex_fingerprint, "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels.

    Labels are deduplicated. A document with both labels is a training example for each class.
    """
    features = read(spark, data_dir).select(
        "doc_id",
        _is_in_fold(1, of=3).alias("held_out"),
        document_statistics(col("text")).alias("statistics"),
    )
    features = store(features, "document-statistics")
    labels = read(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    examples = features.filter("NOT held_out").join(labels.distinct(), "doc_id")
    model = fit_quality_model(store(examples, "quality-examples"))
    scores = {
        "score": model.score("statistics"),
        "ridge_score": model.ridge_score("statistics"),
    }
    return features.withColumns(scores).selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted", "ridge_score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, source-level boilerplate and keep/drop decision."""
    return assess_quality(read(spark, data_dir), host="source").drop(
        "keep_runs", "row_hash"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out a fifth of the documents."""
    docs = read(spark, data_dir).select(
        "doc_id", _is_in_fold(0, of=5).alias("held_out"), "text", "lang"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the production mix samples from each document."""
    doc_sizes = mixing.measure_documents(read(spark, data_dir))
    decisions = production_mix(doc_sizes).decide(doc_sizes)
    return decisions.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    encoded = bpe.encode(
        read(spark, data_dir), production_vocabulary(tokenizer_dir), as_bytes=True
    )
    return encoded.select(
        "doc_id",
        size("offsets").cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once, and report counts and digests."""
    numbered, row_number_col = with_row_numbers(
        read(spark, data_dir).select("doc_id", "text")
    )
    docs = store(
        numbered, "documents", BucketedLayout.fitting(numbered, row_number_col)
    )
    deduplicated = remove_repeated_passages(docs, window=35)
    digest = sha2(array_join(split_into_words(col("text")), " "), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and worst window, holding out a fifth of the labels."""
    docs = read(spark, data_dir).select("doc_id", "text")
    held_out = _is_in_fold(0, of=5)
    labels = (
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    return score_toxicity(docs, fit_toxicity_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_window",
    )


def production_mix(doc_sizes: DataFrame) -> mixing.SamplingMix:
    """Fit a mix of ``EPOCHS`` epochs, weighted by ``SOURCE_WEIGHTS``, capped at ``MAX_COPIES``."""
    weighted = mixing.assign_round_robin_weights(
        mixing.source_sizes(doc_sizes), SOURCE_WEIGHTS
    )
    return mixing.fit_mix(
        doc_sizes,
        mixing.allocate_capped_targets(weighted, EPOCHS, MAX_COPIES),
        MAX_COPIES,
    )


def production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE merge ranks used to encode training data."""
    return bpe.Vocabulary.from_file(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
