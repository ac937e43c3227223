"""Build a tokenized training mix from raw documents: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage takes a session, the previous stage's output and the data directory. Its result is
materialized as Parquet, so no stage depends on the executors of an earlier one. All stages except
the last preserve their input columns and recompute ``n_chars`` when they modify the text.

Stages do not require bucketed input. A full run buckets the documents up front and preserves that
layout. This is the only shuffle of the text, as each stage joins its decisions back to the buckets.

The first stage drops null and empty texts for having too few words, and the third drops duplicate
rows. Other nulls and extra columns pass through, except that the last stage overwrites any ``ids``,
``n_tokens`` and ``round_trips`` columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, size

from yearloom.llm import bpe, mixing, queries
from yearloom.llm.corpus import row_number_columns, with_row_numbers
from yearloom.llm.line_dedup import drop_repeated_lines
from yearloom.llm.quality_rules import QualityRules, apply_quality_rules
from yearloom.llm.simhash import drop_near_duplicates
from yearloom.session import start_session
from yearloom.sources.layouts import BucketedLayout, read_bucket_layout, read_bucketed
from yearloom.sources.outputs import Edition, OutputFolder
from yearloom.sources.scratch import Workspace, store
from yearloom.sources.tables import fingerprint

RULES = QualityRules()
SHARED_LINES = {"min_chars": 40, "min_documents": 5}
NEAR_DUPLICATES = {"shingle_words": 3, "max_distance": 3}


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or mostly boilerplate documents."""
    return _recompute_n_chars(apply_quality_rules(docs, "source", RULES))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping each in one document.

    Documents left with too little text are dropped by the same rule as in the first stage, so no
    fragments or empty texts reach the mix.
    """
    deduplicated = drop_repeated_lines(
        docs, **SHARED_LINES, counts=False, rejects=RULES.depletes
    )
    return _recompute_n_chars(deduplicated)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATES)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to meet each source's target. Copies keep their original id."""
    return queries.production_mix(mixing.measure_documents(docs)).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, a token count and a round-trip verification flag."""
    encoded = bpe.encode(
        docs, queries.production_vocabulary(), offsets=False, verify=True
    )
    with_token_counts = encoded.withColumn("n_tokens", size("ids").cast("long"))
    return with_token_counts.drop("text", *row_number_columns(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the final result.

    Once a stage's result is stored, its input and its intermediate tables are removed.
    """
    with Workspace(spark) as workspace:
        docs, bucket_layout = _store_bucketed_documents(spark, data_dir)
        for name, stage in STAGES:
            result = stage(spark, docs, data_dir)
            docs = store(
                result, name, bucket_layout if row_number_columns(result) else None
            )
            workspace.keep_only(docs)
    return docs


def publish(spark: SparkSession, data_dir: str, output_dir: str) -> Edition:
    """Like :func:`run`, but publish each stage's result as a table named after the stage.

    All tables except the last include the row numbers used as the bucketing key. The ``rows`` note
    records the row count of each completed stage. A rerun resumes from the first stage that is
    incomplete or whose input files, settings or vocabulary have changed, so an interruption loses
    at most one stage of work.
    """
    output = OutputFolder(spark, output_dir)
    edition = output.current()
    previous_path = None
    cache_keys = {}
    row_counts = {}
    for (name, stage), cache_key in zip(STAGES, _stage_cache_keys(spark, data_dir)):
        cache_keys[name] = cache_key
        if edition.notes.get("keys", {}).get(name) != cache_key:
            with Workspace(spark), output.publish(keys=dict(cache_keys)) as edition:
                if previous_path:
                    docs, bucket_layout = read_bucketed(
                        spark, previous_path
                    ), read_bucket_layout(spark, previous_path)
                else:
                    docs, bucket_layout = _store_bucketed_documents(spark, data_dir)
                result = stage(spark, docs, data_dir)
                output_layout = bucket_layout if row_number_columns(result) else None
                published = edition.replace(name, result, layout=output_layout)
                edition.notes["rows"] = {**row_counts, name: published.count()}
        previous_path, row_counts[name] = (
            edition.path(name),
            edition.notes["rows"][name],
        )
    return edition


def _store_bucketed_documents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, BucketedLayout]:
    numbered_docs, row_number_col = with_row_numbers(queries.read(spark, data_dir))
    bucket_layout = BucketedLayout.fitting(numbered_docs, row_number_col)
    return store(numbered_docs, "documents", bucket_layout), bucket_layout


def _stage_cache_keys(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a digest per stage covering the input files, its settings and all upstream settings."""
    settings = {
        filter_by_quality: RULES,
        deduplicate_lines: SHARED_LINES,
        deduplicate_documents: NEAR_DUPLICATES,
        mix_sources: (queries.SOURCE_WEIGHTS, queries.EPOCHS, queries.MAX_COPIES),
        tokenize: queries.production_vocabulary().digest(),
    }
    digest = hashlib.sha256(fingerprint(spark, data_dir, ["documents"]).encode())
    for name, stage in STAGES:
        digest.update(repr((name, settings.get(stage))).encode())
        yield digest.hexdigest()


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a mix of token ids."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for all stages; a stopped run resumes there"
    )
    args = parser.parse_args()
    edition = publish(start_session("corpus-pipeline"), args.data, args.output)
    for name, n_rows in edition.notes["rows"].items():
        print(f"{name}\t{n_rows} rows\t{edition.path(name)}")


if __name__ == "__main__":
    main()
