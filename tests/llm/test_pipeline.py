"""Test the corpus pipeline stages end to end and in isolation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, size

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, random_text
from tests.support import local_path, rows, shuffled_columns, write_data_dir
from yearloom.llm import bpe, queries
from yearloom.llm.corpus import split_into_words
from yearloom.sources import scratch
from yearloom.sources.scratch import store


def make_pipeline_documents():
    """Build documents that exercise every stage. IDs 30 to 35 consist mostly of duplicate lines."""
    licence = random_text("licence", 12)
    long_text = random_text("long", 2_000)
    template = random_text("form", 48)
    return [
        *(
            (i, f"{random_text(i, 60)}\n{licence}", "en", "ab"[i % 2], 0)
            for i in range(6)
        ),
        (10, long_text, "en", "a", 0),
        (11, long_text + " edited", "en", "b", 0),
        (12, long_text, "en", "b", 0),
        (20, "too short", "en", "a", 0),
        (21, "buy now " * 50, "en", "a", 0),
        *(
            (30 + i, f"{template}\n{random_text(30 + i, i)}".strip(), "en", "a", 0)
            for i in range(6)
        ),
        *(
            (100 + i, random_text(100 + i, 100), "en", "ab"[i % 2], 0)
            for i in range(29)
        ),
        (129, f"{template}\n{random_text(129, 52)}", "en", "b", 0),
    ]


def test_each_stage_transforms_previous_stage_output(spark, corpus, tmp_path):
    documents = make_pipeline_documents()
    results = [corpus(documents)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], "unused"), name))
    docs, filtered_df, line_deduped_df, doc_deduped_df, mixed_df, tokenized_df = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    texts = {doc_id: text for doc_id, text, *_ in documents if doc_id not in (20, 21)}
    assert dict(rows(filtered_df, "doc_id", "text")) == texts
    texts = {doc_id: text for doc_id, text in texts.items() if not 30 <= doc_id <= 35}
    texts |= {i: random_text(i, 60) for i in range(5)}
    assert rows(line_deduped_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in texts.items()
    ]
    assert rows(doc_deduped_df, "doc_id") == [
        (doc_id,) for doc_id in texts if doc_id not in (11, 12)
    ]
    # The deduplicated sources have 3,680 and 1,692 words. The budget is 150% of the total, split 3:1.
    word_counts_df = mixed_df.groupBy("source").agg(
        F.sum(size(split_into_words(col("text"))))
    )
    assert dict(rows(word_counts_df)) == pytest.approx(
        {"a": 6_043.5, "b": 2_014.5}, abs=30
    )

    vocabulary = queries.production_vocabulary()
    decoded_df = tokenized_df.select(
        "doc_id", bpe.decode(col("ids"), vocabulary).cast("string")
    )
    assert rows(decoded_df) == rows(mixed_df, "doc_id", "text")
    assert set(rows(tokenized_df, "round_trips")) == {(True,)}

    data_dir = write_data_dir(tmp_path, {"documents": (DOCUMENTS_SCHEMA, documents)})
    assert rows(corpus_pipeline.run(spark, data_dir)) == rows(tokenized_df)


def test_run_shuffles_text_once_and_deletes_intermediate_files(
    spark, tmp_path, monkeypatch
):
    documents = [*make_pipeline_documents(), *EDGE_CASE_DOCUMENTS[:-1]]
    data_dir = write_data_dir(tmp_path, {"documents": (DOCUMENTS_SCHEMA, documents)})
    # Use a dedicated subdirectory, since other sessions may write to the shared one concurrently.
    scratch_dir = scratch.new_folder(spark, "run")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_dir)
    with shuffled_columns(spark) as shuffles:
        result = corpus_pipeline.run(spark, data_dir)
    assert len(shuffles) > 20 and sum("text" in columns for columns in shuffles) == 1
    remaining_paths = set(local_path(scratch_dir).iterdir())
    assert remaining_paths == {local_path(file).parent for file in result.inputFiles()}
    assert (
        result.columns == "doc_id lang source n_chars ids round_trips n_tokens".split()
    )
    copies = rows(result.groupBy("ids", "n_tokens").count(), "n_tokens", "count")
    assert all(n_tokens >= 20 and count <= 2 for n_tokens, count in copies)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_passthrough_columns(
    spark, corpus, name, stage
):
    passthrough_columns = {"n_lines": lit("own"), "note": create_map(lit("a"), lit(1))}
    passthrough_columns |= {"offsets": lit(7), "corpus_row": lit(0)}
    result = stage(
        spark, corpus(EDGE_CASE_DOCUMENTS).withColumns(passthrough_columns), "unused"
    )
    actual = store(result, name).select("doc_id", *passthrough_columns).collect()
    assert 2**62 in {row.doc_id for row in actual}
    assert all(row[1:] == ("own", {"a": 1}, 7, 0) for row in actual)


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    calls = []

    def make_filter_stage(doc_id):
        def stage(spark, docs, data_dir):
            calls.append(doc_id)
            if calls == [1, 2]:
                raise InterruptedError
            return docs.filter(col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    def write_input(n_documents):
        documents = [(doc_id, "text") for doc_id in range(n_documents)]
        return write_data_dir(
            tmp_path / "data", {"documents": (DOCUMENTS_SCHEMA, documents)}
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(1), make_filter_stage(2)]
    )
    data_dir = write_input(4)
    output_dir = str(tmp_path / "output")
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(spark, data_dir, output_dir)
    for _ in range(2):
        snapshot = corpus_pipeline.publish(spark, data_dir, output_dir)
        assert (calls, rows(snapshot.read("without_2"), "doc_id")) == (
            [1, 2, 2],
            [(0,), (3,)],
        )
    snapshot = corpus_pipeline.publish(spark, write_input(9), output_dir)
    assert snapshot.notes["rows"] == {"without_1": 8, "without_2": 7}


def test_vocabulary_or_config_change_reruns_affected_and_downstream_stages(
    spark, tmp_path, monkeypatch
):
    def publish_with_vocabulary(merged_token=b"ab"):
        ranks = {bytes([byte]): byte for byte in range(256)} | {merged_token: 256}
        monkeypatch.setattr(
            queries, "production_vocabulary", lambda: bpe.Vocabulary(ranks)
        )
        snapshot = corpus_pipeline.publish(spark, data_dir, str(tmp_path / "output"))
        return snapshot.path("line_dedup"), rows(snapshot.read("byte_bpe"), "ids")

    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1::3])
    data_dir = write_data_dir(
        tmp_path / "data", {"documents": (DOCUMENTS_SCHEMA, [(1, "abc")])}
    )
    line_dedup_path, ids = publish_with_vocabulary()
    assert ids == [([256, 99],)]
    assert publish_with_vocabulary(b"bc") == (line_dedup_path, [([97, 256],)])
    monkeypatch.setitem(corpus_pipeline.SHARED_LINES, "min_documents", 2)
    assert publish_with_vocabulary(b"bc")[0] != line_dedup_path


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    result = corpus_pipeline.run(spark, empty_corpus_dir)
    assert {"doc_id", "ids", "n_tokens"} <= set(result.columns)
    assert result.collect() == []
