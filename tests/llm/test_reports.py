"""Test corpus reports on empty tables and against SQL, and column passthrough in operators."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import random_text, run_corpus_sql
from tests.support import assert_same_table, rows
from yearloom.llm import bpe, line_dedup, mixing, quality_rules, queries, queries_sql
from yearloom.llm.language_id import fit_language_model, identify_languages
from yearloom.llm.simhash import drop_near_duplicates
from yearloom.llm.substring_dedup import remove_repeated_passages
from yearloom.llm.token_files import read_token_files, write_token_files
from yearloom.sources.scratch import store

LEADING_COLUMNS = {
    "token_file_index": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "deduplicated_lines": "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    "nearest_embeddings": "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    "simhash_classes": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "quality_verdicts": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "language_predictions": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "bpe_round_trips": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "deduplicated_passages": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
}
# Names that collide with the operators' internal or output columns, or need special handling.
PASSTHROUGH_COLUMNS = (
    "note NOTE_ row_hash fields row size draw copies copy rate target position fingerprint kept "
    "keep_runs count lines n_lines n_words ids score a.b `"
).split()
COLUMN_ADDING_OPERATORS = {
    "rules": (quality_rules.apply_quality_rules, []),
    "lines": (line_dedup.drop_repeated_lines, ["n_lines", "n_dropped"]),
    "near duplicates": (drop_near_duplicates, []),
    "passages": (remove_repeated_passages, ["n_words", "n_removed"]),
    "mix": (
        lambda docs: queries.production_mix(mixing.measure_documents(docs)).apply(docs),
        [],
    ),
    "languages": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        ["lang_pred", "score", "languages"],
    ),
    "bpe": (
        lambda docs: bpe.encode(
            docs, bpe.Vocabulary({bytes([i]): i for i in range(256)})
        ),
        ["ids", "offsets"],
    ),
}


@pytest.fixture
def crowded_docs(corpus):
    documents = [(i, random_text(i % 3, 50), "en", "host") for i in (0, 0, 1, 2, 4)]
    return corpus(documents).withColumns(
        {name: lit("own") for name in PASSTHROUGH_COLUMNS}
    )


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_empty_tables_produce_expected_schema(spark, empty_corpus_dir, name):
    result = getattr(queries, name)(spark, empty_corpus_dir)
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[name]}")
    assert result.collect() == []


@pytest.mark.parametrize("folder", ["generated_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "nearest_embeddings", "deduplicated_passages"]
)
def test_report_matches_reference_sql(request, spark, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_corpus_sql(data_dir, getattr(queries_sql, f"{name.upper()}_SQL"))
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", ["quality_scores", "language_predictions"])
def test_scores_all_edge_case_rows(spark, odd_corpus_dir, name):
    result = getattr(queries, name)(spark, odd_corpus_dir)
    scored_df = result.where("score BETWEEN 0 AND 1 AND held_out IS NOT NULL")
    assert rows(scored_df, "doc_id") == rows(
        queries.read(spark, odd_corpus_dir), "doc_id"
    )


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS)
def test_preserves_passthrough_columns_unless_overwritten_by_output(crowded_docs, name):
    operator, added_columns = COLUMN_ADDING_OPERATORS[name]
    result = operator(crowded_docs)
    assert result.columns == list(
        dict.fromkeys([*crowded_docs.columns, *added_columns])
    )
    actual = result.collect()
    assert actual
    for column in PASSTHROUGH_COLUMNS:
        assert all(
            (row[column] == "own") == (column not in added_columns) for row in actual
        ), column


def test_token_files_ignore_extra_columns(spark, crowded_docs, tmp_path):
    write_token_files(
        crowded_docs, str(tmp_path), queries.tokenizer_file("word_bpe_49k.json"), 1
    )
    assert rows(read_token_files(spark, str(tmp_path)), "doc_id") == rows(
        crowded_docs, "doc_id"
    )


@pytest.mark.parametrize(
    "module, name", [(quality_rules, "rules"), (line_dedup, "lines")]
)
def test_rules_and_line_dedup_avoid_python_udfs_and_cross_joins(
    crowded_docs, monkeypatch, module, name
):
    dfs = []
    monkeypatch.setattr(
        module, "store", lambda df, label: dfs.append(df) or store(df, label)
    )
    dfs.append(COLUMN_ADDING_OPERATORS[name][0](crowded_docs))
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
