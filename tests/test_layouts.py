"""Test that storage layouts and Bloom filters reduce shuffles and scans but preserve results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    final_plan,
    local_path,
    rows,
    rows_scanned,
    rows_shuffled,
    shuffled_columns,
    temporary_settings,
    write_data_dir,
)
from yearloom.operators.membership import (
    MAX_PUSHDOWN_VALUES,
    BloomFilter,
    filter_by_keys,
    semi_join,
)
from yearloom.plans.emissions import dashboard, jobs, queries
from yearloom.plans.emissions.extract import IndicatorExtract
from yearloom.plans.emissions.metrics import TOTAL
from yearloom.sources import schemas
from yearloom.sources.layouts import (
    BucketedLayout,
    ClusteredLayout,
    read_bucket_layout,
    read_bucketed,
)
from yearloom.sources.scratch import Workspace, new_folder, store
from yearloom.sources.tables import READ_ERRORS

N_ECONOMIES = 120_000


@pytest.fixture(scope="module")
def many_economies_dir(spark, tmp_path_factory):
    ids = range(N_ECONOMIES)
    tables = {
        "economies": (
            schemas.TABLE_SCHEMAS["economies"],
            [(f"E{n}", f"Land {n}") for n in ids],
        ),
        "indicator_wide": (
            schemas.indicator_schema(["yr2020", "yr2021"]),
            [(f"E{n}", TOTAL.series, float(n), -1.0) for n in ids],
        ),
    }
    return write_data_dir(tmp_path_factory.mktemp("many-economies"), tables)


def trend_rows(ids):
    return sorted(
        (f"E{n}", f"Land {n}", *point) for n in ids for point in [(2020, n), (2021, -1)]
    )


def get_table_dir(df):
    return local_path(df.inputFiles()[0]).parent


def test_bucketed_tables_join_and_aggregate_without_shuffle(spark, many_tasks):
    facts_df = spark.range(900).selectExpr(
        "nullif(id % 300, 0) AS key", "id AS `a.value`"
    )
    names_df = spark.range(200).selectExpr("id AS key", "string(id) AS name")

    def build_report(facts_df, names_df):
        return facts_df.join(names_df, "key", "left").groupBy("key", "name").sum("key")

    result_df = build_report(
        *(store(df, "test", BucketedLayout(["key"], 5)) for df in (facts_df, names_df))
    )
    assert "Exchange" not in final_plan(result_df)
    assert rows(result_df) == rows(build_report(facts_df, names_df))


def test_union_of_bucketed_tables_aggregates_without_shuffle(spark):
    first_df, second_df, empty_df = (
        store(spark.range(n), "test", BucketedLayout(["id"], 4)) for n in (30, 20, 0)
    )
    counts_df = first_df.union(second_df).union(empty_df).groupBy("id").count()
    assert rows(counts_df) == [(row_id, 1 + (row_id < 20)) for row_id in range(30)]
    assert "Exchange" not in final_plan(counts_df)


def test_bucketing_persists_without_catalog_and_copy_avoids_shuffle(spark, tmp_path):
    source_path, copy_path = (
        str(tmp_path / name) for name in ("it's 100% odd", "copy")
    )
    source_df = spark.range(100).select(col("id").alias("id", metadata={"unit": "t"}))
    BucketedLayout(["id"], 4).write(source_df, source_path)
    assert spark.catalog.listTables() == []
    assert len(list(local_path(source_path).glob("part-*"))) == 4

    reloaded_df = read_bucketed(spark.newSession(), source_path)
    assert reloaded_df.schema["id"].metadata == {"unit": "t"}
    with shuffled_columns(spark) as shuffles:
        read_bucket_layout(spark, source_path).write(
            reloaded_df.filter("id < 50"), copy_path
        )
    assert shuffles == [] and len(list(local_path(copy_path).glob("part-*"))) == 4
    assert rows(spark.read.parquet(copy_path)) == rows(spark.range(50))
    with pytest.raises(READ_ERRORS):
        BucketedLayout(["id"], 4).write(spark.range(1), source_path)
    assert rows(read_bucketed(spark, source_path)) == rows(source_df)


def test_empty_table_can_be_bucketed(table):
    assert (
        store(table("key string", []), "test", BucketedLayout(["key"], 3)).collect()
        == []
    )


def test_workspace_deletes_only_its_own_unretained_tables(spark, tmp_path):
    input_path = str(tmp_path / "given")
    output_path = new_folder(spark, "output")
    for path in input_path, output_path:
        spark.range(3).write.parquet(path)
    existing_df = store(spark.read.parquet(input_path), "test")
    with Workspace(spark) as outer:
        with Workspace(spark) as inner:
            temp_df = store(existing_df.union(spark.read.parquet(output_path)), "test")
            retained_df = store(temp_df, "test")
            inner.keep_only(retained_df)
        assert (
            get_table_dir(temp_df).exists(),
            get_table_dir(retained_df).exists(),
        ) == (False, True)
        result_df = store(retained_df.distinct(), "test")
        with pytest.raises(ValueError, match="stored in this workspace"):
            outer.keep_only(result_df.select("id"))
        outer.keep_only(result_df)
    assert not get_table_dir(retained_df).exists()
    for df in (
        result_df,
        existing_df,
        spark.read.parquet(input_path),
        spark.read.parquet(output_path),
    ):
        assert df.count() == 3


def test_workspace_deletes_retained_tables_on_failure(spark):
    with pytest.raises(InterruptedError), Workspace(spark) as workspace:
        workspace.keep_only(stored_df := store(spark.range(3), "test"))
        raise InterruptedError
    assert not get_table_dir(stored_df).exists()


def test_country_filter_prunes_stored_panel_scan(
    spark, many_economies_dir, output_dir, many_tasks, monkeypatch
):
    monkeypatch.setattr(jobs, "ROWS_PER_YEAR_FILE", 10_000)
    panel_df = jobs.load_panel(spark, many_economies_dir, output_dir, by_year=True)
    trends_df = dashboard.get_trends(panel_df, ["Land 7", "Land 33333", "Land 119999"])
    assert rows(trends_df) == trend_rows([7, 33_333, 119_999])
    assert rows_scanned(trends_df) <= 2 * N_ECONOMIES / 8


def test_bloom_filters_skip_files_on_unsorted_key(spark, output_dir):
    codes_df = spark.range(80_000, numPartitions=16).selectExpr(
        "id", "md5(string(id)) AS code"
    )
    ClusteredLayout(["id", "code"], distinct_keys=5_000).write(codes_df, output_dir)
    scanned = {}
    for enabled in "true", "false":
        with temporary_settings(spark, {"parquet.filter.bloom.enabled": enabled}):
            result_df = spark.read.parquet(output_dir).filter("code = md5('4711')")
            assert [row.id for row in result_df.collect()] == [4_711]
            scanned[enabled] = rows_scanned(result_df)
    assert scanned["true"] <= 10_000 and scanned["false"] == 80_000


def test_large_country_filter_reduces_shuffled_rows(spark, many_economies_dir):
    ids = range(0, N_ECONOMIES, 12)
    names = [f"Land {n}" for n in ids]
    prefiltered_df = queries.country_trends(spark, many_economies_dir, names)
    assert rows(prefiltered_df) == trend_rows(ids)
    panel_df = IndicatorExtract.read(spark, many_economies_dir, labelled=False).panel()
    baseline_df = panel_df.filter("co2_total % 12 = 0")
    assert len(baseline_df.collect()) == len(ids)
    assert rows_shuffled(prefiltered_df) < rows_shuffled(baseline_df) / 4


@pytest.mark.parametrize(
    "max_words, most_others", [(10_000, 0.01), (500, 0.25), (1, 1.0)]
)
def test_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, max_words, most_others
):
    keys_df = spark.range(0, 100_000, 20).selectExpr("int(id)")
    bloom = BloomFilter.of(keys_df, max_words)
    filtered_df = bloom.narrow(spark.range(100_000), "id")
    n_keys, n_false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 > 0)"
    ).first()
    assert n_keys == 5_000 and n_false_positives <= most_others * 95_000
    assert bloom.words.count() <= max_words


def test_semi_join_is_exact_with_saturated_filter_and_splits_skewed_key(
    spark, table, many_tasks
):
    facts_df = spark.range(90_000).selectExpr(
        "IF(id % 3 > 0, 6, nullif(id, 3)) AS key", "id"
    )
    keys_df = table("wanted long", [(6,), (6,), (9,), (None,), (-1,)])
    matched_df = semi_join(
        facts_df, "key", keys_df.union(spark.range(-900, -1)), max_words=1
    )
    assert rows(matched_df.groupBy("key").count()) == [(6, 60_001), (9, 1)]
    assert max(rows(matched_df.groupBy(spark_partition_id()).count(), "count")) < (
        30_000,
    )


@pytest.mark.parametrize("n_chosen", [0, MAX_PUSHDOWN_VALUES, MAX_PUSHDOWN_VALUES + 1])
def test_filter_by_keys_returns_same_rows_for_list_and_dataframe(spark, n_chosen):
    facts_df = spark.range(3_000).toDF("a.key")
    expected = [(n,) for n in range(n_chosen)]
    assert rows(filter_by_keys(facts_df, "a.key", range(n_chosen))) == expected
    assert rows(filter_by_keys(facts_df, "a.key", spark.range(n_chosen))) == expected


@pytest.mark.parametrize(
    "key, value_of",
    [
        ("id", lambda n: f"{n:06}"),
        (
            "date_add(DATE '2000-01-01', int(id))",
            lambda n: date(2000, 1, 1) + timedelta(n),
        ),
        ("id * 0.25", lambda n: Decimal(n) / 4),
    ],
    ids=["padded numbers", "dates", "decimals"],
)
def test_filter_by_keys_coerces_short_and_long_lists_consistently(spark, key, value_of):
    facts_df = spark.range(3_000).selectExpr("id", f"{key} AS key")
    for n_keys in 3, MAX_PUSHDOWN_VALUES + 1:
        filtered_df = filter_by_keys(
            facts_df, "key", [None, *map(value_of, range(n_keys))]
        )
        assert rows(filtered_df, "id") == [(n,) for n in range(n_keys)]
