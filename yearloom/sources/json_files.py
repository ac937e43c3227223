"""Read and write nested JSON Lines records, with a strict schema or with schema drift handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    inline,
    isnull,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from yearloom.functions import variants
from yearloom.operators.partitioning import spread
from yearloom.sources.outputs import Edition, OutputFolder
from yearloom.sources.scratch import Workspace, store

OK = "ok"
MALFORMED = "malformed"
BAD_TYPE = "bad_type"


def write_records(records_df: DataFrame, path: str) -> None:
    """Write records as JSON Lines to a new folder, omitting null fields."""
    records_df.write.json(path, ignoreNullFields=True, encoding="UTF-8", lineSep="\n")


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines with ``schema``. Missing fields are null; malformed lines raise an error."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def import_records(
    spark: SparkSession, path: str, schema: str, output_dir: str
) -> Edition:
    """Import hand-edited JSON Lines, replacing the typed ``records`` and ``quarantine`` tables.

    Each line is parsed once and routed to exactly one table, so invalid lines never fail the load.
    Undeclared fields are preserved at any depth, as described in :mod:`yearloom.functions.variants`.
    The ``drift`` table counts records per undeclared field and JSON type.
    """
    declared_schema = StructType.fromDDL(schema)
    with Workspace(spark), OutputFolder(spark, output_dir).publish(
        declared=schema
    ) as draft:
        validated_df = store(validate_lines(spark, path, declared_schema), "json-lines")
        records_df = draft.replace(
            "records", validated_df.filter(col("status") == OK).select("record.*")
        )
        draft.replace(
            "quarantine", validated_df.filter(col("status") != OK).drop("record")
        )
        struct_df = records_df.select(struct("*").alias("record"))
        undeclared_fields = array_distinct(
            variants.undeclared_fields(col("record"), declared_schema)
        )
        drift_groups = struct_df.select(inline(undeclared_fields)).groupBy(
            "field", "type"
        )
        draft.replace("drift", drift_groups.agg(count("*").alias("n_records")))
    return draft


def validate_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return each line's ``file`` and ``status``, with its ``record`` if valid or ``text`` if not.

    A line is 'malformed' if it is not exactly one complete JSON object, and 'bad_type' if it parses
    but a declared field has the wrong type.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file", "value"
    )
    # Wrapping the parse in a generator stops the optimizer from inlining it at every reference.
    parsed = explode(array(variants.parse_object(col("value")))).alias("parsed")
    status = (
        when(isnull("parsed"), MALFORMED)
        .when(variants.conforms_to_schema(col("parsed"), schema), OK)
        .otherwise(BAD_TYPE)
    )
    is_valid = col("status") == OK
    validated_df = spread(lines_df).select("*", parsed).withColumn("status", status)
    return validated_df.select(
        "file",
        when(~is_valid, col("value")).alias("text"),
        "status",
        when(is_valid, variants.split(col("parsed"), schema)).alias("record"),
    )


def to_json_lines(records_df: DataFrame, schema: str) -> DataFrame:
    """Serialize imported records to JSON. Unmodified records round-trip to the same JSON value."""
    struct_df = records_df.select(struct("*").alias("record"))
    variant = variants.restore_variant(col("record"), StructType.fromDDL(schema))
    return struct_df.select(to_json(variant).alias("value"))


def export_records(spark: SparkSession, output_dir: str) -> str:
    """Publish the imported records as JSON Lines in an ``export`` folder and return its path."""
    with OutputFolder(spark, output_dir).publish() as draft:
        lines_df = to_json_lines(draft.read("records"), draft.notes["declared"])
        lines_df.write.text(draft.folder("export"), lineSep="\n")
    return draft.path("export")
