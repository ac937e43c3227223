"""Run the library's jobs and reports on a data directory."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from yearloom.catalog import get_doc_summary, discover_reports
from yearloom.plans.cases import dashboard as case_dashboard
from yearloom.plans.cases import jobs as case_jobs
from yearloom.plans.cases.returns import conform_returns, read_returns
from yearloom.plans.courses import jobs as course_jobs
from yearloom.plans.emissions import dashboard as emission_dashboard
from yearloom.plans.emissions import jobs as emission_jobs
from yearloom.plans.emissions import refresh
from yearloom.plans.emissions.downloads import import_economies
from yearloom.plans.emissions.extract import IndicatorExtract
from yearloom.plans.emissions.metrics import METRICS, TOTAL, get_metric
from yearloom.plans.releases import jobs as release_jobs
from yearloom.session import start_session
from yearloom.sources import csv_files, file_health, json_files, schemas, tables
from yearloom.sources.constraints import validate_rows
from yearloom.sources.labels import read_labels
from yearloom.sources.outputs import OutputFolder, store_table
from yearloom.sources.scratch import Workspace
from yearloom.sources.tables import read_table
from yearloom.streaming import jobs as stream_jobs
from yearloom.streaming.arrivals import watch_economies, watch_folder

CSV_TABLES = (
    "cases_wide",
    "indicator_wide",
    "economies",
    "region_labels",
    "income_labels",
)
STREAM_JOBS = ("top-series", "latest-values", "region-totals", "release-activity")


def _read_case_lines(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Sequence[str]]:
    if not args.csv:
        return read_table(spark, args.input, "case_csv_lines"), schemas.CASE_COUNTS
    lines_df = csv_files.read_lines(spark, args.input)
    return lines_df, csv_files.get_common_header(lines_df)[len(schemas.CASE_KEYS) :]


def _import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import CSV files as a table in a data directory. The table must not already exist."""
    header = csv_files.read_header(spark, args.input, multiline=args.multiline)
    renames = dict(args.rename)
    schema = schemas.get_table_schema(
        args.table, csv_files.rename_header(header, renames)
    )
    df = csv_files.read_csv(
        spark, args.input, schema, rename=renames, multiline=args.multiline
    )
    if unique_key := schemas.UNIQUE_KEYS.get(args.table):
        df = validate_rows(df, key=unique_key).admit(args.input)
    path = tables.table_path(args.output, args.table)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _import_economies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the economies table from CSV, which must have all columns and unique IDs."""
    return import_economies(spark, args.input, args.output, dict(args.header))


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the indicator extract or economies table from CSV and rebuild the panel."""
    is_initial_load = not OutputFolder(spark, args.output).current().has("histories")
    labels = read_labels(spark, args.input)
    if args.table == "economies":
        extract_df = (
            tables.read_indicators(spark, args.input) if is_initial_load else None
        )
        snapshot = refresh.refresh_economies(
            spark, args.download, extract_df, args.output, labels
        )
    else:
        economies_df = (
            read_table(spark, args.input, "economies") if is_initial_load else None
        )
        snapshot = refresh.refresh_extract(
            spark, args.download, economies_df, args.output, labels
        )
    if snapshot.has("changes"):
        snapshot.read("changes").groupBy("change").count().orderBy("change").show()
    return snapshot.read("panel")


def _load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the Parquet files in a directory and load the new, valid ones."""
    result = file_health.load_files(
        spark,
        args.input,
        _resolve_schema(args),
        args.output,
        skip_damaged=args.skip_damaged,
    )
    return result.rows


def _import_json(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import JSON Lines, preserving undeclared fields and quarantining malformed records."""
    snapshot = json_files.import_records(
        spark, args.input, _resolve_schema(args), args.output
    )
    if args.export:
        json_files.export_records(spark, args.output)
    snapshot.read("drift").orderBy("n_records", ascending=False).show(truncate=False)
    return snapshot.read("records")


def _resolve_schema(args: Namespace) -> str:
    return schemas.TABLE_SCHEMAS.get(args.schema, args.schema)


def _pivot_series(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pivot all series in the extract and write one record per economy and year."""
    extract_df = tables.read_indicators(spark, args.input)
    return emission_jobs.publish_pivot(extract_df, args.output).records


def _import_cases(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a directory of case CSV exports into a typed table and quarantine invalid records."""
    return case_jobs.import_files(spark, args.input, args.output)


def _match_cases(spark: SparkSession, args: Namespace) -> DataFrame:
    """Match each case record to an economy and quarantine unmatched or ambiguous records."""
    economies_df = read_table(spark, args.input, "economies")
    return case_jobs.assign_economies(
        read_returns(spark, args.input), economies_df, args.output
    )


def _case_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate raw case records, write the top countries' series and show a filtered view."""
    lines_df, count_columns = _read_case_lines(spark, args)
    case_filter = case_dashboard.CaseFilter(args.countries, args.sexes, *args.years)
    view_df = case_jobs.publish_dashboard(
        lines_df, args.output, case_filter, count_columns
    )
    case_dashboard.preview(view_df).show(truncate=False)
    return view_df


def _case_view(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the top series from the wide case table, with filter options, chart and preview."""
    case_filter = case_dashboard.CaseFilter(args.countries, args.sexes, *args.years)
    return case_jobs.publish_view(
        read_returns(spark, args.input), args.output, case_filter
    )


def _case_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest raw case records into a typed table and quarantine invalid ones."""
    lines_df, count_columns = _read_case_lines(spark, args)
    return case_jobs.ingest_deliveries(lines_df, args.output, count_columns)


def _case_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the case totals with files added since the last run."""
    lines_df = read_table(spark, args.input, "case_csv_lines")
    history_df = read_returns(spark, args.input)
    return case_jobs.load_incrementally(
        history_df, lines_df, args.output, args.batches, args.compact
    )


def _tidy_cases(spark: SparkSession, args: Namespace) -> DataFrame:
    """Unpivot wide case records and write one row per count."""
    if args.csv:
        cases_df = conform_returns(
            csv_files.read_csv(spark, args.input, multiline=args.multiline)
        )
    else:
        cases_df = read_returns(spark, args.input)
    return case_jobs.publish_tidy(cases_df, args.output)


def _indicator_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the labelled country-year panel."""
    panel_df = emission_jobs.load_panel(
        spark, args.input, args.output, economies_dir=args.economies
    )
    emission_dashboard.preview(panel_df).show(truncate=False)
    return panel_df


def _emissions_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the panel if missing or stale, and publish dashboard sections and filter options."""
    scope = emission_dashboard.Scope(args.regions, args.income_groups)
    countries = (
        spark.read.text(args.countries_file) if args.countries_file else args.countries
    )
    dashboard_args = (
        args.year,
        get_metric(args.metric),
        scope,
        countries,
        args.economies,
    )
    return emission_jobs.publish_dashboard(
        spark, args.input, args.output, *dashboard_args
    )


def _export_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the sorted panel as CSV files."""
    return emission_jobs.export_panel(
        IndicatorExtract.read(spark, args.input).panel(), args.output
    )


def _merge_releases(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the release feed into the stored panel."""
    extract = IndicatorExtract.read(spark, args.input, labelled=False)
    feed_df = read_table(spark, args.input, "indicator_feed")
    return release_jobs.merge_releases(
        extract, feed_df, args.output, args.batches, args.compact
    )


def _course_site(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish all course pages as static HTML."""
    plan_dfs = (
        read_table(spark, args.input, name)
        for name in ("course_weeks", "course_sessions")
    )
    return course_jobs.publish_site(*plan_dfs, args.output)


def _exercise_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one row per exercise linked from the courses."""
    plan_dfs = (
        read_table(spark, args.input, name)
        for name in ("course_weeks", "course_sessions")
    )
    return course_jobs.publish_exercise_catalog(*plan_dfs, args.output)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream new files from a table's directory, resuming from the last checkpoint."""
    if args.job == "top-series":
        job = stream_jobs.TopCountrySeries(spark, args.output)
    elif args.job == "region-totals":
        job = stream_jobs.RegionTotals(
            spark, args.output, watch_economies(spark, args.input)
        )
    elif args.job == "latest-values":
        job = stream_jobs.LatestValues(spark, args.output)
    else:
        job = stream_jobs.ReleaseActivity(spark, args.output)
    table_name = "cases_wide" if args.job == "top-series" else "indicator_feed"
    source_dir = tables.table_path(args.input, table_name)
    schema = tables.declared_schema(spark, args.input, table_name)
    return job.run(
        watch_folder(spark, source_dir, schema, args.files_per_batch), args.interval
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in report and write the result to a table of the same name."""
    return store_table(
        discover_reports()[args.name](spark, args.input), args.output, args.name
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(prog="yearloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], DataFrame]
    ) -> ArgumentParser:
        summary = get_doc_summary(handler)
        cmd = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        cmd.set_defaults(run=handler)
        cmd.add_argument("--input", required=True, help="folder with the input tables")
        cmd.add_argument("--output", required=True, help="folder to publish to")
        return cmd

    csv_cmd = add_command("import-csv", _import_csv)
    tidy_cmd = add_command("tidy-cases", _tidy_cases)
    csv_cmd.add_argument("table", choices=CSV_TABLES)
    csv_cmd.add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("OLD", "NEW")
    )
    for cmd in csv_cmd, tidy_cmd:
        cmd.add_argument(
            "--multiline", action="store_true", help="allow quoted line breaks"
        )
    add_command("import-economies", _import_economies).add_argument(
        "--header", nargs=2, action="append", default=[], metavar=("COLUMN", "HEADER")
    )
    refresh_cmd = add_command("refresh", _refresh)
    refresh_cmd.add_argument("table", choices=("indicator_wide", "economies"))
    refresh_cmd.add_argument("download", help="a CSV file or a folder of them")
    load_cmd = add_command("load-files", _load_files)
    json_cmd = add_command("import-json", _import_json)
    for cmd in load_cmd, json_cmd:
        cmd.add_argument(
            "schema", help="a table's name, or columns such as 'id int, x string'"
        )
    load_cmd.add_argument(
        "--skip-damaged", action="store_true", help="load the other files anyway"
    )
    json_cmd.add_argument(
        "--export", action="store_true", help="also write the records as JSON"
    )
    add_command("pivot-series", _pivot_series)
    add_command("import-cases", _import_cases)
    add_command("match-cases", _match_cases)
    dashboard_cmd = add_command("case-dashboard", _case_dashboard)
    default_years = case_dashboard.FIRST_YEAR, case_dashboard.LAST_YEAR
    for cmd in dashboard_cmd, add_command("case-view", _case_view):
        cmd.add_argument("--countries", nargs="*", help="default: all four")
        cmd.add_argument("--sexes", nargs="*", help="default: all")
        cmd.add_argument(
            "--years",
            nargs=2,
            type=int,
            default=default_years,
            metavar=("FIRST", "LAST"),
        )
    for cmd in dashboard_cmd, add_command("case-ingest", _case_ingest), tidy_cmd:
        cmd.add_argument(
            "--csv", action="store_true", help="the input is CSV files of returns"
        )
    for cmd in add_command("case-totals", _case_totals), add_command(
        "merge-releases", _merge_releases
    ):
        cmd.add_argument(
            "--batches", type=int, default=3, help="steps to take a backlog in"
        )
        cmd.add_argument(
            "--compact", action="store_true", help="end with one Parquet folder"
        )

    add_command("export-panel", _export_panel)
    emissions_cmd = add_command("emissions-dashboard", _emissions_dashboard)
    for cmd in add_command("indicator-panel", _indicator_panel), emissions_cmd:
        cmd.add_argument(
            "--economies", "--imported", help="output of an import or a refresh"
        )
    emissions_cmd.add_argument(
        "--year", type=int, help="default: the newest settled year"
    )
    emissions_cmd.add_argument(
        "--metric", choices=[m.name for m in METRICS], default=TOTAL.name
    )
    emissions_cmd.add_argument(
        "--regions", nargs="*", default=(), help="labels; default: all"
    )
    emissions_cmd.add_argument(
        "--income-groups", nargs="*", default=(), help="labels; default: all"
    )
    emissions_cmd.add_argument(
        "--countries", nargs="*", help="to compare; default: the leading five"
    )
    emissions_cmd.add_argument(
        "--countries-file", help="any number of them, one name per line"
    )

    add_command("course-site", _course_site)
    add_command("exercise-catalog", _exercise_catalog)
    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    stream_cmd.add_argument(
        "--interval", help="such as '5 minutes'; default: stop when caught up"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    report_cmd = add_command("report", _report)
    report_cmd.add_argument(
        "name", choices=sorted(discover_reports()), metavar="name", help="see below"
    )
    report_cmd.epilog = "\n".join(
        f"{name}\n    {get_doc_summary(report)}"
        for name, report in discover_reports().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a summary of its output and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = start_session()
    try:
        with Workspace(spark):
            result_df = args.run(spark, args)
            print(f"{result_df.count()} rows, {len(result_df.columns)} columns")
    except (emission_jobs.PanelLoadError, ValueError, *tables.READ_ERRORS) as error:
        print(f"failed: {tables.error_summary(error)}", file=sys.stderr)
        return 1
    snapshot = OutputFolder(spark, args.output).current()
    if "n_unlisted" in snapshot.notes:
        print(
            "{n_unlisted} of {n_economies} economies are unlisted".format_map(
                snapshot.notes
            )
        )
    for name in snapshot.parts:
        print(f"{name}: {' '.join(snapshot.paths(name))}")
    return 0
