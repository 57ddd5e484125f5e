"""Command-line interface for the file-based batch jobs, streaming jobs and built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from tunetie.jobs.link_deliveries import DeliveryJob
from tunetie.jobs.link_files import ExactLinkJob, FuzzyLinkJob
from tunetie.jobs.settings import NAMED_RULES, InputSettings, SettingError
from tunetie.plans.delivery_checks import ASSET_FEED, CATALOG_FEED
from tunetie.plans.equal_title import MINIMUM_SCORE
from tunetie.plans.near_title import MAX_TITLE_DISTANCE
from tunetie.plans.tuning import summarise_matches
from tunetie.queries import (
    claims,
    cleaning,
    clusters,
    equal_titles,
    estimates,
    files,
    learning,
    merges,
    near_titles,
    tuning,
)
from tunetie.session import build_session
from tunetie.sources.delimited import QuotingError
from tunetie.sources.layouts import (
    ASSET_LAYOUT,
    CUSTOM_CATALOG_LAYOUT,
    SONG_CATALOG_LAYOUT,
    Layout,
    LayoutError,
)
from tunetie.sources.records import read_raw_records
from tunetie.sources.tables import stream_table
from tunetie.streaming.assets import (
    AssetStateStream,
    CleanAssetStream,
    DailyOutcomeStream,
)
from tunetie.streaming.job import StreamJob
from tunetie.streaming.links import ExactLinkStream, NearTitleStream, TwoSidedLinkStream

_QUERY_MODULES = (
    cleaning,
    equal_titles,
    near_titles,
    files,
    tuning,
    claims,
    merges,
    clusters,
    estimates,
    learning,
)
_STREAMS = (
    "clean-assets",
    "exact-link",
    "near-titles",
    "outcomes",
    "asset-state",
    "two-sided",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reporting user errors as a message instead of a stack trace."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tunetie").setLevel(logging.INFO)
    try:
        options.run(options)
    except (LayoutError, QuotingError, SettingError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tunetie", description="Link songs to media assets."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    exact_parser = add_command("exact-link", _exact_link)
    fuzzy_parser = add_command("fuzzy-link", _fuzzy_link)
    deliveries_parser = add_command("link-deliveries", _link_deliveries)
    for job_parser in (exact_parser, fuzzy_parser, deliveries_parser):
        job_parser.add_argument(
            "catalog", help="comma-separated catalog file or folder"
        )
        job_parser.add_argument("assets", help="colon-separated asset file or folder")
        job_parser.add_argument("output", help="output folder")
    for job_parser in (exact_parser, deliveries_parser):
        job_parser.add_argument(
            "--minimum", type=int, default=MINIMUM_SCORE, help="lowest match score"
        )
    for job_parser in (exact_parser, fuzzy_parser):
        _add_input_options(job_parser)
    exact_parser.add_argument(
        "--text-ids", action="store_true", help="song ids are text, not numbers"
    )
    exact_parser.add_argument(
        "--resume", action="store_true", help="reuse saved scores if complete"
    )
    fuzzy_parser.add_argument(
        "--max-distance", type=int, default=MAX_TITLE_DISTANCE, help="for titles"
    )
    fuzzy_parser.add_argument(
        "--max-writer-distance", type=int, help="no limit by default"
    )

    add_command("list", _list_queries)

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=list(available_queries()), metavar="name")
    query_parser.add_argument("data", help="folder of the input tables")
    query_parser.add_argument(
        "--save", help="write the result as Parquet to this new folder"
    )
    query_parser.add_argument(
        "--output", help="keep the models, stores or files it makes in this folder"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "data", help="folder of the input tables; streamed ones must be folders"
    )
    stream_parser.add_argument(
        "output", help="folder for the job's tables and saved progress"
    )
    stream_parser.add_argument(
        "--every", help='keep running with a batch this often, e.g. "1 minute"'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="no limit by default"
    )
    return parser


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    for source in ("catalog", "asset"):
        parser.add_argument(f"--{source}-separator", metavar="CHARACTER")
    repeatable_options = {
        "--catalog-column": (
            "HEADER=NAME",
            "which header is song_id or custom_id, title, composer",
        ),
        "--asset-column": ("HEADER=NAME", "which header is asset_id, title, writers"),
        "--null-token": ("TEXT", "a field that means missing, such as NA"),
        "--title-rule": (
            "RULE",
            f"a step before the usual cleaning: {', '.join(NAMED_RULES)}",
        ),
        "--writer-rule": ("RULE", "the same for writers"),
        "--placeholder": (
            "TEXT",
            "a writer text that names nobody, such as TRADITIONAL",
        ),
    }
    group = parser.add_argument_group("options that may be repeated")
    for option, (metavar, help_text) in repeatable_options.items():
        group.add_argument(
            option, action="append", default=[], metavar=metavar, help=help_text
        )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="promise that no value holds a line break, so that many tasks can share one file",
    )


def _build_input_settings(
    options: argparse.Namespace, default_catalog_layout: Layout
) -> InputSettings:
    def build_layout(
        default_layout: Layout, separator: str | None, column_specs: list[str]
    ) -> Layout:
        column_mapping = dict(spec.rpartition("=")[::2] for spec in column_specs)
        separator = separator or default_layout.separator
        return (
            Layout(separator, column_mapping)
            if column_mapping
            else replace(default_layout, separator=separator)
        )

    return InputSettings(
        build_layout(
            default_catalog_layout, options.catalog_separator, options.catalog_column
        ),
        build_layout(ASSET_LAYOUT, options.asset_separator, options.asset_column),
        options.null_token,
        options.title_rule,
        options.writer_rule,
        options.placeholder,
        multiline=not options.single_line,
    )


def _exact_link(options: argparse.Namespace) -> None:
    """Link by equal titles, writing confident matches and pairs for manual review."""
    job = ExactLinkJob(
        build_session(options.master),
        options.output,
        options.minimum,
        song_id_type=StringType() if options.text_ids else LongType(),
        settings=_build_input_settings(options, SONG_CATALOG_LAYOUT),
    )
    (job.resume if options.resume else job.run)(options.catalog, options.assets)
    summarise_matches(job.candidates(), options.minimum).show()


def _fuzzy_link(options: argparse.Namespace) -> None:
    """Link by similar titles, writing all pairs with the edit distance of their writers."""
    FuzzyLinkJob(
        build_session(options.master),
        options.output,
        options.max_distance,
        options.max_writer_distance,
        settings=_build_input_settings(options, CUSTOM_CATALOG_LAYOUT),
    ).run(options.catalog, options.assets)


def _link_deliveries(options: argparse.Namespace) -> None:
    """Link files with mixed layouts by equal titles, quarantining invalid files and records."""
    spark = build_session(options.master)
    DeliveryJob(spark, options.output, options.minimum).link(
        read_raw_records(spark, options.catalog, CATALOG_FEED.layout.separator),
        read_raw_records(spark, options.assets, ASSET_FEED.layout.separator),
    )


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in available_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query, and show its first rows or save the full result."""
    query = available_queries()[options.name]
    query_kwargs = {"output": options.output} if options.output else {}
    if query_kwargs and "output" not in inspect.signature(query).parameters:
        raise SettingError(
            f"{options.name} makes nothing but its result; use --save for that"
        )
    result_df = query(build_session(options.master), options.data, **query_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in the input table directories."""
    spark = build_session(options.master)

    def read_stream(table: str) -> DataFrame:
        table_path = f"{options.data}/{table}.parquet"
        return stream_table(spark, table_path, table, options.files_per_batch)

    job = _build_stream_job(options.name, spark, options.data, options.output)
    job.start(*map(read_stream, job.tables), every=options.every).awaitTermination()


def _build_stream_job(
    name: str, spark: SparkSession, data_dir: str, output_dir: str
) -> StreamJob:
    match name:
        case "clean-assets":
            return CleanAssetStream(spark, output_dir)
        case "exact-link":
            return ExactLinkStream(
                cleaning.clean_catalog_exact(spark, data_dir), output_dir
            )
        case "near-titles":
            return NearTitleStream(
                cleaning.clean_catalog_fuzzy(spark, data_dir), output_dir
            )
        case "outcomes":
            return DailyOutcomeStream(
                cleaning.clean_catalog_exact(spark, data_dir), output_dir
            )
        case "asset-state":
            return AssetStateStream(
                cleaning.clean_catalog_exact(spark, data_dir), output_dir
            )
        case _:
            return TwoSidedLinkStream(spark, output_dir)
