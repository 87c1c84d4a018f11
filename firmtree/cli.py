"""Command-line interface. Each command runs one job; see ``python -m firmtree --help``."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from firmtree.errors import FirmtreeError, InputError
from firmtree.jobs.build import build, refresh, remap
from firmtree.jobs.ingest import ingest
from firmtree.jobs.register_archive import RegisterArchives
from firmtree.jobs.search import search
from firmtree.jobs.search_index import SearchIndex
from firmtree.plans.search import DEFAULT_CAP
from firmtree.queries.catalog import all_queries
from firmtree.session import get_session
from firmtree.sources.commented_csv import read_aliases, write_lines
from firmtree.sources.dated_files import read_dated_files
from firmtree.sources.tables import read_table
from firmtree.sources.warehouse import Warehouse

_OPTIONS = {
    "data": {"help": "folder of the input tables"},
    "files": {
        "help": "folder of FEED_YYYY-MM-DD.json files, in place of the table feed_responses"
    },
    "aliases": {
        "help": "prefix,head_name CSV file, in place of the table head_aliases"
    },
    "snapshots": {"required": True, "help": "folder of the dated raw snapshots"},
    "mapping": {"required": True, "help": "firm,group CSV file, or a folder of them"},
    "warehouse": {"required": True, "help": "folder of the published tables"},
    "archives": {"required": True, "help": "folder of the stored register archives"},
    "strict": {"action": "store_true", "help": "fail if any response is rejected"},
    "cap": {"type": int, "default": DEFAULT_CAP, "help": "most hits per keyword"},
    "show": {"type": int, "default": 20, "help": "most rows to print per table"},
    "output": {"help": "new folder to write the whole result to, as Parquet"},
    "folder": {
        "help": "where the query keeps its tables and state; the next run resumes there"
    },
    "keyword": {"help": "for a query that searches one keyword"},
    "keywords": {"nargs": "+", "help": "for a query that searches several"},
    "start": {"help": "the head office from which distances are measured"},
}
_QUERY_PARAMETERS = ("folder", "keyword", "keywords", "start")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("firmtree").setLevel(logging.INFO)
    try:
        options.run(options)
    except FirmtreeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest(options: Namespace) -> None:
    """Validate landed responses and store them as dated snapshots."""
    report_df = ingest(
        _read_responses(options), options.snapshots, strict=options.strict
    )
    report_df.orderBy("snapshot_name").show(options.show, truncate=False)


def _build(options: Namespace) -> None:
    """Publish the hierarchy from the newest snapshots and the mapping files."""
    report_df = build(
        options.snapshots,
        options.mapping,
        _read_aliases(options),
        _get_warehouse(options),
    )
    report_df.show(vertical=True)


def _refresh(options: Namespace) -> None:
    """Ingest, then build."""
    report_df = refresh(
        _read_responses(options),
        options.snapshots,
        options.mapping,
        _read_aliases(options),
        _get_warehouse(options),
        strict=options.strict,
    )
    report_df.show(vertical=True)


def _export_mapping(options: Namespace) -> None:
    """Write the table of mapping lines out as CSV files."""
    write_lines(
        read_table(_spark(), _get_data_dir(options), "mapping_lines"), options.mapping
    )


def _remap(options: Namespace) -> None:
    """Publish edited mapping files without resolving any branch again."""
    remap(options.mapping, _get_warehouse(options))


def _import_files(options: Namespace) -> None:
    """Replace days of the stored register archives by a folder of dated JSON files."""
    archives = RegisterArchives(_spark(), options.archives)
    if options.data:
        archives.seed("heads", read_table(_spark(), options.data, "head_snapshots"))
        archives.seed(
            "branches", read_table(_spark(), options.data, "branch_snapshots")
        )
    archives.import_files(options.files)


def _index(options: Namespace) -> None:
    """Build the index for fast searches; later builds keep it up to date."""
    SearchIndex.refresh(_get_warehouse(options))


def _search(options: Namespace) -> None:
    """Show the branches that match each keyword, and the footprint of their groups."""
    warehouse = _get_warehouse(options)
    for keyword in options.keywords:
        result = search(warehouse, keyword, options.cap)
        result.hits.show(options.show, truncate=False)
        result.footprint.show(options.show, truncate=False)


def _query(options: Namespace) -> None:
    """Run a ready-made query over the input tables."""
    query = all_queries()[options.name]
    args = vars(options)
    query_kwargs = {
        name: args[name] for name in _QUERY_PARAMETERS if args[name] is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise InputError(
            f"The query {options.name} does not take --{min(unsupported)}."
        )
    result_df = query(_spark(), _get_data_dir(options), **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _queries(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or get_session()


def _get_data_dir(options: Namespace) -> str:
    if not options.data:
        raise InputError("Name the folder of the input tables with --data.")
    return options.data


def _read_responses(options: Namespace) -> DataFrame:
    if options.files:
        return read_dated_files(_spark(), options.files)
    return read_table(_spark(), _get_data_dir(options), "feed_responses")


def _read_aliases(options: Namespace) -> DataFrame:
    if options.aliases:
        return read_aliases(_spark(), options.aliases)
    return read_table(_spark(), _get_data_dir(options), "head_aliases")


def _get_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_spark(), options.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmtree")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    build_options = ("data", "aliases", "snapshots", "mapping", "warehouse")
    add_command("ingest", _ingest, "data", "files", "snapshots", "strict", "show")
    add_command("build", _build, *build_options)
    add_command("refresh", _refresh, *build_options, "files", "strict")
    add_command("export-mapping", _export_mapping, "data", "mapping")
    add_command("remap", _remap, "mapping", "warehouse")
    add_command("import-files", _import_files, "archives", "data").add_argument("files")
    add_command("index", _index, "warehouse")
    add_command("search", _search, "warehouse", "cap", "show").add_argument(
        "keywords", nargs="+"
    )
    query_parser = add_command(
        "query", _query, "data", "output", "show", *_QUERY_PARAMETERS
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    add_command("queries", _queries)
    return parser
