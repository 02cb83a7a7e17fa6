"""Command-line interface: ``python -m ledgermill <job> --data-dir <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from ledgermill.catalog import CATALOG
from ledgermill.session import build_session
from ledgermill.sources.layouts import LAYOUTS
from ledgermill.sources.object_store import ObjectStoreConfig
from ledgermill.sources.records import declaring_headers
from ledgermill.storage.runs import Run
from ledgermill.storage.scratch import releasing_tables

Catalog = Mapping[str, Callable[..., DataFrame]]

_DEFAULT_SHOW_ROWS = 20
_LAYOUTS_BY_EXPORT = {layout.export: layout for layout in LAYOUTS}


def main(argv: Sequence[str] | None = None, catalog: Catalog = CATALOG) -> None:
    """Run one job and show the first rows of its result.

    The full result is written if ``--format`` is set, or if ``--output-dir`` is set and the job
    does not write its own output.
    """
    parser = build_parser(catalog)
    args = parser.parse_args(argv)
    if args.format and not args.output_dir:
        parser.error("--format needs --output-dir")
    if any(export not in _LAYOUTS_BY_EXPORT for export, _ in args.header):
        parser.error(f"--header is for one of {', '.join(_LAYOUTS_BY_EXPORT)}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgermill").setLevel(logging.INFO)

    store = ObjectStoreConfig(
        args.endpoint, args.port, args.path_style_access, args.tls
    )
    spark = build_session(f"ledgermill {args.job}")
    for location in filter(None, (args.data_dir, args.output_dir)):
        store.attach(spark, location)

    job = catalog[args.job]
    options = {name: getattr(args, name) for name in _options(job)}
    with releasing_tables(spark), declaring_headers(spark, dict(args.header)):
        result = job(spark, args.data_dir, **options)
        if args.format or (args.output_dir and "output_dir" not in options):
            result = _store(Run(spark, args.job, args.output_dir), result, args.format)
        result.show(_DEFAULT_SHOW_ROWS, truncate=80)


def build_parser(catalog: Catalog = CATALOG) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="ledgermill", description="Analyse a public ledger."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in catalog.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_options(subparser, job)
        _add_store_options(subparser)
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    defaults = _options(job)
    writes_output = "output_dir" in defaults
    parser.add_argument("--data-dir", required=True, help="folder or URI of the input")
    parser.add_argument(
        "--output-dir", required=writes_output, help="folder or URI to write to"
    )
    parser.add_argument(
        "--format", choices=("json", "csv"), help="store the returned table"
    )
    parser.add_argument(
        "--header",
        nargs=2,
        action="append",
        default=[],
        metavar=("EXPORT", "LINE"),
        help="the header line of an export whose fields have other names",
    )
    for option, default in defaults.items():
        if option != "output_dir":
            parser.add_argument(
                "--" + option.replace("_", "-"),
                default=default,
                type=str if default is None else type(default),
                help="default: %(default)s",
            )


def _add_store_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("object store", "for s3a:// locations")
    group.add_argument("--endpoint", help="host name of the store")
    group.add_argument("--port", type=int)
    group.add_argument(
        "--path-style-access", action=argparse.BooleanOptionalAction, default=True
    )
    group.add_argument("--tls", action=argparse.BooleanOptionalAction, default=True)


def _options(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's optional parameter defaults, except ``store``, which has its own flags."""
    _, _, *optional_params = inspect.signature(job).parameters.values()
    return {
        param.name: param.default for param in optional_params if param.name != "store"
    }


def _store(run: Run, result: DataFrame, file_format: str) -> DataFrame:
    if file_format == "csv":
        run.write_csv("result", result)
        return run.read_csv("result", result.schema)
    run.write_json("result", result)
    return run.read_json("result", result.schema)
