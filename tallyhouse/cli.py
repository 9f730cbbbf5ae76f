"""Command-line interface: ``python -m tallyhouse JOB --home DIR [--source DIR] [options]``.

Each job's keyword arguments become CLI options, with help text parsed from the ``name: text`` lines of its docstring.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import SetupError
from tallyhouse.jobs import (
    cycle,
    edit_rounds,
    edits,
    exports,
    intake,
    learning,
    loading,
    reports,
    review,
    round_trip,
    upkeep,
)
from tallyhouse.plans.catalog import run_query
from tallyhouse.runtime.session import build_session
from tallyhouse.sources.books import SCHEMAS, Books
from tallyhouse.streaming import delivery, pulls, series
from tallyhouse.streaming import edits as edit_streams

JOBS: dict[str, Callable[..., Any]] = {
    "load-files": loading.load_files,
    "load-ledger-file": loading.load_ledger_file,
    "export-transactions": exports.export_transactions,
    "back-up-transactions": exports.back_up_transactions,
    "refresh-unreviewed": exports.refresh_unreviewed,
    "export-name-maps": exports.export_name_id_maps,
    "export-category-groups": exports.export_category_groups,
    "export-account-groups": exports.export_account_groups,
    "import-ledger-files": upkeep.import_ledger_files,
    "import-edit-files": upkeep.import_edit_files,
    "import-older-edit-files": intake.import_older_edit_files,
    "push-older-edit-files": intake.push_older_edit_files,
    "reload-ledgers": upkeep.reload_ledgers,
    "restore-lost-ids": upkeep.restore_lost_ids,
    "clean-ledger": upkeep.clean_ledger,
    "export-ledger": upkeep.export_ledger_csv,
    "compact-ledger": upkeep.compact_ledger,
    "index-ledger": upkeep.index_ledger,
    "build-history": upkeep.build_history,
    "review-batch": review.build_review_batch,
    "copy-ids": review.copy_requested_rows,
    "search": review.search_ledger,
    "propose-terms": review.propose_merchant_terms,
    "recognise-merchants": review.recognise_merchants,
    "apply-edits": edits.apply_edits,
    "outbox": edits.build_outbox,
    "rebase-edits": edits.rebase_edits,
    "undo-last-batch": edits.undo_last_batch,
    "edit-round": edit_rounds.run_edit_round,
    "reconcile-queue": edits.reconcile_queue,
    "replay-edits": edits.replay_edits,
    "apply-raw-id-edits": edits.apply_raw_id_edits,
    "review-cycle": cycle.run_review_cycle,
    "file-cycle": round_trip.run_file_cycle,
    "group-net": reports.group_net_report,
    "yearly-pivots": reports.yearly_pivot_report,
    "business-report": reports.business_report,
    "tag-report": reports.tag_activity_report,
    "backlog-report": reports.backlog_report,
    "recurring-report": reports.recurring_spend_report,
    "realised-savings": reports.realised_savings_report,
    "screen-files": reports.screen_files,
    "wide-pivots": reports.export_wide_pivots,
    "suggest-categories": learning.suggest_categories,
    "forecast": learning.forecast_spend,
    "segment-households": learning.segment_households,
    "stream-export": pulls.start_export,
    "stream-refresh": pulls.start_refresh,
    "stream-group-net": pulls.start_group_net,
    "stream-review-batch": pulls.start_staging,
    "stream-edits": edit_streams.start_editing,
    "stream-delivery": delivery.start_delivery_matching,
    "settle-deliveries": delivery.settle_deliveries,
    "stream-series": series.start_series_tracking,
    "query": run_query,
}

_OPTION_HELP = re.compile(r"^(\w+): (.+(?:\n .+)*)", re.MULTILINE)


def _get_job_parameters(job: Callable[..., Any]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.annotation is not Books
    ]


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argument_kwargs(type_args[0])
    if origin is Sequence:
        return _get_argument_kwargs(type_args[0]) | {"nargs": "+"}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _add_options(parser: argparse.ArgumentParser, job: Callable[..., Any]) -> None:
    help_texts = dict(_OPTION_HELP.findall(inspect.getdoc(job)))
    for param in _get_job_parameters(job):
        if dataclasses.is_dataclass(param.annotation):
            _add_options(parser, param.annotation)
            continue
        required = param.default is param.empty
        display_default = (
            " ".join(param.default)
            if isinstance(param.default, tuple)
            else param.default
        )
        default_suffix = (
            ""
            if required or display_default in (None, "")
            else f" (default: {display_default})"
        )
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            required=required,
            default=param.default,
            help=help_texts[param.name] + default_suffix,
            **_get_argument_kwargs(param.annotation),
        )


def _build_job_kwargs(
    job: Callable[..., Any], parsed_args: dict[str, Any]
) -> dict[str, Any]:
    return {
        param.name: (
            param.annotation(**_build_job_kwargs(param.annotation, parsed_args))
            if dataclasses.is_dataclass(param.annotation)
            else parsed_args[param.name]
        )
        for param in _get_job_parameters(job)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Bookkeeping jobs for transaction ledgers."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--home", required=True, help="the folder for results and updated tables"
        )
        subparser.add_argument(
            "--source",
            help="the folder of the input tables that the home folder does not hold",
        )
        subparser.add_argument(
            "--location",
            action="append",
            nargs=2,
            default=[],
            metavar=("TABLE", "PATH"),
            help=f"read one input table from elsewhere: {', '.join(SCHEMAS)}",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its metrics and output paths as JSON. Exit with status 2 on a ``SetupError``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    job = JOBS[args.job]
    try:
        books = Books(
            build_session(), args.source or args.home, args.home, dict(args.location)
        )
        result = job(books, **_build_job_kwargs(job, vars(args)))
    except SetupError as error:
        parser.exit(2, f"tallyhouse {args.job}: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(
            json.dumps(
                {"figures": result.figures, "written": result.written},
                indent=2,
                default=str,
            )
        )
