"""The end-to-end review cycle: refresh the ledger, apply edits and write a report."""

from uuid import uuid4

from tallyhouse.jobs.edits import (
    EDIT_QUARANTINE,
    accepted_edits,
    write_patched_ledger,
    load_validated_edits,
)
from tallyhouse.jobs.exports import PAGE_QUARANTINE, write_refreshed_ledger
from tallyhouse.jobs.outputs import JobResult, Outputs, log
from tallyhouse.operators.edits import get_rejected_edits
from tallyhouse.operators.keyed import materialize_grouped
from tallyhouse.operators.reports.totals import GROUP_YEAR_KEY, summarize_review_status
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import TRANSACTION_KEYS
from tallyhouse.sources.books import CATEGORIES, LEDGER, PAGES, Books
from tallyhouse.sources.pages import UNREVIEWED, parse_pages

STATUS_REPORT = "review_status"


def refresh_stage(out: Outputs) -> None:
    """Upsert the unreviewed pages into the ledger."""
    parsed_df = materialize(parse_pages(out.books.read(PAGES), UNREVIEWED))
    write_refreshed_ledger(
        out, out.books.indexed_ledger(optional=True, before=out.label), parsed_df
    )


def edit_stage(out: Outputs) -> None:
    """Quarantine the rejected edits and patch the ledger with the accepted ones."""
    validated_df = materialize(load_validated_edits(out.books))
    out.write(EDIT_QUARANTINE, get_rejected_edits(validated_df))
    latest_edits_df = materialize_grouped(
        accepted_edits(out.books, validated_df), TRANSACTION_KEYS
    )
    write_patched_ledger(out, out.books.indexed_ledger(), latest_edits_df)


def report_stage(out: Outputs) -> None:
    """Write totals and pending reviews per group and year."""
    out.write(
        STATUS_REPORT,
        summarize_review_status(out.books.ledger(), out.books.read(CATEGORIES)).orderBy(
            *GROUP_YEAR_KEY
        ),
    )


# Maps each stage name to its function and the outputs that must all exist for the stage to count as complete.
STAGES = {
    "refresh": (refresh_stage, (PAGE_QUARANTINE, LEDGER)),
    "edits": (edit_stage, (EDIT_QUARANTINE, LEDGER)),
    "report": (report_stage, (STATUS_REPORT,)),
}


def run_review_cycle(books: Books, *, cycle_id: str | None = None) -> JobResult:
    """Refresh the ledger, apply the accepted edits, and report totals and pending reviews per group and year.

    cycle_id: identifier for this cycle; rerunning with the same id resumes after the last completed stage
    """
    cycle_id = cycle_id or uuid4().hex[:12]
    out = Outputs(books)
    stages_run = []
    for name, (stage, outputs) in STAGES.items():
        out.label = f"{cycle_id}-{name}"
        if not all(books.stored(output).find(out.label) for output in outputs):
            log.info("review cycle %s: starting the %s stage", cycle_id, name)
            with out:
                stage(out)
            stages_run.append(name)
    report_df = books.spark.read.parquet(
        books.stored(STATUS_REPORT).find(out.label).folder
    )
    return out.result(report_df, cycle_id=cycle_id, stages_run=stages_run)
