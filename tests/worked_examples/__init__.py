"""Small input tables with hand-computed expected results, keyed by query name."""

from tests.worked_examples import audits, edits, files, recurring, reports

WORKED_EXAMPLES = (
    audits.EXAMPLES
    | edits.EXAMPLES
    | files.EXAMPLES
    | recurring.EXAMPLES
    | reports.EXAMPLES
)
