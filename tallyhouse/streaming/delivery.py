"""Match submitted edits with the service's acknowledgements.

The stream only records both event types, so it is stateless and never drops late rows. A batch settlement job matches
them incrementally, reading only the events that arrived since its previous run and those that run left pending.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.outputs import JobResult, Outputs
from tallyhouse.operators.keyed import look_up
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import HOUSEHOLD
from tallyhouse.sources.books import ACKS, EDITS, Books
from tallyhouse.streaming.runner import StreamOptions, read_landing_stream, start

DELIVERY_EVENTS = "delivery_events"
DELIVERY_OUTCOMES = "delivery_outcomes"

# Outcomes and pending events from the latest settlement run. Its label records the last events version it read.
SETTLEMENT = "delivery_settlement"

ACK_TIMEOUT = "interval 1 hour"

_EDIT_COLUMNS = ("edit_no", HOUSEHOLD, "batch_id", "submitted_at")
_ACK_COLUMNS = ("edit_no", "ack_id", "acked_at", "ok")
_OUTCOME_COLUMNS = (
    "edit_no",
    HOUSEHOLD,
    "batch_id",
    "outcome",
    "timely_acks",
    "wait_ms",
)
_EVENTS_SCHEMA = (
    f"edit_no bigint, {HOUSEHOLD} bigint, batch_id bigint, submitted_at timestamp, "
    "ack_id bigint, acked_at timestamp, ok boolean"
)


def start_delivery_matching(
    books: Books, *, landing: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Record every submitted edit and acknowledgement for later delivery settlement.

    landing: the directory whose edit_rows and delivery_acks subdirectories receive the two streams
    """
    edits_df = read_landing_stream(books, landing, EDITS, options)
    acks_df = read_landing_stream(books, landing, ACKS, options)
    events_df = edits_df.select(*_EDIT_COLUMNS).unionByName(
        acks_df.select(*_ACK_COLUMNS), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        books.stored(DELIVERY_EVENTS).patch(batch_df.distinct(), f"delivery-{batch_id}")

    return start(
        books, "delivery", events_df.writeStream.foreachBatch(write_batch), options
    )


def _compute_outcomes(edits_df: DataFrame, acks_df: DataFrame) -> DataFrame:
    matched_acks_df = look_up(
        acks_df, edits_df.select("edit_no", "submitted_at"), ["edit_no"], "inner"
    )
    ack_stats_df = (
        matched_acks_df.filter(
            f"acked_at between submitted_at and submitted_at + {ACK_TIMEOUT}"
        )
        .groupBy("edit_no")
        .agg(
            F.count("*").alias("timely_acks"),
            F.expr(
                "min(if(ok, unix_micros(acked_at) - unix_micros(submitted_at), null)) div 1000 as wait_ms"
            ),
        )
    )
    outcome_sql = "case when wait_ms is not null then 'confirmed' when timely_acks > 0 then 'failed' else 'overdue' end"
    joined_df = edits_df.join(ack_stats_df, "edit_no", "left").fillna(
        {"timely_acks": 0}
    )
    return joined_df.withColumn("outcome", F.expr(outcome_sql)).select(
        *_OUTCOME_COLUMNS
    )


def _publish_outcomes(writer: Outputs) -> None:
    """Idempotently append the latest settlement's outcomes to the outcomes table."""
    for version in writer.books.stored(SETTLEMENT).current():
        writer.label = f"settlement-{version.number}"
        with writer:
            writer.patch(
                DELIVERY_OUTCOMES,
                writer.books.stored(SETTLEMENT)
                .read()
                .dropna(subset="outcome")
                .select(*_OUTCOME_COLUMNS),
            )


def settle_deliveries(
    books: Books, *, complete_until: datetime | None = None
) -> JobResult:
    """Write one outcome per edit: confirmed within an hour, failed (only failures in that hour), or overdue.

    complete_until: the time up to which all edits and acknowledgements have landed; by default, assume the streams ended
    """
    writer = Outputs(books)
    settlement_table = books.stored(SETTLEMENT)
    _publish_outcomes(writer)
    previous_versions = settlement_table.current()
    last_read_version = (
        int(previous_versions[0].label.rpartition("-")[2]) if previous_versions else 0
    )
    unread_versions = books.stored(DELIVERY_EVENTS).since(last_read_version)
    paths = [version.folder for version in (*previous_versions, *unread_versions)]
    events_df = materialize(
        books.spark.read.schema(_EVENTS_SCHEMA).parquet(*paths).distinct()
    )

    edits_df = events_df.dropna(subset="submitted_at").select(*_EDIT_COLUMNS)
    acks_df = events_df.dropna(subset="ack_id").select(*_ACK_COLUMNS)
    if (settled_df := books.stored(DELIVERY_OUTCOMES).read()) is not None:
        # The lower bound is pushed down so the scan can skip files that contain only older outcomes.
        recent_df = settled_df.filter(
            F.col("edit_no") >= F.lit(edits_df.agg(F.min("edit_no")).first()[0])
        )
        edits_df = edits_df.join(recent_df, "edit_no", "left_anti")
    is_due, is_acked_by_cutoff = (
        (
            F.expr(timestamp_sql) <= F.lit(complete_until)
            if complete_until
            else F.lit(True)
        )
        for timestamp_sql in (f"submitted_at + {ACK_TIMEOUT}", "acked_at")
    )
    pending_edits_df = edits_df.filter(~is_due)
    flagged_acks_df = look_up(
        acks_df, pending_edits_df.selectExpr("edit_no", "true as awaited"), ["edit_no"]
    )
    pending_acks_df = flagged_acks_df.filter(~is_acked_by_cutoff | F.col("awaited"))
    pending_events_df = pending_edits_df.unionByName(
        pending_acks_df.select(*_ACK_COLUMNS), allowMissingColumns=True
    )

    label = f"after-{previous_versions[0].number if previous_versions else 0}-through-{unread_versions[-1].number if unread_versions else last_read_version}"
    settlement_table.replace(
        _compute_outcomes(edits_df.filter(is_due), acks_df).unionByName(
            pending_events_df, allowMissingColumns=True
        ),
        label,
    )
    _publish_outcomes(writer)
    return writer.result(books.stored(DELIVERY_OUTCOMES).read())
