"""Split CSV files of any size into records, using multiple tasks per file (Ge et al., 2019).

A quoted field may contain line breaks, so a task that starts mid-file cannot tell whether it is inside one.
Spark's CSV reader therefore reads each such file in a single task. This module instead scans a file as blocks of
lines and speculatively parses each block for both initial quote states. It then resolves the actual state from one
summary row per block and reassembles multiline records.

Lines are processed as Latin-1, which preserves every byte, and only complete records are decoded.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.sizing import repartition_for_windows
from tallyhouse.sources.uploads import (
    decode_content,
    detect_encoding,
    is_undefined_in_cp1252,
)

_BYTE_ORDER_MARK = "\xef\xbb\xbf"
_INSIDE_QUOTES = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'^(?:(?:{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+{_INSIDE_QUOTES}\z'

# Column name suffixes for the two initial quote states: a line or block starts either outside or inside quotes.
_CASES = {"outside": False, "inside": True}

# Maximum lines per block, within one input split. A window over a block buffers the whole block in memory.
BLOCK_LINES = 4096
_BLOCK = ["uri", "split", "block"]


def _file_uri() -> Column:
    return F.col("_metadata.file_path").alias("uri")


def _decode_latin1() -> Column:
    return F.decode(F.col("value").cast("binary"), "ISO-8859-1")


def _detect_encodings(scan: DataFrame, files: DataFrame) -> DataFrame:
    """Detect each file's ``encoding``, and how its scanned lines differ from its raw bytes at the start and end."""
    file_stats_df = scan.groupBy(_file_uri()).agg(
        F.bool_and(F.is_valid_utf8("value")).alias("is_utf8"),
        F.bool_or(is_undefined_in_cp1252(_decode_latin1())).alias("is_undefined"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    # The scan strips the byte-order mark (BOM) and any final line feed, so infer both from the file size.
    size_diff = F.col("length") - F.col("bytes")
    has_bom = size_diff.isin(2, 3)
    is_utf8 = F.col("is_utf8")
    return file_stats_df.join(files, "uri").select(
        "uri",
        "file_id",
        detect_encoding(is_utf8, has_bom, F.col("is_undefined")).alias("encoding"),
        F.when(has_bom & ~is_utf8, _BYTE_ORDER_MARK).alias("lost_at_start"),
        size_diff.isin(-1, 2).cast("int").alias("added_at_end"),
    )


def _restore_boms(lines: DataFrame, encodings_df: DataFrame) -> DataFrame:
    """Restore the stripped BOM in the rare files that are not valid UTF-8, where its bytes are ordinary text."""
    boms_df = encodings_df.select("uri", "lost_at_start").dropna()
    if boms_df.isEmpty():
        return lines
    lines = materialize(lines)
    first_lines_df = (
        lines.filter("split = 0")
        .groupBy("uri")
        .agg(F.min("slot").alias("slot"))
        .join(boms_df, "uri")
    )
    return lines.join(first_lines_df, ["uri", "slot"], "left").withColumn(
        "text", F.concat_ws("", "lost_at_start", "text")
    )


def _lines(scan: DataFrame, encodings_df: DataFrame) -> DataFrame:
    """Return each line with its line break, and whether it ends in quotes (``leaves_*``) for each initial state."""
    text = F.explode(
        F.split(F.concat(_decode_latin1(), F.lit("\n")), r"(?<=\r)(?!\n)")
    ).alias("text")
    lines = scan.select(
        _file_uri(), F.col("_metadata.file_block_start").alias("split"), text
    )
    lines = _restore_boms(
        lines.withColumn("slot", F.monotonically_increasing_id()), encodings_df
    )

    has_quote = F.col("text").contains('"')
    open_quote_pattern = F.lit(_ENDS_IN_QUOTES)
    end_states = {
        "leaves_outside": has_quote & F.rlike("text", open_quote_pattern),
        "leaves_inside": ~has_quote
        | F.rlike(F.concat(F.lit('"'), "text"), open_quote_pattern),
    }
    return lines.selectExpr(
        "uri", "split", f"slot div {BLOCK_LINES} as block", "slot", "text"
    ).withColumns(end_states)


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add whether each line or block ``begins`` and ``ends`` in quotes, for both initial states of the window.

    Each row preserves the quote state, toggles it, or resets it to a fixed value. The state after a row is therefore
    the value of the latest reset (or the initial state), flipped once for every toggle since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn(
        "swapped",
        F.count_if(F.expr("leaves_outside > leaves_inside")).over(running_window) % 2
        == 1,
    )
    reset_state = F.expr(
        "if(leaves_outside = leaves_inside, leaves_outside <> swapped, null)"
    )
    df = df.withColumn(
        "settled", F.last(reset_state, ignorenulls=True).over(running_window)
    )
    end_states = {
        f"ends_{case}": F.expr(f"coalesce(settled, {initial}) <> swapped")
        for case, initial in _CASES.items()
    }
    start_states = {
        f"begins_{case}": F.lag(f"ends_{case}", 1, initial).over(window)
        for case, initial in _CASES.items()
    }
    return (
        df.withColumns(end_states)
        .withColumns(start_states)
        .drop("swapped", "settled", "leaves_outside", "leaves_inside")
    )


def _number_records_in_blocks(lines: DataFrame) -> DataFrame:
    """Add a running count of the ``records`` started in each block, per initial state. Empty lines are not counted."""
    block_window = Window.partitionBy(*_BLOCK).orderBy("slot")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_empty = F.col("text").isin("\n", "\r\n", "\r")
    counts = {
        f"records_{case}": F.count_if(~(F.col(f"begins_{case}") | is_empty)).over(
            running_window
        )
        for case in _CASES
    }
    return _propagate_quote_state(
        repartition_for_windows(lines, _BLOCK), block_window
    ).withColumns(counts)


def _select_by_quote_state(name: str) -> Column:
    return F.expr(f"if(entered_inside, {name}_inside, {name}_outside)")


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state (``entered_inside``) and record offset in its file."""
    blocks_df = lines.groupBy(*_BLOCK).agg(
        *[F.max_by(f"ends_{case}", "slot").alias(f"leaves_{case}") for case in _CASES],
        *[F.max(f"records_{case}").alias(f"records_{case}") for case in _CASES],
    )
    file_window = Window.partitionBy("uri").orderBy("split", "block")
    offset = (
        F.sum(_select_by_quote_state("records")).over(file_window)
        - _select_by_quote_state("records")
    ).alias("records_before")
    resolved_df = _propagate_quote_state(blocks_df, file_window).withColumnRenamed(
        "begins_outside", "entered_inside"
    )
    return resolved_df.select(*_BLOCK, "entered_inside", offset)


def split_csv_files(scan: DataFrame, files: DataFrame) -> DataFrame:
    """Return each CSV ``record`` as text, with ``file_id``, ``encoding`` and ``record_no`` (0 is the header).

    ``scan`` reads the files as text split on line feeds, and ``files`` lists their ``uri``, ``length`` and
    ``file_id``. The result matches decoding and splitting each file as a whole, but no row holds more than one record.
    """
    encodings_df = materialize(_detect_encodings(scan, files))
    lines = materialize(_number_records_in_blocks(_lines(scan, encodings_df)))
    resolved_df = lines.join(
        materialize(_resolve_block_states(lines).join(encodings_df, "uri")), _BLOCK
    )
    resolved_df = resolved_df.withColumn(
        "record_no", F.col("records_before") + _select_by_quote_state("records") - 1
    )
    record_keys = ["file_id", "record_no", "encoding"]
    is_multiline = _select_by_quote_state("begins") | _select_by_quote_state("ends")

    multiline_df = (
        resolved_df.filter(is_multiline)
        .groupBy(*record_keys, "added_at_end")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("split", "slot", "text")))["text"],
                "",
            ).alias("text"),
            F.bool_and(_select_by_quote_state("ends")).alias("is_unclosed"),
        )
    )
    trimmed_text = F.rtrim("text", F.lit("\r\n"))
    text = F.when(
        F.col("is_unclosed"), F.expr("left(text, length(text) - added_at_end)")
    ).otherwise(trimmed_text)
    records_df = (
        resolved_df.filter(~is_multiline)
        .select(*record_keys, trimmed_text.alias("text"))
        .union(multiline_df.select(*record_keys, text))
    )
    return records_df.filter("text <> ''").select(
        *record_keys, decode_content(F.encode("text", "ISO-8859-1")).alias("record")
    )
