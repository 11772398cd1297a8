"""Format conversations for training and parse them back, using only native Spark expressions.

Consecutive turns with the same role form a message::

    <|im_start|>assistant
    first turn<|im_sep|>second turn<|im_end|>

Every marker starts with ``<|``. To prevent marker injection, text is escaped by inserting a
backslash after each ``<`` that is followed by a pipe or a backslash. Removing one backslash after
each ``<`` restores the original. Roles are percent-encoded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpath.functions.columns import record

MESSAGE_START = "<|im_start|>"
TURN_SEPARATOR = "<|im_sep|>"
MESSAGE_END = "<|im_end|>\n"

TURNS_PER_SEGMENT = 4096


def escape(text: Column) -> Column:
    """Escape text so that no part of it can be parsed as a marker."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return _replace(text, "<\\", "<")


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training sequences.

    Returns ``conv_id``, ``segment``, ``formatted`` and ``loss_spans``, the end-exclusive UTF-8 byte
    offsets of each text from ``trained_role``. A segment covers ``turns_per_segment`` turn numbers,
    so a typical conversation is one row and a very long one is distributed across tasks.
    Concatenating the segments gives the full conversation, and a message can span segments. A
    segment that starts mid-message omits the header and stores the role in ``continued_role``.

    A null text or role is treated as an empty string. Rows with a null ``turn`` form a final
    segment whose number is null. Ties are broken by role, then text, and duplicate rows are kept.
    Rows with a null ``conv_id`` are grouped into one conversation. Other columns are ignored, and
    empty input returns no rows.
    """
    fields = record(
        turn=F.col("turn"), role=_empty_if_null("role"), text=_empty_if_null("text")
    )
    segment = segment_number(turns_per_segment).alias("segment")
    segmented_turns = turns.select("conv_id", segment, fields.alias("fields"))
    sorted_turns = F.sort_array(F.collect_list("fields"))
    pieces = F.flatten(
        F.transform(
            _bind_once(sorted_turns, _group_turns_into_messages),
            lambda m: _pieces(m, trained_role),
        )
    )
    # Union the continuation metadata with the turns; a join would shuffle the text a second time.
    segments = (
        segmented_turns.unionByName(
            _find_segment_continuations(segmented_turns), allowMissingColumns=True
        )
        .groupBy("conv_id", "segment")
        .agg(
            pieces.alias("pieces"),
            F.max("continued_role").alias("continued_role"),
            F.bool_or("stays_open").alias("stays_open"),
        )
    )
    return segments.withColumn(
        "pieces", _apply_continuation_markers(F.col("pieces"))
    ).select(
        "conv_id",
        "segment",
        F.array_join(F.col("pieces.text"), "").alias("formatted"),
        _loss_spans("pieces").alias("loss_spans"),
        "continued_role",
    )


def segment_number(turns_per_segment: int = TURNS_PER_SEGMENT) -> Column:
    """Return the zero-based segment number for a row's ``turn``."""
    return F.call_function("div", F.col("turn"), F.lit(turns_per_segment))


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse a formatted sequence into the ``role`` and ``text`` of each turn.

    To parse a single segment of a longer conversation, also pass its ``continued_role``.
    """
    if continued_role is not None:
        body = F.substr(formatted, F.lit(len(TURN_SEPARATOR) + 1))
        with_header = F.concat(_message_header(continued_role), body)
        formatted = F.when(continued_role.isNull(), formatted).otherwise(with_header)

    def parse_message(message: Column) -> Column:
        header_and_body = F.split(_replace(message, MESSAGE_END, ""), "\n", 2)
        return _bind_once(
            F.url_decode(header_and_body[0]),
            lambda role: F.transform(
                _split_on_literal(header_and_body[1], TURN_SEPARATOR),
                lambda text: record(role=role, text=unescape(text)),
            ),
        )

    return F.flatten(
        F.transform(
            F.array_remove(_split_on_literal(formatted, MESSAGE_START), ""),
            parse_message,
        )
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_span(content: Column, span: Column) -> Column:
        span_bytes = F.substring(
            content, span["start"] + 1, span["stop"] - span["start"]
        )
        return unescape(span_bytes.cast("string"))

    return _bind_once(
        formatted.cast("binary"),
        lambda content: F.transform(
            loss_spans, lambda span: extract_span(content, span)
        ),
    )


def _find_segment_continuations(segmented_turns: DataFrame) -> DataFrame:
    """Return ``continued_role`` and ``stays_open`` where a message crosses a segment boundary."""
    sort_key = F.struct("fields.turn", "fields.role")
    boundary_roles = segmented_turns.groupBy("conv_id", "segment").agg(
        F.min(sort_key)["role"].alias("first"), F.max(sort_key)["role"].alias("last")
    )
    window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("segment"))
    first_role = F.col("first")
    last_role = F.col("last")
    return boundary_roles.select(
        "conv_id",
        "segment",
        F.when(F.lag(last_role).over(window) == first_role, first_role).alias(
            "continued_role"
        ),
        (F.lead(first_role).over(window) == last_role).alias("stays_open"),
    ).where(F.col("continued_role").isNotNull() | F.col("stays_open"))


def _apply_continuation_markers(pieces: Column) -> Column:
    """Adjust the markers of messages that span segments.

    Replace the header with a turn separator if the message began in an earlier segment, and drop
    the end marker if it continues into the next one.
    """
    separator = record(text=TURN_SEPARATOR, trained=False)
    first_piece = F.when(F.col("continued_role").isNull(), pieces[0]).otherwise(
        separator
    )
    rest = F.slice(
        pieces, 2, F.size(pieces) - F.when(F.col("stays_open"), 2).otherwise(1)
    )
    return F.concat(F.array(first_piece), rest)


def _message_header(role: Column) -> Column:
    return F.concat(F.lit(MESSAGE_START), F.url_encode(role), F.lit("\n"))


def _group_turns_into_messages(turns: Column) -> Column:
    """Group consecutive turns with the same role into structs of ``role`` and ``texts``."""
    indices = F.sequence(F.lit(0), F.size(turns))

    def role_at(index: Column) -> Column:
        return F.get(turns, index)["role"]

    def build_message(start: Column, stop: Column) -> Column:
        return record(
            role=role_at(start), texts=F.slice(turns, start + 1, stop - start)["text"]
        )

    def split_at(boundaries: Column) -> Column:
        count = F.size(boundaries) - 1
        return F.zip_with(
            F.slice(boundaries, 1, count), F.slice(boundaries, 2, count), build_message
        )

    return _bind_once(
        F.filter(indices, lambda i: ~role_at(i).eqNullSafe(role_at(i - 1))), split_at
    )


def _pieces(message: Column, trained_role: str) -> Column:
    """Return a message's markers and texts in order, each with a ``trained`` loss mask flag."""
    header = _message_header(message["role"])

    def format_turn(text: Column, index: Column) -> Column:
        marker = F.when(index == 0, header).otherwise(TURN_SEPARATOR)
        return F.array(
            record(text=marker, trained=False),
            record(text=escape(text), trained=message["role"] == trained_role),
        )

    body = F.flatten(F.transform(message["texts"], format_turn))
    return F.array_append(body, record(text=MESSAGE_END, trained=False))


def _loss_spans(pieces_col: str) -> Column:
    def build_span(piece: Column, stop: Column) -> Column:
        start = stop - F.octet_length(piece["text"])
        return F.when(piece["trained"], record(start=start, stop=stop))

    stops = _prefix_sums(
        F.transform(pieces_col, lambda piece: F.octet_length(piece["text"]))
    )
    return F.array_compact(F.zip_with(pieces_col, stops, build_span))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending to an array would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    exponents = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
    return F.aggregate(exponents, values, scan_step)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a variable so that lambdas in ``func`` do not recompute it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _split_on_literal(text: Column, delimiter: str) -> Column:
    return F.split(text, rf"\Q{delimiter}\E")


def _empty_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))
