"""Format conversations as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged into one message and separated by a marker::

    <|start|>user<|message|>Hello<|next|>Anyone there?<|end|><|start|>assistant<|message|>Yes.<|end|>

Roles and texts are escaped to prevent marker injection. A backslash is inserted after the first character of ``<|``
and of the control tokens ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]`` used by other templates. If backslashes are
already present there, one more is added, so removing one always restores the original text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from vitrine.llm.expressions import slice_bytes, let, null_to_empty, span
from vitrine.llm.workspace import scratch_tables, store
from vitrine.operators.lookup import Dimension

START = "<|start|>"
MESSAGE = "<|message|>"
NEXT = "<|next|>"
END = "<|end|>"
# Matches the first character of a control token, even if backslashes already follow it.
ESCAPE_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"
SPANS_TYPE = "array<struct<start: int, end: int>>"
PART_KEY = ("conv_id", "part", "section")
# A part is considered skewed and split into sections if it has more than this many rows per turn number.
SKEW_FACTOR = 4


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", part_turns: int = 64
) -> DataFrame:
    """Return one row of ``formatted`` text per ``conv_id``, built from the ``turn``, ``role`` and ``text`` columns.

    ``loss_spans`` holds the UTF-8 byte offsets of the ``trained_role`` texts within the formatted text. Long
    conversations are sorted and formatted in parts across tasks, and only the formatted parts are collected into
    one row. Use :func:`format_parts` if that row would still be too large.

    Null roles and texts are treated as empty, and null IDs form one conversation. Null turn numbers sort last, and
    ties are broken by role and text. Duplicate rows count as separate turns. Other columns are ignored.
    Empty input produces empty output.
    """
    parts = format_parts(turns, trained_role, part_turns)
    is_single_part = col("first") & col("last")
    part_bytes = octet_length("formatted")
    offset = col("shift").cast("int")
    multi_part = parts.filter(~is_single_part).withColumn(
        "shift", F.sum(part_bytes).over(_parts_window()) - part_bytes
    )
    shifted_spans = transform(
        "loss_spans", lambda s: span(s["start"] + offset, s["end"] + offset)
    )
    sorted_parts = sort_array(
        collect_list(struct("shift", "formatted", shifted_spans.alias("loss_spans")))
    )
    grouped = multi_part.groupBy("conv_id").agg(sorted_parts.alias("parts"))
    concatenated = grouped.select(
        "conv_id", concat_ws("", "parts.formatted"), flatten("parts.loss_spans")
    )
    return (
        parts.filter(is_single_part)
        .select("conv_id", "formatted", "loss_spans")
        .union(concatenated)
    )


def format_parts(
    turns: DataFrame, trained_role: str = "assistant", part_turns: int = 64
) -> DataFrame:
    """Format like :func:`format_conversations`, but return one row per ``part`` of ``part_turns`` turn numbers.

    A part skewed by null or duplicate turn numbers has one row per ``section`` of at most ``part_turns`` turns.
    Concatenating the rows ordered by ``part`` (nulls last) and ``section`` gives the full conversation. ``first``
    and ``last`` flag its first and last rows.
    """
    turns = _with_parts(turns, part_turns)
    key = struct(*PART_KEY).alias("key")
    sort_key = [isnull("turn").alias("unnumbered"), "turn", "role"]
    grouped = turns.groupBy(key).agg(
        collect_list(struct(*sort_key, "text")).alias("turns")
    )

    first_role = F.min(struct(*sort_key))["role"]
    last_role = F.max(struct(*sort_key))["role"]
    boundary_roles = turns.groupBy(*PART_KEY).agg(
        first_role.alias("opens"), last_role.alias("closes")
    )
    adjacent_roles = boundary_roles.select(
        key,
        lag("closes").over(_parts_window()).alias("role_before"),
        lead("opens").over(_parts_window()).alias("role_after"),
    ).dropna(how="all", subset=["role_before", "role_after"])

    prev_role = col("role_before")
    next_role = col("role_after")
    return (
        grouped.join(adjacent_roles, "key", "left")
        .withColumn("messages", _merge_adjacent_turns(sort_array("turns")))
        .withColumn(
            "pieces",
            _format_turn_pieces(col("messages"), prev_role, next_role, trained_role),
        )
        .select(
            "key.*",
            isnull(prev_role).alias("first"),
            isnull(next_role).alias("last"),
            *_concat_pieces("pieces"),
        )
    )


def escape(text: Column) -> Column:
    """Escape the control tokens in ``text``."""
    return regexp_replace(text, ESCAPE_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, ESCAPE_PATTERN + r"\\", "$1")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into an array of turns, each with a ``role`` and ``text``."""

    def parse_message(fields: Column) -> Column:
        role = unescape(fields[0])
        texts = F.slice(fields, 2, size(fields) - 2)
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    def split(text: Column | str, *markers: str) -> Column:
        return F.split(text, "|".join(rf"\Q{marker}\E" for marker in markers))

    messages = transform(
        array_remove(split(formatted, START), ""),
        lambda msg: split(msg, MESSAGE, NEXT, END),
    )
    return flatten(transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

    def extract_spans(content: Column) -> Column:
        return transform(
            loss_spans, lambda s: unescape(slice_bytes(content, s).cast("string"))
        )

    return concat_ws("", let(formatted.cast("binary"), extract_spans))


def _with_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a ``part`` and ``section``. Only skewed parts require a distributed sort."""
    key = struct("conv_id", floor(col("turn") / part_turns).alias("part")).alias("key")
    keyed = turns.select(
        key,
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    columns = ["key.*", "turn", "role", "text"]
    default_section = lit(0).cast("long").alias("section")
    skewed_keys = Dimension(
        keyed.groupBy("key").count().filter(col("count") > SKEW_FACTOR * part_turns),
        ["key"],
    )
    if skewed_keys.is_empty:
        return keyed.select(*columns, default_section)

    # The row ID spreads duplicate turns across tasks. It is materialized so it stays stable across task retries.
    row_id = monotonically_increasing_id()
    with scratch_tables(turns.sparkSession) as materialize:
        flagged = materialize(
            skewed_keys.attach_to(
                materialize(keyed.withColumn("serial", row_id)), ["serial"]
            )
        )
        sorted_skewed = flagged.filter(isnotnull("count")).sort(
            "key", "turn", "role", "text", "serial"
        )
        sectioned = sorted_skewed.select(
            *columns, call_function("div", row_id, lit(part_turns)).alias("section")
        )
        return store(
            materialize(sectioned).union(
                flagged.filter(isnull("count")).select(*columns, default_section)
            )
        )


def _parts_window():
    return Window.partitionBy("conv_id").orderBy(asc_nulls_last("part"), "section")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each with a ``role`` and the ``texts`` of its consecutive turns."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        extended_message = last_message.withField(
            "texts", array_append(last_message["texts"], turn["text"])
        )
        merged = concat(
            F.slice(messages, 1, size(messages) - 1), array(extended_message)
        )
        new_message = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        return when(last_message["role"] == turn["role"], merged).otherwise(
            concat(messages, array(new_message))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _format_turn_pieces(
    messages: Column, prev_role: Column, next_role: Column, trained_role: str
) -> Column:
    """Return each turn's prefix (``lead``), escaped ``text``, suffix (``tail``) and ``trained`` flag."""

    def format_message(message: Column, message_idx: Column) -> Column:
        role, texts = message["role"], message["texts"]
        is_resumed = (message_idx == 0) & role.eqNullSafe(prev_role)
        is_unfinished = (message_idx == size(messages) - 1) & role.eqNullSafe(next_role)

        def format_turn(text: Column, i: Column) -> Column:
            prefix = when((i > 0) | is_resumed, NEXT).otherwise(
                concat(lit(START), escape(role), lit(MESSAGE))
            )
            suffix = when((i < size(texts) - 1) | is_unfinished, "").otherwise(END)
            is_trained = (role == trained_role).alias("trained")
            return struct(
                prefix.alias("lead"),
                escape(text).alias("text"),
                suffix.alias("tail"),
                is_trained,
            )

        return transform(texts, format_turn)

    return flatten(transform(messages, format_message))


def _concat_pieces(pieces_col: str) -> list[Column]:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc["offset"] + octet_length(piece["lead"])
        end = start + octet_length(piece["text"])
        spans = when(
            piece["trained"], concat(acc["spans"], array(span(start, end)))
        ).otherwise(acc["spans"])
        return make_state(end + octet_length(piece["tail"]), spans)

    text = concat_ws(
        "",
        transform(
            pieces_col,
            lambda piece: concat(piece["lead"], piece["text"], piece["tail"]),
        ),
    )
    spans = aggregate(
        pieces_col, make_state(lit(0), array().cast(SPANS_TYPE)), accumulate_spans
    )["spans"]
    return [text.alias("formatted"), spans.alias("loss_spans")]
