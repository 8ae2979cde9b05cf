"""Render logged conversations for training, dropping those that are a prefix of another.

Many services log a snapshot of the whole conversation after every turn. Training on all snapshots would repeat the
early turns many times. A rolling hash over the turns identifies every prefix of every conversation, and an anti-join
removes the conversations that match one. The join shuffles only hashes, and both sides are aggregated first, so a
prefix shared by millions of conversations is a single row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    md5,
    replace,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from bylines.llm.documents import text_or_empty
from bylines.llm.prefixes import running_sums, with_totals_before
from bylines.workspace import Workspace

_HASH_COLUMNS = ["hash_high", "hash_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: ``before_role``, the role, ``before_text``, the text, ``end_of_turn`` and ``separator``.

    Any ``reserved`` marker in a role or text is escaped by inserting a space after its first character, so that a
    message cannot inject a fake turn.
    """

    before_role: str
    before_text: str
    end_of_turn: str
    separator: str = ""
    reserved: tuple[str, ...] = ()


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>", "\n", ("<|im_start|>", "<|im_end|>")
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    trained_role: str = "assistant",
    part_turns: int = 1024,
) -> DataFrame:
    """Render the maximal conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``turns`` (turns in the part), ``copies`` (occurrences of the conversation), the
    rendered ``text`` and ``loss_spans`` (code point ranges of each ``trained_role`` text and its end marker). Turns
    numbered below ``part_turns`` form part 0, and later turns go into further parts to limit the row size.

    Conversations are compared by their sequence of roles and full texts, ignoring turn numbers. Among duplicates, the
    smallest id is kept. Null roles become "unknown", null texts become empty, null turns sort first, and rows with a
    null ``conv_id`` are dropped. Duplicate rows count once; different messages with the same turn number are ordered
    by role, then by hash. Empty input returns no rows, and extra columns are ignored.
    """
    messages = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        expr(f"greatest(turn, 0) div {part_turns}").alias("part"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        unhex(md5(text_or_empty())).alias("digest"),
        text_or_empty().alias("text"),
    )
    with Workspace(turns.sparkSession, "snapshots") as scratch:
        hashes = scratch.keep(_hash_messages(messages.drop("text").distinct()))
        parts = (
            hashes.select("conv_id", "part")
            .distinct()
            .join(_find_maximal_conversations(hashes), "conv_id")
        )
        parts = Workspace(turns.sparkSession, "conversations").keep(parts)
    grouped = messages.join(parts, ["conv_id", "part"]).groupBy(
        "conv_id", "part", "copies"
    )
    ordered = grouped.agg(
        expr(
            "sort_array(array_distinct(collect_list(struct(turn, role, digest, text)))) AS said"
        )
    )
    return _apply_chat_template(ordered, template, trained_role)


def _hash_messages(messages: DataFrame) -> DataFrame:
    """Compute each message's ``position`` and a 128-bit positional hash. The running XOR gives the prefix hashes."""
    with_ones = messages.withColumn("one", lit(1))
    positioned = with_totals_before(
        with_ones, "conv_id", "part", ["turn", "role", "digest"], {"position": "one"}
    )
    hash_cols = [
        xxhash64(lit(name), "position", "role", "digest").alias(f"step_{name}")
        for name in _HASH_COLUMNS
    ]
    return positioned.select("conv_id", "part", "position", *hash_cols)


def _find_maximal_conversations(hashes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``copies`` for each distinct conversation that is not a prefix of another."""
    hash_cols = {name: f"step_{name}" for name in _HASH_COLUMNS}
    rolling = with_totals_before(
        hashes,
        "conv_id",
        "part",
        ["position"],
        hash_cols,
        bit_xor,
        lambda left, right: left.bitwiseXOR(right),
    )
    prefixes = (
        rolling.filter("position > 0")
        .select(col("position").alias("length"), *_HASH_COLUMNS)
        .distinct()
    )
    full_hashes = hashes.groupBy("conv_id").agg(
        count("*").alias("length"),
        *(bit_xor(step_col).alias(name) for name, step_col in hash_cols.items()),
    )
    distinct = full_hashes.groupBy("length", *_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    return distinct.join(prefixes, ["length", *_HASH_COLUMNS], "left_anti").select(
        "conv_id", "copies"
    )


def _apply_chat_template(
    conversations: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    def escape_markers(content: Column) -> Column:
        for marker in template.reserved:
            content = replace(content, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return content

    def render_turn(message: Column) -> Column:
        header = concat(
            lit(template.before_role),
            escape_markers(message.role),
            lit(template.before_text),
        )
        body = concat(
            escape_markers(message.text), lit(template.end_of_turn + template.separator)
        )
        loss_offset = when(message.role == trained_role, length(header))
        return struct(
            concat(header, body).alias("text"), loss_offset.alias("trained_from")
        )

    def build_loss_span(turn: Column, end: Column) -> Column:
        start = end - length(turn.text) + turn.trained_from
        return when(
            start.isNotNull(),
            struct(start.alias("start"), (end - len(template.separator)).alias("end")),
        )

    end_offsets = running_sums(transform("said.text", length))
    return conversations.withColumn("said", transform("said", render_turn)).select(
        "conv_id",
        "part",
        size("said").alias("turns"),
        "copies",
        array_join("said.text", "").alias("text"),
        array_compact(zip_with("said", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )
