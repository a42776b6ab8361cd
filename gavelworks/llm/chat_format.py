"""Chat formatting with round-trip validation against the template's grammar.

Each turn is rendered, parsed back and compared with its source. On a mismatch, the escape level
is raised until the two are identical. The concatenated conversation is then parsed once more.
All logic uses Spark expressions. Turns are shuffled once; turns of oversized conversations go
through a distributed sort first.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavelworks.functions.numbers import floor_div
from gavelworks.llm.batches import readable
from gavelworks.llm.chat_template import ChatTemplate
from gavelworks.llm.lookups import hash_key, materialise_lookup
from gavelworks.operators.reuse import materialise

TURNS_PER_ROW = 2048

_ROW_KEY = ("conv_id", "part", "is_whole")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render each conversation's rows (``conv_id``, ``turn``, ``role``, ``text``) as one string.

    Returns ``conv_id``, ``text``, ``loss_mask``, the ``escaped_turns`` count and a ``round_trip``
    validation flag. The mask covers the content of ``trained_roles``, with offsets in code points
    (``start``, ``end``) and in UTF-8 bytes (``byte_start``, ``byte_end``).

    A conversation with more than ``turns_per_row`` turns is never collected into a single task,
    regardless of turn numbering. It is split into rows of that many turns plus one for the
    remainder. These rows have a zero-based ``part`` index and ``is_whole`` set to false.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turns sort last, ties are broken by role and then text, and duplicate rows
    become duplicate turns. Text is never truncated. Other columns are ignored.
    """
    text_cols = (readable(name).alias(name) for name in ("role", "text"))
    parts = _split_conversations(
        turns.select("conv_id", "turn", *text_cols), turns_per_row
    )
    rendered = parts.repartition(*_ROW_KEY).select(
        "*",
        F.xxhash64("role", "text").alias("fingerprint"),
        F.inline(F.array(_render_turn(template, F.col("role"), F.col("text")))),
    )

    turn_text = F.concat("opening", "content", "closing")
    turn_window = Window.partitionBy(*_ROW_KEY).orderBy(*_turn_order())
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = []
    for prefix, length in (("", F.char_length), ("byte_", F.octet_length)):
        end = (
            length(F.lit(template.begin))
            + F.sum(length(turn_text)).over(running_window)
            - length("closing")
        )
        offsets += [
            (end - length("content")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    is_trained = F.col("role").isin(*trained_roles).alias("is_trained")
    turn_struct = F.struct("span", turn_text.alias("whole"), "fingerprint", is_trained)
    conversations = (
        rendered.withColumn("span", F.struct(*offsets))
        .groupBy(*_ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.count_if(F.col("strength") > 0).alias("escaped_turns"),
        )
        .withColumn(
            "text", F.concat(F.lit(template.begin), F.array_join("turns.whole", ""))
        )
    )
    parsed_fingerprints = F.transform(
        template.parse(F.col("text")),
        lambda turn: F.xxhash64(turn["role"], turn["text"]),
    )
    return conversations.select(
        *_ROW_KEY,
        "text",
        F.filter("turns", lambda turn: turn["is_trained"])["span"].alias("loss_mask"),
        "escaped_turns",
        parsed_fingerprints.eqNullSafe(F.col("turns.fingerprint")).alias("round_trip"),
    )


def summarise_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Summarise formatted conversations using only their text and loss mask.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` are the length and hash of the unescaped content covered by
    the mask. Partial SHA-256 hashes cannot be merged, so the parsed parts of an oversized
    conversation are collected into a single task here.
    """

    def extract_masked_text(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            num_bytes = span["byte_end"] - span["byte_start"]
            return F.substr(text_bytes, span["byte_start"] + 1, num_bytes).cast(
                "string"
            )

        return F.transform(
            "loss_mask", lambda span: template.unescape(extract_span(span))
        )

    # Byte offsets resolve in constant time; code point offsets rescan from the start each time.
    loss_text = F.array_join(
        F.transform(F.array(F.col("text").cast("binary")), extract_masked_text)[0], ""
    )
    parsed = formatted.withColumns(
        {"turns": template.parse(F.col("text")), "loss": loss_text}
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = parsed.select(
        *_ROW_KEY,
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        "loss",
        F.char_length("text").cast("long").alias("formatted_chars"),
        "escaped_turns",
        "round_trip",
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "lines", "loss")))
    reassembled = (
        parts.filter(~F.col("is_whole"))
        .groupBy("conv_id")
        .agg(
            *(
                F.array_join(sorted_parts[name], "").alias(name)
                for name in ("lines", "loss")
            ),
            *(
                F.sum(name).alias(name)
                for name in ("n_turns", "formatted_chars", "escaped_turns")
            ),
            F.bool_and("round_trip").alias("round_trip"),
        )
    )
    return reassembled.unionByName(
        parts.filter("is_whole").drop("part", "is_whole")
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "escaped_turns",
        "round_trip",
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _split_conversations(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Split oversized conversations into parts of at most ``turns_per_row`` turns."""
    keyed = turns.withColumn("key", hash_key("conv_id"))
    oversized_keys = materialise_lookup(
        keyed.groupBy("key").count().filter(F.col("count") > turns_per_row)
    )
    unsplit_turns = keyed.join(oversized_keys, "key", "left_anti").select(
        *turns.columns, F.lit(0).alias("part"), F.lit(True).alias("is_whole")
    )
    split_turns = _with_positions(
        keyed.join(oversized_keys, "key", "left_semi")
    ).select(
        *turns.columns,
        floor_div("position", turns_per_row).alias("part"),
        F.lit(False).alias("is_whole"),
    )
    return unsplit_turns.unionByName(split_turns)


def _with_positions(turns: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` per ``key``, using a sort that lets keys span partitions.

    The input partition id breaks ties, so even duplicate rows are spread across tasks. Only the
    row counts per key and range partition are aggregated in one place.
    """
    sorted_turns = materialise(
        turns.withColumn("reader", F.spark_partition_id())
        .orderBy("key", *_turn_order(), "reader")
        .withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("key").orderBy("range")
    ) - F.col("size")
    offsets = (
        sorted_turns.groupBy("key", "range")
        .agg(F.count("serial").alias("size"), F.min("serial").alias("first"))
        .select("key", "range", (preceding_rows - F.col("first")).alias("shift"))
    )
    with_offsets = sorted_turns.join(materialise_lookup(offsets), ["key", "range"])
    return with_offsets.withColumn("position", F.col("serial") + F.col("shift"))


def _render_turn(template: ChatTemplate, role: Column, text: Column) -> Column:
    """Render a turn at the lowest escape level that round-trips exactly through the parser."""
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))
    candidates = []
    for level, escape in enumerate(template.escapes()):
        parts = (
            template.opening(role, escape(role)).alias("opening"),
            escape(text).alias("content"),
            template.closing(role).alias("closing"),
        )
        round_trips = template.parse_turns(F.concat(*parts)) == expected
        candidates.append(
            F.when(round_trips, F.struct(*parts, F.lit(level).alias("strength")))
        )
    return F.coalesce(
        *candidates, F.raise_error("no escape makes a turn read back as its source")
    )
