"""Verify that chat formatting is lossless by parsing each conversation back from its output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.barriers import prevent_inlining
from termloom.llm.chat_layouts import extract_canonical_turns
from termloom.llm.chat_template import (
    format_chats,
    group_turns,
    extract_loss_text,
    parse_turns,
)
from termloom.llm.staging import build_lookup


def build_conversation_parts(df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Apply `group_turns`, setting `is_whole` for conversations guaranteed to have only one part."""
    df = df.select(
        "conv_id", "turn", "role", "text", F.xxhash64("conv_id").alias("key")
    )
    outside_first_part = ~F.col("turn").between(0, turns_per_part - 1) | F.isnull(
        "turn"
    )
    multipart_keys = build_lookup(
        df.filter(outside_first_part).select("key").distinct(), "key"
    )
    single_part, multipart = (
        group_turns(multipart_keys.join(df, how), turns_per_part).withColumn(
            "is_whole", F.lit(is_whole)
        )
        for how, is_whole in (("left_anti", True), ("left_semi", False))
    )
    return single_part.union(multipart)


def _round_trip_records(records: DataFrame) -> DataFrame:
    """Normalize and format each record, then parse its turns and loss text back from the output."""
    example = F.col("example")
    serialized_turns = F.transform(
        "read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    texts = F.array_join(serialized_turns, "").alias("spelled"), extract_loss_text(
        example
    ).alias("loss")
    return (
        format_chats(extract_canonical_turns(records))
        .withColumn("read", prevent_inlining(parse_turns(example)))
        .select(
            "row.conv_id",
            F.array(F.struct(F.isnull("row.part"), "row.part", *texts)).alias("parts"),
            F.size("read").cast("bigint").alias("n_turns"),
            F.length(example.text).cast("bigint").alias("formatted_chars"),
            "layout",
        )
    )


def audit_formatting(records: DataFrame) -> DataFrame:
    """Format `(conv_id, part, is_whole, record)` rows of JSON, and checksum each conversation.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars and layout.
    `turns_sha256` covers each turn's role and text, each followed by a line feed; `loss_sha256`
    covers the text under the loss mask. Only multipart conversations are shuffled.

    Null roles and texts are treated as empty, and duplicate turns are counted. Parts are ordered by
    number, nulls last, and rows with a null ID form one conversation. If any record of a
    conversation matches no layout, all its metrics are null. Other columns are ignored, and empty
    input produces empty output.
    """
    records = records.select("conv_id", "part", "is_whole", "record")
    all_parts_parsed = F.count("layout") == F.count("*")
    # SHA-256 digests cannot be merged, which is the only reason to collect a conversation's parts.
    sorted_parts = F.sort_array(F.flatten(F.collect_list("parts")))
    agg_exprs = (
        sorted_parts,
        F.sum("n_turns"),
        F.sum("formatted_chars"),
        F.min("layout"),
    )
    multipart = (
        _round_trip_records(records.filter(~F.col("is_whole")))
        .groupBy("conv_id")
        .agg(*(F.when(all_parts_parsed, expr) for expr in agg_exprs))
    )
    conversations = _round_trip_records(records.filter(F.col("is_whole"))).union(
        multipart
    )
    turns_text, loss_text = (
        F.when(F.isnotnull("layout"), F.array_join(f"parts.{name}", ""))
        for name in ("spelled", "loss")
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(turns_text, 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )
