r"""Chat formatting: one training string per conversation, with a loss mask.

A block opens with a role, holds one text per turn and ends with a close mark;
adjacent turns of one role share a block:

    <|im_start|>user<|im_sep|>first text<|im_sep|>second text<|im_end|>

Control strings inside roles and texts are escaped with a backslash after their
first character (``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``),
so the marks stay unambiguous, a tokenizer sees no stray control token, and each
text can be read back exactly. All work is done by Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of the format. ``reserved`` are further control strings that texts
    must not hold bare, such as those of other chat models."""
    open: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    close: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def _control(self, escaped: str) -> str:
        marks = (self.open, self.separator, self.close, *self.reserved)
        heads = "".join(re.escape(c) for c in sorted({m[0] for m in marks}))
        return rf"([{heads}]\\*){escaped}(?={'|'.join(re.escape(m[1:]) for m in marks)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control(r"\\"), "$1")


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conv_id: ``formatted``, and ``segments`` of text and loss
    flag whose texts, joined, are the formatted string; the flag is set for the
    texts of trained roles alone.

    Turns stand in order of turn, then role, then text; a null turn comes first,
    a null role or text counts as empty, repeated rows are repeated turns, and
    rows without a conv_id form one conversation. Other columns are ignored.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    turn = F.col("turns")
    starts = turns.select("conv_id", "turns", F.filter(
        F.sequence(F.lit(0), F.size(turn) - 1),
        lambda i: (i == 0) | (F.get(turn, i).role != F.get(turn, i - 1).role)).alias("starts"))

    start = F.col("starts")
    blocks = starts.select("conv_id", F.transform(start, lambda s, i: F.struct(
        F.get(turn, s).role.alias("role"),
        F.slice(turn, s + 1, F.coalesce(F.get(start, i + 1), F.size(turn)) - s)["text"].alias("texts"))).alias("blocks"))

    def segment(text: Column, loss: Column = F.lit(False)) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(block: Column) -> Column:
        texts = F.transform(block.texts, lambda text: F.array(
            segment(F.lit(template.separator)), segment(template.escape(text), block.role.isin(*template.trained_roles))))
        return F.concat(F.array(segment(F.concat(F.lit(template.open), template.escape(block.role)))),
                        F.flatten(texts), F.array(segment(F.lit(template.close))))

    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role and text) that a formatted string was made of, in order."""
    def turns(block: Column) -> Column:
        parts = F.split(block, re.escape(template.separator))
        role = template.unescape(F.substring(F.get(parts, F.lit(0)), len(template.open) + 1, 2**31 - 1))
        return F.transform(F.slice(parts, 2, F.size(parts) - 1),
                           lambda text: F.struct(role.alias("role"), template.unescape(text).alias("text")))

    blocks = F.split(formatted, re.escape(template.close))
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def trained_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The text under the loss mask as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: template.unescape(s.text)), "")
