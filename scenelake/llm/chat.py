"""Format conversations of typed content parts as training text, using only Spark SQL functions.

A turn has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``PART_TYPE``. A visitor flattens the parts in
order: text is kept, and each image, audio clip or document becomes a placeholder whose URI and expanded token count
are recorded alongside the text. The default template renders a conversation as::

    <s>user<|content|>What is this? <|image|></s><s>assistant<|content|>A lake.</s>

Text is escaped to prevent marker injection. A control string in the text gets a backslash after its first character,
or one more if it already has backslashes there, so escaping is reversible and leaves all other text unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.operators.joins import broadcast_if_small

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
SEGMENT_TURNS = 256

_CONTROL_STRING = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn and attachment markers. ``reserved`` lists the tokenizer's other special tokens."""

    turn_start: str = "<s>"
    content_start: str = "<|content|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(map(_CONTROL_STRING.fullmatch, self._controls)) or len(
            set(self._controls)
        ) < len(self._controls):
            raise ValueError(
                "control strings must differ, and be like <this> or [this] with no bracket or backslash"
            )

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, rf"([<\[])(?={self._any_control_rest})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, rf"([<\[])(?={self._any_control_rest})\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted string into an array of ``role`` and ``text`` structs. Placeholders stay in the text."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, self.content_start, 1)
            text = F.substring_index(
                F.substring_index(turn, self.content_start, -1), self.turn_end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_start)), ""),
            parse_turn,
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each span from a formatted string."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.content_start,
            self.turn_end,
            self.image,
            self.audio,
            self.document,
            *self.reserved,
        )

    @property
    def _any_control_rest(self) -> str:
        """A regex matching any control string after its first character, escaped any number of times."""
        return "|".join(
            rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
            for control in self._controls
        )


@dataclass(frozen=True)
class AttachmentCosts:
    """Token costs of encoded attachments, and default sizes for parts that specify none."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    default_side: int = 448
    default_seconds: float = 30.0
    default_pages: int = 1


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part as its ``text``, ``placeholder`` and ``tokens``, according to its type."""

    template: ChatTemplate = ChatTemplate()
    costs: AttachmentCosts = AttachmentCosts()

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Unknown and null types are treated as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part as is, with no placeholder."""
        return _rendered_part(part, F.coalesce(part["text"], F.lit("")), "", F.lit(0))

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder that costs one token per patch."""
        sides = (
            _size(part[name], self.costs.default_side) for name in ("width", "height")
        )
        patch_cols, patch_rows = (
            F.ceil(side / self.costs.patch_pixels) for side in sides
        )
        return _rendered_part(
            part, F.lit(""), self.template.image, patch_cols * patch_rows
        )

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder with a token count based on duration."""
        seconds = _size(part["seconds"], self.costs.default_seconds)
        return _rendered_part(
            part,
            F.lit(""),
            self.template.audio,
            F.ceil(seconds * self.costs.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder with a token count based on the number of pages."""
        pages = _size(part["pages"], self.costs.default_pages).cast("long")
        return _rendered_part(
            part, F.lit(""), self.template.document, pages * self.costs.tokens_per_page
        )


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element ``parts`` array."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_TYPE))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format each conversation as one row, splitting long ones every ``segment_turns`` turn numbers to limit skew.

    Returns ``conv_id``, ``segment`` (0-based), ``is_split``, ``text``, ``loss_spans``, ``attachments`` and
    ``attachment_tokens``. Concatenating the segments in order gives the full conversation. ``loss_spans`` holds the
    ``start`` and ``end`` of text from ``loss_roles``, excluding markers and placeholders. ``attachments`` holds each
    placeholder's ``type``, ``uri``, ``start`` and ``tokens``. Positions are code point offsets into the row's text.

    Turns are ordered by number, nulls last, then by role and content; duplicate rows are kept as separate turns. A
    null role, array, part or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    template = visitor.template
    join_key = F.struct("conv_id")
    segment = F.floor(F.greatest("turn", F.lit(0)) / segment_turns)
    last_segments = (
        turns.where(segment > 0)
        .groupBy(join_key.alias("long_one"))
        .agg(F.max(segment).alias("last"))
    )

    role = F.coalesce("role", F.lit(""))
    parts = F.transform(
        F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>")), visitor.visit
    )
    visited = turns.select(
        "conv_id",
        "turn",
        segment.alias("segment"),
        role.alias("role"),
        parts.alias("pieces"),
    )
    segmented = visited.join(
        broadcast_if_small(last_segments), join_key == F.col("long_one"), "left"
    ).withColumns(
        {
            "segment": F.when(F.isnull("turn"), F.coalesce("last", F.lit(0))).otherwise(
                F.col("segment")
            ),
            "is_split": F.isnotnull("last"),
        }
    )
    return _concat_turns(
        _render_turns(segmented, template),
        ["conv_id", "segment", "is_split"],
        template.turn_end,
    )


def _size(value: Column, default: float) -> Column:
    return F.when(value.between(0, 2**31 - 1), value).otherwise(default)


def _rendered_part(
    part: Column, text: Column, placeholder: str, tokens: Column
) -> Column:
    return _struct(
        type=part.type,
        uri=part.uri,
        text=text,
        placeholder=F.lit(placeholder),
        tokens=tokens.cast("long"),
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each turn's ``text`` (without the end marker), and ``loss_spans`` and ``attachments`` relative to that text.

    A run is the consecutive text parts up to the next attachment or the end of the turn. It is escaped as a whole,
    since a control string could span adjacent parts.
    """
    parts, run_ends, runs, starts = map(F.col, ("pieces", "cuts", "runs", "starts"))
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.content_start),
    )

    def build_run(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get(run_ends, index - 1) + 1, F.lit(0))
        text = template.escape(
            F.array_join(F.slice(parts, start + 1, end - start)["text"], "")
        )
        return _struct(text=text, attachment=F.get(parts, end))

    def render_run(run: Column) -> Column:
        return F.concat_ws("", run.text, run.attachment.placeholder)

    def append_offset(offsets: Column, run: Column) -> Column:
        return F.array_append(
            offsets, F.element_at(offsets, -1) + F.length(render_run(run))
        )

    def build_span(run: Column, index: Column) -> Column:
        return _struct(
            start=F.get(starts, index), end=F.get(starts, index) + F.length(run.text)
        )

    def build_attachment(run: Column, index: Column) -> Column:
        part = run.attachment
        return _struct(
            type=part.type,
            uri=part.uri,
            start=build_span(run, index).end,
            tokens=part.tokens,
        )

    attachment_indices = F.transform(
        parts, lambda part, index: F.when(part.placeholder != "", index)
    )
    is_loss_role = F.col("role").isin(*template.loss_roles)
    return (
        turns.withColumn(
            "cuts", F.array_append(F.array_compact(attachment_indices), F.size(parts))
        )
        .withColumn("runs", F.transform(run_ends, build_run))
        .withColumn(
            "starts", F.aggregate(runs, F.array(F.length(header)), append_offset)
        )
        .withColumn(
            "text", F.concat(header, F.array_join(F.transform(runs, render_run), ""))
        )
        .withColumn(
            "loss_spans",
            F.filter(
                F.transform(runs, build_span),
                lambda span: is_loss_role & (span.start < span.end),
            ),
        )
        .withColumn(
            "attachments",
            F.slice(F.transform(runs, build_attachment), 1, F.size(runs) - 1),
        )
    )


def _concat_turns(turns: DataFrame, keys: Sequence[str], turn_end: str) -> DataFrame:
    """Concatenate each segment's turns. The window and the aggregation share one shuffle."""
    window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("turn"), "role", "text", "attachments"
    )
    offset = F.col("offset")
    length = F.length("text") + len(turn_end)
    with_offsets = turns.withColumn(
        "offset",
        F.sum(length).over(window.rowsBetween(Window.unboundedPreceding, 0)) - length,
    )
    turn = _struct(
        offset=offset,
        text=F.concat("text", F.lit(turn_end)),
        loss_spans=F.transform(
            "loss_spans",
            lambda span: _struct(start=span.start + offset, end=span.end + offset),
        ),
        attachments=F.transform(
            "attachments", lambda item: item.withField("start", item.start + offset)
        ),
    )
    segments = with_offsets.groupBy(*keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return segments.select(
        *keys,
        F.array_join("turns.text", "").alias("text"),
        F.flatten("turns.loss_spans").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    ).withColumn(
        "attachment_tokens",
        F.aggregate(
            "attachments.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
    )
