"""Chat template formatting for conversations with text, images, audio and documents.

A visitor renders each typed part as an output piece: either escaped text, or a placeholder with the
attachment's reference and the number of tokens that the model's encoder will expand it to.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import ColumnOrName, as_column
from meterlake.operators.joins import null_safe_lookup
from meterlake.operators.ranks import with_row_numbers
from meterlake.sources.workspace import materialize

SEGMENT_TURNS = 512

_PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _PART_FIELDS.items())}>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens used to format a conversation.

    A turn is rendered as ``turn_start``, role, ``role_end``, one part per line, then ``turn_end``.
    ``reserved`` lists other tokenizer control tokens that must be escaped to prevent injection.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        forbidden_chars = {token[:1] for token in self.controls} | {"\\", "\n"}
        if any(
            len(token) < 2 or forbidden_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "a control string needs a first character that occurs inside none"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens, including the reserved ones."""
        markers = self.turn_start, self.role_end, self.turn_end
        return *markers, self.image, self.audio, self.document, *self.reserved

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of each control string, or one more."""
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), self._openings(r"\\*+"), r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the text exactly."""
        return F.regexp_replace(text, self._openings(r"\\++") + r"\\", "$1")

    def _openings(self, backslashes: str) -> str:
        patterns = [
            rf"\Q{token[0]}\E(?={backslashes}\Q{token[1:]}\E)"
            for token in self.controls
        ]
        return f"({'|'.join(patterns)})"


class PartVisitor(ABC):
    """Builds one column expression per kind of part. Unknown kinds are treated as text."""

    def visit(self, part: Column) -> Column:
        """Dispatch to the visit method for the part's kind."""
        return (
            F.when(part.kind == "image", self.visit_image(part))
            .when(part.kind == "audio", self.visit_audio(part))
            .when(part.kind == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """Visit a text part, which has ``text``."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """Visit an image part, which has ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """Visit an audio part, which has ``uri`` and ``seconds``."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """Visit a document part, which has ``uri`` and ``pages``."""


@dataclass(frozen=True)
class PlaceholderExpansion(PartVisitor):
    """Counts the tokens a placeholder expands to: at least 1, even if a size field is missing."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        return F.lit(None).cast("long")

    def visit_image(self, part: Column) -> Column:
        patch_cols = part.width / self.patch_pixels
        patch_rows = part.height / self.patch_pixels
        return self._rounded_up(patch_cols) * self._rounded_up(patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self._rounded_up(part.seconds * self.tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        return self._rounded_up(part.pages * float(self.tokens_per_page))

    @staticmethod
    def _rounded_up(value: Column) -> Column:
        return F.when(value.between(1, 2**31), F.ceil(value)).otherwise(1)


@dataclass(frozen=True)
class _PartRenderer(PartVisitor):
    """Renders each part as escaped text or an attachment placeholder."""

    template: ChatTemplate
    expansion: PartVisitor
    trained: Column

    def visit_text(self, part: Column) -> Column:
        return _make_piece(self.template.escape(part.text), trained=self.trained)

    def visit_image(self, part: Column) -> Column:
        return self._placeholder(self.template.image, part)

    def visit_audio(self, part: Column) -> Column:
        return self._placeholder(self.template.audio, part)

    def visit_document(self, part: Column) -> Column:
        return self._placeholder(self.template.document, part)

    def _placeholder(self, marker: str, part: Column) -> Column:
        n_tokens = self.expansion.visit(part).alias("n_tokens")
        attachment = F.struct(part.kind.alias("kind"), part.uri.alias("uri"), n_tokens)
        return _make_piece(marker, attachment=attachment)


def text_parts(text: ColumnOrName) -> Column:
    """Wrap plain text in a single-element ``parts`` array."""
    field_values = {"kind": F.lit("text"), "text": as_column(text)}
    part = F.struct(*[field_values.get(name, F.lit(None)) for name in _PART_FIELDS])
    return F.array(part.cast(PART_TYPE))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    expansion: PartVisitor = PlaceholderExpansion(),
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of `PART_TYPE`).

    Conversations are split into segments of at most ``segment_turns`` turns, so that a very long
    one cannot overload a task. Each output row has ``conv_id``, ``segment``, the ``formatted``
    text, the ``loss_spans`` of the trained role's text, the ordered ``attachments``, and their
    total ``attachment_tokens``. Offsets are zero-based and measured in code points.

    Null roles, text and parts are treated as empty. Rows with a null ``turn`` sort last, and rows
    with a null ``conv_id`` form one conversation. Duplicate rows are kept and ordered by their
    formatted text. Other columns are ignored, and empty input produces empty output.
    """
    renderer = _PartRenderer(
        template, expansion, F.col("role").eqNullSafe(trained_role)
    )
    role = template.escape(F.col("role"))
    header = _make_piece(
        F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
    )
    parts = F.coalesce("parts", F.array())
    lines = F.flatten(
        F.transform(
            parts, lambda part: F.array(_make_piece("\n"), renderer.visit(part))
        )
    )
    body = F.filter(lines, lambda _, index: index > 0)
    pieces = F.concat(
        F.array(header), body, F.array(_make_piece(template.turn_end))
    ).alias("pieces")

    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"), F.col("turn").alias("number"), pieces
    )
    segmented_turns = _with_segments(
        turns.select("conv_id", turn.alias("turn")), segment_turns
    )
    sorted_pieces = F.flatten(F.sort_array(F.collect_list("turn"))["pieces"])
    segments = segmented_turns.groupBy("conv_id", "segment").agg(
        sorted_pieces.alias("pieces")
    )
    return _concat_pieces(
        segments.withColumn("pieces", _with_start_offsets(F.col("pieces")))
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add unescaped ``turns`` and ``trained_text`` columns parsed from the text and loss spans."""

    def parse_turn(turn: Column) -> Column:
        body = F.substring_index(turn, template.turn_end, 1)
        role = template.unescape(F.substring_index(body, template.role_end, 1))
        text = template.unescape(F.substring_index(body, template.role_end, -1))
        return F.struct(role.alias("role"), text.alias("text"))

    def extract_span_text(span: Column) -> Column:
        return template.unescape(F.substring("formatted", span.start + 1, span.length))

    chunks = F.split("formatted", rf"\Q{template.turn_start}\E")
    turns = F.transform(F.filter(chunks, lambda _, index: index > 0), parse_turn)
    trained_text = F.array_join(F.transform("loss_spans", extract_span_text), "")
    return formatted.withColumns({"turns": turns, "trained_text": trained_text})


def _with_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Segment each conversation by turn number, or by rank if duplicates overflow a segment."""
    segmented = turns.withColumn("segment", F.floor(F.col("turn.number") / max_turns))
    oversized = (
        segmented.groupBy("conv_id", "segment")
        .count()
        .filter(F.col("count") > max_turns)
    )
    if oversized.isEmpty():
        return segmented
    oversized = oversized.select("conv_id", F.lit(True).alias("is_crowded")).distinct()
    flagged = null_safe_lookup(
        segmented, materialize(oversized, "crowded"), ["conv_id"]
    )
    ranked = with_row_numbers(flagged.filter("is_crowded"), ["conv_id"], ["turn"])
    resegmented = ranked.withColumn(
        "segment", F.floor(F.col("row_no") / max_turns)
    ).select(segmented.columns)
    return (
        flagged.filter(F.isnull("is_crowded"))
        .select(segmented.columns)
        .union(resegmented)
    )


def _make_piece(
    text: Column | str, trained: Column | bool = False, attachment: Column | None = None
) -> Column:
    attachment = F.lit(attachment).cast(
        "struct<kind: string, uri: string, n_tokens: long>"
    )
    return F.struct(
        F.lit(text).alias("text"),
        F.lit(trained).alias("trained"),
        attachment.alias("attachment"),
    )


def _with_start_offsets(pieces: Column) -> Column:
    def append_offset(starts: Column, piece: Column) -> Column:
        return F.concat(
            starts, F.array(F.element_at(starts, -1) + F.length(piece.text))
        )

    starts = F.aggregate(pieces, F.lit([0]).cast("array<int>"), append_offset)
    starts = F.slice(starts, 1, F.size(pieces))
    return F.zip_with(
        pieces, starts, lambda piece, start: piece.withField("start", start)
    )


def _concat_pieces(segments: DataFrame) -> DataFrame:
    spans = F.transform(
        F.filter("pieces", lambda piece: piece.trained),
        lambda piece: F.struct(
            piece.start.alias("start"), F.length(piece.text).alias("length")
        ),
    )
    attachments = F.transform(
        F.filter("pieces", lambda piece: piece.attachment.isNotNull()),
        lambda piece: piece.attachment.withField("start", piece.start),
    )
    total_tokens = F.aggregate(
        attachments, F.lit(0).cast("long"), lambda acc, x: acc + x.n_tokens
    )
    return segments.select(
        "conv_id",
        "segment",
        F.array_join("pieces.text", "").alias("formatted"),
        spans.alias("loss_spans"),
        attachments.alias("attachments"),
        total_tokens.alias("attachment_tokens"),
    )
