"""Chat formatting: a state machine checks the order of turns, a template turns them into text with loss flags."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractkit.llm.expressions import sha256_of


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around turns, the roles that are trained on, and the allowed order of roles.

    Every mark starts with ``<`` or ``[`` and has neither of them further on, so no mark can arise where a text
    meets a mark. Roles without a mark of their own are named between ``other``. ``follows`` lists the roles that
    may come after each role; "" is the start.
    """

    opening: dict[str, str] = field(default_factory=lambda: {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"})
    other: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    closing: str = "</s>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    @property
    def marks(self) -> list[str]:
        return [*self.opening.values(), *self.other, self.closing, "<s>"]

    def _pattern(self, slashes: str) -> str:
        rests = "|".join(_quoted(m[1:]) for m in self.marks)
        return rf"([<\[]){slashes}(?=(?:\\*)(?:{rests}))"

    def escape(self, text: Column) -> Column:
        """Put a backslash behind the first letter of each mark in a text, also where some stand there already."""
        return F.regexp_replace(text, self._pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Take away the backslash that ``escape`` has put in."""
        return F.regexp_replace(text, self._pattern(r"\\"), "$1")


def _quoted(mark: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in mark)


def format_conversations(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """``(conv_id, segments, formatted, valid)``, one row for each conversation.

    Turns are ordered by ``turn``, a missing number first; ties go by role, then text, and repeated rows are turns
    of their own. ``segments`` are pieces of text with a loss flag, which is set for the texts of trained roles
    only; ``formatted`` is all pieces joined. A conversation whose roles break the order is formatted too, but not
    ``valid``. A null role or text counts as an empty one. One conversation is one output text and so one row.
    """
    t = template or ChatTemplate()
    turns = conversations.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    steps = F.create_map(*(F.lit(x) for state, roles in t.follows.items() for role in roles for x in (f"{state}>{role}", role)))
    last = F.aggregate(
        "turns", F.lit(""), lambda state, turn: F.coalesce(F.element_at(steps, F.concat(state, F.lit(">"), turn["role"])), F.lit("!"))
    )

    def segments(turn: Column) -> Column:
        opening = F.concat(F.lit(t.other[0]), t.escape(turn["role"]), F.lit(t.other[1]))
        for role, mark in t.opening.items():
            opening = F.when(turn["role"] == role, mark).otherwise(opening)
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(opening, F.lit(False)), piece(t.escape(turn["text"]), turn["role"].isin(*t.trained)), piece(F.lit(t.closing), F.lit(False))
        )

    out = turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), (last != "!").alias("valid"))
    return out.select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "valid")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """``array<struct<role, text>>`` read back from a formatted conversation."""
    t = template or ChatTemplate()
    pieces = F.filter(F.split(formatted, _quoted(t.closing), -1), lambda p: p != "")

    def read(piece: Column) -> Column:
        named = rf"(?s)^{_quoted(t.other[0])}(.*?){_quoted(t.other[1])}"
        role = t.unescape(F.regexp_extract(piece, named, 1))
        text = F.regexp_replace(piece, named, "")
        for name, mark in t.opening.items():
            own = piece.startswith(mark)
            role, text = F.when(own, name).otherwise(role), F.when(own, F.substring(piece, len(mark) + 1, 2**31 - 1)).otherwise(text)
        return F.struct(role.alias("role"), t.unescape(text).alias("text"))

    return F.transform(pieces, read)


def conversation_digests(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What can be read back from the formatted conversations: turns, trained text and sizes, as counts and digests."""
    t = template or ChatTemplate()
    done = format_conversations(conversations, t)
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: t.unescape(s["text"])), "")
    read = done.select("conv_id", "valid", "formatted", read_turns(F.col("formatted"), t).alias("turns"), trained.alias("trained"))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), sha256_of(lines).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), sha256_of(F.col("trained")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid",
    )
