"""Chat transcripts as training text, with the parts that count towards the loss marked."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"  # state before the first turn
BLOCK = 500  # turns whose lengths are summed at a time


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles may follow which, and which texts carry loss.

    A turn is ``open`` + role + newline + text + ``close``. ``follows`` maps each state (the
    last role, or ``start``) to the roles that may come next. ``open`` and ``close`` must begin
    with ``<|`` and ``close`` must not be part of ``open``.
    """

    open: str = "<|im_start|>"
    close: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``: each gets a backslash between its two characters.

    Where backslashes stand there already, one more is added, so that the step can be undone.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` reads it for the elements of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_starts(sizes: Column) -> Column:
    """For each of an array's ``sizes``, the sum of those before it.

    Sums are taken within blocks first and then over the blocks, because every step of an
    aggregate copies the array that it has built so far.
    """
    def sums(values: Column) -> Column:
        none = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(values, none, lambda a, n: F.struct(
            (a.end + n).alias("end"), F.concat(a.starts, F.array(a.end)).alias("starts")))

    blocks = _once(sizes, lambda every: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(BLOCK)),
        lambda first: sums(F.slice(every, first, F.lit(BLOCK)))))
    return _once(blocks, lambda done: F.flatten(F.zip_with(
        done, sums(F.transform(done, lambda b: b.end)).starts, lambda b, before: F.transform(
            b.starts, lambda start: start + before))))


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``formatted`` is the whole transcript; ``segments`` cuts it into pieces (``start`` from 0 and
    ``length`` in code points, ``loss`` flag) without gaps; ``wrong_turn`` is the position (from 0)
    of the first turn that the state machine refuses, null for a valid order. Invalid
    conversations are formatted as well. Turns are ordered by ``turn``, nulls first, ties by role
    and text; repeated rows are repeated turns. A null role or text counts as empty, and a null
    ``conv_id`` is a conversation of its own. Other columns are ignored.
    """
    template = template or ChatTemplate()
    row = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(template.open), F.url_encode(t.role), F.lit("\n")).alias("head"),
        escaped(t.text).alias("body"), t.role.isin(*template.loss_roles).alias("loss")))
    known = F.create_map(*(x for state, roles in template.follows.items()
                           for x in (F.lit(state), F.array(*map(F.lit, roles)))))
    before = F.concat(F.array(F.lit(START)), F.transform(F.slice("turns", 1, F.size("turns") - 1), lambda t: t.role))
    refused = F.zip_with(before, "turns", lambda last, t: ~F.coalesce(
        F.array_contains(F.try_element_at(known, last), t.role), F.lit(False)))
    parts = chats.select("conv_id", written.alias("written"), F.array_position(refused, True).alias("wrong"))
    close = len(template.close)
    starts = running_starts(F.transform("written", lambda w: F.length(w.head) + F.length(w.body) + close))

    def segments(w: Column, start: Column) -> Column:
        head, body = F.length(w.head), F.length(w.body)
        return F.array(*(F.struct(at.alias("start"), length.alias("length"), loss.alias("loss")) for at, length, loss in (
            (start, head, F.lit(False)), (start + head, body, w.loss), (start + head + body, F.lit(close), F.lit(False)))))

    return parts.select(
        "conv_id",
        F.array_join(F.transform("written", lambda w: F.concat(w.head, w.body, F.lit(template.close))), "").alias("formatted"),
        F.flatten(F.zip_with("written", starts, segments)).alias("segments"),
        F.when(F.col("wrong") > 0, F.col("wrong") - 1).alias("wrong_turn"))


def read_chats(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """``formatted`` with ``turns`` (role, text) and ``loss_text`` read back from the transcript."""
    template = template or ChatTemplate()
    written = F.split("formatted", F.lit(f"\\Q{template.close}\\E"), -1)
    written = F.slice(written, 1, F.size(written) - 1)
    turns = F.transform(written, lambda t: F.struct(
        F.url_decode(F.substring(F.substring_index(t, "\n", 1), F.lit(len(template.open) + 1), F.length(t)))
        .alias("role"),
        unescaped(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text")))

    def under_loss(segments: Column) -> Column:
        # Positions are looked up within their own turn: finding one in the whole transcript reads all text before it.
        return F.transform(written, lambda t, i: F.array_join(F.transform(
            F.filter(F.array(*(F.get(segments, 3 * i + k) for k in range(3))), lambda s: s.loss),
            lambda s: unescaped(F.substring(t, s.start - F.get(segments, 3 * i).start + 1, s.length))), ""))

    return formatted.withColumns({"turns": turns, "loss_text": F.array_join(_once(F.col("segments"), under_loss), "")})


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and describe what was read in a row each."""
    read = read_chats(format_chats(turns))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "wrong_turn")
