"""Conversations as training text, with a loss flag for every segment.

A declarative template says how the turns of each role are marked, which of them a model learns
from, and which role may follow which.  The last is a finite-state machine whose state is the
role of the latest turn.  Control strings that stand inside a text are broken by a guard
character, so no text can forge a turn and every text can be read back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """Marks around the turns of a role, whether they are learned, and the roles they may follow."""

    opening: str
    closing: str
    learned: bool
    follows: tuple[str, ...]


#: State before the first turn.
START = "start"

TEMPLATE = {
    "system": Role("<<SYS>>", "<</SYS>>", False, (START,)),
    "user": Role("[INST]", "[/INST]", False, (START, "system", "assistant")),
    "assistant": Role("<s>", "</s>", True, ("user",)),
}
#: Marks of turns whose role the template lacks; the role's name stands between them and the text.
OTHER = Role("[ROLE]", "[/ROLE]", False, ())
OTHER_NAMED = "[NAMED]"

#: Put after the first character of a control string in a text, and doubled with ``MARK`` elsewhere.
GUARD, MARK = "\x1b", "~"


def control_strings(template: dict[str, Role]) -> list[str]:
    """All strings that mean something in formatted text."""
    return [s for role in (*template.values(), OTHER) for s in (role.opening, role.closing)] + [OTHER_NAMED]


def escape(text: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    """``text`` without control strings."""
    guarded = F.replace(text, F.lit(GUARD), F.lit(GUARD + MARK))
    return reduce(lambda t, s: F.replace(t, F.lit(s), F.lit(s[0] + GUARD + s[1:])),
                  control_strings(template), guarded)


def unescape(text: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    """The text that ``escape`` was given."""
    plain = reduce(lambda t, s: F.replace(t, F.lit(s[0] + GUARD + s[1:]), F.lit(s)),
                   control_strings(template), text)
    return F.replace(plain, F.lit(GUARD + MARK), F.lit(GUARD))


def format_conversations(conversations: DataFrame, template: dict[str, Role] = TEMPLATE) -> DataFrame:
    """One row for each ``conv_id``: its ``segments`` (text and loss flag), and whether it is ``valid``.

    Turns are taken in the order of ``turn``, and those with one number by role and text; all are
    formatted, also in a conversation whose roles come in an order that the template doesn't allow.
    A null text is empty, a null role is the role with an empty name, and rows with a null
    ``conv_id`` make one conversation.  Other columns are not read.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    before = F.lag("role", 1, START).over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    allowed = reduce(lambda a, b: a | b, (
        (F.col("role") == name) & F.col("before").isin(*role.follows) for name, role in template.items()))

    text = escape(F.col("text"), template)
    segment = lambda value, loss: F.struct(value.alias("text"), F.lit(loss).alias("loss"))
    marked = lambda role, *texts: F.array(segment(F.lit(role.opening), False), *texts,
                                          segment(F.lit(role.closing), False))
    segments = marked(OTHER, segment(F.concat(escape(F.col("role"), template), F.lit(OTHER_NAMED)), False),
                      segment(text, False))
    for name, role in template.items():
        segments = F.when(F.col("role") == name, marked(role, segment(text, role.learned))).otherwise(segments)

    whole = turns.withColumn("before", before).select(
        "conv_id", allowed.alias("allowed"), F.struct("turn", "role", "text", segments.alias("segments")).alias("row"))
    return whole.groupBy("conv_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list("row")), lambda row: row["segments"])).alias("segments"),
        F.every("allowed").alias("valid"))


def read_turns(formatted: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    """Role and text of each turn in a formatted conversation."""
    literal = lambda s: "\\Q" + s + "\\E"
    roles = {**template, "": OTHER}
    # a turn begins where an opening mark stands; no text holds one
    starts = F.split(formatted, "(?=" + "|".join(literal(r.opening) for r in roles.values()) + ")")

    def read(turn: Column) -> Column:
        inside = lambda role: F.substr(turn, F.lit(len(role.opening) + 1),
                                       F.length(turn) - len(role.opening) - len(role.closing))
        named = F.split(inside(OTHER), literal(OTHER_NAMED), 2)
        result = F.struct(unescape(named[0], template).alias("role"),
                          unescape(F.get(named, F.lit(1)), template).alias("text"))
        for name, role in template.items():
            result = F.when(F.startswith(turn, F.lit(role.opening)), F.struct(
                F.lit(name).alias("role"), unescape(inside(role), template).alias("text"))).otherwise(result)
        return result

    return F.transform(F.filter(starts, lambda turn: turn != ""), read)


def conversation_digests(formatted: DataFrame, template: dict[str, Role] = TEMPLATE) -> DataFrame:
    """Counts and digests of formatted conversations, taken from what can be read back.

    ``turns_sha256`` is over role and text of each turn, each ended by a line break, and
    ``loss_sha256`` over all text that is learned, with nothing between.
    """
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template))
    rows = formatted.select("conv_id", "valid", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                            F.array_join(learned, "").alias("learned"))
    rows = rows.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
