"""Training examples for chat models: one for each reply, with all turns before it as context.

An example's text is the conversation up to and with the reply, in the marks of a template.
Only the reply itself is trained: loss_start and loss_length say which characters it takes.
A conversation that doesn't end with a reply gives one more example, of all its turns, in
which nothing is trained, so the examples hold every turn.

A control string inside a text gets a backslash after its first character, and one more
where it already has some; removing one from each brings the text back.  Roles are written
as in web forms, so they hold no control string.

Turns go by number; those without one come last, and ties go by role and text.  Repeated
rows stay.  A null role or text counts as an empty one.  Rows without conv_id belong to no
conversation and are left out.  As each example repeats its context, a conversation's
examples grow with the square of its turns; each conversation must fit into a row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY_ROLE = "assistant"


@dataclass(frozen=True)
class Template:
    """Marks around a turn, and further strings that the tokenizers of chat models treat as control."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        firsts = {x[0] for x in self._control()} | {"\\"}
        if any(firsts & set(x[1:]) for x in self._control()):
            raise ValueError("a control string holds a backslash or, inside, the first character of one")

    def _control(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.others)

    def _pattern(self, backslashes: str) -> str:
        return "(" + "|".join(f"{re.escape(x[0])}(?={backslashes}{re.escape(x[1:])})" for x in self._control()) + ")"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\+") + r"\\", "$1")

    def turn(self, role: Column, text: Column) -> Column:
        """A turn in its marks; text is escaped already."""
        return F.concat(F.lit(self.start), F.url_encode(role), F.lit("\n"), text, F.lit(self.end))

    def read(self, text: Column) -> Column:
        """The turns (role, text) that a formatted text holds."""
        def one(turn: Column) -> Column:
            role = F.substring_index(turn, "\n", 1)
            return F.struct(F.url_decode(F.substr(role, F.lit(len(self.start) + 1))).alias("role"),
                            self.unescape(F.substr(turn, F.length(role) + 2)).alias("text"))

        return F.transform(F.filter(F.split(text, re.escape(self.end)), lambda x: x != ""), one)


CHAT = Template()


def training_examples(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_length); example is the number of turns in text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
                            role.alias("role"), text.alias("text")).alias("turn"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda x: x["role"] == REPLY_ROLE).alias("reply"),
        F.transform("turns", lambda x: template.escape(x["text"])).alias("texts"),
        F.transform("turns", lambda x: x["role"]).alias("roles"))
    formatted = whole.withColumn("formatted", F.zip_with("roles", "texts", template.turn))
    last = F.size("texts")
    trained = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("reply", i) | (i == last))
    examples = formatted.select("*", F.explode(trained).alias("example"))
    length = F.when(F.element_at("reply", F.col("example")), F.length(F.element_at("texts", F.col("example"))))
    return (examples.select("conv_id", "example", F.array_join(F.slice("formatted", 1, F.col("example")), "").alias("text"),
                            F.coalesce(length, F.lit(0)).alias("loss_length"))
            .select("conv_id", "example", "text",
                    (F.length("text") - len(template.end) - F.col("loss_length")).alias("loss_start"), "loss_length"))


def read_back(examples: DataFrame, template: Template = CHAT) -> DataFrame:
    """Per conversation, from its examples: turns (role, text), replies in order, and formatted_chars."""
    reply = template.unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    return (examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
        .select("conv_id", template.read(F.col("longest")).alias("turns"), F.col("replies.reply").alias("replies"),
                "formatted_chars"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and trained text, as its training examples hold them."""
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    trained = F.array_join("replies", "")
    return read_back(training_examples(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
