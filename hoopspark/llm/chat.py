"""Conversations as training samples, one for each participant's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def speaker_perspectives(turns: DataFrame, speaker: str = "role", narrators: tuple[str, ...] = ("system", "tool"), turns_per_part: int = 512) -> DataFrame:
    """Render every conversation once for each participant, who takes the assistant's role.

    ``turns`` needs ``conv_id``, ``turn``, ``text`` and the ``speaker`` column. The other
    participants become users with a name. ``narrators`` keep their role and get no sample
    of their own; a turn without a speaker is a user named ``unknown``. Null texts are empty,
    rows repeated exactly count once, and several turns with one number stand in order of
    speaker and text. A conversation of narrators alone gives no row. Marks of the format inside
    names and texts are spelled apart, so that they can't end a message or start one.

    Returns ``conv_id, assistant, part, messages, text, trained``: ``messages`` holds ``role, name,
    content`` and ``train``; ``trained`` holds the character ranges ``[start, end)`` of ``text`` to learn
    from, which are the assistant's words and end marks. Turn numbers from 0 to
    ``turns_per_part - 1`` make part 0, and so on, so a conversation of any length spreads
    over rows of bounded size. A part is rendered for those who speak in it, and every part begins
    with the conversation's first message of the first narrator.
    """

    def plain(text: F.Column) -> F.Column:
        return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))

    name = F.col(speaker).cast("string")
    said = turns.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part"),
        F.struct(
            F.coalesce("turn", F.lit(-1)).alias("turn"), plain(F.regexp_replace(F.coalesce(name, F.lit("unknown")), r"\s+", " ")).alias("speaker"),
            plain(F.coalesce("text", F.lit(""))).alias("content"), (name.isNotNull() & ~name.isin(*narrators)).alias("takes_part"),
        ).alias("said"),
    )
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("said")).alias("turns"))
    opening = said.where(F.col("said.speaker") == narrators[0]).groupBy("conv_id").agg(F.min(F.struct("part", "said")).alias("first"))
    # A null conversation id is a conversation too.
    joined = parts.alias("p").join(opening.alias("o"), F.col("p.conv_id").eqNullSafe(F.col("o.conv_id")), "left").select(
        "p.conv_id", "p.part", F.when(F.col("first.part") < F.col("p.part"), F.concat(F.array("first.said"), "turns")).otherwise(F.col("turns")).alias("turns")
    )
    speakers = F.array_distinct(F.transform(F.filter("turns", lambda t: t["takes_part"]), lambda t: t["speaker"]))
    joined = joined.select("*", F.explode(speakers).alias("assistant"))

    def message(turn: F.Column) -> F.Column:
        own = turn.speaker == F.col("assistant")
        role = F.when(own, "assistant").when(turn.speaker.isin(*narrators), turn.speaker).otherwise("user")
        return F.struct(role.alias("role"), F.when(role == "user", turn.speaker).alias("name"), turn.content.alias("content"), own.alias("train"))

    def head(m: F.Column) -> F.Column:
        return F.concat(F.lit("<|im_start|>"), m["role"], F.coalesce(F.concat(F.lit(" name="), m["name"]), F.lit("")), F.lit("\n"))

    end = "<|im_end|>"
    messages = joined.withColumn("messages", F.transform("turns", message))
    lengths = messages.withColumn("lengths", F.transform("messages", lambda m: F.struct(F.length(head(m)).alias("head"), (F.length(m["content"]) + len(end)).alias("body"), m["train"].alias("train"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: F.Column, m: F.Column) -> F.Column:
        begin = done["at"] + m["head"]
        span = F.struct(begin.alias("start"), (begin + m["body"]).alias("end"))
        return F.struct((begin + m["body"] + 1).alias("at"), F.when(m["train"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform("messages", lambda m: F.concat(head(m), m["content"], F.lit(end + "\n"))), "")
    return lengths.select("conv_id", "assistant", "part", "messages", text.alias("text"), F.aggregate("lengths", start, step)["spans"].alias("trained"))
