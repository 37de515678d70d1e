"""Render dialogues from the perspective of each participant.

One dialogue of several speakers gives one training text per speaker: that
speaker's turns become the assistant's, all others are named users, and masks
say which characters the model should learn to write. System turns stay as
they are in every perspective; nobody speaks as the system.

A text looks like this, for the perspective of ``ann``::

    <|im_start|>system
    Be brief.<|im_end|>
    <|im_start|>user name=bob
    Hello!<|im_end|>
    <|im_start|>assistant
    Hi, Bob.<|im_end|>

A dialogue is cut after every 256 turns, so that no task has to hold a whole
one however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators.ranking import assign_ids
from ratelens.session import new_work_dir
from ratelens.sources.sinks import stage
from ratelens.sources.tables import read_table

SYSTEM = "system"
UNKNOWN = "unknown"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 256
RENDERED = "struct<text: string, size: bigint, mask: array<struct<start: bigint, end: bigint>>>"


def _plain(text: Column) -> Column:
    """Text whose own turn marks, if any, can't open or close a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("< |im_"))


def render(turns: Column, speaker: Column) -> Column:
    """Text, size and mask of turns (structs with ``speaker`` and ``content``)
    with ``speaker`` as the assistant. A mask span covers a turn's content and
    its closing mark: characters ``start`` to ``end``, the latter excluded."""
    def add(done: Column, turn: Column) -> Column:
        own = turn["speaker"] == speaker
        head = F.concat(F.lit(OPEN), F.when(own, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM)
                        .otherwise(F.concat(F.lit("user name="), turn["speaker"])), F.lit("\n"))
        body = F.concat(turn["content"], F.lit(CLOSE))
        start = done["size"] + F.length(head)
        end = start + F.length(body)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(F.concat(done["text"], head, body, F.lit("\n")).alias("text"), (end + 1).alias("size"),
                        F.when(own, F.concat(done["mask"], span)).otherwise(done["mask"]).alias("mask")).cast(RENDERED)

    empty = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("size"),
                     F.array().cast("array<struct<start: bigint, end: bigint>>").alias("mask")).cast(RENDERED)
    return F.aggregate(turns, empty, add)


def in_parts(turns: DataFrame, dialogue: str, turns_per_part: int) -> DataFrame:
    """Add ``part`` to distinct turns: 0 for the first ``turns_per_part`` of
    their dialogue, in the order of their columns, then 1, and so on. All turns
    are numbered together and each dialogue's count starts at its first one."""
    work = new_work_dir(turns.sparkSession, "dialogues")
    numbered = stage(assign_ids(turns, turns.columns, "_row"), f"{work}/numbered")
    first = numbered.groupBy(F.col(dialogue).alias("_of")).agg(F.min("_row").alias("_first"))
    part = F.floor((F.col("_row") - F.col("_first")) / turns_per_part)
    return numbered.join(first, F.col(dialogue).eqNullSafe(F.col("_of"))).select(*turns.columns, part.alias("part"))


def rotate_perspectives(turns: DataFrame, dialogue: str = "conv_id", order: str = "turn", speaker: str = "role",
                        text: str = "text", turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per dialogue, part and participant.

    Returns the dialogue's id, ``part`` (its first 256 turns are part 0, the
    next 256 part 1, and so on), ``perspective`` (the participant who is the
    assistant), ``turns`` in the part, ``text`` and ``mask`` (spans of
    characters to learn).

    * Rows equal in dialogue, number, speaker and text are one turn. Turns that
      share a number are ordered by speaker and text; turns without a number
      come last.
    * A null speaker is called ``unknown`` and is never the assistant; a null
      text is empty. White space in names becomes ``_``.
    * Turns without a dialogue id form one dialogue whose id is null.
    * A dialogue in which only the system speaks gives no rows, as does an
      empty table. Other columns are ignored.
    """
    name = F.regexp_replace(F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN)), r"\s+", "_")
    said = turns.select(F.col(dialogue).alias("_dialogue"), F.col(order).isNull().alias("late"),
                        F.col(order).alias("number"), name.alias("speaker"), _plain(F.col(text)).alias("content"))
    said = in_parts(said.distinct(), "_dialogue", turns_per_part)
    turn = F.struct("late", "number", "speaker", "content")
    parts = said.groupBy("_dialogue", "part").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    people = said.select(F.col("_dialogue").alias("_of"), F.col("speaker").alias("perspective")).where(
        ~F.col("perspective").isin(SYSTEM, UNKNOWN)).distinct()
    return (parts.join(people, F.col("_dialogue").eqNullSafe(F.col("_of")))
            .withColumn("_text", render(F.col("_turns"), F.col("perspective")))
            .select(F.col("_dialogue").alias(dialogue), "part", "perspective", F.size("_turns").alias("turns"),
                    "_text.text", "_text.mask"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, from the perspective of each speaker."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
