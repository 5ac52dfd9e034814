"""Multi-party dialogues as training texts, once from each participant's view.

In a rotation one speaker is the assistant and all others are users with names.
Only what the assistant says is trained on, so each text comes with the spans of
those parts. A long view comes in chunks of whole messages that joined in order are
exactly the view, so no task ever holds a whole dialogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import read_table, saved

SYSTEM = "system"
NOBODY = "unknown"
# A chunk ends before the message that begins this many characters after the chunk.
CHUNK_CHARS = 1 << 17


def _chunked(messages: DataFrame, chunk_chars: int) -> DataFrame:
    """The different messages with their place `at` in the order of all, and the chunk of their dialogue.

    Messages are sorted across tasks, and the lengths that earlier tasks hold of a
    dialogue are added to those within the task.
    """
    placed = saved(messages.distinct().orderBy("dialogue", "said").withColumn("at", F.monotonically_increasing_id()), "messages")
    placed = placed.withColumn("task", F.shiftright("at", 33)).withColumn("size", (F.length("said.speaker") + F.length("said.text")).cast("bigint"))
    earlier = Window.partitionBy("dialogue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (placed.groupBy("dialogue", "task").agg(F.sum("size").alias("held"))
             .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).where("before > 0")
             .select(F.col("dialogue").alias("of"), F.col("task").alias("in"), "before"))
    within = Window.partitionBy("dialogue", "task").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum("size").over(within), F.lit(0))
    placed = placed.withColumn("begin", begin).join(tasks, [F.col("dialogue") == F.col("of"), F.col("task") == F.col("in")], "left")
    chunk = F.floor((F.col("begin") + F.coalesce("before", F.lit(0))) / chunk_chars)
    return placed.select("dialogue", chunk.alias("chunk"), "at", "said")


def rotate_perspectives(turns: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The whole dialogue from the view of each participant, in chunks.

    `turns` has conv_id, turn, role (the speaker) and text. Returns conv_id,
    participant, chunk (numbers rise with the text, and can skip some), n_turns (its
    messages), `text`, in the form `<|assistant|>\\n...<|end|>\\n` or
    `<|user:NAME|>\\n...<|end|>\\n`, and `trained`: start and end characters, within the
    chunk, of what the participant says, end marks included. A dialogue shorter than
    `chunk_chars` is one chunk, numbered 0. All views of a dialogue are cut between
    the same messages; a participant silent in a chunk has nothing trained there.

    System messages stand in every view at their turn and have none of their own: a
    dialogue of them alone gives no rows. A null speaker is the participant `unknown`;
    a null text is empty. Repeated rows count once; different texts of the same turn
    follow in the order of speaker and text, and messages without a turn come first. A
    message without a dialogue is one by itself. `<|` within a text or name is written
    `< |`, so that nothing said can pass for a mark. A task holds one chunk, or one
    message if that is longer.
    """
    clean = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    said = F.struct("turn", clean(F.coalesce("role", F.lit(NOBODY))).alias("speaker"), clean(F.coalesce("text", F.lit(""))).alias("text"))
    # A dialogue's name is never null, so that joins keep those without an id.
    alone = F.when(F.col("conv_id").isNull(), F.sha2(F.to_json(said).cast("binary"), 256)).otherwise("")
    messages = turns.select(F.struct(F.coalesce("conv_id", F.lit(0)).alias("id"), alone.alias("alone")).alias("dialogue"), said.alias("said"))
    messages = _chunked(messages, chunk_chars)

    people = messages.where(F.col("said.speaker") != SYSTEM).select("dialogue", F.col("said.speaker").alias("participant")).distinct()
    chunks = messages.groupBy("dialogue", "chunk").agg(F.sort_array(F.collect_list(F.struct("at", "said"))).alias("shown"))
    # Views are first listed without texts, then joined to their chunk alone.
    views = messages.select("dialogue", "chunk").distinct().join(people, "dialogue").join(chunks, ["dialogue", "chunk"])

    def mark(x):
        return (F.when(x["speaker"] == F.col("participant"), "<|assistant|>\n").when(x["speaker"] == SYSTEM, "<|system|>\n")
                .otherwise(F.concat(F.lit("<|user:"), x["speaker"], F.lit("|>\n"))))

    views = views.withColumn("shown", F.transform("shown.said", lambda x: F.struct(
        mark(x).alias("mark"), F.concat(x["text"], F.lit("<|end|>")).alias("body"), (x["speaker"] == F.col("participant")).alias("own"))))
    # Running lengths over the messages of one chunk, then the spans of the participant's own.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state, x):
        begin = state["at"] + F.length(x["mark"])
        end = begin + F.length(x["body"])
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(x["own"], F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("shown", lambda x: F.concat(x["mark"], x["body"], F.lit("\n"))), "")
    conv_id = F.when(F.col("dialogue.alone") == "", F.col("dialogue.id"))
    return views.select(conv_id.alias("conv_id"), "participant", "chunk", F.size("shown").alias("n_turns"), text.alias("text"),
                        F.aggregate("shown", start, add, lambda s: s["spans"]).alias("trained"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations from the view of each participant."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
