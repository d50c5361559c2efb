"""Chat logs reduced to whole conversations and rendered for training.

A chat service often logs a conversation anew after every turn, so the log
holds many snapshots that are the beginning of a longer one.  Every turn gets
the hash of all turns up to it.  A conversation whose last hash is an earlier
hash of another one is such a snapshot and is left out; of equal conversations
the one with the smallest id stays.

Prefix hashes are sums of hashes of (turn, role, text).  Sums can be formed in
parts, so a very long conversation is summed in segments side by side.  The
texts move once, into their segments; all else that moves is narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: So many turns of one conversation, as a power of two, are summed and rendered together.
SEGMENT_BITS = 9
#: Three sums of 40-bit hashes tell prefixes apart and leave room for 8 million turns.
HASH_SEEDS = (11, 23, 47)
HASH_RANGE = 2 ** 40

SUMS = ["turns_so_far", *(f"sum_{k}" for k in range(len(HASH_SEEDS)))]
#: A conversation is known by two columns without NULLs, so that joins keep rows where they lie.
CONVERSATION = ["unnamed", "conv"]
SEGMENT = [*CONVERSATION, "part"]


def gather_segments(conversations: DataFrame) -> DataFrame:
    """One row per segment with its turns in order; repeated rows count once."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    said = F.struct(turn.alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conv = F.col("conv_id").cast("long")
    # a turn without an id is known by what it says, so such turns don't meet in one row
    rows = conversations.select(conv.isNull().alias("unnamed"), F.coalesce(conv, F.xxhash64("turn", "role", "text")).alias("conv"),
                                F.shiftright(F.greatest(turn, F.lit(0)), SEGMENT_BITS).alias("part"), said.alias("said"))
    return rows.groupBy(*SEGMENT).agg(F.sort_array(F.collect_set("said")).alias("turns"))


def hash_turns(segments: DataFrame) -> DataFrame:
    """Every turn as the values that prefix hashes are summed from."""
    hashes = (F.pmod(F.xxhash64(F.lit(seed), "turn", "role", "text"), F.lit(HASH_RANGE)) for seed in HASH_SEEDS)
    values = zip(SUMS, (F.lit(1).cast("long"), *hashes), strict=True)
    return segments.select(*SEGMENT, F.inline("turns")).select(*SEGMENT, "turn", *(v.alias(name) for name, v in values))


def segment_sums(hashed: DataFrame) -> DataFrame:
    """For every segment the sums before it and those of its whole conversation."""
    whole = Window.partitionBy(*CONVERSATION)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.groupBy(*SEGMENT).agg(*(F.sum(v).alias(v) for v in SUMS)).select(
        *SEGMENT, *(F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_before") for v in SUMS),
        *(F.sum(v).over(whole).alias(f"{v}_in_all") for v in SUMS))


def maximal_conversations(segments: DataFrame) -> DataFrame:
    """The conversations that are no beginning of another, with their parts and number of turns."""
    hashed = hash_turns(segments)
    sums = segment_sums(hashed)
    whole = sums.groupBy(*CONVERSATION).agg(*(F.max(f"{v}_in_all").alias(v) for v in SUMS), F.collect_list("part").alias("parts"))
    # equal conversations are one; the smallest id stands for them
    kept = whole.groupBy(*SUMS).agg(F.min(F.struct(*CONVERSATION, "parts")).alias("first"), F.count(F.lit(1)).alias("copies"))
    here = Window.partitionBy(*SEGMENT).orderBy("turn")  # turns with the same number go together
    prefixes = hashed.select(*SEGMENT, *(F.sum(v).over(here).alias(v) for v in SUMS)).join(sums, SEGMENT).select(
        "turns_so_far_in_all", *((F.col(v) + F.col(f"{v}_before")).alias(v) for v in SUMS))
    earlier = prefixes.where("turns_so_far < turns_so_far_in_all").select(*SUMS).distinct()
    return kept.join(earlier, SUMS, "left_anti").select("first.*", F.col("turns_so_far").alias("n_turns"), "copies")


def without_marks(said: Column) -> Column:
    """The text with spaces inside each mark of a turn, so that it can't end a turn or open one."""
    return F.regexp_replace(said, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def chat_markup(role: Column, text: Column) -> Column:
    """One turn between start and end marks, the role on the first line.

    Marks within the role or the text are broken up, and line ends in the role
    become spaces, so a message can't pass for a turn of somebody else.
    """
    name = F.regexp_replace(without_marks(role), r"[\r\n]+", " ")
    return F.concat(F.lit("<|im_start|>"), name, F.lit("\n"), without_marks(text), F.lit("<|im_end|>\n"))


def format_conversations(conversations: DataFrame, markup=chat_markup) -> DataFrame:
    """Render every maximal conversation.

    Returns conv_id, part, n_turns, copies and text.  A conversation of up to
    512 turn numbers is one row with part 0; a longer one is several, whose
    texts in the order of part make up the whole.  NULL roles and texts count
    as empty, a turn without a number comes first, a turn without a conv_id is
    a conversation of its own, and repeated rows count once.
    """
    segments = gather_segments(conversations)
    kept = maximal_conversations(segments).withColumn("part", F.explode("parts"))
    said = F.transform("turns", lambda turn: markup(turn["role"], turn["text"]))
    return segments.join(kept, SEGMENT).select(
        F.when(~F.col("unnamed"), F.col("conv")).alias("conv_id"), F.col("part").cast("int").alias("part"),
        "n_turns", "copies", F.array_join(said, "").alias("text"))


def chat_report(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus's whole conversations as training text."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
