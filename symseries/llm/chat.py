"""Renders logged conversations as training text, each of them once.

A log often holds a conversation again after every turn, so short ones are
the beginnings of longer ones.  Every turn gets the hash of all turns up to it,
as a running sum of hashes that depend on a turn's place, role and text.  A
conversation whose last hash is found inside a longer one is left out, and of
equal ones the smallest id stays.

Turns are compared by hashes of their texts.  The texts themselves are only
joined to the conversations that stay, and to turns that share a number and
a role, which are ordered by them.

Running sums and texts are made in parts of ``PART`` turns, so that one
conversation may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from symseries.llm.columns import read_table, stored
from symseries.operators.ordered import row_positions, running_sum

#: Turns in one part of a rendered conversation.
PART = 1000
PREFIX = ["pos", "prefix1", "prefix2"]
#: What tells the turns of a conversation apart.
TURN = ["conv_id", "turn", "role", "text1", "text2"]


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text1, text2, pos, prefix1, prefix2`` of distinct turns; ``pos`` counts from 0."""
    distinct = stored(turns.select(*TURN).distinct(), "distinct_turns")
    # Written, so that the few shared places are sent to the texts and not the texts to them.
    shared = stored(distinct.groupBy(*TURN[:3]).count().where("count > 1"), "shared_places").select(*TURN[:3])
    order = F.row_number().over(Window.partitionBy(*TURN[:3]).orderBy("text"))
    among = turns.join(shared, TURN[:3], "left_semi").dropDuplicates(TURN).select(*TURN, order.alias("among"))
    placed = row_positions(distinct.join(among, TURN, "left"), ["conv_id"], ["turn", "role", "among"], F.floor(F.col("turn") / PART)).drop("among")
    for name, seed in (("prefix1", 1), ("prefix2", 2)):
        placed = placed.withColumn(name, F.xxhash64(F.lit(seed), "pos", "role", "text1", "text2").cast("decimal(20,0)"))
        placed = running_sum(placed, ["conv_id"], ["pos"], name, F.floor(F.col("pos") / PART), "total").drop(name).withColumnRenamed("total", name)
    return placed


def maximal(hashed: DataFrame) -> DataFrame:
    """The ids of conversations that aren't the beginning of another one."""
    last = hashed.groupBy("conv_id").agg(F.max("pos").alias("last_pos"))
    marked = hashed.select("conv_id", *PREFIX).join(last, "conv_id")
    whole = marked.where("pos = last_pos").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))
    inside = marked.where("pos < last_pos").select(*PREFIX).distinct()
    return whole.join(inside, PREFIX, "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, part, n_turns, text`` of every conversation that isn't the beginning of another one.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    A conversation of more than ``PART`` turns has several parts, from 0, whose
    texts follow each other.  Repeated rows count once, and different rows with
    the same turn number are ordered by role and text.  Null turns come first, a
    null role is ``unknown`` and a null text is empty.  Rows without a
    ``conv_id`` belong to no conversation and are left out.  The marks around
    turns are broken up where they occur in a text.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"text1": F.xxhash64(F.lit(1), "text"), "text2": F.xxhash64(F.lit(2), "text")})
    hashed = stored(prefix_hashes(rows), "turns")
    places = hashed.join(maximal(hashed), "conv_id").select(*TURN, "pos", F.floor(F.col("pos") / PART).cast("int").alias("part"))
    kept = rows.dropDuplicates(TURN).join(places, TURN)
    said = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), F.replace("text", F.lit("<|im_"), F.lit("<| im_")), F.lit("<|im_end|>\n"))
    return (kept.select("conv_id", "part", F.struct("pos", said.alias("said")).alias("turn")).repartition("conv_id", "part")
            .groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", "part", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.said", "").alias("text")))


def conversation_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every conversation in the log that no longer one continues."""
    return render_conversations(read_table(spark, tables_dir, "conversations"))
