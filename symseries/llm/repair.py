"""Repairs the structure of logged conversations with the fewest changes, and says what was wrong.

A sound conversation has an optional system turn and then pairs of user and
assistant: its roles spell ``(s?(ua)+)?``.  The roles of the turns are aligned to
every length of that string that could be reached at no higher cost (Wagner and
Fischer), within the band that the cheapest repair so far leaves (Ukkonen).
Equally cheap repairs are compared by their audits, one letter an edit:

* ``K`` keep, free;
* ``R`` make it a user's or an assistant's turn, 1;
* ``D`` delete, 2; blank and repeated turns must go;
* ``I`` insert an empty turn, 5.

A cut-off turn that isn't deleted costs 5 more.

A long conversation is aligned in runs of ``RUN`` turns, for each state in which the
sentence of roles can enter and leave a run.  The cheapest chain of runs is the cheapest repair: within a run,
inserted turns come before a turn of the run, so no audit of a run is the beginning of another one,
and the order of whole audits follows from the order within runs.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from symseries.llm.columns import read_table, stored
from symseries.llm.ordering import in_order

#: Turns that are aligned at once, and turns whose letters one group collects.
RUN, PART = 16, 4096
#: Characters that count as white space.
SPACES = " \t\n\x0b\x0c\r"

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: What may follow each last role; the empty one stands for the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}


def targets(state: str, length: int) -> list[str]:
    """The strings of ``length`` roles that may follow ``state``."""
    if not length:
        return [""]
    return [(first + ("ua" if first != "u" else "au") * length)[:length] for first in NEXT[state]]


def align(turns: str, target: str, limit: int, last: bool) -> tuple[int, str] | None:
    """The cheapest way from the roles ``turns`` to ``target``, unless it costs more than ``limit``: cost and audit.

    A capital is the role of a cut-off turn, and ``-`` is a turn that must go.
    Only the last run may end with inserted turns.
    """
    n, m, never = len(turns), len(target), limit + 1
    # rest[i][j]: cost of turning turns[i:] into target[j:], where a way within the limit can pass
    rest = [[never] * (m + 2) for _ in range(n + 2)]
    deleted, inserted = limit // DELETE, limit // INSERT
    for i in range(n, -1, -1):
        here, after = rest[i], rest[i + 1]
        for j in range(min(m, i + inserted, m - n + i + deleted), max(0, i - deleted, m - n + i - inserted) - 1, -1):
            if i == n and j == m:
                here[j] = 0
                continue
            best = never
            if j < m and target[j] != "s" and (i < n or last):
                best = here[j + 1] + INSERT
            if i < n:
                best = min(best, after[j] + DELETE)
                if j < m and (price := change(turns[i], target[j])) is not None:
                    best = min(best, after[j + 1] + price)
            here[j] = min(best, never)
    if rest[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        left = rest[i][j]
        if i < n and rest[i + 1][j] + DELETE == left:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and (i < n or last) and rest[i][j + 1] + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return rest[0][0], "".join(audit)


def change(turn: str, role: str) -> int | None:
    """Cost of having ``turn`` as a turn of ``role``, or None if that can't be."""
    if turn == "-" or (turn.lower() != role and role == "s"):
        return None
    return (KEEP if turn.lower() == role else REROLE) + (CUT_OFF if turn.isupper() else 0)


@lru_cache(maxsize=1 << 16)
def best_ways(turns: str, state: str, last: bool) -> dict[str, tuple[int, str]]:
    """For each state that a run can leave: cost and audit of the best way there from ``state``."""
    alive, found = len(turns) - turns.count("-"), {}
    least = {length: DELETE * (len(turns) - min(alive, length)) + INSERT * max(0, length - alive) for length in range(len(turns) * 2 + 4)}
    for length in sorted(least, key=least.__getitem__):
        for target in targets(state, length):
            end = target[-1:] or state
            if last and end not in ("", "a"):
                continue
            known = found.get(end)
            # Without a way yet, the dearest one to this length is the limit.
            limit = known[0] if known else DELETE * len(turns) + INSERT * length
            if least[length] <= limit and (way := align(turns, target, limit, last)) is not None:
                found[end] = min(way, known or way)
    return found


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the best repair; of equally cheap ones, the audit that sorts first."""
    runs = [turns[i : i + RUN] for i in range(0, len(turns), RUN)]
    onward, chosen = {"": (0, 0), "a": (0, 0)}, []  # cost from each state to the end, and its audit's place among those of all states
    for k in reversed(range(len(runs))):
        best = {}
        for state in NEXT if k else [""]:
            ways = [(cost + onward[end][0], audit, onward[end][1], end)
                    for end, (cost, audit) in best_ways(runs[k], state, k == len(runs) - 1).items() if end in onward]
            if ways:
                best[state] = min(ways)
        order = sorted({way[1:3] for way in best.values()})
        onward = {state: (way[0], order.index(way[1:3])) for state, way in best.items()}
        chosen.append({state: (way[1], way[3]) for state, way in best.items()})
    audits, state = [], ""
    for ways in reversed(chosen):
        audit, state = ways[state]
        audits.append(audit)
    return onward[""][0], "".join(audits)


def repaired(initials: str, faults: str) -> tuple:
    """Illegal neighbours, cost, audit, and of each repaired turn its source (null: inserted) and new role (null: as it was)."""
    turns = "".join("-" if f in "bd" else i.upper() if f == "t" else i for i, f in zip(initials, faults))
    cost, audit = cheapest_repair(turns)
    sources, roles, at, role = [], [], 0, ""
    for edit in audit:
        if edit in "IR":
            role = "a" if role == "u" else "u"
        elif edit == "K":
            role = initials[at]
        if edit != "D":
            sources.append(None if edit == "I" else at)
            roles.append(None if edit == "K" else ROLES[role])
        at += edit != "I"
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return illegal, cost, audit, sources, roles


def find_faults(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, row, at, initial, fault`` of stored ``rows``; ``at`` ascends in each conversation.

    The fault is ``b`` (blank), ``d`` (an earlier turn has the role and text), ``t`` (cut off) or ``.`` (none).
    """
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    narrow = rows.select(
        "conv_id", "turn", "row", F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x").alias("initial"),
        F.when(end == "", "b").when(end.isin(".", "!", "?"), ".").otherwise("t").alias("fault"),
        F.xxhash64("role", "text").alias("said"), F.xxhash64(F.lit(1), "text", "role").alias("said_too"))
    placed = in_order(narrow, ["conv_id", "turn", "said", "row"], "turns-in-order")
    first = placed.groupBy("conv_id", "said", "said_too").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    return placed.join(first, "at", "left").select("conv_id", "turn", "row", "at", "initial", fault.alias("fault"))


def find_repairs(faults: DataFrame) -> DataFrame:
    """Per conversation: ``gaps``, the number of each fault, ``illegal, cost, audit``, and ``turns`` with their source rows and new roles."""

    @F.pandas_udf("illegal long, cost long, audit string, sources array<int>, roles array<string>")
    def run(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([repaired(*pair) for pair in zip(initials, faults)], columns=["illegal", "cost", "audit", "sources", "roles"])

    parts = (faults.groupBy("conv_id", F.expr(f"at div {PART}").alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("at", "initial", "fault", "row"))).alias("t"))
             .select("conv_id", F.struct("part", F.array_join("t.initial", "").alias("initials"), F.array_join("t.fault", "").alias("faults"),
                                         F.col("t.row").alias("rows")).alias("p")))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("p")).alias("p")).select(
        "conv_id", F.array_join("p.initials", "").alias("initials"), F.array_join("p.faults", "").alias("faults"), F.flatten("p.rows").alias("rows"))
    numbers = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == letter).alias(name) for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))])
    found = whole.withColumn("r", run("initials", "faults")).join(numbers, "conv_id")
    turns = F.transform(F.arrays_zip("r.sources", "r.roles"), lambda t: F.struct(F.get("rows", t["sources"]).alias("row"), t["roles"].alias("role")))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "r.illegal", "r.cost", "r.audit", turns.alias("turns"))


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of all repaired conversations, turns counted from 0."""
    edits = repairs.select("conv_id", F.posexplode("turns").alias("turn", "edit")).select("conv_id", "turn", "edit.row", F.col("edit.role").alias("new_role"))
    kept = edits.where("row IS NOT NULL").join(rows.select("row", "role", "text"), "row")
    return kept.select("conv_id", "turn", F.coalesce("new_role", "role").alias("role"), "text").union(
        edits.where("row IS NULL").select("conv_id", "turn", F.col("new_role").alias("role"), F.lit("").alias("text")))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report (see ``find_repairs``, without its turns) and the repaired turns of ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by number, nulls first; those with the same number take any fixed order.
    A null role or text is one space.  Rows without a ``conv_id`` are left out, and other columns
    are ignored, whatever their names.  A conversation's letters and source rows (about 10 bytes a turn) must fit in a row.
    """
    rows = stored(turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
        F.monotonically_increasing_id().alias("row")), "turns")
    repairs = stored(find_repairs(find_faults(rows)), "repairs")
    return repairs.drop("turns"), repaired_turns(rows, repairs)


def repair_report(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``, a row a conversation.

    The digest is that of the repaired ``role:text`` lines; it needs each
    repaired conversation as one text, which may have 2 GB.  Conversations
    in ``known`` (``conv_id``) without any turn left get zeros, an empty audit and an empty text's digest.
    """
    report, fixed = repair_conversations(turns)
    line = F.struct("turn", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = fixed.groupBy("conv_id").agg(F.sha2(F.array_join(F.array_sort(F.collect_list(line))["line"], "\n"), 256).alias("repaired_sha256"))
    found = report.join(digests, "conv_id", "left")
    if known is not None:
        found = known.where("conv_id IS NOT NULL").select("conv_id").distinct().join(found, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def conversation_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is wrong with every logged conversation, and its cheapest repair."""
    return repair_report(read_table(spark, tables_dir, "conversations"))
