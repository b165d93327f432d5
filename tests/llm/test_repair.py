"""Repairs against a search of all edits; all conversations are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from symseries.llm import repair
from symseries.llm.repair import cheapest_repair, repair_conversations, repair_report

SOUND = re.compile("(s?(ua)+)?")


def searched(turns):
    """The cheapest repair by Dijkstra's search over edits, and of equally cheap ones the first audit."""
    queue = [(0, "", 0, "")]  # cost, audit, turns done, last role
    while queue:
        cost, audit, at, role = heapq.heappop(queue)
        if at == len(turns) and role in ("", "a"):
            return cost, audit
        if audit.count("I") > 3:
            continue
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[role]
        for new in following.replace("s", ""):
            heapq.heappush(queue, (cost + 5, audit + "I", at, new))
        if at == len(turns):
            continue
        turn = turns[at]
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, role))
        if turn == "-":
            continue
        more = 5 if turn.isupper() else 0
        if turn.lower() in following:
            heapq.heappush(queue, (cost + more, audit + "K", at + 1, turn.lower()))
        for new in following.replace("s", ""):
            if new != turn.lower():
                heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, new))


@pytest.mark.parametrize("run", [16, 2, 3])
def test_short_conversations_against_a_search(monkeypatch, run):
    monkeypatch.setattr(repair, "RUN", run)
    repair.best_ways.cache_clear()
    for n in range(5):
        for turns in map("".join, itertools.product("suaxUA-", repeat=n)):
            assert cheapest_repair(turns) == searched(turns), turns
    repair.best_ways.cache_clear()


def test_runs_do_not_change_the_repair(monkeypatch):
    rng = random.Random(1)
    several = ["".join(rng.choices("suaxSUA-", weights=[1, 8, 8, 1, 1, 2, 2, 3], k=rng.randint(5, 40))) for _ in range(60)]
    found = []
    for run in (100, 16, 5):
        monkeypatch.setattr(repair, "RUN", run)
        repair.best_ways.cache_clear()
        found.append([cheapest_repair(t) for t in several])
    repair.best_ways.cache_clear()
    assert found[0] == found[1] == found[2]


def plain(turns):
    """The report of one conversation from its rows in order."""
    seen, codes, counts = set(), "", dict.fromkeys("bdt.", 0)
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "b" if not end else "d" if (role, text) in seen else "." if end in ".!?" else "t"
        seen.add((role, text))
        counts[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes += "-" if fault in "bd" else letter.upper() if fault == "t" else letter
    initials = [r[:1] for r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = searched(codes)
    fixed, rest = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit in "IR":
            role = "assistant" if fixed and fixed[-1].startswith("u") else "user"
        if edit != "D":
            fixed.append(f"{role}:{text}")
    assert SOUND.fullmatch("".join(line[0] for line in fixed))
    return counts["b"], counts["d"], counts["t"], illegal, cost, audit, hashlib.sha256("\n".join(fixed).encode()).hexdigest()


def test_report_against_plain_python(spark, monkeypatch):
    monkeypatch.setattr(repair, "PART", 2)
    rng = random.Random(2)
    rows, wanted = [], {}
    for conv in range(80):
        turns = [(rng.choice(["system", "user", "user", "assistant", "assistant", " "]), rng.choice(["Hi.", "Yes!", "cut off", "", " \t", "Ünd?\n"])) for _ in range(rng.randint(1, 7))]
        numbers = sorted(rng.sample(range(20), len(turns)))
        rows += [(conv, n, *t, "x", 1) for n, t in zip(numbers, turns)]
        wanted[conv] = (conv, numbers[-1] - numbers[0] + 1 - len(numbers), *plain(turns))
    rows += [(90, None, None, None, "x", 1), (None, 1, "user", "Hi.", "x", 1), (91, 5, "user", "Hi.", "x", 1), (91, 5, "user", "Hi.", "x", 1)]
    wanted[90], wanted[91] = (90, 0, *plain([(" ", " ")])), (91, 0, *plain([("user", "Hi.")] * 2))
    wanted[99] = (99, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, row string, at int").repartition(4)
    known = spark.createDataFrame([(c,) for c in [*wanted, None]], "conv_id long")
    assert {r.conv_id: tuple(r) for r in repair_report(df, known).collect()} == wanted


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_000) if i % 100]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    report, turns = repair_conversations(df)
    assert report.first().cost > 0 and turns.count() % 2 == 0
    assert repair_report(df.limit(0)).count() == 0
