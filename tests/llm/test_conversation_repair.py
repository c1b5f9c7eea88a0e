"""Repairs of small made-up chats equal a search over all edit sequences."""

import hashlib
import random
import re
from itertools import count

from pyspark.sql import functions as F

from tablewright.llm import conversation_repair as repair

CHAT = "conv_id long, turn long, role string, text string"


def searched(turns):
    """(cost, audit, repaired lines) by trying edits in order of cost, without the operator's nodes."""
    seen, marks = set(), []
    for role, text in turns:
        last = text.strip(repair.SPACES)[-1:]
        marks.append("gone" if not last or (role, text) in seen else "cut" if last not in ".!?" else "")
        seen.add((role, text))
    for limit in count():
        found, stack = [], [(0, 0, "", [])]
        while stack:
            at, cost, audit, lines = stack.pop()
            if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)) and cost == limit:
                found.append((audit, lines))
            options = [(at, 3, "I", [(role, "")]) for role in ("user", "assistant")]
            if at < len(turns):
                role, text = turns[at]
                options.append((at + 1, 4, "D", []))
                if marks[at] != "gone":
                    cut = 3 * (marks[at] == "cut")
                    options += [(at + 1, cut, "K", [(role, text)]), *[(at + 1, 3 + cut, "R", [(r, text)]) for r in ("user", "assistant")]]
            stack += [(a, cost + c, audit + e, lines + line) for a, c, e, line in options if cost + c <= limit]
        if found:
            return (limit, *min(found))


def ordered(turns):
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", t[2] or " "))


def test_repairs_equal_a_search(spark):
    # Made-up chats with every fault.
    draw = random.Random(4)
    texts = ["Yes.", "No!", "Why", " \t", "", None, "So? "]
    chats = {i: [(draw.choice([None, 1, 2, 3, 5, 5]), draw.choice(["system", "user", "assistant", "tool", "", None, "user", "assistant"]), draw.choice(texts))
                 for _ in range(draw.randrange(1, 5))] for i in range(120)}
    chats[None] = [(1, "user", "Hi."), (2, "assistant", "Hello.")]
    rows = [(i, *turn) for i, turns in chats.items() for turn in turns]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, CHAT).withColumn("place", F.lit("x")).withColumn("audit", F.lit(1))
    found = {r.conv_id: r for r in repair.repair_report(table, table.select("conv_id").union(spark.range(500, 501))).collect()}
    assert len(found) == len(chats) + 1
    assert (found[500].cost, found[500].audit, found[500].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())
    for i, turns in chats.items():
        turns = [(" " if role is None else role, " " if text is None else text) for _, role, text in ordered(turns)]
        cost, audit, lines = searched(turns)
        assert (found[i].cost, found[i].audit) == (cost, audit), turns
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        numbers = {turn for turn, _, _ in chats[i] if turn is not None}
        assert found[i].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [(a[0][:1] + b[0][:1]) for a, b in zip(turns, turns[1:])]
        assert found[i].illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_long_and_empty_conversations(spark):
    turns = [(7, n, "user" if n % 2 else "assistant", f"Turn {n}. " * (200_000 if n == 3 else 1)) for n in range(1, 5001)]
    table = spark.createDataFrame(turns, CHAT)
    row = repair.repair_report(table).first()
    assert (row.cost, row.audit, row.gaps, row.truncated) == (0, "K" * 5000, 0, 0)
    assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for _, _, r, t in turns).encode()).hexdigest()
    assert repair.repair_report(table.limit(0)).count() == 0
