"""Conversation repairs against every possible sequence of edits."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tillstar.llm import turns

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        last = text.strip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return out


def every_repair(rows, limit):
    """(cost, edits, repaired rows) of all edit sequences that cost at most ``limit``."""
    found, told = [], faults(rows)

    def go(i, cost, edits, out):
        if cost > limit:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
            found.append((cost, edits, out))
        for role in ("user", "assistant"):
            go(i, cost + 2, edits + "I", out + [(role, "")])
        if i < len(rows):
            role, text = rows[i]
            go(i + 1, cost + 3, edits + "D", out)
            if told[i] not in ("blank", "duplicate"):
                extra = told[i] == "truncated"
                go(i + 1, cost + extra, edits + "K", out + [(role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + extra + 2, edits + "R", out + [(new, text)])

    go(0, 0, "", [])
    return found


def expected(rows):
    """The report of one conversation, rows being (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    said = [r[1:] for r in rows]
    cost, edits, out = min(every_repair(said, 3 * len(said)))
    numbers = {t for t, _, _ in rows if t is not None}
    told = faults(said)
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(said, said[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, *(told.count(f) for f in turns.FAULTS), illegal, cost, edits, digest


def made_up_conversations(seed, count, longest):
    """Made-up turns with every kind of fault, odd roles, null values and equal turn numbers."""
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", "", " \t", None, "Why? ", "Ünïcode ok.", "Yes."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return {
        c: [(rng.choice([None, *range(6)]) if rng.random() < 0.3 else i, rng.choice(roles), rng.choice(texts)) for i in range(rng.randrange(longest + 1))]
        for c in range(count)
    }


@pytest.mark.parametrize("open_bytes", [turns.OPEN_BYTES, 1])
def test_report_matches_all_repairs(spark, open_bytes):
    """With one byte, every row goes through the temporary file."""
    made = made_up_conversations(1, 60, 4)
    rows = [(c, *r, 0) for c, rs in made.items() for r in rs]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    ids = spark.createDataFrame([(c,) for c in [*made, 3]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in turns.repair_report(df, ids, open_bytes).collect()}
    assert got == {c: expected(rs) for c, rs in made.items()}


def test_first_of_equal_rows_stays(spark):
    """A made-up conversation in which every turn was delivered twice."""
    rows = [(7, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(4) for _ in range(2)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = turns.repair_report(df, df).first()
    assert (got.audit, got.duplicate, got.cost) == ("KD" * 4, 4, 12)


def test_long_conversation_spans_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        rows = [(7, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3001)] + [(8, 0, "user", "Hi."), (None, 0, "user", "Hi.")]
        df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
        got = turns.repair_turns(df, 20_000).where("conv_id = 7").orderBy("place").collect()
        assert [r.turn for r in got] == [*range(3001), None] and [r.place for r in got] == [*range(3002)]
        assert "".join(r.edit for r in got) == "K" * 3001 + "I" and got[-1].role == "assistant"
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turns.repair_turns(df).count() == 0 and turns.repair_report(df, df).count() == 0
