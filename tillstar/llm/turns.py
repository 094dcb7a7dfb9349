"""Repair the turn structure of conversations with the cheapest edits.

A conversation should hold an optional system turn and then pairs of a user and an
assistant turn.  Rows are kept, given another role or deleted, and turns without
text are inserted, at the least total cost.

Each conversation streams through one task from its last turn to its first.  What
the turns behind a row will cost depends only on which role is due there, so the
state carried from row to row, and from one Arrow batch to the next, is four costs.
Each row leaves one byte that holds the best edit for each of the four cases; once
the first turn is reached, these bytes are followed back to the last.  Rows of a
conversation that is still open are written to a temporary file of the task when
they exceed ``open_bytes``, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one open conversation that a task holds in memory, and rows or text in one batch of results.
OPEN_BYTES = 32 << 20
BATCH_ROWS, BATCH_CHARS = 5_000, 4 << 20

# Costs of edits, and of keeping a truncated row.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What may follow: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
KEEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
EDITS = "DIKR"  # in the order in which equally cheap edits are chosen

FAULTS = ("blank", "duplicate", "truncated")
LEGAL_PAIRS = ("su", "ua", "au")

_BLANK = r"\A[ \t-\r]*\z"
_WHOLE = r"[.!?][ \t-\r]*\z"

ROWS = "place long, turn long, role string, given_role string, text string, edit string, fault string"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _schema(batch: pa.RecordBatch, columns: str) -> pa.Schema:
    """Arrow types of ``columns`` behind the batch's own conv_id."""
    kinds = {"long": pa.int64(), "string": pa.string()}
    named = [c.split() for c in columns.split(", ")]
    return pa.schema([batch.schema.field("conv_id"), *(pa.field(n, kinds[t]) for n, t in named)])


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _with_inserts(direct: list[tuple[int, int]]) -> tuple[tuple[int, ...], int]:
    """For each state the least cost and its edit, when turns may also be inserted first."""
    costs = [c for c, _ in direct]
    for _ in range(3):  # no cheapest repair inserts more than two turns in a row
        costs = [min(c, INSERT + costs[DUE[q][1]]) for q, c in enumerate(costs)]
    best = 0
    for q, (cost, edit) in enumerate(direct):
        insert = INSERT + costs[DUE[q][1]] == costs[q]
        best |= (min(edit, 1) if insert and cost == costs[q] else 1 if insert else edit) << 2 * q
    return tuple(costs), best


class Repair:
    """The four costs of the turns read so far, last turn first."""

    _steps: dict = {}

    def __init__(self):
        never = 1 << 40
        self.costs, self.tail = _with_inserts([(0, 0), (never, 0), (never, 0), (0, 0)])

    def row(self, initial: str, fault: str | None) -> int:
        """Take up the row before; return the best edit for each state, two bits each."""
        least = min(self.costs)
        key = (tuple(c - least for c in self.costs), initial if initial in ("s", "u", "a") else "", fault)
        if key not in self._steps:
            self._steps[key] = self._step(*key)
        costs, best = self._steps[key]
        self.costs = tuple(c + least for c in costs)
        return best

    @staticmethod
    def _step(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
        direct = []
        extra = TRUNCATED if fault == "truncated" else 0
        for q in range(4):
            options = [(DELETE + after[q], EDITS.index("D"))]
            if fault not in ("blank", "duplicate"):
                options.append((REROLE + extra + after[DUE[q][1]], EDITS.index("R")))
                if (q, initial) in KEEPS:
                    options.append((extra + after[KEEPS[q, initial]], EDITS.index("K")))
            direct.append(min(options))
        return _with_inserts(direct)


class _OpenConversation:
    """Rows of one conversation, last turn first, with their best edits."""

    def __init__(self, conv_id, open_bytes: int):
        self.conv_id, self.open_bytes, self.repair = conv_id, open_bytes, Repair()
        self.blocks: list = []
        self.bytes, self.file = 0, None

    def add(self, rows: pa.RecordBatch) -> None:
        step = self.repair.row
        best = bytes(step(i, f) for i, f in zip(rows.column("initial").to_pylist(), rows.column("fault").to_pylist()))
        self.blocks.append((rows, best))
        self.bytes += rows.nbytes
        if self.bytes > self.open_bytes:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for i, (rows, best) in enumerate(self.blocks):
            if isinstance(rows, pa.RecordBatch):
                start, data = self.file.tell(), rows.serialize()
                self.file.write(data)
                self.file.write(best)
                self.blocks[i] = ((start, data.size, len(best), rows.schema), None)
        self.bytes = 0

    def _read(self) -> Iterator[tuple[pa.RecordBatch, bytes]]:
        for rows, best in reversed(self.blocks):
            if best is None:
                start, size, n, schema = rows
                self.file.seek(start)
                rows = pa.ipc.read_record_batch(pa.py_buffer(self.file.read(size)), schema)
                best = self.file.read(n)
            yield rows, best

    def edited(self) -> Iterator[tuple]:
        """The rows in order of their turns, each with its edit, and inserted turns between them."""
        state, place = START, 0

        def inserted():
            nonlocal state, place
            role, state = DUE[state]
            place += 1
            return self.conv_id, place - 1, None, role, None, "", "I", None

        for rows, best in self._read():
            columns = [rows.column(c).to_pylist()[::-1] for c in ("turn", "role", "text", "fault", "initial")]
            for b, turn, role, text, fault, initial in zip(best[::-1], *columns):
                while (edit := EDITS[b >> 2 * state & 3]) == "I":
                    yield inserted()
                given = role
                if edit == "R":
                    role, state = DUE[state]
                elif edit == "K":
                    state = KEEPS[state, initial]
                yield self.conv_id, place, turn, role, given, text, edit, fault
                place += 1
        while state in (SYSTEM, USER):
            yield inserted()
        if self.file:
            self.file.close()


def _conversations(batches: Iterator[pa.RecordBatch], open_bytes: int) -> Iterator[_OpenConversation]:
    """Conversations as they are complete; one may span many batches."""
    current = None
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        cuts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]] + [len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            if current is None or current.conv_id != ids[a]:
                if current:
                    yield current
                current = _OpenConversation(ids[a], open_bytes)
            current.add(batch.slice(a, b - a))
    if current:
        yield current


def _edits(open_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema, waiting, chars = _schema(first, ROWS), [], 0
        for conversation in _conversations(chain([first], batches), open_bytes):
            for row in conversation.edited():
                waiting.append(row)
                chars += len(row[5])
                if len(waiting) >= BATCH_ROWS or chars >= BATCH_CHARS:
                    yield _record_batch(waiting, schema)
                    waiting, chars = [], 0
        if waiting:
            yield _record_batch(waiting, schema)

    return run


def repair_turns(rows: DataFrame, open_bytes: int = OPEN_BYTES) -> DataFrame:
    """Every turn with the edit that the cheapest repair of its conversation makes.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Returns per conversation, numbered by ``place`` in the order of its turns (null
    turns first, equal ones by role and text): the row as given, with ``edit`` K if
    kept, R if ``role`` was changed from ``given_role``, D if the row is to go; and
    inserted turns, with edit I, no ``turn`` and no text.  Rows with edit D left out,
    what remains is the repaired conversation.

    ``fault`` is the row's first fault: ``blank`` (no text), ``duplicate`` (role and
    text were seen earlier in the conversation) or ``truncated`` (does not end in
    ``.``, ``!`` or ``?``).  The first two are always deleted.  Of equally cheap
    repairs, the one whose edits come first in the alphabet counts.  A null text is
    blank, a null role fits nowhere, rows without a conv_id form one conversation,
    and an empty table gives an empty result.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    told = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    told = told.repartition("conv_id")
    # Rows already lie with their conversation, so this window sorts but does not shuffle.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(F.col("text").rlike(_BLANK), "blank")
        .when(F.col("seen") > 1, "duplicate")
        .when(~F.col("text").rlike(_WHOLE), "truncated")
    )
    ready = told.withColumn("seen", seen).select("*", fault.alias("fault"), F.substring("role", 1, 1).alias("initial"))
    # Of rows that are equal in all columns, the one that counts as seen first comes first.
    last_first = [F.desc("conv_id"), F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("seen")]
    return ready.sortWithinPartitions(*last_first).drop("seen").mapInArrow(_edits(open_bytes), f"conv_id {kind}, {ROWS}")


class _Summary:
    def __init__(self, conv_id):
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, dict.fromkeys(FAULTS, 0), 0, 0
        self.first = self.last = self.initial = None
        self.turns, self.edits, self.digest, self.kept = 0, [], hashlib.sha256(), 0

    def add(self, turn, role, given, text, edit, fault):
        self.edits.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            self.digest.update(("\n" * (self.kept > 0) + f"{role}:{text}").encode())
            self.kept += 1
            self.cost += TRUNCATED * (fault == "truncated")
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.initial is not None:
            self.illegal += self.initial + given[:1] not in LEGAL_PAIRS
        self.initial = given[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self):
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        audit = "".join(self.edits)
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, audit, self.digest.hexdigest())


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up each conversation's edited rows as they stream by, in order."""
    current, out, schema = None, [], None
    for batch in batches:
        schema = schema or _schema(batch, REPORT)
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "place", "turn", "role", "given_role", "text", "edit", "fault"))
        for conv_id, place, *row in zip(*columns):
            if place == 0:
                if current:
                    out.append(current.row())
                current = _Summary(conv_id)
            current.add(*row)
        if len(out) >= BATCH_ROWS:
            yield _record_batch(out, schema)
            out = []
    if current:
        yield _record_batch([*out, current.row()], schema)


def repair_report(rows: DataFrame, conversations: DataFrame, open_bytes: int = OPEN_BYTES) -> DataFrame:
    """One row for each conversation: its faults, the cost and edits of its repair, and a digest of the result.

    ``conversations`` lists the ``conv_id`` values to report on; one without any rows
    has zeros, no edits and the digest of an empty text.  ``gaps`` counts missing turn
    numbers and ``illegal`` neighbours whose roles do not follow each other, both in
    the rows as given.  ``audit`` holds the edits in order.
    """
    edited = repair_turns(rows, open_bytes)
    kind = rows.schema["conv_id"].dataType.simpleString()
    # The edited rows of a conversation lie together and in order, so this pass needs no shuffle.
    found = edited.mapInArrow(_report, f"conv_id {kind}, {REPORT}").withColumnRenamed("conv_id", "found_id")
    listed = conversations.select("conv_id").distinct()
    joined = listed.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.select("conv_id", *(F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in found.columns[1:]))
