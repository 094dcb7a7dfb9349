"""Find personal data in whole texts: fixed patterns, and a trained character tagger.

The patterns find e-mail and IP addresses, card and phone numbers that are written
by the book.  The tagger, a bidirectional LSTM with CRF transitions, adds looser
spellings.  It reads overlapping windows around every digit and ``@``, for its
spans must hold one of them.  Those around an ``@`` are wide enough for the longest
name before it and the longest domain after it.  Each character takes its tag from
the window in which it stands farthest from an edge.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.tagger import Tagger, character_kinds
from tillstar.llm.words import text_slices

LABELS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")  # no way back into a run of digits, however long
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DOMAIN = re.compile(r"@\)?\s?[\w-]+((\.|\s\.\s)[\w-]+)+")  # with loose spacing
TRIGGER = re.compile(r"[0-9@]")

# Characters in a window for training.
WINDOW = 80

# What windows are set by, how far they reach before and after it, and their characters.
# A name has up to 64 characters and a domain up to 253; both are loosely spaced here.
REACHES = ((re.compile("[0-9]"), 20, 20, WINDOW), (re.compile("@"), 128, 320, 640))

# Characters that the tagger decodes at a time.
DECODED = 2048 * WINDOW

# Made-up training lines, and rounds over them.
EXAMPLES = 1500
EPOCHS = 10

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> list[Span]:
    """E-mail addresses, looked for only around each ``@``."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < at and (m := EMAIL.match(text, start)):
            found.append((start, m.end()))
            free = m.end()
        at = text.find("@", max(at + 1, free))
    return found


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each label by the fixed patterns, leftmost first and without overlaps."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    ips = [m.span() for m in IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
    cards = [m.span() for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    phones = [m.span() for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15] if "+" in text else []
    return {"email": _emails(text), "ip": ips, "card": cards, "phone": phones}


def made_up_lines(n: int, seed: int) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Training lines with invented personal data in many spellings, and numbers that are none."""
    rng = random.Random(seed)
    word = lambda a=2, b=9: "".join(rng.choice("abcdefghilmnoprstuvwz") for _ in range(rng.randint(a, b)))
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))

    def long_word():
        return rng.choice([lambda: word(10, 35), lambda: rng.choice(".-_").join(word() for _ in range(rng.randint(2, 4)))])()

    def email():
        at = rng.choice(["@", "@", "@", " @ ", " [at] @", "(@)"])
        name = rng.choice([word, word, long_word])() + rng.choice(["", ".", "_", "-"]) + rng.choice([word(), number(2), ""])
        return name + at + rng.choice([word, word, long_word])() + rng.choice([".", ".", " . "]) + rng.choice(["com", "org", "de", "example"])

    def ip():
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))

    def card():
        gap = rng.choice([" ", "-", "", "."])
        return gap.join(number(4) for _ in range(4))

    def phone():
        gap = rng.choice([" ", "-", ".", " / "])
        first = rng.choice(["+" + number(2), "00" + number(2), "(0" + number(3) + ")", "0" + number(3), "(" + number(3) + ")"])
        return first + gap + number(3) + gap + number(rng.choice([3, 4])) + rng.choice(["", gap + number(2)])

    other = [
        lambda: number(rng.randint(1, 6)), lambda: f"{rng.randint(1900, 2030)}-{number(2)}-{number(2)}",
        lambda: f"{number(2)}:{number(2)}", lambda: f"v{number(1)}.{number(1)}.{number(1)}", lambda: number(2) + "%",
        lambda: hashlib.sha1(number(9).encode()).hexdigest(), lambda: f"{number(2)}.{number(2)}.{number(4)}", lambda: "@" + word(),
        lambda: f"| {number(3)} | {number(4)} | {number(2)} |", lambda: number(rng.randint(1, 3)) + "." + number(2), lambda: word() + number(4),
    ]
    makers = {"email": email, "ip": ip, "card": card, "phone": phone}
    for _ in range(n):
        label = rng.choice([*LABELS, *LABELS, None, None, None, None, None])
        held = makers[label]() if label else rng.choice(other)()
        before = " ".join(word() for _ in range(rng.randint(0, 5))) + rng.choice([" ", ": ", ". ", "\n", " ("])
        text = before + held + rng.choice([" ", ", ", ". ", "\n", ")"]) + " ".join(word() for _ in range(rng.randint(0, 5)))
        yield text, [(label, len(before), len(before) + len(held))] if label else []


def tagged_windows(lines: list[tuple[str, list[tuple[str, int, int]]]]) -> tuple[np.ndarray, np.ndarray]:
    """Character kinds and tags of labelled lines: two tags a label, for the first character and the others."""
    kinds, tags = np.zeros((len(lines), WINDOW), np.int64), np.zeros((len(lines), WINDOW), np.int64)
    for row, (text, spans) in enumerate(lines):
        points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")[:WINDOW]
        kinds[row, : len(points)] = character_kinds(points)
        for label, a, b in spans:
            tags[row, a:b] = 2 * LABELS.index(label) + 2
            if a < WINDOW:
                tags[row, a] -= 1
    return kinds, tags


@lru_cache(maxsize=2)
def trained_tagger(examples: int = EXAMPLES, epochs: int = EPOCHS, seed: int = 11) -> Tagger:
    """The tagger, trained on a bounded number of made-up labelled lines."""
    tagger = Tagger(2 * len(LABELS) + 1)
    tagger.fit(*tagged_windows(list(made_up_lines(examples, seed))), epochs=epochs)
    return tagger


def _windows(text: str) -> list[tuple[int, int]]:
    """Start and length of windows, so that what belongs to a digit or ``@`` lies well inside one."""
    found: list[tuple[int, int]] = []
    for trigger, before, after, size in REACHES:
        end = 0
        for m in trigger.finditer(text):
            if m.start() + after > end:
                start = max(0, m.start() - before)
                end = start + size
                found.append((start, size))
    return found


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger finds in each text."""
    rows = [(i, start, size) for i, t in enumerate(texts) for start, size in _windows(t)]
    points = {i: character_kinds(np.frombuffer(texts[i].encode("utf-32-le", "surrogatepass"), dtype="<u4")) for i in {i for i, *_ in rows}}
    whole: list[dict[int, int]] = [{} for _ in texts]
    depth: list[dict[int, int]] = [{} for _ in texts]
    for *_, size in REACHES:
        alike = [(i, start) for i, start, n in rows if n == size]
        step = DECODED // size
        for part in (alike[a : a + step] for a in range(0, len(alike), step)):
            kinds = np.zeros((len(part), size), np.int64)
            for row, (i, start) in enumerate(part):
                read = points[i][start : start + size]
                kinds[row, : len(read)] = read
            for (i, start), known, tags in zip(part, kinds > 0, tagger.decode(kinds).tolist()):
                for at in range(int(known.sum())):
                    inside = min(at if start else size, size - 1 - at)
                    if inside > depth[i].get(start + at, -1):
                        depth[i][start + at], whole[i][start + at] = inside, tags[at]
    return [_joined(tags, text) if tags else [] for tags, text in zip(whole, texts)]


def _whole_address(text: str, a: int, b: int) -> Span:
    """A found piece of a loosely spelled address, from the start of its name to the end of its domain."""
    at = text.find("@", a, b)
    if at < 0:
        return a, b
    start = at - next((len(gap) for gap in (" [at] ", " ", "(") if text.endswith(gap, 0, at)), 0)
    while start > 0 and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
        start -= 1
    domain = DOMAIN.match(text, at)
    return min(a, start), max(b, domain.end()) if domain else b


def _joined(tags: dict[int, int], text: str) -> list[tuple[str, int, int]]:
    """Runs of one label's tags that read like personal data."""
    found, begin, last, label = [], None, -2, 0
    for at in [*sorted(tags), -1]:
        tag = tags.get(at, 0)
        now = (tag + 1) // 2
        if begin is not None and (not now or now != label or tag % 2 or at != last + 1):
            name, end = LABELS[label - 1], last + 1
            if name == "email":
                begin, end = _whole_address(text, begin, end)
            part = text[begin:end]
            digits = sum("0" <= c <= "9" for c in part)
            if {"email": "@" in part and "." in part, "ip": False, "card": 13 <= digits <= 19 and luhn(re.sub("[^0-9]", "", part)), "phone": 9 <= digits <= 15}[name]:
                trimmed = part.strip()
                a = begin + part.index(trimmed)
                found.append((name, a, a + len(trimmed)))
            begin = None
        if now and begin is None:
            begin, label = at, now
        last = at
    return found


def all_spans(texts: list[str], tagger: Tagger) -> list[tuple[dict[str, list[Span]], list[tuple[str, int, int]]]]:
    """For each text, the spans by pattern and all spans; the tagger's only where no pattern's is."""
    some = [i for i, t in enumerate(texts) if TRIGGER.search(t)]
    extra = dict(zip(some, tagged_spans([texts[i] for i in some], tagger)))
    out = []
    for i, text in enumerate(texts):
        base = pattern_spans(text) if i in extra else {label: [] for label in LABELS}
        taken = [s for spans in base.values() for s in spans]
        spans = [(label, a, b) for label in LABELS for a, b in base[label]]
        spans += [(label, a, b) for label, a, b in extra.get(i, ()) if all(b <= c or d <= a for c, d in taken)]
        out.append((base, sorted(spans, key=lambda s: (LABELS.index(s[0]), s[1]))))
    return out


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{label}:{a}:{b}" for label, a, b in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Where every text holds personal data.

    Reads ``doc_id`` and ``text``.  Returns for each row ``n_email``, ``n_ip``,
    ``n_card``, ``n_phone`` (spans by pattern), ``base_sha256`` (digest of their
    list) and ``spans``, the list of all spans as ``label:start:end`` in code
    points, joined by commas.  A null or empty text has none.  Repeated rows are
    searched alike.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    model = docs.sparkSession.sparkContext.broadcast(tagger or trained_tagger())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = all_spans([t or "" for t in batch.column("text").to_pylist()], model.value)
            base = [_listed([(label, *s) for label in LABELS for s in b[label]]) for b, _ in found]
            counts = {f"n_{label}": pa.array([len(b[label]) for b, _ in found], pa.int64()) for label in LABELS}
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                **counts,
                "base_sha256": pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                "spans": pa.array([_listed(s) for _, s in found], pa.string()),
            })

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its label, such as ``[EMAIL]``.

    All columns stay; null texts stay null.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger or trained_tagger())

    def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
        out, at = [], 0
        for label, a, b in sorted(spans, key=lambda s: s[1:]):
            if a >= at:
                out += [text[at:a], f"[{label.upper()}]"]
            at = max(at, b)
        return "".join([*out, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            found = all_spans([t or "" for t in texts], model.value)
            clean = [None if t is None else masked(t, s) if s else t for t, (_, s) in zip(texts, found)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
