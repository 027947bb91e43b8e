"""Finds and masks personal data: mail addresses, network addresses, card and phone numbers.

Well-formed data is found by patterns.  A linear-chain conditional random
field adds what they miss, such as phone numbers without a country code.  It
is trained on the small labelled table below and labels runs of tokens that
hold a digit, an @ sign or one written out, as in "(at)"; all other words are
outside by definition, so runs are independent and decoding them apart is
exact.

Defined results: a null text counts as empty and has no spans; repeated rows
are treated alike; spans count code points, with the end excluded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.batches import portions

KINDS = ("email", "ip", "card", "phone")
LABELS = ("outside", *KINDS)

# Invented examples; a span is written as [kind text].
EXAMPLES = """
Write to [email ada.test@mail.example] before noon
Reach me under [email max(at)x1.example] today
Or ask [email eva(at)mail.example] instead
Contact: [email j_doe+7@example.org], thanks
The server [ip 10.0.0.7] did not answer
Blocked host [ip 192.0.2.44]:8080 again
Login from [ip 198.51.100.23] at 10:15
Card [card 4000 0000 0000 0002] was declined
Pay with card [card 5555-5555-5555-4444] now
Kreditkarte [card 4111111111111111] gesperrt
Call [phone (030) 555-0199] today
Phone [phone 555-0142] after six
Tel. [phone 030 5550 1999] oder
Telefon: [phone 0171 555 01 23] abends
Tel [phone 01 55 50 01 99] merci
Call us at [phone +1 (202) 555-0143] anytime
Mobile [phone 202-555-0177] or office
Teléfono [phone 915 550 199] tardes
In 2024 we sold 300 units
Version 2.0 of the License
Release 3.11.4 came on 2024-05-17
Released under CC BY-NC 4.0
Order 1234567890123456 has shipped
Number 9807915762804490 is free
Pages 12 - 15 and 20-22
From 10:30 to 12:45 on 17.05.2024
The price is 1.299,00 or 49.99
A hash 9b0b3c6a43eb78aa99cbd7049c572391524f37a8 follows
key = "f3ef4d6b2755a36d7d9c25bd72c4d5f67e061fda"
Chapter 7 section 7.1.2 page 93
About 1 000 000 people in 1999
ISBN 978-3-16-148410-0 in print
Room 101 on floor 3
Look (at) this picture
Follow @someone and @news24 there
Temperatures of 20 to 25 degrees
Score 3-1 after 90 minutes
Sum 1 2 3 4 5 6 7 8
Call 3 of 12 failed
Invoice 20240517-003 over 1200 euros
My number is [phone 0160 5550187] if you need me
You can ring [phone 040 / 555 0136] until five
Fax: [phone 0221/5550-174] or by post
Handy: [phone 0151-55501234] am Abend
Text me on [phone 07700 900123] later
Her phone number: [phone 020 7946 0958] at work
Mon téléphone est le [phone 06 39 98 12 34] le soir
Llámame al [phone 655 501 234] mañana
WhatsApp [phone 0176 55501987] only
Phone [phone (212) 555-0110] ext
Reach the office on [phone 312.555.0164] daily
Mail to [email tom.r(at)site.example] or write
IBAN DE02 1203 0000 0000 2020 51 at the bank
IBAN: GB33 BUKB 2020 1555 5555 55 for transfers
Account number 12345678 is closed
The number is 42 as always
Our order number is 4500123456 from May
In 1998 11 000 people came
Between 1914 1918 and 1939 1945 nothing was built
It was 2001 14 500 visitors later
Population 3 769 495 in the city
Coordinates 52.5200 13.4050 on the map
Size 1920 x 1080 or 1280/720
Dated 03/04/2021 and 2021-04-03 14:22:07
Results were 12 / 15 and 7/10 points
Tracking 00340434161094042557 was sent
Call number 823.914 in the library
Phone model 3310 from 2000
"""

# An address with its signs written out is one token, also with spaces around them.
AT, DOT = (rf"\s?[(\[](?i:{sign})[)\]]\s?" for sign in ("at", "dot"))
PART = r"[^\s()\[\]]++"
TOKEN = re.compile(rf"(?<![^\s(\[]){PART}{AT}{PART}(?:{DOT}{PART})*+|(?<!\S)[^\s0-9@]*+[0-9@]\S*")
GAP = re.compile(r"\s+(?:/\s+)?")  # between tokens of one run, as in "089 / 555 0123"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]")
EDGE = "\"'.,;:!?<>[]{}#*$%&|=“”«»"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    free, sign = 0, text.find("@")
    while sign >= 0:
        start = free + len(text[free:sign].rstrip(LOCAL))
        domain = DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            yield Span("email", start, domain.end())
        free = domain.end() if domain else sign + 1
        sign = text.find("@", free)


def by_pattern(text: str) -> list[Span]:
    """Well-formed data, by start and kind."""
    found = list(emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.group().split(".")):
            found.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37 and 14 <= len(digits := NO_DIGIT.sub("", m.group())) <= 19 and passes_luhn(digits):
            found.append(Span("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= len(NO_DIGIT.sub("", m.group())) <= 15:
            found.append(Span("phone", *m.span()))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def runs_of(text: str) -> list[list[tuple[int, int]]]:
    """Consecutive tokens that may be personal data, as places in the text."""
    runs: list[list[tuple[int, int]]] = []
    end = -1
    for m in TOKEN.finditer(text):
        if end >= 0 and GAP.fullmatch(text, end, m.start()):
            runs[-1].append(m.span())
        else:
            runs.append([m.span()])
        end = m.end()
    return runs


def shapes(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    """Features of every token of a run: its shape, its length and the words before the run."""
    before = [word.strip(EDGE + "()").lower() for word in text[max(0, run[0][0] - 40):run[0][0]].split()[-3:]]
    cue = "cue " + (before[-1] if before else "")
    digits = NO_DIGIT.sub("", "".join(text[a:b] for a, b in run))
    whole = f"run {min(len(run), 6)} {min(len(digits), 20)}"
    lead = f"lead {digits[:1] == '0'} {min(len(digits), 20)}"
    card = f"luhn {14 <= len(digits) <= 19 and passes_luhn(digits)}"
    rows = []
    for i, (start, end) in enumerate(run):
        token = re.sub(DOT, ".", re.sub(AT, "@", text[start:end])).strip(EDGE)
        shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", token[:60]))
        size = len(NO_DIGIT.sub("", token))
        rows.append(["bias", f"shape {shape}", f"digits {min(size, 17)}", f"shape {shape} {min(size, 17)}", cue,
                     f"{cue} {shape}", whole, lead, card, *(f"near {word}" for word in before), f"first {not i}", f"mail {'@' in token} {'.' in token}"])
    return rows


class Chain(NamedTuple):
    """Weights of the field: by feature and label, and by pair of neighbouring labels."""

    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def emissions(self, run: list[list[str]]) -> np.ndarray:
        return np.array([self.emit[[self.features[f] for f in row if f in self.features]].sum(axis=0) for row in run])

    def decode(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi paths, for all runs of one length at once."""
        paths: list[np.ndarray] = [np.empty(0, int)] * len(runs)
        lengths = np.array([len(r) for r in runs], int)
        for length in np.unique(lengths):
            members = np.flatnonzero(lengths == length)
            scores = np.stack([runs[i] for i in members])
            best, origins = scores[:, 0], []
            for t in range(1, length):
                ways = best[:, :, None] + self.move
                origins.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + scores[:, t]
            path = [best.argmax(axis=1)]
            for origin in reversed(origins):
                path.append(origin[np.arange(len(members)), path[-1]])
            for i, own in zip(members, np.stack(path[::-1], axis=1)):
                paths[i] = own
        return paths


def read_examples(examples: str = EXAMPLES) -> list[tuple[str, list[Span]]]:
    """Plain lines and their spans."""
    found = []
    for line in filter(None, examples.split("\n")):
        text, spans = "", []
        for part in re.split(r"(\[\w+ [^\]]+\])", line):
            kind, _, body = part[1:-1].partition(" ")
            if part.startswith("[") and kind in KINDS:
                spans.append(Span(kind, len(text), len(text) + len(body)))
                part = body
            text += part
        found.append((text, spans))
    return found


def train(examples: str = EXAMPLES, passes: int = 150, rate: float = 0.2, decay: float = 0.02) -> Chain:
    """Maximise the likelihood of the labelled table by forward and backward sums."""
    runs, truth = [], []
    for text, spans in read_examples(examples):
        for run in runs_of(text):
            runs.append(shapes(text, run))
            truth.append([next((LABELS.index(s.kind) for s in spans if a < s.end and b > s.start), 0) for a, b in run])
    features = {f: i for i, f in enumerate(sorted({f for run in runs for row in run for f in row}))}
    chain = Chain(features, np.zeros((len(features), len(LABELS))), np.zeros((len(LABELS), len(LABELS))))
    total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
    for _ in range(passes):
        to_emit, to_move = -decay * chain.emit, -decay * chain.move
        for run, labels in zip(runs, truth):
            scores = chain.emissions(run)
            ahead, behind = [scores[0]], [np.zeros(len(LABELS))]
            for t in range(1, len(run)):
                ahead.append(total(ahead[-1][:, None] + chain.move, 0) + scores[t])
                behind.append(total(chain.move + scores[-t] + behind[-1], 1))
            behind.reverse()
            norm = total(ahead[-1], 0)
            for t, (row, label) in enumerate(zip(run, labels)):
                wrong = -np.exp(ahead[t] + behind[t] - norm)
                wrong[label] += 1
                to_emit[[features[f] for f in row]] += wrong
                if t:
                    to_move -= np.exp(ahead[t - 1][:, None] + chain.move + scores[t] + behind[t] - norm)
                    to_move[labels[t - 1], label] += 1
        chain.emit[:] += rate * to_emit / 4
        chain.move[:] += rate * to_move / 4
    return chain


def find(texts: list[str], chain: Chain) -> list[tuple[list[Span], list[Span]]]:
    """Per text: spans found by pattern, and all spans."""
    base = [by_pattern(t) for t in texts]
    runs = [(i, run) for i, text in enumerate(texts) for run in runs_of(text)
            if not all(any(a < s.end and b > s.start for s in base[i]) for a, b in run)]
    paths = chain.decode([chain.emissions(shapes(texts[i], run)) for i, run in runs])
    every = [list(spans) for spans in base]
    for (i, run), path in zip(runs, paths):
        first = 0
        for last in range(len(run)):
            if last + 1 < len(run) and path[last + 1] == path[last]:
                continue
            start, end = run[first][0], run[last][1]
            body = texts[i][start:end]
            start, end = start + len(body) - len(body.lstrip(EDGE)), end - len(body) + len(body.rstrip(EDGE))
            if path[last] and start < end and not any(start < s.end and end > s.start for s in base[i]):
                every[i].append(Span(LABELS[path[last]], start, end))
            first = last + 1
    return [(b, sorted(e, key=lambda s: (s.start, KINDS.index(s.kind)))) for b, e in zip(base, every)]


def written_out(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in angle brackets."""
    if not spans or text is None:
        return text
    parts, end = [], 0
    for span in spans:
        if span.end > end:
            parts += [text[end:span.start], f"<{span.kind}>"] if span.start >= end else []
            end = span.end
    return "".join(parts) + text[end:]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: counts by kind and digest of the well-formed data, and all spans."""
    chain = train()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            spans = find([t or "" for t in batch.column("text").to_pylist()], chain)
            counts = {f"n_{kind}": pa.array([sum(s.kind == kind for s in base) for base, _ in spans], pa.int64())
                      for kind in KINDS}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64())} | counts | {
                "base_sha256": pa.array([hashlib.sha256(written_out(b).encode()).hexdigest() for b, _ in spans], pa.string()),
                "spans": pa.array([written_out(every) for _, every in spans], pa.string())})

    return documents.select("doc_id", "text").mapInArrow(
        found, "doc_id bigint, " + ", ".join(f"n_{k} bigint" for k in KINDS) + ", base_sha256 string, spans string")


def without_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with all personal data masked; ``n_chars``, if present, follows the text."""
    chain = train()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = batch.column("text").to_pylist()
            spans = find([t or "" for t in texts], chain)
            cleaned = pa.array([masked(t, every) for t, (_, every) in zip(texts, spans)], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", cleaned)

    cleaned = documents.mapInArrow(clean, documents.schema)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(kind))
    return cleaned


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
