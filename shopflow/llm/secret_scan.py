"""Passwords, keys and tokens in texts.

Three patterns find the secrets whose form gives them away.  For all other long
tokens a character network, which sees the token and the text around it,
decides; it looks at a longer one in overlapping windows, of which one is enough.  It learns from findings in the corpus: what the patterns report is a
secret, other long tokens are not, and copies of those with a made-up key in
place of the token are secrets again.  Made-up UUIDs and paths of words from the
text in the same places are not: they name things and open nothing.

Spans count characters, with the end excluded.  Null and empty texts have none.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.secret_network import (
    EPOCHS,
    HALF,
    SEED,
    WIDTH,
    SecretNetwork,
    held_back,
    learn_once,
    levels,
    set_thresholds,
    symbols,
    untrained_network,
    windows,
)
from shopflow.session import run_folder

KINDS = ("assign", "access", "hex", "model")
# The keywords count in either case; their letters are spelled out because Unicode folds more than ASCII onto them.
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
# How services mark the keys that they issue.
KEY_PREFIXES = ("sk_live_", "sk_test_", "pk_live_", "sk-", "ghp_", "gho_", "glpat-", "xoxb-", "npm_", "pypi-", "AIza", "SG_")

# Long tokens are learned from in parts of about this many.
TOKENS_A_PART = 2000

Span = tuple[int, int, int]  # start, place in KINDS, end


def patterned_secrets(text: str) -> list[Span]:
    """What the three patterns find, by start."""
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(keyword in lower for keyword in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    return sorted(spans)


def other_candidates(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Long tokens without what the patterns report; a stretch that is left of one counts if it is long itself."""
    found, at = [], 0
    for start, _, end in [*spans, (len(text), 0, len(text))]:
        if start > at:
            found += [m.span() for m in CANDIDATE.finditer(text, at, start)]
        at = max(at, end)
    return found


def made_up_keys(rng: np.random.Generator) -> dict[str, str]:
    """One random key in each of the usual forms."""
    data = rng.bytes(int(rng.integers(15, 48)))
    letters = "".join(ALPHANUMERIC[i] for i in rng.integers(len(ALPHANUMERIC), size=int(rng.integers(20, 40))))
    return {
        "hex": data.hex().upper(),
        "lower hex": data.hex(),
        "base64": base64.b64encode(data).decode(),
        "url-safe base64": base64.urlsafe_b64encode(data).decode().rstrip("="),
        "base32": "key_" + base64.b32encode(data).decode().rstrip("=").lower(),
        "prefixed": KEY_PREFIXES[rng.integers(len(KEY_PREFIXES))] + letters,
    }


def made_up_uuid(rng: np.random.Generator) -> str:
    made_up = str(uuid.UUID(bytes=rng.bytes(16), version=4))
    return made_up.upper() if rng.random() < 0.2 else made_up


def made_up_path(rng: np.random.Generator, text: str) -> str:
    """Some words of a text, joined like a path or a long name."""
    words = re.findall("[A-Za-z]{2,}", text) or ["name"]
    joined = words[rng.integers(len(words))]
    while len(joined) < rng.integers(16, 60):
        joined += "/-_/"[rng.integers(4)] + words[rng.integers(len(words))]
    return joined


def without_digits(rng: np.random.Generator, key: str) -> str:
    """The key with letters of its own in place of its digits; chance alone makes hardly any such keys."""
    letters = [c for c in key if c.isalpha()] or ["x"]
    return "".join(letters[rng.integers(len(letters))] if c.isdigit() else c for c in key)


def _findings(texts: list[str]) -> tuple[np.ndarray, list[float], list[str], list[bool], list[int]]:
    """Symbols, labels, forms, whether there is a digit, and the text's number, of findings from some texts and of made-up ones."""
    rng, rows, labels, forms, digits, numbers = np.random.default_rng(SEED), [], [], [], [], []

    def add(text: str, start: int, end: int, label: int, form: str = "") -> None:
        for a, b in windows(start, end):
            rows.append(symbols(text, a, b))
            labels.append(float(label))
            forms.append(form)
            digits.append(any(c.isdigit() for c in text[a:b]))
            numbers.append(number)

    def add_joined(before: str, key: str, after: str, form: str) -> None:
        """A key inside a longer token, in the windows that show enough of it; every key has one."""
        text, start, end = before + key + after, len(before), len(before) + len(key)
        token = next(m for m in CANDIDATE.finditer(text) if m.end() >= end)
        for a, b in windows(*token.span()):
            if min(b, end) - max(a, start) >= min(HALF, len(key)):
                add(text, a, b, 1, form)

    for number, text in enumerate(texts):
        spans = patterned_secrets(text)
        tokens = {m.span() for m in CANDIDATE.finditer(text)}
        for start, kind, end in spans:
            if kind == 2 and not text[start:end].isdigit():
                add(text, start, end, 1)
        for start, end in other_candidates(text, spans):
            if (start, end) not in tokens:
                continue  # what stands in one token with a secret may belong to it
            add(text, start, end, 0)
            before, after = text[max(0, start - 64) : start], text[end : end + 64]
            for ordinary in (made_up_uuid(rng), made_up_path(rng, before + after)):
                add(before + ordinary + after, len(before), len(before) + len(ordinary), 0)
            for form, made_up in rng.permutation(list(made_up_keys(rng).items()))[:3].tolist():
                key = without_digits(rng, made_up) if rng.random() < 0.3 else made_up
                if rng.random() < 0.3:
                    add_joined(before + text[start:end] + "/", key, "/" + text[start:end] + after, form)
                else:
                    add(before + key + after, len(before), len(before) + len(key), 1, form)
    return np.array(rows, dtype=np.uint8), labels, forms, digits, numbers


def train_secret_network(documents: DataFrame, text: str = "text") -> SecretNetwork | None:
    """Learn from long tokens of all documents; None if they hold none."""

    @F.arrow_udf("array<string>")
    def surroundings(texts: pa.Array) -> pa.Array:
        """The stretches around the long tokens."""
        out = []
        for body in texts.to_pylist():
            out.append([body[max(0, m.start() - 64) : m.end() + 64] for m in CANDIDATE.finditer(body or "")])
        return pa.array(out, pa.list_(pa.string()))

    spark, path = documents.sparkSession, run_folder(documents.sparkSession, "secret-findings")
    documents.select(F.explode(surroundings(text)).alias("text")).distinct().write.parquet(f"{path}/tokens")
    tokens = spark.read.parquet(f"{path}/tokens")
    parts = tokens.count() // TOKENS_A_PART + 1

    def prepare(part: pa.Table) -> pa.Table:
        """A part's findings in one row, so that the passes over them need no shuffle."""
        x, *columns = _findings(sorted(part["text"].to_pylist()))
        row = dict(zip(PREPARED, (part["part"][0].as_py(), x.tobytes(), *columns)))
        return pa.Table.from_pylist([row] if len(x) else [], pa.schema(PREPARED.items()))

    by_part = tokens.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts))).repartition(parts, "part").groupBy("part")
    schema = "part long, x binary, labels array<double>, forms array<string>, digits array<boolean>, tokens array<long>"
    by_part.applyInArrow(prepare, schema).write.parquet(f"{path}/findings")
    return _train(spark.read.parquet(f"{path}/findings"))


PREPARED = {
    "part": pa.int64(),
    "x": pa.binary(),
    "labels": pa.list_(pa.float64()),
    "forms": pa.list_(pa.string()),
    "digits": pa.list_(pa.bool_()),
    "tokens": pa.list_(pa.int64()),
}


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each part's number, symbols, labels, forms and digits, and which of its findings are held back."""
    for batch in batches:
        for part, x, *columns in zip(*batch.columns):
            labels, forms, digits, tokens = (np.array(column.values.to_pylist()) for column in columns)
            yield part.as_py(), np.frombuffer(x.as_py(), np.uint8).reshape(-1, WIDTH), labels, forms, digits, held_back(tokens)


def _train(findings: DataFrame) -> SecretNetwork | None:
    """Every pass starts each part from the same network and averages what the parts make of it."""
    network = untrained_network()
    for epoch in range(EPOCHS):

        def learn(batches: Iterator[pa.RecordBatch], network=network, epoch=epoch) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(len(network.parameters())), 0
            for part, x, labels, _, _, held in _parts(batches):
                fit, own = ~held, network.with_parameters(network.parameters())
                learn_once(own, x[fit], labels[fit], np.random.default_rng((SEED, epoch, part)))
                total += fit.sum() * own.parameters()
                n += int(fit.sum())
            if n:
                yield pa.RecordBatch.from_pydict({"n": [n], "total": [total]})

        # One vector of parameters from each task.
        learned = findings.mapInArrow(learn, "n long, total array<double>").collect()
        if not learned:
            return None
        network = network.with_parameters(sum(np.array(row.total) for row in learned) / sum(row.n for row in learned))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x, labels, forms, digits, held in _parts(batches):
            yield pa.RecordBatch.from_pydict(
                {"level": levels(network, x[held]), "label": labels[held], "form": forms[held].tolist(), "digit": digits[held]},
                pa.schema([("level", pa.int64()), ("label", pa.float64()), ("form", pa.string()), ("digit", pa.bool_())]),
            )

    judged = findings.mapInArrow(judge, "level long, label double, form string, digit boolean")
    # The output has a bounded number of levels, so this is a small table however many findings there are.
    counted = judged.groupBy("level", "label", "form", "digit").count().orderBy("level", "label", "form", "digit").collect()
    if counted:
        set_thresholds(network, *(np.array(column) for column in zip(*counted)))
    return network


def secret_spans(network: SecretNetwork | None):
    """A function of a text column that returns its secrets as structs of kind, start and end, by start."""

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: pa.Array) -> pa.Array:
        found: list[list[Span]] = []

        def views() -> Iterator[tuple[int, int, int, np.ndarray]]:
            """Each window of each candidate, with the row and the candidate's place."""
            for row, text in enumerate(texts.to_pylist()):
                text = text or ""
                found.append(patterned_secrets(text))
                if network is not None:
                    for a, b in other_candidates(text, found[row]):
                        yield from ((row, a, b, symbols(text, *window)) for window in windows(a, b))

        secrets = set()
        for part in batched(views(), 2048):
            judged = network.is_secret(np.stack([view[3] for view in part]))
            secrets.update((row, a, b) for (row, a, b, _), secret in zip(part, judged) if secret)
        for row, a, b in secrets:
            found[row].append((a, 3, b))
        return pa.array(
            [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in sorted(row)] for row in found],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])),
        )

    return spans


def redact(text: str, spans: str, mark: str = "[secret]"):
    """The text column with each stretch that the spans column covers replaced by ``mark``."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, covered: pa.Array) -> pa.Array:
        out = []
        for body, places in zip(texts.to_pylist(), covered.to_pylist()):
            if places:
                parts, at = [], 0
                for place in places:
                    if place["start"] >= at:
                        parts += [body[at : place["start"]], mark]
                    at = max(at, place["end"])
                body = "".join(parts) + body[at:]
            out.append(body)
        return pa.array(out, pa.string())

    return replaced(text, spans)
