"""Finding credentials: strict rules, and a character network for what they miss.

Strict patterns find assigned passwords and tokens, access keys and long hex strings. Every other
long string is a candidate too, and so is each part of a path. A small convolutional network reads
its characters with those around it, window by window, and the highest score counts; the threshold is set to find at least ``RECALL``
of the held-out credentials. Spans of the strict rules always stay.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtime.llm.texts import documents

KINDS = ["assign", "access", "hex"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Short plain names between slashes, as in paths. A credential's own slashes rarely enclose one.
NAMES = re.compile(r"(?:(?<![^/])[A-Za-z]?[a-z][a-z_-]{1,13}[0-9]?(?:/+|$))+|/+$|^/+")

#: Characters read before, in and after a window on a candidate; width and number of the network's filters.
BEFORE, INSIDE, AFTER, WIDTH, FILTERS = 20, 32, 4, 5, 24
#: Distance of the windows. Each stretch of as many characters lies whole in one of them.
STEP = 16
SYMBOLS = {c: n for n, c in enumerate(string.ascii_letters + string.digits + " +/_=-.:\"'#\n", 2)}
RECALL = 0.95

Span = tuple[int, int, int]
Weights = dict[str, np.ndarray]


def strict_spans(text: str) -> list[Span]:
    """Start, kind number and end of everything the strict rules find."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Start and end of every long string outside the ``known`` spans, and of its parts between
    the names of a path. A part comes before the string that it is in."""
    at, free = 0, []
    for start, end in [*sorted((start, end) for start, _, end in known), (len(text), len(text))]:
        for match in CANDIDATE.finditer(text, at, max(at, start)):
            free += [*parts(match[0], match.start()), match.span()]
        at = max(at, end)
    return free


def parts(string: str, start: int) -> list[tuple[int, int]]:
    """Start and end of what is left of a string without the names of a path, where long enough."""
    names = [m.span() for m in NAMES.finditer(string)] if "/" in string else []
    edges = [0, *(edge for name in names for edge in name), len(string)]
    left = [(a, b - (string[a:b].endswith("/"))) for a, b in zip(edges[::2], edges[1::2])] if names else []
    return [(start + a, start + b) for a, b in left if b - a >= 16]


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """Start and end of the overlapping windows that together show a whole candidate."""
    return [(at, min(end, at + INSIDE)) for at in range(start, max(start + 1, end - INSIDE + STEP), STEP)]


def encoded(text: str, start: int, end: int) -> list[int]:
    """Symbol numbers of a window and its surroundings; 0 beyond the text, 1 for rare characters."""
    parts = (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0"), text[start:end].ljust(INSIDE, "\0"),
             text[end:end + AFTER].ljust(AFTER, "\0"))
    return [0 if c == "\0" else SYMBOLS.get(c, 1) for c in "".join(parts)]


def forward(weights: Weights, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of the candidates, with the pooled filters and where each was highest."""
    steps = symbols.shape[1] - WIDTH + 1
    heard = sum(weights["filters"][k][symbols[:, k:k + steps]] for k in range(WIDTH)) + weights["bias"]
    peak = heard.argmax(axis=1)
    pooled = np.maximum(np.take_along_axis(heard, peak[:, None], 1)[:, 0], 0)
    return 1 / (1 + np.exp(-(pooled @ weights["out"] + weights["shift"]))), pooled, peak


def train(symbols: np.ndarray, labels: np.ndarray, seed: int, epochs: int = 30, rate: float = 0.01) -> Weights:
    """Fit the network by Adam on cross-entropy."""
    draw = np.random.default_rng(seed)
    weights = {"filters": draw.normal(0, 0.1, (WIDTH, len(SYMBOLS) + 2, FILTERS)), "bias": np.zeros(FILTERS),
               "out": draw.normal(0, 0.3, FILTERS), "shift": np.zeros(1)}
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // 64)):
            score, pooled, peak = forward(weights, symbols[batch])
            error = (score - labels[batch]) / len(batch)
            back = error[:, None] * weights["out"] * (pooled > 0)
            slopes = {"filters": np.zeros_like(weights["filters"]), "bias": back.sum(0), "out": pooled.T @ error,
                      "shift": error.sum(keepdims=True)}
            for k in range(WIDTH):
                read = np.take_along_axis(symbols[batch], peak + k, 1)
                np.add.at(slopes["filters"][k], (read, np.arange(FILTERS)), back)
            step += 1
            for name, slope in slopes.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope**2
                weights[name] = weights[name] - rate * (mean[name] / (1 - 0.9**step)) / (
                    np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
    return weights


#: Made-up labelled strings for training; none is a real credential. After a fixed beginning, A, l,
#: m and # stand for a random capital, letter, letter or digit, and digit; w, W and U for a word in
#: small letters, with a capital, and in capitals.
SECRET = [("ghp_", "m" * 36), ("sk_live_", "m" * 24), ("xoxb-", "#" * 11 + "-" + "m" * 24), ("ASIA", "A#" * 8),
          ("AIza", "m" * 35), ("glpat-", "m" * 20), ("", "m" * 32), ("", "m" * 43 + "="), ("npm_", "m" * 36),
          ("", "m" * 20), ("", "l" * 20), ("", "l" * 32), ("", "m" * 13 + "/" + "m" * 7 + "/" + "m" * 18)]
HARMLESS = [("version-", "#-#-#-build#"), ("", "w_w_w_##"), ("", "w-w-w-####"), ("/usr/lib/", "w/w#/w"), ("20", "##-##-##_##-##-##"),
            ("", "WwwW#"), ("ISBN-", "###-#-##-######-#"), ("", "####-####-####-####"), ("", "www####ww"),
            ("img_", "########_######"), ("", "################"), ("", "UUU-##"), ("", "www"), ("", "Wwww"), ("", "UUUU"),
            ("", "WWWW"), ("", "wWWW"), ("", "w/w/w/w/w"), ("", "w-w-w-w-w"), ("", "w_w_w_w"), ("", "----------------"), ("", "________________________")]
#: Words in several languages, of which harmless strings are made.
WORDS = """account action after arbeit atelier avec bahn build button cache calle camino change check ciudad client column
config container content controller counter country create custom data debug default dienst document donnees driver
element empresa entre error event example export factory fenster figure filter folder format forme freund function
geschwindigkeit gesellschaft graph grenze groupe handler header heure image import index information input internal
jahr jour kinder label language layout length library line list loader manager maison message method mientras model
module monde mujer nacion name network number object option order package page paquete parser path people pluralism
process project provider quality query record region report request resource responsibility result richtung river
schrift schule script search section server service session setting size source stadt status storage strasse string
style system table target template test thought through tiempo time title token trabajo travail type understand update
user utils value version verwaltung view ville water wert window with world wirtschaft xml year zeit zone""".split()
LEAD = {1: ["key ", "auth: ", "export KEY=", "bearer ", "login with ", "credential ", "use ", "", "\""],
        0: ["see ", "file ", "in ", "released ", "the ", "page ", "order ", "named ", "", "\""]}
#: What may stand before either kind in the same string.
FRONT = ["com/services/", "/home/build/projects/service/config/", "api/hooks/T#/B#/", "backup-of-the-old-server-", "org/team/", "/var/data/"]
DRAWN = {"A": string.ascii_uppercase, "l": string.ascii_letters,
         "m": string.ascii_letters + string.digits, "#": string.digits,
         "w": WORDS, "W": [w.capitalize() for w in WORDS], "U": [w.upper() for w in WORDS]}


def labelled_strings(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Encoded examples and their labels, half of them credentials. Of a long string one window is
    taken that shows enough of what the label is about."""
    draw, rows, labels = random.Random(seed), [], []
    for n in range(size):
        prefix, form = draw.choice(SECRET if n % 2 else HARMLESS)
        body = prefix + "".join(draw.choice(DRAWN.get(c, c)) for c in form)
        body += "" if len(body) >= 16 else "-" + draw.choice(WORDS) + "-" + draw.choice(WORDS) + "-information"
        lead = draw.choice(["", "and then ", "we ran it. ", "here is "]) + draw.choice(LEAD[n % 2])
        front = draw.choice(FRONT) if draw.random() < 0.3 else ""
        start, end = len(lead), len(lead) + len(front) + len(body)
        shown = [w for w in windows(start, end) if w[1] - max(w[0], start + len(front)) >= min(STEP, len(body))]
        rows.append(encoded(f"{lead}{front}{body}{draw.choice([' ', '.', chr(10), chr(34)])} end", *draw.choice(shown)))
        labels.append(n % 2)
    return np.array(rows), np.array(labels, float)


def fit_network(size: int = 4000, seed: int = 11) -> tuple[Weights, float]:
    """The trained network and its threshold, which finds at least ``RECALL`` of the held-out
    credentials. Where harmless strings all score lower still, it lies halfway to the highest."""
    symbols, labels = labelled_strings(size, seed)
    held_out = np.arange(size) % 8 < 2
    weights = train(symbols[~held_out], labels[~held_out], seed)
    scores, secret = forward(weights, symbols[held_out])[0], labels[held_out] == 1
    highest = np.quantile(scores[secret], 1 - RECALL)
    return weights, float(min(highest, (highest + scores[~secret].max()) / 2))


def kind_of(text: str, start: int, end: int) -> int:
    """The kind that a span found by the network is closest to."""
    if re.search(r"""[:=]\x20*["']?$""", text[max(0, start - 8):start]):
        return 0
    return 1 if text[start:end].isupper() else 2


def secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Credentials in every text: ``key``, ``strict`` and ``found``, two lists of spans in order.

    A span has ``start``, ``kind`` and ``end`` (exclusive, in code points); ``found`` holds the
    strict ones too. One row per input row; a null or empty text has empty lists.
    """
    weights, threshold = fit_network()
    named = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    spans = "array<struct<start:int,kind:string,end:int>>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            strict = [strict_spans(t) for t in texts]
            free = [(n, *span) for n, t in enumerate(texts) for span in candidates(t, strict[n])]
            found = [list(s) for s in strict]
            highest = np.zeros(len(free))
            views = ((k, n, *window) for k, (n, start, end) in enumerate(free) for window in windows(start, end))
            while part := list(islice(views, 2000)):
                scores = forward(weights, np.array([encoded(texts[n], start, end) for _, n, start, end in part]))[0]
                np.maximum.at(highest, [k for k, *_ in part], scores)
            last = (-1, 0)
            for (n, start, end), score in zip(free, highest):
                if score >= threshold and not (last[0] == n and start < last[1]):
                    found[n].append((start, kind_of(texts[n], start, end), end))
                    last = n, end
            lists = [pa.array([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in sorted(spans)] for spans in side], of)
                     for side in (strict, found)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *lists], ["key", "strict", "found"])

    return named.mapInArrow(search, f"key {named.schema['key'].dataType.simpleString()}, strict {spans}, found {spans}").select(
        F.col("key").alias(key), "strict", "found")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts and places of the strict rules, and all spans."""
    def count(kind: str):
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return secrets(documents(spark, tables)).select(
        "doc_id", *map(count, KINDS), F.sha2(written("strict"), 256).alias("base_sha256"), written("found").alias("spans"))
