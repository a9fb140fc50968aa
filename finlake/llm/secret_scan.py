"""Secrets in texts: known forms of credentials, and tokens that look random.

Some secrets show by their form: a value assigned to a name like `password`, an
access key, a long hexadecimal number. Others only show by being random. Each
long token is read in the smallest encoding that fits it (digits alone are a
number, not a secret), and tests for randomness say how well it agrees with
evenly drawn characters: chi-squared tests of the characters and of their
classes (capitals, small letters, digits, signs), a runs test of the classes,
and the serial correlation. A token that the tests reject is not random.

Short ordinary tokens can look random by chance. How often is measured on
ordinary writing: words of every text, joined to tokens of several lengths as
names and paths are, take the same tests. That gives each token the chance that ordinary writing of
its length looks as random in that encoding, and among all tokens of a length
the Benjamini-Hochberg procedure keeps the share of false finds below a limit.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.tables import cut_lineage, read_table
from finlake.llm.words import in_slices

#: Kinds of finds, in the order in which they are listed at the same start.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS = 6, 20

_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_WORD = re.compile(r"[A-Za-z0-9]+")
MIN_TOKEN = 16
#: The largest expected share of false finds among the random tokens of a length.
FALSE_FINDS = 0.01
#: Tokens with a larger departure from randomness, a chance below 1 in 1,000, are never random.
MAX_DEPARTURE = 30
#: What stands between the words of names and paths.
_JOINTS = ("", "_", "-", "/")
#: Lengths are classed in steps of the square root of 2, from MIN_TOKEN to 4 times that.
LENGTH_CLASSES = [MIN_TOKEN, 23, 32, 46, 64]

_DIGITS, _SMALL, _CAPITALS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings, each before those with more characters.
ENCODINGS = [
    _DIGITS + _SMALL[:6],
    _DIGITS + _CAPITALS[:6],
    _CAPITALS + _DIGITS[2:8],
    _DIGITS + _SMALL,
    _DIGITS + _CAPITALS,
    _CAPITALS + _SMALL + _DIGITS,
    _CAPITALS + _SMALL + _DIGITS + "+/",
    _CAPITALS + _SMALL + _DIGITS + "-_",
    _CAPITALS + _SMALL + _DIGITS + "+/-_",
]
_SETS = [frozenset(alphabet) for alphabet in ENCODINGS]
_CLASS = {c: kind for kind, characters in enumerate((_DIGITS, _SMALL, _CAPITALS, "+/-_")) for c in characters}
_CLASSES = [Counter(_CLASS[c] for c in alphabet) for alphabet in ENCODINGS]
_PLACES = [{c: place for place, c in enumerate(alphabet)} for alphabet in ENCODINGS]


def _upper_tail(chi_squared: float, freedom: int) -> float:
    """The chance of a chi-squared value at least this large, by the cube root approximation."""
    spread = 2 / (9 * freedom)
    return 0.5 * math.erfc(((chi_squared / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))


def uniformity(token: str, encoding: int) -> float:
    """The chance that evenly drawn characters are spread as unevenly, over the alphabet or over its classes."""
    size, alphabet = len(token), len(ENCODINGS[encoding])
    counts = Counter(token)
    chances = [_upper_tail(alphabet / size * sum(n * n for n in counts.values()) - size, alphabet - 1)]
    if len(classes := _CLASSES[encoding]) > 1:
        found = Counter(map(_CLASS.__getitem__, token))
        expected = {kind: size * n / alphabet for kind, n in classes.items()}
        chances.append(_upper_tail(sum((found[kind] - e) ** 2 / e for kind, e in expected.items()), len(classes) - 1))
    return min(1.0, len(chances) * min(chances))


def class_runs(token: str) -> float:
    """The chance that the same characters in random order change between classes as rarely or as often; 1 if they cannot differ."""
    size, classes = len(token), [_CLASS[c] for c in token]
    counts = Counter(classes).values()
    squares, cubes = sum(n**2 for n in counts), sum(n**3 for n in counts)
    variance = (squares * (squares + size * (size + 1)) - 2 * size * cubes - size**3) / (size**2 * (size - 1))
    if variance <= 0:
        return 1.0
    runs = 1 + sum(a != b for a, b in pairwise(classes))
    return math.erfc(abs(runs - (size + 1 - squares / size)) / math.sqrt(2 * variance))


def serial_correlation(token: str, encoding: int) -> float:
    """The chance that characters in random order follow their predecessors as closely."""
    values = list(map(_PLACES[encoding].__getitem__, token))
    size, mean = len(values), sum(values) / len(values)
    spread = sum((v - mean) ** 2 for v in values)
    if not spread:
        return 0.0
    correlation = sum((a - mean) * (b - mean) for a, b in pairwise(values)) / spread
    return math.erfc(abs(correlation + 1 / size) * math.sqrt(size / 2))


def judge(token: str) -> tuple[int, int, int]:
    """(encoding, length class, departure) of a token.

    The departure from randomness is -10 times the decimal logarithm of the
    least chance in the three tests, which counts threefold as the least of
    three; 0 agrees best, 60 and more is 60.
    """
    characters = set(token)
    encoding = next(e for e, alphabet in enumerate(_SETS) if characters <= alphabet)
    chance = min(1.0, 3 * min(uniformity(token, encoding), class_runs(token), serial_correlation(token, encoding)))
    return encoding, sum(len(token) >= length for length in LENGTH_CLASSES) - 1, int(min(60.0, -10 * math.log10(max(chance, 1e-9))))


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, stop, kind) of the secrets that show by their form, in order."""
    found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_VALUE]
    found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], f[2]))


def ordinary_tokens(text: str) -> Iterator[str]:
    """A token of each length class, joined from words that follow one another at a place of the text chosen by a hash."""
    place = zlib.crc32(text.encode()) % max(1, len(text) // 2)
    joined, joint = "", _JOINTS[place % len(_JOINTS)]
    words = _WORD.finditer(text, place)
    for length in LENGTH_CLASSES:
        while len(joined) < length:
            word = next(words, None)
            if word is None:
                return
            if len(word[0]) < MIN_TOKEN:
                joined += word[0] + joint
        yield joined[:length]


def _scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        known, tokens, ordinary = [], [], []
        for value in batch["text"].to_pylist():
            text = value or ""
            known.append([{"start": start, "stop": stop, "kind": kind} for start, stop, kind in known_forms(text)])
            tokens.append([dict(zip(_TESTED, (m.start(), m.end(), *judge(m[0])), strict=True)) for m in _TOKEN.finditer(text) if not m[0].isdecimal()])
            ordinary.append([dict(zip(_TESTED[2:], judge(token), strict=True)) for token in ordinary_tokens(text)])
        integers = lambda names: pa.list_(pa.struct([(name, pa.int32()) for name in names]))
        columns = [pa.array(known, integers(_SPAN)), pa.array(tokens, integers(_TESTED)), pa.array(ordinary, integers(_TESTED[2:]))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "known", "tokens", "ordinary"])


_SPAN = ("start", "stop", "kind")
_TESTED = ("start", "stop", "encoding", "length_class", "departure")


def accepted_departures(tokens: Counter, ordinary: Counter, limit: float = FALSE_FINDS) -> dict[tuple[int, int], int]:
    """The largest accepted departure for each (encoding, length class) that has any.

    Both arguments count (encoding, length class, departure). The chance that
    ordinary writing looks as random is its share, among ordinary tokens of the
    length, with the same encoding and no larger departure, counting one more.
    """
    accepted: dict[tuple[int, int], int] = {}
    for length in {key[1] for key in tokens}:
        all_ordinary = 1 + sum(n for key, n in ordinary.items() if key[1] == length)
        by_chance = defaultdict(list)
        for encoding in {key[0] for key in tokens if key[1] == length}:
            as_random = 1
            for departure in range(MAX_DEPARTURE + 1):
                as_random += ordinary[encoding, length, departure]
                if tokens[encoding, length, departure]:
                    by_chance[as_random / all_ordinary].append((encoding, departure))
        every, found, kept = sum(n for key, n in tokens.items() if key[1] == length), 0, 0.0
        for chance in sorted(by_chance):
            found += sum(tokens[encoding, length, departure] for encoding, departure in by_chance[chance])
            if chance <= limit * found / every:
                kept = chance
        for chance, places in by_chance.items():
            for encoding, departure in places if chance <= kept else ():
                accepted[encoding, length] = max(departure, accepted.get((encoding, length), 0))
    return accepted


def _counts(scanned: DataFrame, column: str) -> Counter:
    """How many tokens there are of each encoding, length class and departure: a few thousand numbers at most."""
    keys = _TESTED[2:]
    rows = scanned.select(F.explode(column).alias("t")).groupBy(*(F.col(f"t.{k}").alias(k) for k in keys)).count().collect()
    return Counter({tuple(row[k] for k in keys): row["count"] for row in rows})


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of docs (doc_id, text).

    spans lists all finds as (start, stop, kind), by start and in the order of
    KINDS; places count characters from 0, the stop is the first one after the
    find. A token that looks random is left out where a find of known form
    holds it. With few texts, ordinary writing is little known and only known
    forms are found. A null or empty text has no finds. Repeated rows each get
    a row; other columns are not used.
    """
    integers = lambda names: "array<struct<" + ", ".join(f"{name}: int" for name in names) + ">>"
    schema = f"doc_id bigint, known {integers(_SPAN)}, tokens {integers(_TESTED)}, ordinary {integers(_TESTED[2:])}"
    scanned = cut_lineage(docs.select("doc_id", "text").mapInArrow(_scanned, schema))
    accepted = accepted_departures(_counts(scanned, "tokens"), _counts(scanned, "ordinary"))

    def random(token: Column) -> Column:
        limits = [(token["encoding"] == e) & (token["length_class"] == c) & (token["departure"] <= most) for (e, c), most in sorted(accepted.items())]
        held = F.exists("known", lambda k: (k["start"] <= token["start"]) & (k["stop"] >= token["stop"]))
        any_limit = F.lit(False)
        for one in limits:
            any_limit |= one
        return any_limit & ~held

    added = F.transform(F.filter("tokens", random), lambda t: F.struct(t["start"].alias("start"), t["stop"].alias("stop"), F.lit(KINDS.index("random")).alias("kind")))
    order = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"))
    ordered = F.array_sort(F.transform(F.concat("known", added), order))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.get(names, s["kind"]).alias("kind")))
    return scanned.select("doc_id", named.alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """For every row of docs, the finds of each known form counted and hashed, and all finds as `kind:start:stop`, separated by commas."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return find_secrets(docs).select("doc_id", *map(of_kind, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return secret_report(read_table(spark, folder, "documents"))
