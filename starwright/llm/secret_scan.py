"""Secret scans: known patterns, and formats learned from what they find.

Patterns find labelled credentials. From a bounded sample of them, grammar
inference builds one probabilistic automaton for each kind: a prefix tree of
the credentials whose states are merged while their futures are statistically
compatible. Every token of every text is then scored by how much likelier these
formats make it than words and numbers in a row do. What words and numbers look
like is learned from those that stand alone, words in several texts, never from
the tokens to be judged: many keys of one format would otherwise pass as usual.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import read_table, stored

# Kinds of spans in the order that breaks ties of their start.
ASSIGN, ACCESS, HEX, FORMAT = "assign", "access", "hex", "format"
KINDS = (ASSIGN, ACCESS, HEX, FORMAT)

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_TOKEN = re.compile("[A-Za-z0-9+/_.=-]+")
_PLAIN = re.compile("[0-9]+|[A-Z]?[a-z]+|[A-Z]+")
# A whole token of that form, but for the full stops after it.
_ALONE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?:[0-9]++|[A-Z]?[a-z]++|[A-Z]++)(?=\.*+(?![A-Za-z0-9+/_=-]))")
_PARTS = re.compile(f"{_PLAIN.pattern}|[+/_.=-]")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")

# Credentials, words or numbers that each automaton is learned from, at most.
FIT_TOKENS = 2_000
# Words of several texts that suffice to leave out those of one text, among
# which unlabelled credentials may be.
ENOUGH_WORDS = 100
# Confidence of the compatibility test.
ALPHA = 0.05
# Natural log of how much likelier a credential format must make a token.
MARGIN = 6.0
# Least probability that a word or number ends after any of its characters.
PART_ENDS = 0.35
# Credentials have as many characters, as in the patterns.
SHORTEST = 6
# Harmless pieces of text that a task remembers, and their characters, at most.
KEPT_PIECES = 500_000
KEPT_LENGTH = 64

Span = tuple[int, int, str]


def known_spans(text: str) -> list[tuple[str, int, int, int, int]]:
    """(kind, start, end, value start, value end) for all pattern matches."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                found.append((ASSIGN, m.start(), m.end(), m.start(2), m.end(2)))
    for m in _ACCESS.finditer(text):
        if m.end() - m.start() >= 20:
            found.append((ACCESS, m.start(), m.end(), m.start(), m.end()))
    for m in _HEX.finditer(text):
        found.append((HEX, *m.span(), *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def plain_tokens(text: str) -> set[str]:
    """Words and numbers that stand alone, without the full stop after them."""
    return set(_ALONE.findall(text))


def _sampled(tokens: dict[str, int]) -> dict[str, int]:
    """The ``FIT_TOKENS`` words and as many numbers with the smallest hash."""
    sampled = {}
    for kind in ([t for t in tokens if not t.isdigit()], [t for t in tokens if t.isdigit()]):
        hashes = np.fromiter(map(zlib.crc32, map(str.encode, kind)), np.uint32, len(kind))
        # Only those up to the last hash that can be among the smallest are put in order.
        last = np.partition(hashes, FIT_TOKENS - 1)[FIT_TOKENS - 1] if len(kind) > FIT_TOKENS else np.uint32(2**32 - 1)
        ranked = sorted((int(hashes[i]), kind[i]) for i in np.flatnonzero(hashes <= last))
        sampled |= {t: tokens[t] for _, t in ranked[:FIT_TOKENS]}
    return sampled


def symbol(character: str) -> str:
    """The automata read character classes; others stand for themselves."""
    if "0" <= character <= "9":
        return "0"
    if "a" <= character <= "f":
        return "a"
    if "g" <= character <= "z":
        return "z"
    return "A" if "A" <= character <= "Z" else character


_CLASS_SIZE = {"0": 10, "a": 6, "z": 20, "A": 26}
# For UTF-8 bytes; those from 128 on belong to other characters.
_CLASSES = bytes(ord(symbol(chr(c))) if c < 128 else c for c in range(256))


def classes_of(text: str) -> str:
    """``text`` with a symbol for each character, in the same places."""
    return text.encode("utf-8", "surrogatepass").translate(_CLASSES).decode("utf-8", "surrogatepass")


class Automaton:
    """A probabilistic automaton learned from samples of one format."""

    def __init__(self, samples: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [defaultdict(int)]
        self.stops = [0]
        self.visits = [0]
        for sample in samples:
            state = 0
            self.visits[0] += 1
            for c in map(symbol, sample):
                self.taken[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.taken.append(defaultdict(int))
                    self.stops.append(0)
                    self.visits.append(0)
                state = self.next[state][c]
                self.visits[state] += 1
            self.stops[state] += 1
        self._merge_states()

    def _differs(self, n1: int, of1: int, n2: int, of2: int) -> bool:
        """Hoeffding's bound for two observed shares."""
        if not of1 or not of2:
            return False
        bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(of1) + 1 / math.sqrt(of2))
        return abs(n1 / of1 - n2 / of2) > bound

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            p, q = pairs.pop()
            if self._differs(self.stops[p], self.visits[p], self.stops[q], self.visits[q]):
                return False
            for c in self.taken[p].keys() | self.taken[q].keys():
                if self._differs(self.taken[p].get(c, 0), self.visits[p], self.taken[q].get(c, 0), self.visits[q]):
                    return False
                if c in self.next[p] and c in self.next[q]:
                    pairs.append((self.next[p][c], self.next[q][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the states from ``a`` on."""
        pairs = [(a, b)]
        while pairs:
            p, q = pairs.pop()
            self.visits[p] += self.visits[q]
            self.stops[p] += self.stops[q]
            for c, n in self.taken[q].items():
                self.taken[p][c] += n
                if c in self.next[p]:
                    pairs.append((self.next[p][c], self.next[q][c]))
                else:
                    self.next[p][c] = self.next[q][c]

    def _merge_states(self) -> None:
        kept, open_states = [0], [(0, c) for c in sorted(self.next[0])]
        while open_states:
            parent, c = open_states.pop(0)
            state = self.next[parent][c]
            if state in kept:
                continue
            before = {s: set(self.next[s]) for s in kept}
            for other in kept:
                if self._compatible(other, state):
                    self.next[parent][c] = other
                    self._fold(other, state)
                    break
            else:
                kept.append(state)
                before[state] = set()
            open_states += [(s, x) for s in kept for x in sorted(self.next[s]) if x not in before[s] and (s, x) not in open_states]

    def log_likelihood(self, token: str) -> float:
        """Log-probability of a token; unseen steps keep a small share, and
        what follows them a hundredth each."""
        state, total = 0, 0.0
        for character in token:
            c = symbol(character)
            share = (self.taken[state].get(c, 0) + 0.02) / (self.visits[state] + 0.2) if state >= 0 else 0.01
            total += math.log(share / _CLASS_SIZE.get(c, 1))
            state = self.next[state].get(c, -1) if state >= 0 else -1
        stops, visits = (self.stops[state], self.visits[state]) if state >= 0 else (0, 0)
        return total + math.log((stops + 0.02) / (visits + 0.2))


class SecretFormats:
    """Automata of credentials by kind, and of the words and numbers that
    ordinary tokens (the samples without a kind) consist of."""

    def __init__(self, samples: dict[str, list[str]]):
        parts = [part for token in samples.get("", []) for part in _PLAIN.findall(token)]
        # Words count by length, as they may be written in capitals anywhere.
        self.words = Automaton(["A" * len(part) for part in parts if not part.isdigit()])
        self.numbers = Automaton([part for part in parts if part.isdigit()])
        self.credentials = [Automaton(values) for kind, values in sorted(samples.items()) if kind and values]
        self.judged: dict[str, bool] = {}
        # Pieces between white space, as character classes, without a secret token.
        self.harmless: set[str] = set()

    def ordinary(self, token: str) -> float:
        """Log-probability of a token as words, numbers and signs in a row."""
        # After each part a word, a number, a sign or the end may follow.
        total = -math.log(4)
        for part in _PARTS.findall(token):
            total -= math.log(4)
            if part.isalnum():
                total += self._part(part)
            else:
                total -= math.log(6)
        return total

    def _part(self, part: str) -> float:
        """Log-probability of a word or number. Long ones may be rare, so each
        character ends it with a probability of ``PART_ENDS`` at least."""
        learned = self.numbers.log_likelihood(part) if part.isdigit() else self.words.log_likelihood("A" * len(part))
        size = _CLASS_SIZE["0" if part.isdigit() else "A"]
        return max(learned, math.log(PART_ENDS) + len(part) * math.log((1 - PART_ENDS) / size))

    def is_secret(self, token: str) -> bool:
        """Whether a credential format makes ``token`` much likelier. Only its
        character classes count, so each sequence of them is scored once."""
        classes = classes_of(token)
        if classes not in self.judged:
            if len(self.judged) > 1_000_000:
                self.judged.clear()
            best = max((a.log_likelihood(classes) for a in self.credentials), default=-math.inf)
            self.judged[classes] = best - self.ordinary(classes) > MARGIN
        return self.judged[classes]

    def secret_tokens(self, text: str, known: list[tuple[str, int, int, int, int]]) -> list[tuple[int, int]]:
        """Places of all tokens in a credential format but those within a known
        match. A match inside a longer token thus grows to all of it.

        The text is read as character classes, as only they count. So most of its
        pieces between white space are like others that were judged before."""
        text, secret = classes_of(text), set()
        for piece in set(text.split()) - self.harmless:
            tokens = {token.rstrip(".") for token in _TOKEN.findall(piece)}
            found = {token for token in tokens if len(token) >= SHORTEST and self.is_secret(token)}
            secret |= found
            if not found and len(piece) <= KEPT_LENGTH:
                if len(self.harmless) >= KEPT_PIECES:
                    self.harmless.clear()
                self.harmless.add(piece)
        if not secret:
            return []
        places = [(m.start(), m.start() + len(m.group().rstrip("."))) for m in _TOKEN.finditer(text) if m.group().rstrip(".") in secret]
        return _outside(places, [(start, end) for _, start, end, *_ in known])


def _outside(places: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``places`` that lie in none of ``spans``, both in order of their start."""
    out, at, reach = [], 0, -1
    for start, end in places:
        while at < len(spans) and spans[at][0] <= start:
            reach, at = max(reach, spans[at][1]), at + 1
        if end > reach:
            out.append((start, end))
    return out


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Credentials that the patterns find, and words and numbers that stand
    alone, with the number of texts that hold each."""
    for batch in batches:
        labelled: dict[tuple[str, str], int] = defaultdict(int)
        plain: Counter[str] = Counter()
        for value in batch.column("text"):
            text = value.as_py() or ""
            values = {(kind, text[a:b]) for kind, _, _, a, b in known_spans(text)}
            for key in values:
                labelled[key] += 1
            plain.update(plain_tokens(text) - {v for _, v in values})
            if len(plain) > 100 * FIT_TOKENS:
                plain = Counter(_sampled(plain))
        rows = [(kind, value, n) for (kind, value), n in labelled.items()]
        rows += [("number" if token.isdigit() else "word", token, n) for token, n in _sampled(plain).items()]
        yield pa.RecordBatch.from_pydict(
            {"kind": pa.array([r[0] for r in rows], pa.string()), "value": pa.array([r[1] for r in rows], pa.string()), "n": pa.array([r[2] for r in rows], pa.int64())}
        )


def learn_formats(texts: DataFrame) -> SecretFormats:
    """Learn the automata from all of ``texts`` (column ``text``): of each kind
    of credential, of words and of numbers ``FIT_TOKENS`` distinct values by
    hash. Words have to occur in several texts, if enough of them do."""
    found = texts.mapInArrow(_samples, "kind string, value string, n long")
    values = stored(found.groupBy("kind", "value").agg(F.sum("n").alias("n")))
    samples = {}
    for kind in ("word", "number", ASSIGN, ACCESS, HEX):
        rare = F.lit(kind == "word") & (F.col("n") < 2)
        chosen = values.where(F.col("kind") == kind).orderBy(rare, F.crc32("value"), "value").limit(FIT_TOKENS)
        rows = chosen.select("value", rare.alias("rare")).collect()
        common = [value for value, is_rare in rows if not is_rare]
        samples[kind] = common if len(common) >= ENOUGH_WORDS else [value for value, _ in rows]
    return SecretFormats({"": samples.pop("word") + samples.pop("number"), **samples})


def _joined(spans: list[Span]) -> str:
    spans = sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _report(formats: SecretFormats) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, texts = {k: [] for k in KINDS}, [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                known = known_spans(text)
                base = [(start, end, kind) for kind, start, end, *_ in known]
                more = [(start, end, FORMAT) for start, end in formats.secret_tokens(text, known)]
                for kind in KINDS:
                    counts[kind].append(sum(s[2] == kind for s in base + more))
                digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                texts.append(_joined(base + more))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(counts[k], pa.int64()) for k in KINDS], pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                names=["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"],
            )

    return report


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns for every row ``doc_id``, ``n_assign``, ``n_access``, ``n_hex`` and
    ``n_format`` (spans by kind), ``base_sha256`` (digest of the pattern
    matches) and ``spans``, all spans as ``kind:start:end`` in code points.
    Null texts are empty and an empty table gives no rows. Repeated rows are
    reported as often as they occur; other columns are left out. The time
    follows the length of a text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_format long, base_sha256 string, spans string"
    return texts.mapInArrow(_report(learn_formats(texts.select("text"))), schema)


def redact(text: str, formats: SecretFormats, mark: str = "[secret]") -> str:
    """``text`` with the value of every secret replaced by ``mark``."""
    known = known_spans(text)
    values = sorted([(a, b) for *_, a, b in known] + formats.secret_tokens(text, known))
    parts, at = [], 0
    for start, end in values:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all secrets in its texts redacted and every other column
    as it was. Null texts stay null."""
    formats = learn_formats(docs.select(F.col(text_col).cast("string").alias("text")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [None if v is None else redact(v, formats) for v in (x.as_py() for x in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def run_scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(read_table(spark, sf_dir, "documents"))
