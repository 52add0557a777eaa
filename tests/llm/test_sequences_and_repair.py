"""Periodic runs, conversation repair and suffix-tree scores against
brute-force versions. All words and turns are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starwright.llm import conversation_repair, periodic_runs, suffix_tree

DOCS = "doc_id long, text string, runs string, context string"


# -- periodic runs ---------------------------------------------------------------


def runs_by_definition(words, exponent, shortest):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(shortest, exponent * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((a, b - a, period) for (a, b), period in found.items())


def repetitive_words(rng, n, kinds):
    words = []
    while len(words) < n:
        unit = [rng.randrange(kinds) for _ in range(rng.randint(1, 8))]
        words += unit * rng.choice([1, 1, 2, 4, 7])
    return words[:n]


@pytest.mark.parametrize("exponent", [3, 4, 5])
def test_runs_match_definition_however_words_arrive(exponent):
    rng = random.Random(exponent)
    for _ in range(400):
        words = repetitive_words(rng, rng.randint(0, 90), rng.choice([1, 2, 3, 6]))
        for step in (1, 17, 1000):
            catcher = periodic_runs.RunCatcher(exponent, 6)
            for at in range(0, len(words), step):
                catcher.append(np.array(words[at : at + step]))
            assert catcher.runs() == runs_by_definition(words, exponent, 6)


def test_runs_of_texts(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{w}" for w in repetitive_words(rng, rng.randint(1, 80), 5)) for _ in range(80)]
    texts += [None, "", " \n", "one", "No no no no no no", "é é\té\né é é é", "a b " * 60_000, texts[0]]
    rows = [(i if i % 7 else None, t, "x", "y") for i, t in enumerate(texts)]
    result = periodic_runs.find_runs(spark.createDataFrame(rows, DOCS)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 120_000, 2)] if len(words) > 1000 else runs_by_definition(words, 4, 6)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted([(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in result], key=str) == sorted(expected, key=str)


def test_a_million_words_take_seconds():
    for words in (np.zeros(1_000_000, dtype=np.int64), np.arange(1_000_000) % 70_000):
        catcher = periodic_runs.RunCatcher()
        for at in range(0, len(words), periodic_runs.APPENDED):
            catcher.append(words[at : at + periodic_runs.APPENDED])
        assert len(catcher.runs()) == 1


# -- conversation repair -----------------------------------------------------------


def cheapest_repair(turns):
    """Try all edits with up to two insertions in a row."""
    seen, faults = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None

    def go(i, cost, audit, out):
        nonlocal best
        initials = "".join(line[0] for line in out)
        if best and cost > best[0] or not re.fullmatch("s?(ua)*u?", initials):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(filter(None, [best, (cost, audit, "\n".join(out))]))
        if audit[-2:] != "II":
            for role in ("user", "assistant"):
                go(i, cost + 3, audit + "I", [*out, f"{role}:"])
        if i < len(turns):
            role, text = turns[i]
            go(i + 1, cost + 4, audit + "D", out)
            if faults[i] in ("", "truncated"):
                more = 3 if faults[i] else 0
                go(i + 1, cost + more, audit + "K", [*out, f"{role}:{text}"])
                for other in ("user", "assistant"):
                    go(i + 1, cost + 3 + more, audit + "R", [*out, f"{other}:{text}"])

    go(0, 0, "", [])
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return counts, best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest()


def test_repairs_match_exhaustive_search(spark):
    rng = random.Random(9)
    roles, texts = ["user", "assistant", "user", "assistant", "system", None], ["a.", "b.", "c", "d?", "é!", "f. ", "g", "", None]
    rows = []
    for conv_id in range(150):
        for turn in range(rng.randint(0, 5)):
            rows.append((conv_id, turn * 2 if turn else None, rng.choice(roles), rng.choice(texts), "extra"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    everyone = spark.range(150).withColumnRenamed("id", "conv_id")
    result = {r.conv_id: r for r in conversation_repair.repair_conversations(turns, everyone).collect()}
    assert sorted(result) == list(range(150))
    for conv_id, r in result.items():
        own = [(role or " ", " " if text is None else text) for c, _, role, text, _ in rows if c == conv_id]
        assert ([r.blank, r.duplicate, r.truncated], r.cost, r.audit, r.repaired_sha256) == cheapest_repair(own)
        pairs = [a[:1] + b[:1] for a, b in itertools.pairwise(role for role, _ in own)]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        # Numbered turns are 2, 4, 6 and so on.
        assert r.gaps == max(0, len(own) - 2)


def test_repair_of_empty_table_and_long_conversation(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_repair.repair_conversations(spark.createDataFrame([], schema)).count() == 0
    n = 6_000
    rows = [(None, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(n)]
    (r,) = conversation_repair.repair_conversations(spark.createDataFrame(rows, schema)).collect()
    assert (r.conv_id, r.cost, r.audit) == (None, 0, "K" * n)


def test_order_of_audits():
    rng = random.Random(4)
    for _ in range(3_000):
        a = "".join(rng.choice("DI") for _ in range(rng.randint(0, 40)))
        b = rng.choice(["", a[: rng.randint(0, len(a))]]) + "".join(rng.choice("DI") for _ in range(rng.randint(0, 6)))
        audits, empty, nodes = conversation_repair.Audits(), conversation_repair.Audit(), []
        for letters in (a, b):
            node = empty
            for letter in letters:
                node = audits.extend(node, letter)
            nodes.append(node)
        assert [n.text() for n in nodes] == [a, b]
        assert (nodes[0] is nodes[1]) == (a == b)
        assert conversation_repair.comes_first(*nodes) == (a < b)


# -- suffix tree ---------------------------------------------------------------------


class PlainTree:
    """The same tree as dictionaries."""

    def __init__(self, texts):
        self.texts = [tokens(t) for t in texts]
        self.n = Counter(w for t in self.texts for w in t)
        self.total = sum(self.n.values())
        once, twice = (sum(c == k for c in self.n.values()) for k in (1, 2))
        self.lost = (once + 1) / (once + 2 * twice + 2)
        self.states = {}
        following = defaultdict(Counter)
        for t in self.texts:
            for i in range(1, len(t)):
                for k in range(1, min(i, suffix_tree.DEPTH) + 1):
                    following[t[i - k : i]][t[i]] += 1
        for length in range(1, suffix_tree.DEPTH + 1):
            for context, counts in following.items():
                earlier = self.states.get(context[:-1], {})
                if len(context) == length and (length == 1 or earlier.get(context[-1], 0) >= suffix_tree.FREQUENT):
                    self.consider(context, counts, following)

    def classes(self, counts):
        out = np.zeros(suffix_tree.CLASSES)
        for word, n in counts.items():
            out[word_class(word)] += n
        return out

    def consider(self, context, counts, following):
        total = sum(counts.values())
        share = (self.classes(self.n) + 1) / (self.total + suffix_tree.CLASSES)
        if len(context) > 1 and context[1:] in self.states:
            own = self.classes(following[context[1:]])
            share = (own + share) / (own.sum() + 1)
        own = self.classes(counts)
        gain = sum(n * math.log(n / total / q) for n, q in zip(own, share) if n)
        if total >= suffix_tree.FREQUENT and gain >= max(suffix_tree.GAIN, suffix_tree.DIVERGENCE * total):
            seen = {w: n for w, n in counts.items() if n >= 2}
            if seen:
                self.states[context] = seen | {None: total}

    def probability(self, word, context):
        """``word`` None is any unknown word."""
        context = context[-suffix_tree.DEPTH :] if context else ()
        while context and context not in self.states:
            context = context[1:]
        if not context:
            known = self.n.get(word, 0)
            return (known - self.lost) / self.total if known else self.lost * len(self.n) / self.total
        seen = self.states[context]
        share = {w: (n - suffix_tree.DISCOUNT) / seen[None] for w, n in seen.items() if w is not None}
        if word in share:
            return share[word]
        left = (1 - sum(share.values())) / (1 - sum(self.probability(w, context[1:]) for w in share))
        return left * self.probability(word, context[1:])


def tokens(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), "</end>")


def word_class(word):
    import pyarrow as pa

    from starwright.llm.words import words_of

    key = suffix_tree._END if word == "</end>" else next(words_of(pa.array([word]))).hashes()[0]
    return int(key % np.uint64(suffix_tree.CLASSES))


@pytest.fixture(scope="module")
def corpus():
    """Random words in which some words and pairs settle what comes next."""
    rng = random.Random(12)
    texts = []
    for i in range(260):
        words = []
        while len(words) < rng.randint(5, 70):
            words.append(f"w{min(rng.randrange(30), rng.randrange(30))}")
            if words[-1] == "w3":
                words.append("follows" if len(words) > 1 and words[-2] == "w1" else rng.choice(["Thus", "so"]))
            if words[-1] == "w5":
                words.append("so")
            if words[-1] == "so":
                words.append("on" if words[-2:] != ["w3", "so"] else rng.choice(["far", "far", "on"]))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("sent", [suffix_tree.SENT_ENTRIES, 20, 0])
def test_scores_match_plain_tree(spark, monkeypatch, corpus, sent):
    monkeypatch.setattr(suffix_tree, "SENT_ENTRIES", sent)
    train = corpus + [None, "", corpus[0]]
    other = [None, "", "  ", "never seen words", corpus[1] + " unseen w3 so far", "W3 " * 30_000, corpus[2], corpus[2]]
    plain = PlainTree(train)
    assert {len(s) for s in plain.states} == {1, 2}
    frame = spark.createDataFrame([(i, t, "r", "c") for i, t in enumerate(train)], DOCS).repartition(3)
    tree = suffix_tree.fit_suffix_tree(frame)
    assert (tree.tokens, tree.distinct) == (plain.total, len(plain.n))
    scored = suffix_tree.score_texts(spark.createDataFrame([(i, t, "r", "c") for i, t in enumerate(other)], DOCS), tree)
    scored = {r.doc_id: r for r in scored.collect()}
    assert len(scored) == len(other)
    for i, text in enumerate(other):
        words, r = tokens(text), scored[i]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in plain.n for w in words))
        base = sum(math.log10((plain.n[w] + 1) / (plain.total + len(plain.n) + 1)) for w in words)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        if len(words) < 1000:
            score = sum(math.log10(plain.probability(w, words[max(0, k - 2) : k])) for k, w in enumerate(words))
            assert r.score == pytest.approx(score, rel=1e-9)


def test_probabilities_add_up_to_one(corpus):
    plain = PlainTree(corpus)
    for context in [(), *plain.states]:
        assert sum(plain.probability(w, context) for w in [*plain.n, "never seen"]) == pytest.approx(1)


def test_tree_predicts_unseen_texts_better_than_word_counts(spark, corpus):
    frame = spark.createDataFrame([(i, t, "r", "c") for i, t in enumerate(corpus)], DOCS)
    tree = suffix_tree.fit_suffix_tree(frame.where("doc_id % 5 > 0"))
    rows = suffix_tree.score_texts(frame.where("doc_id % 5 = 0"), tree).collect()
    assert sum(r.score for r in rows) > 0.95 * sum(r.base_score for r in rows)


def test_tree_without_texts(spark):
    empty = spark.createDataFrame([], DOCS)
    tree = suffix_tree.fit_suffix_tree(empty)
    assert suffix_tree.score_texts(empty, tree).count() == 0
    (r,) = suffix_tree.score_texts(spark.createDataFrame([(1, "a b", "r", "c")], DOCS), tree).collect()
    assert (r.n_tokens, r.n_known, r.base_score, r.score) == (3, 0, 0.0, 0.0)
