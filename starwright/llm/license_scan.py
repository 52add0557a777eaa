"""Licence scans with a positional index of rare licence words.

Licence notices are indexed by word and position. Of the words that a text
shares with a notice, the rarest are looked up. Where several of them stand in
about the same places relative to the notice, it is aligned there, its mandatory
phrases are verified and the share of its words found in order is its score.
Notices may therefore be shortened or have words added, left out or replaced.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import read_table, stored
from starwright.llm.words import ALPHANUMERIC, words_of

# Phrases that name a licence by themselves, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Customary licence notices: label, words, and the phrases that must be there.
NOTICES = [
    ("agpl-3.0", "under the terms of the gnu affero general public license version 3", ["affero general public license"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2"]),
    ("boost-1.0", "distributed under the boost software license version 1 0", ["boost software license"]),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        ["and binary forms"],
    ),
    (
        "bsd-3-clause",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
        ["endorse or promote", "neither the name"],
    ),
    ("cc-by-4.0", "licensed under cc by 4 0", ["cc by 4"]),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", ["cc by sa"]),
    (
        "cc0-1.0",
        "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
        ["waived all copyright"],
    ),
    ("epl-1.0", "made available under the terms of the eclipse public license v1 0", ["eclipse public license v1"]),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0", ["eclipse public license 2"]),
    (
        "gpl",
        "you can redistribute it and or modify it under the terms of the gnu general public license",
        ["gnu general public license"],
    ),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ["gnu general public license version 2"]),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ["gnu general public license version 3"]),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ["fee is hereby granted"],
    ),
    (
        "lgpl",
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license",
        ["lesser general public license"],
    ),
    ("mit", "released under the mit license", ["mit license"]),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        ["permission is hereby granted"],
    ),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
    (
        "zlib",
        "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
        ["plainly marked as such"],
    ),
]

# Identifiers that files name their licence by, after "SPDX-License-Identifier:".
IDENTIFIERS = [
    "agpl-3.0", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "bsl-1.0", "cc-by-4.0", "cc-by-nc-4.0", "cc-by-sa-4.0", "cc0-1.0",
    "epl-1.0", "epl-2.0", "gpl-2.0", "gpl-3.0", "isc", "lgpl-2.1", "lgpl-3.0", "mit", "mpl-2.0", "unlicense", "zlib",
]
for _name in IDENTIFIERS:
    _words = " ".join(["identifier", *re.split("[-.]", _name)])
    NOTICES.append((_name, f"spdx license {_words}", [_words]))

# The rarest words of a text that are looked up in a notice, how many must agree
# on an alignment, how far words may be moved, and the least share found in order.
RARE_WORDS = 4
AGREEING = 2
DRIFT = 3
LEAST_SCORE = 0.5

VOCABULARY = sorted({w for text in [*PHRASES, *[n[1] for n in NOTICES]] for w in text.split()})
WORD_ID = {w: i for i, w in enumerate(VOCABULARY)}

# One word of each phrase that must be there. Without one of them nearby, no
# phrase and no notice can be complete.
ANCHORS = sorted({max(phrase.split(), key=lambda w: (len(w), w)) for phrase in [*PHRASES, *[n[2][0] for n in NOTICES]]})
REACH = max(len(n[1].split()) for n in NOTICES) + 2 * DRIFT


def _vocabulary_hashes() -> tuple[np.ndarray, np.ndarray]:
    hashes = next(words_of(pa.array([" ".join(VOCABULARY)]), ALPHANUMERIC)).hashes()
    order = np.argsort(hashes)
    return hashes[order], order


def _licence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words, and where licence words stand within a notice's length
    of an anchor."""
    known, ids = _vocabulary_hashes()
    is_anchor = np.isin(VOCABULARY, ANCHORS)
    for batch in batches:
        n_words, places, words, offsets = [], [], [], [0]
        seen = np.zeros((len(batch), len(VOCABULARY)), dtype=bool) if len(batch) else None
        for w in words_of(batch.column("text"), ALPHANUMERIC):
            hashes = w.hashes()
            at = np.searchsorted(known, hashes).clip(0, len(known) - 1)
            hit = np.flatnonzero(known[at] == hashes)
            word = ids[at[hit]]
            text = np.searchsorted(w.bounds, hit, side="right") - 1
            seen[w.first + text, word] = True
            anchors = np.concatenate([[-REACH - 1], hit[is_anchor[word]], [w.bounds[-1] + REACH + 1]])
            following = np.searchsorted(anchors, hit)
            keep = (anchors[following] - hit <= REACH) | (hit - anchors[following - 1] <= REACH)
            places.append((hit - w.bounds[text])[keep].astype(np.int32))
            words.append(word[keep].astype(np.int32))
            offsets += (offsets[-1] + np.cumsum(np.bincount(text[keep], minlength=w.last - w.first))).tolist()
            n_words += np.diff(w.bounds).tolist()
        offsets = pa.array(offsets, pa.int32())
        join = lambda parts: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts) if parts else [], pa.int32()))
        frequency = np.flatnonzero(seen.sum(axis=0)) if len(batch) else []
        counted = [{"word": int(k), "texts": int(seen[:, k].sum())} for k in frequency]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(n_words, pa.int64()),
                join(places),
                join(words),
                # The batch's document frequencies travel with its first row.
                pa.array([counted] * bool(len(batch)) + [[]] * (len(batch) - 1), pa.list_(pa.struct([("word", pa.int32()), ("texts", pa.int64())]))),
            ],
            names=["doc_id", "n_words", "places", "words", "counted"],
        )


class NoticeIndex:
    """All notices by word and position, and how rare their words are."""

    def __init__(self, rarity: dict[int, float]):
        ids = lambda text: [WORD_ID[w] for w in text.split()]
        self.rarity = rarity
        self.phrases = [(ids(phrase), label) for phrase, label in PHRASES.items()]
        self.notices = []
        for label, text, keys in NOTICES:
            words, postings = ids(text), defaultdict(list)
            for position, word in enumerate(words):
                postings[word].append(position)
            at = [next(i for i in range(len(words)) if words[i : i + len(key)] == key) for key in map(ids, keys)]
            self.notices.append((label, words, postings, list(zip(at, map(ids, keys)))))

    def base(self, places: dict[int, int]) -> list[tuple[int, str]]:
        """Where the words of a phrase stand one after the other."""
        return [
            (place, label)
            for place, word in places.items()
            for phrase, label in self.phrases
            if word == phrase[0] and all(places.get(place + i) == w for i, w in enumerate(phrase))
        ]

    def aligned(self, places: dict[int, int]) -> dict[str, float]:
        """Labels of the notices that align with a text, with their scores."""
        held = defaultdict(list)
        for place, word in places.items():
            held[word].append(place)
        found: dict[str, float] = {}
        for label, words, postings, keys in self.notices:
            if not all(w in held for _, key in keys for w in key):
                continue
            rarest = sorted(postings.keys() & held.keys(), key=lambda w: (-self.rarity[w], w))[:RARE_WORDS]
            starts = defaultdict(set)
            for word in rarest:
                for position in postings[word]:
                    for place in held[word]:
                        starts[place - position].add(word)
            for start in starts:
                near = set().union(*[starts.get(start + d, ()) for d in range(-DRIFT, DRIFT + 1)])
                if len(near) >= AGREEING and all(_stands(places, start + at, key) for at, key in keys):
                    score = _in_order(places, start, words) / len(words)
                    if score >= LEAST_SCORE:
                        found[label] = max(score, found.get(label, 0.0))
        return found


def _stands(places: dict[int, int], expected: int, phrase: list[int]) -> bool:
    """Whether a phrase stands at about the expected place."""
    return any(all(places.get(expected + d + i) == w for i, w in enumerate(phrase)) for d in range(-DRIFT, DRIFT + 1))


def _in_order(places: dict[int, int], start: int, words: list[int]) -> int:
    """How many words of a notice follow each other at about their places."""
    count, moved, last = 0, 0, start - DRIFT - 1
    for i, word in enumerate(words):
        for d in sorted(range(-DRIFT, DRIFT + 1), key=lambda d: abs(d - moved)):
            if start + i + d > last and places.get(start + i + d) == word:
                count, moved, last = count + 1, d, start + i + d
                break
    return count


FOUND = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def _labelled(index: NoticeIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for places, words in zip(batch.column("places").to_pylist(), batch.column("words").to_pylist()):
                at = dict(zip(places, words))
                base, more = index.base(at), index.aligned(at)
                starts, names = [p for p, _ in base], {n for _, n in base}
                # A phrase alone names a licence less surely than its notice.
                score = max([0.5 * bool(base), *more.values()])
                rows.append((len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(names)), ",".join(sorted(names | set(more))), score))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return label


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns for every row ``doc_id``, ``n_words``, ``n_base`` (places of the
    phrases), ``first_word`` and ``last_word`` (their first and last start),
    ``base_labels``, ``labels`` (those of aligned notices too) and ``score``,
    the best notice's share of words in order or 0.5 for a phrase alone. Null
    and empty texts have no words and no labels; an empty table gives no rows.
    Repeated rows are scanned like any other, very long texts as a whole, and
    other columns are left out. How rare a word is follows from all texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, n_words long, places array<int>, words array<int>, counted array<struct<word: int, texts: long>>"
    hits = stored(texts.mapInArrow(_licence_words, schema))
    counts = hits.select(F.explode("counted").alias("c")).groupBy("c.word").agg(F.sum("c.texts").alias("texts"))
    total = hits.count()
    rarity = {r["word"]: math.log((1 + total) / (1 + r["texts"])) for r in counts.collect()}
    return hits.select("doc_id", "n_words", "places", "words").mapInArrow(_labelled(NoticeIndex(rarity)), FOUND)


def run_scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in all documents."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
