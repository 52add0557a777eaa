"""Near-duplicate texts: an n-gram Jaccard join by T-occurrence search.

Two texts link when their sets of five-word shingles overlap by at least
three quarters of the union. The join runs in three steps:

1. Texts with equal sets collapse to one representative.
2. Representatives meet in cells. Each has 32 keys of two min-hashes, and all
   that share a key go to the cell of the smallest id among them. A pair at
   the similarity limit shares no key with a probability of
   ``(1 - 0.75 ** 2) ** 32``, under 1e-11, and closer pairs far less often.
   A cell that would outgrow a task is first compared with its smallest text
   alone, in as many parts as it needs. Only texts that this leaves without a
   link ask further: for each of their keys, blocks of them meet blocks of all
   texts with that key. So a large group of near copies is spread over tasks
   of bounded size and no pair is missed.
3. Each cell builds inverted lists from shingle to text and answers
   T-occurrence queries: of the lists of a text the T - 1 longest are set aside,
   and only what occurs in the others is counted in full. Overlaps are exact. A
   text is not compared within its own group, and one in the cell's main group
   asks no query, so neither thousands of copies nor as many texts that only come
   near the limit are compared pair by pair.

The components of the links give each group its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.components import connected_components
from starwright.llm.tables import read_table, stored
from starwright.llm.words import mix, shingle_sets

BANDS = 32
ROWS = 2

# Shingles of the texts that one task compares at once (8 bytes each).
CELL_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(7)
_FLIP = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
_FACTOR = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURE = "doc_id long, n_shingles long, set_high long, set_low long, keys array<long>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.zeros(len(batch), dtype=np.int64)
        digests = np.zeros((len(batch), 2), dtype=np.uint64)
        keys = np.zeros((len(batch), BANDS), dtype=np.uint64)
        group: list[tuple[int, np.ndarray]] = []
        held = 0

        def sign() -> None:
            rows = np.array([i for i, _ in group])
            sets = [s for _, s in group]
            hashes = np.concatenate(sets)
            at = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
            digests[rows, 0] = np.add.reduceat(mix(hashes ^ _FLIP[0]), at)
            digests[rows, 1] = np.add.reduceat(mix(hashes ^ _FLIP[1]), at)
            for band in range(BANDS):
                joint = np.full(len(rows), band, dtype=np.uint64)
                for k in range(band * ROWS, band * ROWS + ROWS):
                    joint = mix(joint * _FACTOR[0] + np.minimum.reduceat((hashes ^ _FLIP[k]) * _FACTOR[k], at))
                keys[rows, band] = joint

        for i, found in shingle_sets(batch.column("text")):
            sizes[i] = len(found)
            if len(found):
                group.append((i, found))
                held += len(found)
            if held > 100_000:
                sign()
                group, held = [], 0
        if group:
            sign()
        offsets = pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(digests[:, 0].view(np.int64)),
                pa.array(digests[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64))),
            ],
            names=["doc_id", "n_shingles", "set_high", "set_low", "keys"],
        )


def required_overlap(size: int, others: np.ndarray) -> np.ndarray:
    """Fewest common shingles that link a text of ``size`` to texts of ``others``."""
    return np.maximum(-(-3 * size // 4), -(-3 * (size + others) // 7))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class InvertedLists:
    """Shingle lists over the texts of one cell, for T-occurrence queries."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        texts = np.repeat(np.arange(len(sets)), self.sizes)
        _, list_of, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Lists are numbered from the shortest; each text has its own in that order.
        rank = np.empty(len(lengths), dtype=np.int64)
        rank[np.argsort(lengths, kind="stable")] = np.arange(len(lengths))
        self.lists = np.sort(texts * len(rank) + rank[list_of]) - texts * len(rank)
        order = np.argsort(self.lists, kind="stable")
        self.entries, self.places = texts[order], order - self.bounds[texts[order]]
        self.starts = np.concatenate([[0], np.cumsum(np.sort(lengths))])
        self.marked = np.zeros(len(rank), dtype=np.int64)

    def search(self, text: int, least: int | np.ndarray) -> dict[int, int]:
        """Texts that occur in at least ``least`` of the lists of ``text``, with
        their number of occurrences. ``least`` may differ from text to text.

        Two texts that share T lists have the shortest of these before the last
        T - 1 places of both. Only texts found there are counted in full.
        """
        size, least = self.sizes[text], np.broadcast_to(least, self.sizes.shape)
        own = self.lists[self.bounds[text] : self.bounds[text + 1]]
        short = own[: max(0, size - least.min() + 1)]
        lengths = self.starts[short + 1] - self.starts[short]
        at = _ranges(self.starts[short], lengths)
        found = self.entries[at]
        early = (np.repeat(np.arange(len(short)), lengths) <= size - least[found]) & (self.places[at] <= (self.sizes - least)[found])
        found = np.unique(found[early & (found != text)])
        if not len(found):
            return {}

        sizes = self.sizes[found]
        self.marked[own] = 1
        common = np.add.reduceat(self.marked[self.lists[_ranges(self.bounds[found], sizes)]], np.cumsum(sizes) - sizes)
        self.marked[own] = 0
        enough = common >= least[found]
        return dict(zip(found[enough].tolist(), common[enough].tolist()))


def alike(common: int, size: int, other: int) -> bool:
    """Whether two sets with so many common shingles are at the limit."""
    return 100 * common >= 75 * (size + other - common)


def linked_groups(sets: list[np.ndarray], asks: list[bool], linked: list[bool]) -> list[int]:
    """For each set the first set of its group, where groups are the
    components of all pairs at the similarity limit that hold an asking set.

    ``linked`` marks sets that are known to be in one group, the main one.
    Where all ask, it is that of the first set. Other sets of the main group
    needn't ask, as those outside it do.
    """
    group = np.arange(len(sets))
    known = np.flatnonzero(linked)
    group[known] = known[:1]
    main = 0 if all(asks) else known[0] if len(known) else None
    index = InvertedLists(sets)
    for i in np.flatnonzero(asks):
        if main is not None and i != main and group[i] == group[main]:
            continue
        # More than a text has, for those that are in its group already.
        least = np.where(group == group[i], index.sizes[i] + 1, required_overlap(index.sizes[i], index.sizes))
        found = index.search(i, least)
        if found:
            joined = np.unique(group[[i, *found]])
            group[np.isin(group, joined)] = joined[0]
    return group.tolist()


def _cell_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within cells; rows come sorted by cell and part."""
    cell, ids, sets, asking, linked = None, [], [], [], []

    def links() -> pa.RecordBatch:
        out = [(ids[i], ids[g]) for i, g in enumerate(linked_groups(sets, asking, linked)) if i != g] if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([a for a, _ in out], pa.int64()), pa.array([b for _, b in out], pa.int64())], names=["u", "v"]
        )

    for batch in batches:
        keys = list(zip(batch.column("cell").to_pylist(), batch.column("part").to_pylist()))
        docs, asks, known = (batch.column(name).to_pylist() for name in ("doc_id", "asks", "linked"))
        for i, found in shingle_sets(batch.column("text")):
            if keys[i] != cell:
                yield links()
                cell, ids, sets, asking, linked = keys[i], [], [], [], []
            if len(found):
                ids.append(docs[i])
                sets.append(found)
                asking.append(asks[i])
                linked.append(known[i])
    yield links()


def _links_to_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each text links to the smallest id of its cell, which comes
    first in every part of the cell."""
    cell, first = None, []
    for batch in batches:
        keys = list(zip(batch.column("cell").to_pylist(), batch.column("part").to_pylist()))
        docs, linked = batch.column("doc_id").to_pylist(), []
        for i, found in shingle_sets(batch.column("text")):
            if keys[i] != cell:
                cell, first = keys[i], []
            if docs[i] == cell[0]:
                first.append(found)
            common = [(len(np.intersect1d(found, s, assume_unique=True)), len(s)) for s in first]
            # A repeated id may have an empty text too; that has no links.
            linked.append(docs[i] == cell[0] or not len(found) or any(alike(n, len(found), size) for n, size in common))
        yield pa.RecordBatch.from_arrays(
            [batch.column("cell"), batch.column("doc_id"), pa.array(linked, pa.bool_())], names=["cell", "doc_id", "linked"]
        )


def _share(of: str, parts: str) -> Column:
    """The part that a text falls into."""
    return F.pmod(F.xxhash64(of), F.col(parts)).cast("int")


def _every(parts: str) -> Column:
    return F.sequence(F.lit(0), F.col(parts) - 1)


def _tasks_of(shingles: Column) -> Column:
    return F.ceil(shingles / F.lit(CELL_SHINGLES)).cast("int")


def _by_cell(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """The texts of each part of a cell together, by id."""
    joined = texts.join(placed, "doc_id").repartition("cell", "part")
    return joined.sortWithinPartitions("cell", "part", "doc_id").select("cell", "part", "text", *placed.drop("cell", "part").columns)


def _cut_cells(texts: DataFrame, members: DataFrame, cut: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare the cells in ``cut`` (``cell``, ``parts``) with their smallest text.

    ``members`` has a row for each ``key``, ``cell`` and ``doc_id``. Returns the
    links found, and where the texts without one meet all others: ``cell``
    (a key), ``part``, ``doc_id``, ``asks`` and ``linked`` (to the smallest text).
    """
    inside = members.join(cut, "cell")
    smallest = F.col("cell") == F.col("doc_id")
    spread = inside.select("cell", "doc_id", "parts").distinct().select(
        "cell", "doc_id", F.explode(F.when(smallest, _every("parts")).otherwise(F.array(_share("doc_id", "parts")))).alias("part")
    )
    compared = stored(_by_cell(texts, spread).mapInArrow(_links_to_smallest, "cell long, doc_id long, linked boolean"))
    links = compared.where("linked AND doc_id != cell").select(F.col("doc_id").alias("u"), F.col("cell").alias("v"))

    alone = compared.where("NOT linked").select("cell", "doc_id", F.lit(True).alias("asks")).distinct()
    meeting = stored(inside.drop("parts").join(alone, ["cell", "doc_id"], "left"))
    blocks = stored(
        meeting.groupBy("key")
        .agg(_tasks_of(F.sum("n_shingles")).alias("rows"), _tasks_of(F.sum(F.when(F.col("asks"), F.col("n_shingles")))).alias("columns"))
        .where("columns > 0")
    )
    grid = meeting.join(blocks, "key")
    held = grid.withColumn("row", _share("doc_id", "rows")).withColumn("column", F.explode(_every("columns")))
    asked = grid.where("asks").withColumn("column", _share("doc_id", "columns")).withColumn("row", F.explode(_every("rows")))
    part = (F.col("row") * F.col("columns") + F.col("column")).alias("part")
    place = ["doc_id", F.col("key").alias("cell"), part]
    return links, held.select(*place, F.lit(False).alias("asks"), F.col("asks").isNull().alias("linked")).unionByName(
        asked.select(*place, "asks", F.lit(False).alias("linked"))
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the texts of ``docs`` whose shingle sets are alike.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id
    that links reach, itself included) for every row of ``docs``. Null and
    empty texts have no shingles and no links. Rows with one id are one node
    of the links; rows without an id have none and no component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures, SIGNATURE))
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = stored(linkable.groupBy("set_high", "set_low").agg(F.min("doc_id").alias("first_id")))

    # Cells: all representatives that share a key, under their smallest id.
    distinct = linkable.join(equal.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keyed = distinct.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = stored(
        keyed.groupBy("key")
        .agg(F.min("doc_id").alias("cell"), F.max("doc_id").alias("last"))
        .where("cell != last")
        .select("key", "cell")
    )
    members = stored(keyed.join(shared, "key"))
    sizes = members.select("cell", "doc_id", "n_shingles").distinct().groupBy("cell")
    sizes = stored(sizes.agg(_tasks_of(F.sum("n_shingles")).alias("parts")))
    whole = members.join(sizes.where("parts = 1"), "cell").select("doc_id", "cell").distinct()
    placed = whole.select("doc_id", "cell", F.lit(-1).alias("part"), F.lit(True).alias("asks"), F.lit(False).alias("linked"))
    cut = sizes.where("parts > 1")
    if cut.isEmpty():
        links = _by_cell(texts, placed).mapInArrow(_cell_links, "u long, v long")
    else:
        found, meeting = _cut_cells(texts, members, cut)
        links = _by_cell(texts, placed.unionByName(meeting)).mapInArrow(_cell_links, "u long, v long").unionByName(found)
    components = connected_components(links)

    named = equal.join(components, equal["first_id"] == components["node"], "left").select(
        "set_high", "set_low", F.coalesce("component", "first_id").alias("component_id")
    )
    named = stored(named)
    return signed.join(named, ["set_high", "set_low"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one
    with the smallest id stays, once. Rows without an id all stay."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    kept = docs.join(first, docs[id_col] == first["kept_id"], "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
