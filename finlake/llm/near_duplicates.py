"""MinHash near-dedup with an LSH forest.

Each document is the set of its three-word runs. Its MinHash signature is
sorted in several orders, each starting at another place of the signature;
there, documents with long common prefixes are neighbours, and neighbours that
look alike are candidates. Where many documents share a prefix, the region is
cut further down, so that each meets those with the longest prefix in common.
Candidates gather in groups, and within a group the links are confirmed on the
full sets. A group too large for one task is dealt out at random first, which
finds most links; then all sets outside its largest component meet every other
set of the group, block by block, so that no link is lost. Equal sets are handled
once, however many documents hold them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.components import connected_components
from finlake.llm.tables import broadcast_if_small, cut_lineage, read_table
from finlake.llm.words import hashed_words, in_slices, runs_of_three

#: Links have 100 * common runs >= MIN_PERCENT * all runs.
MIN_PERCENT = 85
#: Sorted orders, and the values that neighbours share at least. A pair at the
#: threshold shares 5 values in an order with probability 0.44, and in none of
#: 16 orders with probability 0.0001.
ORDERS, DEPTH = 16, 5
VALUES = ORDERS * DEPTH
#: Candidates agree in this share of the signature; a linked pair falls below it with probability 1e-6.
MIN_AGREEMENT = 0.62
#: Documents compared at once in a crowded region, and how many of them the next run meets again.
REGION, OVERLAP = 1024, 128
#: Distinct sets of a group that one task confirms, and the runs in them; a larger group is dealt out, DEALS times.
GROUP, GROUP_RUNS, DEALS = 4096, 4_000_000, 2
#: Candidates that are broadcast to find their texts; more are joined by a shuffle.
BROADCAST_CANDIDATES = 1_000_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 32, VALUES, dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(1, 1 << 32, VALUES, dtype=np.uint32)


def signature(runs: np.ndarray) -> bytes:
    """The smallest value of the runs under each of VALUES permutations, 16 bits of each."""
    short = (runs >> np.uint64(32)).astype(np.uint32)
    least = np.fromiter(((short * a + b).min() for a, b in zip(_FACTORS, _TERMS, strict=True)), dtype=np.uint32, count=VALUES)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2").tobytes()


def run_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its three-word runs) for every text."""
    for first, words, bounds in hashed_words(texts):
        for row in range(len(bounds) - 1):
            yield first + row, np.unique(runs_of_three(words[bounds[row] : bounds[row + 1]]))


def fingerprint(runs: np.ndarray) -> bytes:
    """128 bits that tell a set from others."""
    turned = runs * np.uint64(0x9E3779B97F4A7C15)
    return np.array([runs.sum(), (turned ^ (turned >> np.uint64(29))).sum()], dtype=np.uint64).tobytes()


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        found = [(len(runs), fingerprint(runs), signature(runs)) if len(runs) else (0, None, None) for _, runs in run_sets(batch["text"])]
        sizes, prints, signatures = ([f[k] for f in found] for k in range(3))
        arrays = [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(signatures, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text_hash", "n_shingles", "fingerprint", "signature"])


def _alike(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (row, first row of its cluster) among the rows of one region."""
    if len(values) == 2:
        if (values[0] == values[1]).mean() >= MIN_AGREEMENT:
            yield 1, 0
        return
    left = np.arange(len(values))
    while len(left) > 1:
        cluster, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for row in front:
                near |= (values[left] == values[row]).mean(axis=1) >= MIN_AGREEMENT
            front, left = left[near], left[~near]
            for row in front:
                yield int(row), int(cluster)


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among documents that stand together in a sorted order."""
    ids, keys = np.empty(0, np.int64), np.empty((0, 1 + 2 * VALUES), np.uint8)
    for batch in [*batches, None]:
        if batch is not None:
            order = np.frombuffer(b"".join(batch["order"].to_pylist()), np.uint8).reshape(-1, 1 + 2 * VALUES)
            ids, keys = np.concatenate([ids, batch["node"].to_numpy()]), np.concatenate([keys, order])
        if not len(ids):
            continue
        prefixes = keys[:, : 1 + 2 * DEPTH]
        starts = np.flatnonzero(np.concatenate([[True], (prefixes[1:] != prefixes[:-1]).any(axis=1)]))
        stops = np.append(starts[1:], len(ids))
        values, links = np.ascontiguousarray(keys[:, 1:]).view(np.uint16), []
        for start, stop in zip(starts[stops - starts > 1], stops[stops - starts > 1], strict=True):
            for low in range(start, max(stop - OVERLAP, start + 1), REGION - OVERLAP):
                own = slice(low, min(low + REGION, stop))
                links += [(ids[low + a], ids[low + b]) for a, b in _alike(values[own])]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        rest = max(starts[-1], len(ids) - OVERLAP)  # the last region may go on in the next batch
        ids, keys = ids[rest:], keys[rest:]


def linked_sets(ids: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """(id, smallest id reachable) over the links among the sets.

    Follows links outwards from one set after another and compares each only
    with the sets not reached yet, which are looked up by the runs they hold.
    """
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    runs, places = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    by_run = np.argsort(places, kind="stable")
    holders, bounds = owners[by_run], np.searchsorted(places[by_run], np.arange(len(runs) + 1))
    own = np.split(places, np.cumsum(sizes)[:-1])
    reached, left, indexed = np.zeros(len(sets), dtype=bool), len(sets), len(sets)
    for seed in range(len(sets)):
        if reached[seed]:
            continue
        reached[seed], front, left = True, [seed], left - 1
        while front:
            at = front.pop()
            yield int(ids[at]), int(ids[seed])
            if not left:
                continue
            if 2 * left < indexed:
                waiting = ~reached[holders]
                bounds, holders, indexed = np.concatenate([[0], np.cumsum(waiting)])[bounds], holders[waiting], left
            common = np.bincount(np.concatenate([holders[bounds[p] : bounds[p + 1]] for p in own[at]]), minlength=len(sets))
            near = np.flatnonzero(~reached & (100 * common >= MIN_PERCENT * (sizes[at] + sizes - common)))
            reached[near] = True
            front += near.tolist()
            left -= len(near)


def _full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        prints = batch["fingerprint"].to_pylist()
        found = [(row, runs.tobytes()) for row, runs in run_sets(batch["text"]) if fingerprint(runs) == prints[row]]
        rows = pa.array([row for row, _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["groups"].take(rows), batch["node"].take(rows), pa.array([s for _, s in found], pa.binary())], ["groups", "node", "runs"])


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links confirmed on full sets; the rows of a group follow one another."""

    def links(sets: dict) -> pa.RecordBatch:
        found = list(linked_sets(np.array(list(sets), dtype=np.int64), [np.frombuffer(s, np.uint64) for s in sets.values()]))
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    group, sets = None, {}
    for batch in batches:
        for at, node, runs in zip(batch["group"].to_pylist(), batch["node"].to_pylist(), batch["runs"].to_pylist(), strict=True):
            if at != group:
                if sets:
                    yield links(sets)
                group, sets = at, {}
            sets[node] = runs
    if sets:
        yield links(sets)


def _links(texts: DataFrame, sets: DataFrame, placed: DataFrame) -> DataFrame:
    """Confirmed links (a, b) among the sets that placed (node, groups) brings together; each group is one task's work."""
    wanted = broadcast_if_small(placed.join(sets.select("node", "fingerprint"), "node"), BROADCAST_CANDIDATES)
    found = texts.join(wanted, F.col("doc_id") == F.col("node")).select("groups", "node", "fingerprint", "text")
    full = found.mapInArrow(_full_sets, "groups array<string>, node bigint, runs binary").select(F.explode("groups").alias("group"), "node", "runs")
    return full.repartition("group").sortWithinPartitions("group").mapInArrow(_confirmed, "a bigint, b bigint")


def _blocks(count: Column, runs: Column, share: int = 1) -> Column:
    """In how many blocks so many sets with so many runs are dealt, each taking a share of one task."""
    return F.ceil(F.greatest(count * share / GROUP, runs * share / GROUP_RUNS)).cast("int")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit("block")), F.greatest(F.col(blocks), F.lit(1))).cast("int")


def _outsiders(large: DataFrame, linked: DataFrame) -> DataFrame:
    """(node, groups) that bring every set outside the largest component of its group together with all others.

    large: (group, node, n_shingles) of the groups dealt out; linked: (node,
    component) as found so far. Sets of the largest component need not meet
    each other. They are dealt into blocks of half a task, as are the outsiders;
    each block of outsiders meets every block in a task of its own.
    """
    known = large.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = known.groupBy("group", "component").agg(F.count("*").alias("count"), F.sum("n_shingles").alias("runs"))
    largest = parts.groupBy("group").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.max("count").alias("inner_count"),
        F.max_by("runs", F.struct("count", "component")).alias("inner_runs"),
        F.sum("count").alias("all_count"),
        F.sum("runs").alias("all_runs"),
    )
    split = largest.where("all_count > inner_count").select(
        "group",
        "largest",
        _blocks(F.col("inner_count"), F.col("inner_runs"), 2).alias("inner"),
        _blocks(F.col("all_count") - F.col("inner_count"), F.col("all_runs") - F.col("inner_runs"), 2).alias("outer"),
    )
    name = lambda kind, a, b: F.concat_ws("-", "group", F.lit(kind), a.cast("string"), b.cast("string"))
    every = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    inside = F.transform(every("outer"), lambda i: name("inner", i, _block("inner")))
    among = F.transform(every("outer"), lambda i: name("outer", F.least(i, _block("outer")), F.greatest(i, _block("outer"))))
    outside = F.concat(among, F.transform(every("inner"), lambda i: name("inner", _block("outer"), i)))
    return known.join(split, "group").select("node", F.when(F.col("component") == F.col("largest"), inside).otherwise(outside).alias("groups"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, kept) for every row of docs (doc_id, text).

    n_shingles is the size of the document's set, component_id the smallest
    doc_id reachable over links, kept whether that is the document's own. A
    text without words, a null text and a row without a doc_id are linked with
    nothing and kept. Rows that repeat a doc_id each get a row, by their own
    text. text_hash is xxhash64 of the text.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = cut_lineage(texts.mapInArrow(_signed, "doc_id bigint, text_hash bigint, n_shingles bigint, fingerprint binary, signature binary"))
    sets = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.min("signature").alias("signature"), F.max("n_shingles").alias("n_shingles"))
    sets = cut_lineage(sets)

    turned = lambda t: F.concat(F.unhex(F.lit(f"{t:02x}")), F.expr(f"substring(signature, {2 * DEPTH * t + 1})"), F.expr(f"substring(signature, 1, {2 * DEPTH * t})"))
    orders = sets.select("node", F.explode(F.array(*map(turned, range(ORDERS)))).alias("order"))
    together = orders.repartitionByRange("order").sortWithinPartitions("order")
    groups = connected_components(together.mapInArrow(_neighbours, "a bigint, b bigint"))

    grouped = groups.withColumnRenamed("component", "group").join(sets.select("node", "n_shingles"), "node")
    sizes = grouped.groupBy("group").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    dealt = cut_lineage(grouped.join(sizes, "group"))
    deals = F.when(F.col("blocks") > 1, F.sequence(F.lit(1), F.lit(DEALS))).otherwise(F.array(F.lit(0)))
    place = F.transform(deals, lambda deal: F.concat_ws("-", F.col("group").cast("string"), deal.cast("string"), F.pmod(F.xxhash64("node", deal), "blocks").cast("string")))
    links = _links(texts, sets, dealt.select("node", place.alias("groups")))
    components = connected_components(links)
    large = dealt.where("blocks > 1").select("group", "node", "n_shingles")
    if not large.isEmpty():
        rest = _links(texts, sets, _outsiders(large, components))
        components = connected_components(components.toDF("a", "b").union(rest))

    named = sets.select("fingerprint", "node").join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    result = signed.join(named, "fingerprint", "left").select("doc_id", "text_hash", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs without those that are linked to a document of smaller id; columns stay as they are."""
    dropped = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_text")).distinct()
    same = (docs["doc_id"] == F.col("dropped_id")) & (F.xxhash64(docs["text"]) == F.col("dropped_text"))
    return docs.join(dropped, same, "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one that stays."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_hash")
