"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Two similar sets differ in few elements. The hash range is cut into segments,
more than the sets can differ in, so some segment must hold the same subset in
both. Every set indexes its segments' subsets; for some segments it also
indexes the subset with each one element left out, which tolerates one
difference there and so saves a segment. How many segments get which treatment
depends on the set size only and is chosen by cost.

Sets that share an index entry form groups, which are compared exactly. In many
documents, entries shared by chance would connect most sets to one group; so large
groups are first split by short sketches, which tell most unlike sets apart. Groups
are handled in blocks of bounded size, and each block reports only as many links
as are needed to connect what belongs together, and the number of all links, so a
large group of near copies gives no flood of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.components import connected_components
from skyframe.llm.text import hash_shingles, hash_words, mix, slices
from skyframe.session import materialise
from skyframe.sources.tables import read_table

WORDS = 5
PERCENT = 80
# Shingles of the sets on each side of a comparison; a task holds about 100 bytes for each.
BLOCK_SHINGLES = 1 << 21
# Sets compared at once by their sketches, which takes time with the square of their number.
SKETCHED_SETS = 1 << 14
# Cost of an index entry that unrelated sets share, against 1 for writing an entry.
SHARED_ENTRY_COST = 100


def size_band(size: int, percent: int) -> int:
    """Bands grow so that similar sets are in the same or in neighbouring bands."""
    band = int(math.log(size) / math.log(100 / percent))
    while math.ceil((100 / percent) ** (band + 1)) <= size:
        band += 1
    while math.ceil((100 / percent) ** band) > size:
        band -= 1
    return band


@lru_cache(maxsize=10_000)
def allocation(band: int, percent: int) -> tuple[int, int, int]:
    """How to index sets of ``band`` and their similar sets of the next band.

    Returns the number of segments indexed as they are, the number indexed with
    one-deletion neighbours too, and how many of the former may be empty in a
    set before its empty ones have to be indexed as well.
    """
    smallest, largest = math.ceil((100 / percent) ** band), math.ceil((100 / percent) ** (band + 1)) - 1
    differences = (100 - percent) * largest // percent

    def cost(deletions: int) -> tuple[float, int, int, int]:
        plain = max(0, differences + 1 - 2 * deletions)
        for _ in range(3):  # more segments make up for the ones expected to be empty
            mean = smallest / max(1, plain + deletions)
            spare = math.ceil(2 * plain * math.exp(-mean)) if plain else 0
            plain = max(0, differences + 1 - 2 * deletions) + spare
        shared = SHARED_ENTRY_COST * 0.35**mean
        return plain * (1 + shared) + deletions * (1 + mean) * (1 + shared / 0.35), plain, deletions, plain + 2 * deletions - differences

    options = range((differences + 3) // 2 + 1) if differences < 50 else [0]
    return min(cost(d) for d in options if d or differences >= 0)[1:]


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set, given its sorted distinct 64-bit hashes."""
    codes = mix(elements)
    sums = np.append(np.uint64(0), np.cumsum(codes, dtype=np.uint64))
    own, found = size_band(len(elements), percent), []
    for band in (own, own - 1) if own else (own,):
        plain, deletions, spare = allocation(band, percent)
        segments = plain + deletions
        width = np.uint64((2**64 - 1) // segments)
        cuts = np.append(np.searchsorted(elements, np.arange(segments, dtype=np.uint64) * width), len(elements))
        subset = sums[cuts[1:]] - sums[cuts[:-1]]
        salt = mix((np.uint64(band + 1) << np.uint64(32)) + np.arange(segments, dtype=np.uint64))
        full = mix(subset ^ salt)
        empty = cuts[1:] == cuts[:-1]
        empty[plain:] = False
        found.append(full[~empty] if empty.sum() < spare else full)
        if deletions:
            segment = np.repeat(np.arange(plain, segments), np.diff(cuts[plain:]))
            found.append(mix((subset[segment] - codes[cuts[plain] :]) ^ salt[segment]))
    return np.concatenate(found)


def shingle_sets(column: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """The row number and sorted distinct shingle hashes of every text with words."""
    hashes, row, _ = hash_shingles(hash_words(column, lower=True), k)
    if len(row):
        for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(row)) + 1):
            yield int(row[part[0]]), np.unique(hashes[part[0] : part[-1] + 1])


def set_key(elements: np.ndarray) -> np.uint64:
    """One number for a whole set: equal sets are one node of the graph."""
    return mix(np.array([mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))]))[0]


def describe_sets(docs: DataFrame, k: int) -> DataFrame:
    """``doc_id, n_shingles, node`` of every row; a text without words has no node."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, keys, known = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64), np.zeros(batch.num_rows, bool)
            for row, elements in shingle_sets(batch.column("text"), k):
                sizes[row], keys[row], known[row] = len(elements), set_key(elements), True
            node = pa.array(keys.view(np.int64), mask=~known)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), node], ["doc_id", "n_shingles", "node"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, node long")


def candidate_links(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Pairs of nodes that connect all sets sharing an index entry: each with the entry's hub.

    Within a slice of the input, sets with the same entry are linked to one of
    them at once (``nearby``) and only that one is indexed, so a frequent entry
    doesn't bring all its sets together. Those reach the hub in two steps, by the
    ``entries`` that both links have.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            entries, nodes = [], []
            for _, elements in shingle_sets(batch.column("text"), k):
                entries.append(signatures(elements, percent))
                nodes.append(np.full(len(entries[-1]), set_key(elements)))
            if not entries:
                continue
            entry, node = np.concatenate(entries), np.concatenate(nodes)
            order = np.argsort(entry, kind="stable")
            entry, node = entry[order], node[order]
            first = np.append(True, entry[1:] != entry[:-1])
            hub = node[first][np.cumsum(first) - 1]
            linked = node != hub
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(entry[first], entry[linked]).view(np.int64)),
                    pa.array(np.append(node[first], node[linked]).view(np.int64)),
                    pa.array(np.append(hub[first], hub[linked]).view(np.int64), mask=np.repeat([True, False], [first.sum(), linked.sum()])),
                ],
                ["entry", "node", "hub"],
            )

    entries = docs.select("text").mapInArrow(index, "entry long, node long, hub long")
    # A nearby link needs no meeting, so it's kept apart from the entry's other sets.
    hub = F.coalesce("hub", F.expr("min(node) over (partition by entry, hub)"))
    links = entries.select(F.col("node").alias("a"), hub.alias("b"), F.col("hub").isNotNull().alias("nearby"), "entry").where("a <> b")
    return links.groupBy("a", "b", "nearby").agg(F.collect_set("entry").alias("entries"))


def links_to_hubs(candidates: DataFrame) -> DataFrame:
    """Pairs of each node with the hubs of its own entries, also of those for which it is linked to a set nearby."""
    onward = candidates.where("not nearby").select(F.col("a").alias("b"), F.col("b").alias("hub"), F.col("entries").alias("known"))
    reached = candidates.where("nearby").join(onward, "b").where(F.arrays_overlap("entries", "known")).select("a", "hub")
    return candidates.select("a", "b").union(reached)


def size_spaces(percent: int) -> tuple[Column, Column]:
    """The band of ``n_shingles``, and the spaces in which such a set meets similar ones: its band and the one below."""
    band = F.floor(F.log("n_shingles") / F.log(F.lit(100.1 / percent)))
    return band, F.array(band, band - 1)


def sketch(elements: np.ndarray, space: int, percent: int) -> np.ndarray:
    """Numbers of elements by ranges of their hashes, at most 255 each.

    Two sets differ in at least as many elements as their sketches do in sum.
    There are enough ranges for those of unrelated sets to differ about twice as
    much as similar sets may.
    """
    largest = (100.1 / percent) ** (space + 2)
    width = 16 + math.ceil(math.pi * largest * (2 * (100 - percent) / (100 + percent)) ** 2)
    return np.minimum(np.bincount((mix(elements) % np.uint64(width)).astype(np.int64), minlength=width), 255).astype(np.uint8)


def sketched_links(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Positions of as few pairs as connect all sets that may be similar by their sketches."""
    left = np.arange(len(sizes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            differences = np.abs(sketches[left].astype(np.int16) - sketches[i]).sum(1, dtype=np.int64)
            near = (100 + percent) * differences <= (100 - percent) * (sizes[left] + sizes[i])
            yield from ((i, j) for j in left[near])
            reached.extend(left[near])
            left = left[~near]


def split_large_groups(docs: DataFrame, nodes: DataFrame, links: DataFrame, groups: DataFrame, k: int, percent: int) -> DataFrame:
    """``groups`` with those of more than ``BLOCK_SHINGLES`` elements split, so that similar sets stay together.

    Sets with a common entry are all linked to its hub by ``links``. So it is enough to compare
    the sets around each hub, and their sketches are short. Where there are more than
    ``SKETCHED_SETS`` around a hub, they stay together.
    """
    sizes = groups.join(nodes, "node").groupBy("component").agg(F.sum("n_shingles").alias("size"))
    large = materialise(sizes.where(F.col("size") > BLOCK_SHINGLES).select("component"), "large-groups")
    if large.isEmpty():
        return groups
    band, spaces = size_spaces(percent)
    members = materialise(groups.join(large, "component", "left_semi").join(nodes, "node").select("node", "doc_id", "n_shingles", band.alias("band"), spaces.alias("spaces")), "large-group-sets")
    links = links.join(members.select(F.col("node").alias("a")), "a", "left_semi")
    around = materialise(links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("hub")).distinct(), "links-to-hubs")
    around = around.join(members.select("node", "band", F.explode("spaces").alias("space")), "node")
    counts = around.groupBy("hub", "space").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("band") == F.col("space")).alias("own_band"))
    around = materialise(around.join(counts.where("n > 1 and own_band"), ["hub", "space"]).select("node", "hub", "space", "n"), "sets-around-hubs")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, spaces_here, found = batch.column("node").to_numpy(), batch.column("spaces").to_pylist(), []
            for row, elements in shingle_sets(batch.column("text"), k):
                if set_key(elements).view(np.int64) == keys[row]:  # else another text with the same doc_id
                    found += [(keys[row], space, len(elements), sketch(elements, space, percent).tobytes()) for space in spaces_here[row]]
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), ["node", "space", "size", "sketch"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []

        def linked() -> pa.RecordBatch:
            keys, set_sizes, sketches = zip(*held)
            table = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(held), -1)
            pairs = np.array(list(sketched_links(table, np.array(set_sizes), percent)), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.int64)[side]) for side in pairs.T], ["a", "b"])

        for batch in batches:
            for hub, space, *member in zip(*[batch.column(c).to_pylist() for c in ("hub", "space", "node", "size", "sketch")]):
                if (hub, space) != last and held:
                    yield linked()
                    held.clear()
                last = hub, space
                held.append(member)
        if held:
            yield linked()

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id").select("text", "node", "spaces")
    sketches = texts.mapInArrow(describe, "node long, space long, size long, sketch binary").dropDuplicates(["node", "space"])
    meeting = around.where(F.col("n") <= SKETCHED_SETS).join(sketches, ["node", "space"]).select("hub", "space", "node", "size", "sketch")
    similar = meeting.repartition("hub", "space").sortWithinPartitions("hub", "space").mapInArrow(compare, "a long, b long")
    together = around.where(F.col("n") > SKETCHED_SETS).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return groups.join(large, "component", "left_anti").select("node", "component").union(connected_components(similar.union(together)))


class Member(NamedTuple):
    """How a set takes part in a comparison: two sets can meet in several, but are counted as linked in one."""

    meeting: int
    copies: int  # documents with this set
    block: int
    at_home: bool  # the block is compared with itself
    own_band: bool  # the comparison is that of the set's own band, not of the band below


def links_between(sets: list[np.ndarray], members: list[Member], percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Similar sets of the same meeting: positions of as few pairs as connect them all, and each set's number of linked documents.

    A similar set shares one of the rarest elements of the other, so only those
    are looked up; the sets found are then intersected in full.
    """
    meeting, copies, block, at_home, own_band = np.array(members, np.int64).T
    n_links = np.zeros(len(sets), np.int64)
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    frequency = np.bincount(flat)
    owner = np.repeat(np.arange(len(sets)), sizes)
    bounds = np.append(0, np.cumsum(sizes))
    flat = flat[np.lexsort((flat, frequency[flat], owner))]
    rare = np.arange(len(flat)) - bounds[owner] <= sizes[owner] - -(-percent * sizes[owner] // 100)
    rare &= frequency[flat] > 1
    by_element = np.argsort(flat[rare], kind="stable")
    holders = owner[rare][by_element]
    holder_bounds = np.append(0, np.cumsum(np.bincount(flat[rare], minlength=len(frequency))))
    marked, group, links = np.zeros(len(frequency), bool), np.arange(len(sets)), []
    for i in range(len(sets)):
        mine = flat[bounds[i] : bounds[i + 1]]
        lookups = mine[rare[bounds[i] : bounds[i + 1]]]
        found = [holders[holder_bounds[e] : holder_bounds[e + 1]] for e in lookups]
        if not found:
            continue
        near = np.unique(np.concatenate(found))
        near = near[(near < i) & (meeting[near] == meeting[i])]
        near = near[(100 * sizes[near] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[near])]
        if not len(near):
            continue
        marked[mine] = True
        ends = np.cumsum(sizes[near])
        members = flat[np.repeat(bounds[near] - ends + sizes[near], sizes[near]) + np.arange(ends[-1])]
        common = np.add.reduceat(marked[members].astype(np.int64), ends - sizes[near])
        marked[mine] = False
        near = near[100 * common >= percent * (sizes[i] + sizes[near] - common)]
        counted = near[(own_band[near] | own_band[i] > 0) & ((block[near] != block[i]) | (at_home[i] > 0))]
        n_links[counted] += copies[i]
        n_links[i] += copies[counted].sum()
        for other in np.unique(group[near]):
            links.append((i, int(near[group[near] == other][0])))
            group[group == other] = i
    return links, n_links


def exact_links(docs: DataFrame, nodes: DataFrame, groups: DataFrame, k: int, percent: int) -> DataFrame:
    """Similar pairs of nodes, enough to connect all that are linked; only nodes of one group are compared.

    Further rows without ``b`` add up to the number ``n`` of documents that node ``a`` links to, its own left out.

    Similar sets are in the same or in neighbouring bands of size, so a group is
    compared band by band, each with the next. What has more than ``BLOCK_SHINGLES``
    elements is cut into blocks, and every two blocks meet in a task.
    """
    band, spaces = size_spaces(percent)
    members = groups.join(nodes, "node").withColumn("band", band).withColumn("space", F.explode(spaces))
    # Without a set of the space's own band, the sets of the next band meet in their own space.
    spaces = members.groupBy("component", "space").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), F.max(F.col("band") == F.col("space")).alias("own_band"))
    spaces = spaces.where("n > 1 and own_band").select("component", "space", F.ceil(F.col("size") / F.lit(BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    members = members.join(spaces, ["component", "space"]).withColumn("own", own).select(
        "doc_id", "node", "copies", "component", "space", "own", (F.col("band") == F.col("space")).alias("own_band"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    )
    meeting = F.xxhash64("component", "space", F.least("own", "other"), F.greatest("own", "other"))
    members = members.select("doc_id", "node", meeting.alias("meeting"), "copies", F.col("own").alias("block"), (F.col("own") == F.col("other")).alias("at_home"), "own_band")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[tuple[int, int], tuple[np.ndarray, Member]] = {}
        last, held = None, 0

        def links() -> pa.RecordBatch:
            keys = np.array([node for _, node in sets], np.int64)
            pairs, n_links = links_between(*map(list, zip(*sets.values())), percent)
            pairs, linked = np.array(pairs, np.int64).reshape(-1, 2), np.flatnonzero(n_links)
            a, b = np.append(keys[pairs[:, 0]], keys[linked]), np.append(keys[pairs[:, 1]], keys[linked])
            counts = np.append(np.zeros(len(pairs), np.int64), n_links[linked])
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=counts > 0), pa.array(counts)], ["a", "b", "n"])

        for batch in slices(batches, "text"):
            meetings, nodes_here = batch.column("meeting").to_numpy(), batch.column("node").to_numpy()
            members_here = list(map(Member._make, zip(*[batch.column(c).to_pylist() for c in Member._fields])))
            for row, elements in shingle_sets(batch.column("text"), k):
                if set_key(elements).view(np.int64) != nodes_here[row]:
                    continue  # another text with the same doc_id
                # Small groups are compared together: sets of different groups share little.
                if meetings[row] != last and held >= BLOCK_SHINGLES // 8:
                    yield links()
                    sets.clear()
                    held = 0
                last, held = meetings[row], held + len(elements)
                sets[int(meetings[row]), int(nodes_here[row])] = elements, members_here[row]
        if sets:
            yield links()

    return texts.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long, n long")


def similar_documents(docs: DataFrame, k: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents connected by links of at least ``percent`` Jaccard similarity.

    A document's set holds its distinct runs of ``k`` words, A-Z lower-cased;
    one with fewer words has its whole word sequence as single element. Returns
    ``doc_id, n_shingles, component_id, n_links`` for every row: the size of the set,
    the smallest doc_id that links lead to, its own included, and the number of
    other rows whose sets are equal or similar to this one's. Null, empty and
    blank texts have size 0 and link with nothing. Repeated rows get equal
    results. A row without doc_id gets the component of equal or similar texts,
    and null if there is none. An empty table gives no rows; columns other than
    ``doc_id`` and ``text`` are not used.
    """
    sets = materialise(describe_sets(docs, k), "sets")
    nodes = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("copies"))
    candidates = materialise(candidate_links(docs, k, percent), "candidates")
    groups = materialise(connected_components(candidates.select("a", "b")), "groups")
    groups = materialise(split_large_groups(docs, nodes, links_to_hubs(candidates), groups, k, percent), "split-groups")
    links = materialise(exact_links(docs, nodes, groups, k, percent), "similar")
    linked = connected_components(links.where("b is not null").select("a", "b"))
    counts = links.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    labelled = nodes.join(linked, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = labelled.withColumn("n_links", F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labelled.join(smallest, "component").select("node", "component_id", "n_links")
    return sets.join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_similar_documents(docs: DataFrame, k: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Keep of each group of similar documents the one with the smallest doc_id.

    Rows keep all their columns. Rows without doc_id stay, and so do repeated rows of a document that stays.
    """
    dropped = similar_documents(docs, k, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose sets of three-word runs are at least 90 % alike."""
    return similar_documents(read_table(spark, tables, "documents"), k=3, percent=90)
