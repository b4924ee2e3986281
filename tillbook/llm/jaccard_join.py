"""Groups of documents whose sets of word runs overlap, by an exact size-aware join.

Equal sets are one node, so copies cost nothing.  Small and large sets are joined
in different ways, and the size between them is the one with the least expected
work (:func:`boundary`):

* Light: two sets of given sizes are linked exactly if they share a subset of a
  fixed size.  All such subsets are enumerated; sets that meet in one are linked.
* Heavy: a large set scans the inverted lists of its elements.  Two linked sets
  share one of their rarest elements, so only those have lists.  Lists with the
  same members are scanned once.  A list passes on only which of its members can
  be linked at all, told by bits that are a strict bound on the difference of two
  sets; what hangs together that way is a cluster.  Inside a cluster, in blocks
  of bounded size, each set scans the full lists of the block's elements.

Element counts only set the order of rarity, so one table of fixed size that
counts hashed elements of the whole corpus is enough.  Nothing is estimated
about links: each is an exact overlap count, and none is missed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from tillbook.llm import textbytes
from tillbook.llm.components import components
from tillbook.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
PERCENT = 80
#: Counters of hashed elements; bits of an element's hash that pick one.
SLOT_BITS = 16
#: Sets above this size are always large: subsets become too many.
LARGEST_LIGHT = 24
#: Rows of lists that a task gets at once, members of a list and sets of a cluster that meet at once, elements of such a block.
LIST_ROWS = 50_000
LIST_MEMBERS = 4096
BLOCK_SETS = 256
BLOCK_ELEMENTS = 500_000


def shared(a, b, percent: int):
    """The overlap from which sets of sizes a and b are linked."""
    return -(-percent * (a + b) // (100 + percent))


def rarest(size: int, percent: int) -> int:
    """Two linked sets share one of this many elements of either, whatever order ranks elements."""
    return size + percent * -size // 100 + 1


def partners(size: int, percent: int) -> range:
    """Sizes that a set of this size can be linked with."""
    return range(-(-size * percent // 100), size * 100 // percent + 1)


def _sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The distinct word runs of each text, hashed and sorted."""
    for block in textbytes.blocks(texts):
        words = block.words()
        for a, b in zip(words.bounds, words.bounds[1:]):
            yield np.unique(textbytes.runs(words.hash[a:b], max(min(length, b - a), 1)))


def _slots(elements: np.ndarray) -> np.ndarray:
    return (elements >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _counted(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for elements in _sets(batch.column(0), length):
                np.add.at(total, _slots(elements), 1)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(total[slot])], ["slot", "n"])

    return rows


def _signature(elements: np.ndarray) -> bytes:
    """Bits that each element flips; at most as many differ between two sets as elements do.

    Larger sets have more bits, by powers of two, so that folding brings two sets to one width.
    """
    n_words = 16 << max(0, (len(elements) // 1024).bit_length())
    flips = np.bincount((elements & np.uint64(64 * n_words - 1)).astype(np.int64), minlength=64 * n_words)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def _described(length: int, percent: int, counts):
    """Each text's set: name, size, signature, rarest elements, and how many list entries it would scan for these."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = counts.value
        usual = int(common.mean())
        for batch in batches:
            out = []
            for elements in _sets(batch.column(2), length):
                if not len(elements):
                    out.append((None, 0, None, None, None, None))
                    continue
                name = np.bitwise_xor.reduce(elements) ^ np.add.reduce(textbytes.mix(elements))
                times = common[_slots(elements)]
                rare = np.lexsort((elements, times))[:rarest(len(elements), percent)]
                out.append((int(name.view(np.int64)), len(elements), _signature(elements), elements[rare].view(np.int64),
                            elements.view(np.int64) if len(elements) <= LARGEST_LIGHT else None,
                            int(np.maximum(times[rare] - usual, 1).sum())))
            node, size, signature, rare, whole, scanned = zip(*out) if out else [()] * 6
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(node, pa.int64()), pa.array(size, pa.int64()), pa.array(signature, pa.binary()),
                pa.array(rare, pa.list_(pa.int64())), pa.array(whole, pa.list_(pa.int64())), pa.array(scanned, pa.int64()),
            ], ["doc_id", "place", "node", "size", "signature", "rare", "elements", "scanned"])

    return rows


def boundary(sizes: dict[int, tuple[int, int]], percent: int = PERCENT) -> int:
    """The largest size of light sets, from each size's number of sets and list entries that they would scan."""
    cost = {0: sum(scanned for _, scanned in sizes.values())}
    for size in range(1, LARGEST_LIGHT + 1):
        n, scanned = sizes.get(size, (0, 0))
        subsets = sum(comb(size, shared(size, t, percent)) for t in partners(size, percent))
        cost[size] = cost[size - 1] + n * subsets - scanned
    return min(cost, key=cost.get)


def _subsets(light: int, percent: int):
    """For each small set and size of a partner, a name for each subset that would link them."""
    def named(node: int, elements: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        size, mixed = len(elements), textbytes.mix(elements)
        for t in partners(size, percent):
            left_out = size - shared(size, t, percent)
            if t <= light and left_out >= 0:
                pick = np.array(list(combinations(range(size), left_out)), np.int64)
                names = mixed.sum(dtype=np.uint64) - mixed[pick].sum(axis=1, dtype=np.uint64)
                names = textbytes.mix(names + np.uint64(min(size, t) << 32 | max(size, t)))
                yield names.view(np.int64), np.full(len(names), node), np.full(len(names), size <= t)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few hundred sets at once keep the output small.
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                found = [x for node, elements in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                         for x in named(node, np.array(elements, np.int64).view(np.uint64))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["subset", "node", "smaller"])

    return rows


def _light_links(nodes: DataFrame, light: int, percent: int) -> DataFrame:
    """Links between small sets: whoever shares a subset is linked to a set of the smaller of the two sizes."""
    small = nodes.where(F.col("size") <= light).select("node", "elements")
    held = small.mapInArrow(_subsets(light, percent), "subset bigint, node bigint, smaller boolean")
    first = held.groupBy("subset").agg(F.min(F.when(F.col("smaller"), F.col("node"))).alias("b"), F.count("*").alias("n"))
    return held.join(first.where("n > 1 AND b IS NOT NULL"), "subset").select(F.col("node").alias("a"), "b").where("a != b")


def _hanging_together(percent: int):
    """Members of each list joined to others that they may be linked with, as few pairs as connect them."""
    def pairs(table: pa.Table) -> pa.Table:
        table = table.sort_by([("element", "ascending"), ("size", "ascending")]).combine_chunks()
        node, sizes = table.column("node").to_numpy(), table.column("size").to_numpy()
        data = table.column("signature").to_pylist()
        element = table.column("element").to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(element[1:] != element[:-1]) + 1, [len(element)]])
        found = []
        for first, last in zip(bounds, bounds[1:]):
            size, group = sizes[first:last], np.arange(last - first)
            width = np.array([len(d) for d in data[first:last]])
            for narrow in np.unique(width):
                # Sets with this many bits against the next larger ones, folded to as many.
                near = np.flatnonzero((width == narrow) | (width == 2 * narrow))
                bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(data[first + k], np.uint64).reshape(-1, narrow // 8)) for k in near])
                for at, k in enumerate(near[width[near] == narrow]):
                    other = np.flatnonzero((size[near] <= size[k] * 100 // percent) & (group[near] != group[k]) & (near > k))
                    if len(other):
                        apart = np.bitwise_count(bits[other] ^ bits[at]).sum(axis=1, dtype=np.int64)
                        both = size[near[other]] + size[k]
                        for j in near[other[apart <= both - 2 * shared(both, 0, percent)]]:
                            if group[j] != group[k]:
                                group[group == group[j]] = group[k]
                                found.append((node[first + k], node[first + j]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return pairs


def _list_members(nodes: DataFrame, light: int, percent: int) -> DataFrame:
    """Inverted lists (element, node, size, n) of the rarest elements, one of each kind of membership, without lists of one."""
    large = nodes.where(F.col("size") >= (light + 1) * percent // 100)
    entries = stored(large.select("node", F.explode("rare").alias("element")), "list-entries")
    lengths = entries.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(entries.join(lengths, "element").join(nodes.select("node", "size"), "node"), "long-lists")
    lists = members.groupBy("element", "n").agg(
        F.bit_xor(F.xxhash64("node")).alias("who"), F.sum(F.hash("node").cast("bigint")).alias("too"), F.max("size").alias("largest"))
    once = lists.where(F.col("largest") > light).groupBy("n", "who", "too").agg(F.min("element").alias("element")).select("element")
    return stored(members.join(once, "element"), "lists")


def _clusters(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Clusters (node, cluster) of sets that may be linked."""
    n_groups = members.count() // LIST_ROWS + 1
    parts = F.ceil(F.col("n") * 2 / LIST_MEMBERS).cast("int")
    # A long list is dealt out so that each two of its parts meet somewhere.
    own, other = F.pmod(F.hash("node"), parts), F.explode(F.sequence(F.lit(0), parts - 1))
    long = members.where(F.col("n") > LIST_MEMBERS).select("element", "node", "size", own.alias("own"), other.alias("other")).select(
        "element", "node", "size", F.xxhash64("element", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    short = members.where(F.col("n") <= LIST_MEMBERS).select(
        "element", "node", "size", F.pmod(F.hash("element"), F.lit(n_groups)).cast("bigint").alias("task"))
    rows = short.union(long).join(nodes.select("node", "signature"), "node")
    return components(rows.groupBy("task").applyInArrow(_hanging_together(percent), "a bigint, b bigint"))


def _linked(length: int, percent: int):
    """Links between parts of a block, as few as connect them: each set scans the lists of its elements."""
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = list(_sets(table.column("text").combine_chunks(), length))
        size = np.array([len(s) for s in sets])
        _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        lists = np.repeat(np.arange(len(sets)), size)[np.argsort(column, kind="stable")]
        start, ends = np.cumsum(n) - n, np.cumsum(size)
        part, node = table.column("part").to_numpy().copy(), table.column("node").to_numpy()
        found = []
        for k in range(len(sets)):
            if (part == part[k]).all():
                break
            mine = column[ends[k] - size[k]:ends[k]]
            times = n[mine]
            entries = lists[np.repeat(start[mine] - np.cumsum(times) + times, times) + np.arange(times.sum())]
            both = np.bincount(entries, minlength=len(sets))
            for j in np.flatnonzero((both >= shared(size, size[k], percent)) & (part != part[k])):
                if part[j] != part[k]:
                    part[part == part[j]] = part[k]
                    found.append((node[k], node[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def _heavy_links(documents: DataFrame, nodes: DataFrame, light: int, length: int, percent: int) -> DataFrame:
    """Links that connect all sets which large sets are linked with."""
    members = _list_members(nodes, light, percent)
    clusters = stored(_clusters(members, nodes, percent).join(nodes.select("node", "size", "place"), "node").withColumnRenamed(
        "component", "cluster"), "clusters")
    texts = stored(documents.join(clusters.select("place", "node"), "place").select("node", "text").dropDuplicates(["node"]), "cluster-texts")
    n_parts = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_ELEMENTS)).cast("int")
    # The set that meets most others joins each block of its cluster, so that a large group of copies connects at once.
    meets = members.groupBy("node").agg(F.sum("n").alias("meets"))
    about = clusters.join(meets, "node").groupBy("cluster").agg(n_parts.alias("parts"), F.max(F.struct("meets", "node"))["node"].alias("hub"))
    placed = stored(clusters.select("node", "cluster").join(about, "cluster"), "blocks")
    own = F.pmod(F.hash("node"), F.col("parts"))
    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = placed.where("node != hub").select("node", "cluster", own.alias("i")).union(
        placed.where("node = hub").select("node", "cluster", everywhere.alias("i")))

    def compared(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.join(texts, "node").groupBy(*keys).applyInArrow(_linked(length, percent), "a bigint, b bigint")

    near = stored(compared(blocks.withColumn("part", F.col("node")), "cluster", "i"), "links-in-blocks")
    # What is still apart in clusters of several blocks: sets outside the hub's part meet all others.
    joined = placed.where("parts > 1").join(components(near), "node", "left").select(
        "node", "cluster", "parts", "hub", F.coalesce("component", "node").alias("part"))
    main = joined.where("node = hub").select("cluster", F.col("part").alias("main"))
    joined = stored(joined.join(main, "cluster"), "undecided")
    rest = joined.where("part != main")
    rows = rest.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("rest_parts"))
    all_sides = joined.join(rows, "cluster").select(
        "node", "cluster", "part", own.alias("i"), F.explode(F.sequence(F.lit(0), F.col("rest_parts") - 1)).alias("j"))
    rest_sides = rest.join(rows, "cluster").select(
        "node", "cluster", "part", everywhere.alias("i"), F.pmod(F.hash("node"), F.col("rest_parts")).alias("j"))
    return near.union(compared(all_sides.union(rest_sides).distinct(), "cluster", "i", "j"))


def overlapping_groups(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT,
    light: int | None = None,
) -> DataFrame:
    """For each row of ``documents``: doc_id, n_shingles, component_id.

    Words are runs of non-blank characters, with A-Z lower-cased.  Two documents
    are linked if their sets of runs of ``shingle`` words overlap by at least
    ``percent`` of their union; ``component_id`` is the smallest id that links
    reach.  A text shorter than a run is one run.  A null or blank text has no
    runs and is linked with nothing.  Rows with a repeated or null id each come
    back and link others like any row.  ``light`` sets the largest size of sets
    joined by their subsets; by default it follows from the expected work.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("place"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    context = documents.sparkSession.sparkContext
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for row in documents.select("text").mapInArrow(_counted(shingle), "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[row.slot] = row.n
    described = stored(documents.select("doc_id", "place", "text").mapInArrow(
        _described(shingle, percent, context.broadcast(counts)),
        f"doc_id {id_type}, place bigint, node bigint, size bigint, signature binary, rare array<bigint>, elements array<bigint>, "
        "scanned bigint"), "sets")
    rest = ["size", "signature", "rare", "elements", "scanned"]
    nodes = stored(described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("place").alias("place"), *(F.first(c).alias(c) for c in rest)), "set-nodes")
    if light is None:
        sizes = nodes.where(F.col("size") <= LARGEST_LIGHT).groupBy("size").agg(F.count("*").alias("n"), F.sum("scanned").alias("scanned"))
        light = boundary({r["size"]: (r["n"], r["scanned"]) for r in sizes.collect()}, percent)
    links = _light_links(nodes, light, percent).union(_heavy_links(documents, nodes, light, shingle, percent))
    named = nodes.select("node", "doc_id").join(components(links), "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = F.col("doc_id").alias("component_id")
    linked = named.join(smallest, "component").select("node", "component_id")
    named = nodes.join(linked, "node", "left_anti").select("node", alone).union(linked)
    return described.select("doc_id", "node", "size").join(named, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
