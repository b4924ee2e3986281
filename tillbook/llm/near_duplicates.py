"""Groups of near-duplicate documents.

A document is the set of its runs of ``SHINGLE`` words.  Equal sets are one node.

1. Nodes are sketched, and nodes that agree on a whole band of registers meet in
   that band's bucket.
2. In each bucket, all nodes are held against the one that meets most others, so
   a group of thousands of copies costs a comparison for each copy, not one for
   each pair.  A pair is rated by its sketches, then confirmed on the full sets.
3. Nodes that share a bucket and are still apart are compared in blocks of at
   most about ``BLOCK_NODES`` texts.  Only links leave a block.

Links make components.  Nothing is capped: a pair above the limit is missed only
if it agrees on none of the bands (5 in 10 million at a similarity of 0.8).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from tillbook.llm import setsketch, textbytes
from tillbook.llm.components import components
from tillbook.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
PERCENT = 80
#: Estimates may lie this far below the limit (over five standard errors) and still be confirmed on full sets.
MARGIN = 0.13
#: Texts that a task compares with each other at once, and shared shingles that it counts at once.
BLOCK_NODES = 256
BLOCK_SHINGLES = 4096


def _shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct runs of words; a shorter text is one run, an empty one has none."""
    if 0 < len(words) < length:
        return textbytes.runs(words, len(words))
    return np.unique(textbytes.runs(words, length))


def _node(shingles: np.ndarray) -> np.uint64:
    """The name of a set: equal for equal sets, whatever their order."""
    return np.bitwise_xor.reduce(shingles) ^ np.add.reduce(textbytes.mix(shingles))


def _sketched(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in textbytes.blocks(batch.column(1)):
                words = block.words()
                sets = [_shingles(words.hash[a:b], length) for a, b in zip(words.bounds, words.bounds[1:])]
                sizes = np.array([len(s) for s in sets])
                elements = np.concatenate(sets)
                registers = setsketch.sketch(elements, np.repeat(np.arange(len(sets)), sizes), len(sets))
                node = [_node(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(sets)),
                    pa.array(np.array(node, np.uint64).view(np.int64), mask=sizes == 0),
                    pa.array(sizes, pa.int64()),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                ], ["doc_id", "node", "size", "registers"])

    return rows


def _registers(column: pa.Array) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, np.uint16).reshape(-1, setsketch.REGISTERS)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            bands = setsketch.bands(_registers(batch.column("registers")))
            node = np.repeat(batch.column("node").to_numpy(), setsketch.BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(bands.view(np.int64).ravel()), pa.array(node)], ["band", "node"])


def _likely(least: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rated = setsketch.similarity(
                    _registers(batch.column("registers_a")), _registers(batch.column("registers_b")),
                    batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(rated >= least))

    return rows


def _sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    for block in textbytes.blocks(texts):
        words = block.words()
        for a, b in zip(words.bounds, words.bounds[1:]):
            yield _shingles(words.hash[a:b], length)


def _confirmed(length: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(_sets(batch.column("text_a"), length), _sets(batch.column("text_b"), length)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def _linked_within(length: int, percent: int):
    """Pairs of components that are linked within a block of texts, by counting shared shingles of all its pairs."""
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = list(_sets(table.column("text").combine_chunks(), length))
        size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), size)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(times[column] > 1)
        column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_SHINGLES):
            a, b = np.searchsorted(column, (first, first + BLOCK_SHINGLES))
            held = np.zeros((len(sets), BLOCK_SHINGLES), np.float32)
            held[owner[a:b], column[a:b] - first] = 1
            both += held @ held.T
        component = table.column("component").to_numpy()
        alike = 100 * both >= percent * (size[:, None] + size - both)
        a, b = np.nonzero(np.triu(alike & (component[:, None] != component), 1))
        return pa.table({"a": component[a], "b": component[b]})

    return links


def _links_to_hubs(members: DataFrame, nodes: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links between each node and the busiest node of each of its buckets."""
    busy = members.groupBy("node").agg(F.sum("n").alias("meets"))
    members = stored(members.join(busy, "node"), "bucket-members")
    hubs = members.groupBy("band").agg(F.max(F.struct("meets", "node"))["node"].alias("b"))
    pairs = members.join(hubs, "band").where("node != b").select(F.col("node").alias("a"), "b").distinct()

    def side(table: DataFrame, x: str) -> DataFrame:
        return table.select(*[F.col(c).alias(x if c == "node" else f"{c}_{x}") for c in table.columns])

    sketches = nodes.select("node", "size", "registers")
    likely = stored(pairs.join(side(sketches, "a"), "a").join(side(sketches, "b"), "b").mapInArrow(
        _likely(percent / 100 - MARGIN), "a bigint, b bigint"), "likely-pairs")
    full = likely.join(side(texts, "a"), "a").join(side(texts, "b"), "b")
    return stored(full.mapInArrow(_confirmed(length, percent), "a bigint, b bigint"), "links")


def _links_between_rest(members: DataFrame, joined: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links between components, from nodes that share a bucket but are not yet in one component (``joined``)."""
    named = members.select("band", "node").join(joined, "node")
    open_bands = named.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("band")
    rest = stored(named.join(open_bands, "band"), "undecided")
    # Components that meet in undecided buckets, directly or through others, form a cluster; it is compared in blocks.
    # Linking components, not their nodes, keeps a large group of copies down to a few links.
    first = rest.groupBy("band").agg(F.min("component").alias("b"))
    meeting = rest.select("band", F.col("component").alias("a")).distinct().join(first, "band").select("a", "b")
    clusters = components(meeting).select(F.col("node").alias("component"), F.col("component").alias("cluster"))
    nodes = rest.select("node", "component").distinct().join(clusters, "component")
    parts = nodes.groupBy("cluster").agg(F.ceil(F.count("*") * 2 / BLOCK_NODES).cast("int").alias("parts"))
    own = F.pmod(F.hash("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = nodes.join(parts, "cluster").select("node", "component", "cluster", own.alias("own"), other.alias("other"))
    blocks = blocks.join(texts, "node").select(
        "node", "component", "text", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return blocks.groupBy("cluster", "i", "j").applyInArrow(_linked_within(length, percent), "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT,
) -> DataFrame:
    """For each row of ``documents``: doc_id, n_shingles, component_id, kept.

    Words are runs of non-blank characters, with A-Z lower-cased.  Two documents
    are linked if their sets of runs of ``shingle`` words overlap by at least
    ``percent`` of their union; ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the document that has it.  A text shorter than a
    run is one run.  A null or blank text has no runs and is linked with nothing.
    Rows that repeat an id each come back, and a null id stays null and is kept.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sketched = stored(documents.mapInArrow(
        _sketched(shingle), f"doc_id {id_type}, node bigint, size bigint, registers binary"), "sketches")
    nodes = stored(sketched.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("registers").alias("registers")), "nodes")
    banded = nodes.select("node", "registers").mapInArrow(_banded, "band bigint, node bigint")
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(shared, "band"), "buckets")
    texts = _texts(documents, nodes.select("node", "doc_id").join(members.select("node").distinct(), "node"), shingle)
    links = _links_to_hubs(members, nodes, texts, shingle, percent)
    joined = stored(members.select("node").distinct().join(components(links), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")), "joined")
    wider = components(_links_between_rest(members, joined, texts, shingle, percent))
    wider = wider.select(F.col("node").alias("component"), F.col("component").alias("wider"))
    joined = joined.join(wider, "component", "left").select("node", F.coalesce("wider", "component").alias("component"))
    named = nodes.select("node", "doc_id").join(joined, "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    alone = nodes.join(named, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketched.select("doc_id", "node", "size").join(alone, "node", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _texts(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """One text of each wanted node (node, doc_id); where ids repeat, the one that has the node's set."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([_node(s) for s in _sets(batch.column("text"), length)], np.uint64).view(np.int64)
            yield batch.filter(pa.array(found == batch.column("node").to_numpy()))

    found = documents.join(wanted, "doc_id").select("node", "text").mapInArrow(own, "node bigint, text string")
    return stored(found, "texts").dropDuplicates(["node"])
