"""Near-duplicate vectors with the same label, found on robustly pruned neighbour graphs.

Vectors are dealt to regions, and within these to smaller shards, around vectors
drawn as centres; each goes to the nearest few, so that shards overlap. Every
shard gets a flat graph of its own. The adjacency lists that a vector has in
different shards are united, which joins the graphs of a region into one, and a
greedy search from the shards' medoids finds near vectors that no shard had
together. From each vector the search then expands over all vectors in range.
Every link is verified by its cosine.

The result is audited: for a sample of vectors, all true links are counted. If
too few of them were found, everything is done again with more overlap.

Equal vectors are one node with a count, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import vector_graph
from ordermill.llm.components import connected_components
from ordermill.llm.corpus import checkpointed, read_corpus
from ordermill.llm.vector_graph import VectorGraph, components, medoid, pruned_neighbours, unit_vectors

SIMILARITY = 0.93
#: Vectors in a region or a shard, on average; one with over four times as many is dealt out again.
REGION_ROWS = 1 << 14
SHARD_ROWS = 1 << 10
#: Centres drawn at a time, which bounds what is sent to every task.
CENTRES = 20_000
#: How many of the nearest centres a vector goes to: at first, and at most.
OVERLAP = 2
MOST_OVERLAP = 16
#: Vectors whose links are counted in full, and the mean share of them that has to be found.
AUDITED = 500
RECALL = 0.98


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``node``, ``region``, ``embedding``, ``copies``: one row per label and vector that can have links."""
    usable = F.col("label").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    found = vectors.where(usable).groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    return found.select(F.monotonically_increasing_id().alias("node"), F.xxhash64("label", F.size("embedding")).alias("region"), "label", "embedding", "copies", "first_id")


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return unit_vectors(np.asarray(column.flatten()).reshape(len(column), -1))


def dealt_out(members: DataFrame, by: list[str], rows: int, overlap: int) -> DataFrame:
    """``members`` with the last column of ``by`` made finer, until no group is much larger than ``rows``.

    The other columns of ``by`` stay. A member of a large group goes to the
    groups of its ``overlap`` nearest centres, which are members drawn by a hash.
    """
    for turn in count():
        large = checkpointed(members.groupBy(by).count().where(F.col("count") > 4 * rows))
        total = large.agg(F.sum("count")).first()[0]
        if not total:
            return members
        share = min(overlap / rows, CENTRES / total)
        split = members.join(large.select(by), by, "left_semi")
        chance = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
        drawn = split.where(chance < share).select(*by, "node", "embedding").limit(2 * CENTRES).toPandas()
        centres = {key: (own.node.to_numpy(), unit_vectors(np.stack(own.embedding))) for key, own in drawn.groupby(by) if len(own) > overlap}
        members = checkpointed(_near_centres(split, by, centres, overlap).unionByName(members.join(large.select(by), by, "left_anti")))


def _near_centres(members: DataFrame, by: list[str], centres: dict[tuple, tuple[np.ndarray, np.ndarray]], overlap: int) -> DataFrame:
    known = members.sparkSession.sparkContext.broadcast(centres)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([np.asarray(batch[c]) for c in by], axis=1)
            for key in np.unique(keys, axis=0):
                rows = np.flatnonzero((keys == key).all(axis=1))
                own, inner = batch.take(pa.array(rows)), np.full((len(rows), 1), key[-1])
                if tuple(key.tolist()) in known.value:
                    nodes, units = known.value[tuple(key.tolist())]
                    nearest = np.argpartition(-(_units(own["embedding"]) @ units.T), overlap - 1, axis=1)[:, :overlap]
                    # The new name mixes the old one with the centre's, since a centre may serve several groups.
                    inner = (key[-1:].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + nodes[nearest].view(np.uint64)).view(np.int64)
                out = own.take(pa.array(np.repeat(np.arange(len(rows)), inner.shape[1])))
                yield out.set_column(out.schema.get_field_index(by[-1]), by[-1], pa.array(inner.ravel()))

    return members.mapInArrow(deal, members.schema)


def shard_edges(members: DataFrame) -> DataFrame:
    """``region``, ``node``, ``neighbours``, ``starts``: every shard's graph; ``starts`` marks its medoid."""

    def build(table: pa.Table) -> pa.Table:
        units, nodes = _units(table["embedding"]), table["node"].to_numpy()
        chosen = pruned_neighbours(units)
        used = chosen >= 0
        ends = np.append(0, np.cumsum(used.sum(axis=1))).astype(np.int32)
        starts = np.arange(len(nodes)) == medoid(units)
        return pa.table({"region": table["region"], "node": table["node"], "neighbours": pa.ListArray.from_arrays(pa.array(ends), pa.array(nodes[chosen[used]])), "starts": starts})

    return members.groupBy("region", "shard").applyInArrow(build, "region long, node long, neighbours array<long>, starts boolean")


def region_links(members: DataFrame, similarity: float) -> DataFrame:
    """``node``, ``links`` and ``root`` for the members of each region, with their united ``neighbours``.

    ``links`` counts vectors within ``similarity`` of the node, copies included. Two
    vectors that share several regions are counted in the first of these only.
    """

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        lists = table["neighbours"].combine_chunks()
        targets = np.asarray(lists.flatten())
        sources = np.repeat(np.arange(len(nodes)), np.asarray(lists.value_lengths()))
        places = np.minimum(np.searchsorted(nodes, targets), len(nodes) - 1)
        here = nodes[places] == targets
        graph = VectorGraph(_units(table["embedding"]), sources[here], places[here], np.flatnonzero(table["starts"].to_numpy()))
        graph.add_near(similarity)
        near = graph.cosines(graph.sources, graph.targets) >= similarity
        root = components(len(nodes), graph.sources[near], graph.targets[near])
        links, regions = np.zeros(len(nodes), np.int64), table["regions"].to_pylist()
        region, shared = table["region"][0].as_py(), np.array([len(r) > 1 for r in regions])
        for at in range(0, len(nodes), vector_graph.BLOCK):
            a, b = graph.within(np.arange(at, min(at + vector_graph.BLOCK, len(nodes))), similarity)
            apart = root[a] != root[b]
            if apart.any():
                root = components(len(nodes), np.append(np.arange(len(nodes)), a[apart]), np.append(root, b[apart]))
            both = shared[a] & shared[b]
            mine = ~both
            mine[both] = [min(set(regions[x]).intersection(regions[y])) == region for x, y in zip(a[both].tolist(), b[both].tolist(), strict=True)]
            np.add.at(links, a[mine], copies[b[mine]])
        return pa.table({"node": nodes, "links": links, "root": nodes[root]})

    return members.groupBy("region").applyInArrow(search, "node long, links long, root long")


def audited_recall(nodes: DataFrame, links: DataFrame, similarity: float, sample: int = AUDITED) -> float:
    """The mean share of a vector's links that ``links`` has, over ``sample`` vectors compared with all others.

    Vectors without links don't count; if there are no others, the result is 1.
    """
    drawn = nodes.orderBy(F.xxhash64("node"), "node").limit(sample).select("node", "region", "embedding").toPandas()
    queries = {region: (own.node.to_numpy(), unit_vectors(np.stack(own.embedding))) for region, own in drawn.groupby("region")}
    known = nodes.sparkSession.sparkContext.broadcast(queries)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions, ids = np.asarray(batch["region"]), np.asarray(batch["node"])
            for region in np.unique(regions).tolist():
                if region in known.value:
                    rows = np.flatnonzero(regions == region)
                    own, units = known.value[region]
                    near = (units @ _units(batch["embedding"].take(pa.array(rows))).T >= similarity) & (own[:, None] != ids[rows])
                    yield pa.RecordBatch.from_pydict({"node": own, "links": near @ np.asarray(batch["copies"])[rows]})

    exact = nodes.select("node", "region", "embedding", "copies").mapInArrow(compare, "node long, links long").groupBy("node").agg(F.sum("links").alias("exact")).where("exact > 0")
    return exact.join(links, "node").agg(F.coalesce(F.avg(F.least(F.col("links") / F.col("exact"), F.lit(1.0))), F.lit(1.0))).first()[0]


def vector_links(nodes: DataFrame, similarity: float, overlap: int) -> DataFrame:
    """``node``, ``links`` and ``root`` for distinct vectors; a node may have a row for each of its regions."""
    regions = dealt_out(nodes.select("node", "region", "embedding", "copies"), ["region"], REGION_ROWS, overlap)
    edges = shard_edges(dealt_out(regions.select("node", "region", "embedding", F.lit(0).cast("long").alias("shard")), ["region", "shard"], SHARD_ROWS, overlap))
    united = edges.groupBy("node").agg(
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.max("starts").alias("starts"),
    )
    return region_links(regions.join(united, "node"), similarity)


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``), with its links and group.

    Vectors with equal labels and lengths are linked if their cosine is at least
    ``similarity``. ``n_links`` counts a vector's links, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the vector with that id.
    Null vectors and labels, zero vectors and those with a null or infinite
    component have no links. Repeated rows are vectors of their own that link with
    each other. Other columns are not read.

    Raises ``RuntimeError`` if an audit shows that links are still missed at the
    largest overlap.
    """
    nodes = checkpointed(distinct_vectors(vectors))
    overlap = OVERLAP
    while True:
        links = checkpointed(vector_links(nodes, similarity, overlap))
        counted = links.groupBy("node").agg(F.sum("links").alias("links"))
        recall = audited_recall(nodes, counted, similarity)
        if recall >= RECALL:
            break
        if overlap >= MOST_OVERLAP:
            raise RuntimeError(f"only {recall:.3f} of the links were found")
        overlap *= 2
    groups = connected_components(links.select(F.col("node").alias("left"), F.col("root").alias("right")))
    grouped = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # A checkpoint, so that the copies of one vector can be split in the join.
    found = checkpointed(grouped.join(names, "component").join(counted, "node").select("label", "embedding", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"))
    joined = vectors.select("vec_id", "embedding", "label").join(found, ["label", "embedding"], "left")
    own = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), own.alias("component_id"), (F.col("vec_id") == own).alias("kept"))


def run_vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector in the embeddings table."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
