"""Exact Jaccard join of documents by their word n-grams, in metric space.

Jaccard distance is a metric, so documents can be joined by pivots:

1. Documents with the same set of shingles form one class and are compared once.
2. Two linked classes share one of their rarest shingles and are alike in size.
   Of the classes that share such a shingle and a band of sizes one is the pivot,
   and every other one joins its region, so linked classes always meet in a region.
3. Classes whose outlines show that they have no partner in the region leave it.
   Within the rest of the region further pivots create Voronoi cells.
   Windows from the triangle inequality replicate classes near a border into each
   cell that may hold a partner, and cells are split again until they are small.
4. Links of a region are reduced to a spanning forest, and the forests to
   connected components, so a group of copies never becomes all its pairs.

Regions with very many shingles are dealt to several tasks, each of which joins
two parts of the region; every two members still meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.columns import limit_batches, release_memory
from riskpanel.llm.components import connected_components
from riskpanel.llm.words import WHITESPACE, shingle_sets, word_blocks
from riskpanel.session import stored

SHINGLE_WORDS = 5
PERCENT = 80
SPAN = 1_000_000  # shingles that one task counts at a time
COMMON = 1 << 17  # most frequent shingles known to every task; sets an order only, never a result
REGION_SHINGLES = 2_000_000  # shingles that one task holds of each part of a region
FILTER_BITS = 1 << 26
SMALL_CELL = 64


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Id and shingle set of every row; the columns are id and text."""
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for block in word_blocks(batch.column(1), WHITESPACE):
            yield from zip(ids[block.first_row :], shingle_sets(block, SHINGLE_WORDS), strict=False)
        batch = ids = block = None
        release_memory()


def _class_of(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    spread = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return int((spread ^ (spread >> np.uint64(32))).sum().view(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and rows for shingles that recur within a span of documents."""
    names = ["doc_id", "n_shingles", "class", "shingle", "seen"]
    rows: list[tuple] = []
    span: list[np.ndarray] = []

    def flush() -> Iterator[pa.RecordBatch]:
        ids, sizes, classes = zip(*rows, strict=True)
        empty = pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), empty, empty], names
        )
        shingles, seen = np.unique(np.concatenate([*span, np.empty(0, np.uint64)]), return_counts=True)
        shingles, seen = shingles[seen > 1].view(np.int64), seen[seen > 1]
        none = pa.nulls(len(seen), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(shingles), pa.array(seen)], names)
        rows.clear()
        span.clear()
        release_memory()

    held, done = 0, set()
    for doc_id, shingles in _sets(batches):
        name = _class_of(shingles) if len(shingles) else None
        rows.append((doc_id, len(shingles), name))
        if name not in done:
            done.add(name)
            span.append(shingles)
            held += len(shingles)
        if held > SPAN or len(rows) > SPAN // 4:
            yield from flush()
            held, done = 0, set()
    if rows:
        yield from flush()


def outline(shingles: np.ndarray) -> bytes:
    """How many shingles start with each byte, up to 255.

    Outlines of two sets never differ by more than the sets themselves.
    """
    return np.minimum(np.bincount(shingles >> np.uint64(56), minlength=256), 255).astype(np.uint8).tobytes()


def with_possible_partner(outlines: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be linked to another one, judging by their outlines."""
    found = np.zeros(len(sizes), bool)
    outlines = outlines.astype(np.int16)
    for i in range(len(sizes)):
        if not found[i]:
            apart = np.abs(outlines - outlines[i]).sum(axis=1, dtype=np.int64)
            near = apart * (100 + percent) <= (100 - percent) * (sizes + sizes[i])
            near[i] = False
            if near.any():
                found |= near
                found[i] = True
    return found


def _rarest(common: np.ndarray, frequency: np.ndarray, percent: int):
    """For each class the shingles of which linked classes share at least one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        classes: list[int] = []
        found: list[np.ndarray] = []
        outlines: list[bytes] = []

        def flush() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate(found).view(np.int64))
            columns = [pa.array(classes, pa.int64()), lists, pa.array(outlines, pa.binary())]
            batch = pa.RecordBatch.from_arrays(columns, ["class", "shingles", "outline"])
            classes.clear()
            found.clear()
            outlines.clear()
            return batch

        for _, shingles in _sets(batches):
            if not len(shingles) or (name := _class_of(shingles)) in done:
                continue
            done.add(name)
            order = np.zeros(len(shingles), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                order = np.where(common[at] == shingles, frequency[at], 0)
            count = len(shingles) - -(-percent * len(shingles) // 100) + 1
            classes.append(name)
            outlines.append(outline(shingles))
            found.append(shingles[np.lexsort((shingles, order))[:count]] if order.any() else shingles[:count])
            if len(classes) == 5000:
                yield flush()
        if classes:
            yield flush()

    return run


def _filter_bits(hashes: DataFrame, bits: int) -> np.ndarray:
    """Which remainders occur among the hashes in the only column, as packed bits; bounded by ``bits``."""
    (name,) = hashes.columns
    words = hashes.select(F.pmod(name, F.lit(bits)).alias("place")).groupBy(F.expr("place div 64").alias("word"))
    words = words.agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    packed = np.zeros(bits // 64, np.int64)
    found = words.toArrow()  # columns, where rows would take the driver many times the memory
    packed[found["word"].to_numpy()] = found["bits"].to_numpy()
    return packed


def _keep_recurring(bits: Broadcast):
    """Drop most shingles that no other class has, before any of them is moved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            shingles, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
            place = shingles & (FILTER_BITS - 1)
            kept = (bits.value[place >> 6] >> (place & 63)) & 1 == 1
            ends = np.concatenate([[0], np.cumsum(kept)])[offsets - offsets[0]].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, shingles[kept])], batch.schema.names)

    return run


def _distances(sets: list[np.ndarray], pivot: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of intersection and union of each set with the pivot."""
    mark[pivot] = True
    sizes = np.array([len(x) for x in sets])
    shared = np.add.reduceat(mark[np.concatenate(sets)].astype(np.int64), np.cumsum(sizes) - sizes)
    mark[pivot] = False
    return shared, sizes + len(pivot) - shared


def link_region(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning forest of the links between sets, as pairs of positions.

    Sets are linked when their intersection is at least ``percent`` hundredths
    of their union.  No set may be empty.
    """
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(x) for x in sets])
    sets = np.split(codes, ends[:-1])
    mark = np.zeros(int(codes.max()) + 1, bool)
    group = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    window = 1 - percent / 100 + 1e-9

    def link(one: int, others: np.ndarray) -> None:
        for other in others.tolist():
            if group[one] != group[other]:
                links.append((one, other))
                group[group == group[other]] = group[one]

    def sweep(members: np.ndarray) -> None:
        """Compare each member that has not joined the first one's group with all others."""
        own = [sets[i] for i in members]
        for i in members.tolist():
            if i == members[0] or group[i] != group[members[0]]:
                shared, union = _distances(own, sets[i], mark)
                link(i, members[100 * shared >= percent * union])

    def join(members: np.ndarray) -> None:
        if len(np.unique(group[members])) < 2:
            return
        if len(members) <= SMALL_CELL:
            return sweep(members)
        own, pivot, away = [sets[i] for i in members], members[0], []
        for _ in range(8):  # each pivot is the member farthest from those before it
            shared, union = _distances(own, sets[pivot], mark)
            link(int(pivot), members[100 * shared >= percent * union])
            away.append(1 - shared / union)
            pivot = members[np.min(away, axis=0).argmax()]
        away = np.array(away)
        inside = away <= away.min(axis=0) + window
        if inside.sum(axis=1).max() > 0.8 * len(members):
            return sweep(members)
        for cell in inside:
            join(members[cell])

    join(np.arange(len(sets)))
    return links


def _link_part(percent: int):
    def run(region: pa.Table) -> pa.Table:
        nodes = region["node"].to_numpy()
        column = region["shingles"].combine_chunks()
        offsets = column.offsets.to_numpy()
        sets = np.split(column.flatten().to_numpy(), (offsets - offsets[0])[1:-1])
        pairs = link_region(sets, percent)
        column = sets = None
        release_memory()
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return run


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT, region_shingles: int = REGION_SHINGLES
) -> DataFrame:
    """Group documents whose word shingles overlap: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked when their shingle sets' intersection is at least
    ``percent`` hundredths of the union; ``component_id`` is the smallest id
    reachable by links.  There is one result row for each row.

    * Null and blank texts have no shingles and stay alone.
    * Texts shorter than a shingle are linked with texts of the same words.
    * Rows without an id get no component and link nothing.
    * Repeated ids are treated as further texts of the same document.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    described = stored(
        source.mapInArrow(_describe, "doc_id long, n_shingles long, class long, shingle long, seen long"), "shingles"
    )
    common = described.where("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    common = common.orderBy(F.desc("seen")).limit(COMMON).toArrow()
    shingles = common["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    rows = described.where("shingle is null").select("doc_id", "n_shingles", "class")
    classes = rows.where("doc_id is not null and class is not null").groupBy("class")
    classes = classes.agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"), F.first("n_shingles").alias("size"))

    rarest = _rarest(shingles[order], common["seen"].to_numpy().astype(np.int64)[order], percent)
    rare = stored(source.where("doc_id is not null").mapInArrow(rarest, "class long, shingles array<long>, outline binary"), "rare-shingles")
    outlines, prefixes = rare.select("class", "outline"), rare.select("class", "shingles")
    rare = rare.select("class", F.explode("shingles").alias("shingle"))
    shared = rare.groupBy("shingle").agg(F.min("class").alias("region"), F.max("class").alias("other"))
    shared = stored(shared.where("region < other").select("shingle"), "recurring-shingles")
    kept = _keep_recurring(spark.sparkContext.broadcast(_filter_bits(shared, FILTER_BITS)))
    rare = prefixes.mapInArrow(kept, "class long, shingles array<long>").select("class", F.explode("shingles").alias("shingle"))
    sized = rare.join(shared, "shingle").join(classes, "class")
    sized = sized.withColumn("band", F.explode(size_bands(F.col("size"), percent)))
    sized = stored(sized.select("shingle", "band", "class", "node", "size"), "shared-shingles")
    shared = sized.groupBy("shingle", "band").agg(F.min("class").alias("region"), F.max("class").alias("other"))
    members = sized.join(shared.where("region < other"), ["shingle", "band"])
    members = stored(members.select("region", "class", "node", "size").distinct(), "regions")

    members = stored(_possible_members(members, outlines, percent, region_shingles), "likely-regions")
    links = _region_links(source, members, percent)
    linked = connected_components(links)
    groups = (
        classes.join(linked, "node", "left")
        .where("component is not null or last > node")
        .select("class", F.coalesce("component", "node").alias("component_id"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.join(groups, "class", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def size_bands(size: Column, percent: int) -> Column:
    """Bands of set sizes; two linked sets are so alike in size that they share at least one."""
    width = -math.log(percent / 100) / 2 + 1e-9
    lowest = F.floor(F.log(size) / width).cast("int")
    return F.sequence(lowest, lowest + 2)


def _possible_members(members: DataFrame, outlines: DataFrame, percent: int, region_shingles: int) -> DataFrame:
    """Deal each region to tasks, two parts at a time, and keep the members that may have a partner there."""
    parts = members.groupBy("region").agg(F.ceil(F.sum("size") / region_shingles).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = members.join(parts, "region").select("region", "class", "node", "size", part.alias("part"), other.alias("other"))
    pair = F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")
    dealt = dealt.select("region", *pair, "class", "node", "size").join(outlines.dropDuplicates(["class"]), "class")

    def choose(region: pa.Table) -> pa.Table:
        shapes = np.frombuffer(b"".join(region["outline"].to_pylist()), np.uint8).reshape(-1, 256)
        kept = with_possible_partner(shapes, region["size"].to_numpy(), percent)
        return region.select(["region", "one", "two", "class", "node"]).filter(pa.array(kept))

    return dealt.groupBy("region", "one", "two").applyInArrow(choose, "region long, one int, two int, class long, node long")


def _region_links(source: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between classes of each part of each region."""
    kept = source.sparkSession.sparkContext.broadcast(_filter_bits(members.select(F.xxhash64("node")), FILTER_BITS))
    wanted = members.select("class").distinct()

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            known = (kept.value[place >> 6] >> (place & 63)) & 1
            chosen = batch.filter(pa.array(known.astype(bool)))
            for _, shingles in _sets([chosen]):
                if len(shingles):
                    lists = pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array([_class_of(shingles)]), lists], ["class", "shingles"])

    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("place")
    sets = source.where("doc_id is not null").select("doc_id", "text", place)
    sets = sets.mapInArrow(read_sets, "class long, shingles array<long>").join(wanted, "class").dropDuplicates(["class"])
    return members.join(sets, "class").groupBy("region", "one", "two").applyInArrow(_link_part(percent), "a long, b long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity of at least 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
