"""Groups of documents with nearly the same word n-grams, by an exact prefix-tree join."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.pieces import forget_pieces, text_groups
from logweave.llm.storage import stored, stored_for_now
from logweave.llm.text_blocks import FOLDED, IS_SPACE, TextBlock, text_blocks

#: Shingles of one slice of a group, which one task holds at a time.
SLICE_SHINGLES = 2_000_000
#: Most sets with a common signature that are compared pair by pair. A signature of more sets is crowded.
COMPARED_SETS = 32
#: Most bits of a set's sketch.
SKETCH_BITS = 1 << 16
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
STEP, PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def spread(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values that lets every bit depend on all others."""
    values = (values ^ (values >> np.uint64(32))) * PAIR
    values = (values ^ (values >> np.uint64(32))) * PAIR
    return values ^ (values >> np.uint64(32))


def word_hashes(block: TextBlock, words: np.ndarray) -> np.ndarray:
    """64-bit hashes of a block's words, A to Z in lower case."""
    if not len(words):
        return np.zeros(0, np.uint64)
    place = np.arange(len(block.data)) - np.repeat(np.append(0, words), np.diff(np.append(np.append(0, words), len(block.data))))
    powers = np.cumprod(np.append(np.uint64(1), np.full(place.max(), STEP)))
    values = np.where(IS_SPACE[block.data], np.uint64(0), BYTE_VALUES[FOLDED[block.data]] * powers[place])
    return spread(np.add.reduceat(values, words))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, its distinct shingles of ``size`` words as sorted 64-bit hashes.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    for block in text_blocks(texts):
        words = block.word_starts()
        hashes = word_hashes(block, words)
        for start, end in zip(np.searchsorted(words, block.starts), np.searchsorted(words, block.ends), strict=True):
            own, count = hashes[start:end], min(size, end - start)
            if not count:
                yield np.zeros(0, np.uint64)
                continue
            found = np.full(len(own) - count + 1, count, np.uint64)
            for k in range(count):
                found = found * STEP + own[k:len(own) - count + 1 + k]
            yield np.unique(spread(found))


class PartSignatures:
    """Signatures of which two sets share at least one if their Jaccard similarity reaches ``percent``.

    Sets that similar differ in at most k elements. With the hash range cut into
    k + 1 parts and some spare ones, more than the spare ones hold the same
    elements in both. k depends on the sizes, so sizes fall into classes with a
    number of parts each, and a set that can match one of the next class takes
    that class's parts too. Parts of a single element, which common phrases
    fill, are left out as long as no more than the spare ones are that small.
    Large sets have a few more parts, so that they share signatures beyond the
    first: a set in no more crowded signatures than that can do without these.
    """

    def __init__(self, percent: int, longest: int = 1 << 31):
        self.percent, ratio = percent, 100 / percent
        self.bounds = [1]
        while self.bounds[-1] < longest:
            self.bounds.append(max(self.bounds[-1] + 1, int(np.ceil(self.bounds[-1] * ratio))))

    def most_different(self, size_class: int) -> int:
        """In how many elements two sets that similar can differ."""
        return (100 - self.percent) * 2 * (self.bounds[size_class + 1] - 1) // (100 + self.percent)

    def parts(self, size_class: int) -> tuple[int, int]:
        """Parts of a class, and how many of them may be left out without a loss."""
        differ = self.most_different(size_class)
        spare = differ // 5 + 1 if differ else 0
        return differ + 1 + spare + self.further(differ), spare

    @staticmethod
    def further(differ: int) -> int:
        return min(differ // 10, 6)

    def needless(self, size: int) -> int:
        """How many signatures a set of ``size`` shingles can do without and still share one with every set that similar."""
        if not size:
            return 0
        return self.further(self.most_different(self.size_class(size)))

    def size_class(self, size: int) -> int:
        return int(np.searchsorted(self.bounds, size, "right")) - 1

    def of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.zeros(0, np.uint64)
        own = self.size_class(len(shingles))
        classes = [own, own + 1] if 100 * len(shingles) >= self.percent * self.bounds[own + 1] else [own]
        found = []
        for size_class in classes:
            parts, spare = self.parts(size_class)
            part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            large = np.diff(np.append(first, len(shingles))) > 1
            key = np.uint64(size_class << 32)
            signatures = spread(np.add.reduceat(spread(shingles), first) + spread(key + part[first]))
            if parts - np.count_nonzero(large) <= spare:
                found.append(signatures[large])
                continue
            found.append(signatures)
            if parts - len(first) > spare:  # two such sets may have nothing but empty parts in common
                found.append(spread(spread(key + np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first]))))
        return np.concatenate(found)


def sketch(shingles: np.ndarray, bits: int = 0) -> bytes:
    """For each of ``bits`` buckets (else about as many as shingles), whether it holds an odd number of them.

    Every shingle that only one of two sets has changes one bit, so two sketches
    differ in no more bits than their sets in shingles.
    """
    bits = bits or min(SKETCH_BITS, max(64, 1 << int(len(shingles)).bit_length()))
    held = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((held & 1).astype(bool), bitorder="little").tobytes()


def may_link(a: bytes, b: bytes, shingles: int, percent: int) -> bool:
    """Whether sets with these sketches and so many shingles together can have a Jaccard similarity of ``percent``."""
    short, long = sorted((a, b), key=len)
    value, size = int.from_bytes(long, "little"), 8 * len(long)
    while size > 8 * len(short):
        size //= 2
        value = (value >> size) ^ (value & ((1 << size) - 1))
    return (100 + percent) * (value ^ int.from_bytes(short, "little")).bit_count() <= (100 - percent) * shingles


class Node:
    """A run of tokens that the sets ``low`` to ``high`` of a sorted list have in common."""

    __slots__ = ("begins", "children", "depth", "high", "least", "low", "most", "run")

    def __init__(self, run: np.ndarray, depth: int, low: int, high: int, sizes: np.ndarray):
        self.run, self.depth, self.low, self.high = run, depth, low, high
        self.least, self.most = int(sizes[low:high].min()), int(sizes[low:high].max())
        self.children: list[Node] = []
        self.begins: list[int] = []


def prefix_tree(sets: list[np.ndarray]) -> Node:
    """The tree of a sorted list of distinct sets, each in the common order of tokens; unbranched runs are one node."""
    sizes = np.array([len(s) for s in sets])
    shared = [0]
    for a, b in zip(sets, sets[1:], strict=False):
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        shared.append(int(differ[0]) if len(differ) else n)
    shared_with_last = np.array([*shared, 0])
    root = Node(np.zeros(0, np.int64), 0, 0, len(sets), sizes)
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if node.high - node.low == 1 and node.depth == len(sets[node.low]):
            continue
        inner = shared_with_last[node.low + 1:node.high]
        cuts = [node.low, *(node.low + 1 + np.flatnonzero(inner == node.depth)).tolist(), node.high]
        node.begins = cuts[:-1]
        for low, high in zip(cuts, cuts[1:], strict=False):
            depth = int(shared_with_last[low + 1:high].min()) if high - low > 1 else len(sets[low])
            child = Node(sets[low][node.depth:depth], depth, low, high, sizes)
            node.children.append(child)
            if depth > node.depth:  # else a set that ends where its node ends
                waiting.append(child)
    return root


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label per set, equal for sets linked by chains of Jaccard similarity of at least ``percent``.

    The sets stand in a prefix tree with their commonest tokens first. Each one
    walks the tree and adds up what it has in common with a run once for all
    sets behind it. It enters only branches with sets of other groups whose
    sketches are close to its own, and leaves one when what remains can't reach
    the least overlap.
    """
    lengths = [len(s) for s in sets]
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(counts), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    ordered = [np.sort(s) for s in np.split(place[token], np.cumsum(lengths)[:-1])]
    keys = [s.astype(">u4").tobytes() for s in ordered]
    distinct: list[int] = []
    row_of = np.empty(len(sets), np.int64)
    for i in sorted(range(len(sets)), key=keys.__getitem__):
        if not distinct or keys[i] != keys[distinct[-1]]:
            distinct.append(i)
        row_of[i] = len(distinct) - 1
    rows = [ordered[i] for i in distinct]
    root, present = prefix_tree(rows), np.zeros(len(counts), bool)
    sizes, group = np.array([len(r) for r in rows]), np.arange(len(rows))
    bits = min(SKETCH_BITS, max(64, 2 << int(sizes.mean()).bit_length()))
    sketches = np.frombuffer(b"".join(sketch(sets[i], bits) for i in distinct), np.uint64).reshape(len(rows), -1).T.copy()

    def likely(row: int) -> list[int]:
        """Later rows of other groups that may link with this one."""
        size, others = sizes[row], sizes[row + 1:]
        differ = np.bitwise_count(sketches[:, row + 1:] ^ sketches[:, row, None]).sum(axis=0, dtype=np.int32)
        near = (100 + percent) * differ <= (100 - percent) * (others + size)
        near &= (group[row + 1:] != group[row]) & (100 * np.minimum(others, size) >= percent * np.maximum(others, size))
        return (np.flatnonzero(near) + row + 1).tolist()

    def walk(row: int, wanted: list[int]) -> None:
        own = rows[row]
        waiting = [(root, 0, 0, len(wanted))]  # a node, the overlap before it, and which of the wanted rows it holds
        while waiting:
            node, overlap, first, last = waiting.pop()
            if len(node.run):
                overlap += int(np.count_nonzero(present[node.run]))
                left = min(len(own) - int(np.searchsorted(own, node.run[-1], "right")), node.most - node.depth)
                if (100 + percent) * (overlap + left) < percent * (len(own) + node.least):
                    continue
            if not node.children:
                if group[node.low] != group[row] and (100 + percent) * overlap >= percent * (len(own) + node.depth):
                    group[group == group[node.low]] = group[row]
                continue
            while first < last:
                child = node.children[bisect_right(node.begins, wanted[first]) - 1]
                end = bisect_left(wanted, child.high, first, last)
                waiting.append((child, overlap, first, end))
                first = end

    for row, own in enumerate(rows):
        if wanted := likely(row):
            present[own] = True
            walk(row, wanted)
            present[own] = False
    return group[row_of]


def only_likely(docs: DataFrame, wanted: DataFrame, bits: int = 1 << 23) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) that may be among the nodes ``wanted``, so that few texts are shuffled.

    A table of hashed ids, 64 to a row and no larger for any input, passes all
    wanted rows and a few others. It is a join, as a second Python step in a task
    would keep one more Python worker, with all that it remembers, on each core.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(bits))
    word, bit = lambda c: F.shiftright(place(c), 6), lambda c: (place(c) % 64).cast("int")
    marks = wanted.groupBy(word("node").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit("node"))).alias("marks"))
    return docs.join(F.broadcast(marks), word("doc_id") == F.col("word")).filter(F.getbit("marks", bit("doc_id")) == 1).select("doc_id", "text")


def paired_slices(members: DataFrame, links: DataFrame) -> DataFrame:
    """Deal the sets of large blocks out to pairs of slices (columns slice and other), so that a task holds two slices.

    Sets that ``links`` ties to their block's first set are one group already
    and have slices of their own. Each slice of the others meets every slice of
    the block, so all pairs of sets meet but those of two tied ones.
    """
    tied = links.select(F.col("a").alias("node"), "b").distinct()
    placed = members.select("node", "component", (F.length("shingles") / 8).alias("size")).join(tied, "node")
    placed = stored(placed.select("node", "component", "size", (F.col("b") != F.col("component")).alias("apart")), "apart")
    slices = lambda apart: F.ceil(F.sum(F.when(F.col("apart") == apart, F.col("size")).otherwise(0)) / SLICE_SHINGLES).cast("int")
    counts = placed.groupBy("component").agg(slices(True).alias("free"), slices(False).alias("fixed")).filter("free > 0")
    place = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    own = F.when(F.col("apart"), place("free")).otherwise(F.col("free") + place("fixed"))
    numbered = placed.join(counts, "component").select("node", "free", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("free") + F.col("fixed") - 1)).alias("met"))
    pairs = numbered.filter("own <> met AND least(own, met) < free").select("node", F.least("own", "met").alias("slice"), F.greatest("own", "met").alias("other"))
    return members.select("node", "component", "shingles").join(pairs, "node")


def signature_pairs(holders: DataFrame) -> DataFrame:
    """Pairs a and b of sets (column held) that share a signature, once each.

    Of a crowded signature come its sets instead, as a, with the signature as b.
    """
    group = Window.partitionBy("signature").orderBy("held")
    before, after = F.lag("held").over(group), F.lead("held").over(group)
    shared = (holders.withColumns({"before": before, "after": after})
              .filter("(before IS NOT NULL OR after IS NOT NULL) AND NOT before <=> held"))
    everyone = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = shared.select("signature", "held", (F.count("held").over(everyone) > COMPARED_SETS).alias("crowded"),
                           F.collect_list("held").over(group.rowsBetween(-COMPARED_SETS, -1)).alias("earlier"))
    return ranked.select(F.col("held").alias("a"), F.explode(F.when(F.col("crowded"), F.array("signature")).otherwise(F.col("earlier"))).alias("b"), "crowded").distinct()


def ngram_groups(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Group the documents (doc_id, text) whose sets of ``size``-word shingles are alike.

    Two documents link when their Jaccard similarity is at least ``percent``;
    components of links are exact. Returns doc_id, n_shingles and component_id
    (the smallest doc_id reachable by links). A, B, ... count as a, b, ...; null
    texts and texts without words have no shingles and no links. Documents with
    equal doc_id count as one, and null ids link with nothing. Other columns are ignored.

    Equal sets are one node from the start. Every pair that can link has a
    signature in common. Sketches rule out most other pairs that have one, so
    that a shared passage doesn't chain unlike texts into one block. The sets of
    a block then meet in a prefix tree.
    """
    signatures = PartSignatures(percent)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        for batch in (group for whole in batches for group in text_groups(whole)):
            sizes, sums, sketches, found, known = [], [], [], [], set()
            for shingles in shingle_sets(batch.column("text"), size):
                sizes.append(len(shingles))
                sums.append((int(np.add.reduce(shingles)), int(np.add.reduce(spread(shingles ^ STEP)))) if len(shingles) else (0, 0))
                sketches.append(sketch(shingles))
                found.append(np.zeros(0, np.uint64) if sums[-1] in known else signatures.of(shingles))  # copies have the same ones
                known.add(sums[-1])
            both = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy()), pa.array(sketches, pa.binary()),
                 pa.array([signatures.needless(n) for n in sizes], pa.int32()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)))],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "sketch", "needless", "signatures"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = texts.filter("doc_id IS NOT NULL")
    described_sets = known.mapInArrow(
        describe, "doc_id long, n_shingles long, sum_a long, sum_b long, sketch binary, needless int, signatures array<long>")
    with stored_for_now(described_sets, "shingles") as described:
        # Equal sets: one node, named by its smallest document.
        same_set = ["n_shingles", "sum_a", "sum_b"]
        leaders = stored(described.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("leader"), F.first("sketch").alias("sketch"), F.first("needless").alias("needless")), "sets")
        nodes = stored(described.select("doc_id", *same_set).join(leaders.drop("sketch", "needless"), same_set, "left")
                       .select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("leader")), "nodes")
        found = stored(signature_pairs(described.select(F.explode("signatures").alias("signature"), F.col("sum_a").alias("held"))), "pairs")

    # Sets that can't do without their crowded signatures are tied to the first such set of each.
    crowded = found.filter("crowded").select(F.col("a").alias("sum_a"), F.col("b").alias("signature"))
    bound = crowded.groupBy("sum_a").count().join(leaders, "sum_a").filter(F.col("count") > F.col("needless")).select("sum_a", F.col("leader").alias("a"))
    crowds = stored(crowded.join(bound, "sum_a").select("a", F.min("a").over(Window.partitionBy("signature")).alias("b")).distinct(), "crowds")

    # Pairs of sets that may link. Two that are tied to the same set already share a block.
    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "shingles"))
            yield batch.filter(pa.array([may_link(a, b, n, percent) for a, b, n in zip(*columns, strict=True)], pa.bool_())).select(["a", "b"])

    hubs = crowds.groupBy(F.col("a").alias("leader")).agg(F.min("b").alias("hub"))
    known_sets = leaders.join(hubs, "leader", "left")
    pairs = found.filter("NOT crowded")
    for end in ("a", "b"):
        ends = known_sets.select(F.col("sum_a").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("leader", "n_shingles", "sketch", "hub")))
        pairs = pairs.join(ends, end)
    apart = pairs.filter("hub_a IS NULL OR hub_b IS NULL OR hub_a <> hub_b")
    ties = apart.select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b"), "sketch_a", "sketch_b", (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("shingles"))
    blocks = connected_components(ties.mapInArrow(likely, "a long, b long").unionByName(crowds))

    # Sets of the documents that share a block, in slices that a task can hold.
    sizes = nodes.filter("doc_id = leader").select("leader", "n_shingles").dropDuplicates(["leader"])
    placed = blocks.join(sizes, F.col("node") == F.col("leader")).select("node", "component", "n_shingles")
    slices = placed.groupBy("component").agg(F.ceil(F.sum("n_shingles") / SLICE_SHINGLES).cast("int").alias("slices"))
    placed = placed.join(slices, "component").withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))

    def to_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "component", "slices", "slice")), pa.array(sets, pa.binary())],
                                             ["node", "component", "slices", "slice", "shingles"])

    members = stored(only_likely(known, placed).join(placed, F.col("doc_id") == F.col("node")).select("node", "component", "slices", "slice", "text")
                     .mapInArrow(to_sets, "node long, component long, slices int, slice int, shingles binary"), "members")

    def link(rows: pa.Table) -> pa.Table:
        forget_pieces()
        ids = rows["node"].to_numpy()
        label = linked_groups([np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]], percent)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, label, ids)
        return pa.table({"a": rows["node"], "b": pa.array(smallest[label])})

    # In a block of many slices, each slice also gets the block's first set. What isn't tied to that one meets the whole block.
    whole = members.filter("slices = 1 OR node <> component")
    first = members.filter("slices > 1 AND node = component").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    links = stored(whole.unionByName(first).groupBy("component", "slice").applyInArrow(link, "a long, b long"), "links")
    more = paired_slices(members.filter("slices > 1"), links).groupBy("component", "slice", "other").applyInArrow(link, "a long, b long")
    components = connected_components(links.unionByName(more))

    grouped = (nodes.join(components, F.col("leader") == F.col("node"), "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "leader").alias("component_id")))
    unnamed = texts.filter("doc_id IS NULL").mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array([len(s) for s in shingle_sets(b.column("text"), size)], pa.int64()), b.column("doc_id")],
                                                    ["doc_id", "n_shingles", "component_id"]) for b in batches),
        "doc_id long, n_shingles long, component_id long")
    return grouped.unionByName(unnamed)
