"""Exact similarity join on word shingles, by token combinations.

Two texts link when the Jaccard similarity of their sets of shingles reaches a
threshold. Sets that link differ in few shingles, so if the shingles are dealt
into more classes than that, some classes are the same in both. Each set is
therefore indexed by the combination of all its shingles in a class, half a
dozen at a time. Classes are ranges of shingle hashes, and how many there are
depends on the size band of the larger set; a set that could link with a larger
one of the next band is indexed for both.

Shingles that many texts hold are counted beforehand. A class with none but
frequent shingles tells little, and is left out wherever the other classes are
enough to find every link. Small sets that leave too many classes empty are
indexed by the single shingles of their prefix as well. No link is missed, and
texts that merely share a passage rarely meet.

Every set also has a sketch: for each of 512 ranges of hashes, whether it holds an
odd number of shingles there. Two sets differ in at least as many shingles as their
sketches do in bits, so most sets that merely meet are told apart without reading
them. The others are verified in two rounds:

1. Of those that meet and could link, each set goes to one other, its hub. Every
   pair that comes together at a hub is verified. This ties large groups of near
   copies together while each set travels once.
2. Sets that meet, could link and are still in different groups form clusters, in
   which every pair is verified. Large clusters are dealt into slices, and each two
   slices are a cell.

A link is thus found in the second round unless the first has tied its ends already.
Copies with equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.llm.arrow import rows_of_key, text_blocks, whole_keys
from staybook.llm.tables import read, staged
from staybook.llm.words import Hasher, mix, shingle_sets
from staybook.operators.graph import connected_components

BAND = 1.6  # each size band ends at this times where it starts
SKETCH_BITS = 512
CELL_ROWS = 256  # sets that are verified together
FEW = 32
MEETING_ROWS = 2048  # sets of one combination that are compared by sketch at once
SENT_KEY = 8  # numbers that a key takes in a broadcast table, beside its cells
SENT_MOST = 8_000_000  # numbers in one such table
PASSES_MOST = 8  # with more passes over the texts than this, they are shuffled instead
FREQUENT = 3  # documents of one batch that make a shingle a candidate for the frequent ones
FREQUENT_MOST = 200_000  # frequent shingles sent to every task; which ones they are never changes the result


def fingerprint(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    counts = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def could_link(sizes: np.ndarray, sketches: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets `a` and `b` could link, by their sizes and sketches."""
    differ = np.bitwise_count(sketches[a] ^ sketches[b]).sum(-1, dtype=np.int64)
    total, smaller = sizes[a] + sizes[b], np.minimum(sizes[a], sizes[b])
    return ((100 + percent) * differ <= (100 - percent) * total) & (100 * smaller >= percent * (total - smaller))


def possible_pairs(keys: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int,
                   asked: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equal key, which are consecutive, whose sets could link. Of keys
    with many rows, each row that is `asked` meets all others."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lengths = np.diff(np.append(starts, len(keys)))
    few = np.repeat(lengths <= FEW, lengths)
    for step in range(1, min(FEW, int(lengths.max(initial=0)))):
        a = np.flatnonzero((keys[step:] == keys[:-step]) & few[:-step])
        a = a[could_link(sizes, sketches, a, a + step, percent)]
        yield a, a + step
    for start, length in zip(starts[lengths > FEW], lengths[lengths > FEW]):
        rows = np.arange(start, start + length)
        firsts = rows if asked is None else rows[asked[rows]]
        for at in range(0, len(firsts), FEW):
            a, b = np.nonzero(could_link(sizes, sketches, firsts[at:at + FEW, None], rows[None], percent))
            a, b = firsts[at + a], rows[b]
            yield a[a != b], b[a != b]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few pairs that tie the same items together as the given ones do: each item
    that is not the first of its group, with that first."""
    items, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    label = np.arange(len(items))
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if (after == label).all():
            break
        label = after
    tied = np.flatnonzero(label != np.arange(len(items)))
    return items[label[tied]], items[tied]


def band_ends(longest: int = 1 << 40) -> np.ndarray:
    """Largest set size of each band."""
    ends = [1]
    while ends[-1] < longest:
        ends.append(max(ends[-1] + 1, int(ends[-1] * BAND)))
    return np.array(ends)


def combinations(shingles: np.ndarray, percent: int, ends: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """Keys of a set, for its own size band and, if a larger partner can be in
    it, the next; and how many of them a linked set has at least.

    Two linked sets differ in at most `errors` classes. If more classes than
    that hold a rare shingle, one of them is the same in both, so only those
    are indexed; the partner indexes that class too, as it holds the same. A
    set that indexes all its classes may have a partner that indexes only
    those with a rare shingle, so one shared key is all that is certain."""
    n = len(shingles)
    own = int(np.searchsorted(ends, n))
    rare = np.ones(n, bool)
    if len(frequent):
        rare = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] != shingles
    out, least = [], n
    for band in range(own, int(np.searchsorted(ends, n * 100 // percent)) + 1):
        errors = int(ends[band]) * 2 * (100 - percent) // (100 + percent)
        classes = errors + 2 + errors // 8
        of = ((shingles >> np.uint64(32)) * np.uint64(classes)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        keys = np.add.reduceat(mix(shingles + np.uint64(band)), first) + of[first] * np.uint64(0x2545F4914F6CDD1D)
        telling = np.logical_or.reduceat(rare, first)
        keys = keys[telling] if telling.sum() > errors else keys
        out.append(keys)
        least = min(least, max(1, int(telling.sum()) - errors))
        if len(first) <= errors:  # all classes that two such sets have in common could be empty
            prefix = shingles[:n - -(-n * percent // 100) + 1]
            out.append(mix(prefix + np.uint64(band)) * np.uint64(0x9E3779B97F4A7C15))
    return mix(np.concatenate(out)), least


def _set_batches(batches, column: str, size: int):
    hasher = Hasher()
    for batch in batches:
        for first, end, data, starts in text_blocks(batch, column):
            words, owner = hasher.words(data, starts)
            yield batch.slice(first, end - first), shingle_sets(words, owner, end - first, size)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links tie it to, all pairs compared."""
    sizes = np.array([len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[token]
    token, row = place[token[keep]], row[keep]
    order = np.argsort(token, kind="stable")
    token, row = token[order], row[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(token, [low, low + width])
        table = np.zeros((len(sets), width), np.float32)
        table[row[a:b], token[a:b] - low] = 1
        both += table @ table.T
    both = np.rint(both).astype(np.int64)
    link = 100 * both >= percent * (sizes[:, None] + sizes[None] - both)
    label = np.arange(len(sets))
    while True:
        low = np.where(link, label[None], len(sets)).min(1)
        low = np.minimum(label, low)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def similarity_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                      percent: int = 85) -> DataFrame:
    """`key, n_shingles, component_id` for every row: the size of its set and
    the smallest key reachable by links, itself included. Null or wordless
    texts have no shingles and link with nothing. Rows with a null key are
    kept but link with nothing. Rows that repeat a key are compared each."""
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))

    def measure(batches):
        held: list[np.ndarray] = []

        def common():
            tokens, docs = np.unique(np.concatenate(held), return_counts=True)
            at = np.flatnonzero(docs >= FREQUENT)
            nothing = pa.nulls(len(at))
            return pa.RecordBatch.from_arrays(
                [nothing.cast(key_type), nothing.cast(pa.int64()), nothing.cast(pa.int64()), nothing.cast(pa.binary()),
                 pa.array(tokens[at].view(np.int64)), pa.array(docs[at])], names=names)

        names = ["_key", "n", "node", "sketch", "shingle", "docs"]
        for part, sets in _set_batches(batches, "_text", words):
            key_type, nothing = part.column(0).type, pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([fingerprint(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()), nothing, nothing], names=names)
            held += sets
            if sum(map(len, held)) > 4_000_000:
                yield common()
                held.clear()
        if held:
            yield common()

    def index(batches):
        ends = band_ends()
        for _, sets in _set_batches(batches, "_text", words):
            once = {fingerprint(s): s for s in sets if len(s)}
            keys = [combinations(s, percent, ends, frequent) for s in once.values()]
            if keys:
                sizes = [len(k) for k, _ in keys]
                nodes = np.repeat(np.fromiter(once, np.int64, len(once)), sizes)
                least = np.repeat(np.array([n for _, n in keys], np.int32), sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([k for k, _ in keys]).view(np.int64)), pa.array(nodes), pa.array(least)],
                    names=["combination", "node", "least"])

    def shared(batches):
        held = None  # the last row waits for the next one
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            combination, node = np.asarray(rows.column(0)), np.asarray(rows.column(1))
            same = (combination[1:] == combination[:-1]) & (node[1:] != node[:-1])
            again = np.concatenate([[held is not None and matched], same]) | np.concatenate([same, [False]])
            matched = bool(again[-1])
            yield rows.slice(0, rows.num_rows - 1).filter(pa.array(again[:-1]))
            held = rows.slice(rows.num_rows - 1)
        if held is not None and matched:
            yield held

    def arrays(part):
        bits = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint64).reshape(part.num_rows, -1)
        return np.asarray(part["node"]), np.asarray(part["n"]), bits

    def tied_sets(parts, asked=False):
        for part, keys in parts:
            node, n, bits = arrays(part)
            minor = np.asarray(part["minor"]) if asked else None
            firsts, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b in possible_pairs(keys, n, bits, percent, minor):
                if asked:
                    group = np.asarray(part["group"])
                    a, b = a[group[a] != group[b]], b[group[a] != group[b]]
                first, other = forest(node[a], node[b])
                firsts.append(first)
                others.append(other)
            hub, node = forest(np.concatenate(firsts), np.concatenate(others))
            yield pa.RecordBatch.from_arrays([pa.array(hub), pa.array(node)], names=["hub", "node"] if not asked else ["src", "dst"])

    def choose(batches):
        def pieces():  # sets with one combination need not all meet here
            for batch in batches:
                if batch.num_rows:
                    combination = np.asarray(batch["combination"])
                    new = np.concatenate([[True], combination[1:] != combination[:-1]])
                    new[::CELL_ROWS] = True
                    yield batch, np.cumsum(new)

        yield from tied_sets(pieces())

    def compare(batches):
        yield from tied_sets(((part, np.asarray(part["part"])) for part in whole_keys(batches, "part")), True)

    kind = rows.schema["_key"].dataType.simpleString()
    counted = staged(rows.mapInArrow(measure, f"_key {kind}, n long, node long, sketch binary, shingle long, docs long"), "set-sizes")
    measured = counted.where("docs is null").select("_key", "n", "node", "sketch")
    frequent = np.sort(np.asarray(
        counted.where("docs is not null").groupBy("shingle").agg(F.sum("docs").alias("docs"))
        .orderBy(F.desc("docs"), "shingle").limit(FREQUENT_MOST).select("shingle").toArrow()["shingle"]
    ).astype(np.int64).view(np.uint64))
    columns = "combination long, node long, least int"
    together = staged(rows.where("_key is not null").select("_text").mapInArrow(index, columns)
                      .repartition("combination").sortWithinPartitions("combination", "node")
                      .mapInArrow(shared, columns), "shared-combinations")
    # a set that shares fewer combinations with all others than it would with one linked set has no link
    alive = together.groupBy("node").agg(F.count("*").alias("c"), F.min("least").alias("least")).where("c >= least")
    sets = measured.where("_key is not null and node is not null").groupBy("node").agg(
        F.min("_key").alias("_key"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    meeting = staged(together.join(alive.select("node"), "node", "left_semi").select("combination", "node")
                     .join(sets.drop("_key"), "node"), "meeting-sets")

    def load(batches):
        for part, sets in _set_batches(batches, "_text", words):
            yield pa.RecordBatch.from_arrays(
                [part.column(1), pa.array([fingerprint(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["cells", "node", "shingles"])

    def verify(batches):
        for cell in rows_of_key(batches, "cell"):
            nodes, at = np.unique(np.asarray(cell["node"]), return_index=True)
            held = cell["shingles"].take(pa.array(at)).to_pylist()
            sets = [np.frombuffer(s, np.uint64) for s in held]
            if len(sets) < 2:
                continue
            label = linked_groups(sets, percent)
            tied = np.flatnonzero(label != np.arange(len(sets)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[tied]), pa.array(nodes[label[tied]])], names=["src", "dst"])

    def texts_of(wanted: DataFrame) -> DataFrame:
        """The texts of `wanted` keys with their `cells`. These are small beside the
        texts, which stay where they are: each pass over them gets a bounded part."""
        sent = wanted.agg(F.coalesce(F.sum(F.size("cells") + SENT_KEY), F.lit(0))).first()[0]
        passes = sent // SENT_MOST + 1
        if passes > PASSES_MOST:
            return rows.join(wanted, "_key")
        part = F.pmod(F.xxhash64("_key"), F.lit(passes))
        return reduce(DataFrame.unionByName, [
            rows.join(F.broadcast(wanted.where(part == i)), "_key") for i in range(passes)])

    def verified(cells: DataFrame) -> DataFrame:
        """The links among sets (`node`) that are in one `cell`."""
        wanted = staged(cells.groupBy("node").agg(F.collect_set("cell").alias("cells"))
                        .join(sets.select("node", "_key"), "node").select("_key", "cells"), "cells")
        return staged(texts_of(wanted).select("_text", "cells")
                      .mapInArrow(load, "cells array<long>, node long, shingles binary")
                      .select(F.explode("cells").alias("cell"), "node", "shingles")
                      .repartition("cell").sortWithinPartitions("cell").mapInArrow(verify, "src long, dst long"), "links")

    def dealt(groups: DataFrame, group: str) -> DataFrame:
        """Rows of `group, node` with the `slices` of the group and their own `slice`."""
        slices = groups.groupBy(group).agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("slices"))
        return groups.join(slices, group).withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))

    hubs = meeting.repartition("combination").sortWithinPartitions("combination", "node") \
        .mapInArrow(choose, "hub long, node long").groupBy("node").agg(F.min("hub").alias("hub"))
    guests = dealt(staged(hubs, "hubs"), "hub")
    hosts = guests.select(F.col("hub").alias("node"), "hub", "slice").distinct()
    links = verified(guests.select("node", "hub", "slice").unionByName(hosts)
                     .select("node", F.xxhash64("hub", "slice").alias("cell")))

    tied = connected_components(links)
    grouped = meeting.join(tied, "node", "left").withColumn("group", F.coalesce("component", "node"))
    shares = grouped.groupBy("combination", "group").agg(F.count("*").alias("c")).groupBy("combination").agg(
        F.max(F.struct("c", "group")).alias("most"), F.sum("c").alias("c"), F.count("*").alias("groups"))
    # the largest group of a combination is dealt out, all others meet each part of it
    minor = F.col("group") != F.col("most.group")
    parts = F.ceil(F.col("c") / MEETING_ROWS).cast("int")
    apart = grouped.join(shares.where("groups > 1"), "combination").select(
        "combination", "node", "n", "sketch", "group", minor.alias("minor"), F.explode(
            F.when(minor, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), parts).cast("int")))
        ).alias("at")).withColumn("part", F.xxhash64("combination", "at")).drop("combination", "at")
    unclear = connected_components(apart.repartition("part").sortWithinPartitions("part")
                                   .mapInArrow(compare, "src long, dst long"))
    clusters = dealt(staged(unclear, "unclear-sets"), "component")
    each = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.xxhash64(
        "component", F.least("slice", other), F.greatest("slice", other)))
    groups = connected_components(links.unionByName(verified(clusters.select("node", F.explode(each).alias("cell")))))
    labelled = measured.join(groups, "node", "left").withColumn("_group", F.coalesce("component", "node"))
    smallest = measured.where("_key is not null and node is not null").join(groups, "node", "left").groupBy(
        F.coalesce("component", "node").alias("_group")).agg(F.min("_key").alias("_smallest"))
    return labelled.join(smallest, "_group", "left").select(
        F.col("_key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull() | F.col("_key").isNull(), F.col("_key")).otherwise(F.col("_smallest"))
        .alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85% alike."""
    return similarity_groups(read(spark, folder, "documents"))
