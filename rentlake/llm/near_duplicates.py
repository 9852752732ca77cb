"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

A document's set holds its distinct word shingles. Its signature begins with one 16-bit
MinHash value for each of 48 hash functions; two sets differ in about (1 - similarity) * 48
of them. These are split into 12 chunks of 4, and every document is filed under each
chunk with each one value left out. Two documents share an entry if some chunk differs in
at most one value; at a similarity of 0.8, about one pair in a billion does not.

The rest of the signature holds the least shingle in each of 64 ranges of hashes. It makes
the estimate of a pair's similarity sharper before whole texts are compared.

Equal sets are one class from the start. Each class is compared with one leader, the most
central class that it shares an entry with, and belongs to its cluster if their signatures
are close; confirmed links join groups. What is left are pairs of classes in different
groups. Within a cluster, where most signatures are close, they are compared in blocks, by
matrix products over whole shingle sets. Across clusters, only pairs that share an entry and
have close signatures are, so that texts with little more than a common passage cost next
to nothing, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from rentlake.llm.graph import components
from rentlake.llm.storage import checkpointed
from rentlake.llm.words import Words, chunks, mix, shingle_hashes, span_hashes, split_words

CHUNKS, CHUNK = 12, 4
FILED = CHUNKS * CHUNK
RANGES = 64
VALUES = FILED + RANGES
#: A class whose signature differs from its leader's in more of the filed values is not in its cluster.
MAX_DISTANCE = 30
#: Standard deviations by which signatures may differ more than expected at the least similarity; about one pair in 10^7 does.
DEVIATIONS = 6
#: Classes of one side of a block, and their shingles, at most on average.
BLOCK, BLOCK_SHINGLES = 1000, 1_000_000
#: Classes of an entry that are compared with each other at once.
ENTRY_BLOCK = 2000
_COLUMNS = 8192

_FACTORS = np.random.default_rng(71).integers(1, 2**63, (2, VALUES), dtype=np.uint64) | np.uint64(1)


def _shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, one after another, and where each text's begin.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    count = np.diff(words.first)
    text = words.text_of_word()
    starts = np.flatnonzero(np.arange(len(text)) + size <= words.first[1:][text])
    short = np.flatnonzero((count > 0) & (count < size))
    hashes = np.concatenate([shingle_hashes(words.hashes, size)[starts], span_hashes(words.hashes, words.first[:-1][short], words.first[1:][short])])
    of = np.concatenate([text[starts], short])
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], np.searchsorted(of[new], np.arange(len(count) + 1))


def _sign(size: int):
    """Each document's set size, set hash and signature; no signature for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sets, first = _shingle_sets(split_words(part.column("text"), lower=True), size)
                count = np.diff(first)
                full = np.flatnonzero(count)
                values = np.zeros((part.num_rows, VALUES), np.uint16)
                if len(full):
                    for i in range(FILED):
                        least = np.minimum.reduceat((sets ^ _FACTORS[0, i]) * _FACTORS[1, i], first[:-1][full])
                        values[full, i] = mix(least) & np.uint64(0xFFFF)
                    place = np.repeat(np.arange(len(count)), count) * RANGES + (sets >> np.uint64(58)).astype(np.int64)
                    least = np.flatnonzero(np.diff(place, prepend=-1))
                    values[place[least] // RANGES, FILED + place[least] % RANGES] = sets[least] & np.uint64(0xFFFF) | np.uint64(1)  # 0 tells an empty range
                name = span_hashes(sets, first[:-1], first[1:]).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc"), part.column("version"), pa.array(count, pa.int64()), pa.array(name, mask=count == 0),
                    pa.array([v.tobytes() for v in values], pa.binary(), mask=count == 0),
                ], ["doc", "version", "size", "class", "signature"])

    return run


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """File each class under every chunk of its signature with one value left out, whose number is in the entry's last 6 bits."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES).astype(np.uint64)
        keys = []
        for i in range(FILED):
            key = np.full(len(values), i, np.uint64)
            for j in range(i - i % CHUNK, i - i % CHUNK + CHUNK):
                if j != i:
                    key = mix(key * np.uint64(65_537) + values[:, j])
            keys.append(key & ~np.uint64(63) | np.uint64(i))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys or [np.zeros(0, np.uint64)]).view(np.int64)), pa.array(np.tile(batch.column("class").to_numpy(), FILED))], ["entry", "class"])


@F.arrow_udf(BooleanType())
def _within_distance(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (np.frombuffer(b"".join(s.to_pylist()), np.uint16).reshape(-1, VALUES)[:, :FILED] for s in (a, b))
    return pa.array((x != y).sum(axis=1) <= MAX_DISTANCE)


def _confirm(size: int, percent: int):
    """Keep the pairs of texts whose whole shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                (x, at), (y, by) = (_shingle_sets(split_words(part.column(c), lower=True), size) for c in ("text", "other_text"))
                same = np.array([len(np.intersect1d(x[at[i] : at[i + 1]], y[by[i] : by[i + 1]], assume_unique=True)) for i in range(part.num_rows)], np.int64)
                linked = 100 * same >= percent * (np.diff(at) + np.diff(by) - same)
                yield part.select(["a", "b"]).filter(pa.array(linked))

    return run


def _may_link(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether signatures, or their filed values alone, differ no more than those of similar enough sets."""
    filled = FILED + ((x[:, FILED:] | y[:, FILED:]) != 0).sum(axis=1)
    share = 1 - percent / 100
    return (x != y).sum(axis=1) <= filled * share + DEVIATIONS * np.sqrt(filled * share * (1 - share))


def _first_shared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The number of the first entry that the signatures of each pair share."""
    differ = (x != y)[:, :FILED].reshape(-1, CHUNKS, CHUNK)
    chunk = (differ.sum(axis=2) <= 1).argmax(axis=1)
    return chunk * CHUNK + differ[np.arange(len(chunk)), chunk].argmax(axis=1)


def _close_pairs(percent: int, once: bool = False):
    """Pairs of classes in one part, of different clusters and groups, whose sizes and signatures are close.

    Rows come sorted by part and size. Each is compared with the next one, the one after that
    and so on, all rows at once, until the sizes differ too much. With ``once``, a pair is
    given in one of its parts only: rows then also have the number of their ``entry``, and
    their ``block`` where a part is to compare two blocks with each other.
    """

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        part, size, name, cluster, group = (rows.column(c).to_numpy() for c in ("part", "size", "class", "cluster", "group"))
        entry, block = (rows.column(c).to_numpy() for c in ("entry", "block")) if once else (None, None)
        values = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
        filed = np.ascontiguousarray(values[:, :FILED])
        stop = np.searchsorted(part, part, "right")
        a, step = np.arange(len(part)), 0
        while len(a):
            step += 1
            a = a[a + step < stop[a]]
            a = a[100 * size[a] >= percent * size[a + step]]
            b = a + step
            asked = (cluster[a] != cluster[b]) & (group[a] != group[b])
            if once:
                asked &= (block[a] != block[b]) | (block[a] < 0)
            x, y = a[asked], b[asked]
            close = _may_link(filed[x], filed[y], percent)
            x, y = x[close], y[close]
            close = _may_link(values[x], values[y], percent)
            if once:
                close &= _first_shared(values[x], values[y]) == entry[x]
            x, y = name[x[close]], name[y[close]]
            if len(x):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part").to_numpy()
            last = int(np.searchsorted(part, part[-1]))  # the last part may go on in the next batch
            if rest and (last or rest[-1].column("part")[-1].as_py() != part[0]):
                yield from pairs(pa.Table.from_batches([*rest, batch.slice(0, last)]))
                rest = []
            elif last:
                yield from pairs(pa.Table.from_batches([batch.slice(0, last)]))
            rest.append(batch.slice(last))
        if rest:
            yield from pairs(pa.Table.from_batches(rest))

    return run


def _links_across_clusters(entries: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes of different clusters that share an entry but are not in one group yet."""
    # An entry with very many classes is dealt over parts, one for any two of its blocks.
    blocks = F.ceil(F.col("members") / ENTRY_BLOCK).cast("int")
    block = F.pmod(F.xxhash64("class"), blocks).cast("int")
    dealt = entries.select("class", "entry", block.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    part = F.xxhash64("entry", F.least("own", "other"), F.greatest("own", "other"))
    parts = dealt.select("class", part.alias("part"), F.col("entry").bitwiseAND(63).alias("entry"), F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("block"))
    rows = parts.join(classes, "class").repartition("part").sortWithinPartitions("part", "size")
    close = checkpointed(rows.mapInArrow(_close_pairs(percent, once=True), "a long, b long"))
    return _confirmed(close, texts, size, percent)


def _compare_blocks(size: int, percent: int):
    """Links between the two sides of a block pair: for each left class, one to each group that it reaches."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        left = rows.column("left").to_numpy()
        name, group = rows.column("class").to_numpy(), rows.column("group").to_numpy()
        sets, first = _shingle_sets(split_words(rows.column("text").combine_chunks(), lower=True), size)
        count = np.diff(first)
        row = np.repeat(np.arange(len(count)), count)
        _, column = np.unique(sets, return_inverse=True)
        # Only shingles of both sides count for the intersections.
        of_left = np.bincount(column, left[row])
        both = (of_left > 0) & (of_left < np.bincount(column))
        row, column = row[both[column]], (np.cumsum(both) - 1)[column[both[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        sides = [np.flatnonzero(left), np.flatnonzero(~left)]
        place = np.zeros(len(count), np.int64)
        for side in sides:
            place[side] = np.arange(len(side))
        same = np.zeros([len(side) for side in sides])
        for begin in range(0, int(both.sum()), _COLUMNS):
            part = slice(*np.searchsorted(column, [begin, begin + _COLUMNS]))
            held = [np.zeros((len(side), _COLUMNS), np.float32) for side in sides]
            for matrix, of_side in zip(held, (left[row[part]], ~left[row[part]])):
                matrix[place[row[part][of_side]], column[part][of_side] - begin] = 1
            same += held[0] @ held[1].T
        union = count[sides[0]][:, None] + count[sides[1]][None, :] - same
        a, b = np.nonzero((100 * same >= percent * union) & (group[sides[0]][:, None] != group[sides[1]][None, :]))
        _, one = np.unique(np.stack([a, group[sides[1]][b]]), axis=1, return_index=True)
        return pa.table({"a": name[sides[0]][a[one]], "b": name[sides[1]][b[one]]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def _links_within_clusters(classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes of one cluster that are not in one group yet.

    The classes outside a cluster's largest group are compared with all others, in blocks.
    """
    groups = classes.groupBy("cluster", "group").agg(F.count("*").alias("members"), F.sum("size").alias("shingles"))
    sizes = groups.groupBy("cluster").agg(F.max(F.struct("members", "group", "shingles")).alias("largest"), F.sum("members").alias("members"), F.sum("shingles").alias("shingles")).where("members > largest.members")

    def blocks(members: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(members / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")

    sizes = sizes.select("cluster", F.col("largest.group").alias("largest"), blocks(F.col("members"), F.col("shingles")).alias("blocks"), blocks(F.col("members") - F.col("largest.members"), F.col("shingles") - F.col("largest.shingles")).alias("left_blocks"))
    rows = checkpointed(classes.select("class", "cluster", "group").join(sizes, "cluster"))
    own, left_own = (F.pmod(F.xxhash64("class"), F.col(n)).cast("int") for n in ("blocks", "left_blocks"))
    every = rows.select("class", "group", "cluster", F.lit(False).alias("left"), F.explode(F.sequence(F.lit(0), F.col("left_blocks") - 1)).alias("i"), own.alias("j"))
    asked = rows.where("group <> largest").select("class", "group", "cluster", F.lit(True).alias("left"), left_own.alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
    compared = every.union(asked).join(texts, "class")
    return compared.groupBy("cluster", "i", "j").applyInArrow(_compare_blocks(size, percent), "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of classes ``a`` and ``b`` whose texts are similar enough."""
    both = pairs.join(texts.withColumnRenamed("class", "a"), "a").join(texts.withColumnsRenamed({"class": "b", "text": "other_text"}), "b")
    return both.mapInArrow(_confirm(size, percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``, ``kept``, ``first_of_group``.

    Documents are linked if their shingle sets' intersection is at least ``percent`` % of
    their union, after A-Z are lower-cased. ``component_id`` is the smallest id reachable by
    links, ``kept`` marks the document that has it. Where an id repeats with other texts,
    ``first_of_group`` tells which of its rows leads the group. A null or wordless text has an
    empty set and is linked with nothing. A null id counts as larger than any other.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    signed = checkpointed(source.mapInArrow(_sign(shingle), "doc long, version long, size long, class long, signature binary"))
    classes = checkpointed(signed.where("size > 0").groupBy("class").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "version")).alias("example"), F.first("size").alias("size"), F.first("signature").alias("signature")))
    entries = classes.select("class", "signature").mapInArrow(_entries, "entry long, class long")
    shared = entries.groupBy("entry").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("members")).where("low <> high").select("entry", "members")
    entries = checkpointed(entries.join(shared, "entry"))

    # Only texts that share an entry are compared; they are taken from the documents once.
    examples = classes.join(entries.select("class").distinct(), "class", "left_semi").select("class", "example.doc", "example.version")
    texts = source.join(examples, source["doc"].eqNullSafe(examples["doc"]) & (source["version"] == examples["version"]))
    texts = texts.select("class", "text").dropDuplicates(["class"]).persist(StorageLevel.DISK_ONLY)

    central = entries.groupBy("class").agg(F.sum("members").alias("shared"))
    leaders = entries.join(central, "class").groupBy("entry").agg(F.max(F.struct("shared", "class")).alias("leader"))
    pairs = entries.join(leaders, "entry").groupBy("class").agg(F.max("leader").alias("leader")).select(F.col("class").alias("a"), F.col("leader.class").alias("b")).where("a <> b")
    near = pairs.join(classes.withColumnsRenamed({"class": "a", "size": "size_a", "signature": "signature_a"}).drop("example"), "a")
    near = near.join(classes.withColumnsRenamed({"class": "b", "size": "size_b", "signature": "signature_b"}).drop("example"), "b")
    near = near.where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")).where(_within_distance("signature_a", "signature_b")).select("a", "b")
    near = checkpointed(near)
    links = checkpointed(_confirmed(near, texts, shingle, percent))
    clusters = near.select(F.col("a").alias("class"), F.col("b").alias("cluster"))
    groups = components(links).select(F.col("node").alias("class"), F.col("component").alias("group"))
    found = classes.select("class", "size", "signature").join(entries.select("class").distinct(), "class", "left_semi").join(clusters, "class", "left").join(groups, "class", "left")
    found = checkpointed(found.select("class", "size", "signature", F.coalesce("cluster", "class").alias("cluster"), F.coalesce("group", "class").alias("group")))
    links = links.union(_links_within_clusters(found, texts, shingle, percent)).union(_links_across_clusters(entries, found, texts, shingle, percent))
    group = components(links)
    texts.unpersist()

    # The first document of a group is found before it is joined back, however many copies the group has.
    rows = signed.join(group, F.col("class") == F.col("node"), "left").select("doc", "version", "size", F.coalesce("component", "class").alias("group_id"))
    first = rows.where("group_id is not null").groupBy(F.col("group_id").alias("of_group")).agg(F.min("doc").alias("first_doc"), F.min(F.struct(F.col("doc").isNull(), "doc", "version")).alias("first"))
    rows = rows.join(first, F.col("group_id") == F.col("of_group"), "left")
    component = F.when(F.col("group_id").isNull(), F.col("doc")).otherwise(F.col("first_doc"))
    return rows.select(
        F.col("doc").alias("doc_id"), F.col("version").alias("text_hash"), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.col("doc").eqNullSafe(component).alias("kept"), (F.col("group_id").isNull() | (F.col("version") == F.col("first.version")) & F.col("doc").eqNullSafe(F.col("first.doc"))).alias("first_of_group"),
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` less all but one document of each near-duplicate group.

    The one with the smallest id stays, once if its row repeats. Documents without words all stay.
    """
    first = near_duplicate_groups(docs, shingle, percent, doc_id, text).where("first_of_group")
    first = first.select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("nameless"), F.col("text_hash").alias("version"), (F.col("n_shingles") == 0).alias("empty")).distinct()
    number = F.col(doc_id).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(number, F.lit(0)).alias("id"), number.isNull().alias("nameless"), F.xxhash64(text).alias("version"), F.monotonically_increasing_id().alias("place"))
    # The join leaves repeated rows in one place, so that telling them apart moves no text again.
    rows = rows.join(first, ["id", "nameless", "version"]).withColumn("place", F.when(F.col("empty"), F.col("place")))
    return rows.dropDuplicates(["id", "nameless", "version", "place"]).select("row.*")
