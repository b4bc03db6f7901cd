"""Near-duplicate detection by the weighted Jaccard similarity of word shingles.

1. Each text becomes a bag of its runs of five words.  Equal bags are one item from here on.
2. A BagMinHash signature of each bag is cut into bands; bags that share a band meet.
3. The members of a meeting are linked to its first member, so links grow in line with a
   meeting's size.  Links that look similar by signature are verified on the two whole
   bags: sum(min) / sum(max) of the counts must reach the threshold.  Connected bags
   form a class.
4. Where a meeting still holds several classes, its members are linked to the one that
   met most others, often the original that all others were copied from.
5. Meetings that even then hold several classes are cut into blocks, and bags of
   different classes that may be similar are compared all with all on their whole bags.
   So no link between classes is lost to an estimate.  Only links that join two classes
   leave the task.
6. The document with the smallest id stands for its class.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spectraframe.llm.bag_minhash import signatures
from spectraframe.llm.components import connected_components
from spectraframe.llm.shingles import mix, shingle_hashes
from spectraframe.plans.joins import sized_side
from spectraframe.plans.workspace import materialize_table

WORDS = 5
THRESHOLD = 0.8
# 21 bands of 6 components: bags of similarity 0.8 meet with a probability of 0.998.
BANDS, BAND_WIDTH = 21, 6
COMPONENTS = BANDS * BAND_WIDTH
BLOCK = 500  # members of a meeting in one block; a task compares two blocks at most
BLOCK_BYTES = 64_000_000  # and how large their bags may be together
MARGIN = 0.2  # links whose estimate is this far below the threshold need no verification
SLICE_BYTES = 1_000_000
SLICE_TEXTS = 500  # a signature takes about as much memory for a short text as for a long one

DOUBT = 3.5  # standard deviations by which a signature may underrate a pair

LINKS = "array<struct<a: bigint, b: bigint>>"
LINK_LIST = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
SIGNATURE = "bag binary, bands array<bigint>, sketch binary, grams binary"


def _text_slices(texts: pa.Array):
    """Offsets and bytes of runs of at most ``SLICE_TEXTS`` texts of about ``SLICE_BYTES``; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right") - 1)
        last = min(last, first + SLICE_TEXTS)
        yield offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def _signature_rows(offsets: np.ndarray, data: np.ndarray, words: int):
    texts = len(offsets) - 1
    hashes, owner = shingle_hashes(data, offsets, words)
    # Text number and 44 bits of the hash in one value, which sorts each text's bag.
    keys, counts = np.unique((owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)), return_counts=True)
    owner, grams = (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1)
    points = signatures(owner, mix(grams), counts, texts, COMPONENTS)
    bands = np.zeros((texts, BANDS), np.uint64)
    for k in range(BAND_WIDTH):
        bands = mix(bands + points[:, k::BAND_WIDTH] + np.arange(BANDS, dtype=np.uint64))
    bands, sketches = bands.view(np.int64), (points >> np.uint64(8)).astype(np.uint8)
    cuts = np.searchsorted(owner, np.arange(texts + 1))
    short = (grams >> np.uint64(12)).astype(np.uint32)
    for i in range(texts):
        part = slice(cuts[i], cuts[i + 1])
        bag = hashlib.blake2b(grams[part].tobytes() + counts[part].tobytes(), digest_size=16).digest()
        yield bag, bands[i] if cuts[i] < cuts[i + 1] else [], sketches[i].tobytes(), np.repeat(short[part], counts[part]).tobytes()


def bag_signatures(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """The stored signature of each text's bag of shingles, with ``row``, ``id`` and ``text_hash``."""

    @F.arrow_udf(SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        rows = [row for part in _text_slices(texts) for row in _signature_rows(*part, words)]
        bags, bands, sketches, grams = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [
                pa.array(bags, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(sketches, pa.binary()),
                pa.array(grams, pa.binary()),
            ],
            ["bag", "bands", "sketch", "grams"],
        )

    signed = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id).cast("bigint").alias("id"),
        F.xxhash64(text).alias("text_hash"),
        sign(F.col(text)).alias("signature"),
    )
    return materialize_table(signed.select("row", "id", "text_hash", "signature.*"), "bag-signatures")


def _sketch_matrix(members: pa.StructArray) -> np.ndarray:
    return np.frombuffer(b"".join(members.field("sketch").to_pylist()), np.uint8).reshape(len(members), -1)


def star_links(meetings: DataFrame, rank: Column) -> DataFrame:
    """Distinct links (``a``, ``b``) of each row to the first one in each of its ``meetings`` (``band``, ``row``).

    ``rank`` is a struct that orders the rows and has a field ``row``.
    """
    first = meetings.groupBy("band").agg(F.min(rank).alias("best"), F.count("*").alias("n")).where("n > 1")
    first = sized_side(first.select("band", F.col("best.row").alias("first")))
    linked = meetings.select("band", "row").join(first, "band").where("row <> first")
    return linked.select(F.least("row", "first").alias("a"), F.greatest("row", "first").alias("b")).distinct()


def plausible_links(links: DataFrame, bags: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Those ``links`` whose signatures agree about as much as those of similar bags do."""

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), COMPONENTS) for x in (a, b))
        return pa.array((a == b).mean(axis=1) >= threshold - MARGIN)

    a, b = (bags.select(F.col("row").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    return links.join(a, "a").join(b, "b").where(alike("sketch_a", "sketch_b")).select("a", "b")


def between_classes(links: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``links`` whose ends are in different classes by ``roots`` (``node``, ``root``)."""
    a, b = (roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
    both = links.join(a, "a", "left").join(b, "b", "left")
    return both.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def mixed_meetings(meetings: DataFrame, roots: DataFrame) -> DataFrame:
    """Meetings of more than two rows that hold several classes by ``roots``: ``band``, ``row``, ``size`` and ``root``."""
    labelled = meetings.select("band", "row", "size").join(sized_side(roots), F.col("row") == F.col("node"), "left")
    labelled = labelled.select("band", "row", "size", F.coalesce("root", "row").alias("root"))
    several = labelled.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("a"), F.max("root").alias("b"))
    several = sized_side(several.where("n > 2 and a < b").select("band"))
    return materialize_table(labelled.join(several, "band", "left_semi"), "mixed-meetings")


def meeting_blocks(mixed: DataFrame) -> DataFrame:
    """Distinct sets of ``rows`` of :func:`mixed_meetings`, with a number each (``block``).

    Every two rows of a meeting that are in different classes are together in one set.
    A large class has blocks of its own, which never meet one another; small classes share
    theirs.  So a row is repeated for the blocks of other classes only.
    """
    load = F.sum(F.lit(1 / BLOCK) + F.col("size") / BLOCK_BYTES).alias("load")
    classes = mixed.groupBy("band", "root").agg(load).withColumn("owner", F.when(F.col("load") > 0.5, F.col("root")).otherwise(-1))
    owners = classes.groupBy("band", "owner").agg(F.ceil(F.sum("load")).alias("parts"))
    totals = owners.groupBy("band").agg(F.sum("parts").alias("total"))
    others = owners.join(totals, "band").select(
        "band", "total", F.col("owner").alias("other"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("other_part")
    )
    members = mixed.join(classes.select("band", "root", "owner"), ["band", "root"]).join(owners, ["band", "owner"])
    mine, other = F.struct("owner", "part"), F.struct(F.col("other").alias("owner"), F.col("other_part").alias("part"))
    return materialize_table(
        members.withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")))
        .join(others, "band")
        .where((F.col("total") == 1) | ((mine != other) & ((F.col("owner") != F.col("other")) | (F.col("owner") == -1))))
        .groupBy("band", F.least(mine, other), F.greatest(mine, other))
        .agg(F.array_sort(F.collect_list("row")).alias("rows"))
        .select(F.xxhash64("rows").alias("block"), "rows")
        .distinct(),
        "meeting-blocks",
    )


def _contested(rows: np.ndarray, sketches: np.ndarray, sizes: np.ndarray, roots: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Sets of rows that may reach ``threshold`` with a row of another class, by signature and size.

    Rows of different sets can't reach it with each other.
    """
    least = threshold - DOUBT * np.sqrt(threshold * (1 - threshold) / sketches.shape[1])
    label = np.arange(len(rows))
    for i, one in enumerate(sketches):
        later = i + 1 + np.flatnonzero(roots[i + 1 :] != roots[i])
        later = later[np.minimum(sizes[later], sizes[i]) >= threshold * np.maximum(sizes[later], sizes[i])]
        near = later[(sketches[later] == one).mean(axis=1) >= least]
        if (label[near] != label[i]).any():
            label[np.isin(label, label[near])] = label[i]
    order = np.argsort(label, kind="stable")
    sets = np.split(rows[order], np.flatnonzero(np.diff(label[order])) + 1)
    return [np.sort(x) for x in sets if len(x) > 1]


def _joining_links(rows: np.ndarray, roots: np.ndarray, bags: list[bytes], threshold: float) -> list[tuple[int, int]]:
    """Links of at least ``threshold`` that join different classes, after comparing all bags with all."""
    sizes = np.array([len(bag) // 4 for bag in bags])
    starts = np.cumsum(sizes) - sizes
    grams = np.frombuffer(b"".join(bags), np.uint32).astype(np.uint64)
    # The bags are sorted: numbering the repeats of a shingle makes each bag a set.
    at = np.arange(len(grams))
    fresh = np.append(True, grams[1:] != grams[:-1])
    fresh[starts] = True
    repeat = at - np.maximum.accumulate(np.where(fresh, at, 0))
    names, items = np.unique((grams << np.uint64(32)) | repeat.astype(np.uint64), return_inverse=True)
    _, label = np.unique(roots, return_inverse=True)
    links, marked = [], np.zeros(len(names), np.int32)
    for i in range(len(rows) - 1):
        mine = items[starts[i] : starts[i] + sizes[i]]
        marked[mine] = 1
        common = np.add.reduceat(marked[items[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
        marked[mine] = 0
        for j in i + 1 + np.flatnonzero(common >= threshold * (sizes[i] + sizes[i + 1 :] - common)):
            if label[i] != label[j]:
                links.append((int(rows[i]), int(rows[j])))
                label[label == label[j]] = label[i]
    return links


def _sets_by_row(sets: DataFrame) -> DataFrame:
    """Each row of ``sets`` (``block``, ``rows``) once, with the ``blocks`` it is in."""
    return sets.select("block", F.explode("rows").alias("row")).groupBy("row").agg(F.collect_list("block").alias("blocks"))


def joining_links(blocks: DataFrame, bags: DataFrame, signed: DataFrame, roots: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Verified links (``a``, ``b``) between rows that met but are in different classes by ``roots``.

    Rows that may be similar often met in several bands.  They are compared once: equal sets
    of them are one.  Signatures and bags are looked up once for a row, not for each of its sets.
    """

    @F.arrow_udf("array<array<bigint>>")
    def contested(members: pa.Array) -> pa.Array:
        result = []
        for group in members:
            row, size, root = (group.values.field(x).to_numpy(zero_copy_only=False) for x in ("row", "size", "root"))
            result.append(_contested(row, _sketch_matrix(group.values), size, root, threshold))
        return pa.array(result, pa.list_(pa.list_(pa.int64())))

    @F.arrow_udf(LINKS)
    def compare(members: pa.Array) -> pa.Array:
        links = []
        for group in members:
            rows, root = (group.values.field(x).to_numpy(zero_copy_only=False) for x in ("row", "root"))
            found = _joining_links(rows, root, group.values.field("grams").to_pylist(), threshold)
            links.append([{"a": a, "b": b} for a, b in found])
        return pa.array(links, LINK_LIST)

    labelled = bags.select("row", "sketch", "size").join(roots, F.col("row") == F.col("node"), "left")
    labelled = labelled.select("row", "sketch", "size", F.coalesce("root", "row").alias("root"))
    doubtful = (
        _sets_by_row(blocks)
        .join(labelled, "row")
        .select("row", "sketch", "size", "root", F.explode("blocks").alias("block"))
        .groupBy("block")
        .agg(contested(F.collect_list(F.struct("row", "sketch", "size", "root"))).alias("sets"))
        .select(F.explode("sets").alias("rows"))
        .distinct()
    )
    named = _sets_by_row(doubtful.select(F.xxhash64("rows").alias("block"), "rows"))
    named = materialize_table(named.join(labelled.select("row", "root"), "row"), "doubtful-rows")
    return (
        signed.select("row", "grams")
        .join(sized_side(named), "row")
        .select("row", "root", "grams", F.explode("blocks").alias("block"))
        .groupBy("block")
        .agg(compare(F.collect_list(F.struct("row", "root", "grams"))).alias("links"))
        .select(F.inline("links"))
        .distinct()
    )


def _similarities(pairs: pa.Array) -> list[float]:
    """Weighted Jaccard similarity of the two bags in each list; a bag is sorted 32-bit shingles."""
    result = []
    for pair in pairs:
        bags = [np.unique(np.frombuffer(x.as_py(), np.uint32), return_counts=True) for x in pair.values]
        (a, na), (b, nb) = bags
        _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        common = int(np.minimum(na[at_a], nb[at_b]).sum())
        result.append(common / max(1, int(na.sum() + nb.sum()) - common))
    return result


def verified_links(links: DataFrame, signed: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The links whose whole bags reach ``threshold``, with their exact ``similarity``."""

    @F.arrow_udf("double")
    def similarity(bags: pa.Array) -> pa.Array:
        return pa.array(_similarities(bags), pa.float64())

    # While the links are few, only the bags that they name are shuffled.
    ends = sized_side(links.select("a", "b", F.explode(F.array("a", "b")).alias("row")))
    return (
        signed.select("row", "grams")
        .join(ends, "row")
        .groupBy("a", "b")
        .agg(similarity(F.collect_list("grams")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def join_classes(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (``node``, ``root``) that result when ``links`` (``a``, ``b``) join those of ``roots``."""
    return connected_components(roots.toDF("a", "b").union(links.select("a", "b")))


def near_copies(signed: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of :func:`bag_signatures` with the class of near copies it belongs to.

    Adds ``class_id`` (the smallest id of the class), ``class_size`` and ``kept`` (true
    for one row of each class) to ``row``, ``id`` and ``text_hash``.  Documents without a near copy
    are a class of their own.  Null, empty and white-space texts have equal, empty bags
    and so form one class.  Rows that repeat are copies like any others.
    """
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    bags = materialize_table(
        signed.groupBy("bag")
        .agg(F.min(F.struct("row", "bands", "sketch", F.length("grams").alias("size"))).alias("one"), first.alias("first"), F.count("*").alias("n"))
        .select("bag", "one.*", "first", "n"),
        "bags",
    )
    meetings = bags.select("row", "size", F.explode("bands").alias("band"))
    links = materialize_table(plausible_links(star_links(meetings, F.struct("row")), bags, threshold), "links")
    roots = connected_components(verified_links(links, signed, threshold).select("a", "b"))
    mixed = mixed_meetings(meetings, roots)
    sizes = mixed.groupBy("band").agg(F.count("*").alias("n"))
    met = mixed.join(sizes, "band").groupBy("row").agg(F.sum("n").alias("met"), F.collect_list("band").alias("bands"))
    ranked = materialize_table(met.select("row", "met", F.explode("bands").alias("band")), "ranked-meetings")
    links = star_links(ranked, F.struct(-F.col("met"), "row"))
    links = plausible_links(between_classes(links, roots), bags, threshold)
    roots = join_classes(roots, verified_links(links, signed, threshold))
    blocks = meeting_blocks(mixed_meetings(mixed, roots))
    roots = join_classes(roots, joining_links(blocks, bags, signed, roots, threshold))
    rooted = bags.join(roots, F.col("row") == F.col("node"), "left").select(
        "bag", "first", "n", F.coalesce("root", "row").alias("root")
    )
    classes = rooted.groupBy("root").agg(F.min("first").alias("best"), F.sum("n").alias("class_size"))
    verdicts = rooted.select("bag", "root").join(classes, "root").select(
        "bag", F.col("best.id").alias("class_id"), F.col("best.row").alias("keep_row"), "class_size"
    )
    return signed.select("row", "id", "text_hash", "bag").join(verdicts, "bag").select(
        "row", "id", "text_hash", "class_id", "class_size", (F.col("row") == F.col("keep_row")).alias("kept")
    )


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents without near copies: one document of each class, all columns.

    Rows that agree in id and text are one document and share its fate; remove exact
    copies first to be rid of them.
    """
    marked = materialize_table(near_copies(bag_signatures(docs, id, text), threshold), "near-copies")
    key = ["near_id", "near_hash"]
    names = [F.col("id").alias(key[0]), F.col("text_hash").alias(key[1])]
    kept, gone = marked.where("kept").select(*names), marked.where("not kept").select(*names).distinct()
    same = F.col(id).cast("bigint").eqNullSafe(F.col(key[0])) & (F.xxhash64(text) == F.col(key[1]))
    gone = gone.alias("g").join(
        kept.alias("k"), F.col("g.near_id").eqNullSafe(F.col("k.near_id")) & (F.col("g.near_hash") == F.col("k.near_hash")), "left_anti"
    )
    # While the dropped keys are few, the texts need not be shuffled.
    return docs.join(sized_side(gone), same, "left_anti")
