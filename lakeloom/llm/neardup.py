"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of hash groups serve all tables: table (i, j) is keyed
by group i of the first and group j of the second, so 20 x 10 tables need 100
minhashes, not 1,200. Documents that meet in a table are candidates; a link
counts once the full shingle sets confirm it.

Copies with equal sets are one class. Within a table's bucket, classes are not
paired with each other: each is compared with a member of the largest group
found so far, groups merge, and only pairs that still lie in different groups
are compared one by one. Short sketches rule most unlike pairs out before their
full sets are read, and never a like one. This finds the same components as comparing all
candidates, with work that follows the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored
from lakeloom.llm.words import mixed, shingle_sets, slices

#: (groups, minhashes in a group) of the two collections. At a similarity of 0.8 fewer than 1 pair in 10,000 meets in no table.
FIRST, SECOND = (20, 4), (10, 2)
#: Candidate pairs, repeats in other tables included, that are compared one by one for each row of the tables.
PAIRS_PER_ROW = 0.2
#: Bits of a set's sketch; each shingle flips one of them.
SKETCH_BITS = 512


def minhash_groups(flat: np.ndarray, starts: np.ndarray, groups: int, size: int, seed: int) -> np.ndarray:
    """Key of each hash group (columns) for each set (rows); set ``i`` begins at ``starts[i]`` and none is empty."""
    factors = np.random.default_rng(seed).integers(1, 1 << 63, (groups, size), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.zeros((len(starts), groups), np.uint64)
    for g in range(groups):
        for factor in factors[g]:
            keys[:, g] = mixed(keys[:, g] * np.uint64(3) + np.minimum.reduceat(flat * factor, starts))
        keys[:, g] = mixed(keys[:, g] + np.uint64(g))
    return keys


def sketches(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits, as 64-bit words (columns), for each set (rows): each shingle flips the bit that its hash names.

    Shingles that two sets share cancel out, so their sketches differ in no more bits than the sets do in shingles.
    """
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(flat))))
    flips = np.bincount(owner * SKETCH_BITS + (mixed(flat + np.uint64(7)) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=len(starts) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64).reshape(len(starts), -1)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), pa.array(values.ravel().view(np.int64)))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """For each row of ``docs`` (id, text): n shingles, two hashes of the whole set, and its group keys (null for an empty set)."""
    kind = docs.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            flat, bounds = shingle_sets(batch["text"], shingle_words)
            n = np.diff(bounds)
            some = np.flatnonzero(n)
            columns = {"h1": np.zeros(len(n), np.uint64), "h2": np.zeros(len(n), np.uint64)}
            first, second = np.zeros((len(n), FIRST[0]), np.uint64), np.zeros((len(n), SECOND[0]), np.uint64)
            if len(some):
                starts = bounds[:-1][some]
                for k, name in enumerate(columns):
                    columns[name][some] = np.add.reduceat(mixed(flat + np.uint64(k + 1)), starts)
                first[some] = minhash_groups(flat, starts, *FIRST, seed=1)
                second[some] = minhash_groups(flat, starts, *SECOND, seed=2)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n), *(pa.array(v.view(np.int64)) for v in columns.values()), _lists(first), _lists(second)],
                ["id", "n", "h1", "h2", "first", "second"],
            )

    return docs.mapInArrow(sign, f"id {kind}, n long, h1 long, h2 long, first array<long>, second array<long>")


def sets_of(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """Full shingle sets and their sketches (id, shingles, sketch) of the documents listed in ``ids``, without empty sets."""
    kind = docs.schema["id"].dataType.simpleString()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            flat, bounds = shingle_sets(batch["text"], shingle_words)
            some = np.flatnonzero(np.diff(bounds))
            if not len(some):
                continue
            bounds = np.append(bounds[some], len(flat))  # an empty set takes no room between the others
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(flat.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(some)), lists, _lists(sketches(flat, bounds[:-1]))], ["id", "shingles", "sketch"])

    return docs.join(ids, "id", "left_semi").mapInArrow(collect, f"id {kind}, shingles array<long>, sketch array<long>")


def table_members(classes: DataFrame) -> DataFrame:
    """(bucket, id) of every bucket that holds at least two classes; buckets with equal members count once.

    A bucket's first byte numbers its table, so that of equal buckets the one of the first table stays.
    """
    half = classes.select("h1", F.posexplode("first").alias("i", "half"))
    shared = stored(half.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half"), "shared-halves")
    # Most keys are met by one class only, so the second collection joins those that are left.
    met = stored(half.join(shared, "half"), "met-halves").join(classes.select("h1", "id", "second"), "h1")

    def bucket(key: Column, j: Column) -> Column:
        table = F.col("i") * SECOND[0] + j - FIRST[0] * SECOND[0] // 2
        return F.shiftleft(table.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64("half", key), 8))

    rows = stored(met.select("id", F.explode(F.transform("second", bucket)).alias("bucket")), "table-rows")
    buckets = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id") / 2).alias("a"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("b"))
    buckets = stored(buckets.where("n > 1").groupBy("n", "a", "b").agg(F.min("bucket").alias("bucket")).select("bucket"), "buckets")
    return stored(rows.join(buckets, "bucket"), "table-members")


def earlier_keys(bucket: Column, first: Column, second: Column) -> Column:
    """The group keys, cut to 32 bits, that come before those of the bucket's table.

    Two members of a bucket that have none of them in common meet there for the first time.
    """
    table = F.shiftright(bucket, 56).cast("int") + FIRST[0] * SECOND[0] // 2
    before = F.concat(F.slice(first, F.lit(1), F.floor(table / SECOND[0]).cast("int")), F.slice(second, F.lit(1), table % SECOND[0]))
    return F.transform(before, lambda key: key.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets' intersection is at least ``percent`` of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    # Many pairs share their second text, so few sets travel to meet the first ones.
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")).join(pairs.select("b").distinct(), "b", "left_semi")
    both = F.size(F.array_intersect("sa", "sb"))
    enough = 100 * both >= percent * (F.size("sa") + F.size("sb") - both)
    return pairs.join(left, "a").join(right, "b").where(enough).select(*pairs.columns)


def merged(links: DataFrame) -> DataFrame:
    """Components of the links (a, b): (label, root), for every label that is not itself the smallest of its component."""
    links = stored(links.where("a <> b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = stored(both.groupBy(F.col("a").alias("label")).agg(F.min("b").alias("root")).where("root < label"), "parents")
        while True:  # each label's root becomes its root's root, until none changes
            above = up.select(F.col("label").alias("root"), F.col("root").alias("above"))
            higher = stored(up.join(above, "root", "left").select("label", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "parents")
            up = higher.drop("moved")
            if higher.where("moved").isEmpty():
                break
        if roots is None:
            roots = up
        else:
            roots = stored(relabelled(roots, up, "root").unionByName(up), "roots")
        links = stored(relabelled(relabelled(links, up, "a"), up, "b").where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("label"), F.col("b").alias("root")) if roots is None else roots


def relabelled(rows: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """``rows`` with each label in ``column`` replaced by its root."""
    known = roots.select(F.col("label").alias(column), F.col("root").alias("new root"))
    return rows.join(known, column, "left").withColumn(column, F.coalesce("new root", column)).select(*rows.columns)


def alike(percent: int) -> Column:
    """Whether sizes na, nb and sketches ka, kb leave room for a link: sets that alike differ in few shingles for their size."""
    differing = sum(F.bit_count(F.get("ka", F.lit(k)).bitwiseXOR(F.get("kb", F.lit(k)))) for k in range(SKETCH_BITS // 64))
    sizes_fit = (100 * F.col("na") >= percent * F.col("nb")) & (100 * F.col("nb") >= percent * F.col("na"))
    return sizes_fit & ((100 + percent) * differing <= (100 - percent) * (F.col("na") + F.col("nb")))


def linked_classes(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(label, root) of every class that belongs to a component with a smaller id.

    First, classes meet the one that shares most tables with others, often the text the others were copied from;
    later rounds draw at random. Once the pairs in different groups number no more than a few per row of
    ``members``, or a round leaves over nine tenths of them, they are compared one by one, each in the first table
    that it meets in.
    """
    known = stored(classes.select("id", "n", "first", "second").join(sets.select("id", "sketch"), "id"), "known")
    reach = members.groupBy("id").agg(F.count(F.lit(1)).alias("reach"))
    state = members.join(reach, "id").select("bucket", "id", F.col("id").alias("label"), "reach")
    described = ("id", "label", "n", "sketch", "earlier")
    total, roots, number, before = members.count(), None, 0, float("inf")
    while True:
        # Rows move once for each round; groups, hubs and the rows' own hub are all found where their bucket is.
        state = state.repartition("bucket")
        draw = F.xxhash64("id", F.lit(number)) if number else -F.col("reach")
        groups = state.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("k"), F.min(F.struct(draw.alias("draw"), "id")).alias("one"))
        hubs = groups.groupBy("bucket").agg(
            F.count(F.lit(1)).alias("groups"), F.sum("k").alias("rows"), F.sum(F.col("k") * F.col("k")).alias("within"),
            F.min(F.struct((-F.col("k")).alias("k"), "one", F.col("label").alias("hub_label"))).alias("hub"),
        )
        hubs = hubs.where("groups > 1").select("bucket", "rows", "within", "hub.hub_label", F.col("hub.one.draw").alias("draw"), F.col("hub.one.id").alias("hub"))
        open_ = stored(state.join(hubs, "bucket"), "open-buckets")
        left = open_.where("id = hub").agg(F.sum((F.col("rows") * F.col("rows") - F.col("within")) / 2)).first()[0] or 0
        if not left:
            return members.select(F.col("id").alias("label"), F.col("id").alias("root")).limit(0) if roots is None else roots
        last = left <= PAIRS_PER_ROW * total or left > 0.9 * before
        before = left
        # A bucket's largest group is on one side only, so its members are never paired with each other.
        small = F.col("label") != F.col("hub_label")
        if last:
            keyed = open_.join(known, "id").withColumn("earlier", earlier_keys(F.col("bucket"), F.col("first"), F.col("second")))
            one = keyed.where(small).select("bucket", "hub_label", *(F.col(c).alias(n) for c, n in zip(described, ("a", "la", "na", "ka", "ea"), strict=True)))
            other = keyed.select("bucket", *(F.col(c).alias(n) for c, n in zip(described, ("b", "lb", "nb", "kb", "eb"), strict=True)))
            apart = (F.col("la") < F.col("lb")) | (F.col("lb") == F.col("hub_label"))
            pairs = one.join(other, "bucket").where(apart & alike(percent) & ~F.arrays_overlap("ea", "eb")).select("a", "b", "la", "lb")
        else:
            met = open_.where(small).select(F.col("id").alias("a"), F.col("hub").alias("b"), F.col("label").alias("la"), F.col("hub_label").alias("lb"), "draw").distinct()
            left_side, right_side = (known.select(F.col("id").alias(c), F.col("n").alias(f"n{c}"), F.col("sketch").alias(f"k{c}")) for c in "ab")
            pairs = met.join(left_side, "a").join(right_side, "b").where(alike(percent))
            pairs = pairs.groupBy("a", "la").agg(F.min(F.struct("draw", "b", "lb")).alias("hub")).select("a", "hub.b", "la", "hub.lb")
        found = merged(confirmed(stored(pairs, "pairs"), sets, percent).select(F.col("la").alias("a"), F.col("lb").alias("b")))
        roots = found if roots is None else stored(relabelled(roots, found, "root").unionByName(found), "roots")
        if last:
            return roots
        state, number = relabelled(open_.select("bucket", "id", "label", "reach"), found, "label"), number + 1


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """id, n_shingles, component_id and kept for each row of ``docs``.

    Documents are linked if their sets of ``shingle_words``-word shingles (A-Z in lower case) share at least
    ``percent`` of their union; ``component_id`` is the smallest id reachable by links and ``kept`` marks that
    document. One with fewer words has a single shingle; a null or blank text has none and is linked with nothing,
    like a row without an id. Rows that repeat an id are one document and share its fate.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(texts, shingle_words), "signatures")
    real = signed.where("n > 0 AND id IS NOT NULL")
    classes = real.groupBy("h1", "h2").agg(F.min(F.struct("id", "n", "first", "second")).alias("c"))
    classes = stored(classes.select("h1", "h2", "c.*"), "classes")
    members = table_members(classes)
    ids = stored(members.select("id").distinct(), "candidates")
    sets = stored(sets_of(texts, ids, shingle_words), "sets")
    roots = linked_classes(members, classes, sets, percent)
    named = stored(relabelled(classes.select("h1", "h2", F.col("id").alias("component_id")), roots, "component_id"), "components")
    grouped = real.join(named, ["h1", "h2"]).select("id", "n", "component_id")
    alone = signed.where("n = 0 OR id IS NULL").select("id", "n", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, with their own columns.

    Of rows that repeat an id, the one with the smallest text stays. Rows without an id all stay.
    """
    groups = duplicate_groups(docs, id_col, text_col, **options).where("NOT kept").select(F.col(id_col).alias("dropped id"))
    kept = docs.join(groups, docs[id_col] == groups["dropped id"], "left_anti")
    again = docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("repeated id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    again = stored(again.select("repeated id"), "repeated-ids")
    if again.isEmpty():
        return kept
    same = F.col(id_col) == F.col("repeated id")
    first = F.min_by(F.struct(*docs.columns), F.coalesce(F.col(text_col), F.lit("")))
    one = kept.join(again, same, "left_semi").groupBy(F.col(id_col).alias("repeated id")).agg(first.alias("row")).select("row.*")
    return kept.join(again, same, "left_anti").unionByName(one)
