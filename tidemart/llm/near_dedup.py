"""Near-duplicate documents by weighted minwise hashing with darts.

Each shingle of a document owns a region as wide as its weight. Hashed darts fall on the region in
order of rank, the same darts wherever the shingle occurs. Every dart names one coordinate of the
signature, and a coordinate keeps its earliest dart. Two signatures agree in a coordinate with a
probability equal to the weighted Jaccard similarity. A document throws as many darts as the
signature needs, however long it is.

Bands of coordinates put similar documents into common buckets, and the exact similarity of the shingle sets
decides. The member that shares most buckets with others is the centre of a bucket. Each document is first
compared with one centre, which joins most groups at the cost of one comparison a document. Then members of other
classes are compared with the centres of their buckets, and in small buckets with each other.

What may still link two classes of a large bucket is found by an exact search. Each member is described by
its differences from the centre. Two members as similar as asked, of which one is not similar to the centre,
must share differences, and one of the rarest of them. So documents on a common template meet only where they
differ from it in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.frames import free_names, read_table, releasing, small, stored
from tidemart.llm.hashing import BASE, mix, row_slices, shingle_hashes, text_bytes, word_hashes

SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
# A bucket of so many members compares them all, a larger one with its centre.
SMALL_BUCKET = 8
# Shingles are counted by so many leading bits. The counts only set the order in which shingles are looked at, so
# shingles that share these bits lose no pair.
COUNTED_BITS = 20
# Words of 64 bits in the parities of a set.
PARITIES = 4


def dart_signatures(keys: np.ndarray, weights: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates for weighted sets.

    ``keys`` and ``weights`` hold the elements of all sets, ``rows`` the n + 1 offsets of the sets.
    The ranks of the darts on a strip of width 1 are a Poisson process; a dart beyond the
    element's weight misses. A set throws until every coordinate is hit. An element listed twice
    counts once. Empty sets and sets without weight have all coordinates at the largest value.
    """
    n = len(rows) - 1
    none = np.uint64(2**64 - 1)
    signature = np.full((n, size), none)
    owner = np.repeat(np.arange(n), np.diff(rows))
    total = np.bincount(owner, weights, minlength=n)
    limit = size * (np.log(size) + 4) / np.maximum(total, 1e-12)
    open_sets = total > 0
    while open_sets.any():
        # One strip of width 1 per started unit of weight.
        chosen = np.flatnonzero(open_sets[owner] & (weights > 0))
        strips = np.ceil(weights[chosen]).astype(np.int64)
        element = np.repeat(chosen, strips)
        strip = np.arange(len(element)) - np.repeat(np.cumsum(strips) - strips, strips)
        state = mix(keys[element] + strip.astype(np.uint64) * np.uint64(BASE))
        rank = np.zeros(len(element))
        while len(element):
            state = mix(state + np.uint64(BASE))
            rank = rank - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
            near = rank <= limit[owner[element]]
            element, strip, state, rank = element[near], strip[near], state[near], rank[near]
            dart = mix(state ^ np.uint64(BASE))
            hit = strip + (dart >> np.uint64(32)).astype(np.float64) / 2.0**32 < weights[element]
            dart, of = mix(dart[hit]), owner[element[hit]]
            # The rank, a positive float, orders like its bits; the dart's name fills the low half.
            value = (rank[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
                     | dart & np.uint64(0xFFFFFFFF))
            np.minimum.at(signature.reshape(-1),
                          of * size + ((dart >> np.uint64(32)) % np.uint64(size)).astype(np.int64), value)
        open_sets &= (signature == none).any(axis=1)
        limit = limit * 2
    return signature


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    parts = signature.reshape(len(signature), bands, -1)
    key = np.zeros(parts.shape[:2], np.uint64)
    for k in range(parts.shape[2]):
        key = mix(key * np.uint64(BASE) + parts[:, :, k])
    return key.view(np.int64)


def signed(docs: DataFrame, shingle: int, bands: int, band_rows: int) -> DataFrame:
    """``doc_id``, ``copy`` (digest of the text) and ``bands``, empty for a text without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for a, b in row_slices(offsets):
                words, rows = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                keys, rows = shingle_hashes(words, rows, shingle)
                keys = _band_keys(dart_signatures(keys, np.ones(len(keys)), rows, bands * band_rows), bands)
                filled = np.diff(rows) > 0
                ends = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), batch["copy"].slice(a, b - a), lists],
                    ["doc_id", "copy", "bands"])

    return (docs.withColumn("copy", F.unhex(F.md5("text")))
            .mapInArrow(releasing(sign), "doc_id long, copy binary, bands array<long>"))


def bucket_members(texts: DataFrame) -> DataFrame:
    """The documents of each bucket (``band``, ``key``) that holds several, with its ``size`` and its ``head``.

    ``weight`` tells how many documents share a member's buckets; the member with the most is the head.
    """
    members = texts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    sizes = members.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, ["band", "key"]), "members")
    members = members.join(members.groupBy("doc_id").agg(F.sum("size").alias("weight")), "doc_id")
    heads = members.groupBy("band", "key").agg(_heaviest().alias("top")).select("band", "key", "top.*")
    return stored(members.join(heads, ["band", "key"]), "buckets")


def _heaviest() -> Column:
    """The ``head``, and its weight, among the documents of a group; of equal ones the smallest id."""
    top = F.max(F.struct(F.col("weight"), (-F.col("doc_id")).alias("id")))
    return F.struct((-top["id"]).alias("head"), top["weight"].alias("head_weight"))


def _pairs(left: Column | str, right: Column | str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def first_pairs(members: DataFrame) -> DataFrame:
    """A pair ``a`` < ``b`` of each document with the heaviest head of its buckets."""
    return (members.where("doc_id != head").groupBy("doc_id").agg(F.max_by("head", F.struct("head_weight", "head")).alias("head"))
            .select(*_pairs("doc_id", "head")).distinct())


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` with the ``root`` of their class and that of the head of their bucket, ``main``."""
    of_head = roots.select(F.col("doc_id").alias("head"), F.col("root").alias("main"))
    return (members.join(roots, "doc_id", "left").join(of_head, "head", "left")
            .withColumns({"root": F.coalesce("root", "doc_id"), "main": F.coalesce("main", "head")}))


def next_pairs(members: DataFrame, roots: DataFrame, done: DataFrame) -> DataFrame:
    """Pairs across classes, without those ``done``: all of small buckets, and in large ones those of the members outside
    the head's class with the head and with the heaviest of themselves."""
    outside = stored(_with_roots(members, roots).where("root != main"), "outside")
    small_bucket = F.col("size") <= SMALL_BUCKET
    ids = ["band", "key", "doc_id", "root"]
    inside = _with_roots(members.where(small_bucket), roots).select("band", "key", F.col("doc_id").alias("other"), F.col("root").alias("other_root"))
    each = outside.where(small_bucket).select(ids).join(inside, ["band", "key"]).where("root != other_root")
    second = outside.where(~small_bucket).groupBy("band", "key").agg(_heaviest()["head"].alias("second"))
    own = outside.where(~small_bucket).select(ids).join(second, ["band", "key"]).where("doc_id != second")
    return (each.select(*_pairs("doc_id", "other")).union(outside.select(*_pairs("doc_id", "head")))
            .union(own.select(*_pairs("doc_id", "second"))).distinct().join(done, ["a", "b"], "left_anti"))


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many of the ``sets`` hold shingles with each value of the leading bits."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            for row in batch["shingles"]:
                n[np.unique(np.frombuffer(row.as_py(), np.uint64) >> np.uint64(64 - COUNTED_BITS))] += 1
        slot = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n[slot])], ["slot", "n"])

    # A task hands on one row for each value it met, so few tasks keep the shuffle small however many sets there are.
    tasks = sets.sparkSession.sparkContext.defaultParallelism
    found = (sets.select("shingles").coalesce(tasks).mapInArrow(releasing(counted), "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[found["slot"].to_numpy(np.int64)] = found["n"]
    return counts


def parities(keys: np.ndarray) -> np.ndarray:
    """Whether each slot of a small table holds an odd number of ``keys``, as 64-bit words.

    Sets that differ in m keys differ in m slots at most.
    """
    odd = np.bincount((keys % np.uint64(64 * PARITIES)).astype(np.int64), minlength=64 * PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def differences(pairs: DataFrame, counts: np.ndarray, least: float) -> DataFrame:
    """The differences between the shingles of documents and of heads, as far as a search needs them.

    ``pairs`` has ``doc_id``, ``root``, ``head`` and both sets, ``x`` and ``y``. Returned for each difference:
    ``shingle``, its ``place`` in the order of rarity, the numbers of shingles ``n`` and of differences ``d`` of the
    document, whether it is ``near`` the head, the ``parities`` of its shingles, and whether the difference is ``early``. Of two documents that are
    similar by ``least`` and not both near the head, the one with fewer differences shares an early one with the other.
    """
    part = (1 - least) / (1 + least)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, root, head, x, y in zip(*(batch[c].to_pylist() for c in ("doc_id", "root", "head", "x", "y")), strict=True):
                own, other = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                new, gone = np.setdiff1d(own, other, True), np.setdiff1d(other, own, True)
                # What a head has and others lack is common to them, however rare elsewhere: it comes last.
                rank = [group[np.lexsort([group, counts[group >> np.uint64(64 - COUNTED_BITS)]])] for group in (new, gone)]
                keys, n, d = np.concatenate(rank), len(own), len(new) + len(gone)
                near = d <= part * (n + len(other)) + 1e-6
                early = part * n * (1 + 1 / least) / 2
                if near:
                    early = min(early, d / 2 + part * (n - len(other)) / 2)
                keys = keys[:int(n * (1 - least) / least + 1e-6) + 1]
                m, place = len(keys), np.arange(len(keys), dtype=np.int32)
                out.append((np.full(m, doc_id), np.full(m, root), np.full(m, head), keys.view(np.int64), place,
                            np.full(m, n, np.int32), np.full(m, d, np.int32), np.full(m, near), place <= early + 1e-6,
                            *(np.full(m, word) for word in parities(own))))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names)

    schema = "doc_id long, root long, head long, shingle long, place int, n int, d int, near boolean, early boolean, "
    schema += ", ".join(f"parity{i} long" for i in range(PARITIES))
    names = [x.split()[0] for x in schema.split(", ")]
    return pairs.select("doc_id", "root", "head", "x", "y").mapInArrow(releasing(found), schema)


def linking_pairs(sets: DataFrame, members: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """All pairs that may still link two classes of a large bucket, by their rarest common differences from its head."""
    large = _with_roots(members.where(F.col("size") > SMALL_BUCKET), roots)
    mixed = large.where("root != main").select("band", "key").distinct()
    asked = stored(large.join(mixed, ["band", "key"], "left_semi").select("doc_id", "root", "head").distinct(), "open")
    counts = _shingle_counts(sets.join(asked.select("doc_id").distinct(), "doc_id", "left_semi"))
    described = stored(differences(_with_sets(sets, asked, "doc_id", "head"), counts, least), "differences")
    x, y = (described.select("head", "shingle", *(F.col(c).alias(f"{side}_{c}") for c in described.columns if c not in ("head", "shingle")))
            for side in "xy")
    needed = f"(x_d + y_d - {(1 - least) / (1 + least)}D * (x_n + y_n)) / 2 - 1e-6D"
    apart = " + ".join(f"bit_count(x_parity{i} ^ y_parity{i})" for i in range(PARITIES))
    fits = F.expr(f"""x_root != y_root and not (x_near and y_near) and (x_d < y_d or x_d = y_d and x_doc_id < y_doc_id)
                      and least(x_n, y_n) >= {least}D * greatest(x_n, y_n) - 1e-6D
                      and {apart} <= {(1 - least) / (1 + least)}D * (x_n + y_n) + 1e-6D
                      and x_d - x_place >= {needed} and y_d - y_place >= {needed}""")
    return x.where("x_early").join(y, ["head", "shingle"]).where(fits).select(*_pairs("x_doc_id", "y_doc_id")).distinct()


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the sorted distinct 64-bit shingle hashes as bytes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for a, b in row_slices(offsets):
                words, rows = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                keys, rows = shingle_hashes(words, rows, shingle)
                found = [np.unique(keys[i:j]).tobytes() for i, j in zip(rows[:-1], rows[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(releasing(sets), "doc_id long, shingles binary")


def _similarity(left: bytes, right: bytes) -> float:
    a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    common = len(a) + len(b) - len(np.union1d(a, b))
    return common / max(1, len(a) + len(b) - common)


def _with_sets(sets: DataFrame, pairs: DataFrame, left: str, right: str) -> DataFrame:
    """``pairs`` with the shingles of both documents, ``x`` and ``y``."""
    return (pairs.join(sets.select(F.col("doc_id").alias(left), F.col("shingles").alias("x")), left)
            .join(sets.select(F.col("doc_id").alias(right), F.col("shingles").alias("y")), right))


def similar_pairs(sets: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose shingle sets have a Jaccard similarity of ``least`` or more."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similarity(x.as_py(), y.as_py()) >= least for x, y in zip(batch["x"], batch["y"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_sets(sets, pairs, "a", "b").select("a", "b", "x", "y").mapInArrow(releasing(linked), "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``root``, the smallest id connected with it, for all ids in links ``a``, ``b``.

    In each round every root hears of the smallest root that any of its ids has as a neighbour, and then skips to the
    root of that one, so that the rounds grow with the logarithm of a chain's length. Each round is stored.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("near"))
                   .select("doc_id", F.least("doc_id", "near").alias("root")), "roots")
    while True:
        near = (both.join(roots.select(F.col("doc_id").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("doc_id")).agg(F.min("root").alias("near")))
        heard = stored(roots.join(near, "doc_id").groupBy("root").agg(F.min("near").alias("lowest"))
                       .select("root", F.least("root", "lowest").alias("lowest")), "heard")
        if heard.where("lowest < root").isEmpty():
            return roots
        # The lowest root is an id too; what its own root has heard lies lower still.
        beyond = (heard.join(roots.select(F.col("doc_id").alias("lowest"), F.col("root").alias("via")), "lowest")
                  .join(heard.select(F.col("root").alias("via"), F.col("lowest").alias("skipped")), "via"))
        roots = stored(roots.join(beyond.select("root", F.least("lowest", "skipped").alias("to")), "root")
                       .select("doc_id", F.col("to").alias("root")), "roots")


def near_duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                           shingle: int = SHINGLE, least: float = MIN_SIMILARITY, bands: int = BANDS,
                           band_rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id``, ``class_id`` and ``copy_of`` for every row of ``docs``.

    Documents linked by a similarity of ``least`` or more share a class, named by its smallest id.
    ``copy_of`` is the smallest id with the very same text. Texts count whole, however long. A null text is no copy of anything and
    stands alone, as does a text without words unless the same text occurs again. Rows without an
    id keep null in both columns. Copies are set aside first and never compared.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signs = stored(signed(docs, shingle, bands, band_rows), "signatures")
    texts = stored(signs.where("copy is not null and doc_id is not null")
                   .groupBy("copy").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "texts")
    members = bucket_members(texts)
    compared = small(stored(members.select("doc_id").distinct(), "compared"))
    sets = stored(shingle_sets(docs.join(compared, "doc_id", "left_semi"), shingle), "shingles")
    pairs = stored(first_pairs(members), "pairs")
    links = stored(similar_pairs(sets, pairs, least), "similar")
    roots = components(links)
    more = stored(next_pairs(members, roots, pairs), "next")
    if not more.isEmpty():
        links = stored(links.union(similar_pairs(sets, more, least)), "similar")
        roots = components(links)
        last = stored(linking_pairs(sets, members, roots, least).join(pairs.union(more), ["a", "b"], "left_anti"), "linking")
        if not last.isEmpty():
            roots = components(links.union(similar_pairs(sets, last, least)))
    classes = (texts.select("copy", F.col("doc_id").alias("copy_of"))
               .join(roots.withColumnRenamed("doc_id", "copy_of"), "copy_of", "left")
               .select("copy", "copy_of", F.coalesce("root", "copy_of").alias("class_id")))
    return (signs.select("doc_id", "copy").join(classes, "copy", "left")
            .select("doc_id", *(F.when(F.col("doc_id").isNotNull(), F.coalesce(c, "doc_id")).alias(c)
                                for c in ("class_id", "copy_of"))))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **how) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id.

    Rows that repeat an id are one document and stay together; rows without an id stay.
    """
    gone_id, = free_names(docs, "_gone")
    gone = (near_duplicate_classes(docs, text, doc_id, **how).where("doc_id != class_id")
            .select(F.col("doc_id").alias(gone_id)).distinct())
    gone = stored(gone, "duplicates")
    return docs.join(gone, F.col(doc_id) == F.col(gone_id), "left_anti")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
