"""A manifest of a dataset as a tree of digests, which proves single rows.

The rows of each part of the dataset (a language, say) are the leaves of a tree in which every node
is the digest of its run of children; the parts' topmost digests are the leaves of the tree above.
The manifest stores one record per node under the node's digest: the digests of its children. A row
is proved from the root down: the digits of its rank name the child to take at each node, and the
children not taken are its proof. Requests with a common beginning descend it together, so the rows
of a run of leaves share one path until the last step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.frames import small, stored
from tidemart.operators.ranking import global_positions

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Children of a node, 2 to 36.
FAN_OUT = 8
WIDTH = 32


@dataclass
class Manifest:
    """``root`` (one row: ``address``, ``digest``), ``records`` (``digest``, ``children``) and ``leaves``, the
    given rows with their ``address``: the digits on the way down. The first ``part_digits`` lead to a part.
    Digests are stored as 32 bytes each, a node's ``children`` as one value."""

    root: DataFrame
    records: DataFrame
    leaves: DataFrame
    part_digits: int


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record, in hex. Lengths before the values keep their borders apart; a null is ``-``."""
    def coded(field: Column) -> Column:
        text = field.cast("string")
        return F.when(field.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*map(coded, fields)), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _digits(place: Column, total: Column, fan_out: int) -> Column:
    """``place`` among ``total`` leaves as digits, as many as the tree is high; none for a lone leaf."""
    def based(number: Column) -> Column:
        return F.conv(number.cast("string"), 10, fan_out)
    return F.when(total > 1, F.lpad(based(place), F.length(based(total - 1)), F.lit("0"))).otherwise("")


def _lengths(rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.select(F.length("address")).distinct().collect()}


def build_manifest(rows: DataFrame, part: str, order: str, leaf: str = "leaf", fan_out: int = FAN_OUT) -> Manifest:
    """The manifest of ``rows``, whose column ``leaf`` holds their digests of 32 bytes.

    Within a ``part`` leaves ascend by ``order``; rows that repeat its value are leaves of their own, ordered
    by digest. Parts ascend bytewise. Nulls come first in both. Digests alone are sorted and sent around.
    """
    ranked = global_positions(rows, [F.asc_nulls_first(part), F.asc_nulls_first(order), F.col(leaf)], "position")
    ranked = stored(ranked, "ranked")
    parts = ranked.groupBy(F.col(part).alias("of_part")).agg(F.min("position").alias("first_position"), F.count("*").alias("n_rows"))
    parts = stored(global_positions(parts, [F.asc_nulls_first("of_part")], "part_place"), "parts")
    n_parts = parts.count()
    address = F.concat(_digits(F.col("part_place"), F.lit(n_parts), fan_out),
                       _digits(F.col("position") - F.col("first_position"), F.col("n_rows"), fan_out))
    leaves = stored(ranked.join(small(parts), F.col(part).eqNullSafe(F.col("of_part")))
                    .select(*(F.col(c) for c in rows.columns), address.alias("address")), "leaves")

    own = leaves.select("address", F.col(leaf).alias("digest"))
    lengths, nodes, records = _lengths(own), None, []
    for length in range(max(lengths, default=0), 0, -1):
        if length in lengths:
            level = own.where(F.length("address") == length)
            nodes = level if nodes is None else nodes.union(level)
        children = F.transform(F.sort_array(F.collect_list(F.struct("address", "digest"))), lambda x: _text(x["digest"]))
        runs = stored(nodes.groupBy(F.substring("address", 1, length - 1).alias("above"))
                      .agg(F.array_join(children, "").alias("children"))
                      .select(F.col("above").alias("address"), F.unhex(F.sha2("children", 256)).alias("digest"),
                              F.unhex("children").alias("children")), "runs")
        records.append(runs.select("digest", "children"))
        nodes = runs.select("address", "digest")
    found = records[0] if records else own.select("digest", F.col("digest").alias("children")).limit(0)
    for level in records[1:]:
        found = found.union(level)
    digits = 0
    while fan_out**digits < n_parts:
        digits += 1
    return Manifest(own if nodes is None else nodes, stored(found.dropDuplicates(["digest"]), "records"), leaves, digits)


def proofs(manifest: Manifest, requests: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """``requests``, rows of ``manifest.leaves``, with ``found``, the digest their address leads to, ``part_root`` and
    ``steps``: from the leaf to the root, the digests ``before`` and ``after`` it in its run."""
    payload = F.struct(*requests.columns).alias("request")
    lengths, at_part = _lengths(requests), manifest.part_digits
    steps = F.array().cast("array<struct<before:binary,after:binary>>").alias("steps")
    nodes = manifest.root.select("address", F.col("digest").alias("at"),
                                 F.when(F.lit(at_part == 0), F.col("digest")).alias("part_root"), steps)
    columns = ["request", "found", "part_root", "steps"]
    found = (nodes.join(requests.where("address = ''").select("address", payload), "address")
             .withColumnRenamed("at", "found").select(columns))
    place = F.col("place")
    child = F.substring("children", place * WIDTH + 1, F.lit(WIDTH))
    step = F.struct(F.substring("children", F.lit(1), place * WIDTH).alias("before"),
                    F.substring("children", (place + 1) * WIDTH + 1, F.lit(fan_out * WIDTH)).alias("after"))
    for depth in range(1, max(lengths, default=0) + 1):
        # Records are looked up by digest alone, so that paths are sent around once a step, by address.
        children = nodes.select("address", "at").join(manifest.records, F.col("at") == F.col("digest")).select("address", "children")
        seen = nodes.drop("at").join(children, "address")
        # The latest step comes first: the path is reversed as it grows.
        taken = [(child if depth == at_part else F.col("part_root")).alias("part_root"), F.concat(F.array(step), "steps").alias("steps")]
        if depth in lengths:
            # The rows asked for in a run of leaves share its path until here.
            asked = (requests.where(F.length("address") == depth)
                     .groupBy(F.substring("address", 1, depth - 1).alias("address")).agg(F.collect_list(payload).alias("asked")))
            found = found.union(seen.join(asked, "address").drop("address").withColumn("request", F.explode("asked"))
                                .withColumn("place", F.conv(F.substring("request.address", depth, 1), fan_out, 10).cast("int"))
                                .select("request", child.alias("found"), *taken))
        if depth < max(lengths):
            wanted = requests.where(F.length("address") > depth).select(F.substring("address", 1, depth).alias("address")).distinct()
            nodes = stored(
                seen.withColumn("place", F.explode(F.sequence(F.lit(0), (F.octet_length("children") / WIDTH).cast("int") - 1)))
                .select(F.concat("address", F.conv(place.cast("string"), 10, fan_out)).alias("address"), child.alias("at"), *taken)
                .join(wanted, "address", "left_semi"), "descent")
    return found.select("request.*", "found", "part_root", "steps")


def verified_rows(docs: DataFrame, held: dict[str, Column] | None = None, fields: list[str] | None = None,
                  part: str = "lang", order: str = "doc_id", fan_out: int = FAN_OUT) -> DataFrame:
    """Checks what a copy of the dataset holds against the manifest of ``docs``, row by row.

    ``held`` gives, for the ``fields`` that may differ in the copy, its values as columns of ``docs``. Returned
    per row: ``order``, ``leaf``, ``subroot`` of its part, ``root``, ``proof_sha256`` over all digests of the proof,
    ``folded_root``, the root recomputed from the copy's row and that proof, and whether it is ``verified``.
    Texts count whole, however long; null and empty values differ. Rows without an ``order`` value are
    leaves like others. An empty table gives no rows. Further columns of ``docs`` are not covered.
    """
    fields, held = fields or FIELDS, held or {}
    leaves = stored(docs.select(F.col(part).alias("part"), F.col(order).alias("order"),
                                F.unhex(record_digest(*(F.col(f) for f in fields))).alias("leaf"),
                                F.unhex(record_digest(*(held.get(f, F.col(f)) for f in fields))).alias("held")), "digests")
    manifest = build_manifest(leaves, "part", "order", fan_out=fan_out)
    proved = proofs(manifest, manifest.leaves.select("address", "order", "held"), fan_out)
    root = manifest.root.select(_text(F.col("digest"))).head()
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(_text(s["before"]), _text(s["after"]))), "")
    folded = F.aggregate("steps", _text(F.col("held")),
                         lambda digest, s: F.sha2(F.concat(_text(s["before"]), digest, _text(s["after"])), 256))
    return (proved.select(F.col("order").alias(order), _text(F.col("found")).alias("leaf"), _text(F.col("part_root")).alias("subroot"),
                          F.lit(root and root[0]).cast("string").alias("root"), F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
