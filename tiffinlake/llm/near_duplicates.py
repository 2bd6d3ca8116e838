"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

1. Sketch each text once, and keep one representative of texts with identical shingle sets.
2. In each tree, sort the sets by a different rotation of their signature and split each region
   (LSH bucket) until it is small. A set's candidates are the neighbours that share that longest
   prefix. Each set keeps one link per tree, so the number of links is linear in group size.
3. The splitting in step 2 can separate similar sets, so exhaustively search every root region that
   still contains multiple groups for cross-group links, in tiles of bounded size.

Parity bitmaps and counts of unshared shingles prune only pairs that cannot reach the similarity
threshold. Every link is verified against the full shingle sets of both texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.llm.batches import sanitize_text
from tiffinlake.llm.frames import (
    map_groups,
    semi_join_ids,
    materialize_and_count,
    anti_join_ids,
)
from tiffinlake.llm.minhash import DEEPER_LEVELS, DIGIT_BITS, ROOT_DEPTH, Sketcher
from tiffinlake.operators.components import connected_components
from tiffinlake.operators.joins import lookup, inner_lookup
from tiffinlake.operators.rows import first_per_key
from tiffinlake.session import SHUFFLE_CLEANUP_KEY, default_setting
from tiffinlake.storage.scratch import materialize

_DEEPER_BITS = DEEPER_LEVELS * DIGIT_BITS
_LINKS = "high long, low long"


@dataclass(frozen=True)
class LshForest:
    """Settings for linking texts whose shingle sets reach a Jaccard similarity of `percent`.

    The number of trees is chosen so that a pair exactly at the threshold shares no root region
    with probability at most `miss_rate`. `leaf_size` and `tile_size` never affect the result: a
    region with more than `leaf_size` sets is split one level deeper, and a task holds about
    `tile_size` sets from each side of a comparison.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-6
    leaf_size: int = 8
    tile_size: int = 512

    @property
    def sketcher(self) -> Sketcher:
        """The sketcher for this forest, with enough trees to satisfy `miss_rate`."""
        tree_miss_rate = max(1 - (self.percent / 100) ** ROOT_DEPTH, self.miss_rate)
        return Sketcher(
            self.shingle_words, math.ceil(math.log(self.miss_rate, tree_miss_rate))
        )


def near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return the integer id, `n_shingles`, `component_id` and `kept` flag for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields
    one shingle; a null or blank text yields none and is never linked. `component_id` is the
    smallest id in the connected component, and that document is marked `kept`. Rows that share an
    id are treated as one document with all their links. Rows with a null id are never linked and
    always kept.
    """
    texts = documents.select(
        F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")
    )
    sketches = texts.select("id", forest.sketcher.sketch("text").alias("sketch"))
    sketches = materialize(
        sketches.select("id", "sketch.*", F.monotonically_increasing_id().alias("row"))
    )
    sets = sketches.where(F.isnotnull("id") & (F.col("size") > 0))
    with default_setting(documents.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        exact_duplicates = _link_exact_duplicates(sets)
        members = _members(anti_join_ids(sets, exact_duplicates.select("row"), "row"))

        links = _confirmed(_neighbour_candidates(members, forest), texts, forest)
        groups = materialize(
            _find_groups(links.unionByName(exact_duplicates.select("high", "low")))
        )
        cross_group_candidates = _find_cross_group_candidates(
            members, groups, texts, forest
        )
        merges = _find_group_merges(
            groups, _confirmed(cross_group_candidates, texts, forest)
        )

    component = F.coalesce("merged", "group")
    return lookup(_with_groups(sketches, groups), merges, ["group"]).select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id, then the smallest text."""
    assignments = near_duplicate_groups(documents, id_col, text, forest).dropna(
        subset=[id_col]
    )
    duplicates = materialize(
        assignments.groupBy(F.col(id_col).alias("id"), "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    unique_rows = anti_join_ids(documents, duplicates.select("id"), id_col)
    repeated_ids = duplicates.where("kept").select("id")
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = semi_join_ids(documents, repeated_ids, id_col).select(
        id_col, text, F.struct("*")
    )
    first_rows = first_per_key(
        repeated_rows.toDF("id", "text", "row"), ["id"], ["text"]
    )
    return unique_rows.union(first_rows.select("row.*"))


def _link_exact_duplicates(sets: DataFrame) -> DataFrame:
    """Link each duplicate row to the first row with the same shingle set."""
    first_rows = sets.groupBy("digest").agg(
        F.min(F.struct("id", "row")).alias("first"), F.count("*")
    )
    duplicate_digests = first_rows.toDF("digest", "first", "rows").where(
        F.col("rows") > 1
    )
    return materialize(
        inner_lookup(sets, duplicate_digests, ["digest"])
        .where(F.col("row") != F.col("first.row"))
        .select("row", F.col("id").alias("high"), F.col("first.id").alias("low"))
    )


def _members(sets: DataFrame) -> DataFrame:
    """Return the sets that share a root region with another set, listing those regions in `places`.

    `company` is a centrality score: the total size of those regions. It is highest for the most
    representative set of a group.
    """
    root = F.shiftrightunsigned("label", _DEEPER_BITS)
    entries = sets.select("row", F.posexplode("labels").alias("tree", "label")).select(
        "row",
        (F.shiftleft(F.col("tree").cast("long"), 64 - _DEEPER_BITS) + root).alias(
            "region"
        ),
        F.col("label").bitwiseAND(2**_DEEPER_BITS - 1).cast("int").alias("digits"),
    )
    shared_regions = (
        entries.groupBy("region")
        .agg(F.count("*").alias("population"))
        .where("population > 1")
    )
    regions_by_row = (
        inner_lookup(entries, shared_regions, ["region"])
        .groupBy("row")
        .agg(
            F.collect_list(F.struct("region", "digits", "population")).alias("places"),
            F.sum("population").alias("company"),
        )
    )
    members = sets.join(regions_by_row, "row").withColumn(
        "set_key", F.xxhash64("digest")
    )
    return materialize(
        members.select("id", "set_key", "size", "bitmap", "company", "places")
    )


def _neighbour_candidates(members: DataFrame, forest: LshForest) -> DataFrame:
    """Generate candidate pairs from neighbouring sets in each region.

    Large regions are salted into slices, with the most central set replicated to every slice.
    """
    placed = members.select("*", F.inline("places")).drop("places")
    num_slices = _parts("population", forest)
    representatives = (
        placed.where(num_slices > 1)
        .groupBy("region")
        .agg(F.max_by(F.struct("*"), F.struct("company", "id")).alias("centre"))
        .select("centre.*")
    )
    salted = placed.withColumn("slice", _hash_partition_id(num_slices)).union(
        representatives.withColumn("slice", _explode_partition_ids(num_slices))
    )
    find_links = partial(_link_neighbours, forest)
    return map_groups(salted, ["region", "slice"], ["digits", "id"], find_links, _LINKS)


def _find_cross_group_candidates(
    members: DataFrame, groups: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    """Compare each region's probe sets (`is_visitor`) with all its sets, one tile at a time.

    Bitmaps dominate the row size, so they are joined only for regions that still need searching.
    """
    grouped = materialize(_with_groups(members.drop("bitmap"), groups))
    placed = grouped.select("*", F.inline("places")).drop("places", "digits")
    # Force a sort-merge join: Spark estimates the exploded rows from the far smaller input and
    # would otherwise broadcast them.
    bitmaps = members.select("id", "set_key", "bitmap").hint("merge")
    sides = F.expr("if(is_visitor, array(false, true), array(false))")
    tile_rows = _parts("population", forest)
    tile_columns = _parts("visitors", forest)
    tiled = (
        _with_visitors(placed, texts, forest)
        .join(bitmaps, ["id", "set_key"])
        .withColumn("visits", F.explode(sides))
        .withColumn(
            "own",
            _hash_partition_id(
                F.when(F.col("visits"), tile_columns).otherwise(tile_rows)
            ),
        )
        .withColumn(
            "other",
            _explode_partition_ids(
                F.when(F.col("visits"), tile_rows).otherwise(tile_columns)
            ),
        )
        .selectExpr(
            "region",
            "if(visits, other, own) AS tile_row",
            "if(visits, own, other) AS tile_column",
            *("visits", "is_visitor", "id", "size", "bitmap", "company", "group"),
        )
    )
    find_links = partial(_link_across_groups, forest)
    return map_groups(
        tiled, ["region", "tile_row", "tile_column"], [], find_links, _LINKS
    )


def _with_visitors(placed: DataFrame, texts: DataFrame, forest: LshForest) -> DataFrame:
    """Flag a few probe sets (`is_visitor`) per region so that every missing link involves one.

    The sets outside the region's largest group (`strays`) always cover those links. When there are
    many, as with pages generated from one template, the sets not found by `_find_unlinkable_sets`
    also cover them, and are used instead if they are fewer.
    """
    mixed_regions = materialize(
        placed.groupBy("region", "group")
        .count()
        .groupBy("region")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
        .where(F.col("strays") > 0)
    )
    placed = inner_lookup(placed, mixed_regions, ["region"])
    is_minority = F.col("group") != F.col("largest")
    is_oversized = F.col("strays") > forest.tile_size
    if mixed_regions.where(is_oversized).isEmpty():
        return placed.withColumns(
            {"is_visitor": is_minority, "visitors": F.col("strays")}
        )

    oversized_region_texts = semi_join_ids(
        texts, placed.where(is_oversized).select("id").distinct(), "id"
    )
    unlinkable = _find_unlinkable_sets(oversized_region_texts, forest).withColumn(
        "on_fringe", F.lit(True)
    )
    placed = materialize(lookup(placed, unlinkable, ["set_key"]))
    is_linkable = F.isnull("on_fringe")
    linkable_counts = (
        placed.where(is_oversized)
        .groupBy("region")
        .agg(F.count_if(is_linkable).alias("inner"))
    )
    is_probe = F.when(F.col("inner") < F.col("strays"), is_linkable).otherwise(
        is_minority
    )
    return (
        lookup(placed, linkable_counts, ["region"])
        .withColumns({"is_visitor": is_probe, "visitors": F.least("inner", "strays")})
        .where(F.col("visitors") > 0)
    )


def _find_unlinkable_sets(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return the sets with so many unshared shingles that no two of them can be linked."""
    sets = texts.select(forest.sketcher.hashed("text").alias("set"))
    shingles = sets.select(
        F.xxhash64("set.digest").alias("set_key"),
        F.size("set.hashes").alias("size"),
        F.explode("set.hashes").alias("shingle"),
    )
    exceeds_limit = F.col("count") * (100 + forest.percent) > F.col("size") * (
        100.0 - forest.percent
    )
    return materialize(
        shingles.groupBy("shingle")
        .agg(F.min("set_key"), F.max("set_key"), F.min("size"))
        .toDF("shingle", "set_key", "last_key", "size")
        .where(F.col("set_key") == F.col("last_key"))
        .groupBy("set_key", "size")
        .count()
        .where(exceeds_limit)
        .select("set_key")
    )


def _parts(count_col: str, forest: LshForest) -> Column:
    return F.ceil(F.col(count_col) / forest.tile_size)


def _hash_partition_id(parts: Column) -> Column:
    return F.pmod(F.xxhash64("region", "id"), parts)


def _explode_partition_ids(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), parts - 1))


def _confirmed(candidates: DataFrame, texts: DataFrame, forest: LshForest) -> DataFrame:
    """Filter candidate pairs by exact Jaccard similarity, shuffling only the candidates' texts."""
    candidates, num_candidates = materialize_and_count(candidates.distinct())
    candidate_ids = candidates.select(F.explode(F.array("high", "low"))).distinct()
    candidate_texts = semi_join_ids(
        texts, candidate_ids, "id", at_most=2 * num_candidates
    )
    candidate_texts = candidate_texts.select(
        "id", sanitize_text("text").cast("binary")
    ).distinct()
    shingles = forest.sketcher.shingles

    def is_similar(high_texts: pa.Array, low_texts: pa.Array) -> pa.Array:
        set_pairs = (
            (shingles(high.as_py()), shingles(low.as_py()))
            for high, low in zip(high_texts, low_texts)
        )
        matches = (
            100 * len(a & b) >= forest.percent * len(a | b) for a, b in set_pairs
        )
        return pa.array(matches, pa.bool_())

    return (
        candidates.join(candidate_texts.toDF("high", "high_text"), "high")
        .join(candidate_texts.toDF("low", "low_text"), "low")
        .where(F.arrow_udf(is_similar, "boolean")("high_text", "low_text"))
        .select("high", "low")
    )


def _find_groups(links: DataFrame) -> DataFrame:
    return connected_components(links, "high", "low").toDF("id", "group")


def _with_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    return lookup(sets, groups, ["id"]).withColumn("group", F.coalesce("group", "id"))


def _find_group_merges(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Map each `group` connected by the additional links to its `merged` group."""
    for endpoint in ("high", "low"):
        links = lookup(links, groups.toDF(endpoint, "group"), [endpoint])
        links = links.withColumn(endpoint, F.coalesce("group", endpoint)).drop("group")
    return _find_groups(links).toDF("group", "merged")


class _Member(NamedTuple):
    """A task-local sketch of a shingle set; more central sets compare as greater."""

    company: int
    id: int
    size: int
    width: int
    bits: int

    @classmethod
    def of(cls, row: tuple) -> "_Member":
        bits = int.from_bytes(row.bitmap, "little")
        return cls(row.company, row.id, row.size, 8 * len(row.bitmap), bits)


def _could_link(left: _Member, right: _Member, percent: int) -> bool:
    """Return False only if the sets share an id or differ too much to reach the threshold."""
    max_distance = (left.size + right.size) * (100 - percent) // (100 + percent)
    if abs(left.size - right.size) > max_distance or left.id == right.id:
        return False
    diff_bits = left.bits ^ right.bits
    width = max(left.width, right.width)
    while width > left.width or width > right.width:
        width //= 2
        diff_bits = (diff_bits >> width) ^ (diff_bits & ((1 << width) - 1))
    return diff_bits.bit_count() <= max_distance


def _link_neighbours(forest: LshForest, rows: list) -> Iterator[tuple[int, int]]:
    """Link each set to the most central neighbour that ranks above it and passes `_could_link`.

    Its neighbours are the sets in its leaf, the two adjacent sets and the region's representative.
    """
    members = list(map(_Member.of, rows))
    representative = max(members)
    digits = [row.digits for row in rows]
    for leaf in split_into_leaves(digits, range(len(rows)), forest.leaf_size):
        neighbours = sorted(
            [representative, *members[max(leaf.start - 1, 0) : leaf.stop + 1]],
            reverse=True,
        )
        for member in members[leaf.start : leaf.stop]:
            for other in neighbours:
                if other > member and _could_link(member, other, forest.percent):
                    yield max(member.id, other.id), min(member.id, other.id)
                    break


def split_into_leaves(
    digits: list[int], region: range, size: int, depth: int = 0
) -> Iterator[range]:
    """Recursively split a region of sorted labels by prefix into ranges of at most `size`."""
    if len(region) <= size or depth == DEEPER_LEVELS:
        yield from (
            region[start : start + size] for start in range(0, len(region), size)
        )
        return
    shift = (DEEPER_LEVELS - depth - 1) * DIGIT_BITS
    for _, branch in groupby(region, lambda index: digits[index] >> shift):
        indices = list(branch)
        yield from split_into_leaves(
            digits, range(indices[0], indices[-1] + 1), size, depth + 1
        )


def _link_across_groups(forest: LshForest, rows: list) -> Iterator[tuple[int, int]]:
    """Yield candidate links between a tile's probe sets and its sets from other groups.

    When both sets are probes, the pair is checked only from the one with the lower group id.
    """
    targets = [
        (row.group, row.is_visitor, _Member.of(row)) for row in rows if not row.visits
    ]
    for row in (row for row in rows if row.visits):
        probe_group, probe = row.group, _Member.of(row)
        for group, is_probe, target in targets:
            should_compare = group > probe_group if is_probe else group != probe_group
            if should_compare and _could_link(probe, target, forest.percent):
                yield max(probe.id, target.id), min(probe.id, target.id)
