"""Best-fit bin packing of documents into training sequences, with source and cluster constraints.

A model that attends across a packed sequence learns to copy if the sequence contains duplicates,
and sees a skewed data mix if one source fills it. Each bin therefore tracks its sources and
duplicate clusters in bitmaps, and each chunk goes to the tightest-fitting bin with no conflict.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffinlake.functions import ColumnOrName, as_column
from tiffinlake.llm.frames import map_groups, materialize_and_count
from tiffinlake.llm.near_duplicates import LshForest, near_duplicate_groups
from tiffinlake.operators.joins import lookup, inner_lookup

END_OF_TEXT = "</s>"

_BINS_PER_POOL = 1 << 32


def tokenize_words(text: ColumnOrName) -> Column:
    """Split on ASCII whitespace and append `END_OF_TEXT`. Null text yields only the marker."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)
    return F.array_append(words, END_OF_TEXT)


def pack(
    documents: DataFrame,
    tokens: ColumnOrName,
    source: ColumnOrName,
    cluster: ColumnOrName,
    id_col: str = "doc_id",
    capacity: int = 2048,
    per_source: int = 1,
    pool_size: int = 4096,
) -> DataFrame:
    """Pack all documents into bins of `capacity` tokens and return one row per chunk.

    Only documents longer than a bin are split, into full chunks plus a remainder. Each row has the
    document's id, `source` and `cluster`, the chunk's `first_token` and `n_tokens`, and its
    `bin_id` and `bin_offset`. Bin ids are unique but not consecutive. A bin holds at most one chunk
    per cluster and `per_source` chunks per source; increase `per_source` if one source has more
    chunks than the number of bins the tokens require. Null sources and clusters never conflict,
    null or negative token counts are treated as 0, and duplicate rows are all packed. Ties in chunk
    size are broken by id.

    Chunks are partitioned into pools of about `pool_size`, which evenly distributes large sources,
    clusters and heavily duplicated rows. Each pool is packed independently. No text is shuffled.
    """
    token_counts = documents.select(
        F.col(id_col).alias("id"),
        as_column(source).alias("source"),
        as_column(cluster).alias("cluster"),
        F.greatest(as_column(tokens).cast("long"), F.lit(0)).alias("total"),
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(capacity)
    )
    chunks, num_chunks = materialize_and_count(
        token_counts.withColumn("first_token", F.explode(starts))
        .withColumn(
            "n_tokens", F.least(F.col("total") - F.col("first_token"), F.lit(capacity))
        )
        .drop("total")
    )
    packed = map_groups(
        _distribute_to_pools(chunks, pools=max(-(-num_chunks // pool_size), 1)),
        ["pool"],
        [F.desc("n_tokens"), *chunks.columns],
        partial(_pack_pool, capacity, per_source),
        StructType(
            [*chunks.schema, *StructType.fromDDL("bin_id long, bin_offset long")]
        ),
    )
    return packed.withColumnRenamed("id", id_col)


def pack_texts(
    documents: DataFrame,
    text_col: str = "text",
    source: str = "source",
    per_source: int = 2,
    **kwargs,
) -> DataFrame:
    """Pack documents using `tokenize_words`, keeping exact duplicates in separate bins.

    The default of two chunks per source lets bins fill up even if one source accounts for a third
    of the documents. Extra keyword arguments are passed to `pack`.
    """
    tokens = F.size(tokenize_words(text_col))
    cluster = F.xxhash64(F.coalesce(text_col, F.lit("")))
    return pack(documents, tokens, source, cluster, per_source=per_source, **kwargs)


def pack_similar_apart(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source: str = "source",
    per_source: int = 2,
    forest: LshForest = LshForest(),
    **kwargs,
) -> DataFrame:
    """Pack documents like `pack_texts`, using `near_duplicate_groups` to define the clusters.

    Texts are keyed by content hash, so null or duplicate ids cannot mask a duplicate, and identical
    texts with no words still conflict. A cluster's id is the smallest hash in it.
    """
    text_hash = F.xxhash64(F.coalesce(text_col, F.lit("")))
    texts = documents.select(text_hash, text_col).toDF("content", "text")
    groups = near_duplicate_groups(texts, "content", forest=forest)
    duplicates = groups.where("NOT kept").select("content", "component_id").distinct()
    token_counts = documents.select(
        id_col, source, F.size(tokenize_words(text_col)), text_hash
    )
    joined = lookup(
        token_counts.toDF("id", "source", "tokens", "content"), duplicates, ["content"]
    )
    cluster = F.coalesce("component_id", "content")
    packed = pack(
        joined, "tokens", "source", cluster, "id", per_source=per_source, **kwargs
    )
    return packed.withColumnRenamed("id", id_col)


def assemble_sequences(
    packed: DataFrame,
    documents: DataFrame,
    tokens: ColumnOrName,
    id_col: str = "doc_id",
) -> DataFrame:
    """Build the ordered `tokens` of each `bin_id` from the arrays whose sizes were given to `pack`.

    Chunks are joined to documents by id, so rows with the same id must have the same tokens.
    """
    token_arrays = documents.select(
        F.col(id_col), as_column(tokens).alias("tokens")
    ).distinct()
    chunk = F.slice(
        "tokens", F.col("first_token").cast("int") + 1, F.col("n_tokens").cast("int")
    )
    chunks = F.sort_array(F.collect_list(F.struct("bin_offset", chunk.alias("part"))))
    return (
        inner_lookup(packed, token_arrays, [id_col])
        .groupBy("bin_id")
        .agg(F.flatten(chunks["part"]).alias("tokens"))
    )


def _distribute_to_pools(chunks: DataFrame, pools: int) -> DataFrame:
    """Return the number of `copies` of each distinct chunk assigned to each `pool`.

    Identical chunks hash to the same pool, so they are distributed round-robin starting there.
    """
    pool_offsets = F.sequence(F.lit(0), F.least("count", F.lit(pools)) - 1)
    first_pool = F.pmod(F.xxhash64(*chunks.columns), F.lit(pools))
    return (
        chunks.groupBy(*chunks.columns)
        .count()
        .withColumn("turn", F.explode(pool_offsets))
        .select(
            *chunks.columns,
            F.ceil((F.col("count") - F.col("turn")) / pools).alias("copies"),
            ((first_pool + F.col("turn")) % pools).alias("pool"),
        )
    )


@dataclass
class _Bin:
    """Bin state. A set bit in `sources` or `clusters` marks that source or cluster as full."""

    number: int
    used: int = 0
    sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


def _pack_pool(capacity: int, per_source: int, dealt: list) -> Iterator[tuple]:
    """Pack one pool using best-fit decreasing.

    Chunks from the most frequent source and cluster are packed first: they need separate bins
    anyway, which the remaining chunks can then fill.
    """
    chunks = [chunk for chunk in dealt for _ in range(chunk.copies)]
    sources = Counter(chunk.source for chunk in chunks if chunk.source is not None)
    clusters = Counter(chunk.cluster for chunk in chunks if chunk.cluster is not None)
    source_bits = _assign_bitmasks(sources)
    cluster_bits = _assign_bitmasks(clusters)
    top_source = _most_frequent_duplicate(sources)
    top_cluster = _most_frequent_duplicate(clusters)

    def is_low_priority(chunk: tuple) -> bool:
        return chunk.source not in top_source and chunk.cluster not in top_cluster

    bins_by_residual: list[tuple[int, int, _Bin]] = []
    for chunk in sorted(chunks, key=is_low_priority):
        source_bit = source_bits[chunk.source]
        cluster_bit = cluster_bits[chunk.cluster]
        for i in range(
            bisect_left(bins_by_residual, (chunk.n_tokens,)), len(bins_by_residual)
        ):
            target_bin = bins_by_residual[i][2]
            if not (
                target_bin.sources & source_bit or target_bin.clusters & cluster_bit
            ):
                del bins_by_residual[i]
                break
        else:
            target_bin = _Bin(len(bins_by_residual))

        yield *chunk[
            :-2
        ], chunk.pool * _BINS_PER_POOL + target_bin.number, target_bin.used
        target_bin.used += chunk.n_tokens
        target_bin.clusters |= cluster_bit
        target_bin.pieces_by_source[source_bit] += 1
        if target_bin.pieces_by_source[source_bit] == per_source:
            target_bin.sources |= source_bit
        insort(
            bins_by_residual,
            (capacity - target_bin.used, target_bin.number, target_bin),
        )


def _assign_bitmasks(values: Iterable[Hashable]) -> dict[Hashable, int]:
    """Assign each value a bit that is unique within the pool. Null maps to 0."""
    return {value: 1 << i for i, value in enumerate(values)} | {None: 0}


def _most_frequent_duplicate(counts: Counter) -> set[Hashable]:
    return {value for value, count in counts.most_common(1) if count > 1}
