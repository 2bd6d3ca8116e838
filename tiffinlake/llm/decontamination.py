"""Detect benchmark contamination in documents using only built-in Spark functions.

SimHash fingerprints are computed over word-level sliding windows that fit inside a shingle. A
window within a Hamming radius of a benchmark item's window is a candidate, and every item-sized
passage around it is scored against the item by weighted shingle overlap. Any sufficiently similar
passage contains an exact copy of an indexed window, so there are no false negatives. The corpus is
scanned but never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffinlake.llm.frames import split_into_blocks, anti_join_ids
from tiffinlake.llm.simhash import (
    MAX_FEATURES,
    hamming_join,
    keys_per_fingerprint,
    with_simhash,
)
from tiffinlake.operators.joins import lookup
from tiffinlake.operators.rows import union_all
from tiffinlake.storage.scratch import materialize

_SHORT_WORD_BYTES = 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    min_words: int = 5,
    broadcast_keys: int = 2_000_000,
) -> DataFrame:
    """Return one row per document-item match, with the best `similarity` and its `first_word`.

    Words are lowercased runs of letters and digits. Similarity is the weighted fraction of the
    item's distinct shingles contained in one passage, with shingles weighted by inverse item
    frequency. A passage is any span of words as long as the item, plus an eighth at each end to
    allow for insertions. Every passage meeting a positive `threshold` is found, for any `radius`.

    Single-word items and items under `min_words` words are too short to indicate contamination and
    are ignored. An item shorter than a shingle is treated as one shingle. Null and empty texts
    never match. Rows with the same id, including null, are grouped together. If the benchmark index
    exceeds `broadcast_keys` rows, it is searched in multiple scans with the same result.
    """
    items = benchmark.select(item_id, _hash_words(item_text)).toDF("item_id", "words")
    items = materialize(
        items.where(F.size("words") >= max(min_words, 2))
        .distinct()
        .withColumns(
            {"item": F.monotonically_increasing_id(), "length": F.size("words")}
        )
    )
    texts = documents.select(
        F.col(id_col).alias("id"), _hash_words(text).alias("words")
    )
    weights = _compute_shingle_weights(items, shingle_words)
    windows = _select_item_windows(
        items.drop("item_id").join(weights, "item"), shingle_words, threshold
    )
    blocks = split_into_blocks(
        windows, max(broadcast_keys // keys_per_fingerprint(radius), 1)
    )
    passages = union_all(
        materialize(_find_candidate_passages(texts, block, shingle_words, radius))
        for block in blocks
    )

    best_match = F.max(F.struct("similarity", (-F.col("first_word")).alias("word")))
    return (
        _score_passages(passages.join(weights, "item"), shingle_words)
        .groupBy("id", "item_id")
        .agg(best_match.alias("best"))
        .where(F.col("best.similarity") >= threshold)
        .select("id", "item_id", "best.similarity", -F.col("best.word"))
        .toDF(id_col, item_id, "similarity", "first_word")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **kwargs
) -> DataFrame:
    """Drop rows whose id is flagged by `find_contamination`, forwarding `kwargs` to it."""
    matches = find_contamination(documents, benchmark, id_col, **kwargs)
    return anti_join_ids(documents, matches.select(id_col).distinct(), id_col)


def _hash_words(text: str) -> Column:
    """Tokenize text and hash each word, using the lowest bit to flag short words."""

    def hash_word(word: Column) -> Column:
        is_short = F.octet_length(word) <= _SHORT_WORD_BYTES
        return F.shiftleft(F.xxhash64(word), 1) + F.when(is_short, 1).otherwise(0)

    lowercased = F.lower(F.coalesce(text, F.lit("")))
    words = F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.transform(words, hash_word)


def _is_short_word(word: Column) -> Column:
    return F.bit_get(word, F.lit(0)) == 1


def _with_features(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Add a feature for each word except the last: a bigram if the word is short, else a unigram.

    Short words are frequent. As unigrams, a few of them would dominate a window's fingerprint and
    cause many false matches. With single-word shingles, the words themselves are the features.
    """
    if shingle_words == 1:
        return texts.withColumn("features", F.col("words"))

    def build_feature(next_word: Column, index: Column) -> Column:
        word = F.get("words", index)
        return F.when(_is_short_word(word), F.xxhash64(word, next_word)).otherwise(word)

    return texts.withColumn(
        "features", F.transform(F.slice("words", 2, F.size("words")), build_feature)
    )


def _select_item_windows(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Select one window per shingle until the remaining shingles cannot reach `threshold`.

    This prefix filter prefers high-weight shingles, then those with few short words, as they are
    the least likely to match by chance.
    """
    features_per_shingle = F.greatest(_shingle_size(shingle_words) - 1, F.lit(1))
    item_shingles = (
        _with_features(items, shingle_words)
        .withColumn(
            "width",
            F.least(
                features_per_shingle - 1 + features_per_shingle % 2, F.lit(MAX_FEATURES)
            ),
        )
        .withColumn("shingles", _hash_shingles("words", shingle_words))
        .select("*", F.explode("weights").alias("shingle", "weight"))
        .withColumn(
            "start", F.array_position("shingles", F.col("shingle")).cast("int") - 1
        )
    )
    short_word_count = F.size(
        F.filter(F.slice("words", F.col("start") + 1, F.col("width")), _is_short_word)
    )
    lowest_priority_first = Window.partitionBy("item").orderBy(
        "weight", F.desc("short"), "start"
    )
    return (
        _with_fingerprints(item_shingles.withColumn("short", short_word_count))
        .withColumn("remaining", F.sum("weight").over(lowest_priority_first))
        .where(F.col("remaining") / F.col("total") >= threshold)
        .select(
            "item", "length", F.col("start").alias("offset"), "width", "fingerprint"
        )
    )


def _with_fingerprints(windows: DataFrame) -> DataFrame:
    features = F.slice("features", F.col("start") + 1, F.col("width"))
    fingerprinted = with_simhash(windows, features, "fingerprint")
    return fingerprinted.withColumn("width", F.col("width").cast("tinyint"))


def _find_candidate_passages(
    texts: DataFrame, item_windows: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """For each window match, return the word span of all passages that could contain its shingle."""
    widths = sorted(
        row.width for row in item_windows.select("width").distinct().collect()
    )
    last_start = F.size("features") - F.col("width")
    windows = (
        _with_features(texts.where(F.lit(bool(widths))), shingle_words)
        .withColumn("width", F.explode(F.lit(widths or [1])))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
    )
    first_word = F.col("start") - F.col("offset")
    margin = _last_shingle_offset(shingle_words)
    span_start = F.greatest(first_word - margin, F.lit(0))
    passage = F.slice(
        "words", span_start + 1, first_word + F.col("length") + margin - span_start
    )
    return (
        hamming_join(_with_fingerprints(windows), item_windows, radius, ["width"])
        .select(
            "id", "item", "length", span_start.alias("begin"), passage.alias("passage")
        )
        .distinct()
    )


def _score_passages(candidates: DataFrame, shingle_words: int) -> DataFrame:
    """Score each passage that starts with an item shingle; these always include an optimal one.

    A repeated shingle is counted once, at its last occurrence in the passage.
    """

    def build_hit(shingle: Column, index: Column) -> Column:
        weight = F.try_element_at("weights", shingle)
        gap = F.array_position(
            F.slice("shingles", index + 2, F.size("shingles")), shingle
        )
        hit = F.struct(index.alias("place"), weight.alias("weight"), gap.alias("gap"))
        return F.when(F.isnotnull(weight), hit)

    def add_hit_weight(acc: Column, hit: Column) -> Column:
        last_start = F.col("first") + _last_shingle_offset(shingle_words)
        repeats_later = (hit.gap > 0) & (hit.place + hit.gap <= last_start)
        should_count = hit.place.between(F.col("first"), last_start) & ~repeats_later
        return acc + F.when(should_count, hit.weight).otherwise(0)

    return (
        candidates.withColumn("shingles", _hash_shingles("passage", shingle_words))
        .withColumn("hits", F.array_compact(F.transform("shingles", build_hit)))
        .withColumn("first", F.explode_outer("hits.place"))
        .withColumn(
            "similarity",
            F.aggregate("hits", F.lit(0).cast("long"), add_hit_weight) / F.col("total"),
        )
        .withColumn("first_word", (F.col("begin") + F.col("first")).cast("long"))
    )


def _shingle_size(shingle_words: int) -> Column:
    return F.least("length", F.lit(shingle_words))


def _last_shingle_offset(shingle_words: int) -> Column:
    """Return the offset in words from a passage's first shingle to its last."""
    return F.expr("length + 2 * int(length / 8)") - _shingle_size(shingle_words)


def _hash_shingles(words_col: str, shingle_words: int) -> Column:
    size = _shingle_size(shingle_words)
    starts = F.sequence(F.lit(1), F.greatest(F.size(words_col) - size + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(words_col, start, size))
    )


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Compute IDF weights for each item's shingles, in integer thousandths to keep sums exact."""
    unique_shingles = F.array_distinct(_hash_shingles("words", shingle_words))
    item_shingles = items.withColumn("shingle", F.explode(unique_shingles))
    weight = F.ceil(1000 * F.log1p(items.count() / F.col("count")))
    weights = F.map_from_entries(F.collect_list(F.struct("shingle", weight)))
    return materialize(
        lookup(item_shingles, item_shingles.groupBy("shingle").count(), ["shingle"])
        .groupBy("item", "item_id")
        .agg(weights.alias("weights"), F.sum(weight).alias("total"))
    )
