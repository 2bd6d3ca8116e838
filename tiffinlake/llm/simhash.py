"""SimHash fingerprints and Hamming distance search, using only built-in expressions."""

from collections.abc import Sequence
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum hashes per fingerprint. Must be one less than a power of two, and small enough for the
# JVM to compile the generated code.
MAX_FEATURES = 31

_NUM_BLOCKS = 4
_BLOCK_BITS = 16


def with_simhash(df: DataFrame, hashes: Column, output_col: str) -> DataFrame:
    """Add `output_col`, the SimHash fingerprint computed as the bitwise majority of `hashes`.

    The array must hold an odd number of 64-bit hashes, at most `MAX_FEATURES`. A network of full
    adders counts all 64 bit positions at once, and its final carry is the majority. Unused inputs
    are padded alternately with all ones and all zeros so that they cancel out. Unlike a
    higher-order function, this runs as compiled code.
    """
    col_names = (f"_vote_{i}" for i in count())
    inputs = {
        next(col_names): F.expr(f"coalesce(get(_hashes, {index}), {-(index % 2)}L)")
        for index in range(MAX_FEATURES)
    }
    votes_df = df.withColumn("_hashes", hashes).withColumns(inputs)
    vote_cols = list(inputs)
    while len(vote_cols) > 1:
        carry_cols: list[str] = []
        while len(vote_cols) > 1:
            triples = list(zip(vote_cols[0::3], vote_cols[1::3], vote_cols[2::3]))
            sums = {next(col_names): F.expr(f"{a} ^ {b} ^ {c}") for a, b, c in triples}
            carries = {
                next(col_names): F.expr(f"({a} & {b}) | (({a} | {b}) & {c})")
                for a, b, c in triples
            }
            votes_df = votes_df.withColumns(sums | carries)
            vote_cols = [*sums, *vote_cols[3 * len(triples) :]]
            carry_cols += carries
        vote_cols = carry_cols
    return votes_df.select(*df.columns, F.col(vote_cols[0]).alias(output_col))


def keys_per_fingerprint(radius: int) -> int:
    """Return the number of rows `hamming_join` broadcasts per indexed fingerprint."""
    return _NUM_BLOCKS * len(_bit_flip_masks(radius))


def hamming_join(
    df: DataFrame, indexed: DataFrame, radius: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Join rows with equal `keys` and a `fingerprint` Hamming distance of at most `radius`.

    Uses multi-index hashing (Norouzi et al., 2012). Two matching fingerprints differ by at most
    `radius // 4` bits in at least one of their four blocks. Each block of `indexed` is therefore
    expanded to all values within that distance, so an equi-join finds every pair. This index is
    broadcast, so the caller must limit the size of `indexed`.

    Each pair is returned once, with a `distance` column in place of the fingerprints.
    """
    index = (
        _with_block_keys(indexed)
        .withColumn("flip", F.explode(F.lit(_bit_flip_masks(radius))))
        .withColumn("bits", F.col("bits").bitwiseXOR(F.col("flip")))
        .withColumnRenamed("fingerprint", "indexed")
        .drop("flip")
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("indexed"))
    matches = (
        F.bit_count(_block(diff_bits, block)) <= radius // _NUM_BLOCKS
        for block in range(_NUM_BLOCKS)
    )
    first_match = F.coalesce(
        *(F.when(is_match, block) for block, is_match in enumerate(matches))
    )
    return (
        _with_block_keys(df)
        .join(F.broadcast(index), [*keys, "block", "bits"])
        .where((F.bit_count(diff_bits) <= radius) & (F.col("block") == first_match))
        .withColumn("distance", F.bit_count(diff_bits))
        .drop("block", "bits", "fingerprint", "indexed")
    )


def _with_block_keys(df: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per block, with join keys `block` and `bits`.

    The keys use narrow types so that Spark packs them into one long, its fastest join key type.
    """
    blocks = F.array(
        *(_block(F.col("fingerprint"), block) for block in range(_NUM_BLOCKS))
    )
    exploded = df.select("*", F.posexplode(blocks).alias("block", "bits"))
    return exploded.withColumn("block", F.col("block").cast("tinyint"))


def _block(fingerprint: Column, block: int) -> Column:
    shifted = F.shiftrightunsigned(fingerprint, block * _BLOCK_BITS)
    return shifted.bitwiseAND(2**_BLOCK_BITS - 1).cast("int")


def _bit_flip_masks(radius: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // _NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]
