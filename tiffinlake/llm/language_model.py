"""A hidden Markov language model, trained with Baum-Welch on the whole corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text.
Every repeated token has its own emission probability in each state. Emissions of frequent tokens
are broadcast to the tasks; the rest stay in a table that is joined by shard. Singleton and unseen
tokens share one emission.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.llm.batches import (
    Words,
    split_runs,
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
    sanitize_text,
)
from tiffinlake.llm.chains import Chain, Expectations
from tiffinlake.llm.frames import collect_most_frequent
from tiffinlake.llm.token_shards import (
    PARTIAL_SUMS_SCHEMA,
    REQUESTS_TYPE,
    TokenShards,
    sum_by_shard,
    flatten_lists,
    one_list,
    build_shard_requests,
)
from tiffinlake.session import SHUFFLE_CLEANUP_KEY, default_setting
from tiffinlake.storage.scratch import ScratchTable, materialize

# Words are lowercased, so none can collide with the end token.
END = "END"

# Training restarts the chain after this many tokens. Scoring always uses the full sequence.
TRAINING_SPAN = 256

_BLOCK_BYTES = 1 << 22
_SPANS_PER_BATCH = 1024
_TOKENS_PER_TASK = 1 << 23
_ROWS_PER_SUM = 1 << 13
_BLOCK_SCHEMA = (
    f"codes binary, lengths array<long>, requested long, requests {REQUESTS_TYPE}"
)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens and their counts, broadcast to every task.

    The first `own` tokens have dedicated chain symbols; all others map to the symbol `own`.
    """

    tokens: pa.Array
    counts: np.ndarray
    own: int

    def ranks(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each distinct word's lexicon index, or the lexicon size if the word is missing."""
        codes = pc.index_in(self.tokens, vocabulary)
        indices = np.full(len(vocabulary), len(self.tokens), np.int32)
        indices[codes.drop_null().to_numpy()] = pc.indices_nonzero(
            codes.is_valid()
        ).to_numpy()
        return indices


@dataclass(frozen=True)
class LanguageModel:
    """A trained chain, with `counts` of all `distinct_tokens` among the `train_tokens`.

    `shards` stores the out-of-lexicon tokens. Tokens without their own emissions share the chain's
    last symbol in proportion to their add-one smoothed counts, which sum to `shared_mass`.
    """

    chain: Chain
    lexicon: Lexicon
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    shards: TokenShards
    shared_mass: int

    @property
    def rare(self) -> DataFrame:
        """The `emissions` of each repeated `token` outside the lexicon."""
        return self.shards.by_token()

    def score(
        self, documents: DataFrame, id_col: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return log10 probabilities of each full text, one row per input row regardless of id.

        `score` is the exact log-likelihood under the chain, and `base_score` is the log-likelihood
        under the add-one unigram model. `n_known` counts how many of the `n_tokens` were seen in
        training. A null or empty text is scored as just the end token.

        Out-of-lexicon counts and emissions are joined rather than broadcast. Only infrequent
        tokens reach that join, so common words cause no skew.
        """
        total_mass = self.train_tokens + self.distinct_tokens + 1
        chain = self.chain
        lexicon = self.lexicon
        shared_mass = self.shared_mass

        def score_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _iter_single_rows(batches):
                block = _Block.of(chain, len(lexicon.tokens), row)
                counts = np.pad(lexicon.counts, (0, row["requested"][0].as_py()))
                counts[flatten_lists(block.answers.field("known"))] = flatten_lists(
                    block.answers.field("counts")
                )
                log_counts = np.log10(counts + 1)[block.codes]
                log_shares = (block.symbols == lexicon.own) * (
                    log_counts - math.log10(shared_mass)
                )
                log_likelihoods = block.chain.log_likelihoods(
                    block.symbols, block.lengths
                )
                scores = {
                    "id": row["ids"].flatten(),
                    "n_tokens": block.lengths,
                    "n_known": block.per_text(log_counts > 0).astype(np.int64),
                    "base_score": block.per_text(log_counts)
                    - block.lengths * math.log10(total_mass),
                    "score": log_likelihoods / math.log(10)
                    + block.per_text(log_shares),
                }
                yield pa.record_batch(scores)

        texts = documents.select(id_col, sanitize_text(text)).toDF("id", "text")
        blocks = materialize(_encode_blocks(texts, lexicon, self.shards.size))
        token_count = F.aggregate(
            "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
        )
        (total_tokens,) = blocks.select(F.zeroifnull(F.sum(token_count))).first()
        score_fields = "n_tokens long, n_known long, base_score double, score double"
        joined = _join_shard_responses(
            blocks, self.shards.look_up(blocks).drop("slots"), total_tokens
        )
        scored = joined.mapInArrow(
            score_blocks, f"id {texts.dtypes[0][1]}, {score_fields}"
        )
        return scored.withColumnRenamed("id", id_col)


def train_language_model(
    documents: DataFrame,
    text: str = "text",
    states: int = 8,
    iterations: int = 4,
    symbols: int | None = None,
    lexicon_size: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in all rows, then run `iterations` of Baum-Welch over the full corpus.

    In each iteration, tasks compute partial expected counts and Spark aggregates them. Every token
    that occurs more than once gets its own emissions; at most `lexicon_size` are broadcast, and
    the rest are joined. For a smaller model, set `symbols` to limit dedicated emissions to that
    many lexicon tokens. Rows are not deduplicated. A model trained on empty input assigns every
    text probability 1.
    """
    texts = documents.select(sanitize_text(text))
    # Counts are pre-aggregated in the tasks, so repartition first to skip the map-side aggregation.
    partial_counts = texts.mapInArrow(
        _count_tokens, "token string, count long"
    ).repartition("token")
    with default_setting(documents.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
    total_tokens, distinct_tokens = counts.select(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()

    tokens, frequencies = collect_most_frequent(counts, "token", lexicon_size).columns
    tokens = tokens.combine_chunks()
    frequencies = frequencies.to_numpy()
    num_dedicated = len(frequencies[frequencies > 1][:symbols])
    lexicon = Lexicon(tokens, frequencies, num_dedicated)
    total_mass = total_tokens + distinct_tokens + 1

    out_of_lexicon = counts.where(
        F.col("count") < int(frequencies.min(initial=total_mass))
    )
    is_rare = (F.col("count") > 1) & F.lit(symbols is None)
    rare_counts = out_of_lexicon.where(is_rare).withColumn("mass", F.col("count") + 1)
    rare_mass, num_rare = rare_counts.select(
        F.zeroifnull(F.sum("mass")), F.count("*")
    ).first()
    untrained_shards = TokenShards.of(
        out_of_lexicon, is_rare, total_tokens - int(frequencies.sum()), states
    )
    symbol_counts = _smooth_symbol_counts(lexicon, total_mass - rare_mass)
    unigram = symbol_counts / total_mass

    chain = _init_random_chain(unigram, states, seed)
    shards = _init_shard_emissions(untrained_shards, total_mass)
    # One pseudocount per emission, split across the states and weighted by unigram probability.
    prior = (len(unigram) + num_rare) / states
    with (
        default_setting(documents.sparkSession, SHUFFLE_CLEANUP_KEY, "true"),
        closing(
            ScratchTable(_encode_blocks(texts.toDF("text"), lexicon, shards.size))
        ) as blocks,
        closing(ScratchTable(shards.routes(blocks.rows))) as routes,
    ):
        expected_counts = None
        for _ in range(iterations):
            joined = _join_shard_responses(
                blocks.rows, shards.emissions_along(routes.rows), total_tokens
            )
            previous, expected_counts = expected_counts, ScratchTable(
                _compute_expected_counts(joined, chain, len(tokens))
            )
            if previous:
                previous.close()
            chain, state_totals = _reestimate_chain(
                _collect_chain_counts(expected_counts.rows, chain), unigram, prior
            )
            shards = _reestimate_shards(
                untrained_shards, expected_counts.rows, prior / total_mass, state_totals
            )
    return LanguageModel(
        chain,
        lexicon,
        counts,
        total_tokens,
        distinct_tokens,
        shards,
        int(symbol_counts[-1]),
    )


@dataclass(frozen=True)
class _Block:
    """A decoded block of texts, with `chain` extended by one symbol per rare token in `answers`."""

    chain: Chain
    codes: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    answers: pa.StructArray

    @classmethod
    def of(cls, chain: Chain, lexicon_size: int, row: pa.RecordBatch) -> "_Block":
        lengths = flatten_lists(row["lengths"])
        responses = row["answers"].flatten()
        codes = _unpack_codes(row["codes"][0].as_buffer(), int(lengths.sum()))
        (num_symbols, states), rare_codes = chain.emissions.shape, flatten_lists(
            responses.field("codes")
        )
        code_to_symbol = np.minimum(
            np.arange(lexicon_size + row["requested"][0].as_py()), num_symbols - 1
        )
        code_to_symbol[rare_codes] = num_symbols + np.arange(len(rare_codes))
        rare_emissions = flatten_lists(responses.field("emissions")).reshape(-1, states)
        extended_chain = replace(
            chain, emissions=np.vstack([chain.emissions, rare_emissions])
        )
        return cls(extended_chain, codes, code_to_symbol[codes], lengths, responses)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, lengths_to_offsets(self.lengths)[:-1], dtype=float
        )

    def expectations(self) -> Expectations:
        spans, _ = split_runs(self.lengths, TRAINING_SPAN)
        offsets, results = lengths_to_offsets(spans), []
        for first_span in range(0, len(spans), _SPANS_PER_BATCH):
            start = offsets[first_span]
            batch_spans = spans[first_span : first_span + _SPANS_PER_BATCH]
            result = self.chain.expectations(self.symbols[start:], batch_spans)
            results.append(result._replace(positions=result.positions + start))
        positions, posteriors, *counts = zip(*results)
        totals = (np.sum(values, axis=0, dtype=float) for values in counts)
        return Expectations(np.hstack(positions), np.hstack(posteriors), *totals)


def _smooth_symbol_counts(lexicon: Lexicon, total_mass: int) -> np.ndarray:
    """Return add-one symbol counts; the shared symbol gets the remainder, including unseen tokens."""
    dedicated_counts = lexicon.counts[: lexicon.own] + 1
    return np.append(dedicated_counts, total_mass - dedicated_counts.sum())


def _init_random_chain(unigram: np.ndarray, states: int, seed: int) -> Chain:
    """Initialize sticky states with widely varying emissions so they separate in few iterations."""
    noise = np.random.default_rng(seed).lognormal(size=(len(unigram), states))
    transitions = 0.95 * np.eye(states) + 0.05 / states
    emissions = _normalize(unigram[:, None] * noise, axis=0) * unigram.sum()
    return Chain(np.full(states, 1 / states), transitions, emissions)


def _reestimate_chain(
    counts: np.ndarray, unigram: np.ndarray, prior: float
) -> tuple[Chain, list]:
    """Run the M-step and return the updated chain with each state's emission normalizer."""
    start, transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
    state_totals = emissions.sum(axis=0) + prior
    chain = Chain(
        _normalize(start[0] + 1, axis=0),
        _normalize(transitions + 1, axis=1),
        (emissions[:-1] + unigram[:, None] * prior) / state_totals,
    )
    return chain, state_totals.tolist()


def _init_shard_emissions(shards: TokenShards, total_mass: int) -> TokenShards:
    """Initialize each rare token's emissions to its add-one unigram probability in every state."""
    counts = F.slice("counts", 1, F.col("rare"))
    probabilities = F.transform(
        counts, lambda n: F.array_repeat((n + 1) / total_mass, shards.states)
    )
    return replace(
        shards, table=shards.table.withColumn("emissions", F.flatten(probabilities))
    )


def _reestimate_shards(
    shards: TokenShards,
    expected_counts: DataFrame,
    prior_per_count: float,
    state_totals: list[float],
) -> TokenShards:
    """Run the M-step for the rare tokens."""

    def estimate_emissions(count: Column, slot: Column) -> Column:
        sums = (
            F.get("sums", slot * shards.states + state)
            for state in range(shards.states)
        )
        pseudocount = (count + 1) * prior_per_count
        return F.array(
            *(
                (expected + pseudocount) / total
                for expected, total in zip(sums, state_totals)
            )
        )

    rare_emissions = F.flatten(
        F.transform(F.slice("counts", 1, F.col("rare")), estimate_emissions)
    )
    joined = shards.table.join(expected_counts.hint("merge"), "shard", "left")
    return replace(
        shards,
        table=joined.select(*shards.table.columns, rare_emissions.alias("emissions")),
    )


def _encode_blocks(texts: DataFrame, lexicon: Lexicon, num_shards: int) -> DataFrame:
    """Encode texts into numbered blocks to avoid re-tokenizing, keeping their ids if present.

    A token's code is its lexicon index. Out-of-lexicon tokens get block-local codes starting at
    the lexicon size.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            b.take(indices)
            for b in batches
            for indices in _chunk_row_indices(b["text"])
        ):
            words = _tokenize(rows["text"])
            codes = lexicon.ranks(words.vocabulary)
            missing = np.flatnonzero(codes == len(lexicon.tokens))
            out_of_lexicon = words.vocabulary.take(missing)
            codes[missing], requests = build_shard_requests(
                out_of_lexicon, num_shards, len(lexicon.tokens)
            )
            block = {
                "codes": [_pack_codes(codes[words.codes])],
                "lengths": one_list(words.per_text),
                "requested": [len(missing)],
                "requests": one_list(requests),
            }
            yield pa.record_batch(
                block | {"ids": one_list(rows["id"])} if id_type else block
            )

    id_type = dict(texts.dtypes).get("id")
    blocks = texts.mapInArrow(
        encode, f"{_BLOCK_SCHEMA}, ids array<{id_type}>" if id_type else _BLOCK_SCHEMA
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _pack_codes(codes: np.ndarray) -> bytes:
    """Byte-shuffle and compress codes. Most are small, so their byte planes compress well."""
    return pa.compress(
        codes.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def _unpack_codes(packed: pa.Buffer, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 4 * count, "zstd"), np.uint8
    ).reshape(4, -1)
    return np.column_stack(tuple(byte_planes)).view(np.int32).ravel()


def _chunk_row_indices(texts: pa.Array) -> list[np.ndarray]:
    """Sort row indices by text size and split them into chunks of about `_BLOCK_BYTES` of text."""
    sizes = pc.binary_length(texts).to_numpy()
    order = np.argsort(sizes, kind="stable")
    return np.split(
        order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // _BLOCK_BYTES)) + 1
    )


def _iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _join_shard_responses(
    blocks: DataFrame, responses: DataFrame, total_tokens: int
) -> DataFrame:
    """Join shard responses to each block, sizing partitions by tokens rather than packed bytes."""
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (
        total_tokens // (parallelism * _TOKENS_PER_TASK) + 1
    )
    response_list = F.collect_list(F.struct(*responses.drop("block").columns)).alias(
        "answers"
    )
    responses_by_block = (
        responses.repartition(num_partitions, "block")
        .groupBy("block")
        .agg(response_list)
    )
    partitioned_blocks = blocks.drop("requests").repartition(num_partitions, "block")
    return partitioned_blocks.join(responses_by_block.hint("merge"), "block", "left")


def _compute_expected_counts(
    blocks: DataFrame, chain: Chain, lexicon_size: int
) -> DataFrame:
    """Run the E-step and return rare-token `sums` per shard; negative shards hold all other counts.

    The scaled forward-backward pass needs only single precision; counts accumulate in double.
    """
    chain = Chain(*(weights.astype(np.float32) for weights in astuple(chain)))
    num_symbols, states = chain.emissions.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 + states + num_symbols, states), order="F")
        start, transitions, emissions = np.split(counts, [1, 1 + states])
        for row in _iter_single_rows(batches):
            block = _Block.of(chain, lexicon_size, row)
            expected = block.expectations()
            start += expected.starts
            transitions += expected.transitions
            emitted = block.symbols[expected.positions]
            for state, posteriors in enumerate(expected.posteriors):
                emissions[:, state] += np.bincount(emitted, posteriors, num_symbols)[
                    :num_symbols
                ]
            rare_positions = np.flatnonzero(emitted >= num_symbols)
            slots = block.answers.field("slots")
            rare_ids = emitted[rare_positions] - num_symbols
            shard_ids = np.repeat(
                block.answers.field("shard"), pc.list_value_length(slots)
            )
            yield _build_partial_sums_batch(
                shard_ids[rare_ids],
                flatten_lists(slots)[rare_ids],
                expected.posteriors[:, rare_positions].T,
            )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield _build_partial_sums_batch(
            -1 - nonzero_rows // _ROWS_PER_SUM,
            nonzero_rows % _ROWS_PER_SUM,
            counts[nonzero_rows],
        )

    return sum_by_shard(
        blocks.mapInArrow(compute_partial_sums, PARTIAL_SUMS_SCHEMA), states
    )


def _build_partial_sums_batch(
    shard_ids: np.ndarray, slots: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Group `values` (one row per slot) by shard, preserving their floating-point precision."""
    order = np.argsort(shard_ids, kind="stable")
    distinct_shards, lengths = np.unique(shard_ids, return_counts=True)
    columns = {
        "shard": pa.array(distinct_shards, pa.int32()),
        "slots": to_list_array(slots[order].astype(np.int32), lengths),
        "singles": pa.nulls(len(distinct_shards), pa.list_(pa.float32())),
        "doubles": pa.nulls(len(distinct_shards), pa.list_(pa.float64())),
    }
    value_lists = to_list_array(values[order].ravel(), lengths * values.shape[1])
    return pa.record_batch(
        columns | {"doubles" if values.dtype == float else "singles": value_lists}
    )


def _collect_chain_counts(expected_counts: DataFrame, chain: Chain) -> np.ndarray:
    """Collect expected counts to the driver as a matrix with one column per state.

    The rows hold the start, transition and symbol counts, followed by the rare-token total.
    """
    num_symbols, states = chain.emissions.shape
    counts = np.zeros((2 + states + num_symbols, states))
    sums_col = F.when(F.col("shard") < 0, F.col("sums")).otherwise(F.col("totals"))
    shard_ids, sum_lists = expected_counts.select("shard", sums_col).toArrow().columns
    for shard_id, sum_list in zip(shard_ids.to_pylist(), sum_lists):
        sums = sum_list.values.to_numpy().reshape(-1, states)
        offset = (-1 - shard_id) * _ROWS_PER_SUM if shard_id < 0 else len(counts) - 1
        counts[offset : offset + len(sums)] += sums
    return counts


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.concat_tables(
            pa.table({"token": words.vocabulary, "count": np.bincount(words.codes)})
            for words in _tokenize_batches([batch])
        )
        aggregated = counts.group_by("token", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from aggregated.rename_columns({"count_sum": "count"}).to_batches()


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    return (
        _tokenize(chunk) for batch in batches for chunk in iter_text_chunks(batch[0])
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), END, " ")
    )


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
