"""Tests for the LLM queries and the corpus pipeline on the sample corpus."""

import re
import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.llm.texts import documents, make_random_text, with_conflicting_columns
from tests.samples import make_df
from tiffinlake.llm import queries, queries_sql
from tiffinlake.storage.scratch import materialize


def table(data_dir: str, name: str) -> dict[int, dict]:
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return {next(iter(row.values())): row for row in rows}


def find_leaked_ids(docs_by_id: dict[int, dict], data_dir: str) -> set[int]:
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [normalize(item["text"]) for item in table(data_dir, "benchmark").values()]
    texts = {doc_id: normalize(row["text"]) for doc_id, row in docs_by_id.items()}
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    reference_sql = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(query(spark, medium_dir), medium_dir, reference_sql)


def test_contamination_flags_exactly_the_documents_with_benchmark_text(
    spark, medium_dir
):
    docs_by_id = table(medium_dir, "documents")
    leaked_ids = find_leaked_ids(docs_by_id, medium_dir)
    result_df = queries.benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert leaked_ids
    assert_same_rows(
        result_df, [(doc_id, doc_id in leaked_ids) for doc_id in docs_by_id]
    )


def test_likelihoods_have_exact_counts_and_beat_unigram_baseline_on_holdout(
    spark, medium_dir
):
    actual = queries.document_likelihoods(spark, medium_dir).collect()
    ids = list(table(medium_dir, "documents"))
    folds = {
        "doc_id": ids,
        "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in ids],
    }
    with connect(medium_dir) as conn:
        conn.register("folds", pa.table(folds))
        expected = conn.sql(queries_sql.UNIGRAM_LIKELIHOODS).fetchall()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_language_detection_accuracy_on_holdout(spark, medium_dir):
    docs_by_id = table(medium_dir, "documents")
    holdout = queries.document_languages(spark, medium_dir).where("held_out").collect()
    assert sum(
        row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in holdout
    ) >= 0.95 * len(holdout)


def test_toxicity_true_positives_exceed_errors_on_holdout(spark, medium_dir):
    labels = table(medium_dir, "labels")
    holdout = queries.document_toxicity(spark, medium_dir).where("held_out").collect()
    labelled = (row for row in holdout if row.doc_id in labels)
    outcomes = [(row.predicted, labels[row.doc_id]["toxic"]) for row in labelled]
    assert outcomes.count((1, 1)) > outcomes.count((0, 1)) + outcomes.count((1, 0))


def test_secret_counts_and_digests(spark, medium_dir):
    result_df = queries.document_secrets(spark, medium_dir)
    digest = F.sha2(
        F.regexp_replace("spans", r"^tagged[\d:]+,?|,tagged[\d:]+", ""), 256
    )
    expected = []
    for doc_id, row in table(medium_dir, "documents").items():
        spans = [
            ("assign", *m.span())
            for m in re.finditer(r'(?i)token = "(\w+)', row["text"])
        ]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]{24,}", row["text"])]
        kinds = [kind for kind, *_ in spans]
        serialized_spans = ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )
        expected.append(
            (
                doc_id,
                kinds.count("assign"),
                0,
                kinds.count("hex"),
                True,
                serialized_spans,
            )
        )
    assert_same_rows(
        result_df.withColumn("base_sha256", F.col("base_sha256") == digest), expected
    )


def test_assignment_digest_covers_full_match_span(spark, tmp_path):
    # These credentials are fake test data.
    text = f"é Api_Key' : '{'0a' * 12}' passwd=short AKIA{'EXAMPLE0' * 2}"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    serialized_spans = b"assign:2:38,hex:14:38,access:53:73"
    expected = [
        (1, 1, 1, 1, sha256(serialized_spans).hexdigest()),
        (2, 0, 0, 0, sha256().hexdigest()),
    ]
    assert_same_rows(
        queries.document_secrets(spark, str(tmp_path)).drop("spans"), expected
    )


def test_adding_shard_moves_documents_only_to_new_shard(spark, medium_dir):
    actual = queries.document_shards(spark, medium_dir).collect()
    texts = {
        doc_id: row["text"].encode()
        for doc_id, row in table(medium_dir, "documents").items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {8}


def test_every_page_is_classified_and_templates_block_some(spark, medium_dir):
    actual = queries.url_verdicts(spark, medium_dir).collect()
    assert sorted(row.page_id for row in actual) == sorted(table(medium_dir, "pages"))
    assert {row.verdict for row in actual if row.rule is None} == {"allow", "block"}


def test_near_duplicates_never_share_a_training_sequence(spark, chance, tmp_path):
    # Synthetic near-duplicates that differ in case, whitespace or one word.
    text = make_random_text(chance, 100)
    near_duplicates = [
        text,
        text.upper(),
        text.replace(" ", "\n "),
        f"{text} more",
        f"first {text}",
    ]
    rows = [
        *zip([1, 2, 3, 4, None], near_duplicates),
        (1, make_random_text(chance, 50)),
        (5, ""),
        (6, None),
    ]
    docs_df = make_df(
        spark, [(*row, None) for row in rows], "doc_id long, text string, source string"
    )
    docs_df.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    chunks = queries.packed_documents(spark, str(tmp_path)).collect()
    token_counts = [(doc_id, len((text or "").split()) + 1) for doc_id, text in rows]
    assert_same_rows([(chunk.doc_id, chunk.n_tokens) for chunk in chunks], token_counts)
    assert len({chunk.bin_id for chunk in chunks if chunk.n_tokens > 100}) == len(
        near_duplicates
    )
    assert len({chunk.cluster for chunk in chunks}) == 3


def test_pipeline_applies_every_stage(spark, medium_dir, tmp_path):
    chunks = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    raw = table(medium_dir, "documents")
    non_toxic, deduplicated, decontaminated, redacted = (
        {row["doc_id"]: row for row in pq.read_table(tmp_path / name).to_pylist()}
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        raw.keys()
        > non_toxic.keys()
        > deduplicated.keys()
        > decontaminated.keys()
        == redacted.keys()
    )
    assert all(row == raw[doc_id] for doc_id, row in decontaminated.items())
    assert len({row["text"] for row in deduplicated.values()}) == len(deduplicated)
    assert deduplicated.keys() - decontaminated.keys() == find_leaked_ids(
        deduplicated, medium_dir
    )
    for doc_id, row in decontaminated.items():
        text = re.sub(r'(?i)(?<=token = ")\w+', "[REDACTED]", row["text"])
        assert redacted[doc_id] == row | {"text": text, "n_chars": len(text)}
    total_tokens = sum(len(row["text"].split()) + 1 for row in redacted.values())
    assert sum(chunk.n_tokens for chunk in chunks) == total_tokens


@pytest.mark.parametrize("size", [0, 7], ids=["empty", "odd"])
def test_stages_handle_edge_case_rows_and_empty_input(spark, small_dir, chance, size):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, "no id", "en", "a", 5),
    ]
    rows += [
        (3, make_random_text(chance, 60_000), "en", "b", 1),
        *[(4, "said twice", "en", "c", 10)] * 2,
    ]
    rows += [(5, "SAID twice", "en", "c", 10)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = input_df = with_conflicting_columns(
        make_df(spark, rows[:size], schema)
    ).coalesce(2)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs_df = materialize(stage(spark, docs_df, small_dir))
        assert docs_df.dtypes == input_df.dtypes
    assert_same_rows(docs_df.select(input_df.columns[:5]), rows[:5][:size])
    assert {chunk.doc_id for chunk in pack(spark, docs_df, small_dir).collect()} == {
        row[0] for row in rows[:5][:size]
    }
