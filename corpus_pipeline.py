"""Clean raw documents and pack them into training sequences: `spark-submit corpus_pipeline.py IN OUT`.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
but the last preserve the input columns. Null or empty text passes through unchanged and is packed
as a single end-of-text token. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.llm.decontamination import drop_contaminated
from tiffinlake.llm.near_duplicates import drop_near_duplicates
from tiffinlake.llm.packing import pack_texts
from tiffinlake.llm.queries import held_out
from tiffinlake.llm.secret_scan import redact_secrets, train_secret_tagger
from tiffinlake.llm.toxicity import drop_toxic, train_toxicity
from tiffinlake.session import build_session
from tiffinlake.sources.exports import read_table
from tiffinlake.storage.scratch import create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus's labelled documents and drop the rows it flags."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(4))
    return drop_toxic(
        docs, train_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by ID and keep one row per near-duplicate cluster (80% shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars`, without dropping any rows."""
    redacted = redact_secrets("text", train_secret_tagger(docs))
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 2,048-word sequences, each with no duplicate text and at most two pieces per source."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces.

    Each stage's output is written as Parquet under the stage's name and read back for the next.
    Without `output_dir`, outputs go to a scratch directory kept for the application's lifetime.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus, arguments.output)
