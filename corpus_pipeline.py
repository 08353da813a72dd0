"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.llm import queries
from listinglake.llm.dedup.groups import drop_near_duplicates
from listinglake.llm.mixing import mix_sources
from listinglake.llm.quality import filter_by_quality
from listinglake.llm.tokenization import encode_and_decode
from listinglake.llm.toxicity import drop_toxic_documents, train_toxicity
from listinglake.scale.checkpoints import new_scratch_path
from listinglake.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on labelled documents and drop toxic ones. A no-op without labels."""
    return drop_toxic_documents(
        docs, train_toxicity(docs, queries.training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times.

    If only some of a document's blocks are sampled, `text` and `n_chars` cover only those blocks.
    """
    mixed_df = mix_sources(docs, queries.SOURCE_WEIGHTS).documents()
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and check that decoding restores its text. Null text counts as empty."""
    return encode_and_decode(docs, queries.load_piece_model()).selectExpr(
        "doc_id",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "decoded = nvl(text, '') AS round_trips",
        "ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on an export's documents, materializing each as Parquet in shared storage."""
    scratch_path = new_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn an export's documents into a training mix."
    )
    parser.add_argument(
        "export", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run_pipeline(build_session(), args.export).write.parquet(args.output)


if __name__ == "__main__":
    main()
