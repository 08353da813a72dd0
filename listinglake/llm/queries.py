"""Report queries that run each corpus operator on an export. Each takes (spark, data_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.llm import licenses, quality, search, tokenization, toxicity, warc
from listinglake.llm.dedup.groups import near_duplicate_groups
from listinglake.llm.dedup.shingles import DedupSettings
from listinglake.llm.language_model import score_with_ngrams
from listinglake.llm.mixing import mix_sources
from listinglake.llm.pieces import PieceModel
from listinglake.llm.token_counts import count_tokens
from listinglake.queries.common import RUN_TIME
from listinglake.scale.checkpoints import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
REPORTED_SIMILARITY = 0.85
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 64, 20, 20
TOXICITY_FOLDS, LANGUAGE_MODEL_FOLDS = 3, 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return a predicate that selects one of `num_folds` folds by a hash of `doc_id`."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the standard tokenizer from `model_dir`, falling back to $TOKENIZER_DIR."""
    return PieceModel(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third from training for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    model = toxicity.train_toxicity(docs, training_labels(spark, data_dir))
    held_out = is_held_out(TOXICITY_FOLDS).alias("held_out")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity and flag the first in each group."""
    settings = DedupSettings(threshold=REPORTED_SIMILARITY)
    return near_duplicate_groups(read_corpus_table(spark, data_dir), settings)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparing tokenizers."""
    docs = read_corpus_table(spark, data_dir)
    return tokenization.encode_and_decode(
        docs, load_piece_model(), with_bytes=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics, quality probability and filter decision."""
    return quality.assess_quality(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality", "objections"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, in up to two epochs."""
    return mix_sources(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS).usage()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 4,096-token context window."""
    counts_df = count_tokens(read_corpus_table(spark, data_dir), load_piece_model())
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. Base columns cover exact `BASE_NOTICES` matches."""
    scanned_df = licenses.scan_licenses(read_corpus_table(spark, data_dir))
    phrases = [notice.phrase for notice in licenses.BASE_NOTICES]
    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(phrases)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        licenses.label_list(base_matches).alias("base_labels"),
        "labels",
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantized in steps of 1/64."""
    vector = search.quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search.top_inner_products(vectors, queries, NEIGHBOURS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, RUN_TIME
    )
    content_length = "bigint(http['content-length'])"
    return warc.read_archives(spark, archive_dir).selectExpr(
        f"bigint(fields['{warc.PAGE_FIELD.lower()}']) AS page_id",
        f"if(record_type = 'revisit', {content_length}, length(payload)) AS payload_bytes",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
        "record_type",
        f"bigint(fields['{warc.ORIGINAL_FIELD.lower()}']) AS refers_to",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    return score_with_ngrams(
        read_corpus_table(spark, data_dir), is_held_out(LANGUAGE_MODEL_FOLDS)
    )
