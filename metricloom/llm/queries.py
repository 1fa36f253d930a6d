"""Queries that run the text operators on a directory of ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm import (
    bpe,
    collocations,
    decontamination,
    importance,
    jaccard,
    language,
    repetition,
    sharding,
    simhash,
    toxicity,
)
from metricloom.llm.batches import configure_text_session

TOKENIZER_FILE = "word_bpe_49k.json"
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
N_SHARDS = 24
# Bytes each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_text_session(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def train_language_model(documents: DataFrame) -> list[language.SuffixAutomaton]:
    """Fit a language model, holding out 25% of the documents for evaluation."""
    return language.fit_language_model(documents.filter(~_is_language_holdout()))


def train_toxicity_lexicon(documents: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """Fit a toxicity lexicon, holding out 20% of the labels for evaluation."""
    return toxicity.fit_lexicon(documents, labels.filter(~_is_toxicity_holdout()))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_language(
        documents, train_language_model(documents)
    )
    is_held_out = _is_language_holdout().alias("held_out")
    is_kept = language.is_identified().alias("kept")
    return predictions_df.select(
        "doc_id", is_held_out, "lang_pred", "score", "bits_per_byte", is_kept
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary.load(TOKENIZER_FILE)
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, whether it passes the filter, and the first rule it fails."""
    checked_df = repetition.apply_repetition_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return checked_df.select(
        *leading_cols,
        *(name for name in checked_df.columns if name not in (*leading_cols, "text")),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(
        documents,
        train_toxicity_lexicon(documents, read_table(spark, data_dir, "labels")),
    )
    return scored_df.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        "predicted",
        "n_hits",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a copy of a benchmark item, along with the closest match."""
    documents = read_table(spark, data_dir, "documents")
    matches_df = decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(documents.select("doc_id"), matches_df)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", simhash.fingerprint_to_hex("fingerprint")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count (``rows``)."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", size.alias("size"), F.crc32(content).alias("text_crc32")
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assigned_df = sharding.assign_shards(records_df, N_SHARDS)
    return assigned_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, number of similar documents, and the smallest id in its group."""
    return jaccard.similar_groups(read_table(spark, data_dir, "documents"))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 25% sample."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = importance.fit_importance(
        documents, read_table(spark, data_dir, "benchmark")
    )
    sampled_df = importance.sample_by_importance(
        importance.compute_importance_weights(documents, model).drop("text")
    )
    return sampled_df.select("doc_id", "n_features", "weight", "score", "rank")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words for each language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def _is_language_holdout() -> Column:
    return _assign_fold(4).eqNullSafe(2)


def _is_toxicity_holdout() -> Column:
    return _assign_fold(5).eqNullSafe(0)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
