"""Corpus pipeline: language filtering, toxicity filtering, near-deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output, and all but the last only filter rows.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Extra columns
pass through regardless of their names, long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm import bpe, decontamination, language, queries, simhash, toxicity
from metricloom.llm.batches import column, generate_temp_names
from metricloom.session import materialize_with_cleanup, release_materialized


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language better than all others combined.

    Rows are classified independently. If there are no language labels to train on, all texts with a letter are kept.
    """
    model = queries.train_language_model(docs)
    if not model:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return _restore_column_names(
        language.identify_language(_alias_passthrough_columns(docs), model).filter(
            language.is_identified()
        ),
        docs,
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts classified as toxic by a lexicon trained on the labelled documents. Without labels, keep all rows.

    Rows are scored independently, so duplicates get the same result. Null and empty texts contain no toxic terms.
    """
    lexicon = queries.train_toxicity_lexicon(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return _restore_column_names(
        toxicity.score_toxicity(_alias_passthrough_columns(docs), lexicon).filter(
            F.col("predicted") == 0
        ),
        docs,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id, even if its row is duplicated."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item.

    Null and empty texts never match. If a row matches, all rows with the same id (including null) are dropped.
    """
    matches_df = decontamination.find_contamination(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches_df)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with ``token_ids``, ``n_tokens`` and a SHA-256 hash of the decoded text.

    All rows are kept, and null text is treated as empty. Input columns with these three names are overwritten.
    """
    encoded_df = bpe.encode_and_decode(
        _alias_passthrough_columns(docs), bpe.Vocabulary.load(queries.TOKENIZER_FILE)
    )
    token_ids = F.col("token_ids")
    token_cols = {
        "token_ids": token_ids,
        "n_tokens": F.size(token_ids).cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    passthrough_cols = {
        name: column(alias)
        for name, alias in zip(docs.columns, _get_column_aliases(docs))
    }
    passthrough_cols = {
        name: expr
        for name, expr in passthrough_cols.items()
        if name.lower() not in ("text", *token_cols)
    }
    return encoded_df.select(
        *(expr.alias(name) for name, expr in (passthrough_cols | token_cols).items())
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage until the next stage finishes."""
    docs = queries.read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
        release_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Give every column except ``text`` a temporary name so that operator outputs cannot overwrite it."""
    return docs.toDF(*_get_column_aliases(docs))


def _restore_column_names(aliased_df: DataFrame, docs: DataFrame) -> DataFrame:
    return aliased_df.select(*map(column, _get_column_aliases(docs))).toDF(
        *docs.columns
    )


def _get_column_aliases(docs: DataFrame) -> list[str]:
    return [
        name if name == "text" else alias
        for name, alias in zip(docs.columns, generate_temp_names(docs, *docs.columns))
    ]
