"""Small test corpora for the text operators. All words, insults and languages here are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "ka": "ka ki ku ta to ra ri mo na shi".split(),
    "lé": "lé eau ou ais que che ré on ent ç".split(),
    "ru": "ст ов ка ни ро ый ть по ен жи".split(),
}


def random_words(seed: object, n_words: int, language: str = "ka") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(seed: object, n_words: int, language: str = "ka") -> str:
    return " ".join(random_words(seed, n_words, language))


def random_string(seed: object, alphabet: list[str], max_length: int) -> str:
    rng = random.Random(str(seed))
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its id."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "ka", "web") for doc_id, text in enumerate(texts)],
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in every column, empty, blank and very long texts, a duplicate row and a duplicate id."""
    rows = [
        (1, None, "ka", "web"),
        (2, "", None, None),
        (3, " \t\n", "ka", "web"),
        (4, random_text(4, 150_000), "ka", "web"),
        (5, random_text(5, 40), "ka", None),
        (5, random_text(5, 40), "ka", None),
        (6, random_text(6, 40, "ru"), "ru", "books"),
        (6, random_text(7, 40, "ru"), "ru", "books"),
        (None, random_text(8, 40), "ka", "web"),
        (None, None, None, None),
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus some whose names need quoting or look like internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' as `{name}`" for name in (*names, "a.b", "_place", "__key"))
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
