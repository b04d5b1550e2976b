"""Synthetic text and helpers for testing the corpus operators."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.building import table

SYLLABLES = {
    "en": "th e an in er wh ing ly ou st ea nd".split(),
    "de": "sch ei ung keit ge ü ß ach tz pf ber lich".split(),
    "fr": "eau é oi que ç ment aux elle è ier tre ou".split(),
    "es": "ción ñ ll rr ue ado ez os ja í ga mente".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "\x00",
    "ÄÖ 日本語 🙂 naïve x",
    "a" * 3_000,
    "two  words\r\n",
]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` after ``n_edits`` random word replacements."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def shingle_set(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns to ``df`` whose names collide with those an operator uses."""
    return df.withColumns({name: lit("mine") for name in names})


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    return table(spark, "vec_id bigint, embedding array<float>", rows).repartition(3)


def get_token_ids_by_document(sequences: Iterable[Row]) -> dict[int | None, list[int]]:
    """Reassemble each document's token ids from its chunks in the packed sequences."""
    chunks_by_doc = defaultdict(list)
    for row in sequences:
        for doc_id, chunk_index, (start, end) in zip(
            row.doc_ids, row.pieces, pairwise([*row.offsets, len(row.ids)])
        ):
            chunks_by_doc[doc_id].append((chunk_index, row.ids[start:end]))
    return {
        doc_id: [token for _, ids in sorted(chunks) for token in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }
