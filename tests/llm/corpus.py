"""Helpers for building small test corpora. All text is synthetic, and some is deliberately unusual."""

import random
import re

import pyarrow as pa

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that could collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "Score",
    "hash",
    "tag",
    "words",
    "position",
    "fingerprint",
    "n_words",
    "count",
    "a.b",
)


def make_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [dict(zip(DOCUMENTS.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).repartition(
        partitions
    )


def with_conflicting_columns(df):
    """Add extra columns to check that operators handle column name collisions."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def random_words(seed, length, vocab_size=5000):
    """Return a seeded list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def text_of(*parts):
    """Join lists of words into one space-separated string."""
    return " ".join(word for part in parts for word in part)


def split(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and duplicate IDs."""
    duplicate_row = (905, text_of(random_words("twice", 60)), "b")
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n\x0b\x0c\r ", "a"),
        (903, "ünï cödé \x00 naïve\x1fword 漢字 😀", "é"),
        (904, text_of(random_words("long", 60_000)), "b"),
        duplicate_row,
        duplicate_row,
        (906, text_of(random_words("one", 40)), "a"),
        (906, text_of(random_words("other", 40)), "b"),
        (None, text_of(random_words("anonymous", 70)), None),
        (None, None, None),
        (-3, "two words", "a"),
    ]


def sorted_rows(rows):
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
