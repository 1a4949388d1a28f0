"""Small synthetic corpora and shared test helpers."""

import random
import re

from tests.support import connect_duckdb, frame

SCHEMA = "doc_id long, text string"

# Column names the operators use internally, added to test inputs to detect name collisions.
CONFLICTING_COLUMN_NAMES = (
    "words n_words start length text_hash fingerprint component_id kept spans row stays chunk offset sequence_id"
    " host path rule verdict mean weight salt piece rank count found a.b"
).split()


def generate_text(seed, n_words, vocabulary=400):
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ta", "ne", "mo", "ri", "lu", "sé", "ka", "vo"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    )


EDGE_CASE_DOCUMENTS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-2, "One"),
    (-1, "Two  Words\n"),
    (
        2**62,
        "ÄÖÜ İstanbul ΣΑΣ \u212a 😀\u00a0no-break\u2028line \x00nul \x1cfield e\u0301 日本語",
    ),
    (900, "again " * 40),
    (901, "x" * 70_000),
    (902, generate_text(902, 40_000)),
    (903, generate_text(903, 30)),
    (903, generate_text(903, 30)),
    (None, generate_text(904, 30)),
]


def documents(spark, rows, n_partitions=3):
    """Build a documents DataFrame with extra columns that collide with the operators' internal column names."""
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return frame(spark, rows, SCHEMA, n_partitions).selectExpr("*", *extra_columns)


def read_table_rows(data_dir, table, columns):
    """Read the given columns of a test table as a list of tuples."""
    return connect_duckdb(data_dir).sql(f"SELECT {columns} FROM {table}").fetchall()


def split_on_whitespace(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def normalised_words(text):
    """Lowercase ASCII letters and split into words on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def has_python_operator(df):
    """Return whether the DataFrame's physical plan contains a Python operator."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
