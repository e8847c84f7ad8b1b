"""Small test corpora. All texts are synthetic."""

import random

import duckdb

from nextstop.session import create_local_df
from tests.support import Database

DOC_DDL = "doc_id bigint, text string"

# Input column names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "line",
    "lines",
    "items",
    "key",
    "found",
    "col",
    "pos",
    "count",
    "a.b`c",
)


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ter", "us", "an", "the", "ri", "po", "ve"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "One",
    "two Words",
    "It's 3.14, isn't it?  Yes\n\n  it is.   x  y　\nz\x85 ",
    "ÉCOLE école İ ß 漢字 かな 🙂 a\x00b é <|endoftext|> , end.",
    "same line\nsame line\r\n\nsame line\n# $ % & | <b> a b c a b c",
    "x" * 30_000,
    generate_text(1, 70_000),
]

# All edge-case texts, followed by a duplicate text, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -2),
    (50, generate_text(2, 60)),
    (51, generate_text(2, 60)),
    (52, generate_text(3, 60)),
    (52, generate_text(3, 60)),
    (52, generate_text(4, 60)),
    (None, generate_text(5, 60)),
    (None, None),
]


def create_documents_df(spark, rows):
    return create_local_df(spark, rows, DOC_DDL)


def with_conflicting_columns(df, *extra_columns):
    for name in (*CONFLICTING_COLUMNS, *extra_columns):
        df = df.selectExpr("*", f"'own' AS `{name.replace('`', '``')}`")
    return df


def assert_preserves_input_columns(rows):
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)


class CorpusDatabase(Database):
    def __init__(self, folder):
        self.connection = duckdb.connect()
        for table in ("documents", "benchmark", "labels", "pages"):
            self.connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )


def generate_small_vocab_lines(n_lines, seed):
    """Generate word lists of varying length from a small vocabulary, with many near-duplicates."""
    rng = random.Random(seed)
    lines = []
    vocab = [f"w{i}" for i in range(300)]
    for _ in range(n_lines):
        if lines and rng.random() < 0.4:
            base = rng.choice(lines if rng.random() < 0.7 else lines[:2])
            n_changed = rng.randint(0, 1 + len(base) // 5)
            lines.append(
                base[rng.randint(0, n_changed) :] + rng.sample(vocab, n_changed)
            )
        else:
            lines.append(
                rng.sample(vocab, rng.choice([1, 2, 3, 5, 7, 12, 15, 20, 30, 60, 120]))
            )
    return lines
