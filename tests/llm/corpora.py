"""Small test corpora. All texts, credentials and corrupted data are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.brute_force import Corpus
from tests.support import create_arrow_table, create_dataframe, read_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "né", "pol", "di", "vor", "gu", "an")


def generate_text(
    num_words: int, seed: int, syllables: tuple[str, ...] = _SYLLABLES
) -> str:
    """Generate random words of one to four syllables. Texts with different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def numbered(start: int, stop: int) -> str:
    """Generate unique, sequentially numbered words so that overlaps can be counted by hand."""
    return " ".join(f"w{number}" for number in range(start, stop))


def make_overlapping_corpus(num_docs: int, seed: int) -> Corpus:
    """Build texts from overlapping slices of a few sources, producing branching, nested and overlapping duplicate spans."""
    rng = random.Random(seed)
    sources = [generate_text(70, seed + offset).split() for offset in range(3)] + [
        ["ha", "ho"] * 35,
        ["a"] * 70,
    ]

    def sample_slice() -> list[str]:
        start = rng.randrange(60)
        return rng.choice(sources)[start : start + rng.randrange(1, 70)]

    doc_ids = rng.sample(range(-num_docs, num_docs), num_docs)
    return {
        doc_id: " ".join(
            word for _ in range(rng.randrange(5)) for word in sample_slice()
        )
        for doc_id in doc_ids
    }


BENCHMARK_ITEMS = {
    2: generate_text(30, 901),
    10: generate_text(30, 901)[:120],
    3: "Two plus two?",
    4: "?!",
    5: None,
    6: "Zyzzyva",
}

_DUPLICATED_TEXT = f"MIT license token=made-up-4711-zq {generate_text(70, 902)}"
EDGE_CASE_ROWS = [
    *[
        (None, _DUPLICATED_TEXT, "xx", None, None),
        (1, _DUPLICATED_TEXT, "xx", "site", len(_DUPLICATED_TEXT)),
    ]
    * 2,
    (2, _DUPLICATED_TEXT, None, None, None),
    (3, None, None, None, None),
    (4, "", "xx", "site", 0),
    (5, "$$$ !!! " * 30, None, "site", 240),
    (7, "|" * 90, None, "site", 90),
]


def make_edge_case_corpus() -> Corpus:
    passage = generate_text(60, 900)
    texts = [
        None,
        "",
        " ",
        "\n\t\x0b\x0c\r",
        "a",
        "A",
        "1 2 3",
        "😀 " * 60,
        "a\xa0b\x1cc\x85d e",
        "\0" * 250,
    ]
    texts += [
        passage,
        passage,
        passage.upper(),
        passage.replace(" ", " \n"),
        f"é{passage}\n{passage}\n{passage}\r\n",
    ]
    texts += [
        f"{generate_text(300, 1)} {BENCHMARK_ITEMS[2].title()}.",
        f"{generate_text(900, 2)}, {BENCHMARK_ITEMS[2]}",
        "TWO plus... two",
        "zyzzyva",
    ]
    texts += [
        "😀 MIT-license; mit license apache\nLicense",
        "General Public Licensé, general public license",
    ]
    texts[-1] += " mıt license"
    texts += [
        "😀 API_KEY\" = 'abcdef0123456789abcd' token=short password: Tr0ub4dor.and.3",
        "token=secret: abcdefghijklmnop AKIA0123456789ABC AKIAAKIA0123456789 0123456789abcde",
        "paſſword=abcdefghijklmnop toKen=abcdefghijklmnop # a | b <c>",
    ]
    return {
        2**63 - 1: passage,
        -(2**63): passage[:200],
        **dict(enumerate(texts, 100)),
        **make_overlapping_corpus(40, seed=7),
    }


def documents(spark: SparkSession, corpus: Corpus) -> DataFrame:
    return create_dataframe(spark, DOCUMENT_SCHEMA, _document_rows(corpus))


def _document_rows(corpus: Corpus) -> list[tuple]:
    return [
        (doc_id, text, "xx", f"site{doc_id % 9}", len(text or ""))
        for doc_id, text in corpus.items()
    ]


def write_corpus(
    directory: Path,
    corpus: Corpus,
    benchmark_items: Corpus,
    labels: dict[int, int | None],
) -> str:
    """Write the documents, benchmark and labels tables to ``directory`` and return its path."""
    tables = {
        "documents": create_arrow_table(DOCUMENT_SCHEMA, _document_rows(corpus)),
        "benchmark": create_arrow_table(
            "item_id bigint, text string", list(benchmark_items.items())
        ),
        "labels": create_arrow_table(
            "doc_id bigint, quality int", list(labels.items())
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def read_column(
    directory: str, table_name: str = "documents", column: str = "text"
) -> dict:
    """Read ``column`` into a dict keyed by the table's first column."""
    return {
        next(iter(row.values())): row[column]
        for row in read_rows(directory, table_name)
    }


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators create."""
    column_names = "row row_key spans score kept features words word start block count n_words cleaned cuts pages copy a.b"
    return docs.withColumns(dict.fromkeys(column_names.split(), F.lit("mine")))
