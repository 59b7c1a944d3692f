"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = {
    "north": "ka ko ki tu ti sa ly nen ssa ää yö va".split(),
    "south": "la lo li ma no ra ción ñe de que os ía".split(),
    "east": "да но ка ми ро ст ве жи ть ый".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """bits block bucket class content count digest document ends fewest id ids leader length node noise page
    rank row salt score site spans starts variant""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "  two  spaces   and more    ",
    "line\n\nbreaks\r\n\ttabs \n end\n",
    "it's they'll 'quoted' 12345 3.14 $%&",
    "no\u00a0 break\u2003 \u3000wide\u0085 next \u2028",
    "日本語のテキスト 🙂👩\u200d👩\u200d👧 ﬁ e\u0301 \x00\x1c\x7f",
    "a <|endoftext|> b  <|endoftext|><|endoftext|> <s> </s> <unk> <0x41>",
    "word▁mark ▁ ▁▁x",
    "a" * 5000,
    " " * 700 + "x",
]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang``."""
    return create_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one whose name needs quoting."""
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]),
    )


def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
