"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.runtime import small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": ["th", "ing", "er", "an", "ou", "ly", "wh", "ed"],
    "de": ["sch", "ung", "ei", "ver", "keit", "ä", "zu", "pf"],
    "el": ["κα", "το", "μέ", "ος", "λη", "πρ", "ει", "να"],
}
# Column names that the operators add or use internally.
CONFLICTING_COLUMNS = """row size key group tie taken target epoch n_words score SCORE_ predicted lang_pred found
    licenses findings n_tokens n_bytes fingerprint component_id id copy digest item_id similarity contaminated
    words count number label weight _salt _hot""".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(n_words: int, seed: int, lang: str = "en") -> str:
    """Generate ``n_words`` words of one to four random syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


EDGE_CASE_ROWS = [
    (1, random_text(60, 1), "en", "web"),
    (1, random_text(60, 1), "en", "web"),
    (2, random_text(60, 1).upper(), None, "web"),
    (2, random_text(45, 2, "de"), "de", "books"),
    (None, random_text(50, 3), "en", None),
    (None, random_text(50, 4), "en", None),
    (3, None, "en", "web"),
    (4, "", None, "empty"),
    (5, " \t\r\n\x0b\x0c", "de", ""),
    (6, "One", "en", "Web"),
    (7, "Two joined\x1cwords ÉÀ 🙂 漢字\x00", None, "é"),
    (8, "1234 -- 56", None, "books"),
    (-9, random_text(120_000, 5), "en", "books"),
    (10, "x7" * 20_000, None, "web"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame. Rows with only an id and a text get a default language and source."""
    return small_table(
        spark,
        [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, one that needs quoting, and an unhashable map column."""
    extra_columns = {name: F.lit("theirs") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))})
