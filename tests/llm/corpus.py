"""Small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

SYLLABLES = {
    "north": ("th", "er", "an", "ing", "st", "ou", "wh", "ed", "ly", "ble"),
    "south": ("ción", "ll", "os", "ña", "que", "do", "rr", "as", "ue", "mente"),
    "east": ("ст", "но", "ов", "ра", "ко", "ли", "ен", "то", "ия", "пр"),
}


def generate_text(seed: int, n_words: int = 120, language: str = "north") -> str:
    """Generate sentences of synthetic words. Different seeds produce texts with almost no overlap."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at the given positions with placeholders prefixed by `mark`."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


LONG_TEXT = generate_text(999, 30_000)

# Covers nulls, empty and whitespace-only text, special characters, duplicate rows and IDs, and very long texts and words.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (
        903,
        "Ünï\N{NO-BREAK SPACE}code 漢字 \N{THUMBS UP SIGN} \x00 \x1c <|endoftext|>  it's\r\n\n x\N{EM SPACE}\n y ",
    ),
    (904, generate_text(904)),
    (904, generate_text(904)),
    (904, generate_text(905)),
    (None, generate_text(905)),
    (None, None),
    (-3, "z" * 100_000),
    (905, LONG_TEXT),
]


def documents(spark: SparkSession, rows, *conflicting_columns: str) -> DataFrame:
    """Create a two-partition (doc_id, text) DataFrame, with extra columns that collide with an operator's own."""
    docs = create_df(spark, "doc_id long, text string", rows).coalesce(2)
    return docs.select(
        "*", *(F.lit("theirs").alias(name) for name in conflicting_columns)
    )
