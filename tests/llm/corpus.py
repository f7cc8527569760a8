"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "variant words position shingle key key_ node component digest start stop repeats score toxic host content "
    "lane before count ids n_words n_tokens kept item_id size window license"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ye zo ñé üß".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` synthetic words in a sequence unique to ``seed``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[Row]:
    """Return rows with null, empty, blank and very long texts, special characters, and null, extreme and duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (9004, generate_text("long", 60_000)),
        (9005, "x" * 30_000),
        (
            9006,
            "a\u00a0b \u2003 c\x00d \U0001f600 İß\u0085 e\u3000 \n\n\x1c f's  <|endoftext|> 12 \r\n",
        ),
        (9007, generate_text("twice", 70)),
        (9007, generate_text("twice", 70)),
        (9008, generate_text("one text", 70)),
        (9008, generate_text("another text", 70)),
        (None, generate_text("nameless", 70)),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows``, with a null ``source`` and all ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_columns = {"source": F.lit(None).cast("string")} | {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS
    }
    return (
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
        .repartition(3)
        .withColumns(extra_columns)
    )


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
