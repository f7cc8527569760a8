"""Words and shingles as column expressions, for the operators that stay in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column | str) -> Column:
    """What stands between ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def extract_normalized_words(text: Column | str) -> Column:
    """The runs of letters and digits, in lower case: a text without its layout and punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(ALPHANUMERIC_WORD_PATTERN), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once. Named inside a lambda, it would be computed per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """The numbers from 0 to below ``count``. Unlike ``sequence``, this never counts down."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def shingle_hashes(word_array: Column, width: int) -> Column:
    """A 64-bit hash of every ``width`` words in a row, in the order of the text."""
    return bind(
        word_array,
        lambda own: F.transform(
            _shingle_starts(own, width),
            lambda start: _shingle_hash_at(own, start, width),
        ),
    )


def explode_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Replace the array ``words`` by a row with the ``position`` and the hash of each ``shingle``.

    The hashes are those of :func:`shingle_hashes`, but come from generated code, which is several times faster.
    """
    word_array = F.col("words")
    placed = rows.withColumn("position", F.explode(_shingle_starts(word_array, width)))
    return placed.withColumn(
        "shingle", _shingle_hash_at(word_array, F.col("position"), width)
    ).drop("words")


def _shingle_starts(word_array: Column, width: int) -> Column:
    return indices(F.size(word_array) - (width - 1))


def _shingle_hash_at(word_array: Column, start: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(word_array, start + step) for step in range(width)])
