"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(text: Column) -> Column:
    """Return whether ``text`` has at least one character, including whitespace. The result is never null."""
    return text.isNotNull() & (text != "")


def first_line(text: Column) -> Column:
    """Return the text before the first CR or LF."""
    return F.substring_index(F.substring_index(text, "\n", 1), "\r", 1)


def csv_field(value: Column) -> Column:
    """Format a CSV field, quoting it only if it contains a comma, quote or line break. Null becomes an empty string."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )
