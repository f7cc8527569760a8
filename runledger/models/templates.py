"""Mine templates from error messages.

Paths and numbers are masked by regex. Names are inferred from frequency: among lines with the same
layout, a word that is common at its position stays in the template, and a rare one becomes a
placeholder. All counts are over distinct lines, so no pairwise message comparison is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.runs import failed
from runledger.operators.joins import join_lookup
from runledger.sources.scratch import materialize

PATH, NUMBER, NAME = "<path>", "<num>", "<name>"

_PATH_PATTERN = (
    r"""(?<![\w./\\])([A-Za-z][\w+]*+://|[A-Za-z]:\\|/(?=[\w.-]++/))[^\s"',;)]++"""
)
_NUMBER_PATTERN = (
    r"\b(0x\p{XDigit}++|(?=\p{XDigit}*?\d)\p{XDigit}{8,}+)\b|\d++([.,]\d++)?"
)
_WORD_PATTERN = r"[\p{L}\p{M}_<>]++"


def mask_message(message: Column) -> Column:
    """Replace paths and numbers with placeholders and normalize whitespace. Null becomes an empty string."""
    masked = F.regexp_replace(
        F.regexp_replace(message, _PATH_PATTERN, PATH), _NUMBER_PATTERN, NUMBER
    )
    normalized = F.regexp_replace(
        F.regexp_replace(masked, r"[ \t]++", " "), r" ?[\r\n]\s*+", "\n"
    )
    return F.coalesce(F.btrim(normalized, F.lit(" \n")), F.lit(""))


def mine_error_templates(runs: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return each failed run with the ``template`` of its full message and that template's id and run count.

    Consecutive lines with the same template, such as stack frames, are collapsed into one. Name
    placeholders require at least ``min_variants`` distinct matching lines. Templates that differ only
    after the first line, e.g. in their stack traces, share a ``headline``, which has its own run count.
    """
    masked = mask_message(F.col("error_message"))
    failures = runs.filter(failed()).select(
        "job_run_id", "job_name", masked.alias("message")
    )
    failures = materialize(failures.withColumn("message_id", F.md5("message")))

    messages = failures.select("message_id", "message").distinct()
    lines = materialize(
        messages.select(
            "message_id",
            F.posexplode(F.split("message", "\n")).alias("line_no", "line"),
        )
    )
    patterns = _extract_line_patterns(lines.select("line").distinct(), min_variants)
    sorted_patterns = F.sort_array(F.collect_list(F.struct("line_no", "pattern")))[
        "pattern"
    ]
    message_patterns = (
        join_lookup(lines, patterns, ["line"])
        .groupBy("message_id")
        .agg(sorted_patterns.alias("patterns"))
    )

    collapsed_patterns = F.filter(
        "patterns",
        lambda pattern, index: ~pattern.eqNullSafe(F.get("patterns", index - 1)),
    )
    templates = message_patterns.select(
        "message_id", F.array_join(collapsed_patterns, "\n").alias("template")
    )
    templates = templates.join(failures.groupBy("message_id").count(), "message_id")
    key_columns = {
        "template_id": F.md5("template"),
        "headline": F.substring_index("template", "\n", 1),
    }
    templates = materialize(templates.withColumns(key_columns))
    for key, count_col in (
        ("template_id", "template_runs"),
        ("headline", "headline_runs"),
    ):
        run_counts = templates.groupBy(key).agg(F.sum("count").alias(count_col))
        templates = materialize(join_lookup(templates, run_counts, [key]))

    failures_with_templates = join_lookup(failures, templates, ["message_id"])
    template_columns = [
        "template_id",
        "template",
        "template_runs",
        "headline",
        "headline_runs",
    ]
    return failures_with_templates.select("job_run_id", "job_name", *template_columns)


def _extract_line_patterns(lines: DataFrame, min_variants: int) -> DataFrame:
    """Infer the ``pattern`` of each distinct masked ``line``."""
    layout_hash = F.xxhash64(F.regexp_replace("line", _WORD_PATTERN, "w"))
    words = F.regexp_extract_all("line", F.lit(_WORD_PATTERN), 0)
    lines = materialize(
        lines.withColumns({"line_id": F.md5("line"), "layout": layout_hash})
    )
    line_words = lines.select(
        "line_id", "layout", F.posexplode(words).alias("place", "word")
    )
    join_keys = ["layout", "place", "word"]
    word_support = join_lookup(
        line_words,
        line_words.groupBy(*join_keys).agg(F.count("*").alias("support")),
        join_keys,
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("place", "word", "support")))
    tokens = word_support.groupBy("line_id").agg(sorted_tokens.alias("tokens"))

    # The median support is that of a constant token, provided most of the line's tokens are constant.
    supports = F.sort_array("tokens.support")
    tokens = tokens.withColumn(
        "usual_support", F.get(supports, (F.size(supports) / 2).cast("int"))
    )

    def render_token(separator: Column, token: Column) -> Column:
        is_name = (token["support"] * 2 <= F.col("usual_support")) & ~token[
            "word"
        ].isin(PATH, NUMBER)
        return F.concat_ws(
            "", separator, F.when(is_name, NAME).otherwise(token["word"])
        )

    candidate = F.array_join(
        F.zip_with(F.split("line", _WORD_PATTERN), "tokens", render_token), ""
    )
    candidates = lines.join(tokens, "line_id", "left").select(
        "line", F.coalesce(candidate, "line").alias("proposal")
    )
    candidates = materialize(candidates)
    candidates_with_counts = join_lookup(
        candidates, candidates.groupBy("proposal").count(), ["proposal"]
    )
    pattern = F.when(F.col("count") >= min_variants, F.col("proposal")).otherwise(
        F.col("line")
    )
    return candidates_with_counts.select("line", pattern.alias("pattern"))
