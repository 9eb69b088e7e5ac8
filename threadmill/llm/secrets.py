"""Detect and mask credentials in text.

Regex rules detect well-known formats. In addition, every token of eight or more characters is
scored by two character-level Markov models, one for random strings and one for ordinary
identifiers, and is flagged if it is far more likely under the first. The scan is a single column
expression, with no shuffle and no Python on executors.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    flatten,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from threadmill.llm.columns import let, cumulative_sums
from threadmill.llm.markov import MarkovModel, log_likelihood_ratio


class SecretRule(NamedTuple):
    """A regex rule for one kind of secret.

    The secret is capture group `group`, if it has at least `min_chars` characters. The group must
    be at the end of the match.
    """

    kind: str
    pattern: str
    group: int
    min_chars: int


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", group=0, min_chars=20),
    SecretRule("hex", r"[0-9a-f]{24,}", group=0, min_chars=24),
)
# Below eight characters, abbreviations such as W3C are indistinguishable from random keys.
RANDOM_TOKEN_RULE = SecretRule(
    "random", r"[A-Za-z0-9+/_-]{8,}={0,2}", group=0, min_chars=8
)
MIN_LOG_RATIO = 12.0
MASK = "[SECRET]"
# UUIDs are random, but they are identifiers rather than credentials.
_UUID = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def find_secrets(
    text: Column | str,
    model: MarkovModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> Column:
    """Return a text's secrets as an array of (`kind`, `start`, `end`) structs; empty for null.

    Offsets are 0-based code points, with `end` exclusive. Spans are sorted by start and then by
    `RULES` order, with `random` last. Spans of different kinds may overlap; an assigned value that
    is also flagged as `random` is likely a real key rather than a placeholder.

    Args:
        min_log_ratio: the minimum log-likelihood ratio (natural log) to flag a token as random.
        whole_matches: if true, an assignment's span starts at its name instead of its value.
    """
    text = coalesce(text, lit(""))
    kinds = lit([rule.kind for rule in (*RULES, RANDOM_TOKEN_RULE)])

    def is_random(token: Column) -> Column:
        return (
            log_likelihood_ratio(regexp_replace(token, _UUID, ""), model)
            >= min_log_ratio
        )

    rule_spans = [
        _find_spans(text, rule, whole_matches=whole_matches) for rule in RULES
    ]
    spans_by_kind = array(*rule_spans, _find_spans(text, RANDOM_TOKEN_RULE, is_random))
    ranked_spans = flatten(transform(spans_by_kind, _with_rule_rank))
    return transform(
        sort_array(ranked_spans),
        lambda span: struct(
            kinds[span["rank"]].alias("kind"),
            *(span[field].alias(field) for field in ("start", "end")),
        ),
    )


def with_secrets(
    documents: DataFrame,
    model: MarkovModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column with the spans that `find_secrets` detects in each row's text."""
    return documents.withColumn(
        "secrets", find_secrets("text", model, min_log_ratio, whole_matches)
    )


def mask_secrets(
    documents: DataFrame,
    model: MarkovModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    mask: str = MASK,
) -> DataFrame:
    """Mask the secrets in `text`, merging overlapping or adjacent spans into a single mask.

    No rows are dropped, and rows with no secrets or a null text are unchanged. If an int or bigint
    `n_chars` column exists, it is updated to the new length for masked rows.
    """
    text = col("text")
    masked = let(
        find_secrets(text, model, min_log_ratio),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans, mask)),
    )
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if (dtype := dict(documents.dtypes).get("n_chars")) in ("int", "bigint"):
        row = row.withField(
            "n_chars", coalesce(F.length("masked").cast(dtype), "row.n_chars")
        )
    with_masked_text = documents.select(
        struct("*").alias("row"), masked.alias("masked")
    )
    return with_masked_text.select(row.alias("row")).select("row.*")


def _find_spans(
    text: Column,
    rule: SecretRule,
    predicate: Callable[[Column], Column] | None = None,
    whole_matches: bool = False,
) -> Column:
    """Return `start` and `end` of each valid match, for its capture group or the whole match.

    Spark's regex extraction does not return offsets, so they are computed from the cumulative
    lengths of the matches and the gaps between them. This runs only for texts with a valid match.
    """

    def is_valid(value: Column) -> Column:
        long_enough = F.length(value) >= rule.min_chars
        return long_enough & predicate(value) if predicate else long_enough

    def compute_spans(lengths: Column) -> Column:
        matches = regexp_extract_all(text, lit(rule.pattern), 0)
        gaps = split(text, rule.pattern)
        ends = cumulative_sums(
            zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        span_lengths = lengths
        if whole_matches and rule.group:
            span_lengths = zip_with(
                lengths, matches, lambda n, m: when(n.isNotNull(), F.length(m))
            )
        spans = array_compact(
            zip_with(ends.cast("array<int>"), span_lengths, _span_ending_at)
        )
        return when(exists(lengths, isnotnull), spans).otherwise(array())

    values = regexp_extract_all(text, lit(rule.pattern), rule.group)
    return let(
        transform(values, lambda value: when(is_valid(value), F.length(value))),
        compute_spans,
    )


def _span_ending_at(end: Column, length: Column) -> Column:
    return when(
        length.isNotNull(), struct((end - length).alias("start"), end.alias("end"))
    )


def _with_rule_rank(spans: Column, rank: Column) -> Column:
    """Add the rule's rank to each span, with the struct fields in sort key order."""
    return transform(
        spans,
        lambda s: struct(
            s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end")
        ),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text outside the spans with `mask`. Each gap runs from an end to the next start."""
    gaps = zip_with(
        concat(array(lit(0)), sort_array(spans["end"])),
        concat(spans["start"], array(F.length(text))),
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == size(spans))
    )

    # UTF-32 has a fixed four bytes per character, so slicing avoids scanning the preceding text.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = substring(utf32, 4 * gap["start"] + 1, 4 * gap["length"])
        return decode(concat(lit("\ufeff".encode("utf-32-be")), gap_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: array_join(
            transform(valid_gaps, lambda gap: extract_gap(utf32, gap)), mask
        ),
    )
