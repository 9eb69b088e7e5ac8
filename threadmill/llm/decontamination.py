"""Detect benchmark contamination in a corpus using a positional inverted index.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The index
is built once and can be queried for any number of benchmarks without rescanning the corpus.
Only native DataFrame operations are used; no Python runs on the executors.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from threadmill.llm.keys import drop_matching_keys, split_by_bitmap
from threadmill.operators.joins import lookup_join, union_by_name
from threadmill.runtime import materialize, new_scratch_path

WINDOW_WORDS = 10
_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def build_index(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write one `(term, row_no, position)` posting per word to Parquet and return the index.

    The index is partitioned by document, so building it needs no shuffle and frequent terms are
    spread across all partitions. Within a partition, postings are clustered by term.

    Each row is a separate document, even if its id is null or duplicated. Each document ends with
    a sentinel posting whose term is null and whose position is the word count. Only the sentinel
    stores the `doc_id`.

    Args:
        path: a new output directory. Defaults to a scratch path kept until the application ends.
    """
    spark = documents.sparkSession
    numbered_docs = documents.selectExpr(
        "doc_id",
        "coalesce(text, '') AS text",
        "monotonically_increasing_id() AS row_no",
    )
    words = posexplode(concat(_tokenize("text"), array(lit(None)))).alias(
        "position", "word"
    )
    postings = numbered_docs.select("doc_id", "row_no", words).select(
        _fold_case(col("word")).alias("term"),
        "row_no",
        "position",
        expr("if(word IS NULL, doc_id, NULL) AS doc_id"),
    )
    path = path or new_scratch_path(spark)
    # Sorting by hash clusters the terms equally well and lets Spark use radix sort.
    postings.sortWithinPartitions(F.hash("term")).write.parquet(path)
    return spark.read.schema(postings.schema).parquet(path)


def find_matches(
    index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Find all occurrences of each benchmark item's sliding word windows in the indexed documents.

    The posting lists of each window's two rarest terms are shifted by their offsets and
    intersected. The other terms are then checked only at the resulting candidate positions.

    Args:
        items: benchmark items with `item_id` and `text`. An item shorter than `window` forms a
            single window, an item with no words matches nothing, and duplicates count once.
        slop: 0 matches exact phrases only. Higher values also allow proximity matches, where each
            word may occur up to `slop` positions later than expected, e.g. after inserted words.

    Returns:
        `doc_id`, `item_id`, the word positions `start` and `end` (zero-based, end exclusive), an
        `exact` match flag, and the document's `row_no` in the index.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    windows = materialize(_with_rarest_terms(_build_windows(items, window), index))
    candidates = materialize(_intersect_rarest(index, windows, slop))

    window_lookup = windows.select(
        "lead", "window_id", "item_id", "phrase", "first_offset"
    )
    expected_postings = (
        lookup_join(candidates, window_lookup, "lead", "inner", ["row_no", "place"])
        .selectExpr(
            "row_no",
            "window_id",
            "item_id",
            "place - first_offset AS origin",
            "size(phrase) AS n_terms",
            "posexplode(phrase) AS (offset, term)",
        )
        .selectExpr("*", f"explode(sequence(0, {slop})) AS slack")
        .selectExpr("*", "origin + offset + slack AS position")
    )
    candidate_postings, _ = split_by_bitmap(index, candidates.select("row_no"))
    matched_terms = expected_postings.join(
        candidate_postings, ["row_no", "position", "term"], "left_semi"
    )

    group_keys = ["row_no", "window_id", "item_id", "origin", "n_terms"]
    if slop:
        matched_terms = matched_terms.groupBy(*group_keys, "offset").agg(
            F.min("slack").alias("slack"), F.min("position").alias("position")
        )
    matches = (
        matched_terms.groupBy(*group_keys)
        .agg(
            expr("count(*) = n_terms AND min(slack) = 0").alias("complete"),
            F.min("position").alias("start"),
            (F.max("position") + 1).alias("end"),
            (F.max("slack") == 0).alias("exact"),
        )
        .filter("complete")
    )
    doc_ids, _ = split_by_bitmap(_indexed_documents(index), candidates.select("row_no"))
    matches_with_ids = matches.join(doc_ids, "row_no")
    return matches_with_ids.select(
        "doc_id", "item_id", "start", "end", "exact", "row_no"
    )


def contamination_report(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per indexed document with `doc_id`, `n_words`, `n_hit` and `item_ids`.

    `n_hit` is the number of distinct word positions covered by any match. `item_ids` is the sorted
    list of matched items; an item with a null id counts toward `n_hit` but is not listed.
    """
    matches = materialize(matches)
    hits = matches.selectExpr(
        "row_no", "explode(sequence(start, end - 1)) AS hit"
    ).distinct()
    matched_items = matches.select("row_no", "item_id").distinct()
    return (
        union_by_name([_indexed_documents(index), hits, matched_items])
        .groupBy("row_no")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            count("hit").alias("n_hit"),
            sort_array(collect_list("item_id")).alias("item_ids"),
        )
        .drop("row_no")
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows whose text matches a benchmark item. Rows sharing an id are checked independently."""
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_id")
    matches = find_matches(
        build_index(documents.select(doc_key, "text")), items, window, slop
    )
    keyed = documents.select(doc_key, struct("*").alias("document"))
    return drop_matching_keys(
        keyed, materialize(matches.select("doc_id").distinct())
    ).select("document.*")


def _indexed_documents(index: DataFrame) -> DataFrame:
    return index.filter("term IS NULL").selectExpr(
        "row_no", "doc_id", "bigint(position) AS n_words"
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(_WORD), 0)


def _fold_case(word: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster, but would also change non-ASCII letters."""
    return when(length(word) == octet_length(word), lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def _build_windows(items: DataFrame, window: int) -> DataFrame:
    """Materialize each item's distinct sliding windows as `window_id`, `item_id` and `phrase`."""
    return materialize(
        items.select("item_id", transform(_tokenize("text"), _fold_case).alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, greatest(size(words) - {window} + 1, 1))) AS at"
        )
        .selectExpr("item_id", f"slice(words, at, {window}) AS phrase")
        .distinct()
        .withColumn("window_id", monotonically_increasing_id())
    )


def _with_rarest_terms(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Add each window's two rarest terms, and drop windows with a term missing from the index.

    `lead` is a join key hashed from the two terms and the gap between them. Overlapping windows
    usually share this key, so their posting lists are intersected only once.
    """
    terms = windows.selectExpr(
        "window_id", "item_id", "posexplode(phrase) AS (offset, term)"
    )
    postings, _ = split_by_bitmap(index.select("term"), terms.select("term"))
    frequencies = materialize(
        postings.groupBy("term").agg(count("*").alias("n_postings"))
    )
    term_stats = struct(
        coalesce("n_postings", lit(0)).alias("n_postings"), "offset", "term"
    )
    return (
        lookup_join(terms, frequencies, "term", "left", ["window_id"])
        .groupBy("window_id", "item_id")
        .agg(sort_array(collect_list(term_stats)).alias("by_rarity"))
        .selectExpr(
            "window_id",
            "item_id",
            "array_sort(by_rarity, (a, b) -> a.offset - b.offset).term AS phrase",
            "by_rarity[0] AS rarest",
            "coalesce(get(by_rarity, 1), by_rarity[0]) AS runner_up",
        )
        .filter("rarest.n_postings > 0")
        .selectExpr(
            "window_id",
            "item_id",
            "phrase",
            "rarest.term AS first_term",
            "rarest.offset AS first_offset",
            "runner_up.term AS second_term",
            "runner_up.offset - rarest.offset AS gap",
        )
        .withColumn("lead", xxhash64("first_term", "second_term", "gap"))
    )


def _intersect_rarest(index: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    """Return each `(lead, row_no, place)` where both rarest terms occur with the expected gap."""
    unpivot_expr = (
        "stack(2, first_term, 0, 1, second_term, gap, 2) AS (term, shift, side)"
    )
    probes = materialize(windows.selectExpr("lead", unpivot_expr).distinct())
    postings, _ = split_by_bitmap(index, probes.select("term"))
    return (
        lookup_join(postings, probes, "term", "inner", ["row_no", "position"])
        .selectExpr("*", f"explode(sequence(0, {slop})) AS slack")
        .groupBy("lead", "row_no", expr("position - shift - slack").alias("place"))
        .agg(bit_or("side").alias("sides"))
        .filter("sides = 3")
        .drop("sides")
    )
