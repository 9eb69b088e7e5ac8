"""Convert tagged questions to tag baskets, as sparse arrays or a wide 0/1 tag matrix."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from threadmill.functions import tags
from threadmill.functions.literals import string, string_array
from threadmill.operators.joins import lookup_join

VOCABULARY_SIZE = 100
ROW_LABEL_COLUMN = "row_label"


def build_vocabulary(tags_df: DataFrame, size: int = VOCABULARY_SIZE) -> list[str]:
    """Take the first `size` names in the tag list, then drop nulls, empty strings and duplicates."""
    first_rows = tags_df.sort("seq_no").select("tag_name").take(size)
    return list(dict.fromkeys(name for (name,) in first_rows if name))


def get_distinct_tags(tags_df: DataFrame) -> DataFrame:
    """Return the distinct non-null, non-empty tag names as `item`."""
    return tags_df.filter("tag_name <> ''").selectExpr("tag_name AS item").distinct()


def build_question_baskets(
    questions_df: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    """Return `post_id, items` for every question row, including duplicate and untagged rows."""
    return questions_df.selectExpr(
        "post_id", f"{tags.tag_basket('tag_list', vocabulary)} AS items"
    )


def build_unfiltered_baskets(questions_df: DataFrame, tags_df: DataFrame) -> DataFrame:
    """Build baskets of all candidate tag names, since the tag list may be too large to collect.

    Aggregate the baskets first, then join the counts to `get_distinct_tags`.
    """
    bracket_counts_df = (
        tags_df.selectExpr("regexp_count(tag_name, '[<>]') AS n")
        .filter("n > 0")
        .distinct()
    )
    names_expr = tags.extract_tag_names(
        "tag_list", [n for (n,) in bracket_counts_df.collect()]
    )
    return questions_df.selectExpr("post_id", f"sort_array({names_expr}) AS items")


def merge_baskets(baskets_df: DataFrame, group_key: str) -> DataFrame:
    """Merge baskets per non-null value of `group_key`. Basket size is bounded by the vocabulary."""
    items_df = baskets_df.filter(f"{group_key} IS NOT NULL").selectExpr(
        group_key, "explode_outer(items) AS item"
    )
    return items_df.groupBy(group_key).agg(
        expr("sort_array(collect_set(item)) AS items")
    )


def join_posts(baskets_df: DataFrame, posts_df: DataFrame) -> DataFrame:
    """Join baskets to their posts, first collapsing duplicate rows and counting them in `copies`."""
    distinct_df = baskets_df.groupBy("post_id", "items").agg(count("*").alias("copies"))
    return lookup_join(
        distinct_df, posts_df, "post_id", "inner", ["items"], keys_of=baskets_df
    )


def build_asker_baskets(baskets_df: DataFrame, posts_df: DataFrame) -> DataFrame:
    """Return `user_id, items` with all tags from the questions each user owns."""
    owners_df = posts_df.selectExpr("post_id", "owner_user_id AS user_id")
    return merge_baskets(join_posts(baskets_df, owners_df), "user_id")


def label_baskets_by_owner(
    baskets_df: DataFrame, posts_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return `label, items, copies` for questions whose owner appears in `labels_df`."""
    owners_df = posts_df.selectExpr("post_id", "owner_user_id AS user_id")
    labeled_df = lookup_join(
        owners_df, labels_df, "user_id", "inner", ["post_id"]
    ).drop("user_id")
    return join_posts(baskets_df, labeled_df).select("label", "items", "copies")


def count_questions_per_tag(
    questions_df: DataFrame, tags_df: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the position and question count of each tag in the tag list."""
    positions_df = (
        _with_global_position(tags_df, "seq_no")
        .filter("tag_name <> ''")
        .groupBy("tag_name")
        .agg(F.min("position").alias("list_position"))
    )
    question_tags_df = build_unfiltered_baskets(questions_df, tags_df).selectExpr(
        "explode(items) AS tag_name"
    )
    return positions_df.join(
        question_tags_df.groupBy("tag_name").count(), "tag_name", "left"
    ).selectExpr(
        "tag_name",
        "list_position",
        f"list_position <= {vocabulary_size} AS in_vocabulary",
        "coalesce(count, 0) AS n_questions",
    )


def tag_matrix(
    questions_df: DataFrame, vocabulary: Sequence[str], id_column: str = "post_id"
) -> DataFrame:
    """Return one row per question, with a row label and a 0/1 indicator column per tag.

    Columns are named like `005 <c++>`. The number disambiguates tags that differ only in case, and
    the brackets preserve whitespace.
    """
    indicator_exprs = [f"int({tags.has_tag('tag_list', tag)})" for tag in vocabulary]
    headers = [
        f"{position:03d} <{tag}>" for position, tag in enumerate(vocabulary, start=1)
    ]
    return questions_df.selectExpr(tags.row_label(id_column), *indicator_exprs).toDF(
        ROW_LABEL_COLUMN, *headers
    )


def tag_in_brackets(header: str) -> str:
    """Extract the tag between the first `<` and the last `>` of a column header."""
    start, end = header.find("<"), header.rfind(">")
    if not 0 <= start < end:
        raise ValueError(
            f"The column {header!r} names no <tag>, and is not the label column"
        )
    return header[start + 1 : end]


def matrix_to_baskets(
    matrix_df: DataFrame,
    label_column: str = ROW_LABEL_COLUMN,
    parse_tag: Callable[[str], str] = tag_in_brackets,
) -> DataFrame:
    """Convert a tag matrix to baskets in `items`. Any nonzero number marks a tag as present.

    Args:
        label_column: the only column that does not represent a tag.
        parse_tag: maps every other header to its tag. Multiple columns may map to the same tag.
    """
    df, conditions = _normalize_matrix_columns(matrix_df, label_column, parse_tag)
    items_sql = ", ".join(
        f"if({condition}, {string(tag)}, NULL)"
        for tag, condition in sorted(conditions.items())
    )
    return df.selectExpr(
        f"array_compact(CAST(array({items_sql}) AS array<string>)) AS items"
    )


def matrix_to_flags(matrix_df: DataFrame) -> DataFrame:
    """Convert a tag matrix to `row_label, flags`, with one 0/1 character per tag."""
    df, conditions = _normalize_matrix_columns(matrix_df)
    flags_sql = ", ".join(
        f"if({condition}, '1', '0')" for condition in conditions.values()
    )
    return df.selectExpr(
        f"string({ROW_LABEL_COLUMN}) AS {ROW_LABEL_COLUMN}",
        f"concat({flags_sql}) AS flags",
    )


def compute_matrix_column_totals(matrix_df: DataFrame) -> DataFrame:
    """Return `tag_name, column_no, n_rows, n_true` for each tag column of a matrix."""
    # Counting nonzero cells is much faster than one aggregate per column. The '' sentinel counts rows.
    return (
        matrix_to_baskets(matrix_df)
        .selectExpr("explode(array_append(items, '')) AS item")
        .groupBy("item")
        .count()
        .selectExpr("map_from_entries(collect_list(struct(item, count))) AS counts")
        .selectExpr(
            f"posexplode({string_array(_normalize_matrix_columns(matrix_df)[1])}) AS (place, tag_name)",
            "counts",
        )
        .selectExpr(
            "tag_name",
            "place + 1 AS column_no",
            "coalesce(counts[''], 0) AS n_rows",
            "coalesce(counts[tag_name], 0) AS n_true",
        )
    )


def _normalize_matrix_columns(
    matrix_df: DataFrame,
    label_column: str = ROW_LABEL_COLUMN,
    parse_tag: Callable[[str], str] = tag_in_brackets,
) -> tuple[DataFrame, dict[str, str]]:
    """Return the matrix with SQL-safe column names, and a SQL condition for each tag's presence."""
    names, conditions = [], {}
    for position, (header, dtype) in enumerate(matrix_df.dtypes):
        names.append(ROW_LABEL_COLUMN if header == label_column else f"c{position}")
        if header != label_column:
            value_expr = (
                f"nanvl(try_cast(c{position} AS double), 0)"
                if dtype == "string"
                else names[-1]
            )
            conditions.setdefault(parse_tag(header), []).append(f"{value_expr} <> 0")
    return matrix_df.toDF(*names), {
        tag: " OR ".join(clauses) for tag, clauses in conditions.items()
    }


def _with_global_position(df: DataFrame, order_by: str) -> DataFrame:
    """Add a 1-based `position` ordered by a unique bigint column, avoiding a single-partition sort.

    Values are split into 16-bit digits. A smaller value shares a prefix of digits and is lower in
    the next one, so counting smaller values per digit limits each window partition to 65,536 rows.
    """
    prefixes_df = df.selectExpr(
        "*", "explode(array(0, 16, 32, 48)) AS shift"
    ).selectExpr("*", f"shiftright({order_by}, shift) AS leading")
    window_spec = "PARTITION BY shift, if(shift < 48, shiftright(leading, 16), 0) ORDER BY leading"
    offsets_df = (
        prefixes_df.groupBy("shift", "leading")
        .count()
        .selectExpr(
            "shift", "leading", f"sum(count) OVER ({window_spec}) - count AS n_lower"
        )
    )
    return (
        lookup_join(prefixes_df, offsets_df, ["shift", "leading"], "inner", [order_by])
        .groupBy(df.columns)
        .agg(expr("sum(n_lower) + 1 AS position"))
    )
