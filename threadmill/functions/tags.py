"""Parse tag lists such as `<python><c++>`. Matching is literal and case-sensitive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from threadmill.functions.literals import filter_allowed_values, string


def has_tag(tag_list: str, tag: str) -> str:
    """Check whether the list contains `<tag>`; false for null. `<q>` does not match `<q-norm>`."""
    return f"coalesce(contains({tag_list}, {string(f'<{tag}>')}), false)"


def extract_tag_names(tag_list: str, bracket_counts: Iterable[int] = ()) -> str:
    """Extract the distinct tag names enclosed in `<` and `>`.

    Names containing angle brackets match only if their bracket count is in `bracket_counts`.
    """
    patterns = ["<([^<>]++)>"] + [
        f"<(?=((?:[^<>]*+[<>]){{{count}}}[^<>]*+)>)"
        for count in sorted(set(bracket_counts) - {0})
    ]
    matches = [
        f"regexp_extract_all(coalesce({tag_list}, ''), r'{p}', 1)" for p in patterns
    ]
    return f"array_distinct(concat({', '.join(matches)}))"


def tag_basket(tag_list: str, vocabulary: Sequence[str]) -> str:
    """Return the vocabulary tags found in the list as a sorted, deduplicated array."""
    names = extract_tag_names(
        tag_list, (tag.count("<") + tag.count(">") for tag in vocabulary)
    )
    return f"sort_array({filter_allowed_values(names, vocabulary)})"


def row_label(question_id: str) -> str:
    """Build a question's row label for the tag matrix, such as `id 17`; null if the ID is null."""
    return f"concat('id ', CAST({question_id} AS string))"


def format_itemset(items: str) -> str:
    """Format a sorted itemset as a pipe-delimited string, such as `c++|python`."""
    return f"array_join({items}, '|')"
