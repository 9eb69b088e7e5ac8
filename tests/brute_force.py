"""Brute-force reference implementations that process one record at a time."""

import csv
import io
import math
import re
from collections import Counter
from datetime import datetime
from itertools import combinations, pairwise

from threadmill.schema import FORUM_TABLES


def parse_file(file):
    """Parse a raw file into its header and records, with None for empty fields."""
    encoding = "cp1252" if file["feed"] == "question_posts" else "utf-8"
    text = io.StringIO(
        file["file_bytes"].decode(encoding, errors="replace"), newline=None
    )
    header, *rows = [
        [field or None for field in row] for row in csv.reader(text) if row
    ] or [[]]
    n_fields = (
        len(FORUM_TABLES[file["feed"]].fields)
        if file["feed"] in FORUM_TABLES
        else len(header)
    )
    return header, [(row + [None] * n_fields)[:n_fields] for row in rows]


def is_integer(text):
    return bool(re.fullmatch(" *[+-]?[0-9]+ *", text)) and -(2**63) <= int(text) < 2**63


def find_malformed_integers(file):
    """Return `(record_no, field_no)` for each malformed integer in a forum file."""
    return [
        (record_no, field_no)
        for record_no, row in enumerate(parse_file(file)[1], 1)
        for field_no, (field, text) in enumerate(
            zip(FORUM_TABLES[file["feed"]].fields, row), 1
        )
        if field.is_number and text and not is_integer(text)
    ]


def parse_valid_records(files, feed):
    """Return the records from a feed's valid files in arrival order, with integers parsed."""
    return [
        {"file_no": file["file_no"], "record_no": record_no}
        | {
            f.name: int(t) if f.is_number and t else t
            for f, t in zip(FORUM_TABLES[feed].fields, row)
        }
        for file in sorted(files, key=lambda file: file["file_no"])
        if file["feed"] == feed and not find_malformed_integers(file)
        for record_no, row in enumerate(parse_file(file)[1], 1)
    ]


def clean_user(record):
    def clamp_to_int32(number):
        return number and max(-(2**31), min(2**31 - 1, number))

    def parse_timestamp(text):
        try:
            parsed = datetime.fromisoformat(text or "")
        except ValueError:
            return None
        return parsed if f"{parsed:%Y-%m-%d %H:%M:%S}" == text else None

    return record | {
        "user_id": record["user_id"] or 0,
        "reputation": clamp_to_int32(record["reputation"] or 0),
        "display_name": (record["display_name"] or "")[:255],
        "age": clamp_to_int32(record["age"]),
        "creation_date": parse_timestamp(record["creation_date"]),
        "last_access_date": parse_timestamp(record["last_access_date"]),
        "website_url": record["website_url"] and record["website_url"][:255],
        "user_location": record["user_location"] and record["user_location"][:255],
    }


def insert_records(keys, table, records):
    """Return the records that pass primary and foreign key checks, updating `keys` in place."""
    spec, inserted = FORUM_TABLES[table], []
    for record in records:
        key = record[spec.key] or 0
        parents_exist = all(
            (record[c] or 0) in keys[parent] for parent, c in spec.parents.items()
        )
        if parents_exist and key not in keys[table]:
            keys[table].add(key)
            inserted.append((key, record))
    return inserted


def frequent_itemsets(baskets, min_count, max_size=None):
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, (max_size or len(basket)) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


def impurity(labels, criterion):
    proportions = [count / len(labels) for count in Counter(labels).values()]
    if criterion == "gini":
        return 1 - math.fsum(p * p for p in proportions)
    return math.fsum(-p * math.log2(p) for p in proportions)


def tree(rows, criterion="gini", min_split=10, max_depth=math.inf, node_id="T"):
    """Fit a tree to `(*features, label)` rows as `{node_id: (feature_idx, threshold, n0, n1)}`."""
    labels = [row[-1] for row in rows]
    splits = []
    if len(set(labels)) > 1 and len(rows) >= min_split and len(node_id) <= max_depth:
        for feature_idx in range(len(rows[0]) - 1):
            for low, high in pairwise(sorted({row[feature_idx] for row in rows})):
                subsets = [
                    [r for r in rows if (r[feature_idx] > low) == right]
                    for right in (0, 1)
                ]
                score = sum(
                    len(s) * impurity([r[-1] for r in s], criterion) for s in subsets
                )
                splits.append(
                    (
                        round(score / len(rows), 12),
                        feature_idx,
                        (low + high) / 2,
                        subsets,
                    )
                )
    _, feature_idx, threshold, subsets = min(splits, default=(0, None, None, []))
    nodes = {node_id: (feature_idx, threshold, labels.count(0), labels.count(1))}
    for branch, subset in zip("LR", subsets):
        nodes |= tree(subset, criterion, min_split, max_depth, node_id + branch)
    return nodes


def find_leaf(nodes, row):
    node_id = "T"
    while (feature_idx := nodes[node_id][0]) is not None:
        node_id += "L" if row[feature_idx] <= nodes[node_id][1] else "R"
    return node_id


def accuracy(nodes, rows):
    leaves = [nodes[find_leaf(nodes, row)] for row in rows]
    return sum((n1 > n0) == row[-1] for (*_, n0, n1), row in zip(leaves, rows)) / len(
        rows
    )
