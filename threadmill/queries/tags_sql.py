"""DuckDB SQL for the tag reports, run against views named after the exports."""

from threadmill.queries.loading_sql import LOADED_TABLES

# CTEs for the valid tags, the numbered questions and the question-tag pairs.
TAG_TABLES = """
listed AS (
    SELECT tag_name, min(place) AS list_position
    FROM (SELECT tag_name, row_number() OVER (ORDER BY seq_no) AS place FROM tag_names)
    WHERE tag_name <> '' GROUP BY ALL),
vocabulary AS (FROM listed WHERE list_position <= 100),
questions AS MATERIALIZED (SELECT row_number() OVER () AS question_no, * FROM question_posts),
carried AS (
    SELECT question_no, post_id, listed.*
    FROM questions JOIN listed ON contains(tag_list, '<' || tag_name || '>')),
tagged AS (FROM carried WHERE list_position <= 100)"""


def _build_mining_ctes(
    baskets_sql: str, basket_items_sql: str, per_mille=10, at_least=1, max_size=1000
) -> str:
    """Build per-segment `itemsets` and `rules` CTEs from `(segment, basket)` and `(basket, item)` rows."""
    support_filter = f"n_set * 1000 >= n * {per_mille} AND n_set >= {at_least}"
    return f"""
    population(segment, basket) AS ({baskets_sql}),
    holdings(basket, item) AS ({basket_items_sql}),
    sized AS (SELECT *, count(*) OVER (PARTITION BY segment) AS n FROM population),
    found AS (
        SELECT segment, n, basket, [item] AS items, count(*) OVER (PARTITION BY segment, item) n_set
        FROM sized JOIN holdings USING (basket) QUALIFY {support_filter}
        UNION ALL
        FROM (SELECT segment, n, f.basket, list_append(items, item),
                     count(*) OVER (PARTITION BY segment, items, item) AS n_set
              FROM found f JOIN holdings h ON h.basket = f.basket AND item > items[-1]
              WHERE len(items) < {max_size})
        WHERE {support_filter}),
    itemsets AS (SELECT DISTINCT segment, n, items, n_set FROM found),
    halves AS (
        SELECT *, list_filter(items, lambda item, i: (mask >> (i - 1)) & 1 = 1) AS one,
               list_filter(items, lambda item, i: (mask >> (i - 1)) & 1 = 0) AS other
        FROM (SELECT *, unnest(range(1 << len(items))) AS mask FROM itemsets)),
    rules AS (
        SELECT w.segment, w.n, one AS a, other AS c, w.n_set AS s, a.n_set AS n_a, c.n_set AS n_c
        FROM halves w
        JOIN itemsets a ON a.segment = w.segment AND a.items = one
        JOIN itemsets c ON c.segment = w.segment AND c.items = other
        WHERE w.n_set * 100 >= a.n_set * 5)"""


_QUESTIONS = "SELECT 0, question_no FROM questions"
_BRIEF_RULE_COLUMNS = """
    array_to_string(a, '|') AS antecedent, array_to_string(c, '|') AS consequent,
    s AS support_count, s / n_a AS confidence"""
_RULE_COLUMNS = f"""{_BRIEF_RULE_COLUMNS}, n_a / n AS coverage, n_c / n_a AS strength,
    n * s / (n_a * n_c) AS lift, (n * s - n_a * n_c) / (n * n) AS leverage"""
_TAG_SET_COLUMNS = "array_to_string(items, '|') AS tag_set, len(items)::INT AS n_tags"

# CTEs ending in the `itemsets` and `rules` of the vocabulary tags.
RULE_TABLES = f"{TAG_TABLES}, {_build_mining_ctes(_QUESTIONS, 'SELECT question_no, tag_name FROM tagged')}"

QUESTIONS_PER_TAG = f"""
WITH {TAG_TABLES}
SELECT tag_name, list_position, list_position <= 100 AS in_vocabulary,
       (SELECT count(*) FROM carried c WHERE c.tag_name = l.tag_name) AS n_questions
FROM listed l
"""

BASKETS = f"""
WITH {TAG_TABLES}
SELECT q.post_id, 'id ' || q.post_id AS row_label,
       coalesce(string_agg(tag_name, '|' ORDER BY tag_name), '') AS tag_set,
       count(tag_name)::INT AS n_tags
FROM questions q LEFT JOIN tagged USING (question_no) GROUP BY question_no, q.post_id
"""

MATRIX_FLAGS = f"""
WITH {TAG_TABLES}
SELECT 'id ' || post_id AS row_label,
       (SELECT coalesce(string_agg(if(contains(tag_list, '<' || tag_name || '>'), '1', '0'), ''
                                   ORDER BY list_position), '')
        FROM vocabulary) AS flags
FROM questions
"""

MATRIX_COLUMN_TOTALS = f"""
WITH {TAG_TABLES}
SELECT tag_name, row_number() OVER (ORDER BY list_position)::INT AS column_no,
       (SELECT count(*) FROM questions) AS n_rows,
       (SELECT count(*) FROM tagged t WHERE t.tag_name = v.tag_name) AS n_true
FROM vocabulary v
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {RULE_TABLES}
SELECT {_TAG_SET_COLUMNS}, n_set AS support_count, n_set / n AS support FROM itemsets
"""

VOCABULARY_RULES = f"WITH RECURSIVE {RULE_TABLES} SELECT {_RULE_COLUMNS} FROM rules"

ALL_TAG_RULES = f"""
WITH RECURSIVE {TAG_TABLES},
{_build_mining_ctes(_QUESTIONS, "SELECT question_no, tag_name FROM carried", per_mille=1, at_least=5)}
SELECT {_RULE_COLUMNS} FROM rules
"""

COUNTS_PER_THRESHOLD = f"""
WITH RECURSIVE {RULE_TABLES},
limits AS (
    SELECT support_pct, unnest([5, 25, 50, 75]) AS confidence_pct
    FROM (SELECT unnest([1, 2, 5]) AS support_pct))
SELECT support_pct, confidence_pct,
       (SELECT count(*) FROM itemsets i WHERE n_set * 100 >= i.n * support_pct) AS n_sets,
       count(s) AS n_rules, count(*) FILTER (len(c) > 1) AS n_multi_rules
FROM limits LEFT JOIN rules ON s * 100 >= n * support_pct AND s * 100 >= n_a * confidence_pct
GROUP BY support_pct, confidence_pct
"""

PRODUCTIVE_RULES = f"""
WITH RECURSIVE {RULE_TABLES}
FROM (SELECT {_BRIEF_RULE_COLUMNS}, s / n_a - greatest(n_c / n, (
                 SELECT max(o.s / o.n_a) FROM rules o
                 WHERE o.c = r.c AND o.a <> r.a AND list_has_all(r.a, o.a))) AS improvement
      FROM rules r)
WHERE improvement > 0
"""

_FIRST_QUESTIONS = (
    f"{_QUESTIONS} JOIN loaded_posts USING (post_id) WHERE delivery_no = 1"
)

HOLDOUT_RULE_METRICS = f"""
WITH RECURSIVE {LOADED_TABLES}, {TAG_TABLES},
{_build_mining_ctes(_FIRST_QUESTIONS, "SELECT question_no, tag_name FROM tagged")},
later AS (
    SELECT list(tag_name) AS held FROM tagged JOIN loaded_posts USING (post_id)
    WHERE delivery_no <> 1 GROUP BY question_no)
SELECT {_BRIEF_RULE_COLUMNS}, count(held) AS n_applied,
       count(*) FILTER (list_has_all(held, c)) AS n_confirmed,
       n_confirmed / nullif(n_applied, 0) AS held_out_confidence
FROM rules LEFT JOIN later ON list_has_all(held, a) GROUP BY a, c, s, n_a
"""

RECOMMENDED_TAGS = f"""
WITH RECURSIVE {RULE_TABLES},
held AS (SELECT post_id, list(tag_name) AS items FROM tagged WHERE post_id IS NOT NULL GROUP BY ALL)
SELECT post_id, c[1] AS tag_name, max(s / n_a) AS confidence,
       row_number() OVER (PARTITION BY post_id ORDER BY max(s / n_a) DESC, c[1])::INT suggestion_no
FROM held JOIN rules ON len(c) = 1 AND list_has_all(items, a) AND NOT list_has_any(items, c)
GROUP BY post_id, c[1] QUALIFY suggestion_no <= 3
"""

_LABELLED_QUESTIONS = """
    SELECT (reputation > 180)::INT, question_no
    FROM questions JOIN loaded_posts USING (post_id)
    JOIN loaded_user_info ON user_id = owner_user_id WHERE reputation > 110"""

RULES_PER_CLASS = f"""
WITH RECURSIVE {LOADED_TABLES}, {TAG_TABLES},
{_build_mining_ctes(_LABELLED_QUESTIONS, "SELECT question_no, tag_name FROM tagged", at_least=5)}
SELECT segment AS label, {_RULE_COLUMNS}, n AS n_baskets FROM rules
"""

_ASKERS = (
    "SELECT DISTINCT 0, owner_user_id FROM questions JOIN loaded_posts USING (post_id)"
)
ASKER_TAGS = "SELECT DISTINCT owner_user_id, tag_name FROM tagged JOIN loaded_posts USING (post_id)"

FREQUENT_ASKER_ITEMSETS = f"""
WITH RECURSIVE {LOADED_TABLES}, {TAG_TABLES}, {_build_mining_ctes(_ASKERS, ASKER_TAGS, max_size=3)}
SELECT {_TAG_SET_COLUMNS}, n_set AS n_askers, n_set / n AS support FROM itemsets
"""

_BADGES = "SELECT DISTINCT user_id, badge_name[:255] FROM loaded_badges WHERE badge_name <> ''"

BADGE_RULES = f"""
WITH RECURSIVE {LOADED_TABLES},
studied AS (
    SELECT user_id, (reputation > 180)::INT AS label,
           count(*) OVER (PARTITION BY reputation > 180) AS n_label
    FROM loaded_user_info WHERE reputation > 110),
{_build_mining_ctes("SELECT 0, user_id FROM studied", _BADGES, max_size=3)}
SELECT array_to_string(items, '|') AS badge_set, label, count(*) AS support_count,
       count(*) / n_set AS confidence, n * count(*) / (n_set * n_label) AS lift
FROM found JOIN studied ON user_id = basket
GROUP BY items, label, n, n_set, n_label
HAVING count(*) * 100 >= n AND count(*) * 100 >= n_set * 5
"""
