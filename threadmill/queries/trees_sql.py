"""DuckDB SQL versions of the tree reports, run against views named after the exports.

A recursive CTE routes every training row down the tree one level at a time.
"""

from threadmill.queries.activity_sql import MATRIX_TABLES
from threadmill.queries.tags_sql import ASKER_TAGS, TAG_TABLES

_FEATURE_VECTOR = "[num_posts, num_comments, num_badges, num_histories, num_votes]"
_FEATURE_NAMES = (
    "['num_posts', 'num_comments', 'num_badges', 'num_histories', 'num_votes']"
)
_CLASS_NAME = "if(prediction = 1, 'above 180', 'at most 180') AS class_name"

NODE_COLUMNS = "node_id, depth, feature, threshold, impurity, n_rows, n_class0, n_class1, prediction"


def _impurity_sql(criterion: str, n_class1: str, n_rows: str) -> str:
    p = f"(({n_class1}) / ({n_rows}))"
    q = f"(({n_rows} - ({n_class1})) / ({n_rows}))"
    return (
        f"CASE WHEN {p} IN (0, 1) THEN 0 WHEN {criterion} = 'gini' THEN 2 * ({p} * {q}) "
        f"ELSE -({p} * log2({p}) + {q} * log2({q})) END"
    )


def _split_score_sql(criterion: str) -> str:
    left_impurity = _impurity_sql(criterion, "left_ones", "n_left")
    right_impurity = _impurity_sql(criterion, "ones - left_ones", "n - n_left")
    return f"(n_left * {left_impurity} + (n - n_left) * {right_impurity}) / n"


def _candidate_splits_sql(table: str) -> str:
    return f"""
        SELECT criterion, variant, node_id, place, (v + lead(v) OVER so_far) / 2 AS threshold,
               sum(count(*)) OVER so_far AS n_left, sum(sum(label)) OVER so_far AS left_ones,
               sum(count(*)) OVER whole AS n, sum(sum(label)) OVER whole AS ones
        FROM (SELECT *, unnest(x) AS v, generate_subscripts(x, 1) AS place FROM {table})
        GROUP BY criterion, variant, node_id, place, v
        WINDOW whole AS (PARTITION BY criterion, variant, node_id, place),
               so_far AS (whole ORDER BY v)
        QUALIFY threshold IS NOT NULL"""


def _build_tree_ctes(
    examples_sql: str, feature_names: str = _FEATURE_NAMES, max_depth: int = 100_000
) -> str:
    """Build CTEs fitting `nodes` per criterion and variant from `(variant, x, label)` rows."""
    return f"""
    examples(variant, x, label) AS ({examples_sql}),
    descent AS (
        SELECT unnest(['gini', 'entropy']) AS criterion, variant, 'T' AS node_id, x, label,
               NULL::BIGINT AS by_place, NULL::DOUBLE AS by_threshold
        FROM examples
        UNION ALL
        SELECT criterion, variant, node_id || if(x[place] <= threshold, 'L', 'R'), x, label,
               place, threshold
        FROM descent JOIN (
            FROM ({_candidate_splits_sql("descent")})
            WHERE n >= 10 AND ones NOT IN (0, n) AND length(node_id) <= {max_depth}
            QUALIFY 1 = row_number() OVER (
                PARTITION BY criterion, variant, node_id
                ORDER BY round({_split_score_sql("criterion")}, 12), place, threshold)
        ) USING (criterion, variant, node_id)),
    tallies AS (
        SELECT criterion, variant, node_id, by_place, by_threshold,
               count(*) AS n_rows, sum(label)::BIGINT AS ones
        FROM descent GROUP BY ALL),
    nodes AS (
        SELECT t.criterion, t.variant, t.node_id, (length(t.node_id) - 1)::INT AS depth,
               child.by_place AS place, {feature_names}[child.by_place] AS feature,
               child.by_threshold AS threshold,
               {_impurity_sql("t.criterion", "t.ones", "t.n_rows")} AS impurity,
               t.n_rows, t.n_rows - t.ones AS n_class0, t.ones AS n_class1,
               (2 * t.ones > t.n_rows)::INT AS prediction, {_CLASS_NAME}
        FROM tallies t LEFT JOIN tallies child
          ON child.criterion = t.criterion AND child.variant = t.variant
         AND child.node_id = t.node_id || 'L')"""


def build_reputation_tree_ctes(*feature_counts: int) -> str:
    """Build the reputation tree CTEs, ending in `nodes`. A tree's variant is its feature count."""
    examples_sql = f"""
        SELECT width, {_FEATURE_VECTOR}[:width], (reputation > 180)::INT
        FROM (SELECT *, unnest({list(feature_counts)}) AS width FROM matrix)"""
    return f"{MATRIX_TABLES}, {_build_tree_ctes(examples_sql)}"


def build_prediction_ctes(input_sql: str) -> str:
    """Build CTEs for `visits` to `nodes` and leaf `scores` from `(variant, x, payload)` rows."""
    return f"""
    given(variant, x, payload) AS ({input_sql}),
    travellers AS MATERIALIZED (
        SELECT row_number() OVER () AS traveller, *
        FROM (SELECT unnest(['gini', 'entropy']) AS criterion, * FROM given)),
    visits AS (
        SELECT *, 'T' AS node_id FROM travellers WHERE list_count(x) = len(x)
        UNION ALL
        SELECT v.* REPLACE (node_id || if(x[place] <= threshold, 'L', 'R') AS node_id)
        FROM visits v JOIN nodes USING (criterion, variant, node_id) WHERE place IS NOT NULL),
    scores AS (
        SELECT t.*, node_id AS leaf_id, n_class0 / n_rows AS p0, n_class1 / n_rows AS p1, prediction
        FROM travellers t LEFT JOIN (
            FROM visits JOIN nodes USING (criterion, variant, node_id) WHERE place IS NULL
        ) USING (traveller))"""


GINI_TREE = f"""
WITH RECURSIVE {build_reputation_tree_ctes(3)} SELECT {NODE_COLUMNS} FROM nodes WHERE criterion = 'gini'
"""

ENTROPY_TREE = f"""
WITH RECURSIVE {build_reputation_tree_ctes(3)} SELECT {NODE_COLUMNS} FROM nodes WHERE criterion = 'entropy'
"""

ROOT_SPLIT_SCORES = f"""
WITH {MATRIX_TABLES},
root AS (
    SELECT '' AS criterion, 0 AS variant, 'T' AS node_id, {_FEATURE_VECTOR} AS x,
           (reputation > 180)::INT AS label
    FROM matrix)
SELECT {_FEATURE_NAMES}[place] AS feature, threshold, n_left::BIGINT AS n_left,
       (n - n_left)::BIGINT AS n_right, left_ones::BIGINT AS n_left_class1,
       (ones - left_ones)::BIGINT AS n_right_class1,
       {_split_score_sql("'gini'")} AS gini, {_split_score_sql("'entropy'")} AS entropy
FROM ({_candidate_splits_sql("root")})
"""

PROBE_SCORES = f"""
WITH RECURSIVE {build_reputation_tree_ctes(3)},
{build_prediction_ctes(f"SELECT 3, {_FEATURE_VECTOR}[:3], probe_id FROM probe_users")}
SELECT payload AS probe_id, criterion, leaf_id, p0, p1, prediction FROM scores
"""

_USERS_WHERE = f"""
    SELECT 3, {_FEATURE_VECTOR}[:3], (matrix.reputation > 180)::INT
    FROM matrix JOIN loaded_user_info USING (user_id) WHERE """

NEW_USER_NODE_VISITS = f"""
WITH RECURSIVE {MATRIX_TABLES}, {_build_tree_ctes(_USERS_WHERE + "delivery_no = 1")},
{build_prediction_ctes(_USERS_WHERE + "delivery_no <> 1")},
traffic AS (
    SELECT criterion, node_id, count(*) AS n, sum(payload)::BIGINT AS ones FROM visits GROUP BY ALL)
SELECT node_id, feature, threshold, class_name, n_rows AS n_old, coalesce(n, 0) AS n_new,
       coalesce(ones, 0) AS n_new_class1, {_impurity_sql("criterion", "ones", "n")} AS new_impurity
FROM nodes LEFT JOIN traffic USING (criterion, node_id) WHERE criterion = 'gini'
"""

_RANGES = ", ".join(
    f"""max(s.threshold) FILTER (s.feature = 'num_{name}' AND l.node_id[s.depth + 2] = 'R')
            AS {name}_above,
        min(s.threshold) FILTER (s.feature = 'num_{name}' AND l.node_id[s.depth + 2] = 'L')
            AS {name}_at_most"""
    for name in ("posts", "comments", "badges")
)

LEAF_RANGES = f"""
WITH RECURSIVE {build_reputation_tree_ctes(3)}
SELECT l.node_id AS leaf_id, {_RANGES}, l.n_rows, l.n_class1 / l.n_rows AS p1, l.class_name
FROM nodes l JOIN nodes s ON s.criterion = l.criterion AND starts_with(l.node_id, s.node_id)
WHERE l.criterion = 'gini' AND l.feature IS NULL GROUP BY ALL
"""

FEATURE_IMPORTANCE = f"""
WITH RECURSIVE {build_reputation_tree_ctes(5)},
splits AS (
    SELECT s.criterion, s.feature, s.depth,
           round(any_value(s.n_rows * s.impurity) - sum(c.n_rows * c.impurity), 11) AS gain
    FROM nodes s JOIN nodes c ON c.criterion = s.criterion AND left(c.node_id, -1) = s.node_id
    GROUP BY s.criterion, s.node_id, s.feature, s.depth),
wanted AS (
    SELECT criterion, unnest({_FEATURE_NAMES}) AS feature FROM unnest(['gini', 'entropy']) t(criterion))
SELECT criterion, feature, count(gain) AS n_splits,
       coalesce(sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY criterion), 0), 0) importance,
       min(depth) AS first_depth
FROM wanted LEFT JOIN splits USING (criterion, feature) GROUP BY criterion, feature
"""

TREE_COMPARISON = f"""
WITH RECURSIVE {build_reputation_tree_ctes(3, 5)}
SELECT variant AS n_features, criterion, 2 * count(*) - 1 AS n_nodes, count(*) AS n_leaves,
       max(depth) AS max_depth,
       sum(n_class1 * prediction)::BIGINT AS true_pos,
       sum(n_class1 * (1 - prediction))::BIGINT AS false_neg,
       sum(n_class0 * (1 - prediction))::BIGINT AS true_neg,
       sum(n_class0 * prediction)::BIGINT AS false_pos,
       sum(greatest(n_class0, n_class1)) / sum(n_rows) AS accuracy
FROM nodes WHERE feature IS NULL GROUP BY ALL
"""

_FOLD = "((user_id % 5 + 5) % 5)::INT"
_FOLD_TRAINING_ROWS = f"""
    SELECT fold, {_FEATURE_VECTOR}[:3], (reputation > 180)::INT
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM matrix) WHERE fold <> {_FOLD}"""

_FOLD_SCORES = f"""{MATRIX_TABLES}, {_build_tree_ctes(_FOLD_TRAINING_ROWS)},
{build_prediction_ctes(f"SELECT {_FOLD}, {_FEATURE_VECTOR}[:3], (reputation > 180)::INT FROM matrix")}"""

CALIBRATION = f"""
WITH RECURSIVE {_FOLD_SCORES}
SELECT criterion, least(floor(p1 * 10 + 1e-12), 9)::INT AS band, count(*) AS n_test,
       avg(p1) AS mean_p1, avg(payload) AS observed_p1
FROM scores WHERE leaf_id IS NOT NULL GROUP BY ALL
"""

FOLD_ACCURACY = f"""
WITH RECURSIVE {_FOLD_SCORES}
SELECT criterion, variant AS fold, (SELECT count(*) FROM matrix) - count(*) AS n_train,
       count(*) AS n_test, count(*) FILTER (prediction = payload) AS n_correct,
       avg((prediction = payload)::INT) AS accuracy
FROM scores WHERE leaf_id IS NOT NULL GROUP BY criterion, variant
"""

FIT_PER_MIN_SPLIT = f"""
WITH RECURSIVE {build_reputation_tree_ctes(5)},
leaves AS (
    SELECT n.*
    FROM (SELECT *, unnest([10, 100, 1000, 10000]) AS min_split FROM nodes) n
    LEFT JOIN nodes p ON p.criterion = n.criterion AND p.node_id = left(n.node_id, -1)
    WHERE n.criterion = 'gini' AND (n.depth = 0 OR p.n_rows >= min_split)
      AND (n.feature IS NULL OR n.n_rows < min_split))
SELECT min_split, 2 * count(*) - 1 AS n_nodes, count(*) AS n_leaves, max(depth) AS max_depth,
       sum(greatest(n_class0, n_class1))::BIGINT AS n_correct,
       sum(greatest(n_class0, n_class1)) / sum(n_rows) AS accuracy
FROM leaves GROUP BY ALL
"""

_VOCABULARY = "(SELECT list(tag_name ORDER BY list_position) FROM vocabulary)"
_TAG_FLAGS = f"""
    SELECT 0, list((asked.tag_name IS NOT NULL)::INT ORDER BY list_position),
           (reputation > 180)::INT
    FROM loaded_user_info LEFT JOIN vocabulary v ON true
    LEFT JOIN ({ASKER_TAGS}) asked ON owner_user_id = user_id AND asked.tag_name = v.tag_name
    WHERE reputation > 110 GROUP BY user_id, reputation"""

TAG_TREE = f"""
WITH RECURSIVE {MATRIX_TABLES}, {TAG_TABLES}, {_build_tree_ctes(_TAG_FLAGS, _VOCABULARY, max_depth=8)}
SELECT {NODE_COLUMNS} FROM nodes WHERE criterion = 'gini'
"""
