"""DuckDB SQL for the loading reports, run against views named after the exports."""

from threadmill.schema import FORUM_TABLES


def _union_per_table(query_template: str) -> str:
    return " UNION ALL ".join(
        query_template.format(table=name, key=spec.key, columns=", ".join(spec.columns))
        for name, spec in FORUM_TABLES.items()
    )


def _parse_timestamp_sql(column: str) -> str:
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"if(strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column}, {parsed}, NULL)"


def _parse_date_sql(column: str) -> str:
    parsed = f"try_strptime({column}, '%Y-%m-%d')"
    return f"if(strftime({parsed}, '%Y-%m-%d') = {column}, {parsed}::DATE, NULL)"


def _clamp_int32_sql(value: str) -> str:
    return f"if({value} IS NULL, NULL, greatest(-2147483648, least(2147483647, {value})))::INT"


def _deduplicate_sql(table: str, source: str, order_by: str = "seq_no") -> str:
    return (
        f"SELECT * FROM {source} "
        f"QUALIFY row_number() OVER (PARTITION BY {FORUM_TABLES[table].key} ORDER BY {order_by}) = 1"
    )


def _drop_orphans_sql(table: str, stage: str, condition: str = "true") -> str:
    foreign_key_checks = [
        f"EXISTS (SELECT 1 FROM {stage}_{parent} p "
        f"WHERE p.{FORUM_TABLES[parent].key} = r.{column} AND {condition})"
        for parent, column in FORUM_TABLES[table].parents.items()
    ]
    return f"SELECT * FROM raw_{table} r WHERE {' AND '.join(foreign_key_checks) or 'true'}"


def _build_load_ctes(table: str) -> str:
    id_columns = [
        c for c in FORUM_TABLES[table].id_columns if (table, c) != ("votes", "user_id")
    ]
    defaults = ", ".join(f"coalesce({column}, 0) AS {column}" for column in id_columns)
    return f"""
        raw_{table} AS (SELECT * REPLACE ({defaults}) FROM {table}),
        adopted_{table} AS ({_drop_orphans_sql(table, "loaded")}),
        loaded_{table} AS ({_deduplicate_sql(table, f"adopted_{table}")})"""


def _build_delivery_ctes(table: str) -> str:
    key = FORUM_TABLES[table].key
    on_time_sql = _drop_orphans_sql(
        table, "delivered", "p.delivery_no <= r.delivery_no"
    )
    backfill_sql = f"{_drop_orphans_sql(table, 'final')} AND {key} NOT IN (SELECT {key} FROM delivered_{table})"
    return f"""
        in_time_{table} AS ({on_time_sql}),
        delivered_{table} AS ({_deduplicate_sql(table, f"in_time_{table}", "delivery_no, seq_no")}),
        recovered_{table} AS ({_deduplicate_sql(table, f"({backfill_sql})")}),
        final_{table} AS (FROM delivered_{table} UNION ALL FROM recovered_{table})"""


# CTEs: `loaded_*` are the tables after one full load, `delivered_*` the tables after incremental
# loads by delivery, and `recovered_*` the rows that a subsequent full load backfills.
LOADED_TABLES = ",".join(map(_build_load_ctes, FORUM_TABLES))
DELIVERED_TABLES = ",".join([LOADED_TABLES, *map(_build_delivery_ctes, FORUM_TABLES)])

STORED_USERS = f"""
WITH {LOADED_TABLES}
SELECT user_id, {_clamp_int32_sql("coalesce(reputation, 0)")} AS reputation,
       coalesce(display_name, '')[:255] AS display_name, {_clamp_int32_sql("age")} AS age,
       {_parse_timestamp_sql("creation_date")} AS creation_date, {_parse_timestamp_sql("last_access_date")} AS last_access_date,
       nullif(website_url, '')[:255] AS website_url,
       nullif(user_location, '')[:255] AS user_location, nullif(about_me, '') AS about_me
FROM loaded_user_info
"""

STORED_POSTS = f"""
WITH {LOADED_TABLES}
SELECT post_id, {_parse_timestamp_sql("creation_date")} AS creation_date, coalesce(post_body, '') AS post_body,
       owner_user_id, {_parse_timestamp_sql("last_activity_date")} AS last_activity_date
FROM loaded_posts
"""

STORED_BADGES = f"""
WITH {LOADED_TABLES}
SELECT badge_id, user_id, coalesce(badge_name, '')[:255] AS badge_name,
       {_parse_timestamp_sql("badge_date")} AS badge_date
FROM loaded_badges
"""

STORED_COMMENTS = f"""
WITH {LOADED_TABLES}
SELECT comment_id, post_id, {_clamp_int32_sql("coalesce(score, 0)")} AS score,
       {_parse_timestamp_sql("creation_date")} AS creation_date, user_id
FROM loaded_post_comments
"""

STORED_HISTORY = f"""
WITH {LOADED_TABLES}
SELECT history_id, {_clamp_int32_sql("coalesce(history_type, 0)")} AS history_type, post_id,
       {_parse_timestamp_sql("creation_date")} AS creation_date, user_id,
       nullif(history_text, '') AS history_text, nullif(history_comment, '') AS history_comment
FROM loaded_post_history
"""

STORED_VOTES = f"""
WITH {LOADED_TABLES}
SELECT vote_id, post_id, {_clamp_int32_sql("coalesce(vote_type, 0)")} AS vote_type,
       {_parse_date_sql("creation_date")} AS creation_date, user_id,
       {_clamp_int32_sql("bounty_amount")} AS bounty_amount
FROM loaded_votes
"""

RECORD_RECONCILIATION = f"WITH {LOADED_TABLES} " + _union_per_table("""
SELECT '{table}' AS table_name, n AS n_read, n - adopted AS n_orphans,
       adopted - loaded AS n_repeats, loaded AS n_loaded
FROM (SELECT (SELECT count(*) FROM {table}) AS n,
             (SELECT count(*) FROM adopted_{table}) AS adopted,
             (SELECT count(*) FROM loaded_{table}) AS loaded)
""")

LOADED_KEYS = f"WITH {LOADED_TABLES} " + _union_per_table(
    "SELECT '{table}' AS table_name, {key} AS row_id, seq_no FROM loaded_{table}"
)

DELIVERED_KEYS = f"WITH {DELIVERED_TABLES} " + _union_per_table(
    "SELECT '{table}' AS table_name, {key} AS row_id, delivery_no, seq_no FROM delivered_{table}"
)

RECONCILIATION_PER_DELIVERY = f"WITH {DELIVERED_TABLES} " + _union_per_table("""
SELECT r.delivery_no, '{table}' AS table_name, count(*) AS n_read,
       count(*) - count(a.seq_no) AS n_orphans, count(a.seq_no) - count(d.seq_no) AS n_repeats,
       count(d.seq_no) AS n_loaded
FROM {table} r LEFT JOIN in_time_{table} a ON a.seq_no = r.seq_no
LEFT JOIN delivered_{table} d ON d.seq_no = r.seq_no GROUP BY r.delivery_no
""")

RECOVERED_KEYS = f"WITH {DELIVERED_TABLES} " + _union_per_table(
    "SELECT '{table}' AS table_name, {key} AS row_id, seq_no, delivery_no FROM recovered_{table}"
)

_SKIPPED = _union_per_table("""
SELECT '{table}' AS table_name, seq_no, {key} AS row_id,
       seq_no IN (SELECT seq_no FROM adopted_{table}) AS adopted
FROM raw_{table} ANTI JOIN loaded_{table} USING (seq_no)
""")

SKIPPED_RECORDS = f"""
WITH {LOADED_TABLES},
postless AS (
    FROM (SELECT 'post_comments' AS table_name, seq_no, post_id FROM raw_post_comments
          UNION ALL SELECT 'post_history', seq_no, post_id FROM raw_post_history
          UNION ALL SELECT 'votes', seq_no, post_id FROM raw_votes)
    ANTI JOIN loaded_posts USING (post_id))
SELECT table_name, seq_no, row_id,
       CASE WHEN adopted THEN 'repeated_key' WHEN post_id IS NULL THEN 'missing_user'
            ELSE 'missing_post' END AS reason
FROM ({_SKIPPED}) LEFT JOIN postless USING (table_name, seq_no)
"""

# Each entry holds a repair kind, its SQL condition and the columns it applies to.
_REPAIRS = [
    (
        "defaulted",
        "{0} IS NULL",
        """user_info.user_id user_info.reputation posts.post_id posts.owner_user_id
           badges.badge_id badges.user_id post_comments.comment_id post_comments.post_id
           post_comments.score post_comments.user_id post_history.history_id
           post_history.history_type post_history.post_id post_history.user_id
           votes.vote_id votes.post_id votes.vote_type""",
    ),
    (
        "defaulted",
        "coalesce({0}, '') = ''",
        "user_info.display_name posts.post_body badges.badge_name",
    ),
    (
        "cut",
        "length({0}) > 255",
        "user_info.display_name user_info.website_url user_info.user_location badges.badge_name",
    ),
    (
        "clamped",
        "{0} <> " + _clamp_int32_sql("{0}"),
        """user_info.reputation user_info.age post_comments.score post_history.history_type
           votes.vote_type votes.bounty_amount""",
    ),
    (
        "bad_date",
        _parse_timestamp_sql("{0}") + " IS NULL",
        """user_info.creation_date user_info.last_access_date posts.creation_date
           posts.last_activity_date badges.badge_date post_comments.creation_date
           post_history.creation_date""",
    ),
    ("bad_date", _parse_date_sql("{0}") + " IS NULL", "votes.creation_date"),
]

REPAIR_COUNTS = f"WITH {LOADED_TABLES} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS repair_kind,
               count(*) AS n_values
        FROM {table} SEMI JOIN loaded_{table} USING (seq_no)
        WHERE {condition.format(column)} HAVING count(*) > 0"""
    for kind, condition, columns in _REPAIRS
    for table, column in (name.split(".") for name in columns.split())
)

FOREIGN_KEY_VIOLATIONS = f"WITH {LOADED_TABLES} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
               count(*) AS n_records, count(*) FILTER (NOT exported) AS n_absent,
               count(*) FILTER (exported AND NOT loaded) AS n_unloaded,
               count(DISTINCT id) FILTER (NOT loaded) AS n_bad_keys
        FROM (SELECT r.{column} AS id,
                     r.{column} IN (SELECT {FORUM_TABLES[parent].key} FROM raw_{parent}) AS exported,
                     r.{column} IN (SELECT {FORUM_TABLES[parent].key} FROM loaded_{parent}) AS loaded
              FROM raw_{table} r)"""
    for table, spec in FORUM_TABLES.items()
    for parent, column in spec.parents.items()
)

DUPLICATE_KEYS = f"WITH {LOADED_TABLES} " + _union_per_table("""
SELECT '{table}' AS table_name, repeated.*, kept.seq_no AS loaded_seq_no
FROM (SELECT coalesce({key}, 0) AS row_id, sum(n)::BIGINT AS n_records, count(*) AS n_versions,
             min(first_seq_no) AS first_seq_no
      FROM (SELECT {columns}, count(*) AS n, min(seq_no) AS first_seq_no FROM {table} GROUP BY ALL)
      GROUP BY ALL HAVING sum(n) > 1) repeated
LEFT JOIN loaded_{table} kept ON kept.{key} = row_id
""")
