"""DuckDB SQL for the activity and deletion reports, run against views named after the exports."""

from threadmill.queries.loading_sql import DELIVERED_TABLES, LOADED_TABLES

_COUNT_COLUMNS = "num_posts, num_comments, num_badges, num_histories, num_votes"


def _activity_counts_sql(stage: str, condition: str = "true") -> str:
    def count_sql(table: str, user_column: str = "user_id") -> str:
        predicate = f"a.{user_column} = u.user_id AND {condition}"
        return f"(SELECT count(*) FROM {stage}_{table} a WHERE {predicate})"

    return f"""
        least(reputation, 2147483647)::INT AS reputation,
        {count_sql("posts", "owner_user_id")} AS num_posts, {count_sql("post_comments")} AS num_comments,
        {count_sql("badges")} AS num_badges, {count_sql("post_history")} AS num_histories,
        {count_sql("votes")} AS num_votes"""


# CTEs ending in `matrix`, which holds the five activity counts per user.
MATRIX_TABLES = f"""{LOADED_TABLES},
matrix AS (SELECT user_id, {_activity_counts_sql("loaded")} FROM loaded_user_info u WHERE u.reputation > 110)"""

# CTEs that annotate each loaded row with the time of its earliest direct or cascading delete.
REMOVAL_TABLES = f"""{MATRIX_TABLES},
timed_user_info AS (
    SELECT *, (SELECT min(requested_at) FROM delete_requests r WHERE r.user_id = u.user_id) AS gone
    FROM loaded_user_info u),
timed_posts AS (
    SELECT p.*, least(
        u.gone, (SELECT min(requested_at) FROM delete_requests r WHERE r.post_id = p.post_id)) gone
    FROM loaded_posts p JOIN timed_user_info u ON u.user_id = p.owner_user_id),
timed_badges AS (SELECT a.*, gone FROM loaded_badges a JOIN timed_user_info USING (user_id)),
timed_votes AS (SELECT a.*, gone FROM loaded_votes a JOIN timed_posts USING (post_id)),
timed_post_comments AS (
    SELECT a.*, least(u.gone, p.gone) AS gone
    FROM loaded_post_comments a JOIN timed_user_info u USING (user_id)
    JOIN timed_posts p USING (post_id)),
timed_post_history AS (
    SELECT a.*, least(u.gone, p.gone) AS gone
    FROM loaded_post_history a JOIN timed_user_info u USING (user_id)
    JOIN timed_posts p USING (post_id)),
removed AS (
    FROM (SELECT 'user_info' AS table_name, user_id AS row_id, gone FROM timed_user_info
          UNION ALL SELECT 'posts', post_id, gone FROM timed_posts
          UNION ALL SELECT 'badges', badge_id, gone FROM timed_badges
          UNION ALL SELECT 'post_comments', comment_id, gone FROM timed_post_comments
          UNION ALL SELECT 'post_history', history_id, gone FROM timed_post_history
          UNION ALL SELECT 'votes', vote_id, gone FROM timed_votes)
    WHERE gone IS NOT NULL)"""

COUNTS_PER_ACTIVITY = f"""
WITH {LOADED_TABLES}
SELECT activity, user_id, count(*) AS n_rows
FROM (SELECT 'posts' AS activity, owner_user_id AS user_id FROM loaded_posts
      UNION ALL SELECT 'post_comments', user_id FROM loaded_post_comments
      UNION ALL SELECT 'badges', user_id FROM loaded_badges
      UNION ALL SELECT 'post_history', user_id FROM loaded_post_history
      UNION ALL SELECT 'votes', user_id FROM loaded_votes)
GROUP BY ALL
"""

CORE_MATRIX = (
    f"WITH {MATRIX_TABLES} SELECT * EXCLUDE (num_histories, num_votes) FROM matrix"
)

EXTENDED_MATRIX = f"WITH {MATRIX_TABLES} SELECT * FROM matrix"

LABELLED_USERS = f"""
WITH {MATRIX_TABLES}
SELECT user_id, {_COUNT_COLUMNS}, (reputation > 180)::INT AS label,
       if(reputation > 180, 'above 180', 'at most 180') AS class_name
FROM matrix
"""

MATRIX_CHANGES = f"""
WITH {DELIVERED_TABLES},
deliveries AS (
    SELECT delivery_no FROM user_info UNION SELECT delivery_no FROM posts
    UNION SELECT delivery_no FROM badges UNION SELECT delivery_no FROM post_comments
    UNION SELECT delivery_no FROM post_history UNION SELECT delivery_no FROM votes),
states AS (
    SELECT d.delivery_no, user_id,
           if(d.delivery_no = u.delivery_no, 'insert', 'update') AS change_kind,
           {_activity_counts_sql("delivered", "a.delivery_no <= d.delivery_no")}
    FROM delivered_user_info u JOIN deliveries d ON u.delivery_no <= d.delivery_no
    WHERE u.reputation > 110)
SELECT * FROM states
QUALIFY [{_COUNT_COLUMNS}] IS DISTINCT FROM
        lag([{_COUNT_COLUMNS}]) OVER (PARTITION BY user_id ORDER BY delivery_no)
"""

ROWS_REMOVED_WITH_USERS = f"""
WITH {LOADED_TABLES},
gone_users AS (SELECT user_id FROM loaded_user_info SEMI JOIN delete_requests USING (user_id)),
gone_posts AS (SELECT post_id FROM loaded_posts WHERE owner_user_id IN (FROM gone_users))
SELECT 'user_info' AS table_name, user_id AS row_id FROM gone_users
UNION ALL SELECT 'posts', post_id FROM gone_posts
UNION ALL SELECT 'badges', badge_id FROM loaded_badges WHERE user_id IN (FROM gone_users)
UNION ALL SELECT 'votes', vote_id FROM loaded_votes WHERE post_id IN (FROM gone_posts)
UNION ALL SELECT 'post_comments', comment_id FROM loaded_post_comments
          WHERE user_id IN (FROM gone_users) OR post_id IN (FROM gone_posts)
UNION ALL SELECT 'post_history', history_id FROM loaded_post_history
          WHERE user_id IN (FROM gone_users) OR post_id IN (FROM gone_posts)
"""

REMOVED_POSTS = f"""
WITH {LOADED_TABLES}
SELECT post_id, owner_user_id,
       (SELECT count(*) FROM loaded_post_comments a WHERE a.post_id = p.post_id) AS n_comments,
       (SELECT count(*) FROM loaded_post_history a WHERE a.post_id = p.post_id) AS n_histories,
       (SELECT count(*) FROM loaded_votes a WHERE a.post_id = p.post_id) AS n_votes
FROM loaded_posts p SEMI JOIN delete_requests USING (post_id)
"""

MATRIX_AFTER_DELETES = f"""
WITH {REMOVAL_TABLES},
after AS (
    SELECT user_id, {_activity_counts_sql("timed", "a.gone IS NULL")}
    FROM timed_user_info u WHERE u.reputation > 110 AND u.gone IS NULL),
before AS (SELECT user_id, list_sum([{_COUNT_COLUMNS}]) AS total FROM matrix)
SELECT after.*, (total - list_sum([{_COUNT_COLUMNS}]))::BIGINT AS n_lost
FROM after JOIN before USING (user_id)
"""
