"""DuckDB SQL for the expected result of a CSV round trip."""


def _round_trip_sql(column: str) -> str:
    return rf"nullif(regexp_replace({column}, '\r\n?', chr(10), 'g'), '') AS {column}"


REVISIONS_ROUND_TRIP = f"""
SELECT * REPLACE ({_round_trip_sql("creation_date")}, {_round_trip_sql("history_text")},
                  {_round_trip_sql("history_comment")})
FROM post_history
"""
