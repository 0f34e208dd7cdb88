"""The fact rows every report reads, derived from the delivered events table.

Reports count every batch day, audited or not: the facts are the latest
delivered copy of each loadable ``(id, batch_date)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventyard.operators.validation import facts_from_events
from eventyard.sources.tables import read_table

# Facts in DuckDB SQL, as the common table expression ``facts`` of the SQL
# statements that state what each job returns (compared with the jobs in the
# tests). Same rules as ``facts_from_events``.
FACTS_CTE_SQL = r"""
checked AS (
  SELECT id, common, result, file_name, pos,
         split_part(file_name, '_', 1) AS batch_day,
         CASE WHEN regexp_full_match(common."timestamp",
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
              THEN try_cast(common."timestamp" AS TIMESTAMP) END AS time_stamp,
         ends_with(file_name, '-resend.json') AS resend
  FROM learning_events
),
loadable AS (
  SELECT * FROM checked
  WHERE common IS NOT NULL AND id IS NOT NULL AND time_stamp IS NOT NULL
    AND substr(common."timestamp", 1, 10) = batch_day
),
facts AS (
  SELECT id, common.userId AS user_id, common.verb AS verb, common."object" AS object,
         common.product AS product, time_stamp, batch_day AS batch_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id, batch_day
                                 ORDER BY resend DESC, file_name DESC, pos DESC) AS rn
    FROM loadable
  ) WHERE rn = 1
)
"""


def with_facts(sql_body: str) -> str:
    """Prefix a query with the ``facts`` common table expression.

    ``sql_body`` is either a ``SELECT`` or further ``name AS (...)`` CTEs and a ``SELECT``.
    """
    body = sql_body.strip()
    sep = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + FACTS_CTE_SQL.strip() + sep + body


def load_facts(spark: SparkSession, tables_dir: str, min_day: str | None = None) -> DataFrame:
    """Facts of the ``learning_events`` table in ``tables_dir``."""
    return facts_from_events(read_table(spark, tables_dir, "learning_events"), min_day=min_day)
