"""SQL statements (DuckDB dialect) for the call-log jobs over a ``reply_log`` view."""

from __future__ import annotations

ANSWER_FAILURES_SQL = """
WITH l AS (SELECT DISTINCT * FROM reply_log),
att AS (SELECT prompt_id, CAST(count(DISTINCT attempt) AS BIGINT) AS attempts FROM l GROUP BY prompt_id),
last AS (SELECT * FROM l
         QUALIFY row_number() OVER (PARTITION BY prompt_id ORDER BY attempt DESC, requested_at DESC, call_id DESC) = 1)
SELECT prompt_id, segment, attempts, status AS last_status, http_status AS last_http_status,
       error_message AS last_error_message, requested_at AS last_requested_at
FROM last JOIN att USING (prompt_id)
WHERE status <> 'ok'"""

REPORT_TEXT_SINK_SQL = """
SELECT segment, coalesce(answer, '') AS report FROM reply_log WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY requested_at DESC, call_id DESC) = 1"""
