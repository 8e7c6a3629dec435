"""DuckDB SQL for the final output of the answer stream."""

from tickloom.plans.questions_sql import ANSWERS_CTES
from tickloom.plans.search_sql import QUESTIONS_CTE

STREAM_ANSWERS = f"""WITH {QUESTIONS_CTE}, {ANSWERS_CTES}
SELECT question_id, asked_at, reject_reason, answer, tools_used, trace, sources
FROM answers JOIN questions USING (question_id)"""
