"""DuckDB SQL equivalents of the question jobs."""

from tickloom.plans.drift_sql import format_four_decimals
from tickloom.plans.risk_sql import RISK_METRICS
from tickloom.plans.search_sql import (
    CONTEXTS_CTES,
    QUESTIONS_CTE,
    SCREENING_SQL,
    WHITESPACE_CHARS,
    match_blocked_patterns_sql,
)

_DIGITS_PATTERN = r"\d+(_\d+)*"

_NUMBERS_CTES = rf"""
pieces AS (
    SELECT question_id, list_transform(
        string_split_regex(replace(coalesce(question, ''), ',', '.'), '[{WHITESPACE_CHARS}]+'),
        lambda piece: trim(piece, '[]{{}}();:')) AS stripped
    FROM questions),
numbers AS (
    SELECT question_id, list_filter(list_transform(
        list_filter(stripped, lambda piece: regexp_full_match(
            piece, '[+-]?({_DIGITS_PATTERN}(\.({_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})([eE][+-]?{_DIGITS_PATTERN})?')),
        lambda piece: try_cast(replace(piece, '_', '') AS DOUBLE)), lambda x: isfinite(x)) AS numbers
    FROM pieces)"""

_RISKS_CTES = f"""{_NUMBERS_CTES},
quoted AS (
    SELECT question_id, {RISK_METRICS} FROM (
        SELECT question_id, numbers[i] AS close_price, if(i > 1, numbers[i - 1], NULL) AS previous_close,
            list_max(numbers[1:i]) AS peak
        FROM (SELECT *, generate_subscripts(numbers, 1) AS i FROM numbers WHERE len(numbers) >= 2))
    GROUP BY question_id),
risks AS (
    SELECT question_id, len(numbers) AS n_numbers, volatility, max_drawdown,
        if(len(numbers) < 2, 'Risco não calculado: informe ao menos dois preços ou retornos numéricos.',
            'Volatilidade aproximada=' || {format_four_decimals("volatility")}
            || '; max drawdown aproximado=' || {format_four_decimals("max_drawdown")} || '.') AS message
    FROM numbers LEFT JOIN quoted USING (question_id))"""

ROUTING_SQL = """list_filter(['retrieve_finance_context',
    if(regexp_matches(lower(question), 'modelo|lstm|config|ativo|janela|target'), 'describe_model_config', NULL),
    if(regexp_matches(lower(question), 'risco|volatil|drawdown|preço|precos|retorno'), 'estimate_market_risk', NULL),
    if(regexp_matches(lower(question), 'drift|psi|monitoramento|retrein'), 'explain_drift_policy', NULL)
    ], lambda x: x IS NOT NULL)"""

DESCRIBE_MODEL_CONFIGS = """
SELECT symbol, concat('Modelo: LSTM de regressão para ', symbol, '. Janela=', sequence_length,
    ', treino=', if(isfinite(train_ratio), printf('%.0f', train_ratio * 100), 'nan'),
    '%, período=', start_date, ' até ', end_date, ', target=', target, '.') AS description
FROM series_configs"""

# CTEs that derive ``steps`` and ``answers`` from ``questions``.
ANSWERS_CTES = f"""{CONTEXTS_CTES}, {_RISKS_CTES},
screened AS (
    SELECT *, coalesce({SCREENING_SQL}, if(description IS NULL, 'no_config', NULL)) AS refusal, {ROUTING_SQL} AS tools
    FROM questions LEFT JOIN ({DESCRIBE_MODEL_CONFIGS}) USING (symbol)),
steps AS (
    SELECT question_id, step::INT AS step, tool,
        'Thought: preciso usar ' || tool || ' para responder no contexto financeiro.' AS thought,
        'Action: ' || tool AS action,
        CASE tool WHEN 'retrieve_finance_context' THEN context WHEN 'describe_model_config' THEN description
            WHEN 'estimate_market_risk' THEN message
            ELSE 'Política de drift: PSI >= 0.1 gera warning; PSI >= 0.2 é crítico e deve disparar análise de dados, '
                || 'retreinamento candidato e aprovação antes de promover nova versão.' END AS output,
        'Observation: ' || output AS observation
    FROM (SELECT *, generate_subscripts(tools, 1) AS step, unnest(tools) AS tool FROM screened WHERE refusal IS NULL)
    JOIN contexts USING (question_id) JOIN risks USING (question_id)),
drafts AS (
    SELECT question_id, 'Pergunta: ' || question || chr(10) || 'Resposta fundamentada no contexto do projeto: '
            || string_agg(output, ' ' ORDER BY step) || chr(10)
            || 'Limite: esta resposta não é recomendação de investimento.' AS answer,
        list(tool ORDER BY step) AS tools_used,
        flatten(list([thought, action, observation] ORDER BY step)) AS trace, sources
    FROM steps JOIN questions USING (question_id) JOIN contexts USING (question_id)
    GROUP BY question_id, question, sources),
answers AS (
    SELECT question_id, coalesce(refusal, if(answer IS NULL, 'blocked_answer', NULL)) AS reject_reason,
        answer, tools_used, trace, sources
    FROM screened LEFT JOIN (SELECT * FROM drafts WHERE len({match_blocked_patterns_sql("answer")}) = 0) USING (question_id))"""

_GOLDEN_CTES = """
decoded AS (SELECT *, if(json_valid(line_text), line_text, NULL)::JSON AS item FROM golden_lines),
golden AS (
    SELECT line_id, symbol, coalesce(
            json_type(item, '$.question') = 'VARCHAR' AND json_type(item, '$.expected_keywords') = 'ARRAY'
            AND len(list_filter(json_type(item, '$.expected_keywords[*]'), lambda x: x != 'VARCHAR')) = 0,
            false) AS valid,
        if(valid, json_extract_string(item, '$.question'), NULL) AS question,
        if(valid, json_extract_string(item, '$.expected_keywords[*]'), NULL) AS expected_keywords
    FROM decoded)"""

_GROUNDING_CTES = f"""{_GOLDEN_CTES},
questions AS (SELECT line_id AS question_id, symbol, question FROM golden WHERE valid), {ANSWERS_CTES},
grounding AS (
    SELECT line_id, keyword_no::INT AS keyword_no, keyword,
        CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
            WHEN NOT contains(lower(answer), lower(keyword)) THEN 'missed'
            WHEN contains(lower(context), lower(keyword)) THEN 'context'
            WHEN contains(lower(question), lower(keyword)) THEN 'question' ELSE 'other' END AS outcome
    FROM (
        SELECT *, line_id AS question_id,
            generate_subscripts(expected_keywords, 1) AS keyword_no, unnest(expected_keywords) AS keyword
        FROM golden)
    JOIN answers USING (question_id) JOIN contexts USING (question_id))"""

EXTRACT_QUESTION_NUMBERS = (
    f"WITH {QUESTIONS_CTE}, {_NUMBERS_CTES} SELECT * FROM numbers"
)

RISK_FROM_TEXT = f"WITH {QUESTIONS_CTE}, {_RISKS_CTES} SELECT * FROM risks"

SCREEN_QUESTIONS = f"""WITH {QUESTIONS_CTE}
SELECT question_id, coalesce(length(question), 0) AS n_chars, {SCREENING_SQL} AS reject_reason,
    if(reject_reason = 'blocked', {match_blocked_patterns_sql("question")}[1], NULL) AS blocked_by
FROM questions"""

SCREEN_NOTE_TEXTS = f"""
SELECT doc_no, doc_id, len(matched) > 0 AS blocked, matched FROM (
    SELECT *, {match_blocked_patterns_sql("concat('[', doc_id, '] ', title, ': ', content, ' Fonte: ', source)")} AS matched
    FROM market_notes)"""

ROUTE_QUESTIONS = f"WITH {QUESTIONS_CTE} SELECT question_id, {ROUTING_SQL} AS tools_used FROM questions"

AGENT_TOOL_TRACES = (
    f"WITH {QUESTIONS_CTE}, {ANSWERS_CTES} SELECT * EXCLUDE (output) FROM steps"
)

ANSWER_QUESTIONS = f"WITH {QUESTIONS_CTE}, {ANSWERS_CTES} SELECT * FROM answers"

READ_GOLDEN_SET = f"WITH {_GOLDEN_CTES} SELECT * FROM golden"

GOLDEN_KEYWORD_GROUNDING = f"WITH {_GROUNDING_CTES} SELECT * FROM grounding"

EVALUATE_GOLDEN_SET = f"""WITH {_GROUNDING_CTES}
SELECT symbol, count(DISTINCT line_id) FILTER (valid) AS n_items, count(*) FILTER (NOT valid) AS n_bad_lines,
    count(DISTINCT line_id) FILTER (reject_reason IS NOT NULL) AS n_rejected, count(outcome) AS n_keywords,
    count(*) FILTER (outcome NOT IN ('rejected', 'missed')) AS n_hits,
    coalesce(n_hits / nullif(n_keywords, 0), 0) AS keyword_hit_rate
FROM golden LEFT JOIN grounding USING (line_id) LEFT JOIN answers ON question_id = line_id
GROUP BY symbol"""
