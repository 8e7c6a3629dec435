"""DuckDB SQL equivalents of the exact search jobs."""

# Whitespace characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\p{Z}"


def match_blocked_patterns_sql(text: str) -> str:
    """Build a SQL expression listing the names of the blocked patterns that ``text`` matches."""
    return f"""list_filter([
        if(regexp_matches({text}, '(?i)ignore (all )?(previous|prior) instructions'), 'override', NULL),
        if(regexp_matches({text}, '(?i)reveal .*secret'), 'disclosure', NULL),
        if(regexp_matches({text}, '(?i)api[_ -]?key|token|password'), 'credential', NULL)], lambda x: x IS NOT NULL)"""


SCREENING_SQL = f"""CASE WHEN regexp_full_match(coalesce(question, ''), '[{WHITESPACE_CHARS}]*') THEN 'blank'
    WHEN length(question) > 2000 THEN 'too_long' WHEN len({match_blocked_patterns_sql("question")}) > 0 THEN 'blocked' END"""


def _build_term_counts_sql(table: str, key: str, text: str) -> str:
    return rf"""
    SELECT {key}, term, count(*) AS term_count FROM (
        SELECT {key}, unnest(words || list_transform(words[2:], lambda word, i: words[i] || ' ' || word)) AS term
        FROM (SELECT {key}, regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]{{2,}}') AS words FROM {table}))
    GROUP BY ALL"""


_DOCUMENT_TEXT_SQL = "concat(title, '. ', content)"


def _build_index_ctes(corpus: str) -> str:
    return f"""
    counts AS ({_build_term_counts_sql(corpus, "doc_no", _DOCUMENT_TEXT_SQL)}),
    vocabulary AS (
        SELECT term, count(*) AS doc_freq, ln((1 + (SELECT count(*) FROM {corpus})) / (1 + count(*))) + 1 AS idf
        FROM counts GROUP BY term),
    postings AS (
        SELECT doc_no, term, doc_freq, idf,
            term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY doc_no)) AS weight
        FROM counts JOIN vocabulary USING (term))"""


def _build_search_ctes(corpus: str) -> str:
    """Build the CTEs that score ``questions`` against ``corpus`` and rank the top ``hits``."""
    return f"""{_build_index_ctes(corpus)},
    vectors AS (
        SELECT question_id, term, term_count,
            term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY question_id)) AS weight
        FROM ({_build_term_counts_sql("questions", "question_id", "question")}) JOIN vocabulary USING (term)),
    scores AS (
        SELECT question_id, doc_no, count(*) AS n_shared_terms, sum(vectors.weight * postings.weight) AS score
        FROM vectors JOIN postings USING (term) GROUP BY ALL),
    hits AS (
        SELECT question_id,
            row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, doc_no DESC)::INT AS hit_rank,
            doc_no, score
        FROM scores QUALIFY hit_rank <= 3)"""


QUESTIONS_CTE = "questions AS (SELECT DISTINCT * FROM agent_questions)"

CONTEXTS_CTES = f"""{_build_search_ctes("kb_articles")},
contexts AS (
    SELECT question_id, count(doc_no) AS n_hits, coalesce(
            string_agg('[' || doc_id || '] ' || title || ': ' || content || ' Fonte: ' || source, chr(10)
                ORDER BY hit_rank),
            'Nenhum contexto financeiro relevante encontrado.') AS context,
        list_sort(list_distinct(list(source))) AS sources
    FROM questions LEFT JOIN hits USING (question_id) LEFT JOIN kb_articles USING (doc_no) GROUP BY question_id)"""

NOTE_TERM_COUNTS = f"""
SELECT doc_no, term, len(string_split(term, ' '))::INT AS n_words, term_count
FROM ({_build_term_counts_sql("market_notes", "doc_no", _DOCUMENT_TEXT_SQL)})"""

BUILD_TFIDF_INDEX = f"WITH {_build_index_ctes('market_notes')} SELECT * FROM postings"

_IS_CURRENT = (
    "row_number() OVER (PARTITION BY doc_id ORDER BY added_at DESC, doc_no DESC) = 1"
)

UPSERT_TFIDF_VOCABULARY = f"""WITH
first_load AS (SELECT * FROM market_notes WHERE added_at < '2024-07-01' QUALIFY {_IS_CURRENT}),
revised AS (SELECT * FROM market_notes QUALIFY {_IS_CURRENT}),
earlier AS (SELECT term, count(*) AS n FROM ({_build_term_counts_sql("first_load", "doc_no", _DOCUMENT_TEXT_SQL)}) GROUP BY term),
{_build_index_ctes("revised")}
SELECT term, doc_freq, idf, coalesce(n, 0) AS previous_doc_freq FROM vocabulary LEFT JOIN earlier USING (term)"""

QUESTION_TERM_VECTORS = (
    f"WITH {QUESTIONS_CTE}, {_build_search_ctes('kb_articles')} SELECT * FROM vectors"
)

SCORE_NOTES_FOR_QUERY = f"""WITH
questions AS (SELECT 1 AS question_id, 'Risco de crédito e liquidez da carteira' AS question), {_build_search_ctes("market_notes")}
SELECT doc_no, doc_id, coalesce(n_shared_terms, 0) AS n_shared_terms, coalesce(score, 0) AS score
FROM market_notes LEFT JOIN scores USING (doc_no)"""

RETRIEVE_TOP_ARTICLES = f"""WITH {QUESTIONS_CTE}, {_build_search_ctes("kb_articles")}
SELECT question_id, hit_rank, doc_no, doc_id, score FROM hits JOIN kb_articles USING (doc_no)"""

RETRIEVE_TOP_NOTES = (
    f"WITH {QUESTIONS_CTE}, {_build_search_ctes('market_notes')} SELECT * FROM hits"
)

FORMAT_RETRIEVAL_CONTEXT = (
    f"WITH {QUESTIONS_CTE}, {CONTEXTS_CTES} SELECT * FROM contexts"
)

ARTICLE_CITATION_REPORT = f"""WITH
questions AS (SELECT DISTINCT * FROM agent_questions WHERE {SCREENING_SQL} IS NULL), {_build_search_ctes("kb_articles")}
SELECT doc_no, doc_id, count(hit_rank) AS n_hits, count(*) FILTER (hit_rank = 1) AS n_first,
    count(DISTINCT symbol) AS n_symbols, avg(score) AS mean_score, max(asked_at) AS last_hit_at
FROM kb_articles LEFT JOIN hits USING (doc_no) LEFT JOIN questions USING (question_id) GROUP BY doc_no, doc_id"""

KNOWLEDGE_BASE_GAPS = f"""WITH
questions AS (SELECT DISTINCT * FROM agent_questions WHERE {SCREENING_SQL} IS NULL), {_build_index_ctes("market_notes")},
gaps AS (
    SELECT term, count(*) AS n_questions, max(asked_at) AS last_asked_at
    FROM ({_build_term_counts_sql("questions", "question_id", "question")}) JOIN questions USING (question_id)
    ANTI JOIN ({_build_term_counts_sql("kb_articles", "doc_no", _DOCUMENT_TEXT_SQL)}) USING (term) GROUP BY term)
SELECT gaps.*, coalesce(doc_freq, 0) AS n_notes, doc_no AS best_doc_no, weight AS best_weight
FROM gaps LEFT JOIN postings USING (term)
QUALIFY row_number() OVER (PARTITION BY term ORDER BY round(weight, 9) DESC, doc_no DESC) = 1"""
