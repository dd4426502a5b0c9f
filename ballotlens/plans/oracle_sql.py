"""SQL building blocks for the reference queries that check the Spark jobs.

Each job module keeps its own reference SQL next to its code; these common
table expressions type and deduplicate the log lines the same way the jobs
do, written for a SQL engine over views named after the tables.
"""

MARKER_START = "Eleitor foi habilitado"
MARKER_WAIT = "Aguardando digitação do título"
MARKER_END = "O voto do eleitor foi computado"

# Typed log lines (parse_event_log) and one row per (source, line_no).
PARSED_CTE = """
parsed AS (
  SELECT source, line_no,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') END AS event_ts,
         level,
         CASE WHEN regexp_full_match(device_code, '[+-]?[0-9]+')
              THEN TRY_CAST(device_code AS INTEGER) END AS device_id,
         app, message, check_code, ts_text, device_code
  FROM log_lines
),
uniq AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY source, line_no ORDER BY source) = 1
)"""

# Adjacent enabled-to-counted pairs (vote_pairs) over ``uniq``.
PAIRS_CTE = f"""
kept AS (
  SELECT *, contains(message, '{MARKER_START}') AS is_start,
            contains(message, '{MARKER_END}') AS is_end
  FROM uniq
  WHERE app = 'VOTA' AND event_ts IS NOT NULL AND event_ts >= TIMESTAMP '2024-10-27 00:00:00'
    AND (contains(message, '{MARKER_START}') OR contains(message, '{MARKER_END}'))
),
nx AS (
  SELECT *, lead(event_ts) OVER w AS n_ts, lead(source) OVER w AS n_source,
            lead(line_no) OVER w AS n_line, lead(is_end) OVER w AS n_end,
            lead(message) OVER w AS n_message
  FROM kept
  WINDOW w AS (PARTITION BY device_id ORDER BY event_ts, source, line_no)
),
pairs AS (
  SELECT device_id, source AS start_source, line_no AS start_line_no,
         n_source AS end_source, n_line AS end_line_no, event_ts AS start_ts, n_ts AS end_ts,
         CAST(epoch(n_ts) - epoch(event_ts) AS BIGINT) AS duration_sec
  FROM nx WHERE is_start AND n_end
)"""

# Lines classified, with header values (header_context) over ``uniq``.
CONTEXT_CTE = f"""
classified AS (
  SELECT *,
    CASE WHEN starts_with(message, 'Turno da UE:') THEN 'round'
         WHEN starts_with(message, 'Identificação do Modelo de Urna:') THEN 'device_model'
         WHEN starts_with(message, 'Município:') THEN 'municipality'
         WHEN starts_with(message, 'Zona Eleitoral:') THEN 'zone'
         WHEN starts_with(message, 'Local de Votação:') THEN 'polling_place'
         WHEN starts_with(message, 'Seção Eleitoral:') THEN 'section'
         WHEN message = '{MARKER_WAIT}' THEN 'start'
         WHEN message = '{MARKER_END}' THEN 'end' END AS kind,
    regexp_replace(split_part(message, ':', 2), '^\\s+|\\s+$', '', 'g') AS hv
  FROM uniq
),
context AS (
  SELECT source, line_no, event_ts, device_id, kind,
    last_value(CASE WHEN kind = 'round' THEN hv END IGNORE NULLS) OVER w AS round,
    last_value(CASE WHEN kind = 'device_model' THEN hv END IGNORE NULLS) OVER w AS device_model,
    last_value(CASE WHEN kind = 'municipality' THEN hv END IGNORE NULLS) OVER w AS municipality,
    last_value(CASE WHEN kind = 'zone' THEN hv END IGNORE NULLS) OVER w AS zone,
    last_value(CASE WHEN kind = 'polling_place' THEN hv END IGNORE NULLS) OVER w AS polling_place,
    last_value(CASE WHEN kind = 'section' THEN hv END IGNORE NULLS) OVER w AS section
  FROM classified
  WINDOW w AS (PARTITION BY source ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

# Per-file sessions (vote_sessions), start found with an as-of join.
SESSIONS_CTE = CONTEXT_CTE + """,
starts AS (SELECT source, line_no AS s_line, event_ts AS s_ts FROM context WHERE kind = 'start'),
sessions AS (
  SELECT c.source, c.line_no AS end_line_no, s.s_line AS start_line_no, c.device_id,
         c.round, c.device_model, c.municipality, c.zone, c.polling_place, c.section,
         s.s_ts AS start_ts, c.event_ts AS end_ts,
         CAST(epoch(c.event_ts) - epoch(s.s_ts) AS BIGINT) AS duration_sec,
         CAST(((epoch(c.event_ts) - epoch(s.s_ts)) % 86400 + 86400) % 86400 AS INTEGER) AS elapsed_sec_part
  FROM (SELECT * FROM context WHERE kind = 'end') c
  ASOF LEFT JOIN starts s ON c.source = s.source AND c.line_no > s.s_line
)"""

STATE_OF_SOURCE = "nullif(regexp_extract(split_part(source, '/', 1), 't_([A-Za-z]{2})', 1), '')"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
