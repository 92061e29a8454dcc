"""Reference SQL (DuckDB dialect) for the call-log jobs."""

_SECS = "CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"

RESET_CALL_FLAGS_SQL = """
SELECT id_llamada, id_usuario, id_campania_eo, inicio, fin, false AS en_llamada, resultado
FROM registro_llamadas
"""

CALLS_PER_AGENT_DAY_SQL = f"""
SELECT id_usuario, inicio::DATE AS dia, count(*) AS llamadas,
       count(*) FILTER (WHERE resultado = 'contestada') AS contestadas,
       coalesce(sum({_SECS.format(end='fin', start='inicio')}), 0)::BIGINT AS segundos
FROM registro_llamadas GROUP BY ALL
"""

STUCK_CALLS_SQL = """
SELECT id_llamada, id_usuario, inicio,
       (epoch_us((SELECT max(inicio) FROM registro_llamadas)) - epoch_us(inicio)) / 3600000000.0 AS horas
FROM registro_llamadas
WHERE en_llamada AND inicio < (SELECT max(inicio) FROM registro_llamadas) - INTERVAL 2 HOUR
"""

CALL_ATTEMPTS_PER_ENROLMENT_SQL = """
SELECT id_campania_eo, count(*) AS intentos, min(inicio) AS primera, max(inicio) AS ultima,
       coalesce(bool_or(resultado = 'contestada'), false) AS contestada
FROM registro_llamadas WHERE id_campania_eo IS NOT NULL GROUP BY id_campania_eo
"""

CAMPAIGN_CALL_FUNNEL_SQL = """
SELECT e.id_campania, count(*) AS inscripciones,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM registro_llamadas r
                                      WHERE r.id_campania_eo = e.id_campania_eo)) AS llamadas,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM registro_llamadas r
                                      WHERE r.id_campania_eo = e.id_campania_eo
                                        AND r.resultado = 'contestada')) AS contestadas
FROM campania_eos e GROUP BY e.id_campania
"""

ANSWER_RATE_BY_HOUR_SQL = """
SELECT isodow(inicio)::INTEGER AS dia_semana, hour(inicio)::INTEGER AS hora, count(*) AS llamadas,
       count(*) FILTER (WHERE resultado = 'contestada') AS contestadas,
       (count(*) FILTER (WHERE resultado = 'contestada'))::DOUBLE / count(*) AS tasa
FROM registro_llamadas WHERE resultado IS NOT NULL GROUP BY ALL
"""

AGENT_SESSIONS_SQL = """
WITH c AS (
  SELECT id_usuario, id_llamada, inicio, coalesce(fin, inicio) AS fin_real
  FROM registro_llamadas WHERE id_usuario IS NOT NULL),
p AS (
  SELECT *, max(fin_real) OVER (PARTITION BY id_usuario ORDER BY inicio, id_llamada
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM c),
s AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR inicio > prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY id_usuario ORDER BY inicio, id_llamada
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sesion
  FROM p)
SELECT id_usuario, min(inicio) AS inicio_sesion, max(fin_real) AS fin_sesion, count(*) AS llamadas
FROM s GROUP BY id_usuario, sesion
"""

AGENT_MAX_CONCURRENCY_SQL = """
WITH c AS (SELECT * FROM registro_llamadas WHERE id_usuario IS NOT NULL AND fin IS NOT NULL),
pts AS (
  SELECT id_usuario, inicio AS t, 1 AS d FROM c WHERE fin > inicio
  UNION ALL SELECT id_usuario, fin, -1 FROM c WHERE fin > inicio),
run AS (
  SELECT id_usuario, sum(d) OVER (PARTITION BY id_usuario ORDER BY t, d
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS abiertas
  FROM pts)
SELECT n.id_usuario, coalesce(m.mx, 0)::BIGINT AS max_simultaneas, n.llamadas
FROM (SELECT id_usuario, count(*) AS llamadas FROM c GROUP BY id_usuario) n
LEFT JOIN (SELECT id_usuario, max(abiertas) AS mx FROM run GROUP BY id_usuario) m USING (id_usuario)
"""

TOP_AGENTS_PER_MONTH_SQL = """
WITH c AS (
  SELECT date_trunc('month', inicio)::DATE AS mes, id_usuario, count(*) AS contestadas
  FROM registro_llamadas WHERE id_usuario IS NOT NULL AND resultado = 'contestada' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY mes ORDER BY contestadas DESC, id_usuario) AS rango FROM c)
SELECT mes, rango::INTEGER AS rango, id_usuario, contestadas FROM r WHERE rango <= 10
"""

LATE_CALL_ROWS_SQL = f"""
WITH m AS (
  SELECT id_llamada, inicio,
         max(inicio) OVER (ORDER BY id_llamada ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM registro_llamadas)
SELECT id_llamada, inicio, {_SECS.format(end='m', start='inicio')} AS retraso
FROM m WHERE inicio < m - INTERVAL 1 HOUR
"""

ORPHAN_CALLS_SQL = """
SELECT id_llamada, 'sin_inscripcion' AS motivo FROM registro_llamadas WHERE id_campania_eo IS NULL
UNION ALL
SELECT id_llamada, 'inscripcion_desconocida' FROM registro_llamadas
WHERE id_campania_eo IS NOT NULL AND id_campania_eo NOT IN (SELECT id_campania_eo FROM campania_eos)
UNION ALL
SELECT id_llamada, 'agente_desconocido' FROM registro_llamadas
WHERE id_usuario IS NOT NULL AND id_usuario NOT IN (SELECT id_usuario FROM usuarios)
"""

ANSWER_RATE_BY_COUNTRY_SQL = """
SELECT c.id_pais, p.nombre, count(*) AS llamadas,
       count(*) FILTER (WHERE r.resultado = 'contestada') AS contestadas,
       (count(*) FILTER (WHERE r.resultado = 'contestada'))::DOUBLE / count(*) AS tasa
FROM registro_llamadas r
LEFT JOIN campania_eos e ON e.id_campania_eo = r.id_campania_eo
LEFT JOIN empresarios c ON c.id_empresario = e.id_empresario
LEFT JOIN paises p ON p.id_pais = c.id_pais
GROUP BY c.id_pais, p.nombre
"""

CALL_HISTORY_EXPORT_SQL = f"""
SELECT c.id_llamada, c.inicio, date_trunc('month', c.inicio)::DATE AS mes,
       {_SECS.format(end='c.fin', start='c.inicio')} AS segundos, c.resultado, u.nombre AS agente,
       o.id_campania, o.id_empresario, p.nombre AS pais, z.nombre_centro AS centro
FROM registro_llamadas c
LEFT JOIN usuarios u ON u.id_usuario = c.id_usuario
LEFT JOIN campania_eos o ON o.id_campania_eo = c.id_campania_eo
LEFT JOIN empresarios e ON e.id_empresario = o.id_empresario
LEFT JOIN paises p ON p.id_pais = e.id_pais
LEFT JOIN centros z ON z.id_centro = e.id_centro_alta
"""
