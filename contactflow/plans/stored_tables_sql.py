"""Reference SQL (DuckDB dialect) for the reports over the stored tables."""

CAMPAIGN_ENROLMENT_SUMMARY_SQL = """
SELECT e.id_campania, count(*) AS inscripciones, count(DISTINCT e.id_empresario) AS contactos,
       count(DISTINCT CASE WHEN c.id_empresario IS NOT NULL THEN e.id_empresario END) AS conocidos,
       count(DISTINCT c.id_pais) AS paises
FROM campania_eos e LEFT JOIN empresarios c ON c.id_empresario = e.id_empresario
GROUP BY e.id_campania
"""

CAMPAIGN_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT id_empresario, id_campania FROM campania_eos)
SELECT a.id_campania AS campania_a, b.id_campania AS campania_b, count(*) AS compartidos
FROM m a JOIN m b ON a.id_empresario = b.id_empresario AND a.id_campania < b.id_campania
GROUP BY ALL
"""

CONTACTS_NEVER_ENROLLED_SQL = """
SELECT id_empresario, id_pais, id_centro_alta FROM empresarios
WHERE id_empresario NOT IN (SELECT id_empresario FROM campania_eos)
"""

CONTACT_LAST_CAMPAIGN_SQL = """
SELECT id_empresario, arg_max(id_campania, id_campania_eo) AS ultima_campania,
       max(id_campania_eo) AS ultimo_id, count(DISTINCT id_campania) AS campanias
FROM campania_eos GROUP BY id_empresario
"""

EMAIL_DOMAIN_SUMMARY_SQL = """
SELECT dominio, count(*) AS contactos FROM (
  SELECT lower(regexp_replace(regexp_replace(split_part(mail, '@', -1), '^\\s+', ''), '\\s+$', '')) AS dominio
  FROM empresarios WHERE contains(mail, '@'))
WHERE dominio <> '' GROUP BY dominio
"""

SIGNUPS_PER_CENTRE_MONTH_SQL = """
SELECT id_centro_alta, date_trunc('month', fecha_alta)::DATE AS mes, count(*) AS altas
FROM empresarios WHERE fecha_alta IS NOT NULL GROUP BY ALL
"""

TOP_CENTRES_PER_COUNTRY_SQL = """
WITH c AS (
  SELECT id_pais, id_centro_alta, count(*) AS contactos FROM empresarios
  WHERE id_pais IS NOT NULL AND id_centro_alta IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id_pais ORDER BY contactos DESC, id_centro_alta) AS rango FROM c)
SELECT r.id_pais, r.rango::INTEGER AS rango, r.id_centro_alta, x.nombre_centro, r.contactos
FROM r LEFT JOIN centros x ON x.id_centro = r.id_centro_alta WHERE rango <= 3
"""

DISCOUNT_BY_COUNTRY_SQL = """
SELECT id_pais, count(*) AS contactos, count(descuento) AS con_descuento,
       avg(descuento)::DOUBLE AS promedio, max(descuento) AS maximo
FROM empresarios GROUP BY id_pais
"""

ENROLMENT_ATTRIBUTES_WIDE_SQL = """
SELECT id_campania_eo,
       min(valor_detalle) FILTER (WHERE nombre_detalle = 'nivel') AS nivel,
       min(valor_detalle) FILTER (WHERE nombre_detalle = 'puntos') AS puntos,
       min(valor_detalle) FILTER (WHERE nombre_detalle = 'segmento') AS segmento,
       min(valor_detalle) FILTER (WHERE nombre_detalle = 'canal') AS canal,
       min(valor_detalle) FILTER (WHERE nombre_detalle = 'comentario') AS comentario,
       ((count(DISTINCT valor_detalle) FILTER (WHERE nombre_detalle = 'nivel') >= 2)::INT
        + (count(DISTINCT valor_detalle) FILTER (WHERE nombre_detalle = 'puntos') >= 2)::INT
        + (count(DISTINCT valor_detalle) FILTER (WHERE nombre_detalle = 'segmento') >= 2)::INT
        + (count(DISTINCT valor_detalle) FILTER (WHERE nombre_detalle = 'canal') >= 2)::INT
        + (count(DISTINCT valor_detalle) FILTER (WHERE nombre_detalle = 'comentario') >= 2)::INT
       )::INTEGER AS conflictos
FROM detalle_contactos GROUP BY id_campania_eo
"""

ATTRIBUTE_PROFILE_SQL = """
SELECT nombre_detalle, count(*) AS filas, count(*) FILTER (WHERE valor_detalle IS NULL) AS nulos,
       count(DISTINCT valor_detalle) AS distintos, count(DISTINCT id_campania_eo) AS inscripciones
FROM detalle_contactos GROUP BY nombre_detalle
"""

ORPHAN_ENROLMENTS_SQL = """
SELECT id_campania_eo, id_empresario, id_campania FROM campania_eos
WHERE id_empresario NOT IN (SELECT id_empresario FROM empresarios)
"""

ORPHAN_DETAILS_SQL = """
SELECT id_campania_eo, count(*) AS filas, count(DISTINCT nombre_detalle) AS atributos
FROM detalle_contactos WHERE id_campania_eo NOT IN (SELECT id_campania_eo FROM campania_eos)
GROUP BY id_campania_eo
"""

DUPLICATE_ENROLMENTS_SQL = """
SELECT id_empresario, id_campania, count(*) AS inscripciones, min(id_campania_eo) AS primer_id,
       max(id_campania_eo) AS ultimo_id
FROM campania_eos GROUP BY ALL HAVING count(*) >= 2
"""

MERGE_DUPLICATE_ENROLMENTS_SQL = """
SELECT id_campania_eo, min(id_campania_eo) OVER (PARTITION BY id_empresario, id_campania) AS id_conservado
FROM campania_eos
QUALIFY count(*) OVER (PARTITION BY id_empresario, id_campania) >= 2
"""

DEDUPE_DETAIL_ROWS_SQL = """
SELECT DISTINCT nombre_detalle, valor_detalle, id_campania_eo FROM detalle_contactos
"""

CAMPAIGN_COUNTRY_COVERAGE_SQL = """
WITH cc AS (
  SELECT e.id_campania, c.id_pais, count(DISTINCT e.id_empresario) AS contactos
  FROM campania_eos e JOIN empresarios c ON c.id_empresario = e.id_empresario
  WHERE c.id_pais IS NOT NULL GROUP BY ALL),
reg AS (SELECT DISTINCT id_campania, id_pais FROM campanias_paises)
SELECT id_campania, id_pais, 'sin_registro' AS estado, contactos FROM cc
WHERE (id_campania, id_pais) NOT IN (SELECT (id_campania, id_pais) FROM reg)
UNION ALL
SELECT id_campania, id_pais, 'sin_contactos', 0::BIGINT FROM reg
WHERE (id_campania, id_pais) NOT IN (SELECT (id_campania, id_pais) FROM cc)
"""

CAMPAIGN_CONTACT_SHEET_SQL = """
WITH e AS (SELECT * FROM campania_eos WHERE id_campania = 68),
a AS (
  SELECT id_campania_eo,
         min(valor_detalle) FILTER (WHERE nombre_detalle = 'nivel') AS nivel,
         min(valor_detalle) FILTER (WHERE nombre_detalle = 'puntos') AS puntos,
         min(valor_detalle) FILTER (WHERE nombre_detalle = 'segmento') AS segmento,
         min(valor_detalle) FILTER (WHERE nombre_detalle = 'canal') AS canal,
         min(valor_detalle) FILTER (WHERE nombre_detalle = 'comentario') AS comentario
  FROM detalle_contactos GROUP BY id_campania_eo)
SELECT e.id_campania_eo, e.id_empresario, c.nombre, c.mail, c.telefono, c.celular, p.nombre AS pais,
       a.nivel, a.puntos, a.segmento, a.canal, a.comentario
FROM e LEFT JOIN empresarios c ON c.id_empresario = e.id_empresario
LEFT JOIN paises p ON p.id_pais = c.id_pais
LEFT JOIN a ON a.id_campania_eo = e.id_campania_eo
"""

REPOINTED_DETAIL_ROWS_SQL = """
WITH m AS (
  SELECT id_campania_eo, min(id_campania_eo) OVER (PARTITION BY id_empresario, id_campania) AS id_conservado
  FROM campania_eos)
SELECT DISTINCT d.nombre_detalle, d.valor_detalle, coalesce(m.id_conservado, d.id_campania_eo) AS id_campania_eo
FROM detalle_contactos d LEFT JOIN m ON m.id_campania_eo = d.id_campania_eo
"""

REPOINTED_CALLS_SQL = """
WITH m AS (
  SELECT id_campania_eo, min(id_campania_eo) OVER (PARTITION BY id_empresario, id_campania) AS id_conservado
  FROM campania_eos)
SELECT r.id_llamada, r.id_usuario, coalesce(m.id_conservado, r.id_campania_eo) AS id_campania_eo, r.inicio,
       r.fin, r.en_llamada, r.resultado
FROM registro_llamadas r LEFT JOIN m ON m.id_campania_eo = r.id_campania_eo
"""
