"""Reference SQL (DuckDB dialect) for the campaign-load jobs.

Each constant states in plain SQL what one job returns, over views named
after the application tables. The test suite runs them in DuckDB and
compares the rows with the Spark jobs.
"""

# A cell is missing when null or exactly one of the pandas missing-value tokens.
_TOKENS = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', "
           "'<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def _whole(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '^[+-]?[0-9]+(\\.0+)?$'), false)"


def _long(x: str) -> str:
    return f"(CASE WHEN {_whole(x)} THEN TRY_CAST(regexp_extract({x}, '^([+-]?[0-9]+)', 1) AS BIGINT) END)"


def _date(x: str) -> str:
    return (f"coalesce("
            f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN try_strptime({x}, '%Y-%m-%d') END, "
            f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END, "
            f"CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN try_strptime({x}, '%m/%d/%Y') END)::TIMESTAMP")


_BAD_DISCOUNT = f"(NOT {_missing('descuento')} AND NOT {_whole('descuento')})"

_KEPT = f"""
bad AS (SELECT DISTINCT archivo FROM carga_campania WHERE {_BAD_DISCOUNT}),
kept AS (SELECT * FROM carga_campania
         WHERE archivo NOT IN (SELECT archivo FROM bad)
           AND id_empresario IS NOT NULL AND id_empresario <> '')"""


def _clean(src: str, extra: str) -> str:
    return f"""
cleaned AS (
  SELECT {extra}
         l.id_empresario,
         CASE WHEN {_missing('l.nombre')} THEN '' ELSE replace(l.nombre, ',', '') END AS nombre,
         CASE WHEN {_missing('l.mail')} THEN '' ELSE l.mail END AS mail,
         CASE WHEN {_missing('l.telefono')} THEN '' ELSE l.telefono END AS telefono,
         CASE WHEN {_missing('l.celular')} THEN '' ELSE l.celular END AS celular,
         (SELECT min(p.id_pais) FROM paises p WHERE p.nombre = l.pais) AS id_pais,
         {_long('l.descuento')} AS descuento,
         {_date('l.fecha_alta')} AS fecha_alta,
         CASE WHEN l.sexo IN ('Masculino', 'Femenino', 'Default') THEN l.sexo ELSE 'Default' END AS sexo,
         l.centro_alta AS centro_alta
  FROM {src} l),
resolved AS (
  SELECT c.* EXCLUDE (centro_alta),
         (SELECT min(x.id_centro) FROM centros x
           WHERE x.id_pais = c.id_pais AND x.nombre_centro = c.centro_alta) AS id_centro_alta
  FROM cleaned c)"""


CLEAN_CONTACT_FIELDS_SQL = f"""
WITH src AS (
  SELECT * REPLACE (CASE WHEN {_missing('id_empresario')} THEN NULL ELSE id_empresario END AS id_empresario)
  FROM carga_campania),
{_clean('src', 'l.archivo, l.fila,')}
SELECT archivo, fila, id_empresario, nombre, mail, telefono, celular, id_pais, descuento,
       fecha_alta, sexo, id_centro_alta FROM resolved
"""

PREPARE_CONTACTS_SQL = f"""
WITH firsts AS (
  SELECT * FROM carga_campania
  WHERE id_empresario IS NOT NULL AND id_empresario <> ''
  QUALIFY row_number() OVER (PARTITION BY archivo, id_empresario ORDER BY fila) = 1),
{_clean('firsts', 'l.archivo,')}
SELECT archivo, id_empresario, nombre, mail, telefono, celular, id_pais, descuento,
       fecha_alta, sexo, id_centro_alta FROM resolved
"""

LOAD_CAMPAIGN_FILES_SQL = f"""
WITH {_KEPT},
winner AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY id_empresario
                             ORDER BY subido_en DESC, archivo DESC, fila ASC) = 1),
{_clean('winner', '')}
SELECT id_empresario, nombre, mail, telefono, celular, id_pais, descuento, fecha_alta, sexo,
       id_centro_alta FROM resolved
UNION ALL
SELECT id_empresario, nombre, mail, telefono, celular, id_pais, descuento, fecha_alta::TIMESTAMP,
       sexo, id_centro_alta
FROM empresarios WHERE id_empresario NOT IN (SELECT id_empresario FROM winner)
"""

LOAD_CAMPAIGN_ENROLMENTS_SQL = f"""
WITH {_KEPT}
SELECT (SELECT coalesce(max(id_campania_eo), 0) FROM campania_eos)
         + row_number() OVER (ORDER BY subido_en, archivo, fila) AS id_campania_eo,
       id_empresario, id_campania
FROM kept
"""

LOAD_CAMPAIGN_DETAILS_SQL = f"""
WITH {_KEPT},
ids AS (
  SELECT archivo, id_empresario,
         (SELECT coalesce(max(id_campania_eo), 0) FROM campania_eos)
           + row_number() OVER (ORDER BY subido_en, archivo, fila) AS id_campania_eo
  FROM kept),
attrs AS (
  SELECT archivo, id_empresario, 'nivel' AS nombre_detalle, nivel AS valor_detalle FROM kept
  UNION ALL SELECT archivo, id_empresario, 'puntos', puntos FROM kept
  UNION ALL SELECT archivo, id_empresario, 'segmento', segmento FROM kept
  UNION ALL SELECT archivo, id_empresario, 'canal', canal FROM kept
  UNION ALL SELECT archivo, id_empresario, 'comentario', comentario FROM kept)
SELECT a.nombre_detalle, a.valor_detalle, i.id_campania_eo
FROM attrs a JOIN ids i ON a.archivo = i.archivo AND a.id_empresario = i.id_empresario
"""

LOAD_CAMPAIGN_COUNTRIES_SQL = f"""
WITH {_KEPT}
SELECT id_pais, id_campania FROM campanias_paises
UNION
SELECT p.id_pais, k.id_campania FROM kept k JOIN paises p ON p.nombre = k.pais
"""

LOAD_CAMPAIGN_REJECTS_SQL = f"""
WITH bad AS (SELECT DISTINCT archivo FROM carga_campania WHERE {_BAD_DISCOUNT})
SELECT archivo, fila,
       CASE WHEN archivo IN (SELECT archivo FROM bad) THEN 'bad_discount' ELSE 'no_key' END AS reason
FROM carga_campania
WHERE archivo IN (SELECT archivo FROM bad) OR id_empresario IS NULL OR id_empresario = ''
"""

LOAD_CAMPAIGN_FIRST_ONLY_SQL = f"""
WITH {_KEPT},
firsts AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY archivo, id_empresario ORDER BY fila) = 1),
ids AS (
  SELECT *, (SELECT coalesce(max(id_campania_eo), 0) FROM campania_eos)
              + row_number() OVER (ORDER BY subido_en, archivo, fila) AS id_campania_eo
  FROM firsts)
SELECT id_campania_eo, id_campania, id_empresario, 'nivel' AS nombre_detalle, nivel AS valor_detalle FROM ids
UNION ALL SELECT id_campania_eo, id_campania, id_empresario, 'puntos', puntos FROM ids
UNION ALL SELECT id_campania_eo, id_campania, id_empresario, 'segmento', segmento FROM ids
UNION ALL SELECT id_campania_eo, id_campania, id_empresario, 'canal', canal FROM ids
UNION ALL SELECT id_campania_eo, id_campania, id_empresario, 'comentario', comentario FROM ids
"""

LOAD_CAMPAIGN_FIRST_ONLY_ENROLMENTS_SQL = f"""
WITH {_KEPT},
firsts AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY archivo, id_empresario ORDER BY fila) = 1)
SELECT (SELECT coalesce(max(id_campania_eo), 0) FROM campania_eos)
         + row_number() OVER (ORDER BY subido_en, archivo, fila) AS id_campania_eo,
       id_empresario, id_campania
FROM firsts
"""

UNPIVOT_CAMPAIGN_ATTRIBUTES_SQL = """
SELECT archivo, fila, id_empresario, 'nivel' AS nombre_detalle, nivel AS valor_detalle FROM carga_campania
UNION ALL SELECT archivo, fila, id_empresario, 'puntos', puntos FROM carga_campania
UNION ALL SELECT archivo, fila, id_empresario, 'segmento', segmento FROM carga_campania
UNION ALL SELECT archivo, fila, id_empresario, 'canal', canal FROM carga_campania
UNION ALL SELECT archivo, fila, id_empresario, 'comentario', comentario FROM carga_campania
"""

CAMPAIGN_FILE_RECONCILIATION_SQL = f"""
WITH bad AS (SELECT DISTINCT archivo FROM carga_campania WHERE {_BAD_DISCOUNT}),
per_key AS (
  SELECT archivo, id_empresario, count(*) AS k FROM carga_campania
  WHERE archivo NOT IN (SELECT archivo FROM bad) AND id_empresario IS NOT NULL AND id_empresario <> ''
  GROUP BY ALL),
per_file AS (
  SELECT archivo, sum(k) AS conservadas, count(*) AS claves,
         count(*) FILTER (WHERE id_empresario NOT IN (SELECT id_empresario FROM empresarios)) AS nuevas,
         5 * sum(k * k) AS detalles
  FROM per_key GROUP BY archivo)
SELECT f.archivo, f.archivo NOT IN (SELECT archivo FROM bad) AS aceptado, f.lineas,
       coalesce(p.conservadas, 0)::BIGINT AS conservadas, coalesce(p.claves, 0)::BIGINT AS claves,
       coalesce(p.nuevas, 0)::BIGINT AS nuevas, coalesce(p.detalles, 0)::BIGINT AS detalles
FROM (SELECT archivo, count(*) AS lineas FROM carga_campania GROUP BY archivo) f
LEFT JOIN per_file p USING (archivo)
"""

CONTACT_CHANGES_SQL = f"""
WITH {_KEPT},
winner AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY id_empresario
                             ORDER BY subido_en DESC, archivo DESC, fila ASC) = 1),
{_clean('winner', '')},
pairs AS (
  SELECT o.id_empresario,
         [o.nombre, o.mail, o.telefono, o.celular, o.id_pais::VARCHAR, o.descuento::VARCHAR,
          strftime(o.fecha_alta, '%Y-%m-%d %H:%M:%S'), o.sexo, o.id_centro_alta::VARCHAR] AS a,
         [n.nombre, n.mail, n.telefono, n.celular, n.id_pais::VARCHAR, n.descuento::VARCHAR,
          strftime(n.fecha_alta, '%Y-%m-%d %H:%M:%S'), n.sexo, n.id_centro_alta::VARCHAR] AS b
  FROM empresarios o JOIN resolved n USING (id_empresario)),
cols AS (SELECT * FROM (VALUES (1, 'nombre'), (2, 'mail'), (3, 'telefono'), (4, 'celular'),
         (5, 'id_pais'), (6, 'descuento'), (7, 'fecha_alta'), (8, 'sexo'), (9, 'id_centro_alta')) t(i, columna))
SELECT id_empresario, columna, a[i] AS antes, b[i] AS despues
FROM pairs, cols WHERE a[i] IS DISTINCT FROM b[i]
"""

CONTACT_HISTORY_SQL = f"""
WITH {_KEPT},
firsts AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY archivo, id_empresario ORDER BY fila) = 1),
{_clean('firsts', 'l.archivo, l.subido_en,')},
versions AS (
  SELECT id_empresario, NULL::VARCHAR AS archivo, NULL::TIMESTAMP AS valido_desde, 0 AS seq,
         nombre, mail, telefono, celular, id_pais, descuento, fecha_alta::TIMESTAMP AS fecha_alta,
         sexo, id_centro_alta
  FROM empresarios
  UNION ALL
  SELECT id_empresario, archivo, subido_en::TIMESTAMP, 1, nombre, mail, telefono, celular, id_pais,
         descuento, fecha_alta, sexo, id_centro_alta
  FROM resolved),
marked AS (
  SELECT *, lag(row(nombre, mail, telefono, celular, id_pais, descuento, fecha_alta, sexo, id_centro_alta))
              OVER (PARTITION BY id_empresario ORDER BY seq, valido_desde, archivo) AS prev
  FROM versions),
kept_versions AS (
  SELECT * FROM marked
  WHERE prev IS NULL
     OR prev IS DISTINCT FROM row(nombre, mail, telefono, celular, id_pais, descuento, fecha_alta, sexo,
                                  id_centro_alta))
SELECT id_empresario, archivo, valido_desde,
       lead(valido_desde) OVER (PARTITION BY id_empresario ORDER BY seq, valido_desde, archivo) AS valido_hasta,
       nombre, mail, telefono, celular, id_pais, descuento, fecha_alta, sexo, id_centro_alta
FROM kept_versions
"""

CONTACT_HISTORY_UPKEEP_SQL = f"""
WITH {_KEPT},
firsts AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY archivo, id_empresario ORDER BY fila) = 1),
{_clean('firsts', 'l.archivo, l.subido_en,')},
records AS (
  SELECT id_empresario, NULL::VARCHAR AS archivo, NULL::TIMESTAMP AS subido_en, 0 AS seq,
         row(nombre, mail, telefono, celular, id_pais, descuento, fecha_alta::TIMESTAMP, sexo, id_centro_alta) AS v
  FROM empresarios
  UNION ALL
  SELECT id_empresario, archivo, subido_en::TIMESTAMP, 1,
         row(nombre, mail, telefono, celular, id_pais, descuento, fecha_alta, sexo, id_centro_alta)
  FROM resolved),
compared AS (
  SELECT archivo, seq, row_number() OVER w AS n, v IS NOT DISTINCT FROM lag(v) OVER w AS same
  FROM records WINDOW w AS (PARTITION BY id_empresario ORDER BY seq, subido_en, archivo)),
counts AS (
  SELECT archivo, count(*) AS claves, count(*) FILTER (WHERE n = 1) AS nuevas,
         count(*) FILTER (WHERE n > 1 AND NOT same) AS cambiadas, count(*) FILTER (WHERE n > 1 AND same) AS iguales
  FROM compared WHERE seq = 1 GROUP BY archivo),
files AS (SELECT archivo, min(subido_en) AS subido_en FROM carga_campania GROUP BY archivo)
SELECT archivo, coalesce(claves, 0) AS claves, coalesce(nuevas, 0) AS nuevas, coalesce(cambiadas, 0) AS cambiadas,
       coalesce(iguales, 0) AS iguales,
       ((SELECT count(*) FROM empresarios) + sum(coalesce(nuevas, 0)) OVER (ORDER BY subido_en, archivo))::BIGINT AS vigentes
FROM files LEFT JOIN counts USING (archivo)
"""

FILE_QUALITY_REPORT_SQL = f"""
WITH rep AS (
  SELECT archivo, sum(k - 1) AS clave_repetida FROM (
    SELECT archivo, id_empresario, count(*) AS k FROM carga_campania
    WHERE NOT {_missing('id_empresario')} GROUP BY ALL) GROUP BY archivo)
SELECT c.archivo, min(c.id_campania) AS id_campania, count(*) AS filas,
       count(*) FILTER (WHERE {_missing('c.id_empresario')}) AS sin_clave,
       coalesce(any_value(r.clave_repetida), 0)::BIGINT AS clave_repetida,
       count(*) FILTER (WHERE NOT {_missing('c.pais')}
                          AND c.pais NOT IN (SELECT nombre FROM paises)) AS pais_desconocido,
       count(*) FILTER (WHERE NOT {_missing('c.fecha_alta')} AND {_date('c.fecha_alta')} IS NULL) AS fecha_invalida,
       count(*) FILTER (WHERE NOT {_missing('c.descuento')} AND NOT {_whole('c.descuento')}) AS descuento_invalido,
       count(*) FILTER (WHERE {_missing('c.mail')}) AS sin_mail
FROM carga_campania c LEFT JOIN rep r USING (archivo)
GROUP BY c.archivo
"""

UNKNOWN_CENTRE_NAMES_SQL = """
WITH resolved AS (
  SELECT (SELECT min(p.id_pais) FROM paises p WHERE p.nombre = c.pais) AS id_pais, c.centro_alta
  FROM carga_campania c WHERE c.centro_alta IS NOT NULL AND c.centro_alta <> '')
SELECT r.id_pais, r.centro_alta, count(*) AS filas,
       EXISTS (SELECT 1 FROM centros x WHERE x.nombre_centro = r.centro_alta AND x.id_pais <> r.id_pais)
         AS en_otro_pais
FROM resolved r
WHERE r.id_pais IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM centros x WHERE x.id_pais = r.id_pais AND x.nombre_centro = r.centro_alta)
GROUP BY r.id_pais, r.centro_alta
"""

REPEATED_KEYS_IN_FILES_SQL = """
SELECT archivo, id_empresario, count(*) AS lineas, min(fila) AS primera_fila,
       count(DISTINCT row(nombre, mail, telefono, celular, pais, descuento, fecha_alta, sexo, centro_alta,
                          nivel, puntos, segmento, canal, comentario)) > 1 AS difieren
FROM carga_campania
WHERE id_empresario IS NOT NULL AND id_empresario <> ''
GROUP BY archivo, id_empresario
HAVING count(*) >= 2
"""

# The contacts as a load without the longest accepted file leaves them.
UNDO_CAMPAIGN_FILE_SQL = f"""
WITH carga_campania AS (
  SELECT * FROM main.carga_campania WHERE archivo IS DISTINCT FROM (
    SELECT archivo FROM main.carga_campania GROUP BY archivo
    HAVING NOT bool_or({_BAD_DISCOUNT}) ORDER BY count(*) DESC, archivo LIMIT 1))
SELECT * FROM ({LOAD_CAMPAIGN_FILES_SQL})
"""

RESENT_CAMPAIGN_FILES_SQL = """
WITH lines AS (
  SELECT archivo, subido_en, fila, {'campaign': id_campania, 'line': fila, 'contact': [id_empresario, nombre, mail, telefono, celular,
    pais, descuento, fecha_alta, sexo, centro_alta], 'attributes': [nivel, puntos, segmento, canal, comentario]} AS content
  FROM carga_campania),
files AS (SELECT archivo, min(subido_en) AS subido_en, count(*) AS lineas, list_sort(list(DISTINCT content)) AS content
          FROM lines GROUP BY archivo),
firsts AS (SELECT archivo, first_value(archivo) OVER (PARTITION BY content ORDER BY subido_en, archivo) AS original, lineas FROM files)
SELECT archivo, original, lineas FROM firsts WHERE archivo <> original
"""

CALL_CONTACT_AS_OF_SQL = f"""
SELECT c.id_llamada, c.inicio, c.resultado, e.id_empresario, h.archivo, h.nombre, h.mail, h.telefono, h.celular, h.id_pais,
       h.descuento, h.fecha_alta, h.sexo, h.id_centro_alta
FROM registro_llamadas c
LEFT JOIN campania_eos e ON e.id_campania_eo = c.id_campania_eo
LEFT JOIN ({CONTACT_HISTORY_SQL}) h ON h.id_empresario = e.id_empresario
  AND (h.valido_desde IS NULL OR h.valido_desde <= c.inicio) AND (h.valido_hasta IS NULL OR h.valido_hasta > c.inicio)
"""
