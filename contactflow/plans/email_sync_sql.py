"""Reference SQL (DuckDB dialect) for the email-sync jobs."""

_VALID_KEY = ("(regexp_matches(trim(id_usuario), '^[0-9]+(\\.[0-9]+)?$') "
              "AND NOT regexp_matches(trim(id_usuario), '\\.[0-9]*[1-9]'))")

_LAST = f"""
last AS (
  SELECT TRY_CAST(regexp_extract(trim(id_usuario), '^([0-9]+)', 1) AS BIGINT) AS id_usuario,
         correo, archivo, fila
  FROM correcciones_correo
  WHERE coalesce({_VALID_KEY}, false) AND correo IS NOT NULL AND correo <> ''
  QUALIFY row_number() OVER (
    PARTITION BY TRY_CAST(regexp_extract(trim(id_usuario), '^([0-9]+)', 1) AS BIGINT)
    ORDER BY archivo DESC, fila DESC) = 1)"""

SYNC_EMAILS_SQL = f"""
WITH {_LAST}
SELECT u.id_usuario, CASE WHEN l.id_usuario IS NOT NULL THEN l.correo ELSE u.correo END AS correo,
       u.nombre, u.rol, u.alta
FROM usuarios u LEFT JOIN last l ON l.id_usuario = u.id_usuario
"""

SYNC_EMAILS_REJECTS_SQL = f"""
SELECT archivo, fila,
       CASE WHEN NOT coalesce({_VALID_KEY}, false) THEN 'bad_key' ELSE 'null_value' END AS reason
FROM correcciones_correo
WHERE NOT coalesce({_VALID_KEY}, false) OR correo IS NULL OR correo = ''
"""

USER_EMAIL_CHANGES_SQL = f"""
WITH {_LAST}
SELECT u.id_usuario, u.correo AS antes, l.correo AS despues, l.archivo, l.fila
FROM usuarios u JOIN last l ON l.id_usuario = u.id_usuario
WHERE u.correo IS DISTINCT FROM l.correo
"""

SHARED_USER_EMAILS_SQL = """
SELECT correo, list_sort(list_distinct(list(id_usuario))) AS usuarios, count(DISTINCT id_usuario) AS n
FROM (SELECT lower(regexp_replace(regexp_replace(correo, '^\\s+', ''), '\\s+$', '')) AS correo, id_usuario
      FROM usuarios)
WHERE correo IS NOT NULL AND correo <> ''
GROUP BY correo HAVING count(DISTINCT id_usuario) >= 2
"""
