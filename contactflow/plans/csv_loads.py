"""Loads that start from the bytes of CSV files: campaign files and email corrections.

The files are parsed into the same lines that the other loads take, so all rules for
validating, cleaning and merging are theirs. Files apply in order of upload time,
then id; a record with more fields than its header is rejected first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions.cleaning import null_if_in
from contactflow.plans import campaign_load as cl
from contactflow.plans import email_sync as es
from contactflow.sources.csv_content import parse_csv_files

TOO_MANY = "too_many_fields"


def campaign_records(files: DataFrame) -> DataFrame:
    """Records of campaign files as campaign lines; ``archivo`` is the file's id, and
    ``atributos`` holds the cells of its free-form columns."""
    own = files.select(F.col("id_archivo").alias("archivo"), "id_campania", "subido_en", "contenido")
    records = parse_csv_files(own, cl.RAW_CONTACT, fixed=len(cl.RAW_CONTACT))
    return records.withColumns({c: null_if_in(c) for c in cl.RAW_CONTACT})


def new_details(lines: DataFrame, enrolments: DataFrame) -> DataFrame:
    """A row for each attribute of each kept line and each new enrolment of its key from its file."""
    linked = (cl.kept_lines(lines).select("archivo", "id_empresario", "atributos")
              .join(enrolments.select("archivo", "id_empresario", "id_campania_eo"), ["archivo", "id_empresario"]))
    return linked.select("id_campania_eo", F.explode("atributos").alias("a")).select(
        F.col("a.nombre").alias("nombre_detalle"), null_if_in(F.col("a.valor")).alias("valor_detalle"), "id_campania_eo")


def load_campaign_records(records: DataFrame, paises: DataFrame, centros: DataFrame, empresarios: DataFrame,
                          campania_eos: DataFrame, campanias_paises: DataFrame) -> cl.CampaignLoad:
    """All outputs of loading the files of ``records``, which should be a stored table: it is read several times."""
    lines = records.filter(~F.col("sobran"))
    enrolments = cl.new_enrolments(lines, campania_eos)
    over = records.filter("sobran").select("archivo", "fila", F.lit(TOO_MANY).alias("reason"))
    return cl.CampaignLoad(
        contacts=cl.load_contacts(lines, paises, centros, empresarios),
        enrolments=enrolments.select("id_campania_eo", "id_empresario", "id_campania"),
        details=new_details(lines, enrolments),
        countries=cl.campaign_countries(lines, paises, campanias_paises),
        rejects=cl.load_rejects(lines).unionByName(over))


def correction_records(files: DataFrame) -> DataFrame:
    """Records of email-correction files; ``archivo`` orders the files by upload time and id."""
    records = parse_csv_files(files.select("subido_en", "id_archivo", "contenido"), ("id_usuario", "correo"))
    return records.select(F.struct("subido_en", "id_archivo").alias("archivo"), "fila", "sobran",
                          *[null_if_in(c).alias(c) for c in ("id_usuario", "correo")])


def sync_email_records(usuarios: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The users table after the corrections, and the rejected corrections with their reason."""
    lines = records.filter(~F.col("sobran")).drop("sobran")
    over = records.filter("sobran").select("archivo", "fila", F.lit(TOO_MANY).alias("reason"))
    rejects = es.sync_email_rejects(lines).unionByName(over)
    return es.sync_emails(usuarios, lines), rejects.select("archivo.*", "fila", "reason")
