"""Loads that skip known files: the same tables as one load, stops halfway, two loads at once."""

import pytest

from contactflow.plans import campaign_load as cl
from contactflow.plans import incremental_load as il
from contactflow.sources.tables import TableSet


def _rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


@pytest.fixture()
def store(spark, sf0001, workdir):
    t = TableSet(spark, sf0001)
    il.start_store(spark, workdir, t.empresarios, t.campania_eos, t.detalle_contactos, t.campanias_paises)
    return t, workdir


def test_file_taken_back_leaves_no_trace(spark, store):
    t, root = store
    files = t.carga_campania
    loaded = il.load_new_files(spark, root, files, t.paises, t.centros)
    name = cl.accepted_lines(files).groupBy("archivo").count().orderBy("count", "archivo").first().archivo
    after = il.undo_file(spark, root, name, files, t.paises, t.centros)
    others = files.filter(files.archivo != name)
    assert _rows(after["empresarios"]) == _rows(cl.load_contacts(others, t.paises, t.centros, t.empresarios))
    assert _rows(after["campanias_paises"]) == _rows(cl.campaign_countries(others, t.paises, t.campanias_paises))
    gone = loaded[il.ENROLLED].join(files.filter(files.archivo == name), "archivo", "left_semi").select("id_campania_eo")
    for table in ("campania_eos", "detalle_contactos"):
        assert _rows(after[table]) == _rows(loaded[table].join(gone, "id_campania_eo", "left_anti"))
    assert il.undo_file(spark, root, name, files, t.paises, t.centros) == after
