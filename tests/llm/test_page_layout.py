"""Page text: spanning cells, visibility, and pages made to take long or grow."""

import time

import pytest

from contactflow.llm.html_text import page_texts, visible_text


def test_spanning_cells_keep_columns_aligned():
    page = ("<table><caption>Fruit and where it grows</caption><tr><th>Name<th colspan=2>Place<th>Kilos"
            "<tr><td rowspan=2>Apple<td>North<td>Hill<td>3<tr><td>South<td>Dale<td>4<tr><td>Pear<td>East<td>Wood<td>5</table>")
    assert visible_text(page).split("\n") == [
        "Fruit and where it grows",
        "Name   Place        Kilos",
        "Apple  North  Hill  3",
        "       South  Dale  4",
        "Pear   East   Wood  5"]


def test_long_line_runs_over_its_column():
    long = "word " * 40 + "end"
    assert visible_text(f"<table><tr><td>{long}<td>x<tr><td>ab<td>y</table>").split("\n") == [f"{long}  x", "ab  y"]


@pytest.mark.parametrize("page, text", [
    ('<p style="visibility:hidden">no <b style="visibility: visible">yes</b> no</p>', "yes"),
    ('<div style="display:none">no <b style="visibility:visible">no</b></div>yes', "yes"),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>TEX</annotation></math>", "x=2"),
    ("<svg><title>no</title><desc>no</desc><text>label</text></svg>", "label"),
    ("<table><tr><td colspan=x rowspan=0>a<td colspan=-1>b</table>", "a  b"),
])
def test_what_is_shown(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("page", [
    "<b><table><tr><td>" + "<i>" * 20000 + "x" + "</b>" * 20000,
    "<table><tr><td>" + "w" * 24000 + "<td>x" + "<tr><td>a<td>b" * 2000 + "</table>",
    "<table><tr>" + "<td>x" * 5000 + "<td>" + "y<br>" * 5000 + "</table>",
    "<table>" + "<tr><td colspan=1000 rowspan=60000>x<td>y" * 3000,
    "<table><tr><td>a<td>" * 4000 + "x",
], ids=["end tags held back", "one long cell", "many columns and lines", "wide spans", "nested tables"])
def test_text_and_time_stay_in_proportion(page):
    start = time.process_time()
    text = visible_text(page)
    assert len(text) < 10 * len(page) and time.process_time() - start < 5
    assert text.replace(" ", "").replace("\n", "").count("x") == page.replace("colspan", "").count("x")


def test_tables_without_rows_and_with_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "b", "c")], "page_id long, html string, id string, text string")
    assert page_texts(pages).collect() == [(1, "a")]
    assert page_texts(pages.limit(0)).collect() == []
