"""Neighborhood cards read from directory pages."""

from __future__ import annotations

from toponorm.functions.html_cards import read_cards


# The pages below are made up for the test, including malformed and cut-short markup.


def test_hand_written_pages():
    assert read_cards('<div class="x card-header"><a><strong> Centro </strong></a><strong>no</strong></div>') == ["Centro"]
    assert read_cards("<div class='card-header'><div>i</div><strong>S&atilde;o <i>Bento</i></strong></div>") == ["São Bento"]
    assert read_cards('<div class="card-header-alt"><strong>no</strong></div>') == []
    assert read_cards('<DIV CLASS="card-header"><STRONG>Alto &#234;</STRONG></DIV>') == ["Alto ê"]


def test_cards_without_name_and_order():
    page = ('<div class="card-header"><b>Sem nome</b></div>'
            '<div class="card card-header bg-light"><a><strong>\n  Vila  Nova \n</strong></a><strong>x</strong></div>'
            '<div class="card-header"><strong>Centro</strong></div><div class="card-header"><strong>Centro</strong></div>')
    assert read_cards(page) == [None, "Vila  Nova", "Centro", "Centro"]


def test_script_and_comments_are_not_markup():
    page = ('<script>var t = \'<div class="card-header"><strong>x</strong></div>\';</script>'
            '<!-- <div class="card-header"><strong>y</strong></div> -->'
            '<div class="card-header"><strong>Real</strong></div>')
    assert read_cards(page) == ["Real"]


def test_page_cut_short_keeps_complete_cards():
    page = '<div class="card-header"><strong>A</strong></div><div class="card-header"><strong>B'
    assert read_cards(page) == ["A"]


def test_nested_divs_inside_card():
    page = '<div class="card-header"><div><div>i</div></div><strong>Z</strong></div><div>after</div>'
    assert read_cards(page) == ["Z"]


def test_null_page():
    assert read_cards(None) is None
