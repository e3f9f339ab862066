"""Boilerplate lines go, lines of copies and clean lines stay."""

from __future__ import annotations

import random

import numpy as np

from toponorm.llm.templates import Leaf, drop_boilerplate_lines

from .conftest import prose


def test_templates_generalise():
    leaf = Leaf(8)
    lines = np.array([[1, 2, 3, 4, 5, 6, 7, 8], [1, 2, 3, 9, 5, 6, 7, 8], [1, 2, 3, 9, 5, 9, 9, 8], [1, 2, 3, 4, 5, 6, 7, 7]], np.uint16)
    assert [leaf.join(line, 5) for line in lines] == [0, 0, 1, 2]
    assert leaf.templates[0].tolist() == [1, 2, 3, 0, 5, 6, 7, 8] and leaf.support == [10, 5, 5]
    numbers = Leaf(3)
    assert numbers.join(np.zeros(3, np.uint16), 9) == 0 and not numbers.recurs(0)


def test_keeps_sentences_and_numbers_that_only_look_alike(spark, documents):
    verbs = ["want", "need", "own", "fear", "owe", "sell", "hide", "mind"]
    rows = []
    for i, verb in enumerate(verbs):
        body = [prose(i * 10 + k, 12).replace("\n", " ") for k in range(3)]
        rows.append((i, "\n".join([*body, f"I do not {verb} anything", f"{i} {i * 7} {i + 100}", "Printed by the society of owls"]), "s"))
    assert [r.dropped for r in drop_boilerplate_lines(documents(rows)).collect()] == [[5]] * len(rows)


def test_drops_what_recurs_in_different_documents(spark, documents):
    rng = random.Random(4)
    rows, want = [], {}
    for i in range(60):
        body = [prose(i * 10 + k, 12).replace("\n", " ") for k in range(4)]
        lines, gone = list(body), []
        if i % 2:
            lines.insert(2, f"Page {i} of {i + 40}")
        if i % 3 == 0:
            lines.insert(0, "All rights reserved by the invented society of " + rng.choice(["owls", "newts", "bees"]))
        gone = [at for at, line in enumerate(lines) if line not in body]
        rows.append((i, "\n".join(lines), "s"))
        want[i] = ("\n".join(body), gone)
    copied = "\n".join(prose(5000 + k, 15).replace("\n", " ") for k in range(5))
    for i in range(100, 120):
        # Near copies: one word differs.
        rows.append((i, copied + f" tail{'abcdefghijklmnopqrst'[i - 100]}", "s"))
        want[i] = (rows[-1][1], [])
    rows += [(200, None, "s"), (201, "", "s"), (202, "\n\n \n", "s"), (203, "Page 7 of 9", None)]
    want |= {200: (None, []), 201: ("", []), 202: ("\n\n \n", []), 203: ("", [0])}
    df = documents(rows).selectExpr("*", "1 as line", "2 as kept", "3 as dropped")
    got = drop_boilerplate_lines(df).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.kept, r.dropped) == want[r.row.doc_id], r.row.doc_id
    assert drop_boilerplate_lines(documents([])).count() == 0


def test_drops_lines_that_stand_often_in_each_document(spark, documents):
    bodies = [[prose(i * 10 + k, 12).replace("\n", " ") for k in range(4)] for i in range(8)]
    rows = [(i, "\nAdvertisement\n".join(body), "s") for i, body in enumerate(bodies)]
    # Many copies of one more document that has the line too.
    rows += [(100 + i, "\n".join([*(prose(7000 + k, 15).replace("\n", " ") for k in range(4)), "Advertisement"]), "s")
             for i in range(30)]
    got = {r.row.doc_id: r.dropped for r in drop_boilerplate_lines(documents(rows)).collect()}
    assert got == {i: [1, 3, 5] for i in range(8)} | {100 + i: [4] for i in range(30)}


def test_drops_shared_lines_that_make_up_most_of_the_text(spark, documents):
    footer = [prose(9060 + k, 15).replace("\n", " ") for k in range(6)]
    rows = [(i, "\n".join([*(prose(i * 10 + k, 15).replace("\n", " ") for k in range(4)), *footer]), "s") for i in range(12)]
    got = drop_boilerplate_lines(documents(rows)).collect()
    assert [r.dropped for r in got] == [[4, 5, 6, 7, 8, 9]] * 12
