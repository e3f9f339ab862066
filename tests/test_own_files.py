"""The job on a user's own export, dictionaries and encoder (all made up for the test)."""

from __future__ import annotations

import json
import os

from toponorm.functions.trigram import trigram_vector_py
from toponorm.plans.own_files import normalize_own_files


def test_unknown_columns_and_given_dictionaries(spark, scratch):
    rows = [{"id": 7, "cidade": "Belo Horizonte", "bairro": "centro", "extra": {"a": [1, 2]}, "note": ""},
            {"id": 1, "cidade": "Betim", "bairro": None, "extra": None, "note": "test listing"},
            {"id": None, "cidade": "BETIM ", "bairro": "", "extra": None, "note": "x", "status": 1},
            {"id": 9, "cidade": "", "bairro": "Centro", "extra": None, "note": "no city"}]
    contents = {"export": rows, "cities": {"betim": "Betim (MG)", "belo horizonte": "Belo Horizonte (MG)"},
                "hoods": {"Savassi": "x", "Centro": "y"}}
    paths = {name: os.path.join(scratch, f"{name}.json") for name in contents}
    for name, value in contents.items():
        with open(paths[name], "w", encoding="utf-8") as handle:
            json.dump(value, handle)
    done = normalize_own_files(spark, paths["export"], paths["cities"], paths["hoods"], trigram_vector_py,
                               os.path.join(scratch, "out"))
    first, second = done.orderBy("position").collect()
    assert done.columns[0] == "position"
    assert (first.position, first.cidade_estimada, first.bairro_estimado) == (0, "Belo Horizonte (MG)", "Centro")
    assert first.extra.a == [1, 2] and first.note is None
    assert (second.position, second.cidade_estimada, second.bairro_estimado, second.status) == (2, "Betim (MG)", None, "Ativo")
    sheet = spark.read.option("header", True).csv(os.path.join(scratch, "out", "csv", "*"))
    assert sheet.columns == done.columns and sheet.count() == 2
