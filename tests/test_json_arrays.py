"""A JSON array file gives the same records however it is cut into blocks."""

from __future__ import annotations

import json
import os
import random

import pytest

from toponorm.sources.json_arrays import array_records, import_array


@pytest.fixture()
def blocks(spark):
    """Cut files into blocks of a given size."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, str(size))
    spark.conf.set(name, before)


def made_up_records(seed: int, count: int) -> list[dict]:
    """Texts full of quotes, brackets, backslashes and line breaks, made up for the test."""
    rng = random.Random(seed)

    def text() -> str:
        return "".join(rng.choices(['"', "\\", "{", "}", "[", "]", "},{", ",", "\n", "é", "🙂", "a", " ", ":"], k=rng.randint(0, 12)))

    records = []
    for _ in range(count):
        record = {"t": text(), "n": rng.randint(-5, 5), "x": {"k": text(), "l": [text(), text()]}, "e": []}
        records.append({name: value for name, value in record.items() if rng.random() < 0.8})
    return records


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)
    return folder


@pytest.mark.parametrize("size, indent, count", [(37, None, 60), (64, 2, 60), (1 << 20, 1, 300)])
def test_same_records_for_any_blocks(spark, scratch, blocks, size, indent, count):
    blocks(size)
    records = made_up_records(size, count)
    path = write(f"{scratch}/in", "export.json", json.dumps(records, indent=indent, ensure_ascii=False) + "\n")
    got = {r.position: json.loads(r.record) for r in array_records(spark, path).collect()}
    assert got == dict(enumerate(records))
    if size < 100:
        assert spark.read.text(path).rdd.getNumPartitions() > 20


def test_array_that_goes_on_in_further_files(spark, scratch, blocks):
    blocks(500)
    records = made_up_records(7, 50)
    lines = json.dumps(records, indent=1, ensure_ascii=False).splitlines(keepends=True)
    cuts = [0, 1, 20, 21, 90, len(lines)]
    for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
        path = write(f"{scratch}/in", f"part-{part}.json", "".join(lines[low:high]))
    assert {r.position: json.loads(r.record) for r in array_records(spark, path).collect()} == dict(enumerate(records))
    for missing in ("part-4.json", "part-0.json"):
        rest = [write(f"{scratch}/without-{missing}", f"part-{part}.json", "".join(lines[low:high]))
                for part, (low, high) in enumerate(zip(cuts, cuts[1:])) if missing != f"part-{part}.json"]
        with pytest.raises(ValueError, match="cut off"):
            array_records(spark, rest[0])


def test_imports_columns_and_types(spark, scratch, blocks):
    blocks(50)
    records = [{"id": 1, "preco": 2.5, "position": "x"}, {}, {"id": None, "tags": [], "at": {"cep": None, "rua": "a}\"{"}}, {"tags": ["b"]}]
    table = import_array(spark, write(f"{scratch}/in", "a.json", "  [ " + ",\r\n".join(map(json.dumps, records)) + " ] "), f"{scratch}/table")
    assert dict(table.dtypes) == {"position": "bigint", "at": "struct<cep:string,rua:string>", "id": "bigint", "position_": "string",
                                  "preco": "double", "tags": "array<string>"}
    got = [(r.id, r.preco, r.position_, r.tags, r.at and tuple(r["at"])) for r in table.orderBy("position").collect()]
    assert got == [(1, 2.5, "x", None, None), (None,) * 5, (None, None, None, [], (None, "a}\"{")), (None, None, None, ["b"], None)]
    assert import_array(spark, write(f"{scratch}/none", "a.json", "[ ]"), f"{scratch}/none-table").count() == 0


@pytest.mark.parametrize("text", ['[{"a": 1}, {"a": "2', '[{"a": 1}, {"a": 2}', '[{"a": 1}, 7, {"a": 2}]', '{"a": {"b": 1}}'])
def test_refuses_what_is_no_whole_array(spark, scratch, text):
    import_array(spark, write(f"{scratch}/good", "a.json", '[{"a": 5}]'), f"{scratch}/table")
    with pytest.raises(Exception, match="cut off|no array of objects"):
        import_array(spark, write(f"{scratch}/bad", "a.json", text), f"{scratch}/table")
    from toponorm.sources.store import read_snapshot
    assert [r.a for r in read_snapshot(spark, f"{scratch}/table").collect()] == [5]
