"""The CSV import keeps every value and notices when it does not."""

import csv

import pytest

from lectern.plans.imports import EXPORTS, ImportMismatch, imported_rows, run_csv_import_job
from lectern.sources.checksums import table_checksum

HARD = ['say "hi"', '"', "a\\", "\\", '\\"', "a,b", " both ends ", "\ttab", "line\nbreak", "line\r\nbreak", "Ünï—🚀", "n/a", "null", "#1", "'", None]


def export(path, columns, rows, escape, end="\n", quoting=csv.QUOTE_MINIMAL):
    if escape == "\\":  # Python's writer also doubles a backslash outside quotes, where it stands for itself
        quoting = csv.QUOTE_ALL
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, quoting=quoting, lineterminator=end, **({"doublequote": True} if escape == '"' else {"doublequote": False, "escapechar": "\\"}))
        out.writerow(columns)
        out.writerows([["" if v is None else v for v in row] for row in rows])


def tables():
    return {
        "talks": (["title", "id", "slug"], [(v, f"{i}", v) for i, v in enumerate(HARD)]),
        "talk_details": (["id", "description"], [(f"{i}", v) for i, v in enumerate(HARD)]),
        "talk_tags": (["tag", "id"], [(v, f"{i}") for i, v in enumerate(HARD)] * 2),
        "related_talks": (["id", "title", "related_id"], [(f"{i}", v, v) for i, v in enumerate(HARD)]),
    }


@pytest.mark.parametrize("end, quoting", [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)])
def test_every_value_arrives(spark, tmp_path, end, quoting):
    sums = {}
    for name, (columns, rows) in tables().items():
        export(tmp_path / f"{name}.csv", columns, rows, EXPORTS[name][1], end, quoting)
        sums[name] = table_checksum(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    assert run_csv_import_job(spark, str(tmp_path), str(tmp_path / "out"), sums) == sums
    got = [r.asDict() for r in imported_rows(spark, str(tmp_path / "out")).collect()]
    want = [dict(zip(columns, row), source=name) for name, (columns, rows) in tables().items() for row in rows]
    plain = lambda rows: sorted(repr(sorted((k, v) for k, v in r.items() if v is not None)) for r in rows)
    assert plain(got) == plain(want)


def test_a_missing_column_or_value_stops_the_import(spark, tmp_path):
    for name, (columns, rows) in tables().items():
        export(tmp_path / f"{name}.csv", columns, rows, EXPORTS[name][1])
    wrong = table_checksum(spark.createDataFrame([("1", "x")], "id string, title string"))
    with pytest.raises(ImportMismatch, match="talks"):
        run_csv_import_job(spark, str(tmp_path), str(tmp_path / "other"), {"talks": wrong})
    export(tmp_path / "talk_tags.csv", ["id", "label"], [("1", "x")], "\\")
    with pytest.raises(ValueError, match="tag"):
        run_csv_import_job(spark, str(tmp_path), str(tmp_path / "third"))
    assert not (tmp_path / "third").exists()


def test_checksums_tell_tables_apart(spark):
    make = lambda rows: table_checksum(spark.createDataFrame(rows, "a string, b string"))
    base = make([("x", "y"), ("z", None)])
    assert base == make([("z", None), ("x", "y")])
    others = [[("x", "y")], [("x", "y"), ("z", "")], [("xy", ""), ("z", None)], [("x", None), ("z", "y")], [("x", "y"), ("z", None)] * 2]
    assert all(make(rows) != base for rows in others)
