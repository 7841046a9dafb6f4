"""The CSV sink: bytes on disk and the read-back text (made-up rows)."""

from __future__ import annotations

import glob
import os
import tempfile

from paylens.operators import export, raises
from tests.fixtures import edge_tables, seven_rows


def test_csv_bytes_and_read_back(spark):
    hr = edge_tables(spark)
    rows = export.export_rows(raises.raise_cohort(seven_rows(hr), 10))
    path = os.path.join(tempfile.mkdtemp(prefix="paylens-csv-"), "out")
    export.write_csv(rows, path, single_file=True)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8", newline="") as handle:
        text = handle.read()
    lines = text.split("\n")
    assert lines[0] == ("Name,Role,Location,Experience,Current Compensation,"
                        "Updated Compensation,Status")
    assert '"E ""7"", Jr",Senior Associate,South,\'0-1,,,Active' in lines
    assert "E6,Senior Associate,South,,1000000.00,1100000.00," in lines
    assert "E1,Analyst,North,'0-1,100.75,110.82,Active" in lines
    back = {r.Name: r for r in export.read_csv_text(spark, path).collect()}
    assert len(back) == 6 and back["E6"].Status == ""
    assert back['E "7", Jr'].Current_Compensation == ""
    export.write_csv(rows.limit(1), path, single_file=True)
    assert export.read_csv_text(spark, path).count() == 1


def test_tables_read_back_from_csv_with_declared_schema(spark, small_dir):
    from paylens.sources.tables import scan_table, table_path
    employees = scan_table(spark, "employees",
                           table_path(small_dir, "employees"))
    path = os.path.join(tempfile.mkdtemp(prefix="paylens-scan-"), "emp")
    keep = {"header": "true", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
    employees.write.options(**keep).csv(path)
    back = scan_table(spark, "employees", path, "csv", **keep)
    assert back.schema == employees.schema
    assert back.exceptAll(employees).count() == 0
    assert employees.exceptAll(back).count() == 0
