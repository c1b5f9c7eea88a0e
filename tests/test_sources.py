"""Round trips through delimited text, workbooks and an embedded database."""

import os
import zipfile

from pyspark.sql import functions as F
from tablewright.sources.files import read_csv, write_csv
from tablewright.sources.sinks import reload_table
from tablewright.sources.workbooks import plain_number, read_workbooks

# Made-up rows for the test: quotes, separators, line breaks, empty text vs NULL, Cyrillic.
ODD_ROWS = [("1", 'he said "hi"; ok', "строка"), ("2", "", None), (None, "line\nbreak", "a;b"),
            ("4", "x", "y"), ("4", "x", "y")]


def test_csv_round_trip_with_bom(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, "a string, b string, c string").repartition(3)
    path = os.path.join(scratch, "out")
    write_csv(df, path, sep=";")
    for part in [p for p in os.listdir(path) if p.startswith("part-")]:
        with open(os.path.join(path, part), "rb") as fh:
            head = fh.read(3)
        assert head in (b"\xef\xbb\xbf", b"")
    back = read_csv(spark, path, sep=";")
    assert back.columns == ["a", "b", "c"]
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_failfast_on_malformed_line(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('n,t\n1,"ok"\nx,"bad number"\n')
    df = read_csv(spark, path, schema="n int, t string", failfast=True)
    try:
        df.collect()
    except Exception as exc:
        assert "FAILFAST" in str(exc) or "Malformed" in str(exc) or "malformed" in str(exc)
    else:
        raise AssertionError("malformed line was accepted")


def _xlsx(path, sheets):
    """A tiny workbook: shared strings, inline strings, numbers and skipped cells."""
    shared = ["code", "name", "qty", "ЛИТ-1"]
    sst = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    wb = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
          + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
          + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/s{i + 1}.xml"/>'
                      for i in range(len(sheets))) + "</Relationships>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i + 1}.xml",
                       '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       f"<sheetData>{body}</sheetData></worksheet>")


def test_workbooks_keep_positions_and_blanks(spark, scratch):
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
    body = ('<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2" t="inlineStr"><is><t>Анна</t></is></c>'
            '<c r="C2"><v>12.5</v></c></row>'
            '<row r="4"><c r="C4"><v>7</v></c></row>')
    _xlsx(os.path.join(scratch, "one.xlsx"), {"Sheet1": header + body, "Other": header})
    _xlsx(os.path.join(scratch, "two.xlsx"), {"Sheet1": header})
    got = read_workbooks(spark, scratch, ["code", "name", "qty", "absent"], sheets=["Sheet1"])
    rows = sorted((r.file_name, r.row_pos, r.code, r.name, r.qty, r.absent) for r in got.collect())
    assert rows == [("one.xlsx", 1, "ЛИТ-1", "Анна", "12.5", None),
                    ("one.xlsx", 3, None, None, "7", None)]


def test_workbook_cell_range(spark, scratch):
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
    body = ''.join(f'<row r="{r}"><c r="A{r}" t="s"><v>3</v></c><c r="C{r}"><v>{r}</v></c></row>' for r in range(2, 6))
    _xlsx(os.path.join(scratch, "r.xlsx"), {"S": header + body})
    got = read_workbooks(spark, scratch, ["code", "qty"], cell_range="A1:B3")
    assert sorted((r.row_pos, r.code, r.qty) for r in got.collect()) == [(1, "ЛИТ-1", None), (2, "ЛИТ-1", None)]


def test_scan_positions(spark, scratch):
    from tablewright.sources.files import with_position
    path = os.path.join(scratch, "p")
    spark.range(5).coalesce(1).write.parquet(path)
    rows = with_position(spark.read.parquet(path)).orderBy("source_pos").collect()
    assert [r.id for r in rows] == [0, 1, 2, 3, 4]
    assert all(r.source_file.endswith(".parquet") for r in rows)
    # A text file read in many splits keeps its order.
    text = os.path.join(scratch, "lines")
    spark.range(2000).coalesce(1).select(F.col("id").cast("string")).write.text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = with_position(spark.read.text(text))
        assert lines.rdd.getNumPartitions() > 5
        assert [int(r.value) for r in lines.orderBy("source_pos").collect()] == list(range(2000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_declared_table_keeps_its_definition(spark, scratch):
    rows = spark.createDataFrame([(1, "a")], "id int, name string")
    reload_table(rows, scratch + "/t", "id INT COMMENT 'key', name STRING")
    table = reload_table(rows.select("name", (F.col("id") + 1).alias("id")), scratch + "/t", "other INT")
    assert table.schema["id"].metadata == {"comment": "key"} and [tuple(r) for r in table.collect()] == [(2, "a")]


def test_numbers_of_cells():
    assert [plain_number(t) for t in ("1.7E1", "17.0", "-0", "4.50", "0.1", "123456789012345", "1E-3")] == [
        "17", "17", "0", "4.5", "0.1", "123456789012345", "0.001"]
