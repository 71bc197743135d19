import cProfile
import datetime as dt
import pstats
import zipfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import types as T

from quarry.sources.workbooks import read_workbooks, sheet_rows

SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("n", T.LongType()),
                       T.StructField("day", T.DateType()), T.StructField("at", T.TimestampNTZType()),
                       T.StructField("ok", T.BooleanType()), T.StructField("price", T.DoubleType())])
SPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def write_book(path, rows: str, shared: str = "", settings: str = "") -> None:
    """A made-up workbook whose second sheet, 'Data', holds the given rows."""
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {SPACE} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                                         f'{settings}<sheets><sheet name="Cover" r:id="a"/><sheet name="Data" r:id="b"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="a" Target="worksheets/sheet1.xml"/><Relationship Id="b" Target="/xl/worksheets/other.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {SPACE}><sheetData/></worksheet>")
        book.writestr("xl/worksheets/other.xml", f"<worksheet {SPACE}><sheetData>{rows}</sheetData></worksheet>")
        if shared:
            book.writestr("xl/sharedStrings.xml", f"<sst {SPACE}>{shared}</sst>")


def text(value: str) -> str:
    return f'<c t="inlineStr"><is><t>{value}</t></is></c>'


def test_cells_of_every_kind(spark, tmp_path):
    header = "<row>" + "".join(text(name) for name in ("n", "code", "extra", "day", "at", "ok", "price")) + "</row>"
    write_book(tmp_path / "a.xlsx", header
               + '<row><c><v>7</v></c><c t="s"><v>0</v></c><c/><c><v>40000</v></c><c><v>40000.5</v></c><c t="b"><v>1</v></c><c><v>2.5499999999999998</v></c></row>'
               + '<row r="9"><c r="B9"><v>85123</v></c><c r="D9"><v>59</v></c><c r="G9" t="e"><v>#N/A</v></c></row><row/><row><c/></row>',
               "<si><r><t>two </t></r><r><t>runs_x000D_</t></r><rPh><t>aid</t></rPh></si>")
    write_book(tmp_path / "b.xlsx", f"<row>{text('day')}</row><row><c><v>1</v></c></row>", settings='<workbookPr date1904="1"/>')
    got = {tuple(r)[:-1] for r in read_workbooks(spark, str(tmp_path), "Data", SCHEMA).collect()}
    assert got == {("two runs\r", 7, dt.date(2009, 7, 6), dt.datetime(2009, 7, 6, 12), True, 2.55),
                   ("85123", None, dt.date(1900, 2, 28), None, None, None),
                   (None, None, dt.date(1904, 1, 2), None, None, None)}


def test_cells_that_do_not_fit(spark, tmp_path):
    write_book(tmp_path / "a.xlsx", f"<row>{text('n')}{text('code')}</row><row>{text('many')}{text('x')}</row>")
    with pytest.raises(PythonException, match="n is 'many', not bigint"):
        read_workbooks(spark, str(tmp_path), "Data", SCHEMA).collect()
    row = read_workbooks(spark, str(tmp_path), "Data", SCHEMA, bad_cells="null").first()
    assert (row["n"], row["code"]) == (None, "x")
    with pytest.raises(PythonException, match="no sheet 'Other'"):
        read_workbooks(spark, str(tmp_path), "Other", SCHEMA).collect()


def test_long_sheets_take_few_calls_a_cell(tmp_path):
    rows = 3000  # far more than are parsed at a time
    write_book(tmp_path / "a.xlsx", "".join(f"<row><c><v>{i}</v></c>{text(f'name {i}')}<c/></row>" for i in range(rows)))
    content = (tmp_path / "a.xlsx").read_bytes()
    with cProfile.Profile() as calls:
        got = [values for values, _ in sheet_rows(content, "Data")]
    assert got == [{0: i, 1: f"name {i}", 2: None} for i in range(rows)]
    assert pstats.Stats(calls).total_calls < 10 * 3 * rows
