"""CSV and workbook feeds round-trip into the same landed rows."""

import zipfile
from xml.sax.saxutils import escape

from ledgerstack.operators.landing import land_text_table
from ledgerstack.schemas import TRANSACTION_CSV_RAW, TRANSACTION_EXCEL_RAW
from ledgerstack.sources.catalog import CSV_DATE_FORMAT, WORKBOOK_DATE_FORMAT
from ledgerstack.sources.files import read_csv_feed, read_workbook_feed

HEADER = ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "branch_id"]
ROWS = [
    ["1", "100", "02-03-2024 10:00:00", "300", "Deposit", "1"],
    ["2", "", "02-03-2024 11:00:00", "", "deposit ", "1"],
    ["2", "", "02-03-2024 11:00:00", "", "deposit ", "1"],
    ["3", "101", "", "7", "", "2"],
]


def test_csv_feed_round_trip(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # two files with the same header, read in parallel
    (folder / "a.csv").write_text(",".join(HEADER) + "\n" + "\n".join(",".join(r) for r in ROWS[:2]) + "\n")
    (folder / "b.csv").write_text(",".join(HEADER) + "\n" + "\n".join(",".join(r) for r in ROWS[2:]) + "\n")
    landed = land_text_table(read_csv_feed(spark, str(folder)), TRANSACTION_CSV_RAW, CSV_DATE_FORMAT)
    got = sorted(tuple(r) for r in landed.collect())
    assert len(got) == 4
    assert got[0][:2] == (1, 100) and got[0][2].day == 2 and got[0][2].month == 3
    assert got[1] == got[2] and got[1][1] is None and got[1][3] is None and got[1][4] == "deposit "
    assert got[3][2] is None and got[3][4] is None


def test_csv_file_with_reordered_header_fails(spark, tmp_path):
    import pytest

    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text(",".join(HEADER) + "\n" + ",".join(ROWS[0]) + "\n")
    order = [5, 4, 3, 2, 1, 0]
    (folder / "b.csv").write_text(",".join(HEADER[i] for i in order) + "\n"
                                  + ",".join(ROWS[3][i] for i in order) + "\n")
    with pytest.raises(Exception):
        land_text_table(read_csv_feed(spark, str(folder)), TRANSACTION_CSV_RAW, CSV_DATE_FORMAT).collect()


def _col(i):
    return chr(ord("A") + i)


def write_workbook(path, rows, shared=True, date1904=False):
    """A minimal .xlsx: first sheet, shared or inline strings, numbers stored as 1.0.

    A value given as ("date", serial) is a number in a date-formatted cell.
    """
    strings, cells_xml = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, tuple):
                cells.append(f'<c r="{ref}" s="1"><v>{v[1]}</v></c>')
            elif isinstance(v, float):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif shared:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}>{pr}<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
                   '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
        if shared:
            sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")


def test_workbook_feed_round_trip(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    write_workbook(folder / "one.xlsx", [HEADER, ["1", 100.0, "2024-03-02 10:00:00", 300.0, "Deposit", 1.0]])
    write_workbook(folder / "two.xlsx", [HEADER[:4] + ["branch_id"],
                                         ["2", "101", "2024-03-03 00:00:00", None, 2.0]], shared=False)
    text = read_workbook_feed(spark, str(folder), HEADER)
    landed = land_text_table(text, TRANSACTION_EXCEL_RAW, WORKBOOK_DATE_FORMAT)
    got = sorted(tuple(r) for r in landed.collect())
    assert [g[:2] for g in got] == [(1, 100), (2, 101)]
    assert got[0][3:] == (300, "Deposit", 1)
    assert got[1][3:] == (None, None, 2)


def test_workbook_date_serials_in_both_date_systems(spark, tmp_path):
    folder = tmp_path / "serials"
    folder.mkdir()
    # 45353.5 days after 1899-12-30 is 2024-03-02 12:00; the 1904 system counts 1462 days fewer
    write_workbook(folder / "a.xlsx", [HEADER, ["1", "100", ("date", 45353.5), "300", "Deposit", "1"]])
    write_workbook(folder / "b.xlsx", [HEADER, ["2", "100", ("date", 43891.5), "300", "Deposit", "1"]],
                   date1904=True)
    text = read_workbook_feed(spark, str(folder), HEADER)
    assert sorted(r.transaction_date for r in text.collect()) == ["2024-03-02 12:00:00"] * 2
