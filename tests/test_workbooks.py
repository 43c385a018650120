"""Workbooks written by the test and read back, and the bathing season report made from them."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import date
from xml.sax.saxutils import escape

import pytest

from limnos.plans import bathing_workbooks
from limnos.sources.workbooks import read_workbooks

SPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, list[list]]) -> bytes:
    """A workbook with dates in style 1, shared texts, and blank cells and rows left out."""
    texts: list[str] = []
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as archive:
        for number, rows in enumerate(sheets.values(), 1):
            lines = []
            for r, row in enumerate(rows, 1):
                cells = []
                for c, value in enumerate(row):
                    at = f'r="{chr(65 + c)}{r}"'
                    if isinstance(value, date):
                        cells.append(f'<c {at} s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>')
                    elif isinstance(value, str):
                        texts.append(value)
                        cells.append(f'<c {at} t="s"><v>{len(texts) - 1}</v></c>')
                    elif value is not None:
                        cells.append(f"<c {at}><v>{value}</v></c>")
                if cells:
                    lines.append(f'<row r="{r}">{"".join(cells)}</row>')
            archive.writestr(f"xl/worksheets/sheet{number}.xml", f"<worksheet {SPACE}><sheetData>{''.join(lines)}</sheetData></worksheet>")
        names = "".join(f'<sheet name="{escape(name)}" sheetId="{k}" r:id="r{k}"/>' for k, name in enumerate(sheets, 1))
        archive.writestr("xl/workbook.xml", f'<workbook {SPACE} xmlns:r="{LINK}"><sheets>{names}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{k}" Target="worksheets/sheet{k}.xml"/>' for k in range(1, len(sheets) + 1))
        archive.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        shared = "".join(f"<si><r><t>{escape(text[:2])}</t></r><r><t>{escape(text[2:])}</t></r></si>" for text in texts)
        archive.writestr("xl/sharedStrings.xml", f"<sst {SPACE}>{shared}</sst>")
        archive.writestr("xl/styles.xml", f'<styleSheet {SPACE}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/></numFmts>'
                                          '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')
    return made.getvalue()


@pytest.fixture(scope="module")
def files(spark):
    banner = [["Bathing"], ["Year", 2020], [], ["Made"]]
    counts = [["SIT - Code national", "PLV - Date", "RESULT - Valeur traduite"], ["29", date(2020, 6, 10), "100 001"],
              [29, date(2020, 6, 20), "<500"], [29, date(2020, 6, 20), 20], [29, date(2020, 7, 1), "none"], [29, date(2020, 9, 10), 200000],
              [None, date(2020, 9, 11), 300000]]
    drifted = [["ANA - Résultat - valeur traduite", "SIT - Code national", "PLV - Date"], ["<500", 29, date(2020, 6, 20)]]
    bans = [["SIT - Code national", "INT - Date de début", "INT - Date de fin"], [56, date(2020, 6, 1), date(2020, 6, 20)],
            [56, date(2020, 6, 18), date(2020, 6, 22)], [56, date(2020, 6, 19), date(2020, 6, 20)], [56, date(2020, 8, 1), None]]
    sites = [["SIT - Code national", " Observations "], [29, "b"], [29, "a"], [29, None], [35, "é < & é"]]
    first = {"2020_Liste des sites": sites, "2020_Dénombrements Cyanos": banner + counts, "2020_Fermetures Détail": banner + bans}
    second = {"2020_Dénombrements Cyanos": banner + drifted}
    return spark.createDataFrame([("a.xlsx", bytearray(workbook(first))), ("b.XLSX", bytearray(workbook(second))),
                                  ("~$a.xlsx", bytearray(b"lock")), ("c.geojson", bytearray(b"{}"))], "file_name string, content binary")


def test_sheets_by_name_and_position(files):
    rows = read_workbooks(files, position=1).where("file_name = 'a.xlsx'").orderBy("row").collect()
    assert [(row["row"], row["cells"]) for row in rows] == [
        (2, {"SIT - Code national": "29", "Observations": "b"}), (3, {"SIT - Code national": "29", "Observations": "a"}),
        (4, {"SIT - Code national": "29"}), (5, {"SIT - Code national": "35", "Observations": "é < & é"})]
    bans = read_workbooks(files, ".*Détail", banner_rows=4).orderBy("row").collect()
    assert len(bans) == 4 and bans[0]["position"] == 3 and bans[0]["cells"]["INT - Date de fin"] == "2020-06-20"
    assert read_workbooks(files, "Détail").count() == 0


def test_season_report_of_made_up_sheets(files):
    report = bathing_workbooks.season_report(**bathing_workbooks.typed_sheets(bathing_workbooks.workbook_rows(files)))
    # above the limit from 15 to 19 June and from 10 to 14 September; banned from 15 to 21 June
    assert sorted(map(tuple, report.collect())) == [
        ("29", 2020, 5, 200000, 10, 0, ["a", "b"]), ("35", 2020, 0, None, 0, 0, ["é < & é"]), ("56", 2020, 0, None, 0, 7, [])]


def test_delivered_workbooks_are_read_whole(spark, sf0001, scratch_dir):
    report = bathing_workbooks.load_season_report(spark, sf0001, scratch_dir)
    files = spark.read.parquet(os.path.join(sf0001, "delivery_files.parquet"))
    counts = read_workbooks(files, bathing_workbooks.COUNTS, banner_rows=4)
    assert 0 < report.agg({"n_samples": "sum"}).first()[0] <= counts.count()
    assert report.select("site_code", "year").distinct().count() == report.count()
