"""Places of cells in a sheet."""

import io
import zipfile

from gaugeworks.sources.xlsx import decode_first_sheet

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def test_cells_with_odd_or_no_references_follow_each_other():
    head = "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in "abcd")
    cells = '<c r="B2"><v>1</v></c><c><v>2</v></c><c r="D"><v>3</v></c><c r="A2" t="b"><v>1</v></c><c r="2"><v>4</v></c>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets><sheet r:id="x"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}"><Relationship Id="x" Target="s.xml"/></Relationships>')
        z.writestr("xl/s.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row>{head}</row><row r="2">{cells}</row></sheetData></worksheet>')
    header, rows = decode_first_sheet(buffer.getvalue())
    assert header == list("abcd")
    assert rows == [(2, {1: (4.0, "n"), 2: (2.0, "n"), 3: (3.0, "n"), 0: (True, "b")})]
