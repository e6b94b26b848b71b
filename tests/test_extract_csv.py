import os

from homestat.sources.extracts import scan_extract_csv


def test_files_align_by_name(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    # Made-up extract files with different headers, a quoted line break and missing tokens.
    (folder / "CRMLSSold202401.csv").write_text('k,x,y\n1,"a, ""b""",N/A\n2,plain,\n')
    (folder / "CRMLSSold202402_filled.csv").write_text('k,y,x,lonfilled\n3,"line one\nline two", x3 ,True\n')
    headers = {"CRMLSSold202401.csv": ["k", "x", "y"], "CRMLSSold202402_filled.csv": ["k", "y", "x", "lonfilled"]}
    df = scan_extract_csv(spark, str(folder), headers, columns=["k", "x", "y", "lonfilled"])
    assert df.columns == ["source_file", "k", "x", "y", "lonfilled"]
    rows = {r.k: r for r in df.collect()}
    assert rows["1"].x == 'a, "b"' and rows["1"].y is None and rows["1"].lonfilled is None
    assert rows["2"].y is None
    assert rows["3"].y == "line one\nline two" and rows["3"].x == " x3 " and rows["3"].lonfilled == "True"
    assert {os.path.basename(r.source_file) for r in rows.values()} == set(headers)
