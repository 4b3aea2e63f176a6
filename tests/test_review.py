"""Price checks and display text on small made-up rows."""

import pytest
from lotline.sources import schemas, tables


def test_csv_keeps_texts_and_rejects_files_with_another_header(spark, tmp_path):
    # Made-up sales with awkward names, and columns in another order than declared.
    names = [' a, "b"', "back\\slash\\", "line\nbreak", "tab\t ", "cr\rx", "None", ""]
    lines = ["Neighborhood,recorded_at,Id,LotArea"]
    lines += ['"{}",x,{},{}'.format(n.replace('"', '""'), i, 0.1 + i) for i, n in enumerate(names)]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    wanted = schemas.T.StructType([f for f in schemas.CLEAN_SALES if f.name in ("Id", "Neighborhood", "LotArea")])
    got = tables.read_sales_csv(spark, str(tmp_path), wanted).orderBy("Id").collect()
    assert [tuple(r) for r in got] == [(i, n if i < 5 else None, 0.1 + i) for i, n in enumerate(names)]
    (tmp_path / "b.csv").write_text("Id,Neighborhood,recorded_at,LotArea\n1,A,x,2\n")
    with pytest.raises(Exception, match="header"):
        tables.read_sales_csv(spark, str(tmp_path), wanted).collect()


def test_grades_posted_as_numbers_are_truncated(spark, tmp_path):
    # Made-up requests.
    grades = ['7.9', '-0.5', '3000000000', '"7.9"', '" 6"', '""', 'null', '12', '1e400']
    (tmp_path / "q.json").write_text("\n".join(
        f'{{"request_id": {i}, "OverallQual": {g}}}' for i, g in enumerate(grades)))
    rows = tables.read_requests_json(spark, str(tmp_path), "quote").orderBy("request_id").collect()
    assert [r["OverallQual"] for r in rows][:8] == ["7", "0", "out of range", "7.9", " 6", "", None, "12"]
