"""Reading delivered CSV files from storage."""

from __future__ import annotations

from pathlib import Path

from ledgerline.sources import csv_files, landing

# Made-up customer file for the test: odd header names, CRLF ends, spoiled fields.
CUSTOMERS = (
    "id,nombre,apellido,doc,fecha,ciudad\r\n"
    "1,Ana,Ríos,00959111,1990-02-28,Lima\r\n"
    "bad,Eva,Luna,007,1991-01-01,Cusco\r\n"
    "3000000000,Paz,Soto,123,02/01/2020,\r\n"
    '4,"Luz, María",Vega,1,1990-01-01,Lima\r\n'
    "5,Leo,Ruiz\r\n"
)


def test_typed_read_binds_by_position_and_keeps_bad_rows(spark, scratch):
    folder = Path(scratch) / "in"
    folder.mkdir()
    (folder / "customers_1.csv").write_text(CUSTOMERS, encoding="utf-8")
    df = csv_files.ingest_files(spark, str(folder), landing.CUSTOMERS)
    assert df.columns == [c for c, _ in landing.CUSTOMERS.columns]
    rows = sorted(df.collect(), key=lambda r: (r.first_name or ""))
    by_name = {r.first_name: r for r in rows}
    assert len(rows) == 5
    assert by_name["Ana"].customer_id == 1 and str(by_name["Ana"].birth_date) == "1990-02-28"
    assert by_name["Eva"].customer_id is None and by_name["Eva"].national_id == "007"
    assert by_name["Paz"].customer_id == 3000000000 and by_name["Paz"].birth_date is None
    assert by_name["Luz, María"].city == "Lima"
    assert by_name["Leo"].national_id is None and by_name["Leo"].city is None


def test_inferred_read_types_zero_padded_ids_as_numbers(spark, scratch):
    folder = Path(scratch) / "in"
    folder.mkdir()
    (folder / "c.csv").write_text("id,doc\n1,007\n2,123\n", encoding="utf-8")
    df = csv_files.read_csv_inferred(spark, str(folder))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "int"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 7), (2, 123)]
