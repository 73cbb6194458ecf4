"""Parsing delivered files: typed rows, quarantine reasons and the file audit."""

from __future__ import annotations

from ledgerline.sources import landing

# Made-up delivered lines for the test, including spoiled ones.
LINES = [
    ("customers_a.csv", 1, "\ufeffid,nombre,apellido,doc,fecha,ciudad\r"),
    ("customers_a.csv", 2, "1,Ana,Ríos,00959111,1990-02-28,Lima\r"),
    ("customers_a.csv", 3, "\r"),
    ("customers_a.csv", 4, "bad,Ana,Ríos,1,1990-02-28,Lima\r"),
    ("customers_a.csv", 5, '2,"Paz, Luis",Soto,1,2024-02-30,"Cusco ""Centro"""\r'),
    ("customers_a.csv", 6, ",x,y,z,1990-01-01,Lima\r"),
    ("customers_a.csv", 7, "3,Eva,Luna\r"),
    ("customers_a.csv", 8, "4,Eva,Luna,1,1990-01-01,Lima,extra,x\r"),
    ("accounts_b.csv", 1, "account_id,customer_id,account_type,opened_date,balance"),
    ("accounts_b.csv", 2, "10,1, Ahorros ,2020-01-01,1.234,50"),
    ("accounts_b.csv", 3, "11,1,Corriente,2020-01-01,N/A"),
    ("accounts_b.csv", 4, "12,1,Corriente,2020-01-01,"),
    ("transactions_drop_c.csv", 1, "transaction_id,account_id,transaction_date,transaction_type,amount"),
    ("transactions_drop_c.csv", 2, '100,10,2024-01-01,"Retiro,",12.5'),
    ("transactions_drop_c.csv", 3, '101,10,2024-01-01,"open,5'),
    ("other_d.csv", 1, "whatever"),
    ("other_d.csv", 2, "x,y"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_ingest_customers_keeps_rows_with_bad_fields(spark):
    rows = {r.line_no: r for r in landing.ingest_customers(_lines(spark)).collect()}
    assert sorted(rows) == [2, 4, 5, 6, 7, 8]
    assert rows[2].customer_id == 1 and str(rows[2].birth_date) == "1990-02-28"
    assert rows[4].customer_id is None
    assert rows[5].first_name == "Paz, Luis" and rows[5].birth_date is None
    assert rows[5].city == 'Cusco "Centro"'
    assert rows[6].customer_id is None
    assert rows[7].national_id is None and rows[7].city is None
    assert rows[8].city == "Lima"


def test_ingest_accounts_strict_balance(spark):
    rows = {r.line_no: r for r in landing.ingest_accounts(_lines(spark)).collect()}
    # Unquoted "1.234,50" is two fields: 1.234 and an extra one that is ignored.
    assert rows[2].account_type == " Ahorros " and rows[2].balance == 1.234
    assert rows[3].balance is None and rows[4].balance is None


def test_quarantine_reasons(spark):
    got = {
        (r.file_name, r.line_no): (r.reason, r.field)
        for r in landing.quarantine_bad_lines(_lines(spark)).collect()
    }
    assert got == {
        ("customers_a.csv", 4): ("bad_integer", "customer_id"),
        ("customers_a.csv", 5): ("bad_date", "birth_date"),
        ("customers_a.csv", 6): ("null_key", "customer_id"),
        ("customers_a.csv", 7): ("too_few_fields", None),
        ("customers_a.csv", 8): ("too_many_fields", None),
        ("accounts_b.csv", 2): ("too_many_fields", None),
        ("accounts_b.csv", 3): ("bad_decimal", "balance"),
        ("transactions_drop_c.csv", 3): ("bad_quoting", None),
    }


def test_file_audit(spark):
    got = {r.file_name: r for r in landing.landing_file_audit(_lines(spark)).collect()}
    c = got["customers_a.csv"]
    assert (c.kind, c.lines, c.blank_lines, c.rejected_lines, c.accepted_lines) == ("customers", 8, 1, 5, 1)
    assert c.crlf is True and c.header_standard is False
    a = got["accounts_b.csv"]
    assert (a.kind, a.accepted_lines, a.crlf, a.header_standard) == ("accounts", 1, False, True)
    o = got["other_d.csv"]
    assert (o.kind, o.rejected_lines, o.accepted_lines, o.header_standard) == ("unknown", 0, 1, False)


def test_inferred_scan_uses_first_header_and_narrowest_types(spark):
    lines = spark.createDataFrame(
        [
            ("t_1.csv", 1, "id,when,amount,flag"),
            ("t_1.csv", 2, "1,2024-01-01,1.5,true"),
            ("t_2.csv", 1, "x,y,z,w"),
            ("t_2.csv", 2, "3000000000,2024-01-02,,false"),
        ],
        "file_name string, line_no bigint, line string",
    )
    df = landing.csv_scan_inferred(lines, "t_")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("id", "bigint"),
        ("when", "date"),
        ("amount", "double"),
        ("flag", "boolean"),
    ]
    assert df.count() == 2
