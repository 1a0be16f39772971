"""Strict NDJSON decoding and quarantine reasons (made-up landing lines)."""

from lakelayer.functions.json_lines import decode_lines, quarantine_lines

LINES = [
    (1, '{"device":"a","timestamp":"2025-01-01T00:00:00Z","CO2_level":900,"humidity":55,"temperature":20}'),
    (2, '  {"humidity": "55", "CO2_level": 1150.0, "temperature": 20.5, "device": 7, "battery": 3}  '),
    (3, '{"Device":"x","humidity":null,"note":"caf\\u00e9 \\"quoted\\""}'),
    (4, '{"device":"b","humidity":true,"temperature":99999999999999999999}'),
    (5, ""),
    (6, "   \t"),
    (7, '{"device":"c","timestamp":'),
    (8, '[{"device":"d"}]'),
    (9, '"just text"'),
    (10, "42"),
    (11, '{"device":" a ","timestamp":"t","CO2_level":-5}'),
]


def frame(spark):
    return spark.createDataFrame(
        [("2025-01-01", "f.json", n, line) for n, line in LINES],
        "received string, file_name string, line_no int, line string",
    ).selectExpr("CAST(received AS DATE) AS received", "file_name", "line_no", "line")


def test_decoded_fields(spark):
    got = {r["line_no"]: r for r in decode_lines(frame(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 11]
    assert (got[1]["device"], got[1]["CO2_level"], got[1]["humidity"], got[1]["temperature"]) == ("a", 900, 55, 20)
    assert (got[2]["device"], got[2]["CO2_level"], got[2]["humidity"], got[2]["temperature"]) == (None, None, None, None)
    assert got[3]["device"] is None and got[3]["humidity"] is None
    assert got[4]["humidity"] is None and got[4]["temperature"] is None
    assert (got[11]["device"], got[11]["CO2_level"]) == (" a ", -5)


def test_quarantine_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in quarantine_lines(frame(spark)).collect()}
    assert got == {5: "empty", 6: "empty", 7: "malformed", 8: "not_object", 9: "not_object", 10: "not_object"}


def test_every_line_lands_once(spark):
    df = frame(spark)
    assert decode_lines(df).count() + quarantine_lines(df).count() == df.count()
