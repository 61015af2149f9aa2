"""Splitting and checking CSV export objects."""

from convolens.plans.exports import parse_export_files, validate_export_files
from convolens.schema import REPORT_COLUMNS
from convolens.sources.csv_records import csv_records

HEADER = ",".join(REPORT_COLUMNS[:23] + ["year", "month"])


def _split(spark, *bodies):
    """Per body, its records as (fields, terminated)."""
    table = spark.createDataFrame(list(enumerate(bodies)), "path long, body string")
    found = [[] for _ in bodies]
    for r in csv_records(table).orderBy("path", "record_no").collect():
        assert r.record_no == len(found[r.path])
        found[r.path].append((r.fields, r.terminated))
    return found


def test_split_quotes_and_empties(spark):
    body = 'a,b,c\n"x,1","",\n"q""uote","l1\nl2",z\r\none\rfield,"\r\n",""""\n\n'
    assert _split(spark, body) == [[
        (["a", "b", "c"], True),
        (["x,1", "", None], True),
        (['q"uote', "l1\nl2", "z"], True),
        (["one\rfield", "\r\n", '"'], True),
        ([None], True),
    ]]


def test_split_cut_off_and_open_quote(spark):
    assert _split(spark, "a,b\n1,2", 'a,b\n1,"open', 'a,b\n1,"open\n', "", None) == [
        [(["a", "b"], True), (["1", "2"], False)],
        [(["a", "b"], True), (["1", "open"], False)],
        [(["a", "b"], True), (["1", "open\n"], False)],
        [],
        [],
    ]


def test_split_very_long_quoted_text(spark):
    text = 'say "hi", ' * 50_000
    body = 'a,b\n"' + text.replace('"', '""') + '",1\n'
    assert _split(spark, body)[0][1] == ([text, "1"], True)


def _exports(spark, bodies):
    rows = [(f"temp_report_load/r{i}/data.csv", f"r{i}", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "path string, run_id string, body string")


def test_parse_maps_by_header_and_rejects_damage(spark):
    # Made-up export objects: one good, one with a bad record and cut off at the end.
    good_row = ",".join(["2025-05-01 10:00:00.000000", "s1"] + [""] * 21 + ["2025", "5"])
    short_row = "2025-05-01 10:00:00.000000,s2"
    body1 = HEADER + "\n" + good_row + "\n"
    body2 = HEADER + "\n" + short_row + "\n" + good_row.replace("s1", "s3") + "\n" + good_row.replace("s1", "s4")
    df = parse_export_files(_exports(spark, [body1, body2]))
    got = sorted((r.path, r.record_no, r.sessionid, r.year, r.curp, r.lineanegocio) for r in df.collect())
    assert got == [
        ("temp_report_load/r0/data.csv", 1, "s1", "2025", None, None),
        ("temp_report_load/r1/data.csv", 2, "s3", "2025", None, None),
    ]
    v = {r.path: r for r in validate_export_files(_exports(spark, [body1, body2])).collect()}
    r0, r1 = v["temp_report_load/r0/data.csv"], v["temp_report_load/r1/data.csv"]
    assert (r0.header_columns, r0.records, r0.rejected, r0.complete, r0.positional_ok) == (25, 1, 0, True, False)
    assert (r1.records, r1.rejected, r1.complete, r1.has_contacts) == (1, 2, False, False)


def test_positional_header(spark):
    names = REPORT_COLUMNS[:20] + ["prestamoend", "flujoterminado", "year", "month"]
    v = validate_export_files(_exports(spark, [",".join(names) + "\n"])).first()
    assert (v.header_columns, v.positional_ok, v.records, v.complete) == (24, True, 0, True)


def test_split_agrees_with_csv_module_on_real_exports(spark, data_dir):
    import csv
    import io
    import itertools

    bodies = [r.body for r in spark.read.parquet(f"{data_dir}/sf0.01/export_files.parquet").select("body").collect()]
    checked = 0
    for body, records in zip(bodies, _split(spark, *bodies)):
        ours = [fields for fields, terminated in records if terminated]
        reader = csv.reader(io.StringIO(body, newline=""), strict=True)
        assert [[f or "" for f in fields] for fields in ours] == list(itertools.islice(reader, len(ours)))
        checked += len(ours)
    assert checked > 0
