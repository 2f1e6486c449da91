import csv
import os
import random

import pytest

from supplysentry.sources.csv import NULL_TOKENS, read_csv
from supplysentry.sources.ingest import create_database, load_directory, load_summary, load_table, table_row_counts


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_tokens_quotes_types_and_names(spark, workdir):
    path = os.path.join(workdir, "x.csv")
    write(path, 'Trial Alias,"Months (Jan, Feb.. Dec)",n,q,flag,when,note\n'
                'CT-1,"5, 4, NA",1,1.5,true,2025-01-02,NA\n'
                'CT-2,"x ""y""",NA,2,False,2025-01-03,NA or not\n'
                'CT-3,,3,,,2025-01-04,\n')
    df = read_csv(spark, path)
    assert df.columns == ["Trial Alias", "Months (Jan, Feb.. Dec)", "n", "q", "flag", "when", "note"]
    assert dict(df.dtypes) == {"Trial Alias": "string", "Months (Jan, Feb.. Dec)": "string", "n": "bigint", "q": "double",
                               "flag": "boolean", "when": "string", "note": "string"}
    rows = df.collect()
    assert rows[0]["Months (Jan, Feb.. Dec)"] == "5, 4, NA" and rows[1]["Months (Jan, Feb.. Dec)"] == 'x "y"'
    assert rows[1]["n"] is None and rows[2]["q"] is None and rows[0]["note"] is None and rows[1]["note"] == "NA or not"


def test_directory_ingest_manifest(spark, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    write(os.path.join(src, "a-b.csv"), "k,v\n1,x\n1,x\n")
    write(os.path.join(src, "notes.txt"), "not an extract\n")
    write(os.path.join(src, "c.csv"), "")
    write(os.path.join(src, "a_b.csv"), "k\n2\n")
    write(os.path.join(src, "upper.CSV"), "k\n3\n")
    db = create_database(spark, "ingest_test_db", os.path.join(workdir, "db"))
    manifest = {r.file_name: r for r in load_directory(spark, src, db).collect()}
    assert set(manifest) == {"a-b.csv", "a_b.csv", "c.csv"}
    assert (manifest["a-b.csv"].table_name, manifest["a-b.csv"].loaded, manifest["a-b.csv"].row_count) == ("a_b", True, 2)
    assert not manifest["c.csv"].loaded and not manifest["a_b.csv"].loaded
    s = load_summary(load_directory(spark, src, db)).collect()[0]
    assert (s.total_files, s.loaded, s.failed, s.total_rows, s.tables) == (3, 1, 2, 2, ["a_b"])
    assert [tuple(r) for r in table_row_counts(spark, db).collect()] == [("a_b", 2)]


def test_missing_or_empty_directory_raises(spark, workdir):
    with pytest.raises(FileNotFoundError):
        load_directory(spark, os.path.join(workdir, "nope"))
    with pytest.raises(FileNotFoundError):
        load_directory(spark, workdir)


def test_write_modes(spark, workdir):
    db = create_database(spark, "modes_test_db", os.path.join(workdir, "db"))
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    name = f"{db}.t"
    assert load_table(df, name, "replace") == 3
    assert load_table(df, name, "append") == 3 and spark.table(name).count() == 6
    assert load_table(df, name, "fail") == -1 and spark.table(name).count() == 6
    assert load_table(df, name, "replace") == 3 and spark.table(name).count() == 3


def test_failed_replace_keeps_the_old_rows(spark, workdir):
    db = create_database(spark, "failed_replace_db", os.path.join(workdir, "db"))
    name = f"{db}.t"
    assert load_table(spark.range(3), name, "replace") == 3
    broken = spark.range(100).selectExpr("if(id = 99, raise_error('stopped halfway'), id) AS id")
    assert load_table(broken, name, "replace") == -1
    assert sorted(r.id for r in spark.table(name).collect()) == [0, 1, 2]
    assert [t.name for t in spark.catalog.listTables(db)] == ["t"]


def test_surplus_fields_fail_the_file_and_quoted_line_breaks_load(spark, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    write(os.path.join(src, "wide.csv"), "a,b\n1,2\n3,4,surplus\n")
    write(os.path.join(src, "breaks.csv"), 'n,note\n1,"two\nlines"\n2,one\n')
    write(os.path.join(src, "short.csv"), "a,b\n1\n")
    db = create_database(spark, "surplus_db", os.path.join(workdir, "db"))
    manifest = {r.file_name: r for r in load_directory(spark, src, db).collect()}
    assert not manifest["wide.csv"].loaded and "surplus" in manifest["wide.csv"].error
    assert sorted(map(tuple, spark.table(f"{db}.breaks").collect())) == [(1, "two\nlines"), (2, "one")]
    assert [tuple(r) for r in spark.table(f"{db}.short").collect()] == [(1, None)]


@pytest.mark.parametrize("row", ["3,4,,99", "3,4,", '3,"4",,', '"3\n5",4,,99', "3,,,"])
def test_any_surplus_field_fails(spark, workdir, row):
    path = os.path.join(workdir, "wide.csv")
    write(path, f"a,b\n1,2\n{row}\n")
    with pytest.raises(Exception, match="more fields than the header"):
        read_csv(spark, path).collect()


def test_records_with_line_breaks_are_read_in_ranges(spark, workdir):
    rng = random.Random(1)
    parts = ["a", "é", ",", '"', "\n", "\n\n", " ", "NA", "\\"]
    rows = [[str(i), "".join(rng.choice(parts) for _ in range(rng.randint(0, 30))), f"x{i}"] for i in range(400)]
    rows[200][1] = "long\n" * 2000  # spans several ranges
    path = os.path.join(workdir, "breaks.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([["n", "some note", "end"], *rows])
    settings = {"spark.sql.files.maxPartitionBytes": "1500", "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        got = sorted(map(tuple, read_csv(spark, path).collect()))
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert got == [(int(n), None if note in NULL_TOKENS else note, end) for n, note, end in rows]


def test_a_field_that_never_ends_fails_its_file(spark, workdir):
    path = os.path.join(workdir, "open.csv")
    write(path, 'a,b\n1,"2\n3,4\n')
    with pytest.raises(Exception, match="ends inside a quoted field"):
        read_csv(spark, path).collect()


def test_an_extract_in_parts_loads_as_one_table(spark, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(os.path.join(src, "in-parts.csv"))
    os.makedirs(os.path.join(src, "none.csv"))
    write(os.path.join(src, "in-parts.csv", "part-0.csv"), 'n,note\n1,"two\nlines"\n2,one\n')
    write(os.path.join(src, "in-parts.csv", "part-1.csv"), 'n,note\n3,"a ""b""\n"\n')
    write(os.path.join(src, "in-parts.csv", "_SUCCESS"), "")
    db = create_database(spark, "parts_db", os.path.join(workdir, "db"))
    manifest = [tuple(r)[:4] for r in load_directory(spark, src, db).collect()]
    assert manifest == [("in-parts.csv", "in_parts", True, 3), ("none.csv", "none", False, None)]
    assert load_summary(load_directory(spark, src, db)).first().total_rows == 3
    assert [tuple(r) for r in table_row_counts(spark, db).collect()] == [("in_parts", 3)]
    assert sorted(map(tuple, spark.table(f"{db}.in_parts").collect())) == [(1, "two\nlines"), (2, "one"), (3, 'a "b"\n')]


def test_records_with_line_breaks_are_not_shuffled(spark, workdir):
    path = os.path.join(workdir, "breaks.csv")
    write(path, "n,note\n" + "".join(f'{i},"line\n{i}"\n' for i in range(30_000)))
    assert [r.n for r in read_csv(spark, path).collect()] == list(range(30_000))
