import os
import tempfile

from pyspark.sql import types as T

from quarry.sources.csv import read_csv_folder, read_csv_typed

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("at", T.TimestampNTZType())])


def test_typed_read_quarantines_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="quarry-csv-")
    # Made-up rows: quoted commas, doubled quotes, a line break, an empty field and a malformed id.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write('id,text,at\n1,"a, b ""q""",2020-01-02 03:04:05\n2,"line\nbreak",\n'
                'x,bad,2020-01-01 00:00:00\n3,,2021-05-06 07:08:09\n')
    good, bad = read_csv_typed(spark, folder, SCHEMA)
    rows = sorted(good.collect(), key=lambda r: r["id"])
    assert [r["id"] for r in rows] == [1, 2, 3]
    assert rows[0]["text"] == 'a, b "q"' and rows[1]["text"] == "line\nbreak" and rows[2]["text"] is None
    assert rows[1]["at"] is None
    assert bad.count() == 1


def test_folder_stacks_by_name(spark):
    folder = tempfile.mkdtemp(prefix="quarry-csvdir-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("id,text\n1,x\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("text,at,id\ny,2020-01-01 00:00:00,2\n")
    rows = sorted(read_csv_folder(spark, folder, SCHEMA).collect(), key=lambda r: r["id"])
    assert [(r["id"], r["text"]) for r in rows] == [(1, "x"), (2, "y")]
    assert rows[0]["at"] is None and rows[1]["at"] is not None
