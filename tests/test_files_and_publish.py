"""Whole-file JSON and CSV sources as round trips through a fresh folder, and
the versioned publish: readers keep the old version when a write fails."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rollbook.plans.load import publish_snapshots
from rollbook.plans import publish
from rollbook.plans.publish import expire_versions, lease, new_version, publish_tables, write_version
from rollbook.sources.files import read_csv_records, read_json_records
from rollbook.sources.tables import LISTINGS_TABLE, read_table

FIELDS = ["name", "title", "office", "address", "phone"]


def fresh_dir():
    return tempfile.mkdtemp(prefix="rollbook-files-", dir=os.environ.get("TMPDIR", "/tmp"))


def rows(df):
    return sorted((tuple(r) for r in df.select(*FIELDS).collect()),
                  key=lambda r: [(v is None, v or "") for v in r])


def as_person(df):
    return df.select(
        F.col("name"), F.col("title").alias("jobTitle"),
        F.struct(F.col("office").alias("name")).alias("worksFor"),
        F.struct(F.col("address").alias("streetAddress")).alias("address"),
        F.col("phone").alias("telephone"))


def test_json_lines_round_trip(spark, table_dir):
    records = read_table(spark, table_dir, LISTINGS_TABLE).select(*FIELDS)
    out = f"{fresh_dir()}/json"
    as_person(records).write.json(out)
    assert rows(read_json_records(spark, out)) == rows(records)
    inferred = read_json_records(spark, out, schema=None)
    assert inferred.columns == FIELDS


def test_json_array_files(spark):
    # Made-up files for the test: one JSON array per file, a record missing
    # fields and one with a number for a phone.
    folder = fresh_dir()
    with open(f"{folder}/a.json", "w") as f:
        f.write('[{"name": "A", "jobTitle": "T", "worksFor": {"name": "O"},\n'
                '  "address": {"streetAddress": "1 Main"}, "telephone": "202"},\n'
                ' {"name": "B", "telephone": 2025550101}]\n')
    with open(f"{folder}/b.json", "w") as f:
        f.write('[{"name": "C", "worksFor": null}]')
    got = rows(read_json_records(spark, folder, multi_line=True))
    assert got == [("A", "T", "O", "1 Main", "202"), ("B", None, None, None, "2025550101"),
                   ("C", None, None, None, None)]


def test_csv_round_trip(spark, table_dir):
    records = read_table(spark, table_dir, LISTINGS_TABLE).select(*FIELDS)
    out = f"{fresh_dir()}/csv"
    records.write.options(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False).csv(out)
    # An empty field reads as null, as in the CSV drop rules.
    want = records.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in FIELDS])
    assert rows(read_csv_records(spark, out)) == rows(want)


def test_csv_quoted_line_breaks(spark):
    # Made-up file for the test: a quoted comma, a quoted line break and a
    # doubled quote.
    folder = fresh_dir()
    with open(f"{folder}/a.csv", "w") as f:
        f.write('name,title,office,address,phone\n'
                'Ann,Clerk,"North, East","1 Main\nSuite 2",202\n'
                '"Bob ""B""",Aide,West,,555\n')
    assert rows(read_csv_records(spark, folder)) == [
        ("Ann", "Clerk", "North, East", "1 Main\nSuite 2", "202"),
        ('Bob "B"', "Aide", "West", None, "555")]


def test_failed_publish_keeps_the_old_version(spark):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    publish_tables({"publish_probe": ("mart", good), "publish_probe_b": ("mart", good)})
    before = sorted(tuple(r) for r in spark.table("mart.publish_probe").collect())
    failing = good.select("id", F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure")))
                          .otherwise(F.col("v")).alias("v"))
    newer = spark.createDataFrame([(3, "c")], "id int, v string")
    with pytest.raises(Exception):
        publish_tables({"publish_probe": ("mart", newer), "publish_probe_b": ("mart", failing)})
    assert sorted(tuple(r) for r in spark.table("mart.publish_probe").collect()) == before
    publish_tables({"publish_probe": ("mart", newer), "publish_probe_b": ("mart", newer)})
    assert [tuple(r) for r in spark.table("mart.publish_probe").collect()] == [(3, "c")]


def test_one_csv_file_is_read_by_many_tasks(spark):
    # A made-up file: every third record spans lines, and some lines look like records of their own.
    people = [(f"P{i}", "T" if i % 3 else f'a\n"x",b,c,d,{i}\n\n', "O, 1", None if i % 2 else " ä ", str(i)) for i in range(4000)]
    folder = fresh_dir()
    with open(f"{folder}/big.csv", "w", newline="\r\n") as f:
        f.write("name,title,office,address,phone\n")
        for person in people:
            f.write(",".join('"' + (v or "").replace('"', '""') + '"' for v in person) + "\n")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10000b")
    try:
        got = read_csv_records(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        people = [(n, t.replace("\n", "\r\n"), *rest) for n, t, *rest in people]
        assert rows(got) == sorted(people, key=lambda r: [(v is None, v or "") for v in r])
    finally:
        spark.conf.set(setting, before)
    with open(f"{folder}/bad.csv", "w") as f:
        f.write('name,title,office,address,phone\nA,B,C,D,1\n"lost,B,C,D,2\n')
    with pytest.raises(Exception, match="unclosed_quote in line 3"):
        read_csv_records(spark, folder).collect()


@pytest.mark.parametrize("indent", [None, 1])
def test_one_json_array_is_read_by_many_tasks(spark, indent):
    # A made-up array on one line or many, with brackets and quotes in strings and elements that are no objects.
    people = [{"name": ['}]"', "{[", "\\", '\\"}'][i % 4] + str(i), "worksFor": {"name": "}"} if i % 3 else None, "telephone": i,
               "more": [{"x": {}}, "]"]} for i in range(1500)]
    mixed = [x for p in people for x in ([5, "}", p] if p["telephone"] % 7 == 0 else [p])]
    folder = fresh_dir()
    for name, array in {"a": mixed, "b": people[:3] + ["}"], "c": [], "d": ["{"]}.items():
        with open(f"{folder}/{name}.json", "w") as f:
            json.dump(array, f, indent=indent)
    want = sorted((p["name"], p["worksFor"] and "}", str(p["telephone"])) for p in people + people[:3])
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "5000b")
    try:
        assert sorted(tuple(r) for r in read_json_records(spark, folder, multi_line=True).select(
            "name", "office", "phone").collect()) == want
        for bad in ('[{"name": "A"},]', '[{"name": "A"} {"name": "B"}]', '[{"name": "A"}', '[{"name": "A"}]]', '[{"name": "A}]'):
            odd = fresh_dir()
            with open(f"{odd}/bad.json", "w") as f:
                f.write(bad)
            with pytest.raises(Exception, match="not a JSON record"):
                read_json_records(spark, odd, multi_line=True).collect()
    finally:
        spark.conf.set(setting, before)


def _ids(spark, *tables):
    return [[r["id"] for r in spark.table(f"mart.{table}").collect()] for table in tables]


def test_tables_of_a_publish_switch_together(spark, monkeypatch):
    names = ("switch_a", "switch_b", "switch_c")
    publish_tables({n: ("mart", spark.range(1, 2)) for n in names})
    assert _ids(spark, *names) == [[1]] * 3

    def broken(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(publish, "commit", broken)
        with pytest.raises(OSError):
            publish_tables({n: ("mart", spark.range(2, 3)) for n in names})
    assert _ids(spark, *names) == [[1]] * 3  # written, but not committed
    with monkeypatch.context() as patch:
        patch.setattr(publish, "ensure_layer", broken)
        with pytest.raises(OSError):
            publish_tables({n: ("mart", spark.range(3, 4)) for n in names})
    assert _ids(spark, *names) == [[3]] * 3  # committed, before any view was touched
    publish_tables({"switch_b": ("mart", spark.range(4, 5))})
    assert _ids(spark, *names) == [[3], [4], [3]]


def test_expiry_spares_versions_in_use(spark):
    made = [publish_tables({"expiry_a": ("mart", spark.range(i, i + 1)), "expiry_b": ("mart", spark.range(i, i + 1))},
                           f"2025010{i}T000000-made-up") for i in (1, 2)]
    held = lease(spark, ["mart.expiry_a"])["mart.expiry_a"]
    made += [publish_tables({"expiry_a": ("mart", spark.range(i, i + 1)), "expiry_b": ("mart", spark.range(i, i + 1))},
                            f"2025010{i}T000000-made-up") for i in (3, 4)]
    unfinished = write_version(spark.range(5), "mart", "expiry_a", "20250105T000000-made-up")

    def expired(**options):
        return {r["path"]: r["reason"] for r in expire_versions(spark, **options).collect() if "/expiry_" in r["path"]}

    first = expired(in_use=["20250103T000000-made-up"])
    assert [[first[paths[n]] for n in ("expiry_a", "expiry_b")] for paths in made] == [
        [None, None], ["leased", None], ["in use", "in use"], ["current", "current"]]
    assert first[unfinished] == "not committed"
    assert {path: os.path.exists(path) for path in first} == {path: reason is not None for path, reason in first.items()}
    assert [r["id"] for r in held.collect()] == [2] and _ids(spark, "expiry_a", "expiry_b") == [[4], [4]]
    assert expired()[made[2]["expiry_a"]] is None and made[0]["expiry_a"] not in expired()


def test_publish_gate_refuses_empty_and_all_null_snapshots(spark):
    # Made-up raw rows for the test: snapshot 1 is good, snapshot 2 has no
    # phone on any row, snapshot 3 was announced but produced no rows.
    rows_df = spark.createDataFrame(
        [(1, "A", "T", "O", None, "2025550101"), (1, "B", "T", "O", "x", None),
         (2, "C", "T", "O", "y", None)],
        "snapshot_id long, name string, title string, office string, address string, "
        "phone string")
    snapshots = spark.createDataFrame([(1,), (2,), (3,)], "snapshot_id long")
    done = publish_snapshots(rows_df, snapshots, "probe")
    checks = {r["snapshot_id"]: r for r in done.checks.collect()}
    assert checks[1]["publish"] and checks[1]["refused"] is None
    assert not checks[2]["publish"] and checks[2]["refused"] == "all_null:phone"
    assert not checks[3]["publish"] and checks[3]["refused"] == "no_rows"
    manifests = spark.read.parquet(done.manifest_path).collect()
    assert [(m["snapshot_id"], m["source"]) for m in manifests] == [(1, "probe")]
    assert manifests[0]["path"] == f"{done.raw_path}/snapshot_id=1"
    assert sorted(r["name"] for r in spark.read.parquet(manifests[0]["path"]).collect()) == ["A", "B"]


def test_files_follow_the_size_of_each_snapshot(spark):
    names = "snapshot_id long, name string, title string, office string, address string, phone string"
    text = F.sha2(F.col("id").cast("string"), 256)
    # One snapshot holds half of the rows; 40 others share the rest.
    rows_df = (spark.range(0, 40_000, 1, 16)
               .select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 80).alias("snapshot_id"),
                       *[text.alias(c) for c in FIELDS]).to(spark.createDataFrame([], names).schema))
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1MB")
    try:
        path = write_version(rows_df, "raw", "file_probe", new_version(), ("snapshot_id",))
    finally:
        spark.conf.set(setting, before)
    files = {d: len([f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")])
             for d in os.listdir(path) if d.startswith("snapshot_id=")}
    assert len(files) == 41 and files.pop("snapshot_id=0") > 1
    assert sum(files.values()) < 3 * len(files)
    assert spark.read.parquet(path).count() == 40_000
