"""Parsed listings are shared by the models; only new landing files are parsed."""

import os
import shutil

from pyspark.sql import functions as F

from rollbook.plans.raw import stored_listings
from rollbook.sources.tables import LISTINGS_TABLE


def _rows(df):
    return sorted(map(str, df.collect()))


def test_each_landing_file_is_parsed_once(spark, data_root, tmp_path):
    tables = tmp_path / "landing tables"
    for name in (LISTINGS_TABLE, "directory_pages", "record_json", "csv_lines"):
        folder = tables / f"{name}.parquet"
        os.makedirs(folder)
        # Only the contents: the data folder may be read-only.
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), folder / "first.parquet")
    first = stored_listings(spark, str(tables))
    before = _rows(first)
    parsed = set(first.inputFiles())
    assert set(stored_listings(spark, str(tables)).inputFiles()) == parsed

    # Made-up landing files: a record, a JSON line, and the rest of a CSV record that the first file left open.
    new = {LISTINGS_TABLE: spark.createDataFrame([(1, -1, "New")], "record_id long, snapshot_id long, name string"),
           "record_json": spark.createDataFrame([(-2, 1, '{"name": "Json"}')],
                                                "snapshot_id long, line_no long, body string")}
    lines = ['name,title,office,address,phone', '"Csv', 'Person",a,b,c,1']
    csv = spark.createDataFrame([(-3, i + 1, line) for i, line in enumerate(lines)],
                                "snapshot_id long, line_no long, line string")
    for name, df in new.items():
        df.coalesce(1).write.mode("append").parquet(str(tables / f"{name}.parquet"))
    csv.where("line_no < 3").coalesce(1).write.mode("append").parquet(str(tables / "csv_lines.parquet"))
    grown = stored_listings(spark, str(tables))
    assert {r["name"] for r in grown.where("snapshot_id < 0").collect()} == {"New", "Json"}
    assert len(_rows(grown)) == len(before) + 2
    added = spark.read.parquet(*(f for f in set(grown.inputFiles()) - parsed if "/rows/" in f))
    assert added.count() == 2 and added.select("unit").distinct().count() == 2  # nothing else was parsed again

    csv.where("line_no = 3").coalesce(1).write.mode("append").parquet(str(tables / "csv_lines.parquet"))
    assert stored_listings(spark, str(tables)).where(F.col("name") == "Csv\nPerson").count() == 1

    for name in (LISTINGS_TABLE, "record_json", "csv_lines"):
        for file in os.listdir(tables / f"{name}.parquet"):
            if file.endswith(".parquet") and file != "first.parquet":
                os.remove(tables / f"{name}.parquet" / file)
    assert _rows(stored_listings(spark, str(tables))) == before
