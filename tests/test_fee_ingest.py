from ledgerlake import config
from ledgerlake.plans import fee_ingest

HEAD = "charge_id;property_id;due_date;amount;payer;status"


def _lines(spark, files: dict[str, list[str]]):
    """Made-up fee files as lines."""
    return spark.createDataFrame([(f, i, t) for f, texts in files.items() for i, t in enumerate(texts, 1)],
                                 "file_name string, line_number int, line string")


def test_each_file_lands_once_and_refused_files_are_recorded(spark):
    root = config.work_dir(spark, "fee-ingest-test")
    files = {"a.csv": [HEAD, "1;2;2024-01-01;3,50;x;paid", "1;2;2024-01-01;3,50;x;paid"], "bad.csv": ["id;amount", "1;2"],
             "notes.txt": ["not a fee file"]}
    fee_ingest.land_new_files(_lines(spark, files), root, 1)
    files["b.csv"] = ["property_id;charge_id;due_date;amount;payer;status", "7;8;2024-01-02;1.00;y;open"]
    fee_ingest.land_new_files(_lines(spark, files), root, 2)
    # A run that broke off before its files were recorded: its rows do not count.
    fee_ingest.landed_charges(spark, root).write.parquet(f"{root}/csv_data/load=broken")
    fee_ingest.land_new_files(_lines(spark, files), root, 3)
    found = {r.file_name: (r.run, r.status, r.rows_landed, r.amount_total and float(r.amount_total))
             for r in fee_ingest.file_report(spark, root).collect()}
    assert found == {"a.csv": (1, "landed", 2, 7.0), "bad.csv": (1, "rejected", 0, None), "b.csv": (2, "landed", 1, 1.0)}
