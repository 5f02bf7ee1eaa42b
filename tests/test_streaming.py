"""A drop that lands in several files, over several runs of the stream, loads as one."""

from pitwall.operators.tables import Warehouse
from pitwall.plans import ingest
from pitwall.plans.compare import differences
from pitwall.sources import datasets as D
from pitwall.streaming import drops


def rows(spark, date, first):
    """Made-up results: the second file repeats each race and driver under a lower id, which then counts."""
    values = [{"resultId": first + i, "raceId": i % 7, "driverId": i % 20, "constructorId": 1, "points": float(i), "file_date": date}
              for i in range(140)]
    return spark.createDataFrame([tuple(v.get(c) for c in D.RESULTS.landing_schema.fieldNames()) for v in values], D.RESULTS.landing_schema)


def test_files_of_a_drop_are_applied_together(spark, workdir, monkeypatch):
    source, wh = f"{workdir}/in", Warehouse(spark, f"{workdir}/stream")
    ingest.declare_processed(wh)
    parts = {"2024-01-07": [rows(spark, "2024-01-07", 1000), rows(spark, "2024-01-07", 0)], "2024-01-14": [rows(spark, "2024-01-14", 500)]}

    def land(date, part):
        part.repartition(3).write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", part is parts[date][-1]).parquet(
            f"{source}/{date}")

    def run():
        return drops.stream_ingest(spark, wh, source, D.RESULTS, f"{workdir}/checkpoint")

    land("2024-01-07", parts["2024-01-07"][0])
    assert run().count() == 0  # the drop isn't complete yet
    land("2024-01-07", parts["2024-01-07"][1])
    with monkeypatch.context() as patch:  # a stop after the merge, before it is noted
        patch.setattr(drops, "_note", lambda wh, ledger, noted, note=drops._note: note(wh, ledger, noted) if ledger == "arrived" else 1 / 0)
        try:
            run()
        except ZeroDivisionError:
            pass
    land("2024-01-14", parts["2024-01-14"][0])
    streamed = run().drop("ingestion_date").collect()
    assert run().count() == len(streamed)

    batch = Warehouse(spark, f"{workdir}/batch")
    for date, files in parts.items():
        whole = files[0] if len(files) == 1 else files[0].unionByName(files[1])
        ingest.load_rows(batch, D.RESULTS, whole, date)
    assert differences(streamed, batch.read("processed", "results").drop("ingestion_date").collect()) == []
