import random

from pyspark.sql import functions as F

from spendlens.operators import campaign_metrics, portfolio_summary
from spendlens.streaming import (
    current_metrics,
    latest_summary,
    read_fact_stream,
    snapshot_metrics,
    start_campaign_metrics,
    start_efficiency_summary,
)

from tests.conftest import rows

SCHEMA = "campaign_id bigint, cost_eur double, conversions bigint, loaded_at timestamp_ntz"


def fact_chunks(spark, n_chunks=4, per_chunk=300, seed=9):
    rng = random.Random(seed)
    chunks = []
    for c in range(n_chunks):
        data = [
            (
                rng.choice([1, 2, 3, 4, 5, None, 1, 1]),
                rng.choice([None, float("nan"), float(rng.randint(-5, 200))]),
                rng.choice([None, 0, 1, 3, 10, -1]),
                None,
            )
            for _ in range(per_chunk)
        ]
        chunks.append(spark.createDataFrame(data, SCHEMA))
    return chunks


def test_stream_metrics_equal_batch_metrics_and_resume(spark, tmp_path):
    chunks = fact_chunks(spark)
    source = str(tmp_path / "source")
    for chunk in chunks[:2]:
        chunk.coalesce(1).write.mode("append").parquet(source)
    schema = chunks[0].schema
    changes, checkpoint = str(tmp_path / "changes"), str(tmp_path / "ck")
    stream = read_fact_stream(spark, source, schema, files_per_batch=1)
    start_campaign_metrics(stream, changes, checkpoint, available_now=True).awaitTermination()
    partial = chunks[0].unionByName(chunks[1])
    assert rows(current_metrics(spark, changes)) == rows(campaign_metrics(partial))
    # Resume from the checkpoint after more files arrive: nothing lost or counted twice.
    for chunk in chunks[2:]:
        chunk.coalesce(1).write.mode("append").parquet(source)
    stream = read_fact_stream(spark, source, schema, files_per_batch=1)
    start_campaign_metrics(stream, changes, checkpoint, available_now=True).awaitTermination()
    everything = chunks[0]
    for chunk in chunks[1:]:
        everything = everything.unionByName(chunk)
    assert rows(current_metrics(spark, changes)) == rows(campaign_metrics(everything))
    epochs = {r[0] for r in spark.read.parquet(changes).select("epoch").distinct().collect()}
    assert len(epochs) == 4


def test_stream_summary_equals_batch_summary(spark, tmp_path):
    chunks = fact_chunks(spark, seed=4)
    source = str(tmp_path / "source")
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(source)
    stream = read_fact_stream(spark, source, chunks[0].schema, files_per_batch=2)
    summaries = str(tmp_path / "summary")
    start_efficiency_summary(stream, summaries, str(tmp_path / "ck"), available_now=True).awaitTermination()
    everything = chunks[0]
    for chunk in chunks[1:]:
        everything = everything.unionByName(chunk)
    assert rows(latest_summary(spark, summaries)) == rows(portfolio_summary(campaign_metrics(everything)))
    assert spark.read.parquet(summaries).where(F.col("total") > 0).count() == 2


def test_summary_signals_when_the_alert_turns_off(spark, tmp_path, caplog):
    source = str(tmp_path / "source")
    flagged = [(1, 50.0, 1, None)]
    efficient = [(i, 1.0, 1, None) for i in range(2, 100)]
    spark.createDataFrame(flagged, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    schema = spark.read.parquet(source).schema
    summaries, checkpoint = str(tmp_path / "summary"), str(tmp_path / "ck")
    with caplog.at_level("WARNING", logger="spendlens.streaming.metrics"):
        for _ in range(2):  # the second run finds nothing new
            start_efficiency_summary(
                read_fact_stream(spark, source, schema, files_per_batch=1), summaries, checkpoint, available_now=True
            ).awaitTermination()
    assert ["turned on" in r.getMessage() for r in caplog.records] == [True]
    assert latest_summary(spark, summaries).first()["alert"] is True
    spark.createDataFrame(efficient, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    with caplog.at_level("WARNING", logger="spendlens.streaming.metrics"):
        start_efficiency_summary(
            read_fact_stream(spark, source, schema, files_per_batch=1), summaries, checkpoint, available_now=True
        ).awaitTermination()
    assert latest_summary(spark, summaries).first()["alert"] is False
    assert any("turned off" in r.getMessage() for r in caplog.records)


def test_snapshots_bound_what_readers_scan(spark, tmp_path):
    chunks = fact_chunks(spark, seed=12)
    source, changes = str(tmp_path / "source"), str(tmp_path / "changes")
    snapshots, checkpoint = str(tmp_path / "snapshots"), str(tmp_path / "ck")
    schema = chunks[0].schema
    everything = None
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.mode("append").parquet(source)
        everything = chunk if everything is None else everything.unionByName(chunk)
        stream = read_fact_stream(spark, source, schema, files_per_batch=1)
        start_campaign_metrics(stream, changes, checkpoint, available_now=True).awaitTermination()
        if i == 1:
            assert snapshot_metrics(spark, changes, snapshots) == 1
    assert rows(current_metrics(spark, changes, snapshots)) == rows(campaign_metrics(everything))
    assert rows(current_metrics(spark, changes)) == rows(campaign_metrics(everything))
