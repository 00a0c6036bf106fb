"""Connector options and record shapes; live brokers are not exercised."""


from conftest import tables
from tickwise.plans import frames as PF
from tickwise.sources import kafka as K


def test_source_options_start_latest_and_keep_offsets_in_checkpoint():
    opts = K.kafka_source_options("b:9092", "ticks", group_id="g", max_offsets_per_trigger=1000)
    assert opts == {"kafka.bootstrap.servers": "b:9092", "subscribe": "ticks", "startingOffsets": "latest",
                    "failOnDataLoss": "true", "includeHeaders": "true", "kafka.group.id": "g", "maxOffsetsPerTrigger": "1000"}
    assert K.kafka_sink_options("b:9092", "ticks") == {"kafka.bootstrap.servers": "b:9092", "topic": "ticks"}


def test_ingest_records_have_the_sink_shape(spark):
    records = K.to_kafka_records(PF.ticker_ingest(spark, tables("sf0.001")))
    assert records.dtypes == [("key", "string"), ("value", "string"), ("headers", "array<struct<key:string,value:binary>>")]
    row = records.first()
    assert row.value.startswith('{"type":') and row.key in row.value
    assert row.headers[0].key == "frame_seq" and int(row.headers[0].value) > 0


def test_landed_topic_has_the_source_shape(spark):
    from tickwise.schemas import TICK_RECORDS
    landed = spark.read.parquet(f"{tables('sf0.001')}/tick_records.parquet")
    assert [f.name for f in landed.schema.fields] == [f.name for f in TICK_RECORDS.fields]


def test_feed_lines_have_numbers_of_their_own(spark, scratch_dir):
    import os
    from tickwise.sources.feed import LINES, read_feed_lines
    feed, register = (os.path.join(scratch_dir, name) for name in ("feed", "files"))
    os.makedirs(feed)
    lines = [f"message {i % 7}" for i in range(5000)]  # identical messages recur
    save = lambda name, when: (open(os.path.join(feed, name), "w").write("\n".join(lines) + "\n"), os.utime(os.path.join(feed, name), (when, when)))
    save("b.txt", 1000)
    save("a.txt", 2000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")  # many pieces to a file
    try:
        frames = read_feed_lines(spark, feed, register)
        assert frames.rdd.getNumPartitions() > 1
        want = {(number * LINES + i, line.encode()) for number in (1, 2) for i, line in enumerate(lines)}
        assert {(r.frame_seq, bytes(r.frame)) for r in frames.collect()} == want and frames.count() == len(want)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    save("0.txt", 500)  # an older file that lands late does not move the others
    again = {(r.frame_seq, bytes(r.frame)) for r in read_feed_lines(spark, feed, register).collect()}
    assert again == want | {(3 * LINES + i, line.encode()) for i, line in enumerate(lines)}


def test_catalogs_saved_in_the_same_millisecond_stay_apart(spark, scratch_dir):
    import os
    from tickwise.sources.feed import read_catalog_responses
    for i in range(3):
        path = os.path.join(scratch_dir, f"{i}.json")
        with open(path, "w") as f:
            f.write("[]")
        os.utime(path, (5, 5 + i // 2))
    assert sorted(r.snapshot_id for r in read_catalog_responses(spark, scratch_dir).collect()) == [5_000_000, 5_000_001, 6_000_000]
