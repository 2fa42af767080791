from tracklake.streaming.runner import StopStream, await_termination, start_stream


def test_stop_stream_terminates_cleanly_and_replays_batch_on_restart(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/input")
    stream_df = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/input")
    seen_batches = []

    def stop_on_first_call(batch_df, batch_id):
        seen_batches.append((batch_id, batch_df.count()))
        if len(seen_batches) == 1:
            raise StopStream

    for _ in range(3):
        query = start_stream(stream_df, f"{tmp_path}/job", stop_on_first_call)
        await_termination(query)
        assert query.exception() is None
    assert seen_batches == [(0, 5), (0, 5)]
