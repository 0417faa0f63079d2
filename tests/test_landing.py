"""Feed landing: the landed files read back give the envelope lines of the batch transform."""


def test_receive_times_are_filtered_without_parsing_lines_again(spark):
    from candlelake.operators.landing import ingestion_times, receipts

    raw = spark.createDataFrame([('{"ingestion_time":"2026-03-03T12:00:00+03:00","stream":"s"}', "f"), ('{"stream":"s"}', "f"), ("[1]", "f")], "value string, file_name string")
    for rows in (ingestion_times(raw), receipts(raw)):
        assert rows.count() == 1
        plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert not [line for line in plan if "Filter" in line and "parseJson" in line]
