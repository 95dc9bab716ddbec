"""Which payloads count as one JSON object with a text. The payloads are made up for the test."""

from tonefield.functions.posts import parsed_text, reject_reason, text_is_string, text_value

PAYLOADS = {
    '{"text":"ok"}\r\n': ("ok", None),
    '{"text":"a"} xyz': (None, "malformed"),
    "{'text':'a'}": (None, "malformed"),
    '{"text":"a"} {"text":"b"}': (None, "malformed"),
    '{"text":"a"},{"text":"b"}': (None, "malformed"),
    '{"text":"a","x":NaN}': (None, "malformed"),
    '{"text":"a"},null': (None, "malformed"),
    '{"text":"a"}],[{}': (None, "malformed"),
    '{"text":"a"}] x': (None, "malformed"),
    '{"text":"a","x":[1,': (None, "malformed"),
    '{"id":1,"id":1,"text":"a"}': ("a", None),
    '{"text":"a","text":"b"}': ("b", None),
    '{"text":"b","text":2}': (None, "no_text"),
    '{"user":{"text":"c"},"text":"\\ud83d\\ude00\\u00e9"}': ("\U0001f600é", None),
    '["text"]': (None, "no_text"),
    '[{"text":"a"}]': (None, "no_text"),
    "5": (None, "no_text"),
    '"text"': (None, "no_text"),
    "null": (None, "no_text"),
    "{} junk": (None, "malformed"),
    '{"text":null}': (None, "no_text"),
    '{"text":1}': (None, "no_text"),
    "\r\n": (None, "empty"),
}


def test_only_one_json_object_has_a_text(spark):
    from pyspark.sql import functions as F

    text = parsed_text("p")
    rows = spark.createDataFrame([(p,) for p in PAYLOADS], "p string").select(
        "p", F.when(text_is_string(text), text_value(text)), reject_reason("p", text)).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == PAYLOADS


def test_latest_posts_have_whole_ids(spark):
    from pyspark.sql import functions as F

    from tonefield.sources.posts import latest_posts

    payloads = [  # offset, hour of arrival, payload
        (1, 1, '{"id":5,"text":"old"}'), (2, 2, '{"id":5,"text":"new","in_reply_to_status_id":7}'),
        (2, 2, '{"id":5,"text":"new","in_reply_to_status_id":7}'), (3, 1, '{"id":9223372036854775807,"text":"big"}'),
        (4, 1, '{"id":9223372036854775808,"text":"too big"}'), (5, 1, '{"id":1.0,"text":"fraction"}'),
        (6, 1, '{"id":1e3,"text":"exponent"}'), (7, 1, '{"id":"8","text":"string"}'), (8, 1, '{"id":8,"text":null}'),
        (9, 1, '{"id":6,"text":"a","in_reply_to_status_id":"5"}'), (10, 1, None)]
    feed = spark.createDataFrame(payloads, "msg_offset long, hour long, payload string").select(
        "msg_offset", "payload", F.lit("t").alias("topic"), F.lit(0).alias("partition_no"),
        F.timestamp_seconds(F.col("hour") * 3600).alias("received_at"))
    found = {tuple(r) for r in latest_posts(feed).collect()}
    assert found == {(5, 7, "new"), (9223372036854775807, None, "big"), (6, None, "a")}
