import datetime as dt
from feedloom import schemas
from feedloom.sources import inputs

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
POST = '{"text":"hi","retweet_count":7,"user":{"screen_name":"ann","followers_count":"5"},"entities":{"hashtags":[{"text":"a"},{"text":null}]}}'


def lines(spark):
    # Made-up feed lines: a post, its re-send after a reconnect, a notice, a cut-off
    # line, a blank line, a JSON array, and a landed copy of the first post.
    rows = [
        (1, 1, T0, POST),
        (2, 2, T0 + dt.timedelta(minutes=5), POST),
        (3, 2, T0, '{"delete":{"status":{"id":1}}}'),
        (4, 2, T0, '{"text":"cut'),
        (5, 2, T0, "   "),
        (6, 2, T0, '[{"text":"x"}]'),
        (1, 1, T0, POST),
    ]
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def test_posts_of_line_files_are_those_of_parsed_lines(spark, scratch):
    # Made-up lines, good and bad.
    post = '{"id": 7, "text": "hi", "user": {"screen_name": "a"}}'
    lines = [post, post + " tail", post + post, post[:-3], "", "  ", '{"delete": {"status": {"id": 7}}}', "[1]", '{"text": "b", "extra": 1}']
    with open(f"{scratch}/lines.json", "w") as file:
        file.write("\n".join(lines))
    want = [("a", "hi", 7), (None, "b", None)]
    columns = ("user.screen_name", "text", "provider_id")
    assert [tuple(r) for r in inputs.read_posts(spark, scratch).select(*columns).collect()] == want
    stream = inputs.read_posts(spark, scratch, streaming=True).select(*columns)
    stream.writeStream.format("memory").queryName("line_posts").trigger(availableNow=True).start().awaitTermination()
    assert [tuple(r) for r in spark.table("line_posts").collect()] == want
