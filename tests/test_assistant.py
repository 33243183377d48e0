"""Command routing against SQL, and transcripts by exact round trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsledger.plans import assistant
from opsledger.sources.tables import read_table
from tests.conftest import assert_same, duck, sf_dir

ROOTS = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("classify_commands", assistant.classify_commands_job, assistant.CLASSIFY_COMMANDS_SQL),
    ("resolve_commands", assistant.resolve_commands_job, assistant.RESOLVE_COMMANDS_SQL),
    ("command_log", assistant.command_log_job, assistant.COMMAND_LOG_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    path = sf_dir(root)
    assert_same(job(spark, path), duck(path), sql)


def test_routing_examples(spark):
    texts = ["  Open YouTube ", "open calc.exe", "open example.org", "open nowhere", "what is what is jazz",
             "who is", "play", "play music", "play jazz", "search", "search cats", "HELLO", "\n", None,
             "instagram", "stop", "weather in paris"]
    t = dt.datetime(2025, 5, 1, 13, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, 1, 1, t, t, x) for i, x in enumerate(texts)], assistant.SCHEMAS["utterances"])
    got = {r.utterance_id: (r.intent, r.argument, r.target)
           for r in assistant.resolve_commands(df).collect()}
    assert got[0] == ("open", "youtube", "https://youtube.com")
    assert got[1] == ("open", "calc.exe", "app:calculator")
    assert got[2] == ("open", "example.org", "https://example.org")
    assert got[3] == ("open", "nowhere", None)
    assert got[4] == ("lookup", "what is jazz", "jazz")
    assert got[5][0] == "fallback" and got[6][0] == "song_prompt" and got[7][0] == "song_prompt"
    assert got[8][2] == "https://www.youtube.com/results?search_query=jazz"
    assert got[9][0] == "search_prompt" and got[10][2] == "https://www.google.com/search?q=cats"
    assert got[11] == ("greeting", None, "Good afternoon")
    assert got[12][0] == "empty" and got[13][0] == "empty"
    assert got[14] == ("site", "instagram", "https://instagram.com")
    assert got[15][0] == "exit" and got[16][0] == "fallback"


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_transcripts_round_trip(spark, root, tmp_path):
    utterances = read_table(spark, sf_dir(root), "utterances")
    turns = assistant.session_turns(utterances)
    path = assistant.write_transcripts(assistant.render_transcripts(turns), str(tmp_path / "t"))
    parsed = assistant.parse_transcripts(spark, path)
    got = sorted((int(r.session), r.turn, r.ts.time().replace(second=0, microsecond=0), r.text)
                 for r in parsed.collect())
    from pyspark.sql import Window
    expect = turns.withColumn("n", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn"))).collect()
    want = sorted((r.conv_id, r.n, r.ts.astimezone(dt.timezone.utc).time().replace(second=0, microsecond=0)
                   if r.ts.tzinfo else r.ts.time().replace(second=0, microsecond=0),
                   (r.text or "").rstrip("\n")) for r in expect)
    assert len(got) == len(want)
    # The line format carries the time of day; dates are inferred from the header.
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == [w[3] for w in want]


def test_transcripts_roll_over_midnight(spark, tmp_path):
    # A made-up exported transcript spanning midnight.
    text = ("Conversation with Assistant\nExported: 2025-03-01 23:50:00\n" + "=" * 50 + "\n\n"
            "[11:50 PM] You: open gmail\n" + assistant.RULE + "\n[11:50 PM] Assistant: Opening gmail\nsecond line\n"
            + assistant.RULE + "\n[12:05 AM] You: time\n")
    path = tmp_path / "one.txt"
    path.write_text(text)
    rows = sorted(assistant.parse_transcripts(spark, str(path)).collect(), key=lambda r: r.turn)
    assert [(r.role, r.text) for r in rows] == [("You", "open gmail"), ("Assistant", "Opening gmail\nsecond line"),
                                               ("You", "time")]
    assert rows[2].ts == dt.datetime(2025, 3, 2, 0, 5) and rows[0].session is None


def test_messages_that_look_like_markup(spark, tmp_path):
    # Made-up chat turns, among them quoted transcripts.
    quoted = "\n".join(["see:", "Conversation with Ann", "Session: 9", "[10:00 AM] You: hi", assistant.RULE, "\\[1:00 PM] Bo: x",
                        "\\n", "", "C:\\temp", "\\\\Conversation with", "Conversation with ", " end"])
    texts = ["Conversation with me", quoted, "[11:00 AM] You: no", assistant.RULE + "\n" + assistant.RULE, None, "a\r\nb\u2028c", " x"]
    turns = [(conv, i, ["user", "bot"][i % 2], t, dt.datetime(2025, 3, 1, 23, 0) + dt.timedelta(minutes=20 * i))
             for conv in range(300) for i, t in enumerate(texts)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, ts timestamp").coalesce(1)
    path = assistant.write_transcripts(assistant.render_transcripts(table).coalesce(1), str(tmp_path / "t"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10007")
    try:
        parsed = assistant.parse_transcripts(spark, path)
        assert parsed.rdd.getNumPartitions() > 10  # one file, many tasks
        rows = parsed.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    found = sorted((int(r.session), r.turn - 1, r.text, r.ts) for r in rows)
    assert found == [(conv, i, t or "", ts) for conv, i, _, t, ts in turns]
    assert len({r.conversation for r in rows}) == 300
