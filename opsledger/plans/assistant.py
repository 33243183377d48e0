"""Voice-assistant command log: intent labels, targets, daily counts and transcripts.

Each logged utterance is routed the way the assistant routes a live command
(first matching rule wins), but as one projection over the whole log.  The
lookup tables are small constant maps evaluated inside the projection, so no
join or broadcast is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.functions.calendar import utc_date, utc_wall
from opsledger.functions.text import strip
from opsledger.operators.versions import distinct_by
from opsledger.sources.tables import SCHEMAS, read_table

# Command words the assistant answers directly (first matching group wins).
EXIT_WORDS = ["exit", "quit", "goodbye", "bye", "stop"]
GREETING_WORDS = ["hello", "hi", "hey"]
SINGLE_WORD_INTENTS = ["screenshot", "joke", "weather", "news", "help"]
APP_WORDS = ["calculator", "notepad", "camera"]

# Sites opened by a bare name, with their addresses.
SITE_URLS = {
    "instagram": "https://instagram.com",
    "whatsapp": "https://web.whatsapp.com",
    "youtube": "https://youtube.com",
    "google": "https://google.com",
    "github": "https://github.com",
    "facebook": "https://facebook.com",
    "twitter": "https://twitter.com",
    "gmail": "https://mail.google.com",
    "amazon": "https://amazon.in",
    "flipkart": "https://flipkart.com",
    "netflix": "https://netflix.com",
    "spotify": "https://spotify.com",
    "reddit": "https://reddit.com",
}

# Extra names understood after "open ", with their targets.
OPEN_EXTRA_TARGETS = {
    "linkedin": "https://linkedin.com",
    "stackoverflow": "https://stackoverflow.com",
    "discord": "https://discord.com",
    "wikipedia": "https://wikipedia.org",
    "calculator": "app:calculator",
    "calc": "app:calculator",
    "calc.exe": "app:calculator",
    "notepad": "app:notepad",
    "note": "app:notepad",
    "notepad.exe": "app:notepad",
    "camera": "app:camera",
}

SEARCH_URL = "https://www.google.com/search?q="
VIDEO_SEARCH_URL = "https://www.youtube.com/results?search_query="

# Prefixed commands: (prefix, intent), tested in this order.
PREFIXES = [("open ", "open"), ("search ", "search"), ("play ", "play"),
            ("who is ", "lookup"), ("what is ", "lookup")]


def _map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def command_text(text: Column) -> Column:
    """The routed form of an utterance: lower-cased, surrounding white space removed."""
    return F.lower(strip(text))


def intent_of(cmd: Column) -> Column:
    """Intent of a routed command (see :func:`command_text`); the first matching rule wins."""
    intent = (F.when(cmd.isNull() | (cmd == ""), F.lit("empty"))
               .when(cmd.isin(EXIT_WORDS), F.lit("exit"))
               .when(cmd.isin(GREETING_WORDS), F.lit("greeting"))
               .when(cmd == "time", F.lit("time"))
               .when(cmd == "date", F.lit("date"))
               .when(cmd.isin(list(SITE_URLS)), F.lit("site"))
               .when(cmd.isin(APP_WORDS), F.lit("app"))
               .when(cmd.isin(SINGLE_WORD_INTENTS), cmd)
               .when(cmd == "search", F.lit("search_prompt"))
               .when(cmd.isin("play", "play music"), F.lit("song_prompt")))
    for prefix, name in PREFIXES:
        intent = intent.when(cmd.startswith(prefix), F.lit(name))
    return intent.otherwise(F.lit("fallback"))


def argument_of(cmd: Column, intent: Column) -> Column:
    """Argument of a classified command: the name for sites and apps, the text after the prefix otherwise."""
    argument = F.when(intent.isin("site", "app"), cmd)
    for prefix, name in PREFIXES:
        argument = argument.when((intent == name) & cmd.startswith(prefix),
                                 strip(F.substr(cmd, F.lit(len(prefix) + 1))))
    return argument


def classify_commands(utterances: DataFrame) -> DataFrame:
    """Every distinct utterance with its intent and argument.

    The routed text and the intent are columns computed once, each a single
    flat rule chain.
    """
    routed = distinct_by(utterances, "utterance_id").withColumn("_cmd", command_text(F.col("text")))
    with_intent = routed.withColumn("intent", intent_of(F.col("_cmd")))
    return with_intent.withColumn("argument", argument_of(F.col("_cmd"), F.col("intent"))).drop("_cmd")


def greeting_for(ts: Column) -> Column:
    hour = F.hour(utc_wall(ts))
    return (F.when(hour < 12, "Good morning").when(hour < 17, "Good afternoon")
             .otherwise("Good evening"))


def resolve(intent: Column, argument: Column, spoken_at: Column) -> Column:
    """Target of a classified command: an address, an app, a topic or a reply."""
    sites, extra = _map(SITE_URLS), _map({**SITE_URLS, **OPEN_EXTRA_TARGETS})
    opened = F.coalesce(F.try_element_at(extra, argument),
                        F.when(F.instr(argument, ".") > 0, F.concat(F.lit("https://"), argument)))
    topic = strip(F.regexp_replace(argument, "who is|what is", ""))
    wall = utc_wall(spoken_at)
    return (F.when(intent == "site", F.try_element_at(sites, argument))
             .when(intent == "open", opened)
             .when(intent == "search", F.concat(F.lit(SEARCH_URL), argument))
             .when(intent == "play", F.concat(F.lit(VIDEO_SEARCH_URL), argument))
             .when(intent == "lookup", topic)
             .when(intent == "greeting", greeting_for(spoken_at))
             .when(intent == "time", F.date_format(wall, "hh:mm a"))
             .when(intent == "date", F.date_format(wall, "EEEE, MMMM dd, yyyy")))


def resolve_commands(utterances: DataFrame) -> DataFrame:
    """Every distinct utterance with intent, argument and target."""
    c = classify_commands(utterances)
    return c.withColumn("target", resolve(F.col("intent"), F.col("argument"), F.col("spoken_at")))


def daily_intent_counts(resolved: DataFrame) -> DataFrame:
    """Utterances and distinct users per UTC day of speaking and intent."""
    return resolved.groupBy(utc_date("spoken_at").alias("day"), "intent").agg(
        F.count(F.lit(1)).alias("utterances"), F.count_distinct("user_id").alias("users"))


def run_command_log(spark: SparkSession, log_path: str, out_root: str) -> dict[str, str]:
    """Load the log with its declared schema, write resolved utterances by spoken day, then counts.

    Resolved utterances are partitioned by the UTC day they were spoken, so a
    late arrival lands in its own day.  Both tables are overwritten by day
    partition from the whole log, so a run stopped half-way and started again
    counts nothing twice.
    """
    paths = {"resolved": os.path.join(out_root, "utterances_resolved"),
             "daily": os.path.join(out_root, "daily_intents")}
    log = spark.read.schema(SCHEMAS["utterances"]).parquet(log_path)
    # Range partitioning on (day, id) keeps few files per day and splits a busy day over several tasks.
    (resolve_commands(log).withColumn("day", utc_date("spoken_at")).repartitionByRange("day", "utterance_id")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(paths["resolved"]))
    resolved = spark.read.parquet(paths["resolved"])
    (daily_intent_counts(resolved.withColumn("spoken_at", F.col("spoken_at")))
        .write.mode("overwrite").parquet(paths["daily"]))
    return paths


# ---------------------------------------------------------------- transcripts

RULE = "─" * 70
ASSISTANT_NAME = "Assistant"
CONVERSATIONS_PER_FILE = 10_000
_HEADER = "Conversation with "
_TURN = r"\[(\d{1,2}:\d{2} [AP]M)\] ([^:\n]+): ?"
# A line of a message that reads like a header, turn or rule, or like one that is already escaped.
_LOOKS_LIKE_MARKUP = rf"\\*(?:{_HEADER}|\[\d{{1,2}}:\d{{2}} [AP]M\] [^:\n]+:|{RULE}(?:\n|\z))"


def render_transcripts(turns: DataFrame, assistant_name: str = ASSISTANT_NAME) -> DataFrame:
    """One text per conversation: a header, then ``[hh:mm AM] Speaker: text`` lines between rules.

    ``turns`` has conv_id, turn, role ('user' or another speaker), text and ts.
    The header names the assistant, the conversation and the first turn's
    time, then a line of ``=``.  Message lines that look like a header, turn or
    rule get a backslash in front, so that reading gives the message back.
    """
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), rf"(?<=\n)(?={_LOOKS_LIKE_MARKUP})", r"\\")
    speaker = F.when(F.col("role") == "user", F.lit("You")).otherwise(F.lit(assistant_name))
    line = F.concat(F.lit("["), F.date_format(utc_wall(F.col("ts")), "hh:mm a"), F.lit("] "), speaker,
                    F.lit(": "), text)
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", line.alias("line")))).alias("_lines"),
        F.min("ts").alias("_start"))
    header = F.concat(F.lit(f"{_HEADER}{assistant_name}\nSession: "), F.col("conv_id").cast("string"),
                      F.lit("\nExported: "), F.date_format(utc_wall(F.col("_start")), "yyyy-MM-dd HH:mm:ss"),
                      F.lit("\n" + "=" * 50 + "\n\n"))
    body = F.array_join(F.transform("_lines", lambda x: x["line"]), "\n" + RULE + "\n")
    return grouped.select("conv_id", F.concat(header, body, F.lit("\n")).alias("transcript"))


def write_transcripts(rendered: DataFrame, path: str,
                      per_file: int = CONVERSATIONS_PER_FILE) -> str:
    """Write transcripts as text files of at most ``per_file`` conversations each."""
    (rendered.sortWithinPartitions("conv_id").select("transcript")
     .write.mode("overwrite").option("maxRecordsPerFile", per_file).text(path))
    return path


def parse_transcripts(spark: SparkSession, path: str) -> DataFrame:
    """Exported chat files to one row per turn: file, conversation, session, turn, role, ts and text.

    A file may hold any number of conversations, each starting with its
    ``Conversation with`` header; ``Session:`` (optional) names it and
    ``Exported:`` dates it.  Files are read conversation by conversation, so
    many tasks share a large one; ``conversation`` increases in file order.
    ``[hh:mm AM] Role: text`` starts a turn, other lines continue it, rule lines
    separate turns, and a backslash marks message lines that only look like one
    of these.  Line ends after a message are not part of it.  A turn earlier in
    the day than the one before it is taken to be after midnight; without a date
    a turn has no time.  Turns before the first header of a file are a
    conversation of their own.
    """
    records = spark.read.option("lineSep", "\n" + _HEADER).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("conversation"),
        F.split("value", rf"(?<![^\n])(?={_TURN})").alias("_parts"))
    head = F.col("_parts")[0]
    named = lambda pattern: F.nullif(F.regexp_extract(head, pattern, 1), F.lit(""))
    # The first part is the header, unless the record starts with a turn.
    turns = F.filter("_parts", lambda part: part.rlike(rf"\A{_TURN}"))
    convs = records.select("file", "conversation", named(r"\nSession: ([^\n]*)").alias("session"),
                           named(r"\nExported: (\d{4}-\d{2}-\d{2})").alias("_day"), turns.alias("_turns"))
    clocks = F.transform("_turns", lambda t: F.to_timestamp(
        F.concat(F.col("_day"), F.lit(" "), F.regexp_extract(t, _TURN, 1)), "yyyy-MM-dd hh:mm a"))
    convs = convs.withColumn("_clocks", clocks)
    midnight = F.transform("_clocks", lambda c, i: F.coalesce(
        (c < F.get("_clocks", i - 1)).cast("int"), F.lit(0)))
    days = F.aggregate(midnight, F.array().cast("array<int>"), lambda days, more: F.array_append(
        days, F.coalesce(F.try_element_at(days, F.lit(-1)), F.lit(0)) + more))
    rows = convs.select("file", "conversation", "session", F.posexplode(F.arrays_zip(
        F.col("_turns").alias("text"), F.col("_clocks").alias("clock"), days.alias("days"))).alias("_i", "_t"))
    text = F.regexp_replace("_t.text", rf"\A{_TURN}", "")
    for markup in (rf"(?<=\n){RULE}(?:\n|\z)", r"\n+\z", rf"(?<=\n)\\(?={_LOOKS_LIKE_MARKUP})"):
        text = F.regexp_replace(text, markup, "")
    return rows.select("file", "conversation", "session", (F.col("_i") + 1).cast("int").alias("turn"),
                       F.regexp_extract("_t.text", _TURN, 2).alias("role"),
                       F.timestamp_add("DAY", F.col("_t.days"), F.col("_t.clock")).alias("ts"), text.alias("text"))


def session_turns(utterances: DataFrame) -> DataFrame:
    """The command log as conversation turns: one conversation per session, in speaking order."""
    u = distinct_by(utterances, "utterance_id")
    return u.select(F.col("session_id").alias("conv_id"),
                    F.struct("spoken_at", "utterance_id").alias("turn"),
                    F.lit("user").alias("role"), "text", F.col("spoken_at").alias("ts"))


# ---------------------------------------------------------------- jobs

def classify_commands_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_commands(read_table(spark, root, "utterances")).select(
        "utterance_id", "intent", "argument")


def resolve_commands_job(spark: SparkSession, root: str) -> DataFrame:
    return resolve_commands(read_table(spark, root, "utterances")).select(
        "utterance_id", "intent", "target")


def command_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the command log into a fresh folder and return the daily intent counts it wrote."""
    from opsledger.session import scratch_path
    out = scratch_path(spark, "command-log")
    paths = run_command_log(spark, os.path.join(root, "utterances.parquet"), out)
    return spark.read.parquet(paths["daily"])


def render_transcripts_job(spark: SparkSession, root: str) -> DataFrame:
    """Transcripts of every session of the command log."""
    return render_transcripts(session_turns(read_table(spark, root, "utterances")))


def parse_transcripts_job(spark: SparkSession, root: str) -> DataFrame:
    """Render the sessions of the command log to files, then read the files back as turns."""
    from opsledger.session import scratch_path
    path = write_transcripts(render_transcripts_job(spark, root), scratch_path(spark, "transcripts"))
    return parse_transcripts(spark, path)


# ---------------------------------------------------------------- DuckDB cross-checks

def _sql_list(words) -> str:
    return ", ".join(f"'{w}'" for w in words)


_CMD = "lower(regexp_replace(text, '^\\s+|\\s+$', '', 'g'))"
_INTENT = f"""CASE
  WHEN cmd IS NULL OR cmd = '' THEN 'empty'
  WHEN cmd IN ({_sql_list(EXIT_WORDS)}) THEN 'exit'
  WHEN cmd IN ({_sql_list(GREETING_WORDS)}) THEN 'greeting'
  WHEN cmd = 'time' THEN 'time' WHEN cmd = 'date' THEN 'date'
  WHEN cmd IN ({_sql_list(SITE_URLS)}) THEN 'site'
  WHEN cmd IN ({_sql_list(APP_WORDS)}) THEN 'app'
  WHEN cmd IN ({_sql_list(SINGLE_WORD_INTENTS)}) THEN cmd
  WHEN cmd = 'search' THEN 'search_prompt'
  WHEN cmd IN ('play', 'play music') THEN 'song_prompt'
  WHEN starts_with(cmd, 'open ') THEN 'open'
  WHEN starts_with(cmd, 'search ') THEN 'search'
  WHEN starts_with(cmd, 'play ') THEN 'play'
  WHEN starts_with(cmd, 'who is ') OR starts_with(cmd, 'what is ') THEN 'lookup'
  ELSE 'fallback' END"""
_ARG = """CASE
  WHEN intent IN ('site', 'app') THEN cmd
  WHEN intent = 'open' THEN regexp_replace(substr(cmd, 6), '^\\s+|\\s+$', '', 'g')
  WHEN intent = 'search' THEN regexp_replace(substr(cmd, 8), '^\\s+|\\s+$', '', 'g')
  WHEN intent = 'play' THEN regexp_replace(substr(cmd, 6), '^\\s+|\\s+$', '', 'g')
  WHEN intent = 'lookup' AND starts_with(cmd, 'who is ') THEN regexp_replace(substr(cmd, 8), '^\\s+|\\s+$', '', 'g')
  WHEN intent = 'lookup' THEN regexp_replace(substr(cmd, 9), '^\\s+|\\s+$', '', 'g') END"""

_CLASSIFIED = f"""
u AS (SELECT DISTINCT ON (utterance_id) * FROM utterances ORDER BY utterance_id),
c1 AS (SELECT *, {_CMD} AS cmd FROM u),
c2 AS (SELECT *, {_INTENT} AS intent FROM c1),
c AS (SELECT *, {_ARG} AS argument FROM c2)"""

CLASSIFY_COMMANDS_SQL = f"""
WITH {_CLASSIFIED}
SELECT utterance_id, intent, argument FROM c
"""

_ALL_OPEN = {**SITE_URLS, **OPEN_EXTRA_TARGETS}
_SITE_CASE = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SITE_URLS.items())
_OPEN_CASE = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _ALL_OPEN.items())

RESOLVE_COMMANDS_SQL = f"""
WITH {_CLASSIFIED}
SELECT utterance_id, intent, CASE
  WHEN intent = 'site' THEN CASE argument {_SITE_CASE} END
  WHEN intent = 'open' THEN COALESCE(CASE argument {_OPEN_CASE} END,
                                     CASE WHEN contains(argument, '.') THEN 'https://' || argument END)
  WHEN intent = 'search' THEN '{SEARCH_URL}' || argument
  WHEN intent = 'play' THEN '{VIDEO_SEARCH_URL}' || argument
  WHEN intent = 'lookup' THEN regexp_replace(regexp_replace(argument, 'who is|what is', '', 'g'),
                                             '^\\s+|\\s+$', '', 'g')
  WHEN intent = 'greeting' THEN CASE WHEN hour(timezone('UTC', spoken_at)) < 12 THEN 'Good morning'
                                     WHEN hour(timezone('UTC', spoken_at)) < 17 THEN 'Good afternoon'
                                     ELSE 'Good evening' END
  WHEN intent = 'time' THEN strftime(timezone('UTC', spoken_at), '%I:%M %p')
  WHEN intent = 'date' THEN strftime(timezone('UTC', spoken_at), '%A, %B %d, %Y')
  END AS target
FROM c
"""

COMMAND_LOG_SQL = f"""
WITH {_CLASSIFIED}
SELECT CAST(timezone('UTC', spoken_at) AS DATE) AS day, intent, COUNT(*) AS utterances,
       COUNT(DISTINCT user_id) AS users
FROM c GROUP BY 1, 2
"""
