"""Chat transcripts as training windows with a loss mask.

A conversation is cut between turns into windows of a token budget, chosen by prefix
sums of the turns' tokens.  Each window opens with the conversation's system turn and
as many turns of history as fit, which are masked, so every assistant text is trained on once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: A word, or six characters of a longer one, counts as a token.
TOKEN = r"[^\x20\x09-\x0D]{1,6}"
#: Tokens of a turn's role and marks.
MARKS = 4


def escape(text: Column) -> Column:
    """Break up control strings inside a text; ``unescape`` restores it exactly."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("&nl;"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("&nl;"), F.lit("\n")))


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 2) -> DataFrame:
    """Windows of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, window, tokens, text, fresh_from, loss``: ``fresh_from`` is the code point where
    the repeated turns end, ``loss`` lists the ``start`` and ``end`` of the texts to train on.
    Every window has a new turn.  System turn, history and new turns keep the budget of ``tokens`` together; only a single new turn
    that does not fit beside the system turn exceeds it, since turns are never cut.  Up to ``history`` turns are repeated.
    A null role or text is empty.  Rows with the same turn number follow each other by role and text; repeated rows are
    all kept.  Other columns are ignored.
    """
    whole = Window.partitionBy("conv_id")
    in_order = whole.orderBy("turn", "role", "text")
    own = F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))
    # New turns take at most three quarters of the room, so that history finds some.
    unit = F.greatest(F.floor((F.lit(budget) - F.col("system")) * 3 / 4), F.lit(1))
    first, last = F.floor(F.col("before") / F.col("unit")), F.floor((F.col("before") + F.col("tokens") - 1) / F.col("unit"))
    placed = (
        turns.select(
            "conv_id",
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)).cast("long") + MARKS)
        .withColumn("position", F.row_number().over(in_order))
        .withColumn("is_system", (F.col("role") == "system") & (F.col("position") == 1))
        .withColumn("system", F.sum(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(whole))
        .withColumn("before", F.sum(own).over(in_order) - own)
        .withColumn("unit", unit)
        # A turn that crosses into the next unit has a window of its own.
        .withColumn("span", F.when(~F.col("is_system"), 2 * first + (last > first).cast("int")))
        .withColumn("opens", F.coalesce(F.col("span") != F.lag("span").over(in_order), F.lit(False)))
        .withColumn("home", F.sum(F.col("opens").cast("long")).over(in_order))
        .withColumn("last_home", F.max("home").over(whole))
        .withColumn("room", F.lit(budget) - F.col("system") - F.sum(own).over(Window.partitionBy("conv_id", "home")))
        .withColumn("from", F.min("before").over(Window.partitionBy("conv_id", "home")))
    )
    follows = [F.lead(F.struct("home", "room", "from"), k).over(in_order) for k in range(1, history + 1)]
    later_homes = placed.withColumn("follows", F.array(*follows) if follows else F.array().cast("array<struct<home:bigint,room:bigint,from:bigint>>"))
    fitting = F.filter("follows", lambda w: (w["home"] > F.col("home")) & (w["from"] - F.col("before") <= w["room"]))
    shown = later_homes.withColumn(
        "window",
        F.explode(
            F.when(F.col("is_system"), F.sequence(F.lit(0).cast("long"), F.col("last_home"))).otherwise(
                F.array_distinct(F.concat(F.array("home"), F.transform(fitting, lambda w: w["home"])))
            )
        ),
    )
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    in_window = Window.partitionBy("conv_id", "window").orderBy("position")
    laid_out = (
        shown.withColumn("fresh", F.col("window") == F.col("home"))
        .withColumn("body", escape(F.col("text")))
        .withColumn("piece", F.concat(head, "body", F.lit(END)))
        .withColumn("at", F.sum(F.length("piece").cast("long")).over(in_window) - F.length("piece"))
        .withColumn("body_at", F.col("at") + F.length(head))
    )
    target = F.when(
        F.col("fresh") & (F.col("role") == "assistant"),
        F.struct(F.col("body_at").alias("start"), (F.col("body_at") + F.length("body")).alias("end")),
    )
    return (
        laid_out.groupBy("conv_id", "window")
        .agg(
            F.sum("tokens").alias("tokens"),
            F.array_sort(F.collect_list(F.struct("position", "piece"))).alias("pieces"),
            F.min(F.when(F.col("fresh"), F.col("at"))).alias("fresh_from"),
            F.array_sort(F.collect_list(target)).alias("loss"),
        )
        .select("conv_id", "window", "tokens", F.array_join("pieces.piece", "").alias("text"), "fresh_from", "loss")
    )


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations that formatted ``windows`` hold, summed up.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.  The first
    digest covers role, line feed, text and line feed of each turn, the second all text
    to train on.
    """
    fresh = F.substring(F.col("text"), F.col("fresh_from") + 1, F.length("text"))

    def turn(part: Column) -> Column:
        role = F.substring(F.substring_index(part, "\n", 1), F.lit(len(START) + 1), F.length(part))
        text = F.substring(part, F.locate("\n", part) + 1, F.length(part))
        return F.concat(_unescape_role(role), F.lit("\n"), unescape(text), F.lit("\n"))

    def target(span: Column) -> Column:
        return unescape(F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"]))

    read = (
        windows.withColumn("parts", F.filter(F.split(fresh, r"<\|im_end\|>\n"), lambda part: part != ""))
        .select(
            "conv_id",
            "window",
            F.size("parts").cast("long").alias("n_turns"),
            F.array_join(F.transform("parts", turn), "").alias("turns"),
            F.array_join(F.transform("loss", target), "").alias("targets"),
            F.length("text").cast("long").alias("chars"),
        )
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.array_sort(F.collect_list(F.struct("window", "turns", "targets"))).alias("windows"),
            F.sum("chars").alias("formatted_chars"),
        )
        .withColumn("targets", F.array_join("windows.targets", ""))
    )
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("windows.turns", ""), 256).alias("turns_sha256"),
        F.length("targets").cast("long").alias("loss_chars"),
        F.sha2("targets", 256).alias("loss_sha256"),
        "formatted_chars",
    )
