"""Chat formatting: conversations of any length as training texts of a bounded size.

Prefix sums of the turns' tokens divide a conversation into windows at turn boundaries.  Each
window repeats the system turn and the turns just before its own first one.  A loss mask covers
the assistant's new texts only, so every target is trained once.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.workspace import Scratch

BEGIN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Tokens that the marks of a turn take.
_MARKS = 4


def escaped(text: str) -> str:
    """SQL for the text with a backslash inside everything that could be read as a mark."""
    return rf"regexp_replace({text}, r'<(\\*)\|', r'<\\$1|')"


def unescaped(text: str) -> str:
    """SQL that undoes :func:`escaped`."""
    return rf"regexp_replace({text}, r'<\\(\\*)\|', r'<$1|')"


def _with_tokens_before(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds ``before``: the tokens of the conversation's earlier turns.

    A conversation may hold a large part of all turns, so slices of the sorted turns are
    summed first and the slices' totals carry the sums on.
    """
    order = ["conv_id", "turn", "role", "text"]
    sliced = scratch.write("turns", turns.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()))
    inside = Window.partitionBy("slice", "conv_id").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("conv_id", "slice").agg(F.sum("tokens").alias("all"))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("conv_id").alias("conv"), F.col("slice").alias("part"), F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("base"))
    found = sliced.withColumn("own", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    return found.join(slices, found["conv_id"].eqNullSafe(slices["conv"]) & (found["slice"] == slices["part"])).withColumn(
        "before", F.col("own") + F.col("base")).select("conv_id", "role", "text", "tokens", "before")


def _turns_before(placed: DataFrame, history: int) -> DataFrame:
    """For each window of ``placed`` the earlier turns that reach into the last ``history`` tokens
    before the window's own first turn, under that window's number.

    Turns and windows meet in short ranges of a conversation, so a long one is spread too.
    """
    width = max(history, 1)
    starts = placed.groupBy("conv_id", "window").agg(F.min("before").alias("start")).where("start > 0").select(
        F.col("conv_id").alias("conv"), F.col("window").alias("next"), "start",
        F.explode(F.expr(f"sequence(greatest(start - {width - 1}, 0) div {width}, start div {width})")).alias("range"))
    near = placed["conv_id"].eqNullSafe(starts["conv"]) & (F.expr(f"(before + tokens) div {width}") == starts["range"])
    return placed.join(starts, near).where(f"before < start and before + tokens > start - {history}").withColumn(
        "window", F.col("next")).select(placed.columns)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """``(conv_id, window, text, n_repeated, loss)`` from ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``).

    Turns follow each other by ``turn``, then role and text; null roles and texts are empty.
    A token is a word or a symbol.  A window holds at most ``budget`` tokens beside the system
    turn, unless a single turn has more than a third of that.  The turns that hold the last
    ``history`` tokens before a window's own first turn are repeated whole in it, so an answer
    always follows its question.  A window's first ``n_repeated`` turns are repeated ones.  ``loss``
    lists the ranges of characters, end exclusive, that the model learns to write.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    stride = max((budget - history) // 2, history + 1)
    # a turn that starts further before its window's range gets a window of its own
    early = max(budget - history - budget // 3 - stride, 0)
    tokens = F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("long") + _MARKS
    turns = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    placed = scratch.write("placed", _with_tokens_before(turns.withColumn("tokens", tokens), scratch).withColumn(
        "part", F.expr(f"(before + tokens - 1) div {stride}")).withColumn(
        "window", F.expr(f"2 * part - if(before < part * {stride} - {early}, 1, 0)")).drop("part"))
    own = placed.withColumn("again", F.lit(False))
    past = _turns_before(placed, history).where("not (before = 0 and role = 'system')").withColumn("again", F.lit(True))
    system = placed.where("before = 0 and role = 'system'").withColumn("again", F.lit(True)).drop("window")
    later = placed.where("before > 0 and window > 0").select("conv_id", "window").distinct()
    first_window = placed.where("before = 0 and role = 'system'").select("conv_id", F.col("window").alias("first"))
    kept = later.join(system, "conv_id").join(first_window, "conv_id").where("window > first").drop("first")
    turn = F.struct("before", "again", "role", F.expr(escaped("role")).alias("name"), F.expr(escaped("text")).alias("body"))
    windows = own.unionByName(past).unionByName(kept).groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.count_if(F.col("again")).alias("n_repeated"))
    written = f"concat('{BEGIN}', t.name, '{BODY}', t.body, '{END}')"
    return windows.select(
        "conv_id", "window", F.expr(f"array_join(transform(turns, t -> {written}), '')").alias("text"), "n_repeated",
        F.expr(f"""aggregate(turns, named_struct('at', 0L, 'loss', cast(array() AS array<struct<start: bigint, end: bigint>>)),
            (done, t) -> named_struct('at', done.at + char_length({written}), 'loss', if(t.again or t.role <> 'assistant', done.loss,
                array_append(done.loss, named_struct('start', done.at + char_length(concat('{BEGIN}', t.name, '{BODY}')),
                                                     'end', done.at + char_length({written}) - {len(END)})))),
            done -> done.loss)""").alias("loss"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What :func:`format_conversations` wrote, read back: per conversation the number of its
    turns and digests of all turns and of all targets, to compare with the source."""
    text = "substring(text, cast(s.start AS int) + 1, cast(s.end - s.start AS int))"
    turn = f"substring(t, {len(BEGIN) + 1})"
    body = f"substring({turn}, instr({turn}, '{BODY}') + {len(BODY)})"
    role = f"substring_index({turn}, '{BODY}', 1)"
    read = windows.select(
        "conv_id", "window", F.char_length("text").alias("chars"),
        F.expr(f"slice(split(text, r'<\\|im_end\\|>'), cast(n_repeated AS int) + 1, size(split(text, r'<\\|im_end\\|>')) - 1 - cast(n_repeated AS int))").alias("turns"),
        F.expr(f"array_join(transform(loss, s -> {unescaped(text)}), '')").alias("target"))
    read = read.select("conv_id", "chars", F.size("turns").alias("n"), F.struct("window", F.expr(
        f"array_join(transform(turns, t -> concat({unescaped(role)}, '\n', {unescaped(body)}, '\n')), '')").alias("said"), "target").alias("part"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.sort_array(F.collect_list("part")).alias("parts"))
    said, target = ("array_join(transform(parts, p -> p.{}), '')".format(c) for c in ("said", "target"))
    return whole.select("conv_id", "n_turns", F.expr(f"sha2({said}, 256)").alias("turns_sha256"),
                        F.expr(f"cast(char_length({target}) AS long)").alias("loss_chars"),
                        F.expr(f"sha2({target}, 256)").alias("loss_sha256"), "formatted_chars")
