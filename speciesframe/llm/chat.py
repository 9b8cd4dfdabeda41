"""Format conversations as training examples, one for each assistant turn.

An example is every turn before a reply as context, and the reply, on which alone the loss counts.
:func:`format_turns` gives each turn its formatted text and its offset in the conversation, and
:func:`example_texts` makes the examples from them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>\n"
# Characters of examples that are handed on together.
BATCH = 1 << 22
EXAMPLE = "conv_id string, position int, text string, loss_start long, loss_end long"
DIGEST = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _escape(text: Column) -> Column:
    """No control string survives: a backslash breaks each ``<|``, and backslashes are doubled."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, formatted, offset, loss_start, loss_end`` for every turn.

    Offsets count code points from the conversation's start; the loss span is null but for assistant
    turns. Null roles and texts are empty ones. Turns of equal number keep the order of role and text,
    null numbers come first; repeated rows stay; rows without a conversation id form one conversation.
    """
    window = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(START), _escape(F.col("role")), F.lit(MIDDLE))
    rows = turns.select(
        "conv_id", F.row_number().over(window).alias("position"), F.concat(head, _escape(F.col("text")), F.lit(END)).alias("formatted"),
        F.length(head).alias("_head"), (F.col("role") == "assistant").alias("_reply"),
    )
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.length("formatted")).over(before), F.lit(0))
    return rows.withColumn("offset", offset).select(
        "conv_id", "position", "formatted", "offset",
        F.when(F.col("_reply"), F.col("offset") + F.col("_head")).alias("loss_start"),
        F.when(F.col("_reply"), F.col("offset") + F.length("formatted") - len(END)).alias("loss_end"),
    )


def _in_order(formatted: DataFrame) -> DataFrame:
    ids = formatted.withColumn("conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    return ids.repartition("conv_id").sortWithinPartitions("conv_id", "position")


def _examples(formatted: DataFrame) -> DataFrame:
    """The examples of :func:`example_texts` in order, each conversation in one partition, with ids as text."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in EXAMPLE.split(", ")]
        conv, position, context, rest = None, 0, "", False
        rows, size = [], 0

        def frame() -> pd.DataFrame:
            return pd.DataFrame(rows, columns=names).astype({"loss_start": "Int64", "loss_end": "Int64"})

        for batch in batches:
            for r in batch.itertuples(index=False):
                if r.conv_id != conv:
                    if rest:
                        rows.append((conv, position, context, None, None))
                        size += len(context)
                    conv, context = r.conv_id, ""
                context += r.formatted
                position, rest = r.position, pd.isna(r.loss_start)
                if not rest:
                    rows.append((conv, position, context, int(r.loss_start), int(r.loss_end)))
                    size += len(context)
                if size > BATCH:
                    yield frame()
                    rows, size = [], 0
        if rest:
            rows.append((conv, position, context, None, None))
        yield frame()

    return _in_order(formatted).mapInPandas(expand, EXAMPLE)


def _number_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("conv_id", F.expr("cast(nullif(conv_id, '') as bigint)"))


def example_texts(formatted: DataFrame) -> DataFrame:
    """One row for each assistant turn, with its whole context: ``conv_id, position, text, loss_start, loss_end``.

    Where turns follow the last reply, one more row without a loss span holds the conversation up to its end.
    The texts' size grows with the square of a conversation's turns; few contexts at a time are in memory.
    """
    return _number_ids(_examples(formatted))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the examples of formatted conversations say when read back: turns, text under the loss, and checksums.

    An example repeats the one before it and goes on, so each turn is read where it first stands.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in DIGEST.split(", ")]
        conv, state, done = None, None, []

        def close() -> None:
            if state:
                done.append((conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        for batch in batches:
            for r in batch.itertuples(index=False):
                if r.conv_id != conv:
                    close()
                    conv, state = r.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn in r.text[state[4] :].split(END)[:-1]:
                    role, text = turn[len(START) :].split(MIDDLE)
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                if pd.notna(r.loss_start):
                    loss = unescape(r.text[int(r.loss_start) : int(r.loss_end)])
                    state[2] += len(loss)
                    state[3].update(loss.encode())
                state[4] = len(r.text)
            yield pd.DataFrame(done, columns=names)
            done = []
        close()
        yield pd.DataFrame(done, columns=names)

    return _number_ids(_examples(formatted).mapInPandas(read, DIGEST))
