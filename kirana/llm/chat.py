"""Format conversations for training, with a mask over what the model shall
learn to say.

The template is a black box here: a function from messages to text. Each
turn's span is found by rendering the conversation one turn at a time and
comparing neighbouring outputs, so the mask fits any template that only
appends. Templates that change what they wrote before are detected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.sources.tables import read_table

Message = tuple[str, str]
Template = Callable[[list[Message], bool], str]

START, END = "<|im_start|>", "<|im_end|>"
#: A backslash stands after the first character of "<|" or "<\" in a text, so
#: that no text holds a control string, and taking it out restores the text.
ESCAPED, UNESCAPED = re.compile(r"<(?=[|\\])"), re.compile(r"<\\")
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    return ESCAPED.sub(r"<\\", text)


def unescape(text: str) -> str:
    return UNESCAPED.sub("<", text)


def marked_turns(messages: list[Message], ask: bool = False) -> str:
    """The default template: each turn between control strings, its role on
    the first line. With ``ask``, the opening of an assistant's turn follows."""
    turns = "".join(f"{START}{escape(role).replace(chr(10), ' ')}\n{escape(text)}{END}\n" for role, text in messages)
    return turns + (f"{START}assistant\n" if ask else "")


def read_turns(formatted: str) -> list[Message]:
    """The messages that the default template was given."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def render(messages: list[Message], template: Template = marked_turns
           ) -> tuple[str, list[tuple[int, int]], bool]:
    """Render a conversation and find what the assistant says in it.

    Returns the formatted text, the span of each assistant turn's own words,
    and whether the template only appends. If it doesn't, what a turn adds
    can't be told from what it changes, and there are no spans.

    A turn's span is what its rendering adds to that of the turns before. Of
    this, the opening that the template writes when asked for a reply comes
    before the words, and what an empty reply adds after the opening follows
    them.
    """
    before, spans = template([], False), []
    for n, (role, _) in enumerate(messages):
        after = template(messages[:n + 1], False)
        if not after.startswith(before):
            return template(messages, False), [], False
        if role == "assistant":
            opened = template(messages[:n], True)
            empty = template([*messages[:n], (role, "")], False)
            if not (after.startswith(opened) and empty.startswith(opened)):
                return template(messages, False), [], False
            spans.append((len(opened), len(after) - (len(empty) - len(opened))))
        before = after
    return before, spans, True


def formatted(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation: conv_id, formatted, spans (start and end in
    characters, the end exclusive, of what counts for the loss) and
    appends_only (false if the template rewrites earlier turns; the spans
    are then empty).

    Takes conv_id, turn, role and text; other columns are ignored. Turns
    come in order of turn, then role and text; nulls come first. A null role
    or text is empty. Repeated rows are turns of their own, and rows without
    a conv_id form one conversation. Each conversation is put together in
    one row, as its output is.
    """
    turns = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                 F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [render([(t["role"], t["text"]) for t in turns.as_py()], template)
                   for turns in batch.column("turns")]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.array([x[0] for x in out], pa.string()),
                pa.array([[{"start": a, "end": b} for a, b in x[1]] for x in out],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array([x[2] for x in out])], ["conv_id", "formatted", "spans", "appends_only"])

    return turns.mapInArrow(rendered, "conv_id long, formatted string, "
                            "spans array<struct<start int, end int>>, appends_only boolean")


def read_back(rendered: DataFrame) -> DataFrame:
    """What the output of the default template says: conv_id, turns (role and
    text) and learnt, all text under the mask, as it was before formatting."""
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learnt = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("spans").to_pylist()):
                turns.append([{"role": role, "text": said} for role, said in read_turns(text)])
                learnt.append("".join(unescape(text[s["start"]:s["end"]]) for s in spans))
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"),
                pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                pa.array(learnt, pa.string()),
                pa.compute.utf8_length(batch.column("formatted")).cast(pa.int64())],
                ["conv_id", "turns", "learnt", "formatted_chars"])

    return rendered.mapInArrow(parsed, "conv_id long, turns array<struct<role string, text string>>, "
                               "learnt string, formatted_chars long")


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the output back, and return digests of the
    turns and of what counts for the loss."""
    found = read_back(formatted(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        "formatted_chars")


def chat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all formatted conversations of a folder of tables."""
    return chat_digest(read_table(spark, data_dir, "conversations"))
