"""Rendering by turns; all chat turns here are made up for the test."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kirana.llm.chat import (END, START, chat_digest, escape, formatted, marked_turns, read_back, read_turns, render,
                             unescape)

TEXTS = st.text(alphabet="<|\\im_start>end\né ", max_size=30) | st.sampled_from([END, START + "assistant\n", "<\\|", "<"])


@given(TEXTS)
def test_escape_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system"]), TEXTS), max_size=6))
def test_round_trip_and_mask(messages):
    text, spans, appends = render(messages)
    assert appends and read_turns(text) == messages
    assert [unescape(text[a:b]) for a, b in spans] == [t for r, t in messages if r == "assistant"]


def test_other_templates():
    def bracketed(messages, ask):
        return "<s>" + "".join(f"[{r}] {t} [/{r}]" for r, t in messages) + ("[assistant] " if ask else "")

    def forgets(messages, ask):  # earlier answers are cut down, as some templates do with reasoning
        return marked_turns([(r, t if i == len(messages) - 1 else t[:3]) for i, (r, t) in enumerate(messages)], ask)

    chat = [("user", "hello there"), ("assistant", "good day"), ("user", "bye"), ("assistant", "so long")]
    text, spans, appends = render(chat, bracketed)
    assert appends and [text[a:b] for a, b in spans] == ["good day", "so long"]
    assert render(chat, forgets)[1:] == ([], False)


def test_tables(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None),
            (None, 0, "assistant", END), (3, 0, "user", "x"), (3, 0, "user", "x")]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: r for r in read_back(formatted(df)).collect()}
    turns = {k: [tuple(t) for t in r.turns] for k, r in got.items()}
    assert turns == {1: [("user", "a"), ("assistant", ""), ("assistant", "b")], 2: [("", "")],
                     None: [("assistant", END)], 3: [("user", "x")] * 2}
    assert {k: r.learnt for k, r in got.items()} == {1: "b", 2: "", None: END, 3: ""}
    assert chat_digest(df).count() == 4 and chat_digest(df.limit(0)).count() == 0


def test_long_text():
    text, spans, _ = render([("assistant", "y" * 1_000_000)])
    assert spans == [(len(START) + len("assistant\n"), len(text) - len(END) - 1)]


@pytest.mark.parametrize("role", ["tool", "two\nlines"])
def test_roles_stay_on_their_line(role):
    assert read_turns(render([(role, "x")])[0]) == [(role.replace("\n", " "), "x")]
