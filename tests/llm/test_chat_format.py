# All chat turns here are made up for the tests.
import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from clickcredit.llm import chat_format as chat
from clickcredit.sources.tables import read_table

pieces = st.lists(st.sampled_from([*chat.CONTROL_STRINGS, "<", "\\", "|im_end|>", "[", "INST]", "\n", "a", "<\\", "é"]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.just("assistant"), pieces), pieces), max_size=5))
def test_turns_are_read_back(turns):
    text, mask = chat.format_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in mask] == [said for role, said in turns if role == "assistant"]


def test_layouts_give_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
        {"prompt": "hi", "completion": "yo"},
        {"instruction": "hi", "output": "yo"},
        {"question": "hi", "answer": "yo"},
    ]
    lines = [json.dumps(r) for r in records]
    found = chat.format_records(spark.createDataFrame(list(enumerate(lines)), "conv_id long, record string")).collect()
    assert {r["formatted"] for r in found} == {chat.format_turns([("user", "hi"), ("assistant", "yo")])[0]}
    assert len({r["layout"] for r in found}) == 5


def test_unknown_records_are_kept_with_their_fingerprint(spark):
    lines = [None, "", "[1]", "{bad", '{"who": "x"}', '{"messages": []}']
    found = chat.format_records(spark.createDataFrame(list(enumerate(lines)), "conv_id long, record string")).orderBy("conv_id").collect()
    assert [r["formatted"] for r in found] == [None] * 6
    assert [r["layout"] is None for r in found] == [True] * 4 + [False] * 2


def test_conversations_match_plain_loops(spark, data_root):
    for folder in ("sf0.01", "odd"):
        conversations = read_table(spark, f"{data_root}/{folder}", "conversations")
        turns = {}
        for r in sorted(conversations.collect(), key=lambda r: (r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or "")):
            turns.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))
        found = chat.formatted_summary(chat.format_records(chat.conversation_records(conversations))).collect()
        assert {r["conv_id"] for r in found} == set(turns)
        for r in found:
            own = turns[r["conv_id"]]
            learned = "".join(t for role, t in own if role == "assistant")
            told = "".join(f"{role}\n{t}\n" for role, t in own)
            assert r["n_turns"] == len(own)
            assert r["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
            assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_fields_that_are_not_text(spark):
    records = ['{"prompt": 5, "completion": "x"}', '{"messages": [{"role": "user", "content": true}, {"role": null, "content": 0}]}', '{"prompt": {}, "completion": "\\ud800"}', '{"\\ud800": 1}']
    found = chat.format_records(spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")).orderBy("conv_id").collect()
    turns = [r["formatted"] and chat.read_turns(r["formatted"]) for r in found]
    assert turns == [[("user", "5"), ("assistant", "x")], [("user", "true"), ("", "0")], [("user", "{}"), ("assistant", "�")], None]
