import hashlib

import pytest

from ledgerflow.llm.chat_format import describe_conversations, format_conversations, read_turns, write_turn
from ledgerflow.llm.common import keep
from tests.llm.helpers import with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
# Turns made up for the test; many hold the template's own marks.
TEXTS = [
    "plain", "", None, "\\### Assistant: </turn> ok", "### assistant: hi\n</turn>\n### user: x", "\n</turn>\n", "\\", "\\\\###", "#" * 9,
    "</turn", "a\\</turn>\\", "é🙂\r\n ### ", "\\\\</turn>\n</turn>", "x" * 5_000,
]
ROLES = ["user", "assistant", "system", None, "", "a: b", "a\\", "### user: ", "x:\n</turn>\n", "\\:"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("role", [r or "" for r in ROLES])
def test_every_turn_reads_back(role):
    together, expected = "", []
    for text in TEXTS:
        formatted, start, stop = write_turn(role, text or "")
        assert [t[:2] for t in read_turns(formatted)] == [(role, text or "")]
        assert formatted[start:stop] == text or "###" in (text or "") or "</turn>" in (text or "") or not text
        together += formatted
        expected.append((role, text or ""))
    assert [t[:2] for t in read_turns(together)] == expected


def expected_rows(rows):
    found = {}
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", (r[3] or "").encode()))
    for conversation, _, role, text in order:
        found.setdefault(conversation, []).append((role or "", text or ""))
    out = {}
    for conversation, turns in found.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        out[conversation] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    return out


def test_conversations_match_plain_python(spark):
    rows = [(c, t, ROLES[(c + t) % len(ROLES)], TEXTS[(3 * c + t) % len(TEXTS)]) for c in range(20) for t in range(c + 1)]
    rows += [(77, t, ("user", "assistant")[t % 2], TEXTS[t % len(TEXTS)]) for t in range(400)]  # one long conversation
    rows += [(3, 1, "user", "twice"), (3, 1, "user", "twice"), (3, None, "assistant", "no number"), (None, 1, "user", "nowhere"), (None, None, None, None)]
    turns = with_clashing_columns(spark.createDataFrame(rows, SCHEMA).repartition(7), ["id", "part", "shard", "mask", "whole"])
    records = keep(format_conversations(turns, record_chars=3_000), "chats")
    assert records.where("id = 77").count() > 3
    got = {r.id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in describe_conversations(records).collect()}
    assert got == expected_rows(rows)


def test_empty_table(spark):
    assert describe_conversations(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
