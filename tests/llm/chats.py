"""Synthetic test conversations and a pure-Python reference check of their digests."""

import hashlib
from collections import defaultdict

TURN_COLUMNS = ["conv_id", "turn", "role", "text"]
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TURNS = [
    (1, 1, "assistant", None),
    (1, 0, "user", "### user: </turn>\n"),
    (2, 0, "human", "\\h \x00 😀"),
    (2, 0, "human", "\\h \x00 😀"),
    (2, None, None, ""),
    (None, 3, "assistant", "é" * 200_000),
    *(
        (3, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(3000)
    ),
]


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assert_digests_match(actual_rows, input_rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in input_rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    assert len(actual_rows) == len(conversations)
    for row in actual_rows:
        turns = [turn[2:] for turn in sorted(conversations[row.conv_id])]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row[1:5] == (
            len(turns),
            _sha256(transcript),
            len(loss_text),
            _sha256(loss_text),
        )
        assert row.formatted_chars > len(transcript)
