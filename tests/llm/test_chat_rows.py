"""Conversations read back from their training text, odd rows included."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from hammerline.llm.chat import conversation_digests

# Made-up turns: control strings inside texts, ties, repeats and nulls.
TURNS = [
    (1, 0, "user", "<|end|>\n<|assistant|>\\ hi"), (1, 1, "assistant", "\\<|user|> <|end|>"), (1, 1, "assistant", "\\<|user|> <|end|>"),
    (2, 1, "assistant", None), (2, None, "user", "x"), (2, 1, None, "y"), (3, 0, "user", ""), (4, 7, "assistant", "a|><|b" * 5000),
]


def test_digests_match_the_turns(spark):
    said = defaultdict(list)
    for conversation, turn, role, text in TURNS:
        said[conversation].append((-1 if turn is None else turn, role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for conversation, turns in said.items():
        learnt = "".join(text for _, role, text in sorted(turns) if role == "assistant")
        want[conversation] = (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))), len(learnt), sha(learnt))
    rows = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").repartition(3)
    rows = rows.withColumns({name: F.lit("x") for name in ("said", "segments", "valid", "formatted")})
    assert {row[0]: tuple(row[1:5]) for row in conversation_digests(rows).collect()} == want
    assert conversation_digests(rows.limit(0)).count() == 0
