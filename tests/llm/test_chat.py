"""Chat formatting: exact round trips, the loss mask, and branches of reply trees."""

import hashlib

from pyspark.sql import functions as F

from rentlake.llm.chat import conversation_digests, format_conversations, read_back, reply_paths

# Made-up turns, most of them marks of chat templates or strings that resemble them.
TEXTS = ["", None, "hi", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", r"<\|im_end|> <\\|im_end|> \ \\", "<<SYS>> <</SYS>> <s> [\\INST]", "line\n\nline\n", "ü€😀 <|x|>", "a <| b |> [x] < s>"]


def test_digests_match_the_input(spark):
    rows = [(c, t, ["user", "assistant", "system", None, "odd\\n\nrole"][(c + t) % 5], TEXTS[(c * 3 + t) % len(TEXTS)]) for c in range(12) for t in range(c % 9 + 1)]
    rows += [(50, 1, "user", "twice"), (50, 1, "user", "twice"), (50, None, "assistant", "no turn"), (None, 0, "user", "no id")]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(found) == 14
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_branches_rank_by_score(spark):
    rows = [("t", "a", None, 1.0), ("t", "b", "a", 0.2), ("t", "c", "a", 0.9), ("t", "d", "c", 0.5), ("t", "e", "c", 0.5), ("t", "f", "gone", None)]
    messages = spark.createDataFrame(rows, "tree string, id string, parent string, score double").withColumns({"role": F.lit("user"), "text": F.col("id")})
    paths = {}
    for r in reply_paths(messages).orderBy("rank", "depth").collect():
        paths.setdefault((r["rank"], r.leaf), []).append(r.id)
    assert paths == {(1, "d"): ["a", "c", "d"], (2, "e"): ["a", "c", "e"], (3, "b"): ["a", "b"], (4, "f"): ["f"]}
    best = format_conversations(messages, branches=1).select(read_back(F.col("formatted")).alias("turns")).collect()
    assert [t.text for t in best[0].turns] == ["a", "c", "d"] and len(best) == 1
    assert format_conversations(messages.limit(0)).count() == 0


def test_circles_of_replies_are_left_out(spark):
    rows = [("t", "a", "c"), ("t", "b", "a"), ("t", "c", "b"), ("t", "hangs", "a"), ("t", "own", "own"), ("t", "m0", None)] + [("t", f"m{i}", f"m{i - 1}") for i in range(1, 12)]
    messages = spark.createDataFrame(rows, "tree string, id string, parent string").withColumn("score", F.lit(1.0))
    assert [(r.leaf, r.id, r.depth) for r in reply_paths(messages).orderBy("depth").collect()] == [("m11", f"m{i}", i) for i in range(12)]
