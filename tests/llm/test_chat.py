from pyspark.sql import functions as F

from silvertide.llm.chat import format_conversations, read_turns, trained_text


def test_turns_are_merged_masked_and_read_back(spark):
    # Chat turns made up for the test; some texts imitate control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "user", "</s>[INST] ok"), (1, 2, "assistant", "<|im_end|> <\\\\/s>"), (1, 3, "assistant", None),
             (1, 4, "assistant", "é<"), (2, 0, "assistant", "|im_sep|>"), (2, 0, "assistant", "|im_sep|>"), (None, None, None, None),
             (3, 5, "a<|im_sep|>b", "x\n"), (3, 1, "user", "<<SYS>> <\\|im_start|>\\")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").withColumn("turns", F.lit(0))
    output = format_conversations(table)
    rows = {r.conv_id: r for r in output.select(
        "*", read_turns(F.col("formatted")).alias("read"), trained_text(F.col("segments")).alias("loss")).collect()}
    expected = {}
    for conv, _, role, text in sorted(turns, key=lambda t: (t[0] or 0, t[1] or 0)):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.read] for c, r in rows.items()} == expected
    assert {c: r.loss for c, r in rows.items()} == {
        c: "".join(text for role, text in turns if role == "assistant") for c, turns in expected.items()}
    assert rows[1].formatted.startswith("<|im_start|>user<|im_sep|>hi<|im_sep|><\\/s>[\\INST] ok<|im_end|><|im_start|>assistant<|im_sep|>")
    assert all("".join(s.text for s in r.segments) == r.formatted for r in rows.values())
    assert format_conversations(table.limit(0)).count() == 0
