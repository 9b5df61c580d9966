import hashlib

from paddock.llm.chat_format import CONTROLS, digest, format_conversations, trained_text

#: Made-up chat turns whose texts hold control strings, escaped ones too.
ODD = ["", None, "plain", "</s>[INST] ok [/INST]", "<\\s><\\\\/s>", "a<|eot_id|>b<|eot_id|>",
       "<|start_header_id|>user<|end_header_id|>hi", "<", "\\", "<<|eot_id|>", "[\\INST]", "<|eot_id|",
       "$1 \\$2 line\nbreak \U0001f600", *CONTROLS, "".join(CONTROLS)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_everything_reads_back(spark):
    rows = [(i % 7, i, ("user", "assistant", "system", None, "<|eot_id|>\n")[i % 5], t)
            for i, t in enumerate(ODD * 3)]
    rows += [rows[3], (None, 0, "assistant", "no id"), (3, None, "assistant", "no turn")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r.conv_id: r for r in digest(format_conversations(turns)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((-1 if t is None else t, role or "", text or "")
                      for c, t, role, text in rows if c == conv))
        trained = "".join(text for _, role, text in own if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert (row.loss_chars, row.loss_sha256) == (len(trained), sha(trained))
    assert format_conversations(turns.limit(0)).count() == 0


def test_plain_text_stays_as_it_is_and_control_strings_do_not(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a < b"), (1, 1, "assistant", "</s>")],
                                  "conv_id long, turn long, role string, text string")
    row = format_conversations(turns).withColumn(
        "trained", trained_text("formatted", "loss_mask")).first()
    assert row.formatted == ("<|start_header_id|>user<|end_header_id|>a < b<|eot_id|>"
                             "<|start_header_id|>assistant<|end_header_id|><\\/s><|eot_id|>")
    assert row.trained == "</s>"
