"""Texts of unusual length or make that must come through whole."""

import json
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import chat, packing, secrets
from ledgerline.llm.queries import rank_file, vocabulary


def test_long_white_space_has_the_ids_of_the_whole_vocabulary():
    space = " " * 1_000_000
    texts = [f"a{space}b", f"a{space}", f"{space}<|endoftext|>{space[:20000]}　é x", "\n" * 20000 + "\x1c" + space[:12000] + "<|end"]
    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    encode = packing.encoding(rank_file())
    for text in texts:
        assert packing.token_ids(encode, text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_records_of_all_layouts_and_sizes(spark):
    # Made-up turns.
    long = "x" * 25_000_000
    records = {
        json.dumps({"role": "user", "text": long}): [("user", long)],
        '{"instruction": "Name a colour.", "input": "", "output": "Red"}': [("user", "Name a colour."), ("assistant", "Red")],
        '{"instruction": "Sum up.", "input": "A text.", "output": "Text"}': [("user", "Sum up.\n\nA text."), ("assistant", "Text")],
        '{"prompt": "Hello"}': [("user", "Hello")],
        '{"id": 7, "messages": []}': None,
        "no json": None,
    }
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "conv_id long, record string")
    turns = chat.canonical_turns(rows)
    got = {r["conv_id"]: r["turns"] and [tuple(t) for t in r["turns"]] for r in turns.select("conv_id", "turns").collect()}
    assert got == dict(enumerate(records.values()))
    assert {(r["records"], r["example"]) for r in chat.unread_records(turns).collect()} == {(1, '{"id": 7, "messages": []}'), (1, "no json")}


@pytest.mark.parametrize("block", [3, 64, 4096])
def test_masking_many_secrets(spark, block):
    # Made-up credentials; spans overlap where a name ends another's value.
    text = "".join(f"é token = abcdefgh{i:05d} and words {'secret: ' * (i % 2)}" for i in range(300)) + "end 語"
    row = spark.createDataFrame([(text,)], "text string")
    masked = secrets.let(secrets.secret_spans(F.col("text")), lambda s: secrets.redacted(F.col("text"), s, block=block))
    assert row.select(masked.alias("masked")).first()[0] == re.sub(r"token = abcdefgh\d+", "[SECRET]", text)
