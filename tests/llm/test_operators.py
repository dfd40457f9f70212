"""Each operator against a plain version of itself, and on odd rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from ledgerline.llm import chat, imatch, language, mixing, packing, secrets, simhash, token_counts, topk, toxicity
from ledgerline.llm.components import connected_components
from ledgerline.llm.queries import rank_file, vocabulary


def test_secret_spans(spark):
    # Made-up credentials.
    texts = [
        'é token = "abcd1234efgh" x secret: api_key: abcdefgh123 PASSWORD=short',
        "AKIA" + "Q" * 16 + " k Zx9" + "aB3" * 8 + " at https://db.example.com/x",
        "k Zx9" + "aB3" * 8 + " alone, and 10.0.0.1 too", "f" * 40 + " AKIASHORT", "", None,
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r[0]: r[1] for r in secrets.scan_secrets(rows).select("doc_id", secrets.span_list(F.col("secrets"))).collect()}
    assign = re.compile(secrets.ASSIGN.replace("(?i)", ""), re.I | re.A)
    want = [f"assign:{m.start()}:{m.end()}" for m in assign.finditer(texts[0]) if len(m[2]) >= 8]
    assert found[0].split(",") == want and len(want) == 1
    assert [s.split(":")[0] for s in found[1].split(",")] == ["access", "key", "endpoint"]
    assert found[2] == "" and found[3] == "hex:0:40" and found[4] == found[5] == ""
    clean = secrets.redacted(F.col("text"), secrets.secret_spans(F.col("text")))
    assert rows.where("doc_id = 3").select(clean).first()[0] == "[SECRET] AKIASHORT"


def test_long_secret_beside_its_identifier(spark):
    # Made-up credentials.
    key = "Zx9" + "aB3" * 99
    texts = [f"{key}\nuser=deploy", f"{key} {'- ' * 101}user=deploy", f"http://h.example/{'a-' * 150}?k={key[:30]}&b={'-' * 190} user=deploy"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r[0]: r[1] for r in secrets.scan_secrets(rows).select("doc_id", secrets.span_list(F.col("secrets"))).collect()}
    assert found[0] == "key:0:300,identifier:301:312" and found[1] == ""
    assert [s.split(":")[0] for s in found[2].split(",")] == ["endpoint", "key", "identifier"]


def test_running_sum_over_blocks(spark):
    values = list(range(1, 1500))
    got = spark.createDataFrame([(values,)], "v array<int>").select(secrets.running_sum(F.col("v"))).first()[0]
    assert got == np.cumsum(values).tolist()


def test_chats_round_trip(spark):
    # Made-up turns that look like control strings.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|start|>user<|message|>", "a\\<\\|x <\\\\s>", "", "é\n日本 \\n"]
    records = [
        (1, 0, '{"role": "user", "text": %s}'), (1, 1, '{"from": "gpt", "value": %s}'), (1, 2, '{"role": "assistant", "content": %s}'),
        (2, 0, '{"messages": [{"role": "user", "content": %s}]}'), (3, 0, '{"prompt": %s, "completion": "fine"}'),
    ]
    import json

    rows = [(i * 10 + c, t, r % json.dumps(text)) for i, text in enumerate(texts) for c, t, r in records]
    turns = chat.canonical_turns(spark.createDataFrame([*rows, (99, 0, "no json"), (99, 1, '{"other": 1}')], "conv_id long, turn long, record string"))
    done = chat.format_chats(turns)
    got = {r[0]: r for r in done.select("conv_id", chat.read_turns(chat.formatted(F.col("pieces"))), chat.loss_text(F.col("pieces"))).collect()}
    for i, text in enumerate(texts):
        assert [tuple(t) for t in got[i * 10 + 1][1]] == [("user", text), ("assistant", text), ("assistant", text)]
        assert got[i * 10 + 1][2] == text * 2 and [tuple(t) for t in got[i * 10 + 2][1]] == [("user", text)]
        assert [tuple(t) for t in got[i * 10 + 3][1]] == [("user", text), ("assistant", "fine")]
    assert got[99][1] == []


def test_languages_on_held_out_texts(spark, odd_docs, no_docs):
    # Made-up languages of their own syllables.
    syllables, rng = {"xx": ["ka", "to", "mi", "re"], "yy": ["sch", "ung", "ber", "ein"]}, random.Random(1)
    rows = [(i, " ".join("".join(rng.choices(syllables[g], k=3)) for _ in range(30)), g) for i in range(200) for g in [("xx", "yy")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict(docs.where("doc_id >= 100"), language.train(docs.where("doc_id < 100"))).join(docs, "doc_id")
    assert found.where("lang_pred = lang and score between 0.5 and 1").count() == 100
    odd = language.predict(odd_docs, language.train(odd_docs), keep_rows=True).collect()
    assert {r["row"]["doc_id"] for r in odd if r["lang_pred"] == "und"} == {3, 4, 5} and len(odd) == odd_docs.count()
    assert {r["lang_pred"] for r in language.predict(odd_docs, language.train(no_docs)).collect()} == {"und"}


def test_near_links_connect_like_all_pairs(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for one in list(prints)[:8]:  # dense groups and chains around some of them
        for _ in range(60):
            one ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(one)
    prints = np.array(sorted(prints), np.uint64)
    group = {int(x): int(x) for x in prints}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, x in enumerate(prints):
        for y in prints[i + 1 :][np.bitwise_count(prints[i + 1 :] ^ x) <= 3]:
            group[top(int(x))] = top(int(y))
    distinct = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    found = {r[0]: r[1] for r in connected_components(simhash.near_links(distinct, 3)).collect()}
    sets = {}
    for x, signed in zip(prints.tolist(), prints.view(np.int64).tolist(), strict=True):
        sets.setdefault(top(x), set()).add(found.get(signed, signed))
    assert all(len(s) == 1 for s in sets.values()) and len(set.union(*sets.values())) == len(sets)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(odd_docs).collect()]
    assert Counter(rows)[(2, 1)] == 2 and (1, 1) in rows and (4, 3) in rows and len(rows) == odd_docs.count()
    assert simhash.near_duplicates(no_docs).count() == 0


def test_toxicity_on_held_out_texts(spark, odd_docs):
    rng, words = random.Random(5), ["".join(random.Random(i).choices("abcdeilmnorstu", k=6)) for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=60) + ["foulword"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.train(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.score(docs.where("doc_id >= 400"), index).join(docs, "doc_id")
    assert found.where("(score >= 0.5) = (toxic = 1)").count() == 200
    assert toxicity.score(odd_docs, index).where("score between 0 and 0.5").count() == odd_docs.count()
    assert toxicity.score(odd_docs, toxicity.train(odd_docs, docs.where("false"))).count() == odd_docs.count()


def test_rare_insults_are_compared_too(spark):
    # Made-up insults, each in few texts, beside words that all texts use.
    rng, words = random.Random(9), ["".join(random.Random(i).choices("abcdeilmnorstu", k=6)) for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=30) + [f"{'zyxwvq'[i // 2 % 6]}foul"] * (i % 2)), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score(docs, toxicity.train(docs, docs.select("doc_id", "toxic"))).collect()
    assert all(r["evidence"] for r in found)


def test_nearest_examples_are_exact():
    rng, terms = random.Random(2), [f"t{i}" for i in range(40)]
    examples = [(i, i % 2, {t: rng.randint(1, 5) for t in rng.sample(terms, rng.randint(0, 6))}) for i in range(500)]
    index = toxicity.ExampleIndex({t: 1 + i / 10 for i, t in enumerate(terms)}, examples, 0.5)
    dense = np.zeros((len(examples), len(terms)))
    for at, i in enumerate(index.ids):
        rows, weights = index.vector(examples[i][2])
        dense[at, rows] = weights
    for _ in range(50):
        query = {t: rng.randint(1, 5) for t in rng.sample(terms, 4)}
        rows, weights = index.vector(query)
        want = np.sort(dense[:, rows] @ weights)[::-1][:10]
        assert np.allclose(index.nearest(query, 10)[0], want[want > 0], atol=1e-5)


def test_votes_equal_a_plain_count():
    rng, terms = random.Random(3), [f"t{i}" for i in range(60)]
    weights = {t: 1 + i / 10 for i, t in enumerate(terms)}
    examples = [(i, int(i % 3 == 0), {t: rng.randint(1, 5) for t in rng.sample(terms, 5)}) for i in range(600)]
    index = toxicity.ExampleIndex(weights, examples, 0.1)

    def plain(counts):
        own = {t: (1 + np.log(n)) * weights[t] for t, n in counts.items()}
        length = np.sqrt(sum(w * w for w in own.values()))
        return {t: w / length for t, w in own.items()}

    vectors = [plain(counts) for _, _, counts in examples]
    for _ in range(30):
        query = {t: rng.randint(1, 5) for t in rng.sample(terms, 6)}
        own = plain(query)
        near = sorted(((sum(w * v.get(t, 0) for t, w in own.items()), i) for i, v in enumerate(vectors)), key=lambda x: (-x[0], x[1]))[:25]
        votes = [(c * (0.1 * 3 if i % 3 == 0 else 0.9 * 1.5), i % 3 == 0) for c, i in near if c > 0]
        bare = min(0.3 if i % 3 == 0 else 1.35 for _, i in near)
        want = (sum(v for v, toxic in votes if toxic) + bare * 0.1) / (sum(v for v, _ in votes) + bare)
        score, evidence = index.score(query, 25)
        assert abs(score - want) < 1e-4 and evidence == [i for _, i in near[:3]]


def test_equal_texts_vote_once_with_their_usual_label(spark):
    # Made-up texts; most copies of the first are labelled toxic.
    rows = [(i, "some foul text", int(i > 0)) for i in range(5)] + [(i, f"clean text {'abcdef'[i - 5]}", 0) for i in range(5, 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.train(docs, docs.select("doc_id", "toxic"))
    assert [i for i, toxic in zip(index.ids, index.toxic, strict=True) if toxic] == [0] and len(index.ids) == 7


def test_top_inner_products_with_ties_and_repeats(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (700, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 5), (9000, None), (9001, []), (9002, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_inner_products(frame.where("vec_id % 50 = 0"), frame, k=5, shard_rows=150).collect()
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        want = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        assert [(r["vec_id"], r["score"]) for r in sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])] == [(i, scores[i]) for i in want]


def test_more_queries_than_a_shard_holds(spark):
    vectors = np.random.default_rng(8).integers(-9, 10, (300, 4))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk.top_inner_products(frame, frame, k=2, shard_rows=70).collect()}
    for q in range(300):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:2]
        assert [found[q, 1], found[q, 2]] == [(i, scores[i]) for i in best]
    assert len(found) == 600


def test_mixture_is_the_same_without_broadcasts(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, 'a', concat('s', id % 7)) source", "repeat('x', int(id % 50)) text")

    def mixed():
        return sorted(tuple(r) for r in mixing.mix_sources(docs, block=500).select("row.doc_id", "block", "slot", "place").collect())

    before, want = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), mixed()
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert mixed() == want and len(want) == 3000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_schedule_stays_within_one_block():
    share = mixing.shares({"a": 5, "b": 3.3, "c": 1, "d": 0.001}, 1000)
    slots = mixing.schedule(share)
    order = np.zeros(1000, int)
    for i, s in enumerate(slots.values()):
        order[s] = i
    for i, n in enumerate(share.values()):
        assert np.abs(np.cumsum(order == i) - np.arange(1, 1001) * n / 1000).max() < 1


def test_mixture_keeps_every_row(odd_docs, no_docs):
    mixed = mixing.mix_sources(odd_docs, block=50)
    assert mixed.select("row.*").exceptAll(odd_docs).isEmpty() and mixed.count() == odd_docs.count()
    assert mixing.mix_sources(odd_docs, weights={"a": 0.9, None: 0.1}).count() == odd_docs.count()
    assert mixing.mix_sources(no_docs).count() == 0


def test_blocks_are_cut_at_running_sizes(spark):
    rng = random.Random(6)
    rows = [(i, "ab"[i % 3 == 0], min(int(rng.paretovariate(1.1) * 20), 5000)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, size=F.col("size"), block=5000).select("row.*", "block", "place").collect()
    assert len(mixed) == 3000
    for source in "ab":
        own = sorted((r["place"], r["size"], r["block"]) for r in mixed if r["source"] == source)
        starts = np.cumsum([0] + [size for _, size, _ in own])[:-1]
        assert [block for _, _, block in own] == (starts // 5000).tolist()


def test_packing_is_gapless_and_whole(odd_docs, no_docs):
    rows = packing.pack(odd_docs, rank_file(), capacity=64).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in bins.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(bins) == -(-sum(r["length"] for r in rows) // 64)
    ids = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).encode(odd_docs.where("doc_id = 7").first()["text"], add_special_tokens=False).ids + [0]
    pieces = sorted((r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == 7)
    assert pieces == [(a, n, zlib.crc32(np.array(ids[a : a + n], "<u4").tobytes())) for a, n in packing.cut(len(ids), 64)]
    assert packing.pack(no_docs, rank_file()).count() == 0


def test_sequences_follow_the_order_of_the_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(7)
    texts = [" a" * rng.randint(1100, 5000) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/docs")
    rows = corpus_pipeline.packed(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    leads = [(r["doc_id"], r["piece"]) for r in sorted(rows, key=lambda r: r["sequence_id"]) if r["offset"] == 0]
    assert leads == sorted(leads) and {r["sequence_id"] for r in rows} == set(range(len(leads)))
    assert {r["doc_id"] for r in rows} == set(range(60))


def test_fingerprints(spark, odd_docs, no_docs):
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(random.Random(i // 2).sample(base, 40)) for i in range(400)]  # each text twice
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = imatch.lexicon(docs, rarest=0.01, commonest=0.5)
    found = [r["fingerprint"] for r in imatch.fingerprint_documents(docs, words).orderBy("doc_id").collect()]
    assert found[::2] == found[1::2] and len(set(found)) == 200
    pairs = spark.createDataFrame([("00aaaaaaaa,01bbbbbbbb", "01bbbbbbbb,02cccccccc"), ("--aaaaaaaa", "--aaaaaaaa")], "a string, b string")
    assert [round(r[0], 3) for r in pairs.select(imatch.likeness(F.col("a"), F.col("b"))).collect()] == [0.333, 1.0]
    assert imatch.fingerprint_documents(odd_docs, imatch.lexicon(no_docs)).where("fingerprint is null").isEmpty()


def test_near_copies_in_a_third_of_the_rows_are_alike(spark):
    rng, base = random.Random(8), [f"w{i}" for i in range(2000)]
    copied, texts = rng.sample(base, 60), [" ".join(rng.sample(base, 40)) for _ in range(400)]
    for _ in range(200):
        own = list(copied)
        own[rng.randrange(60)] = rng.choice(base)
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = imatch.fingerprint_documents(docs, imatch.lexicon(docs))
    one, other = found.toDF("id", "a"), found.select((F.col("doc_id") - 1).alias("id"), F.col("fingerprint").alias("b"))
    alike = {r[0]: r[1] for r in one.join(other, "id").select("id", imatch.likeness(F.col("a"), F.col("b"))).collect()}
    assert min(alike[i] for i in range(400, 599)) > 0.5 and max(alike[i] for i in range(400)) < 0.5


def test_token_counts_equal_a_unigram_tokenizer(odd_docs, no_docs):
    scores = token_counts.piece_scores(vocabulary("piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0), *scores.items(), *[(f"<0x{i:02X}>", -1e9) for i in range(256)]]
    model = Tokenizer(models.Unigram(pieces, 0, True))
    for row in token_counts.count_tokens(odd_docs, scores).join(odd_docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = row["text"].split(" ") if row["text"] else []
        assert row["n_tokens"] == sum(len(model.encode("▁" + w).ids) for w in words)
    assert token_counts.count_tokens(no_docs, scores).count() == 0


def test_pipeline_on_odd_and_empty_rows(spark, odd_docs, no_docs, small):
    import corpus_pipeline

    for docs, most in ((odd_docs, odd_docs.count()), (no_docs, 0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, small)
            assert docs.columns == odd_docs.columns and docs.count() <= most
        ids = sorted(r[0] or 0 for r in docs.select("doc_id").collect())
        assert ids == ([] if not most else sorted({0, 1, 6, 7} & set(ids))) and len(ids) >= min(most, 3)
