"""Corpus operators against brute force, round trips and held-out labels, on small built rows."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tasteflow.llm import decontamination, language_id, line_dedup, mixing, personal_data, quality, simhash, token_counts, token_store, topk_search

DOCS = "doc_id long, text string, lang string, source string"
ODD_TEXTS = [None, "", " ", "\n\n", "  two  spaces ", "a\x00b <|endoftext|> <s>", "日本 𝄞 ünï", "x" * 5000, "word " * 3000]


def _docs(spark, texts, lang=None, source="s"):
    return spark.createDataFrame([(i, t, lang, source) for i, t in enumerate(texts)], DOCS)


def _sentence(words, n, seed):
    return " ".join(random.Random(seed).choices(words, k=n))


def test_language_model_separates_languages_and_rejects_texts_without_letters(spark):
    english, german = "the house and this water with that".split(), "das haus und dieses wasser mit jenem".split()
    rows = [(i, _sentence(w, 12, i), lang, "s") for i, (w, lang) in enumerate(itertools.islice(itertools.cycle([(english, "en"), (german, "de")]), 40))]
    docs = spark.createDataFrame(rows, DOCS)
    model = language_id.fit_language_model(docs)
    tested = _docs(spark, ["this house and water", "dieses haus und wasser", None, "12 !?", ""])
    found = {r.doc_id: r.p for r in tested.select("doc_id", language_id.identify_language(spark, model, F.col("text")).alias("p")).collect()}
    assert [found[i].lang for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= p.score <= 1 for p in found.values())


def test_covering_masks_keep_every_close_pair_together():
    masks = simhash.covering_masks()
    pick = random.Random(1)
    for size in range(1, simhash.RADIUS + 1):
        for bits in (pick.sample(range(64), size) for _ in range(2000)):
            assert any(not mask & sum(1 << b for b in bits) for mask in masks)


def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_PART", 4)
    pick = random.Random(2)
    seeds = [pick.getrandbits(64) for _ in range(6)]
    prints = sorted({s ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for s in seeds for _ in range(25)})
    signed = [(p - (p >> 63 << 64), i) for i, p in enumerate(prints)]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fp long, owner long"))
    label = {r.node: r.component for r in simhash.connected_components(links).collect()}
    expected = list(range(len(prints)))
    for _ in prints:
        expected = [min(expected[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= simhash.RADIUS) for p in prints]
    assert [label.get(i, i) for i in range(len(prints))] == expected


def test_seeds_fit_between_any_two_replaced_words():
    for gone in itertools.combinations(range(decontamination.WINDOW), 2):
        assert any(
            all(mark == "0" or start + i not in gone for i, mark in enumerate(seed))
            for seed in decontamination.SEEDS
            for start in range(decontamination.WINDOW - len(seed) + 1)
        )


def test_leaks_are_found_despite_replaced_words_and_clean_texts_stay(spark):
    words = [f"w{i}" for i in range(500)]
    item = _sentence(words, 30, 3).split()
    changed = [w if i % 8 else "other" for i, w in enumerate(item)]
    texts = [f"{_sentence(words, 40, 4)} {' '.join(changed).upper()}! {_sentence(words, 9, 5)}", _sentence(words, 80, 6), " ".join(item[:8]), None, ""]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(_docs(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 7)]
    assert decontamination.drop_leaking(_docs(spark, texts), benchmark).count() == 4


@pytest.mark.parametrize("size", [5, 8, 9, 12])
def test_short_items_leak_only_as_a_whole(spark, size):
    words = [f"w{i}" for i in range(size)]
    texts = [" ".join(words), "a b " + " ".join(words).upper() + "? c", " ".join(words[:-1]) + " x", " ".join(words[1:]), "w0"]
    found = decontamination.find_leaks(_docs(spark, texts), spark.createDataFrame([(7, " ".join(words)), (8, "w0")], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 7, 0, size), (1, 7, 2, 2 + size)]


def test_mix_meets_targets_and_never_doubles_twice(spark):
    rows = [(i, "w " * (1 + i % 17), None, ["a", "b", None][min(i % 5, 2)]) for i in range(900)] + [(900, None, None, "a"), (901, "", None, "empty")]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixing.mix_sources(docs).toPandas()
    assert sorted(mix.doc_id) == list(range(902)) and mix.copies.max() <= 2
    totals = mix.assign(taken=mix["size"] * mix.copies).groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(totals.taken - totals.target) <= 17).all() and (totals.target <= 2 * totals.source_size).all()
    assert totals.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(mix.doc_id, mix.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.repeat_to_mix(docs).count() == mix.copies.sum()


def test_token_store_round_trip(spark, scratch_dir):
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    token_store.write_tokens(_docs(spark, ODD_TEXTS), file, f"{scratch_dir}/store", segment_tokens=50)
    stored = token_store.read_tokens(spark, f"{scratch_dir}/store").orderBy("doc_id").collect()
    whole, start = token_store.Tokenizer.from_file(file), 0
    for row, text in zip(stored, ODD_TEXTS, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (start, [*whole.encode(text or "", add_special_tokens=False).ids, 0])
        start += len(ids)
    assert [token_store.read_token(spark, f"{scratch_dir}/store", row.doc_id, 0) for row in stored] == [int(np.frombuffer(row.ids, "<u4")[0]) for row in stored]
    last = np.frombuffer(stored[-1].ids, "<u4").tolist()
    assert [token_store.read_token(spark, f"{scratch_dir}/store", len(ODD_TEXTS) - 1, i) for i in (7, len(last) - 1, len(last), -1)] == [last[7], 0, None, None]
    assert token_store.read_token(spark, f"{scratch_dir}/store", 999, 0) is None


def test_any_token_is_addressable():
    ids = np.random.default_rng(1).integers(0, 2**32, 3000, dtype=np.uint64).astype(np.uint32) >> np.arange(3000, dtype=np.uint32) % 32
    levels, marks, ranks = token_store.pack_ids(ids)
    assert (token_store.unpack_ids(levels, marks) == ids).all()
    assert all(token_store.token_at(levels, marks, ranks, i) == n for i, n in enumerate(ids))


def test_prefix_counts_equal_encoding_every_prefix():
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as file:
        counter = token_counts.PrefixCounter(file.read())
    library = token_counts.sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    texts = [t or "" for t in ODD_TEXTS] + ["Unbelievable naïve re-tokenisation, isn't it?"[:n] for n in range(46)]
    assert counter.counts(texts) == [len(ids) for ids in library.encode(texts)]
    text = "Unbelievable naïve re-tokenisation"
    cut = counter.cut(text, 5)
    assert len(library.encode(text[:cut])) <= 5 < len(library.encode(text[: cut + 1]))


def test_texts_cut_together_learn_their_words_at_once(monkeypatch):
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as file:
        together, alone = (token_counts.PrefixCounter(model) for model in [file.read()] * 2)
    texts, calls = [*(t or "" for t in ODD_TEXTS), *(f"own{n} words of text {n}" * 3 for n in range(50))], []
    expected = [alone.cut(text, 7) for text in texts]
    monkeypatch.setattr(together, "learn", lambda words: calls.append(words) or token_counts.PrefixCounter.learn(together, words))
    assert together.cut_all(texts, 7) == expected
    assert len(calls) == 1


def test_pipeline_workers_keep_their_tokenizer_for_later_tasks(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "CACHE_WORDS", 777)
    corpus_pipeline.write_token_ids(spark, _docs(spark, ["some words", "more words"]), "").count()
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()

    def kept(_):
        before = token_store._encoder.cache_info().hits
        token_store._encoder(definition, 777)
        yield token_store._encoder.cache_info().hits > before

    assert any(spark.sparkContext.parallelize(range(8), 8).mapPartitions(kept).collect())


def test_frequent_lines_go_and_others_stay(spark):
    texts = [f" Common LINE\t\nown {i}\n\nrare" if i < 12 else f"common line\nown {i}" for i in range(15)] + [None, "", "own 3"]
    kept = {r.doc_id: r for r in line_dedup.drop_frequent_lines(_docs(spark, texts), min_documents=13).collect()}
    assert (kept[0].kept_text, kept[0].n_lines, kept[0].n_dropped) == ("own 0\n\nrare", 4, 1)
    assert kept[14].kept_text == "own 14" and (kept[15].kept_text, kept[15].n_lines) == ("", 1) and kept[17].kept_text == "own 3"


def test_reopened_line_index_counts_on_from_its_last_save(spark, scratch_dir):
    def batch(*counts):
        return spark.createDataFrame([(k.encode(), n) for k, n in counts], "key binary, n long")

    index = line_dedup.LineIndex(spark, scratch_dir, min_documents=5)
    index.add(batch(("a", 3), ("b", 1), ("c", 6)))
    index.save()
    index.add(batch(("b", 9)))
    for expected in ({b"a", b"c"}, {b"a", b"b", b"c"}):
        index = line_dedup.LineIndex.open(spark, scratch_dir)
        index.add(batch(("a", 2), ("b", 2), ("c", 1)))
        index.save()
        assert {bytes(r.key) for r in index.frequent().collect()} == expected


def test_personal_data_in_usual_and_loose_forms(spark):
    # All data in these texts is made up for the test.
    texts = ["mail a.b@mail.example.com, ip 10.0.0.1 not 300.1.1.1", "card 4111 1111 1111 1111 call +1 (415) 555-2671", "write to bob @ example . com or ann @ mail . org soon", None, "on 2024-01-02 for $12.50", "a" * 20000 + "@", "1.1.1." + "0" * 5000, 'set token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde" first']
    rows = _docs(spark, texts).select("doc_id", personal_data.find_personal_data(spark, F.col("text")).alias("found")).orderBy("doc_id").collect()
    values = [[(s.kind, texts[r.doc_id][s.start : s.end], s.base) for s in r.found] for r in rows]
    assert values[0] == [("email", "a.b@mail.example.com", True), ("ip", "10.0.0.1", True)]
    assert values[1] == [("card", "4111 1111 1111 1111", True), ("phone", "+1 (415) 555-2671", True)]
    assert values[2] == [("email", "bob @ example . com", False), ("email", "ann @ mail . org", False)] and values[3:6] == [[], [], []]
    assert values[6] == [("ip", texts[6], True)] and values[7] == [("secret", "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde", False)]


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "VECTOR_BLOCK", 60)
    vectors = np.random.default_rng(5).normal(0, 0.1, (200, 8)).round(2).tolist()
    vectors[10] = vectors[11] = vectors[12]
    rows = list(enumerate(vectors)) + [(200, None), (201, [float("nan")] * 8), (202, [None] * 8)]
    found = topk_search.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0)
    whole = np.floor(np.array(vectors) * 256).astype(int)
    expected = [(q, n + 1, i, s) for q in range(0, 200, 10) for n, (s, i) in enumerate(sorted(((int(whole[i] @ whole[q]), i) for i in range(200) if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(map(tuple, found.collect())) == expected


def test_long_texts_pool_as_in_one_piece(monkeypatch):
    kinds, vectors = quality.character_kinds(), quality._index_vectors()
    texts = ["", "one", _sentence(["a", "b", "c!", "dd"], 300, 1), " ", _sentence(["e", "f", "g"], 50, 2), "x y"]
    whole = quality._pool(texts, vectors, kinds)
    for size in (1, 7, 50):
        monkeypatch.setattr(quality, "TOKENS_AT_ONCE", size)
        np.testing.assert_allclose(quality._pool(texts, vectors, kinds), whole, atol=1e-6)


def test_quality_model_tells_held_out_texts_apart(spark):
    words = "the river runs past old stone walls where children play near quiet fields".split()
    texts = [_sentence(words, 40, i) if i % 3 else " ".join(f"{w}***" for w in _sentence(words, 40, i).split()) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(250, None)], "doc_id long, quality int")
    docs = _docs(spark, texts)
    model = quality.fit_quality_model(docs, labels)
    scores = {r.doc_id: r.s for r in docs.where("doc_id >= 200").select("doc_id", quality.score_quality(spark, model, F.col("text")).alias("s")).collect()}
    assert all((s > 0.5) == (i % 3 > 0) for i, s in scores.items())
    unlabelled = quality.fit_quality_model(docs, labels.limit(0))
    assert {r.s for r in _docs(spark, [None, "a"]).select(quality.score_quality(spark, unlabelled, F.col("text")).alias("s")).collect()} == {0.5}


def test_pipeline_stages_take_odd_and_empty_tables_with_clashing_columns(spark, scratch_dir):
    spark.createDataFrame([(1, _sentence([f"w{i}" for i in range(99)], 20, 1))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    odd = _docs(spark, [*ODD_TEXTS, *ODD_TEXTS], "en", None)
    odd = odd.unionByName(odd).withColumns({"copies": F.lit("x"), "score": F.lit(1), "fp": F.lit(None).cast("int")})
    for docs in (odd, odd.limit(0)):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            columns, docs = docs.columns, stage(spark, docs, scratch_dir).cache()
            docs.count()
            assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
