"""Corpus operators against brute force, exact round trips and hidden labels.

All texts are made up for the tests, personal data, insults and chat turns included.
"""

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seqrec.llm import (
    decontamination, near_copies, personal_data, quality_classifier, quality_rules, token_files, toxicity,
    transcripts, url_trust, words)
from seqrec.llm.components import components

DOCS = "doc_id long, text string, lang string, source string"
ODD = ["", None, " \n\t", "one", "one two", "é" * 30, "x " * 3000, "Same text twice here.", "Same text twice here."]


def prose(seed: int, n: int) -> str:
    """Invented words with a long tail, in sentences."""
    rng = np.random.default_rng(seed)
    parts = ["ba", "ko", "ri", "tu", "ne", "sha", "lo", "mi", "ve", "du"]
    words = ["".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def table(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source) for i, t in enumerate(texts)], DOCS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with columns named like the operators' own."""
    return table(spark, ODD).withColumns({"score": F.lit(1), "set_id": F.lit("x"), "size": F.lit(None).cast("int")})


def test_components_join_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("size, similarity", [(3, 85), (5, 80)])
def test_near_copies_equal_brute_force(spark, size, similarity):
    texts = list(ODD)
    for seed in range(12):
        base = prose(seed, 60 + 7 * seed).split()
        for edits in range(4):  # from equal to just below the threshold
            copy = list(base)
            for k in range(edits):
                copy[(11 + 17 * k) % len(copy)] = f"other{k}"
            texts.append(" ".join(copy).upper() if edits == 2 else " ".join(copy))
    sets = []
    for text in texts:
        w = [x.lower() for x in words_of(text)]
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    least = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            low, high = sorted((least[a], least[b]))
            least = [low if x == high else x for x in least]
    found = {r.doc_id: r for r in near_copies.near_copies(table(spark, texts), size, similarity).collect()}
    assert [found[i].component_id for i in range(len(texts))] == least
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_sets_not_alike_enough_give_few_pairs(spark):
    """Many sets with a common core: those near the threshold are paired, all others hardly ever."""
    rng = np.random.default_rng(3)
    core, sets = rng.integers(-1 << 63, 1 << 63, 150), []
    for i in range(240):
        own = 16 if i % 12 else 8
        sets.append([*rng.permutation(core)[own:].tolist(), *rng.integers(-1 << 63, 1 << 63, own).tolist()])
    rows = spark.createDataFrame([(i, len(x), x) for i, x in enumerate(sets)], "set_id long, n long, shingles array<long>")
    labels = rows.select("set_id", F.col("set_id").alias("component"))
    found = {tuple(sorted(r)) for r in near_copies.between_components(rows, labels, 80).collect()}
    overlap = {(a, b): len({*sets[a]} & {*sets[b]}) for a, b in combinations(range(len(sets)), 2)}
    linked = {pair for pair, both in overlap.items() if both * 100 >= (300 - both) * 80}
    assert linked and linked <= found and len(found) < len(linked) + len(sets)


def test_plain_counts_equal_brute_force(spark):
    texts = [*ODD, "a b c a b c\n\na b c\n a b c\na b c", "# 5 * <x>|\n# 5 * <x>|", prose(1, 80)]
    docs = table(spark, texts)
    for r in quality_rules.judge(docs, quality_rules.likelihood_ratios(docs)).collect():
        text, w = texts[r.doc_id] or "", words_of(texts[r.doc_id])
        lines = [line for line in text.split("\n") if words_of(line)]
        grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)} if len(w) < 500 else set(range(len(w)))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def junk(seed: int) -> str:
    return " ".join(w + "&&&" for w in prose(seed, 90).split())


def test_quality_of_hidden_documents(spark):
    texts = [prose(i, 90) if i % 3 else junk(i) for i in range(240)]
    docs = table(spark, texts)
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, quality_rules.likelihood_ratios(docs)).collect()}
    assert all(kept[i] == bool(i % 3) for i in kept)
    sample = table(spark, texts[:160]).select("text", (F.col("doc_id") % 3 > 0).cast("int").alias("label")).repartition(1)
    scores = {r.doc_id: r.score for r in quality_classifier.score(docs, quality_classifier.fit(sample)).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(i % 3) for i in range(160, 240)]) > 0.95


def test_toxicity_catches_misspellings_and_tells_quotations():
    texts, labels = [], []
    for i in range(120):
        words = prose(i, 40).split()
        if i % 4 == 0:
            words[5:5] = ["grumpkin"] if i % 8 else ["snortfeld", "grumpkin"]
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    lexicon = toxicity.learn(texts, np.array(labels))
    machine = toxicity.Automaton(lexicon.entries)
    import pyarrow as pa

    clean = prose(500, 30)
    score = toxicity.document_scores(pa.array([
        f"{clean} you grumpkin {clean}", f"{clean} you grumpkni {clean}", f"{clean} you grumkin {clean}",
        f'{clean} they wrote "you grumpkin" once {clean}', clean, "", None]), lexicon, machine)
    assert score[0] > 0.9 and score[2] > 0.5
    assert score[3] < 0.5 and max(score[4:]) < 0.1


def edits_within_one(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    return any(a[:i] + a[i + (len(a) >= len(b)):] == b[:i] + b[i + (len(b) >= len(a)):] for i in range(max(len(a), len(b)) + 1))


def test_automaton_equals_edit_distance():
    machine = toxicity.Automaton({"abcab": 1.0, "bacca": 1.0, "cab": 1.0})
    rng = np.random.default_rng(3)
    for _ in range(3000):
        word = "".join(rng.choice(list("abcx"), rng.integers(1, 8)))
        entry, near = machine.walk_word(word)
        begins = [e for e in ("abcab", "bacca", "cab") if word.startswith(e)]
        assert (entry in begins) if begins else entry is None
        if not begins:
            assert near == any(edits_within_one(word, e) for e in ("abcab", "bacca")), word


def test_leaks_found_reworded_but_not_in_clean_text(spark):
    items = [prose(900 + i, 40) for i in range(30)]
    reworded = items[3].split()
    reworded[::6] = ["changed"] * len(reworded[::6])
    texts = [prose(i, 200) for i in range(60)]
    texts[10] = f"{prose(70, 55)} {items[5]} {prose(71, 50)}"
    texts[20] = f"{prose(72, 33)} {' '.join(reworded)} {prose(73, 50)}"
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    found = {r.doc_id: r.item_id for r in decontamination.find_leaks(table(spark, texts + ODD), benchmark).collect()}
    assert found == {10: 5, 20: 3}
    assert decontamination.find_leaks(table(spark, texts), benchmark.where("false")).count() == 0


def test_long_leaks_are_found(spark):
    items = [prose(900, 700), prose(901, 400), prose(902, 15_000), prose(903, 30)]  # the third fills more than one part
    texts = [prose(i, 900) for i in range(30)]
    for i, item in enumerate(items):
        texts[5 * i] = f"{prose(70 + i, 300)} {item} {prose(80 + i, 200)}"
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {r.doc_id: r.item_id for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {0: 0, 5: 1, 10: 2, 15: 3}


def test_a_leak_in_a_third_of_all_documents_is_found(spark):
    items = [prose(900 + i, 40) for i in range(5)]
    texts = [f"{prose(i, 50)} {items[2]} {prose(i + 500, 50)}" if i % 3 == 0 else prose(i, 140) for i in range(120)]
    found = {r.doc_id: r.item_id for r in decontamination.find_leaks(
        table(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()}
    assert found == dict.fromkeys(range(0, 120, 3), 2)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in re.sub(r"\D", "", found)]
    checked = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in found.split(".")),
            "card": 12 <= len(digits) <= 19 and checked % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_places_equal_brute_force(spark):
    texts = [*ODD, "é a@b.c_d@e.f x@y.zz@q.rr", "1.2.3.4.5.6.7.8 999.1.1.1 0255.1.1.1", "9" * 5000, "1 2 " * 3000,
             "4111 1111 1111 1111 or 4111-1111-1111-1111x", "+1 (499) 555-6503 +49 (0) 30 1234567- +1", "a" * 5000 + "@b.cc"]
    found = {r.doc_id: r.base for r in personal_data.find(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), order, kind, m.end()) for order, (kind, p) in enumerate(PATTERNS.items())
                       for m in re.finditer(p, text or "") if valid(kind, m.group()))
        assert [(s.start, s.order, s.kind, s.end) for s in found[i]] == spans


def test_disclosing_words_are_taken_out(spark):
    texts = [f"{prose(i, 20)} ask Zimbelwright at zim@mail.example {prose(i + 50, 20)}" for i in range(4)]
    texts += [prose(i + 100, 40) + f" write to p{i}@mail.example soon" for i in range(60)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert len(clean) == 64 and not any("@" in t or "Zimbelwright" in t for t in clean.values())
    assert "[email] soon" in clean[10] and "write to" in clean[10]


def test_disclosing_words_are_taken_out_far_from_the_value(spark):
    texts = [f"Zimbelwright zim@mail.example {prose(i, 60)} ZIMBELWRIGHT, {prose(i + 50, 60)}" for i in range(4)]
    texts += [f"{prose(90, 40)} so says Zimbelwright"] + [prose(i + 100, 40) + f" write to p{i}@mail.example" for i in range(120)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert len(clean) == 125 and not any("zimbelwright" in t.lower() for t in clean.values())
    assert clean[4].startswith(prose(90, 40) + " so says ")


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, "a  b\n\nc  d　 e", "don't <|endoftext|> we'll\r\n x", prose(1, 500)]
    out = str(tmp_path / "tokens")
    token_files.write_token_files(table(spark, texts).orderBy(F.rand(1)), out, path)
    encoder, start = Tokenizer.from_file(path), 0
    stored = {r.doc_id: r.ids for r in token_files.read_tokens(spark, out).collect()}
    sums = {r.doc_id: r for r in token_files.checksums(spark, out).collect()}
    for i, text in enumerate(texts):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        assert stored[i] == ids
        assert (sums[i].start, sums[i].n_tokens, sums[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_urls_follow_the_longest_rule_and_the_links(spark):
    pages = [(0, "http://A.Example.NET/en/x?q", ""), (1, "https://example.com/de/1", ""), (2, "no url", None), (3, None, ""),
             (4, "http://spam.example.net/fr/#a", ""), (5, "http://friend.test/x", '<a href="http://spam.example.net/fr/">x</a>'),
             (6, "http://x.example.org/fr/", ""), (7, "http://calm.test/", ""), (8, "http://example.net", "")]
    pages += [(20 + i, "http://spam.example.net/buy/", "") for i in range(9)]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[1] == ("example.com", "/de/1", "example.com/de/", "block")
    assert found[2] == found[3] == ("", "", None, "allow")
    assert found[4][2:] == ("net/", "block") and found[6][2:] == ("org/fr/", "allow")
    assert found[7][2:] == (None, "allow") and found[8] == ("example.net", "", None, found[8][3])
    assert found[5][2:] == (None, "block")


def test_hosts_that_link_to_blocked_hosts_are_blocked(spark):
    def links(*hosts):
        return " ".join(f'<a href="http://{h}/">x</a>' for h in hosts)

    pages = [(0, "http://spam.net/", links("calm.test")), (1, "http://good.org/fr/", links("calm.test", "praised.test"))]
    pages += [(10 + i, f"http://fan{i}.test/", links("spam.net")) for i in range(20)]  # many share one target
    pages += [(40, "http://second.test/", links("fan3.test")), (41, "http://www.half.test/", links("spam.net")),
              (42, "http://calm.test/", ""), (43, "http://praised.test/", links("spam.net", "good.org")),
              (44, "http://mostly.test/", links("spam.net", "calm.test", "good.org", "praised.test"))]
    found = {r.page_id: r.verdict for r in url_trust.judge(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i for i, verdict in found.items() if verdict == "block"} == {0, *range(10, 30), 40, 41}


def test_roles_recovered_without_names(spark):
    rows = []
    for conv in range(40):
        for turn in range(6 if conv else 300):  # one conversation spans several blocks
            role = "assistant" if turn % 2 else "user"
            text = prose(conv * 10 + turn, 90 if turn % 2 else 8) + ("" if turn % 2 else "?")
            rows.append((conv, turn, None if conv % 4 == 0 else role, text, role))
    rows.append((50, 0, None, "User: hello there?\nAssistant: good day\nto you", None))
    table_ = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, truth string")
    found = {(r.conv_id, r.turn, r.part): r for r in transcripts.recover_roles(table_).collect()}
    assert all(found[c, t, 0].role == truth for c, t, _, _, truth in rows if truth)
    assert (found[50, 0, 0].role, found[50, 0, 0].text) == ("user", "hello there?")
    assert (found[50, 0, 1].role, found[50, 0, 1].text) == ("assistant", "good day\nto you")


def test_rows_of_one_turn_are_cut_into_blocks(spark):
    rows = [(None, 0, "user", "same words") for _ in range(500)] + [(1, 10 * t, ("user", "assistant")[t % 2], "x") for t in range(400)]
    table_ = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spoken = transcripts.in_blocks(transcripts.utterances(table_))
    assert spoken.groupBy("conv_id", "file", "block").count().agg(F.max("count")).first()[0] <= transcripts.BLOCK_SIZE
    counted = {(r.conv_id, r.last, r.marked): r["count"] for r in transcripts.with_last(spoken).groupBy("conv_id", "last", "marked").count().collect()}
    assert counted == {(None, None, 1): 1, (None, 1, 1): 499, (1, None, 1): 1, (1, 1, 2): 200, (1, 2, 1): 199}
    found = transcripts.recover_roles(table_)
    assert found.count() == 900 and transcripts.recover_roles(table_.where("false")).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    texts = [prose(i, 80) for i in range(30)]
    texts += [texts[0], texts[1], prose(900, 60)]
    folder = str(tmp_path)
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, texts[-1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [set(range(33)), set(range(30)) | {32}, set(range(30))]


def test_text_comes_without_words_where_none_are_asked_for():
    column = pa.array(["one two", None, "three"])
    assert [(b.rows, len(b.starts), b.data.tobytes()) for b in words.blocks(column, classes=None)] == [(3, 0, b"one twothree")]


def test_token_files_keep_the_training_order(spark, tmp_path):
    docs = table(spark, [prose(i, 20 + i) for i in range(60)]).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 3))
    docs.write.parquet(f"{tmp_path}/documents")
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(f"{tmp_path}/documents"), "")
    mixed.write.parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    order = [r.doc_id for r in stored.orderBy("_metadata.file_name", "_metadata.row_index").collect()]
    index = corpus_pipeline.write_tokens(spark, stored, "").orderBy("start").collect()
    assert [r.doc_id for r in index] == order != sorted(order)


def test_quotation_marks_of_other_documents_do_not_count(spark):
    lexicon = toxicity.Lexicon({"grulmp": 1.0}, frozenset(), 0.0)
    texts = ['He said "fine.', "grulmp", '" she said', 'He wrote "you grulmp" and left.']
    found = {r.doc_id: r.score for r in toxicity.score(table(spark, texts).coalesce(1), lexicon).collect()}
    alone = toxicity.score(table(spark, ["grulmp"]), lexicon).first().score
    assert found[1] == alone and found[3] < alone
    assert [r.doc_id for r in toxicity.harmless(table(spark, texts), lexicon).orderBy("doc_id").collect()] == [0, 2, 3]


def test_near_copies_without_ids_are_linked(spark):
    base = prose(77, 80).split()
    texts = [" ".join(base), " ".join(base[1:]), " ".join(base[:-1]), prose(78, 80)]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(5, texts[0])], "doc_id long, text string")
    found = near_copies.near_copies(docs).collect()
    assert sorted(r.component_id is None for r in found) == [False] * 4 + [True]
    assert sum(r.kept for r in found) == 2


def test_stages_judge_documents_without_an_id_and_with_shared_ones(spark, tmp_path):
    passage, base = prose(900, 60), prose(5, 90)
    rows = [(None, base), (None, base + " more"), (3, base + " less"), (None, f"{prose(6, 40)} {passage}"), (None, prose(7, 80)),
            (8, passage), (8, prose(8, 80))]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, row string, mark string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    once = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert {r.text for r in once.collect()} == {t for _, t in rows[2:]} and once.columns == docs.columns
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {r.text for r in clean.collect()} == {rows[i][1] for i in (0, 1, 2, 4, 6)} and clean.columns == docs.columns
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = decontamination.benchmark_leaks(spark, str(tmp_path)).collect()
    assert len(found) == 7 and sorted(str(r.doc_id) for r in found if r.contaminated) == ["8", "None"]


def test_hosts_of_a_shared_suffix_are_not_tied(spark):
    link = '<a href="http://spam.net/">x</a>'
    pages = [(0, "http://spam.net/", ""), (1, "http://school.co.test/", ""), (2, "http://shop.school.co.test/", "")]
    pages += [(10 + i, f"http://fan{i}.co.test/", link) for i in range(30)]
    found = {r.page_id: r.verdict for r in url_trust.judge(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1] == found[2] == "allow" and found[10] == "block"


def test_repeated_rows_do_not_hide_disclosing_words(spark):
    texts = [f"{prose(i, 20)} ask Zimbelwright at zim@mail.example {prose(i + 50, 20)}" for i in range(4)]
    texts += [prose(i + 100, 40) + f" write to p{i}@mail.example soon" for i in range(60)]
    rows = table(spark, texts)
    clean = [r.text for r in personal_data.sanitise(rows.union(rows).union(rows)).collect()]
    assert len(clean) == 192 and not any("Zimbelwright" in t for t in clean)
