"""Small tests of the training-data operators against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtlens.llm import (
    components,
    decontamination,
    fingerprints,
    language,
    licences,
    near_duplicates,
    packing,
    preferences,
    repeated_passages,
    sharding,
    toxicity,
)
from courtlens.llm.sampling import labelled_sample, sample_by_key

DOCS = "doc_id long, text string, shard string"
RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def words(n):
    return [RNG.choice(VOCABULARY) for _ in range(n)]


def odd_texts():
    base = words(120)
    edited = base[:60] + ["changed"] + base[61:]
    shared = " ".join(words(30))
    return [
        " ".join(base), " ".join(edited), " ".join(base), None, "", "   \n", "one", "two words", "one",
        " ".join(words(15)) + " " + shared, shared + " " + " ".join(words(9)), " ".join(words(3000)),
        f"{shared} {shared}", "été über " + " ".join(words(40)), "1234 ###",
    ]


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with odd texts and a column whose name an operator also returns."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_empty_tables_give_no_rows(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        sharding.shard_rows(nothing, 4), near_duplicates.near_duplicates(nothing), packing.pack_documents(nothing),
        repeated_passages.summarise_removal(nothing), fingerprints.compare_with_next(nothing),
        decontamination.find_leaks(nothing, benchmark), licences.find_licences(nothing),
        language.identify_languages(nothing, None), toxicity.score_toxicity(nothing, None),
    ):
        assert result.collect() == []


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutation_is_a_bijection_with_an_inverse(n):
    there = sharding.permute(np.arange(n), n, seed=5)
    assert sorted(there) == list(range(n))
    assert sharding.permute(there, n, seed=5, inverse=True).tolist() == list(range(n))


def test_shards_are_even_and_computable(docs, texts):
    rows = sharding.shard_rows(docs, 4, seed=2).collect()
    for r in rows:
        assert (r.shard, r.slot) == sharding.locate(r.doc_id, len(texts), 4, seed=2)
        assert sharding.row_at(r.shard, r.slot, len(texts), 4, seed=2) == r.row_number == r.doc_id
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    sizes = [sum(r.shard == s for r in rows) for s in range(4)]
    assert max(sizes) - min(sizes) <= 1


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 101 + i) for i in range(9)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(10)}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [set(near_duplicates.shingle_set(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_spanning_links_reach_what_all_pairs_reach():
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[k:], base[:k] + np.uint64(1000)])) for k in range(0, 60, 6)]
    assert len(near_duplicates.spanning_links(sets, 85)) == len(sets) - 1
    assert near_duplicates.spanning_links(sets[::4], 85) == []


def test_repeated_passages_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        own = (text or "").encode().split()
        gone = set()
        for at in range(len(own) - 19):
            window = tuple(own[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        expected[i] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    found = repeated_passages.summarise_removal(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    cut = {r.doc_id: r.text for r in repeated_passages.remove_repeats(docs).collect()}
    assert cut[2] == "" and cut[3] is None and cut[5] == texts[5] and cut[0] == texts[0]


def test_frequent_passages_are_ranked_in_parts(docs, monkeypatch):
    whole = sorted(map(tuple, repeated_passages.summarise_removal(docs).collect()))
    monkeypatch.setattr(repeated_passages, "RANKED_ROWS", 1)
    assert sorted(map(tuple, repeated_passages.summarise_removal(docs).collect())) == whole


@pytest.mark.parametrize("ranked_rows", [100_000, 1])
def test_a_repeated_row_keeps_its_first_passage(spark, monkeypatch, ranked_rows):
    monkeypatch.setattr(repeated_passages, "RANKED_ROWS", ranked_rows)
    shared = words(30)
    first, other = " ".join(words(12) + shared), " ".join(shared + words(9))
    rows = spark.createDataFrame([(1, first), (1, first), (2, other)], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_removed) for r in repeated_passages.summarise_removal(rows).collect())
    assert found == [(1, 0), (1, 0), (2, 30)]


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = {(r.doc_id, r.piece): r for r in packing.pack_documents(docs, path, capacity=512).collect()}
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows.values())
    ends = {}
    for sequence, offset, length in places:
        assert ends.get(sequence, 0) == offset
        ends[sequence] = offset + length
    assert max(ends.values()) <= 512
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 512)):
            row = rows.pop((i, piece))
            part = np.array(ids[at : at + 512], "<u4")
            assert (row.start, row.length, row.ids_crc32) == (at, len(part), zlib.crc32(part.tobytes()))
    assert not rows


def test_words_with_marks_are_encoded_like_the_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        known = packing.WordTokens(file.read())
    text = "It's a|b | c... Été, İx end. Next x,y 3.14 don't. | ́a"
    (found,) = known.encode([text])
    assert np.frombuffer(found, "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_bins_are_as_full_as_can_be():
    assert packing.plan_bins({6: 2, 4: 2}, 10) == [({4: 1, 6: 1}, 2)]
    assert packing.fill_bin({7: 1, 5: 1, 4: 1}, 9) == {4: 1, 5: 1}


def test_fingerprints_follow_edits(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    for i, text in enumerate(texts):
        following = texts[i - 1] or ""
        edited = fingerprints.edit_tail(text or "", following)
        row = rows[i]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fingerprints.fingerprint(text)
        assert row.near_next == fingerprints.likeness(row.fingerprint, fingerprints.fingerprint(following))
    assert rows[0].fingerprint == rows[2].fingerprint and rows[1].near_next > 0.9


def test_leaks_are_found_after_edits(spark):
    items = [words(n) for n in (12, 25, 40)]
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (10, "too short")], "item_id long, text string"
    )
    edited = items[2][:10] + ["other"] + items[2][11:30] + items[2][31:]
    texts = [
        " ".join(words(33) + items[0] + words(5)), " ".join(words(7) + edited + words(50)),
        " ".join(items[1]).upper() + "!", " ".join(words(300)), None, "too short",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0, 0), (1, 2, 2), (2, 1, 0), (5, 10, 0)}


def test_rare_abuse_is_learned_in_every_language():
    """Made-up languages with made-up abusive words; each text holds a few of many."""
    draw, texts, labels = random.Random(8), [], []
    for language in range(3):
        usual = ["".join(draw.choice("aeioumnrst") for _ in range(draw.randint(3, 9))) for _ in range(300)]
        abusive = [f"zq{'xyw'[language]}{draw.choice(usual)}" for _ in range(20)]
        for i in range(500):
            toxic = i % 5 == 0
            inserted = draw.sample(abusive, 5) if toxic else []
            texts.append(" ".join(draw.sample(draw.choices(usual, k=60) + inserted, 60 + len(inserted))))
            labels.append(int(toxic))
    train = [i for i in range(len(texts)) if i % 3]
    held_out = [i for i in range(len(texts)) if i % 3 == 0]
    n_toxic = sum(labels[i] for i in train)
    model = toxicity.fit_toxicity([texts[i] for i in train], [labels[i] for i in train], (len(train) - n_toxic, n_toxic))
    caught = [model.score(texts[i]) >= 0.3 for i in held_out if labels[i]]
    wrong = [model.score(texts[i]) >= 0.3 for i in held_out if not labels[i]]
    assert np.mean(caught) > 0.95 and np.mean(wrong) < 0.01


@pytest.mark.parametrize("size", [1, 3, 7, 8, 9, 10, 12, 15])
def test_exact_copies_of_short_items_are_all_found(size):
    items = [[f"{size}x{i}x{k}" for k in range(size)] for i in range(60)]
    # Items under eight words count only as a whole line.
    gap = "\n" if size < 8 else " "
    texts = [gap.join([" ".join(words(20 + i % 7)), " ".join(item), " ".join(words(30))]) for i, item in enumerate(items)]
    rows = [(i, " ".join(item)) for i, item in enumerate(items)]
    found = {(at, item, edits) for at, item, _, _, edits in decontamination._Items(rows, 1).matches(texts, 0.2)}
    assert found == {(i, i, 0) for i in range(60)}


@pytest.mark.parametrize("size", [8, 10, 15, 18, 25])
def test_edited_items_are_found_with_the_target_recall(size):
    rng = np.random.default_rng(size)
    items = [words(size) for _ in range(400)]
    texts = []
    for item in items:
        edited = list(item)
        for at in rng.choice(size, size // 5, replace=False):
            edited[at] = "changed"
        texts.append(" ".join(words(25) + edited + words(25)))
    rows = [(i, " ".join(item)) for i, item in enumerate(items)]
    walks = decontamination.count_walks([decontamination.passage_words(text) for _, text in rows], 0.2)
    found = {(at, item) for at, item, *_ in decontamination._Items(rows, walks).matches(texts, 0.2)}
    # Two standard errors of 400 draws under the target.
    assert sum((i, i) in found for i in range(400)) >= 400 * (decontamination.TARGET_RECALL - 0.01)


def test_preferences_share_their_prompt(spark):
    turns = [(1, 0, "user", "Hi <|im_end|>"), (1, 0, "user", "Hi <|im_end|>"), (1, 1, "assistant", "Yes"), (None, 0, "user", "lost")]
    talk = preferences.collect_turns(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).first()
    assert [tuple(t) for t in talk.turns] == [("user", "Hi <|im_end|>"), ("assistant", "Yes")]
    other = [talk.turns[0], ("assistant", "No")]
    rows = [(1, talk.turns, other), (2, talk.turns, talk.turns), (3, None, other)]
    turn = "array<struct<role:string,text:string>>"
    found = preferences.format_preferences(spark.createDataFrame(rows, f"conv_id long, chosen {turn}, rejected {turn}"))
    first, same, missing = sorted(found.collect(), key=lambda r: r.conv_id)
    assert first.prompt == "<|im_start|>user\nHi < |im_end|><|im_end|>\n"
    assert [tuple(s) for s in first.rejected] == [("<|im_start|>assistant\n", False), ("No<|im_end|>\n", True)]
    assert (same.n_prompt_turns, same.chosen, same.rejected) == (2, [], [])
    assert missing.prompt == "" and missing.chosen == [] and len(missing.rejected) == 4


def test_licences_are_named_and_confirmed(spark):
    texts = [
        "Some words.\nReleased under the MIT License.", "The license of the driver.", None,
        "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.",
    ]
    rows = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family, r.confirmed) for r in rows} == {
        (0, 1, "mit", True), (3, 0, "gpl", True), (3, 1, "cc-by-nc", True)
    }


def test_other_licences_are_never_confirmed(spark):
    texts = [
        "Licensed under the Eclipse Public License 2.0.", "Licensed under CC BY-ND 4.0.", "Licensed under the ISC License.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under the GNU Lesser General Public License, version 3.", "Licensed under CC BY 4.0.",
    ]
    rows = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.family) for r in rows if r.confirmed] == [(5, "cc-by")]
    assert {r.doc_id for r in rows} <= {4, 5}


def test_repeated_and_text_ids_link_by_each_of_their_texts(spark):
    one, two = words(200), words(200)
    near = lambda w: " ".join([*w[:-1], "changed"])
    rows = [("5", " ".join(one)), ("5", " ".join(two)), ("7", near(one)), ("8", near(two)), ("9", " ".join(words(50))), (None, near(one))]
    for id_type in ("string", "long"):
        docs = spark.createDataFrame(rows, "doc_id string, text string").withColumn("doc_id", F.col("doc_id").cast(id_type))
        found = {(str(r.doc_id), str(r.component_id)) for r in near_duplicates.near_duplicates(docs).collect()}
        assert found == {("5", "5"), ("7", "5"), ("8", "5"), ("9", "9"), ("None", "None")}


def test_samples_are_bounded_and_hold_a_repeated_row_once(spark):
    rows = [("again", "a")] * 500 + [(f"text {i}", "ab"[i % 2]) for i in range(200)] + [("only", "c")]
    sample, counts = labelled_sample(spark.createDataFrame(rows, "text string, label string"), "label", 30)
    assert counts == {"a": 600, "b": 100, "c": 1}
    assert {label: sum(r.label == label for r in sample) for label in counts} == {"a": 30, "b": 30, "c": 1}
    assert len(set(sample)) == len(sample)


def test_copies_with_very_many_edits_are_found_without_walks():
    items = [(i, " ".join(words(n))) for i, n in enumerate((8, 9, 14, 30))]
    hashed = [decontamination.passage_words(text) for _, text in items]
    assert decontamination.count_walks(hashed, 0.6) is None
    rng = np.random.default_rng(1)
    known = decontamination._Items(items, None, 0.6)
    for number, (_, text) in enumerate(items):
        for _ in range(20):
            copy = text.split()
            for at in rng.permutation(len(copy))[: int(0.6 * len(copy))]:
                copy[at] = f"edited{at}"
            assert number in {item for _, item, *_ in known.matches([" ".join([*words(5), *copy, *words(5)])], 0.6)}


def test_languages_and_toxicity_are_learned(spark):
    import pandas as pd

    rng = random.Random(5)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["zur", "ech", "ung"]}
    make = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(make(lang, 40), lang) for lang in syllables for _ in range(150)]
    model = language.train_network(*map(list, zip(*rows)))
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": range(4), "text": [make("aa", 9), make("bb", 300), "12 !", None]}))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert found == {0: "aa", 1: "bb", 2: "und", 3: "und"}
    assert [r.doc_id for r in language.keep_identified(docs, model).orderBy("doc_id").collect()] == [0, 1]
    assert language.keep_identified(docs, None).count() == 2

    plain = [make("aa", 60) for _ in range(300)]
    rude = [f"{make('aa', 30)} {rng.choice(['grobian', 'schurke'])} {make('aa', 30)}" for _ in range(60)]
    judge = toxicity.fit_toxicity(plain + rude, [0] * 300 + [1] * 60, (300, 60))
    assert judge.score(f"{make('aa', 200)} Schurke, {make('aa', 9)}") > 0.5 > judge.score(make("aa", 200))
    assert judge.score(None) == judge.score("") < 0.3


def test_only_words_that_are_new_are_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        known = packing.WordTokens(file.read())
    asked, learn = [], known.learn
    known.learn = lambda new: (asked.append(new), learn(new))
    first, again = known.encode(["a court rules"]), known.encode(["a court rules", "a new court"])
    assert next(first) == next(again) and next(again)
    assert asked == [{b"a", b"court", b"rules"}, {b"new"}]


def test_texts_stay_in_place_when_they_are_sampled_by_labels_of_another_table(spark, monkeypatch):
    texts = [(i % 90, f"text {i % 70}") for i in range(100)] + [(None, "no id"), (1, "second text of an id")]
    labels = [(i, i % 4 and i % 3) for i in range(80)] + [(3, 1), (None, 1), (5, None)]
    docs = spark.createDataFrame(texts, "id long, text string")
    known = spark.createDataFrame(labels, "id long, label int")
    joined = docs.join(known, "id").select("text", "label").where("label in (0, 1)")
    expected, counts = labelled_sample(joined, "label", 12)
    moved = []
    join = type(docs).join
    monkeypatch.setattr(type(docs), "join", lambda a, b, on, how="inner": (moved.append((a.columns, how)), join(a, b, on, how))[1])
    found, found_counts = sample_by_key(docs, known, "id", "text", "label", (0, 1), 12)
    assert sorted(found) == sorted(expected) and found_counts == counts
    assert not any("text" in columns for columns, how in moved if how == "inner")


def test_languages_are_learned_from_every_labelled_text(spark, monkeypatch):
    """Two made-up languages; the network starts with 20 texts of each and goes on with all 600."""
    monkeypatch.setattr(language, "TEXTS_PER_LANGUAGE", 20)
    rng = random.Random(7)
    make = lambda syllables: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(60))
    rows = [(make(["ka", "to", "mi"]), "aa") for _ in range(300)] + [(make(["zur", "ech", "ung"]), "bb") for _ in range(300)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    seen = []
    train = language.train_network
    monkeypatch.setattr(language, "train_network", lambda texts, labels: seen.append((len(texts), train(texts, labels))) or seen[0][1])
    model = language.train_language_model(labelled)
    n_sampled, start = seen[0]
    assert n_sampled == 40

    def loss(judge):
        found = [judge.probabilities(language.cut_windows(t.encode())).mean(axis=0)[judge.languages.index(x)] for t, x in rows]
        return -np.log(found).mean()

    assert loss(model) < loss(start)
