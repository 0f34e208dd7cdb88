"""Similar documents, repeated spans and passages, and benchmark items, against plain Python."""

from __future__ import annotations

import random

import numpy as np

from eventyard.llm import decontamination, paragraphs, similarity_join, suffixes
from eventyard.llm.groups import roots
from eventyard.llm.tables import components
from tests.llm.helpers import ODD_TEXTS, frame, words


def grams(text: str | None) -> set:
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def corpus(rng: random.Random) -> list[str]:
    """Unrelated texts, copies, and near copies with a few words changed."""
    texts = [" ".join(words(rng, 120)) for _ in range(30)]
    for base in texts[:6]:
        for _ in range(8):
            w = base.split()
            for _ in range(rng.randint(0, 5)):
                w[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(w))
    return [*texts, *ODD_TEXTS]


def test_similar_documents_equal_brute_force(spark):
    texts = corpus(random.Random(3))
    sets = [grams(t) for t in texts]
    linked = np.array([[i != j and bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)])
    found = similarity_join.similar_documents(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_links for r in found] == linked.sum(1).tolist()
    assert [r.class_id for r in found] == roots(len(texts), *np.nonzero(linked)).tolist()


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(4)
    base = words(rng, 200)
    texts = [" ".join([*base, str(i)]) for i in range(2 * similarity_join.BLOCK + 50)]
    found = similarity_join.similar_documents(frame(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, len(texts) - 1)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_spans_are_the_shared_words(spark):
    rng = random.Random(5)
    shared, short = words(rng, 51), words(rng, 45)
    texts = [" ".join(words(rng, 40) + shared + words(rng, 30)), " ".join(shared + words(rng, 90)), " ".join(words(rng, 99) + short), " ".join(short + words(rng, 70)), *ODD_TEXTS[:7]]
    found = {tuple(r) for r in suffixes.repeated_spans(frame(spark, texts)).collect()}
    assert found == {(0, 40, 90, 51), (1, 0, 50, 51)}


def test_passages_stay_in_the_first_document_only(spark):
    rng = random.Random(6)
    own = [" ".join(words(rng, 30)) for _ in range(4)]
    first, second, common = words(rng, 40), words(rng, 20), " ".join(words(rng, 12))
    passage = "\n".join([" ".join(first), "so it is", " ".join(second)])
    similar = "\n".join([" ".join([*first[:-1], "other"]), " ".join(second)])
    texts = [f"{own[0]}\n{passage}\n{common}x", f"{passage}\n{own[1]}", f"{own[2]}\n{similar}", f"{common}\n{own[3]}", common, *ODD_TEXTS[:7]]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in paragraphs.repeated_passages(docs).collect()}
    assert set(found) == {0, 1, 2} and (found[0].first_line, found[0].last_line) == (1, 3) and found[0].extra_lines == []
    clean = {r.doc_id: r.text for r in paragraphs.without_repeats(docs).collect()}
    assert clean[0] == texts[0] and clean[1] == f"so it is\n{own[1]}" and clean[2] == own[2]
    assert all(clean[i] == t for i, t in enumerate(texts) if i > 2)


def test_all_similar_paragraphs_are_in_one_class(spark):
    rng = random.Random(9)
    base = words(rng, 60)
    texts = [" ".join(base), *(" ".join([*base[:i], f"changed{k}", *base[i + 1 :]]) for k in range(10) for i in range(5, 55))]
    docs = paragraphs.saved(frame(spark, texts), "texts")
    classes = paragraphs._classes(docs, paragraphs.saved(paragraphs._paragraphs(docs), "lines")).collect()
    assert len(classes) == len(texts) and len({r["class"] for r in classes}) == 1 and {r.keeper for r in classes} == {0}


def test_passages_start_and_end_within_lines(spark):
    rng = random.Random(8)
    parts = [words(rng, 50) for _ in range(3)]
    short = "\n".join(" ".join(parts[1][i : i + 5]) for i in range(0, 50, 5))
    changed = [*parts[2][:25], "other", *parts[2][25:]]
    own = [" ".join(words(rng, 33)) for _ in range(12)]
    shared = [" ".join(p) for p in parts]
    texts = [f"{own[2 * i]} {p} {own[2 * i + 1]}" for i, p in enumerate([shared[0], shared[0], shared[1], short, shared[2], " ".join(changed)])]
    docs = frame(spark, texts)
    found = {(r.doc_id, r.first_word, r.last_word, r.n_words) for r in paragraphs.repeated_passages(docs).collect()}
    assert found == {(i, 33, 82, 50) for i in range(5)} | {(5, 33, 83, 51)}
    clean = {r.doc_id: r.text for r in paragraphs.without_repeats(docs).collect()}
    assert all(clean[i] == texts[i] for i in (0, 2, 4))
    assert clean[1] == f"{own[2]} {own[3]}" and clean[3] == f"{own[6]}\n{own[7]}" and clean[5] == f"{own[10]} other {own[11]}"


def test_changed_numbers_and_names_are_found_if_consistent(spark):
    item = "When the old train with Maria left the town it had 12 red cars and later Maria saw 12 more on the hill."
    same = item.replace("12", "37").replace("Maria", "Peter")
    mixed = item.replace("12", "37", 1)
    texts = ["Some words first. " + item, same, mixed, "An unrelated text about the hill and the town, with some more words in it.", *ODD_TEXTS]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in decontamination.contaminated(frame(spark, texts), benchmark).collect()}
    assert found == {(0, 7, False), (1, 7, True)}


def test_one_other_value_does_not_hide_a_benchmark_item(spark):
    long = "When the old train with Maria left the town it had 12 red cars and all of them were full of people who went home, but later only 12 came back."
    sums = "A farmer has 5 brown cows and buys 3 more of them at the old market, so how many cows are there now?"
    texts = [long.replace("12 came", "13 came"), sums.replace("5", "4").replace("3", "4")]
    benchmark = spark.createDataFrame([(7, long), (8, sums)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in decontamination.contaminated(frame(spark, texts), benchmark).collect()}
    assert found == {(0, 7, True), (1, 8, True)}


def word_problem(rng: random.Random, names: list[str], kind: int) -> str:
    """A made-up word problem whose sentences start with names, as they often do."""
    a, b = rng.sample(names, 2)
    x, y, z = rng.sample(range(2, 99), 3)
    return [
        f"{a} sells {x} eggs at the market every day. {a} eats {y} for breakfast and bakes a cake with {z} more. How many eggs are left?",
        f"{a} has {x} red marbles. {b} gives {a} another {y} marbles, but {z} of them roll under the bed. How many can they still play with?",
        f"{a} walks {x} km to school. {b} lives {y} km further away and takes the bus, which costs {z} cents. Who arrives first and why?",
    ][kind]


def test_word_problems_with_other_names_and_numbers_are_found(spark):
    rng = random.Random(12)
    old, new = ["Janet", "Robert", "Maria", "Tom"], ["Olivia", "Peter", "Aisha", "Kim"]
    items = [word_problem(rng, old, k) for k in range(3)]
    clean = [
        "Janet walks to the market every day. She buys eggs for breakfast and flour for a cake. How many people does she meet there?",
        "Robert has many marbles. Maria plays with them under the bed until the bus to school arrives.",
        "What is the capital of the region, and of France?",
    ]
    changed = [(k, "Here is a task for you.\n" + word_problem(rng, new, k)) for k in range(3) for _ in range(40)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(frame(spark, [t for _, t in changed] + clean), benchmark).collect()}
    assert found <= {(i, k) for i, (k, _) in enumerate(changed)} and len(found) >= 0.9 * len(changed)


def test_short_questions_and_lists_of_values_must_be_unchanged(spark):
    short, sums = "What is the capital of France?", "Add up 17, 23, 45, 67, 12, 4, 3, 99 and 81."
    names = "Änna, Ben, Carla, Dan, Eva, Finn, Gina, Hugo and Ines are in one row."
    texts = [f"He asked: what is the capital of France? {sums}", short.replace("France", "Peru"), sums.replace("45", "46").replace("99", "98"), names.upper(), "What is it?"]
    benchmark = spark.createDataFrame([(1, short), (2, sums), (3, names), (4, "What is it?"), (5, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in decontamination.contaminated(frame(spark, texts), benchmark).collect()}
    assert found == {(0, 1, False), (0, 2, False), (3, 3, False)}


def test_empty_tables(spark):
    none = frame(spark, [])
    for found in (similarity_join.similar_documents(none), suffixes.repeated_spans(none), paragraphs.repeated_passages(none), paragraphs.without_repeats(none)):
        assert found.count() == 0


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    ring = [(300, 301), (301, 302), (302, 300), (302, 302), (301, 300)]
    found = components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 230)]} | {i: 300 for i in range(300, 303)}
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
