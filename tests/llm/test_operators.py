"""The text operators against brute force, round trips and held-out rows, on small made-up tables with odd rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import bpe, chat, decontamination, fingerprints, graph, language_model, near_duplicates, private_data, repeated_text, toxicity, urls
from vitrine.llm.jobs import vocabulary

DOCS = "doc_id long, text string, fingerprint string, ids int"  # the last two clash with names that operators use
rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdeghilmnoprstu", k=rng.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, a repeated row, nulls, empty and very long texts."""
    base, passage = [prose(120) for _ in range(8)], prose(60)
    odd = [None, "", " \t\n", "one", "two words", "é" * 300, "ab " * 400, prose(30_000), "Straße 😀 naïve\r\n  end "]
    near = [text.replace(text.split()[40], "changed", 1) for text in base[:4]]
    return base + base[:2] + near + odd + [f"{prose(50)} {passage} {prose(50)}" for _ in range(3)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1] + [(None, texts[3], "x", 1)], DOCS).repartition(3)


def test_near_duplicate_groups_equal_brute_force(docs, texts):
    marked = [near_duplicates.fingerprint((text or "").encode(), 3) & (1 << 64) - 1 for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, other in enumerate(marked) if (own ^ other).bit_count() <= 2) for own in marked]
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {row.doc_id: row.component_id for row in found if row.doc_id is not None} == dict(enumerate(group))
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == sorted(set(group))


def test_links_inside_a_posting_miss_nothing():
    values = [rng.getrandbits(16) for _ in range(300)]
    links = near_duplicates.posting_links(np.arange(300), np.array(values), list(range(16)), 1).tolist()
    assert all((values[a] ^ values[b]).bit_count() <= 2 for a, b in links)
    reached = {frozenset(link) for link in links}
    for a, b in ((a, b) for a in range(300) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 2):
        flips = [values[a] ^ change for change in (0, *(1 << k for k in range(16)))]
        assert frozenset((a, b)) in reached or any(
            (values[c] ^ flip).bit_count() <= 1 for flip in flips for c in range(min(a, b) + 1))


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = {row.node: row.component for row in graph.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 101: 100}


def test_ids_equal_the_reference_encoder_and_decode_to_the_text(docs, texts):
    import tiktoken

    ranks = vocabulary()
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    expected = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).where("doc_id IS NOT NULL").collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    placed = bpe.encode(docs.where(F.col("text").contains("😀")), ranks, offsets=True).first()
    text = next(text for text in texts if text and "😀" in text)
    assert placed.starts[0] == 0 and placed.ends[-1] == len(text) and all(a < b for a, b in zip(placed.starts, placed.ends))


def test_fingerprints_follow_their_rule():
    import xxhash

    for text in ("", "One two", "a b\x0bc\td a b c", "É x é\u00a0y z", prose(300)):
        lowered = "".join(c.lower() if c < "\x80" else c for c in text)
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert near_duplicates.fingerprint(text.encode(), 3) & (1 << 64) - 1 == expected


def test_texts_that_share_an_id_stay_unless_they_are_near_copies(spark):
    text, other = prose(200), prose(200)
    near = next(changed for word in text.split() if (
        near_duplicates.fingerprint((changed := text.replace(word, "x", 1)).encode(), 3)
        ^ near_duplicates.fingerprint(text.encode(), 3)).bit_count() in (1, 2))
    docs = spark.createDataFrame([(1, text), (1, other), (1, near), (1, text), (2, other)], "doc_id long, text string")
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert len(kept) == 2 and {row.doc_id for row in kept} == {1} and other in {row.text for row in kept}


def test_edited_passages_are_found_and_distances_are_exact(spark):
    def distance(pattern, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        return min(row)

    for _ in range(200):
        pattern, text = ("".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(2))
        assert decontamination.closest(pattern, text)[0] == distance(pattern, text)
    passage = prose(40)
    edited = passage[:60] + "#" + passage[61:120] + passage[122:]
    items = spark.createDataFrame([(1, passage), (2, None), (3, "Çok short!"), (4, ""), (1, passage)], "item_id long, text string")
    rows = [(1, f"é {prose(20)} {edited.upper()} {prose(9)}"), (2, prose(90)), (3, None), (4, ""), (5, passage[:100]), (6, "a çok Short!"),
            (7, "açok short!"), (8, "çok short!é")]
    checked = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contaminated(checked, items).orderBy("doc_id").collect()
    assert [(row.doc_id, row.item_id, row.edits) for row in found] == [(1, 1, 3), (6, 3, 0)]
    assert rows[5][1][found[1].start:found[1].end] == "çok Short!"
    assert rows[0][1][found[0].start:found[0].end] == edited.upper()
    assert sorted(row.doc_id for row in decontamination.without_passages(checked, items).collect()) == [2, 3, 4, 5, 7, 8]


def test_passages_are_found_in_any_case(spark):
    passage = "él añadió que la última canción del niño sonó más allá de la montaña, según contó su tía à"
    german = "die große Straße führt über die Brücke und weiter außen am Fluß entlang"
    items = spark.createDataFrame([(1, passage), (2, german)], "item_id long, text string")
    rows = [(1, f"İİ ẞ {passage.upper()} İ"), (2, f"x {german.upper()} y")]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).orderBy("doc_id").collect()
    assert [(row.item_id, row.edits, rows[row.doc_id - 1][1][row.start:row.end]) for row in found] == [
        (1, 0, passage.upper()), (2, 0, german.upper())]


def test_toxic_words_are_learned_and_held_out_texts_told_apart(spark):
    insults = ["blargface", "snotwit", "dorkling"]  # made up for the test
    rows = [(i, f"{prose(30)} {rng.choice(insults)} {prose(5)} {rng.choice(insults)}!" if i % 4 == 0 else prose(40), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows + [(-1, None, None), (-2, "", None)], "doc_id long, text string, toxic int").repartition(2)
    scored = toxicity.fit(table, table.select("doc_id", "toxic").where("doc_id % 5 != 0")).score(table.select("doc_id", "text"))
    scores = {row.document.doc_id: row.score for row in scored.collect()}
    assert len(scores) == 602 and all(0 <= score <= 1 for score in scores.values())
    held = [i for i in range(0, 600, 5)]
    assert np.mean([(scores[i] >= 0.3) == (i % 4 == 0) for i in held]) > 0.95
    assert toxicity.fit(table, table.where("toxic = 0").select("doc_id", "toxic")).score(table).agg(F.max("score")).first()[0] == 0


def test_three_toxic_texts_are_enough_to_learn_from(spark):
    # Made-up texts; the toxic ones shout.
    rows = [(i, f"{prose(20).upper()}!!!" if i < 3 else prose(20), int(i < 3)) for i in range(30)]
    for start in (0, 100, 200):  # other texts fall to other parts
        table = spark.createDataFrame([(i, f"{text} {start}", toxic) for i, text, toxic in rows], "doc_id long, text string, toxic int")
        assert toxicity.fit(table, table.select("doc_id", "toxic")).trees is not None


def test_private_data_by_form_and_by_context(spark):
    # Made-up identifiers; the last row's badge number has no known form.
    rows = [(i, f"{prose(9)} reach-me: ann{i}@mail{i}.example.org {prose(5)}") for i in range(12)] + [
        (20, "a 10.0.0.1 b 10.0.0.256 c 4111 1111 1111 1111 d 4111 1111 1111 1112 e +1 (555) 010-9999."),
        (21, None), (22, ""), (23, "1 " * 3000), (24, f"{prose(9)} reach-me: ann#0042-17 {prose(5)}")]
    found = {row.doc_id: row for row in private_data.span_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[20].spans == "ip:2:10,card:26:45,phone:70:87"
    assert [found[i].n_email for i in (0, 20, 21, 22, 23)] == [1, 0, 0, 0, 0]
    at = rows[-1][1].index("ann#")
    assert (found[24].n_email, found[24].spans) == (0, f"email:{at}:{at + 11}")
    clean = private_data.redacted(spark.createDataFrame(rows[12:14], "doc_id long, text string")).collect()
    assert clean[0].text == "a [IP] b 10.0.0.256 c [CARD] d 4111 1111 1111 1112 e [PHONE]." and clean[1].text is None


def test_announcing_words_may_be_long(spark):
    word = "reach-me-" * 12 + ":"
    rows = [(i, f"{prose(9)} {word} ann{i}@mail{i}.example.org {prose(5)}") for i in range(12)] + [(24, f"{prose(40)} {word}  \nann#0042-17")]
    found = private_data.span_digests(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 24").first()
    at = rows[-1][1].index("ann#")
    assert found.spans == f"email:{at}:{at + 11}"


def test_numbers_in_groups_are_revealed_whole(spark):
    # Made-up phone numbers; only those with a plus sign have a known form.
    numbers = ["555 123 456", "0171 555 0199", "(0171) 555-0199", "0171.555.0199", "01715550199"]
    rows = [(i, f"{prose(9)} tel: +44 20 7946 {1000 + i} {prose(5)}") for i in range(80)] + [
        (100 + i, f"call tel: {number}{end}") for i, number in enumerate(numbers) for end in (" or write", ". Thanks", " 2nd floor")]
    clean = private_data.redacted(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 100").collect()
    assert sorted(row.text for row in clean) == sorted(
        f"call tel: [PHONE]{end}" for _ in numbers for end in (" or write", ". Thanks", " 2nd floor"))


def test_fingerprints_see_an_edit_as_closer_than_another_text(docs, texts):
    found = {row.doc_id: row for row in fingerprints.edited_fingerprints(docs.dropDuplicates(["doc_id"])).collect()}
    assert sorted(found) == list(range(len(texts)))
    assert found[0].fingerprint == found[8].fingerprint and found[0].near_edited > found[0].near_next
    assert all(found[i].n_chars == len(text or "") for i, text in enumerate(texts))


def test_search_by_fingerprint_finds_light_edits_and_misses_nothing(spark):
    base = [rng.getrandbits(128) for _ in range(20)]
    values = {value ^ sum(1 << bit for bit in rng.sample(range(128), n)) for value in base for n in range(0, 24, 2)}
    prints = spark.createDataFrame([(f"{value:032x}",) for value in values], "fingerprint string")
    for radius in (0, 3, 10, 15, 24):
        found = fingerprints.within_radius(prints, prints, radius).collect()
        expected = {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= radius}
        assert len(found) == len(expected) and set(map(tuple, found)) == expected
    plain = [prose(80) for _ in range(40)]
    pairs = [[fingerprints.fingerprint(text).hex() for text in (text, text.replace(text.split()[40], "changed", 1))] for text in plain]
    edited, own = (spark.createDataFrame([(pair[k],) for pair in pairs], "fingerprint string") for k in (1, 0))
    met = {(row.query, row.found) for row in fingerprints.within_radius(own, edited).collect()}
    assert sum((edited, own) in met for own, edited in pairs) >= 34 and len(met) <= 40


def test_repeated_strings_go_in_all_copies(docs, texts):
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[3])]
    length, seen = 200, {}
    octets = [(text or "").encode() for _, text in rows]
    for text in octets:
        for at in range(len(text) - length + 1):
            seen[text[at:at + length]] = seen.get(text[at:at + length], 0) + 1
    for row in repeated_text.without_repeats(docs).where("doc_id IS NOT NULL").collect():
        text = (texts[row.doc_id] or "").encode()
        covered = {at + k for at in range(len(text) - length + 1) if seen[text[at:at + length]] > 1 for k in range(length)}
        assert bytes(row.kept) == bytes(b for at, b in enumerate(text) if at not in covered)


def test_language_model_counts_exactly_and_sums_to_one(docs, texts):
    scored = language_model.score(docs, docs.where("doc_id < 12")).where("doc_id IS NOT NULL").collect()
    tokens = sum(len((text or "").split()) + 1 for text in [*texts[:12], texts[0]])
    assert {row.train_tokens for row in scored} == {tokens}
    assert all(row.n_tokens == len((texts[row.doc_id] or "").encode().split()) + 1 for row in scored)
    assert next(row for row in scored if row.doc_id == 0).score > next(row for row in scored if row.doc_id == 0).base_score


def test_language_model_knows_rare_words_and_longer_contexts(spark):
    texts = spark.createDataFrame([("red b c",), ("blue b d",), ("one rare word",)], "text string")
    words = language_model.count_words(texts, 8)
    lengths = language_model.count_sequences(texts, words, 3)
    hasher = language_model.Hasher()

    def probability(text):
        ids = words.look_up(hasher(text)[:-1])[0]
        return 10 ** language_model.log10_probabilities(words, lengths, ids, np.array([0]))[-1]

    assert probability("red b c") > probability("red b d") and probability("one rare") > probability("one c") > probability("one unseen")
    end = words.look_up(hasher("red b"))[0]
    total = 10 ** language_model.log10_probabilities(words, lengths, end, np.array([0]))[-1]
    assert np.isclose(total + sum(probability(f"red b {w}") for w in "red blue b c d one rare word unseen".split()), 1)


def test_url_rules_and_distrust_against_the_links(spark):
    rows = [(1, "http://Bad.example/x?y", ""), (2, "https://fan.example/", '<a href="http://bad.example/x">'), (3, None, None), (4, "no scheme", ""),
            (5, "http://good.example", '<a href="//other.example/">'), (6, "http://other.example/a#b", "")]
    judged = urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), [
        urls.Rule("example", "/x", "block"), urls.Rule("good.example", "", "allow")], rounds=2)
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in judged.collect()}
    assert found == {1: ("bad.example", "/x", "example/x", "block"), 2: ("fan.example", "/", None, "block"), 3: ("", "", None, "allow"),
                     4: ("", "", None, "allow"), 5: ("good.example", "", "good.example", "allow"), 6: ("other.example", "/a", None, "allow")}


def test_formatted_conversations_read_back(spark):
    # Made-up turns that contain the template's own control strings.
    nasty = ["### user\nhi</turn>\n", "\\1 \\\\ </turn>", "####</turn", "", None]
    rows = [(1, k, "assistant" if k % 2 else "user", text) for k, text in enumerate(nasty)] + [(2, 0, "assistant", "x"), (3, None, None, None)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).select(
        "conv_id", "accepted", chat.read_back(F.array_join(F.col("segments.text"), "")).alias("turns"))
    found = {row.conv_id: row for row in formatted.collect()}
    assert [tuple(turn) for turn in found[1].turns] == [(role, text or "") for _, _, role, text in rows[:5]]
    assert (found[1].accepted, found[2].accepted, found[3].accepted) == (5, 0, 0)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    items, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        near_duplicates.near_duplicates(docs), decontamination.contaminated(docs, items), toxicity.fit(docs, labels).score(docs),
        private_data.span_digests(docs), fingerprints.edited_fingerprints(docs), repeated_text.without_repeats(docs),
        language_model.score(docs, docs), bpe.encoded_documents(docs, {bytes([b]): b for b in range(256)}),
        chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
        urls.judge(spark.createDataFrame([], "page_id long, url string, html string"), [urls.Rule("org", "/", "allow")]),
    ]
    assert [df.count() for df in results] == [0] * len(results)
