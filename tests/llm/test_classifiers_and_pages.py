"""Toxicity, languages, personal data, URLs and web archives."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import time

from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_documents
from winscore.llm import language_id, surrogates, toxicity, url_filter, warc_archive
from winscore.llm.runtime import scratch_path


def test_automaton_finds_misspelled_terms():
    trie = toxicity.FuzzyTrie(toxicity.Lexicon({"stupid": 5.0, "scum": 4.0, "lowei": 4.0}, frozenset(["lowei"]), frozenset(["stupic"])))
    for word in ("stupid", "stupd", "stuppid", "stupit", "sttupid", "tupid", "ztupid", "astupid"):
        assert trie.match(word)[0] == "stupid", word
    assert trie.match("loweirest") == ("lowei", 0)
    assert [trie.match(w) for w in ("stupic", "upid", "scam", "stu", "loweb", "")] == [None] * 6


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distances(monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_STATES", 500)
    draw = random.Random(3)
    terms = {"".join(draw.choices("abc", k=draw.randint(3, 8))) for _ in range(30)}
    trie = toxicity.FuzzyTrie(toxicity.Lexicon(dict.fromkeys(terms, 1.0)))
    for _ in range(5000):
        word = "".join(draw.choices("abc", k=draw.randint(0, 9)))
        near = [d for t in terms if (d := edit_distance(word, t)) == 0 or d == 1 and len(t) >= toxicity.MIN_FUZZY]
        found = trie.match(word)
        assert (found and found[1]) == (min(near) if near else None), word


def test_misspelled_terms_are_found_beside_longer_words(spark):
    # Made-up texts: one term with a longer form among otherwise equal words.
    toxic = [(k, f"{w} idiot a{k}b {w} idiots", 1) for k, w in enumerate("you that this such what some".split() * 5)]
    clean = [(100 + k, f"{w} garden a{k}b {w} gardens", 0) for k, w in enumerate("you that this such what some".split() * 15)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int"))
    assert "idiot" in lexicon.stems
    trie = toxicity.FuzzyTrie(lexicon)
    assert [trie.match(w) for w in ("idiot", "idiotic", "idjot", "idjots", "idjotic", "garden")] == [
        ("idiot", 0), ("idiot", 0), ("idiot", 1), ("idiot", 1), None, None]


def test_quoted_abuse_counts_apart():
    scorer = toxicity.Scorer(toxicity.Lexicon({"moron": 5.0}))
    assert scorer.evidence("you are a moron") == (5.0, 0.0, 1, 0)
    # Made-up sentences.
    for text in ('the word "moron" is rude', "don't say 'moron', it's rude", "„moron“ is rude", "he called me a moron", "'you don't know, moron' it read"):
        assert scorer.evidence(text) == (0.0, 5.0, 0, 1), text
    for text in ('He read "hello" aloud. You are a moron. Then "bye" he left.', "She said hello. You are a moron", "it's you, moron, isn't it"):
        assert scorer.evidence(text) == (5.0, 0.0, 1, 0), text


def test_toxicity_on_held_out_documents(spark, small_dir):
    scored = toxicity.document_toxicity(spark, small_dir).join(spark.read.parquet(os.path.join(small_dir, "labels.parquet")), "doc_id")
    held = scored.where("held_out and toxic is not null")
    right = held.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95
    assert held.where("toxic = 1 and predicted = 1").count() > 0.8 * held.where("toxic = 1").count()


def test_toxicity_without_labels_scores_every_document(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    sample = toxicity.labelled_sample(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scored = toxicity.add_scores(docs, toxicity.learn_lexicon(*sample)).collect()
    assert len(scored) == len(odd_documents()) and {r["predicted"] for r in scored} == {0}


def test_languages_on_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "lang")
    held = language_id.document_languages(spark, small_dir).join(docs, "doc_id").where("held_out and lang is not null")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark):
    rows = [(k, t, lang) for k, (t, lang) in enumerate([("the cat and the dog " * 9, "en"), ("der hund und die katze " * 9, "de")] * 5)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !? €"), (4, "日本"), (5, "the dog"), (6, "die katze")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.add_languages(odd, model).collect()}
    assert [found[k] for k in (1, 2, 3, 5, 6)] == ["und", "und", "und", "en", "de"] and found[4] in ("en", "de")


def test_surrogates_keep_format_and_identity(spark):
    # The people, addresses and numbers here are invented for the test.
    text = "Mr John Smith (j.smith@mail.example.com, +1 (555) 555-0123) paid 4111111111111111 from 10.0.0.7"
    rows = [(1, text), (2, "Ask Mr Smith or J.Smith@mail.example.com"), (3, "nothing here in 2020"), (4, None), (5, "")]
    done = {r["doc_id"]: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = done[1]["text"]
    assert not any(x in new for x in ("Smith", "j.smith", "555-0123", "4111111111111111", "10.0.0.7"))
    assert [done[k]["text"] for k in (3, 4, 5)] == ["nothing here in 2020", None, ""]
    kinds = {k: new[a:b] for k, a, b in surrogates.find_entities(new)}
    assert set(kinds) == {"male", "email", "phone", "card", "ip"}
    assert surrogates._luhn(kinds["card"]) == 0
    assert kinds["male"].split()[-1] in done[2]["text"] and kinds["email"] in done[2]["text"].lower()


def test_names_are_replaced_wherever_they_stand():
    # The people here are invented for the test.
    text = "Smith was late. Mr John Smith came. Smith said John Smith's smithy, not Smithson's, is John's. Mail Smith@mail.example.com"
    new, n = surrogates.with_surrogates(text, {}, "k")
    first, last = surrogates.replacement("male", "John Smith", {}, "k").split()
    assert new.startswith(f"{last} was late. Mr {first} {last} came. {last} said {first} {last}'s smithy, not Smithson's, is {first}'s. Mail ")
    assert "Smith@" not in new and n == 6
    assert surrogates.with_surrogates("Ask Mr Smith\nThe dog is the best. The end.", {}, "k")[0].endswith(" dog is the best. The end.")


def test_national_phone_numbers_are_found():
    # The numbers here are invented for the test.
    for number in ("555 123 4567", "(555) 123 4567", "030 12345678", "(030) 123456", "0171-2345678", "01712345678", "030/1234567",
                   "020 7946 0958", "01 23 45 67 89", "01.23.45.67.89", "044 123 45 67", "8 (495) 123-45-67", "555-0123"):
        text = f"Call {number} in 2020."
        assert [(k, text[a:b]) for k, a, b in surrogates.find_entities(text)] == [("phone", number)], number
        new = surrogates.surrogate("phone", number, 0, "k")
        assert new != number and [len(x) for x in new.split()] == [len(x) for x in number.split()] and (new[0] == "0") == (number[0] == "0")
    for other in ("01-02-2020", "01.02.2020 15:30", "2020-01-02 03:04:05", "01/02/2020", "pages 123 456", "0.12345678", "1 000 000", "(2020) 12345", "pages 100-1200", "part 555.1234", "token: required"):
        assert surrogates.find_entities(other) == [], other


def test_one_person_keeps_one_surrogate_after_a_collision():
    # The people here are invented for the test.
    text = "Mr Smith met Mr John Smith and Mr Kevin Smith. Smith left."
    new, _ = surrogates.with_surrogates(text, {"surname:smith": 2, "male:kevin": 1}, "k")
    last = surrogates.surrogate("surname", "Smith", 2, "k")
    john, kevin = surrogates.surrogate("male", "John", 0, "k"), surrogates.surrogate("male", "Kevin", 1, "k")
    assert new == f"Mr {last} met Mr {john} {last} and Mr {kevin} {last}. {last} left." and john != kevin


def test_first_names_stay_apart(spark):
    names = [f"name{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(100)]
    again = {r["value"]: r["attempt"] for r in surrogates.redrawn(spark.createDataFrame([(1, "male", n) for n in names], "doc_id long, kind string, value string"), "k").collect()}
    assert len({surrogates.surrogate("male", n, again.get(n, 0), "k") for n in names}) == 100


def test_long_words_take_little_time():
    start = time.monotonic()
    for text in ("x1" * 500_000, "a.b-" * 250_000, "password=" + "x" * 1_000_000, "1" * 1_000_000):
        surrogates.find_entities(f"{text} 2020")
    assert time.monotonic() - start < 8


def test_no_two_values_share_a_surrogate(spark, monkeypatch):
    values = spark.createDataFrame([(1, "phone", f"555{k:04d}") for k in range(3000)], "doc_id long, kind string, value string")
    again = {r["value"]: r["attempt"] for r in surrogates.redrawn(values, "k").collect()}
    drawn = [surrogates.surrogate("phone", f"555{k:04d}", again.get(f"555{k:04d}", 0), "k") for k in range(3000)]
    assert len(set(drawn)) == 3000 and not any(d.startswith("555") and int(d[3:]) < 3000 for d in drawn)


def test_url_rules(spark):
    urls = ["https://A.Example.NET/en/1?x", "http://example.net/de/", "https://notexample.com/de/1", "http://www.example.com/de/#x",
            "x.org/fr/1", None, "", "ftp://b.org/fr/", "http://a.org?u=http://b.net/", "http://net"]
    found = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in
             url_filter.judge_urls(spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")).orderBy("page_id").collect()]
    assert found == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"), ("notexample.com", "/de/1", None, "allow"),
        ("www.example.com", "/de/", "example.com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b.org", "/fr/", "org/fr/", "allow"), ("a.org", "", None, "allow"), ("net", "", None, "allow"),
    ]


def test_url_models_tell_unwanted_sites(spark):
    good = [(k, f"https://news{k % 7}.example.org/en/story-{k}") for k in range(200)]
    bad = [(1000 + k, f"https://casino-win{k % 7}.example.org/en/{k}") for k in range(20)]
    verdicts = url_filter.judge_urls(spark.createDataFrame(good + bad, "page_id long, url string"))
    assert {r["page_id"] for r in verdicts.where("verdict = 'block'").collect()} >= {1000}
    assert verdicts.where("verdict = 'block' and page_id < 1000").isEmpty()


def test_url_models_recognise_hosts_they_were_not_taught(spark, small_dir):
    pages = spark.read.parquet(os.path.join(small_dir, "pages.parquet")).select("page_id", "url", F.lit(7).alias("site"), F.lit("x").alias("_url"))
    judged = url_filter.judge_urls(pages, unwanted=[w for w in url_filter.UNWANTED if w != "casino"]).where("rule is null")
    assert judged.columns[:4] == pages.columns and judged.where("site = 7").count() == judged.count()
    casino = judged.where("host like '%casino%'")
    assert not casino.isEmpty() and casino.where("verdict = 'allow'").isEmpty()


def test_url_ratios_equal_plain_estimates(spark):
    sites = [("abc.org/0", 0, True), ("abd.org/", 1, True), ("ab-x.org/0", 0, False), ("b-xx.com/", 2, False)]
    table = spark.createDataFrame(sites, "site string, fold int, accepted boolean")
    got = {r["site"]: r["log_ratio"] for r in url_filter.log_ratios(table, url_filter.ngram_weights(table)).collect()}

    def padded(site):
        return url_filter.START * (url_filter.ORDER - 1) + site + url_filter.END

    def estimate(taught, context, char):
        """Smoothed with the next shorter context; only contexts followed by a character count."""
        below = estimate(taught, context[1:], char) if context else 1 / url_filter.ALPHABET
        grams = [t[k - len(context) : k + 1] for t in taught for k in range(url_filter.ORDER - 1, len(t))]
        seen = sum(g[:-1] == context for g in grams)
        return (grams.count(context + char) + url_filter.PRIOR * below) / (seen + url_filter.PRIOR)

    for site, fold, _ in sites:
        text, total = padded(site), 0.0
        kinds = [[padded(s) for s, f, accepted in sites if f != fold and accepted == kind] for kind in (True, False)]
        for k in range(url_filter.ORDER - 1, len(text)):
            # The longest context after which either kind of site has this character.
            for n in range(url_filter.ORDER - 1, -1, -1):
                if any(text[k - n : k + 1] in t[url_filter.ORDER - 1 - n :] for kind in kinds for t in kind):
                    yes, no = (estimate(kind, text[k - n : k], text[k]) for kind in kinds)
                    total += math.log(yes / no)
                    break
        assert abs(got[site] - total / (len(site) + 1)) < 1e-9, site


def test_archive_round_trip(spark):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb\r\n\r\n"
    html = {1: "<p>x</p>", 2: "<p>x</p>", 3: tricky, 4: None, 5: "", 6: "é" * 3000, 7: "<p>x</p>", None: "<p>x</p>"}
    pages = spark.createDataFrame([(k, f"http://example.org/{k}\r\nInjected: 1", h) for k, h in html.items()], "page_id long, url string, html string")
    path = scratch_path(spark, "test-archive")
    found = {r["page_id"]: r for r in warc_archive.read_archive(spark, path, warc_archive.write_archive(pages, path)).collect()}
    assert set(found) == set(html)
    refers = {1: 7, 2: 7, None: 7, 4: 5}
    for k, h in html.items():
        payload = (h or "").encode()
        assert found[k]["payload_bytes"] == len(payload)
        assert found[k]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[k]["refers_to"] == refers.get(k)
        assert found[k]["payload"] == (None if k in refers else h or "")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert surrogates.replace_personal_data(empty, "k").isEmpty()
    assert language_id.add_languages(empty, language_id.learn_languages(empty.selectExpr("text", "source as lang"))).isEmpty()
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).isEmpty()
