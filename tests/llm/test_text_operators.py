"""Operators on single documents and pages; all texts are made up for the test."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailmark.llm import main_text, packing, personal_data, quality_rules, tokens

ODD_TEXTS = [None, "", "  \n\t ", "a", "one two three", "it're  x\n\n y", "日本語 テスト 😀", "a<|endoftext|> b <|endo",
             "x" * 3000, "word " * 4000, "Straße é_1²", "same line\nsame line\n\nother line"]


def documents(spark, texts):
    rows = [(i, text, "clash", 1.5) for i, text in enumerate(texts)] + [(None, "no id", "clash", None), (0, texts[0], None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, m string, size double")


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_rules_equal_a_plain_count(spark):
    found = quality_rules.measure(documents(spark, ODD_TEXTS)).where("doc_id > 0").orderBy("doc_id").collect()
    for row, text in zip(found, ODD_TEXTS[1:]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 100 else set(range(len(words)))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    assert quality_rules.without_rejected(documents(spark, ODD_TEXTS)).columns == ["doc_id", "text", "m", "size"]


def test_stop_words_reject_only_where_some_are_expected(spark):
    rng = random.Random(4)
    names = lambda n, letters="bdfgklmnprstvz": " ".join("".join(rng.choices(letters, k=6)) for _ in range(n))
    texts = [(1, "At " + names(25) + " " + names(30) + " on.", "en", True),  # capital letter and full stop
             (2, names(12), "en", True),  # too short to expect any
             (3, names(60), "en", False), (4, names(60), None, False), (5, names(60), "de-AT", False),
             (6, names(60), "id", True),  # its stop words are not known
             (7, names(60, "бвгдежзиклмн"), None, True)]
    docs = spark.createDataFrame([t[:3] for t in texts], "doc_id int, text string, lang string")
    assert {r.doc_id: r.kept for r in quality_rules.measure(docs).collect()} == {t[0]: t[3] for t in texts}
    assert {r.doc_id for r in quality_rules.without_rejected(docs).collect()} == {t[0] for t in texts if t[3]}


def test_every_prefix_has_its_exact_token_count():
    counter, exact, rng = tokens.TokenCounter(tokens.read_vocabulary()), library(), random.Random(1)
    texts = [t or "" for t in ODD_TEXTS[:8]]
    texts += ["".join(rng.choice("abre'vlst  \n\t1_-é²😀") for _ in range(25)) for _ in range(200)]
    for text in texts:
        wanted = [len(exact.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == wanted
        assert counter.fit(text, 4) == max(i for i, n in enumerate(wanted) if n <= 4)


def test_packed_sequences_give_back_every_document(spark):
    docs = documents(spark, ODD_TEXTS).where("doc_id > 0")
    found = packing.pack(docs, size=64).toPandas()
    exact = library()
    for doc_id, pieces in found.sort_values("start").groupby("doc_id"):
        ids = exact.encode(ODD_TEXTS[doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == ids
        assert (pieces.doc_tokens == len(ids)).all()
    assert (found.ids.map(zlib.crc32) == found.ids_crc32).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        total = sequence.length.sum()
        assert total == 64 or total & (total - 1) == 0
    assert packing.pack(docs.limit(0)).isEmpty()


def test_personal_data_is_found_and_masked(spark):
    text = "Mail a.b@mail.example or +1 (202) 555-0143, card 4111 1111 1111 1111, host 10.0.0.7, release 1.2.3.400"
    chain = personal_data.train()
    (base, every), = personal_data.find([text], chain)
    assert [text[s.start:s.end] for s in base] == ["a.b@mail.example", "+1 (202) 555-0143", "4111 1111 1111 1111", "10.0.0.7"]
    assert set(base) <= set(every)
    for line, spans in personal_data.read_examples():
        assert personal_data.find([line], chain)[0][1] == spans
    masked = personal_data.without_personal_data(documents(spark, [text, *ODD_TEXTS]))
    assert masked.where("doc_id = 0").first()["text"].startswith("Mail <email> or <phone>, card <card>, host <ip>, release")
    assert masked.columns == ["doc_id", "text", "m", "size"] and masked.count() == len(ODD_TEXTS) + 3


def test_written_out_addresses_are_masked():
    chain = personal_data.train()
    addresses = ["max(at)mail.example", "lea[at]post.example", "Max.Low (at) mail.example", "kim [AT] mail [dot] example"]  # made up
    for address in addresses:
        for text in (f"Write to {address}, please", f"Ask us ({address}) today"):
            (_, every), = personal_data.find([text], chain)
            assert personal_data.masked(text, every) == text.replace(address, "<email>")
    for text in ("Arrive (at) noon and wait", "See www.city.example or e.g. the map"):
        assert personal_data.find([text], chain) == [([], [])]


# Invented for this test: lines that the field has not learnt from, with no well-formed data.
UNSEEN_LINES = """
My number is [phone 0171 5550123]
Tel: [phone 089 / 555 0123] from nine
Please call me at [phone 0172 5550199] tomorrow
Phone: [phone 030/5550177] mornings
You can reach Anna on [phone 0157 55501122] after work
Ring us: [phone 020 7946 0123]
Mobile: [phone 07700 900456], home later
Telefon [phone 0341 5550 16] oder Post
Call [phone 415-555-0132] for details
Call [phone (415) 555-0132] for details
Her number is [phone 646-555-0188] now
Fax [phone 069 5550-123] bitte
Tél. [phone 01 99 00 12 34] le matin
Teléfono: [phone 912 555 014] por la tarde
Text [phone 0176 5550 1234] to join
Handynummer: [phone 0163-5550188] privat
Write to [email paula(at)haus.example] soon
In 1999 12 000 people lived there
IBAN DE89 3704 0044 0532 0130 00 please
Pay to FR14 2004 1010 0505 0001 3M02 606 soon
The year 2010 had 365 days
Order number 7712345678 was late
About 25 000 000 users in 2015
From 1756 1763 the war went on
At 12:30 we met 15 people
Released 2019-11-05 as version 4.2.1
Pages 103-118 of volume 27
The total is 1 250 300 units
Scores of 10 / 12 and 8 / 12
A resolution of 3840 x 2160 pixels
Article 15 paragraph 2 number 3
ISBN 978-0-306-40615-7 was printed
Latitude 48.1371 and longitude 11.5754
Room number 204 on floor 2
Invoice number 2023-00417 is due
Serial 4711-0815-2342 on the back
Call me in 2025 or 2026
The phone costs 499 or 599 euros
Figure 3 shows 120 000 cells
Temperatures fell from 12.5 to 3.1 degrees
Should anything change, dial [phone 0351 555 0177] first
Contact number: [phone 0208 555 0142]
For bookings phone [phone 01632 960 123] or drop by
Rufen Sie [phone 0711 / 5550-12] an
Meine Nummer lautet [phone 0152 0555 0134] und gilt weiter
Appelez le [phone 04 99 55 01 23] avant midi
Su número es [phone 699 555 012] desde ayer
Office: [phone (617) 555-0153], ask for Lee
My cell is [phone 503-555-0129] these days
Dr. Braun, Tel. [phone 0421-555019], Praxis
Questions? [phone 1-800-555-0199] is free
Send it to [email nora.k(at)firma.example] by Friday
Reach support at [phone 0800 5550111] around the clock
Her mobile, [phone 07911 123456], was off
Between 1990 and 1995 some 340 000 moved away
The code 4711 opens door 12
It took 3 600 seconds in 2018
IBAN AT61 1904 3002 3457 3201 is mine
Flight 1234 leaves at 18:45 from gate 22
Model number 550-1234 is sold out
In 2012 / 2013 the club won 14 games
Number 15 of 1847 appeared on 12.03.1847
The phone was sold 1 200 000 times
Call it 50 / 50 then
ISSN 0317-8471 since 1978
Contact us within 14 days of 01.02.2023
It reached 8 848 metres in 1953
Lot 0045 and lot 0046 were sold
Vers 1789 1 000 personnes
Protocol 802.11 and port 8080 are used
Reference 2021/0106 of the file
A ratio of 0.125 or 0.250 fits
Tel Aviv has 460 613 people
Phone calls rose by 25 % in 2020
Chapter 12 verses 10 - 14
Sizes 38 39 40 41 42 are left
The number 1000000007 is prime
"""


def test_field_finds_what_patterns_miss_in_unseen_lines():
    chain = personal_data.train()
    wanted, got = set(), set()
    for i, (line, spans) in enumerate(personal_data.read_examples(UNSEEN_LINES)):
        assert line not in personal_data.EXAMPLES
        (base, every), = personal_data.find([line], chain)
        assert not base
        wanted |= {(i, *s) for s in spans}
        got |= {(i, *s) for s in every}
    assert len(wanted & got) >= 0.9 * max(len(wanted), len(got))


def test_counts_equal_the_library_on_whole_texts(spark):
    # Made-up long words: one letter, random letters and mixed signs.
    draw = np.random.default_rng(5)
    long = ["a" * 30_000, "".join(draw.choice(list("etaoins"), 30_000)), "".join(draw.choice(list("=-_*#"), 30_000))]
    texts = [*ODD_TEXTS, *long, "word " * 511, "word " * 600]
    exact = library()
    for r in tokens.count_tokens(documents(spark, texts)).where("doc_id >= 0").collect():
        text = texts[r.doc_id] or ""
        n = len(exact.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)


def test_main_text_leaves_boilerplate_out(spark):
    weights = main_text.learn()
    page = ("<body><nav><a>Home</a></nav><div id=page><p>Hello <i>wor</i>ld &amp; all<p>Second\n  line</p><div class='ad'>Buy</div>"
            "<script>var x = '<p>no</p>'</script><p>Third</p></div><div id=comments><p>me too</p></div><footer>&copy;</footer>")
    assert main_text.main_text(page, weights) == "Hello world & all\nSecond line\nThird"
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "just text <"), (None, "u", "<p")], "page_id int, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract(pages).collect()}[3] == "just text <"
    assert main_text.extract(pages).where(F.col("n_chars") != F.length("text")).isEmpty()


@pytest.mark.parametrize("page", [
    '<body class="has-menu no-ads"><article class="post comments-open"><h1>T</h1><p>One two three</p></article></body>',
    '<html class="js no-cookie"><body class="right-sidebar"><nav>Home</nav><div class="entry is-sponsored"><h1>T</h1><p>One two three</p></div></body></html>',
    '<body><main class="with-sidebar"><h1>T</h1><p>One two three</p></main><div id="secondary" class="widget-area"><h2>Tags</h2><p>all of them</p></div></body>',
    '<body><div class="sidebar right"><p>Popular stories of the week</p></div><div><h1>T</h1><p>One two three</p></div></body>',
])
def test_names_of_a_layout_are_not_boilerplate(page):
    assert main_text.main_text(page, main_text.learn()) == "T\nOne two three"
