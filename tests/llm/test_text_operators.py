"""The text operators against brute-force versions, round trips and odd rows.

All texts here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from contactflow.llm.decontaminate import align, find_benchmark_items
from contactflow.llm.html_text import page_texts, visible_text
from contactflow.llm.language import identify_languages, learn_languages
from contactflow.llm.near_duplicates import near_duplicates
from contactflow.llm.quality import judge_quality
from contactflow.llm.quotes import link_quotes
from contactflow.llm.repeated_passages import drop_repeated_passages
from contactflow.llm.tokenize import SPLIT, Encoder, decode_ids, encode_documents, ranks_file, read_ranks
from contactflow.llm.url_filter import Rule, filter_urls, labelled_urls
from contactflow.llm.warc import archive_pages, salvage, sha1_label, write_record

DOCS = "doc_id long, text string, id string, value long, words string, start long"  # names that the operators use inside
ODD = ["", None, " \n\t ", "one", "one", "One", "a b c d", "x" * 3000, "　é ", "same words here " * 40]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1, None, 2) for i, t in enumerate(texts)], DOCS).repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _edited(rnd, words, rate):
    return [f"new{rnd.randrange(10**6)}" if rnd.random() < rate else w for w in words]


def _families(seed=5):
    """Originals with exact and edited copies, some chained, and a passage that many share."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = [rnd.choice(vocabulary) for _ in range(30)]
    texts = list(ODD)
    for _ in range(12):
        words = [rnd.choice(vocabulary) for _ in range(rnd.randrange(30, 150))]
        texts.append(" ".join(words))
        for _ in range(rnd.randrange(8)):
            words = _edited(rnd, words if rnd.random() < 0.3 else texts[-1].split(), rnd.choice([0, 0.02, 0.04, 0.08]))
            texts.append(" ".join(words).upper() if rnd.random() < 0.2 else " ".join(words))
        texts.append(" ".join(shared + [rnd.choice(vocabulary) for _ in range(40)]))
    return texts


def test_near_duplicates_equal_all_pairs(spark):
    texts = _families()
    sets = []
    for t in texts:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in _words(t)]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    got = {r.doc_id: r for r in near_duplicates(_docs(spark, texts)).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert [got[i].component_id for i in range(len(texts))] == group
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


@pytest.mark.parametrize("share", [0.02, 0.0])
def test_repeated_passages_equal_brute_force(spark, share):
    length, seen, expected = 30, set(), []
    rnd = random.Random(3)
    common = "".join(rnd.choice("abcdé ") for _ in range(80))
    texts = [*ODD, "xy" * 100, *("".join(rnd.choice("abcdé ") for _ in range(rnd.randrange(60))) + common[rnd.randrange(20):] for _ in range(90))]
    for t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        expected.append((len(data), sum(gone), spans, bytes(x for x, g in zip(data, gone, strict=True) if not g)))
    got = drop_repeated_passages(_docs(spark, texts), length=length, probe=1.0, share=share).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in got] == expected
    assert [r.kept_sha256 for r in got] == [hashlib.sha256(x[3]).hexdigest() for x in expected]


def test_tokens_equal_the_reference_encoder_and_decode_back(spark):
    texts = [*ODD, "naïve café’s 123  \n\n x", "日本語😀😀", "<|endoftext|>", "ab" * 4000]
    with open(ranks_file(), encoding="ascii") as f:
        ranks = read_ranks(f.readlines())
    reference = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = encode_documents(_docs(spark, texts), ranks_file()).cache()
    assert [r.ids for r in tokens.orderBy("doc_id").collect()] == [reference.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in decode_ids(tokens, ranks_file()).orderBy("doc_id").collect()] == [t or "" for t in texts]
    small = Encoder(ranks, remember=3)  # forgets all the time, with the same result
    assert all(small.encode(t or "") == reference.encode_ordinary(t or "") for t in texts)


def test_languages_of_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = F.col("doc_id") % 4 == 1
    model = learn_languages(docs.filter(~held))
    judged = identify_languages(docs.filter(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, total, rejected = judged.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.count_if("rejected")).first()
    assert right > 0.97 and rejected < 0.01 * total
    odd = identify_languages(_docs(spark, [None, "", "12 !", "Съешь ещё этих мягких французских булок " * 5]), model).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score) for r in odd[:3]] == [("und", 0.0)] * 3 and all(r.rejected for r in odd)
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_edited_benchmark_items_are_found(spark):
    rnd = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [[rnd.choice(vocabulary) for _ in range(rnd.randrange(15, 50))] for _ in range(20)]
    plain = [[rnd.choice(vocabulary) for _ in range(200)] for _ in range(60)]
    texts = [*(" ".join(plain[i][:50] + _edited(rnd, x, 0.1) + plain[i][50:]) for i, x in enumerate(items)), *map(" ".join, plain[20:]), *ODD]
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (90, None), (91, ""), (92, "a b")], "item_id long, text string")
    for block in (32 << 20, 3000):
        got = find_benchmark_items(_docs(spark, texts), benchmark, block_bytes=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(20)]
    found = texts[got[0].doc_id].encode()[got[0].start_byte:got[0].end_byte].decode().split()
    assert len(set(found) & set(items[got[0].item_id])) >= 0.7 * len(items[got[0].item_id])
    assert find_benchmark_items(_docs(spark, texts), benchmark.limit(0)).isEmpty()


def test_items_with_a_quarter_of_their_words_replaced_are_found(spark):
    rnd = random.Random(4)
    items = [[f"w{rnd.randrange(3000)}" for _ in range(40)] for _ in range(12)]
    evenly = [[f"new{k}" if k % 4 == 3 else w for k, w in enumerate(x)] for x in items]
    at_random = []
    for i, x in enumerate(items):
        gone = set(rnd.sample(range(40), 8 + i % 3))
        at_random.append([f"new{k}" if k in gone else w for k, w in enumerate(x)])
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    for copies in (evenly, at_random, evenly + items * 2):  # full copies elsewhere hide no edited one
        got = find_benchmark_items(_docs(spark, ["before it " + " ".join(x) + " after it" for x in copies]), benchmark).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i % 12) for i in range(len(copies))]


def test_items_with_words_added_in_their_middle_are_found_whole(spark):
    item = [f"w{i}" for i in range(40)]
    added = [f"new{i}" for i in range(40)]
    texts = [" ".join(["before", *item[:20], *added[:n], *item[20:], "after"]) for n in (10, 20, 25, 32, 33)]
    texts.append(" ".join(item[5:31] + item[:26]))  # two parts, each with a score of 0.65
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.score, texts[r.doc_id].encode()[r.start_byte:r.end_byte].decode().split())
           for r in find_benchmark_items(_docs(spark, texts), benchmark).collect()}
    assert got == {**{i: ((80 - n) / 80, item[:20] + added[:n] + item[20:]) for i, n in enumerate((10, 20, 25, 32))}, 5: (0.65, item[:26])}


def test_leaks_equal_alignment_of_all_items_and_documents(spark):
    rnd = random.Random(12)
    common, rare = [f"c{i}" for i in range(25)], [f"r{i}" for i in range(400)]
    items = [[rnd.choice(rnd.choice((common, rare))) for _ in range(rnd.randrange(11, 45))] for _ in range(25)]
    texts = [[w for k, w in enumerate(items[0]) for w in ([w, "new"] if k % 2 else [w])], items[1] * 2, []]
    for _ in range(150):
        copy = _edited(rnd, rnd.choice(items), rnd.choice((0.1, 0.2, 0.25, 0.3, 0.4)))
        for _ in range(rnd.randrange(12)):
            copy.insert(rnd.randrange(len(copy) + 1), rnd.choice(common))
        texts.append([rnd.choice(common) for _ in range(rnd.randrange(60))] + copy + [rnd.choice(common) for _ in range(rnd.randrange(60))])

    def hashed(text):
        return np.array([zlib.crc32(w.encode()) for w in text], np.int64)

    expected = {(d, i): align(hashed(item), hashed(text))[0] / (2 * len(item)) for d, text in enumerate(texts) for i, item in enumerate(items)}
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in find_benchmark_items(_docs(spark, [" ".join(x) for x in texts]), benchmark).collect()}
    assert got == {k: v for k, v in expected.items() if v >= 0.6}
    assert (0, 0) in got and 60 < len(got) < 150


def test_quality_counts_equal_brute_force(spark):
    spelt = str.maketrans("0123456789", "abcdefghij")  # words of letters, as the rules expect
    texts = [*((t and t.translate(spelt)) for t in _families()), "a\na\n\na\n a\n", "\n\nx\nx", "# $ <b>" * 40, " ".join(f"w{i} #" for i in range(80)).translate(spelt)]
    for r in judge_quality(_docs(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words, lines = _words(text), [x for x in text.split("\n") if _words(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(repeated), failed)
        assert r.kept == (not failed and "#" not in text)


def test_urls(spark):
    rules = [Rule("block", "net/"), Rule("allow", "example.net/en/")]
    urls = ["https://m.Example.NET/en/1?q", "http://a.net/x", "http://a.net", "http://notexample.net/en/", None, "no scheme", "https://casino-slots.org/a",
            "https://village-library.org/a"]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "page_id long, url string, host int")
    got = [tuple(r)[1:] for r in filter_urls(pages, rules, labelled_urls(spark)).orderBy("page_id").collect()]
    assert got[:2] == [("m.example.net", "/en/1", "example.net/en/", "allow"), ("a.net", "/x", "net/", "block")]
    assert got[2][:3] == ("a.net", "", None) and got[3][2:] == ("net/", "block") and got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][3] == "block" and got[7][3] == "allow"


def test_page_layout(spark):
    html = ('<title>t</title><h1>Head  line</h1><p>One<p>two <b>bold</b>, x<br>next<ul><li>a<li>b<ol><li>c</ol></ul>'
            '<table><tr><th>Name<th>No<tr><td>long name<td>1</table><div style="display:none">no</div><p hidden>no</p>'
            '<script>"</p>"</script><pre> keep\n  this</pre>a &lt; 3 < 4')
    assert visible_text(html) == ("Head line\n\nOne\n\ntwo bold, x\nnext\n\n- a\n- b\n  1. c\n\nName       No\nlong name  1\n\n"
                                  " keep\n  this\n\na < 3 < 4")
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<"), (4, "<div>" * 5000 + "deep")], "page_id long, html string")
    assert [r.text for r in page_texts(pages).orderBy("page_id").collect()] == ["", "", "<", "deep"]


@pytest.mark.parametrize("start", ["<p>", "", "&nbsp;", "<div><p>", "<img src=x>", "<body>", "</head>", "<noscript><img src=x></noscript>\n<p>"])
def test_content_ends_a_head_without_end_tag(start):
    head = "<html><head>\n<meta charset=utf-8><title>t</title> <template><p>no</p></template><style>p{}</style>\n<!-- no -->"
    assert visible_text(f"{head}{start}Hello <b>you</b>").strip() == "Hello you"


@pytest.mark.parametrize("tag", ["<a title=don't>", '<p class="x"">', "<p 'x>", '<p a="x>"b=\'>\'>', '<p a = ">" "hidden">', '<p a=="x>', "<p a=''>", "<p/a='>'/>", '<p a=b"c>'])
def test_quotes_open_a_value_only_after_an_equals_sign(tag):
    assert visible_text(f"{tag}text</a> it's <b>\"more\"</b>") == 'text it\'s "more"'
    assert visible_text(f"<i {tag[2:-1].strip()} hidden>no</i>yes") == "yes"


def test_salvage_after_damage():
    records = [write_record({"WARC-Type": "response", "N": str(i), "WARC-Block-Digest": sha1_label(b"x%d" % i * 500)}, b"x%d" % i * 500) for i in range(5)]
    plain = [zlib.decompress(r, 31) for r in records]
    broken = bytearray(records[1])
    broken[30] ^= 255  # deliberately corrupted
    archive = b"junk" + records[0] + bytes(broken) + plain[2] + plain[3][:100] + records[4] + records[0][:-9]
    found = list(salvage(archive))
    assert [r.headers.get("n") for r in found] == [None, "0", None, "2", None, "4", None]
    assert sum(r.length for r in found) == len(archive) and all(bool(r.problem) != bool(r.headers) for r in found)


def test_archives_round_trip(spark, workdir):
    big = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "u", big), (2, None, big), (5, "u\r\nX: y", big), (3, "u", "small"), (4, "u", "small"), (6, "u", None)],
                                  "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in archive_pages(pages, f"{workdir}/archives").collect()}
    sha = {t: hashlib.sha1(t.encode()).hexdigest() for t in (big, "small", "")}
    n = len(big.encode())
    assert got == {1: (n, sha[big], "revisit", 5), 2: (n, sha[big], "revisit", 5), 5: (n, sha[big], "response", None),
                   3: (5, sha["small"], "response", None), 4: (5, sha["small"], "response", None), 6: (0, sha[""], "response", None)}
    assert archive_pages(pages.limit(0), f"{workdir}/none").isEmpty()


def test_pages_with_very_long_urls_stay_in_the_archive(spark, workdir):
    urls = ["http://a.net/" + "x" * n for n in (65_000, 100_000, 3_000_000)]
    pages = spark.createDataFrame([(i, u, "text") for i, u in enumerate(urls)], "page_id long, url string, html string")
    assert sorted(r.page_id for r in archive_pages(pages, f"{workdir}/archives").collect()) == [0, 1, 2]
    plain = zlib.decompress(write_record({"WARC-Type": "response", "WARC-Target-URI": urls[1]}, b"text"), 31)
    assert [(r.headers.get("warc-target-uri"), r.block) for r in salvage(b"junk" + plain)] == [(None, b""), (urls[1], b"text")]


def test_replies_follow_what_they_quote(spark):
    texts = {1: "Who has the key?", 2: "Ann wrote:\n> Who has  the KEY?\n\nI do.", 3: "> Ann wrote:\n>> Who has the key?\n> I do.\nGood.",
             4: "> Who has the key?\nNot me.", 5: None, 6: "> never written\nHello", 7: "Who has the key?"}
    messages = spark.createDataFrame(list(texts.items()), "message_id long, text string")
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in link_quotes(messages).collect()}
    assert got == {1: (1, 0, None, "Who has the key?"), 2: (1, 1, 1, "I do."), 3: (1, 2, 2, "Good."), 4: (1, 1, 1, "Not me."),
                   5: (5, 0, None, ""), 6: (6, 0, None, "Hello"), 7: (7, 0, None, "Who has the key?")}


def test_long_threads_lead_to_their_first_message(spark):
    texts = [(i, f"> line {i - 1}\nline {i}" if i % 20 else f"line {i}") for i in range(60)]  # made up for the test
    got = link_quotes(spark.createDataFrame(texts, "message_id long, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.depth) for r in got) == [(i, i - i % 20, i % 20) for i in range(60)]


@pytest.mark.parametrize("operator", [near_duplicates, drop_repeated_passages, judge_quality, lambda d: encode_documents(d, ranks_file())])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(_docs(spark, ["x"]).limit(0)).isEmpty()
