import re
from collections import Counter

from paddock.llm.quality_rules import Rules, judge, measure_text, without_boilerplate


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)),
            sum(len(re.findall(r"[#*$%&|<>]", w)) for w in words),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_their_definition(documents):
    for row in judge(documents).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines,
                row.n_repeat_words) == brute_force(row.text)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)


def test_every_row_stays_and_clashing_columns_are_replaced(documents):
    judged = judge(documents)
    assert judged.count() == documents.count()
    assert dict(judged.dtypes)["kept"] == "boolean"
    assert [c.lower() for c in judged.columns].count("n_words") == 1
    assert judge(documents.limit(0)).count() == 0


def test_a_long_word_run_in_one_window_counts_once():
    assert measure_text("a b c d e a b c d e")[4] == 10
    assert measure_text("a a a a a a")[4] == 6
    assert measure_text("a b c d e")[4] == 0


def test_lines_that_many_documents_of_a_host_share_go(spark):
    body = "word{0}a word{0}b word{0}c word{0}d word{0}e word{0}f word{0}g word{0}h w{0}i w{0}j w{0}k"
    menu = "home  About us contact and all the other pages we have here"
    rows = [(i, body.format(i) + "\n" + menu, "a") for i in range(8)]
    rows += [(100, menu.upper() + "\nonly three words", "a"), (101, menu + "\n" + menu, None)]
    rows += [(200 + i, "a text that was copied " + " ".join(f"c{k}" for k in range(20)), "a")
             for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = judge(docs, Rules(min_documents=5, host_share=0.01))
    got = {r.doc_id: r for r in without_boilerplate(judged).collect()}
    assert all(got[i].kept and got[i].text == body.format(i) for i in range(8))
    assert not got[100].kept and not got[100].base_failed
    assert got[101].boiler_lines is None  # another host
    assert all(got[200 + i].kept and got[200 + i].boiler_words == 0 for i in range(20))


def test_notices_longer_than_what_else_is_on_a_page_go(spark):
    notice = "all that stands here may be read by anyone who has agreed to the terms of this house"
    second = "write to the keeper of these pages if you have found a mistake in any of them"
    prose = ["the river rose in the night and took the lower bridge with it before anyone woke",
             "by noon the miller had tied two boats together and charged a penny for a crossing",
             "nobody paid him twice for the water fell again on the evening of the same day",
             "the bridge was built anew in spring and the boats rotted on the bank"]
    rows = [(i, f"{notice}\nitem {i}", "one") for i in range(60)]
    rows += [(100 + i, f"{notice}\nitem {i}\n{second}", "two") for i in range(60)]
    rows += [(200 + i, "\n".join(prose), "copies") for i in range(60)]
    rows += [(300 + i, notice, "alone") for i in range(60)]
    judged = judge(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                   Rules(min_documents=50))
    got = {r.doc_id: r for r in without_boilerplate(judged).collect()}
    for i in range(60):
        assert not got[i].kept and got[i].text == f"item {i}"
        assert not got[100 + i].kept and got[100 + i].text == f"item {i}"
        assert got[200 + i].kept and got[200 + i].boiler_words == 0
        assert got[300 + i].kept


def test_a_menu_on_all_pages_of_a_small_host_goes(spark):
    body = " ".join(f"word{{0}}{c}" for c in "abcdefghijkl")
    rows = [(i, "home about contact\n" + body.format(i), "small") for i in range(8)]
    rows += [(100 + i, body.format(100 + i) + "\nseen by two" * (i < 2), "other") for i in range(8)]
    judged = judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for row in without_boilerplate(judged).collect():
        assert row.kept and row.boiler_words == (3 if row.doc_id < 100 else 0)
        assert "home" not in row.text


def test_pages_that_share_many_notices_go_and_copies_of_an_article_stay(spark):
    notices = "\n".join(" ".join(f"notice{n}{c}" for c in "abcdefghijkl") for n in range(10))
    article = "\n".join(" ".join(f"line{n}{c}" for c in "abcdefghijkl") for n in range(10))
    rows = [(i, f"{notices}\nonly page {i}", "host") for i in range(200)]
    rows += [(1000 + i, article, "host") for i in range(200)]
    judged = judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(1000, 1200))
