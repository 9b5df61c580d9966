import re

from pyspark.sql import functions as F

from paddock.llm.decontamination import automaton, find_passages, grouped, search_with, without_passages

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        for i in range(max(1, len(own) - 9) if own else 0):
            window = own[i:i + 10]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(str(item) if item is not None else "null")
    return len(words), len(hit), sorted(found)


ITEMS = [(1, "The quick brown fox jumps over the lazy dog, and then it sleeps until"), (2, "five SIX"),
         (3, None), (10, "a b"), (None, "café naïve"), (5, "..."), (10, "a b"),
         (11, "word word word word word word word word word word word word")]


def test_hits_equal_a_search_of_every_window(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for limit in (20_000_000, 200):
        for row in find_passages(documents, items, automaton_chars=limit).collect():
            assert (row.n_words, row.n_hit, row["items"]) == brute_force(row.text, ITEMS)
    assert len(grouped([(str(i), t or "") for i, t in ITEMS], 200)) > 1


def test_each_automaton_is_built_once_in_a_task(spark, documents):
    built = spark.sparkContext.accumulator(0)

    def counted(items):
        built.add(1)
        return automaton(items)

    items = [(str(i), t or "") for i, t in ITEMS]
    search = search_with(spark, items, build=counted)
    docs = documents.unionByName(documents).unionByName(documents).repartition(3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        assert docs.select(search("text").alias("found")).agg(F.sum("found.n_words")).first()[0] > 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert built.value == 3


def test_spans_give_the_original_passage_and_cutting_them_leaves_the_rest(spark):
    items = spark.createDataFrame([(1, "alpha beta gamma"), (2, "last")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "Été: <<Alpha, BETA... gamma>> then alpha beta gamma and LAST"), (2, "none"), (3, None)],
        "doc_id long, text string")
    found = find_passages(docs, items).orderBy("doc_id")
    text, spans = found.first()["text"], found.first()["spans"]
    assert [text[s.start:s.end] for s in spans] == ["Alpha, BETA... gamma", "alpha beta gamma", "LAST"]
    assert [r.text for r in without_passages(found).orderBy("doc_id").collect()] == [
        "Été: <<>> then  and ", "none", None]


def test_empty_tables(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_passages(documents.limit(0), items).count() == 0
    assert {r.n_hit for r in find_passages(documents, items.limit(0)).collect()} == {0}
