"""Tests for corpus-wide key counts."""

from collections import Counter

from pentaframe.llm.key_counts import scan_with_key_counts
from pentaframe.llm.texts import Texts
from tests.llm.corpora import documents, generate_text


def test_attaches_corpus_count_to_each_word_and_reuses_text_shuffle(spark, capsys):
    def hash_words(docs):
        return Texts.of(docs["text"]).words().hashes()

    def attach_counts(docs, lookup_counts):
        return [
            Texts.of(docs["text"]).words().spelled(),
            lookup_counts(hash_words(docs)),
        ]

    corpus = {
        doc_id: f"{generate_text(50, doc_id)} {'hot ' * 25}" for doc_id in range(60)
    }
    result = scan_with_key_counts(
        documents(spark, corpus), hash_words, attach_counts, "word binary, total int"
    )
    expected_counts = Counter(" ".join(corpus.values()).encode().split())
    assert Counter(map(tuple, result.collect())) == {
        (word, count): count for word, count in expected_counts.items()
    }
    result.explain()
    assert "ReusedExchange" in capsys.readouterr().out
